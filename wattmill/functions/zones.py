"""Intensity zones: left-open, right-closed intervals for bucketing sensor readings."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    expr,
    get,
    isnull,
    lit,
    regexp_extract,
    sort_array,
    when,
)

from wattmill.functions.arithmetic import ColumnOrName, as_column


@dataclass(frozen=True)
class Zones:
    """The zones of one report series. n breaks define n + 1 zones; the outer two are unbounded."""

    series: str
    channel: str
    breaks: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.breaks or not all(
            low < high for low, high in pairwise(self.breaks)
        ):
            raise ValueError(
                f"breaks must be strictly ascending and not empty: {self.breaks}"
            )

    @property
    def labels(self) -> list[str]:
        """The zone labels in ascending order, such as ``(138, 188]``."""
        return [
            f"({low}, {high}]" for low, high in pairwise(["-inf", *self.breaks, "inf"])
        ]

    def index(self) -> Column:
        """Return the 0-based zone index of the channel's reading, or null if it is null or NaN."""
        channel_col = f"`{self.channel}`"
        bounded_cases = " ".join(
            f"WHEN {channel_col} <= {upper_bound} THEN {zone}"
            for zone, upper_bound in enumerate(self.breaks)
        )
        top_zone_case = f"WHEN {channel_col} IS NOT NULL AND NOT isnan({channel_col}) THEN {len(self.breaks)}"
        return expr(f"CASE {bounded_cases} {top_zone_case} END")

    def label(self, index: ColumnOrName | None = None) -> Column:
        """Return the label of zone ``index``, defaulting to the zone of the channel's reading."""
        return get(
            lit(self.labels), self.index() if index is None else as_column(index)
        )


# The default zone breaks, in watts and in beats per minute.
POWER = Zones("power", "watts", (-1, 138, 188, 225, 263, 300, 375, 1000))
HEART_RATE = Zones("hr", "heartrate", (0, 106, 140, 157, 174, 210))
DEFAULT_ZONES = (POWER, HEART_RATE)

# The same zones grouped into three bands, per the intensity model of Seiler and Kjerland (2006).
BANDS = ("low", "mid", "high")
POWER_BANDS = Zones("power", "watts", (188, 263))
HEART_RATE_BANDS = Zones("hr", "heartrate", (140, 157))

# Readings above these thresholds are treated as sensor spikes.
MAX_WATTS = 1000
MAX_HEARTRATE = 210

_UNROLLED_BREAK_COUNT = 8


def zone_indexes(zones: Sequence[Zones]) -> dict[str, Column]:
    """Return the zone index expression for each series, keyed by series name."""
    return {series_zones.series: series_zones.index() for series_zones in zones}


def zone_index_from_breaks(reading: ColumnOrName, breaks: ColumnOrName) -> Column:
    """Return a reading's zone index using per-row breaks, or null if either input is null.

    Comparisons against the first few breaks are unrolled. Beyond those, the index is the reading's
    sorted position among the breaks. Unlike an array ``filter``, both approaches support codegen.
    """
    reading = as_column(reading)
    index = when(reading.isNull() | isnull(breaks), None)
    for zone in range(_UNROLLED_BREAK_COUNT):
        index = index.when(reading <= get(breaks, zone), zone)
    sorted_position = array_position(sort_array(array_append(breaks, reading)), reading)
    return index.otherwise((sorted_position - 1).cast("int"))


def lower_bound(label: ColumnOrName) -> Column:
    """Extract the lower bound from a zone label. Charts use it to shade the zone."""
    return regexp_extract(label, r"^\(\s*([^,\s]+)", 1).cast("double")


def is_valid_active_sample() -> Column:
    """Return whether a sample was taken under load, with no dropout or spike on either sensor."""
    return col("watts").between(1, MAX_WATTS) & col("heartrate").between(
        1, MAX_HEARTRATE
    )
