"""Weekly time-in-zone aggregations and the report tables built on them.

Each sample counts as one second in the week containing its timestamp. Tables are sparse: an empty
week or zone has no row. ``by`` lists activity columns to group by, such as ``athlete_id``; without
it all workouts are aggregated together.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    format_string,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from wattmill.functions.arithmetic import any_of
from wattmill.functions.dates import seconds_to_hours
from wattmill.functions.zones import (
    DEFAULT_ZONES,
    POWER,
    Zones,
    zone_indexes,
    lower_bound,
)
from wattmill.operators.energy import weekly_energy
from wattmill.operators.timeline import apply_lookback
from wattmill.operators.totals import sum_by_week

ENERGY_SERIES = "energy"
DEFAULT_LOOKBACK_WEEKS = 12
LATEST_WEEK_LOOKBACK = 1

# Title of the latest-week report.
_TITLE_TEMPLATE = "Power and heart rate distributions for the latest week (starting %s)"


def count_zone_seconds(
    samples: DataFrame,
    activities: DataFrame,
    zones: Sequence[Zones] = DEFAULT_ZONES,
    by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Count ``seconds`` per ``series``, ``week_start`` and ``zone_idx``, all series in one pass.

    A sample with a null in one channel still counts for the others. ``within`` lists additional
    sample columns to group by.
    """
    valid_samples = samples.filter(
        any_of(col(scale.channel).isNotNull() for scale in zones)
    )
    sample_keys = {name: col(name) for name in within} | zone_indexes(zones)
    joint_counts = sum_by_week(
        valid_samples, activities, {"seconds": lit(1)}, by, sample_keys
    )
    unpivoted = joint_counts.unpivot(
        [*by, *within, "week_start", "seconds"], None, "series", "zone_idx"
    )
    unpivoted = unpivoted.filter(col("zone_idx").isNotNull())
    group_keys = [*by, *within, "series", "week_start", "zone_idx"]
    if len(zones) == 1:
        return unpivoted.select(*group_keys, "seconds")
    return unpivoted.groupBy(*group_keys).agg(F.sum("seconds").alias("seconds"))


def count_zone_seconds_per_workout(
    samples: DataFrame,
    activities: DataFrame,
    zones: Sequence[Zones] = DEFAULT_ZONES,
    by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``count_zone_seconds`` broken down by ``activity_id``."""
    workouts = activities.withColumn("workout", col("id"))
    zone_seconds = count_zone_seconds(
        samples, workouts, zones, ["workout", *by], within
    )
    return zone_seconds.withColumnRenamed("workout", "activity_id")


def compute_zone_hours(
    samples: DataFrame,
    activities: DataFrame,
    zones: Sequence[Zones] = DEFAULT_ZONES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the weekly histogram: ``count_zone_seconds`` with each zone's label and hours."""
    return with_labels_and_hours(
        count_zone_seconds(samples, activities, zones, by), zones, by
    )


def with_labels_and_hours(
    zone_seconds: DataFrame,
    zones: Sequence[Zones] = DEFAULT_ZONES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add zone labels and hours to counts in the format returned by ``count_zone_seconds``."""
    label = coalesce(
        *(
            when(col("series") == scale.series, scale.label("zone_idx"))
            for scale in zones
        )
    )
    return zone_seconds.select(
        *by,
        "series",
        "week_start",
        "zone_idx",
        label.alias("zone"),
        "seconds",
        seconds_to_hours("seconds").alias("hours"),
    )


def get_latest_power_week(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the histogram's latest ``week_start`` with power data."""
    power_rows = histogram.filter(col("series") == POWER.series)
    return power_rows.groupBy(*by).agg(F.max("week_start").alias("week_start"))


def filter_latest_power_week(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Filter the histogram to its latest week with power data, even if later weeks have heart rate.

    Each week's rows (at most one per zone) are collected into an array and the latest is selected.
    Joining to ``get_latest_power_week`` would scan the samples a second time.
    """
    row = struct(*(name for name in histogram.columns if name not in by))
    weeks = histogram.groupBy(*by, "week_start").agg(collect_list(row).alias("rows"))
    power_weeks = weeks.filter(array_contains("rows.series", POWER.series))
    latest = power_weeks.groupBy(*by).agg(max_by("rows", "week_start").alias("rows"))
    return latest.select(*by, inline("rows"))


def latest_week_title(week_column: str = "week_start") -> Column:
    """Format the latest-week report title with the week's start date."""
    return format_string(_TITLE_TEMPLATE, col(week_column).cast("string"))


def build_weekly_report(
    samples: DataFrame,
    activities: DataFrame,
    lookback_weeks: int = DEFAULT_LOOKBACK_WEEKS,
    as_of: datetime | None = None,
    zones: Sequence[Zones] = DEFAULT_ZONES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Combine weekly energy and time in zones in one table. ``value`` is in kilojoules or hours."""
    samples, recent_activities = apply_lookback(
        samples, activities, lookback_weeks, as_of
    )
    hours = compute_zone_hours(samples, recent_activities, zones, by).withColumnRenamed(
        "hours", "value"
    )
    energy = weekly_energy(recent_activities, by).select(
        *by,
        lit(ENERGY_SERIES).alias("series"),
        "week_start",
        col("energy").alias("value"),
    )
    return hours.unionByName(energy, allowMissingColumns=True).select(
        *by,
        "series",
        "week_start",
        "zone_idx",
        "zone",
        lower_bound("zone").alias("zone_lower"),
        "seconds",
        "value",
    )


def build_latest_week_report(
    samples: DataFrame,
    activities: DataFrame,
    as_of: datetime | None = None,
    zones: Sequence[Zones] = DEFAULT_ZONES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return hours per zone for the latest week with power data in the lookback; empty if none."""
    histogram = compute_zone_hours(
        *apply_lookback(samples, activities, LATEST_WEEK_LOOKBACK, as_of), zones, by
    )
    latest = filter_latest_power_week(histogram, by).withColumnRenamed("hours", "value")
    return latest.withColumn("title", latest_week_title())


def with_weekly_share(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each zone's ``share`` of the seconds in its series and week."""
    week_window = Window.partitionBy(*by, "series", "week_start")
    return report.withColumn(
        "share", col("seconds") / F.sum("seconds").over(week_window)
    )


def with_week_status(histogram: DataFrame, baseline: DataFrame) -> DataFrame:
    """Label each row's whole week ``added``, ``changed`` or ``unchanged`` against ``baseline``."""
    content = sort_array(collect_list(struct("series", "zone_idx", "seconds")))
    current_weeks = histogram.groupBy("week_start").agg(content.alias("now"))
    baseline_weeks = baseline.groupBy("week_start").agg(content.alias("before"))
    status = (
        when(col("before").isNull(), "added")
        .when(col("before") == col("now"), "unchanged")
        .otherwise("changed")
    )
    weeks = current_weeks.join(baseline_weeks, "week_start", "left").select(
        "week_start", status.alias("week_status")
    )
    return histogram.join(weeks, "week_start")


def sort_report(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort a report by series, week and zone index. Zone labels would not sort numerically."""
    sort_keys = [
        name for name in ("series", "week_start", "zone_idx") if name in report.columns
    ]
    return report.orderBy(*by, *sort_keys)
