"""Time in zones using each athlete's zone schemes as of the workout start time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from wattmill.core.ordered import Ordering
from wattmill.core.scratch import checkpoint
from wattmill.functions.dates import sample_timestamp, seconds_to_hours, week_start
from wattmill.functions.zones import DEFAULT_ZONES, Zones, zone_index_from_breaks
from wattmill.operators.totals import join_workouts, records


def filter_valid_schemes(
    schemes: DataFrame, zones: Sequence[Zones] = DEFAULT_ZONES
) -> DataFrame:
    """Keep schemes with a known series and non-empty, non-null, strictly ascending breaks."""
    normalized_breaks = sort_array(array_distinct(array_compact("breaks")))
    is_known_metric = col("metric").isin([zone_set.series for zone_set in zones])
    return schemes.filter(
        is_known_metric
        & (array_size("breaks") > 0)
        & (col("breaks") == normalized_breaks)
    )


def join_schemes_as_of(
    activities: DataFrame, schemes: DataFrame, zones: Sequence[Zones] = DEFAULT_ZONES
) -> DataFrame:
    """Return workouts with a column per series: the athlete's scheme as of the start, or null.

    This as-of join unions schemes with workouts and forward-fills the latest scheme in time order,
    which avoids a per-athlete Cartesian product of workouts and schemes.
    """
    scheme_events = filter_valid_schemes(schemes, zones).select(
        "athlete_id",
        col("valid_from").alias("start_date"),
        "scheme_id",
        "metric",
        struct("valid_from", "scheme_id", "breaks").alias("scheme"),
    )
    workouts = records(activities, "athlete_id", "start_date")
    # Scheme rows have a null activity_id, so they sort before workouts with the same timestamp.
    event_order = Ordering(["athlete_id"], ["start_date", "activity_id", "scheme_id"])
    events = event_order.sliced(
        workouts.unionByName(scheme_events, allowMissingColumns=True)
    )
    latest_schemes = {
        zone_set.series: (F.max, when(col("metric") == zone_set.series, col("scheme")))
        for zone_set in zones
    }
    events = event_order.so_far(events, **latest_schemes)
    return events.filter(col("activity_id").isNotNull()).select(
        *workouts.columns, *latest_schemes
    )


def compute_zone_hours(
    samples: DataFrame,
    activities: DataFrame,
    schemes: DataFrame,
    zones: Sequence[Zones] = DEFAULT_ZONES,
) -> DataFrame:
    """Sum weekly time per athlete, scheme and zone. A null ``scheme_id`` means ``zones`` was used."""
    workouts = checkpoint(join_schemes_as_of(activities, schemes, zones))
    group_cols = {"week_start": week_start(sample_timestamp())}
    for zone_set in zones:
        personal_zone = zone_index_from_breaks(
            zone_set.channel, f"{zone_set.series}.breaks"
        )
        group_cols[f"{zone_set.series}_scheme"] = col(f"{zone_set.series}.scheme_id")
        group_cols[f"{zone_set.series}_zone"] = coalesce(
            personal_zone, zone_set.index()
        )
    joint_counts = (
        join_workouts(samples.filter(col("time").isNotNull()), workouts)
        .withColumns(group_cols)
        .groupBy("athlete_id", *group_cols)
        .count()
    )
    per_series = (
        struct(
            lit(zone_set.series).alias("series"),
            col(f"{zone_set.series}_scheme").alias("scheme_id"),
            col(f"{zone_set.series}_zone").alias("zone_idx"),
        )
        for zone_set in zones
    )
    return (
        joint_counts.select("*", inline(array(*per_series)))
        .filter(col("zone_idx").isNotNull())
        .groupBy("athlete_id", "series", "week_start", "scheme_id", "zone_idx")
        .agg(F.sum("count").alias("seconds"))
        .withColumn("hours", seconds_to_hours("seconds"))
    )
