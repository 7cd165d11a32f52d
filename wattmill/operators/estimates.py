"""Approximate aggregations that use constant memory per week, regardless of athlete count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from wattmill.functions.arithmetic import alias_columns
from wattmill.functions.dates import date_sequence, week_start
from wattmill.functions.zones import DEFAULT_ZONES, Zones, zone_indexes
from wattmill.operators.timeline import with_timestamps

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
SAMPLE_ONE_IN = 20

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# 2 ** 14 registers give a standard error below one percent.
_SKETCH_BITS = 14


def estimate_weekly_quantiles(
    samples: DataFrame, activities: DataFrame, zones: Sequence[Zones] = DEFAULT_ZONES
) -> DataFrame:
    """Estimate weekly percentiles per series by merging quantile sketches built during the scan."""
    probabilities = list(QUANTILES.values())
    summaries = [
        struct(
            lit(zone_set.series).alias("series"),
            count(zone_set.channel).alias("reading_count"),
            percentile_approx(
                zone_set.channel, probabilities, _QUANTILE_ACCURACY
            ).alias("at"),
        )
        for zone_set in zones
    ]
    weekly = (
        with_timestamps(samples.filter(col("time").isNotNull()), activities)
        .groupBy(week_start("ts").alias("week_start"))
        .agg(array(*summaries).alias("summaries"))
        .select("week_start", inline("summaries"))
    )
    quantiles = (
        col("at")[position].alias(name) for position, name in enumerate(QUANTILES)
    )
    non_empty = weekly.filter(col("reading_count") > 0)
    return non_empty.select("series", "week_start", "reading_count", *quantiles)


def estimate_active_athletes(activities: DataFrame, lookback_weeks: int) -> DataFrame:
    """Estimate the distinct athlete count for each week and for its lookback window.

    Each week gets one HyperLogLog sketch, which is merged into every window that includes it.
    """
    weekly = activities.groupBy(week_start("start_date").alias("week")).agg(
        count("*").alias("activity_count"),
        hll_sketch_agg("athlete_id", _SKETCH_BITS).alias("athletes"),
    )
    target_week = explode(
        date_sequence("week", date_add("week", 7 * lookback_weeks), step=7)
    )
    is_same_week = col("week") == col("week_start")
    lookbacks = (
        weekly.withColumn("week_start", target_week)
        .groupBy("week_start")
        .agg(
            F.max(when(is_same_week, col("activity_count"))).alias("activity_count"),
            F.max(when(is_same_week, hll_sketch_estimate("athletes"))).alias(
                "athletes_week"
            ),
            hll_sketch_estimate(hll_union_agg("athletes")).alias("athletes_lookback"),
        )
    )
    return lookbacks.filter(col("activity_count").isNotNull())


def estimate_zone_time(
    samples: DataFrame,
    zones: Sequence[Zones] = DEFAULT_ZONES,
    sample_one_in: int = SAMPLE_ONE_IN,
    seed: int = 0,
) -> DataFrame:
    """Estimate the seconds per zone from a random sample, e.g. to preview new zone breaks."""
    sampled = samples.sample(1 / sample_one_in, seed).select(
        *alias_columns(zone_indexes(zones))
    )
    counts = [
        struct(
            lit(zone_set.series).alias("series"),
            lit(zone).alias("zone_idx"),
            count_if(col(zone_set.series) == zone).alias("drawn_count"),
        )
        for zone_set in zones
        for zone in range(len(zone_set.labels))
    ]
    per_zone = sampled.agg(array(*counts).alias("zones")).select(inline("zones"))
    return per_zone.withColumn("estimated_seconds", col("drawn_count") * sample_one_in)
