"""Data quality metrics, resampling and downsampling for irregularly sampled recordings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import checkpoint
from wattmill.functions.arithmetic import (
    any_of,
    floor_to,
    alias_columns,
    indicator,
    zero_if_null,
    bit_mask,
    integer_divide,
)
from wattmill.functions.dates import seconds_to_hours
from wattmill.functions.zones import HEART_RATE, MAX_HEARTRATE, MAX_WATTS, Zones
from wattmill.operators.seconds import (
    block_window,
    is_owned_by_block,
    split_seconds_into_blocks,
)
from wattmill.operators.totals import join_workouts, sum_by_week

FORWARD_FILL_SECONDS = 10
MAX_READING_SECONDS = 15
CHART_POINTS = 100

_BITMAP_WORD_SECONDS = 64
_BITMAP_PAGE_SECONDS = 1_024 * _BITMAP_WORD_SECONDS


def compute_quality_metrics(samples: DataFrame) -> DataFrame:
    """Compute per-recording metrics for duplicates, gaps, nulls and out-of-range readings.

    Recorded seconds are tracked in a bitmap of 64-bit words. This reduces the row count during the
    scan and gives an exact distinct count without shuffling individual seconds.
    """
    counts = {
        "sample_count": count("*"),
        "untimed_count": count_if(col("time").isNull()),
        "null_watts": count_if(col("watts").isNull()),
        "null_heartrate": count_if(col("heartrate").isNull()),
        "odd_watts": count_if(~col("watts").between(0, MAX_WATTS)),
        "odd_heartrate": count_if(~col("heartrate").between(1, MAX_HEARTRATE)),
    }
    bitmaps = samples.groupBy(
        "activity_id", floor_to("time", _BITMAP_WORD_SECONDS)
    ).agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        bit_or(bit_mask(col("time"))).alias("bits"),
        *alias_columns(counts),
    )
    gaps = regexp_extract_all(F.bin("bits"), lit("0+1"), 0)
    second_count = zero_if_null(bit_count("bits"))
    bitmaps = bitmaps.withColumns(
        {
            "second_count": second_count,
            "gap_count": zero_if_null(array_size(gaps)),
            "longest_step": greatest(
                array_max(transform(gaps, length)), when(second_count > 1, 1)
            ),
        }
    )
    sum_cols = [*counts, "second_count"]
    pages = _aggregate_intervals(
        bitmaps.withColumn("page", floor_to("first", _BITMAP_PAGE_SECONDS)),
        ["activity_id", "page"],
        sum_cols,
    )
    timing_cols = [
        "sample_count",
        "untimed_count",
        "second_count",
        "gap_count",
        "longest_step",
    ]
    sensor_cols = ["null_watts", "null_heartrate", "odd_watts", "odd_heartrate"]
    return _aggregate_intervals(pages, ["activity_id"], sum_cols).select(
        "activity_id", *timing_cols, *sensor_cols
    )


def _aggregate_intervals(
    intervals: DataFrame, group_cols: list[str], sum_cols: list[str]
) -> DataFrame:
    """Aggregate metrics over disjoint time intervals, including the gaps between them."""
    step = col("first") - lag("last").over(
        Window.partitionBy(*group_cols).orderBy("first")
    )
    return (
        intervals.withColumn("step", step)
        .groupBy(*group_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum(col("gap_count") + indicator(col("step") > 1)).alias("gap_count"),
            F.max(greatest("longest_step", "step")).alias("longest_step"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )


def get_time_spans(samples: DataFrame) -> DataFrame:
    """Return each recording's ``first`` and ``last`` time, checkpointed for join size estimates."""
    timed = samples.filter(col("time").isNotNull()).groupBy("activity_id")
    return checkpoint(
        timed.agg(F.min("time").alias("first"), F.max("time").alias("last"))
    )


def resample(samples: DataFrame, fill_seconds: int = FORWARD_FILL_SECONDS) -> DataFrame:
    """Resample to one row per second, forward-filling power and heart rate up to ``fill_seconds``.

    Values are never interpolated, backward-filled or extended past the end of the recording.
    """
    channels = ("watts", "heartrate")
    seconds = split_seconds_into_blocks(samples, channels, fill_seconds, fill_seconds)
    window = block_window()
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    time = col("time")
    fill_until = least(lead("time").over(window) - 1, time + fill_seconds)
    last_readings = seconds.select(
        "activity_id",
        "block",
        "time",
        fill_until.alias("until"),
        *(
            last(name, ignorenulls=True).over(running_window).alias(name)
            for name in channels
        ),
        *(
            F.max(when(isnotnull(name), time)).over(running_window).alias(f"{name}_at")
            for name in channels
        ),
    )
    second = col("second")
    owned_rows = last_readings.filter(is_owned_by_block())
    spans = get_time_spans(samples)
    last_readings = lookup_join(
        owned_rows, spans, ["activity_id"], salt_by=["time"], typical_rows=samples
    )
    filled = last_readings.withColumn(
        "second", explode(sequence("time", least("until", "last")))
    )
    filled = filled.select(
        "activity_id",
        second.alias("time"),
        *(
            when(second - col(f"{name}_at") <= fill_seconds, col(name)).alias(name)
            for name in channels
        ),
        (second == time).alias("recorded"),
    )
    return filled.filter(any_of(map(isnotnull, channels)))


def compute_time_weighted_zone_hours(
    samples: DataFrame,
    activities: DataFrame,
    zones: Zones = HEART_RATE,
    max_reading_seconds: int = MAX_READING_SECONDS,
) -> DataFrame:
    """Compute weekly time in zones for devices that record less often than once a second.

    Each reading is weighted by the time to the next, or by one second before a pause or at the end.
    """
    non_null = samples.filter(col(zones.channel).isNotNull())
    readings = split_seconds_into_blocks(
        non_null, [zones.channel], look_ahead=max_reading_seconds
    )
    step = lead("time").over(block_window()) - col("time")
    readings = readings.withColumn("step", step)
    measures = {
        "reading_count": lit(1),
        "seconds": when(col("step") <= max_reading_seconds, col("step")).otherwise(1),
    }
    weekly = sum_by_week(
        readings.filter(is_owned_by_block()),
        activities,
        measures,
        ["athlete_id"],
        {"zone_idx": zones.index()},
    )
    return weekly.withColumn("hours", seconds_to_hours("seconds"))


def downsample_for_chart(
    samples: DataFrame, num_buckets: int = CHART_POINTS
) -> DataFrame:
    """Downsample recordings into equal-width time buckets, keeping min and max to preserve peaks."""
    timed = samples.filter(col("time").isNotNull())
    elapsed = col("time") - col("first")
    duration = col("last") - col("first") + 1
    bucket = integer_divide(num_buckets * elapsed, duration).cast("int").alias("bucket")
    return (
        join_workouts(timed, get_time_spans(samples))
        .groupBy("activity_id", bucket)
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("sample_count"),
            F.min("watts").alias("min_watts"),
            avg("watts").alias("mean_watts"),
            F.max("watts").alias("max_watts"),
            avg("heartrate").alias("mean_heartrate"),
        )
    )
