"""Heart rate response to power: zone matrix, temperature effects, decoupling and lag correlation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lag,
    lit,
    percentile,
    sqrt,
    stack,
    try_divide,
    when,
)

from wattmill.functions.arithmetic import floor_to, sum_aggregates
from wattmill.functions.zones import (
    HEART_RATE,
    MAX_HEARTRATE,
    MAX_WATTS,
    POWER,
    is_valid_active_sample,
)
from wattmill.operators.seconds import (
    block_window,
    is_owned_by_block,
    split_slots_into_blocks,
    explode_slots,
)
from wattmill.operators.signals import get_time_spans
from wattmill.operators.totals import join_workouts, records, sum_by_record

TEMPERATURE_BAND_WIDTH = 5
DECOUPLING_MIN_SECONDS = 600
LAG_STEP_SECONDS = 10
MAX_LAG_SECONDS = 60


def compute_zone_matrix(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Count each athlete's seconds per combination of power zone and heart rate zone."""
    complete_samples = samples.filter(
        col("watts").isNotNull() & col("heartrate").isNotNull()
    )
    zone_keys = {"power_zone_idx": POWER.index(), "hr_zone_idx": HEART_RATE.index()}
    counts = sum_by_record(
        complete_samples, activities, {"seconds": lit(1)}, ["athlete_id"], zone_keys
    )

    def share_of(zone: str) -> Column:
        return col("seconds") / F.sum("seconds").over(
            Window.partitionBy("athlete_id", zone)
        )

    return counts.withColumns(
        {
            "share_of_power_zone": share_of("power_zone_idx"),
            "share_of_hr_zone": share_of("hr_zone_idx"),
        }
    )


def summarize_hr_by_temperature(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Aggregate each athlete's heart rate by power zone and temperature band.

    The median is exact. It is computed from the frequencies of at most 210 distinct heart rates.
    """
    group_keys = {
        "zone_idx": POWER.index(),
        "temp_band": floor_to("temp", TEMPERATURE_BAND_WIDTH),
    }
    counts = sum_by_record(
        samples.filter(is_valid_active_sample() & col("temp").isNotNull()),
        activities,
        {"seconds": lit(1), "joules": col("watts")},
        ["athlete_id"],
        {**group_keys, "heartrate": col("heartrate")},
    )
    seconds = F.sum("seconds")
    return counts.groupBy("athlete_id", *group_keys).agg(
        seconds.alias("seconds"),
        (F.sum("joules") / seconds).alias("mean_watts"),
        (F.sum(col("heartrate") * col("seconds")) / seconds).alias("mean_heartrate"),
        percentile("heartrate", 0.5, col("seconds")).alias("median_heartrate"),
    )


def compute_decoupling(
    samples: DataFrame, min_seconds: int = DECOUPLING_MIN_SECONDS
) -> DataFrame:
    """Compute power / heart rate for each workout half. Fatigue and heat lower ``retention``."""
    active_samples = samples.filter(is_valid_active_sample() & col("time").isNotNull())
    eligible_spans = get_time_spans(active_samples).filter(
        col("last") - col("first") >= min_seconds
    )
    in_first_half = 2 * col("time") <= col("first") + col("last")

    def efficiency(in_half: Column) -> Column:
        return F.sum(when(in_half, col("watts"))) / F.sum(
            when(in_half, col("heartrate"))
        )

    return (
        join_workouts(active_samples, eligible_spans)
        .groupBy("activity_id")
        .agg(
            count("*").alias("sample_count"),
            efficiency(in_first_half).alias("first_efficiency"),
            efficiency(~in_first_half).alias("second_efficiency"),
            (efficiency(~in_first_half) / efficiency(in_first_half)).alias("retention"),
            avg("temp").alias("mean_temp"),
        )
    )


def compute_lag_correlations(
    samples: DataFrame,
    activities: DataFrame,
    step: int = LAG_STEP_SECONDS,
    max_lag: int = MAX_LAG_SECONDS,
) -> DataFrame:
    """Compute each athlete's correlation between power and subsequent heart rate at each lag."""
    cleaned_samples = samples.select(
        "activity_id",
        "time",
        when(col("watts").between(0, MAX_WATTS), col("watts")).alias("power"),
        when(col("heartrate").between(1, MAX_HEARTRATE), col("heartrate")).alias(
            "pulse"
        ),
    )
    pairs = _build_lagged_pairs(cleaned_samples, step, max_lag)
    x, y = col("power"), col("pulse")
    moments = {
        "pair_count": lit(1),
        "x": x,
        "y": y,
        "xx": x * x,
        "yy": y * y,
        "xy": x * y,
    }
    sums = (
        pairs.groupBy("activity_id", "lag_seconds")
        .agg(*sum_aggregates(moments))
        .join(records(activities, "athlete_id"), "activity_id")
        .groupBy("athlete_id", "lag_seconds")
        .agg(*(F.sum(col(name).cast("decimal(19,0)")).alias(name) for name in moments))
    )

    # Use integer arithmetic so that a constant series has a variance of exactly 0.
    def scaled_covariance(left: str, right: str) -> Column:
        return (col("pair_count") * col(left + right) - col(left) * col(right)).cast(
            "double"
        )

    correlation = try_divide(
        scaled_covariance("x", "y"),
        sqrt(scaled_covariance("x", "x") * scaled_covariance("y", "y")),
    )
    return sums.select(
        "athlete_id",
        "lag_seconds",
        col("pair_count").cast("long"),
        correlation.alias("correlation"),
    )


def _build_lagged_pairs(samples: DataFrame, step: int, max_lag: int) -> DataFrame:
    """Pair each second's heart rate with the power exactly ``lag_seconds`` earlier.

    Slots are ``step`` seconds wide, so a sample's lagged values are at the same offset in the
    preceding slots. One window over the slots therefore replaces a self-join per lag.
    """
    channels = ["power", "pulse"]
    window = block_window()
    lag_columns = {}
    for offset in range(max_lag // step + 1):
        lag_columns[f"lag_{offset}"] = (
            col("time") - lag("time", offset).over(window)
        ).cast("int")
        lag_columns[f"power_{offset}"] = lag("power", offset).over(window)
    stacked_lags = stack(lit(len(lag_columns) // 2), *lag_columns).alias(
        "lag_seconds", "power"
    )
    paired = (
        split_slots_into_blocks(samples, channels, step, look_back=max_lag)
        .withColumns(lag_columns)
        .filter(is_owned_by_block())
        .select("activity_id", "time", "present", "pulse", stacked_lags)
        .filter(col("lag_seconds") <= max_lag)
    )
    return explode_slots(paired, channels, step).filter(
        isnotnull("power") & isnotnull("pulse")
    )
