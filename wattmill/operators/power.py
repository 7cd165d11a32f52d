"""Performance metrics computed from power over consecutive seconds.

Each second uses its maximum power reading. Seconds with no reading are gaps and are never filled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from wattmill.core.ordered import Ordering
from wattmill.functions.arithmetic import floor_to, alias_columns, integer_divide
from wattmill.operators.seconds import (
    BLOCK_SECONDS,
    block_window,
    is_owned_by_block,
    merge_spans,
    block_start,
    split_seconds_into_blocks,
)
from wattmill.operators.totals import records

CURVE_DURATIONS = (5, 60, 300, 1200)
RECORD_DURATION = 300
WEIGHTING_DURATION = 30
HARD_WATTS = 263
HARD_MIN_SECONDS = 30

# Threshold power is customarily 95 percent of the best 20 minutes, and the power zones end at these
# percentages of it (Allen and Coggan, Training and Racing with a Power Meter).
THRESHOLD_DURATION = 1200
THRESHOLD_SHARE = 0.95
ZONE_PERCENTAGES = (55, 75, 90, 105, 120, 150)


def compute_rolling_work(samples: DataFrame, durations: Sequence[int]) -> DataFrame:
    """Compute ``joules_N``, the work over the trailing N seconds, for each second with power data.

    The result is null unless all N seconds have a reading. It is the difference of two cumulative
    sums, so a long window costs no more than a short one.
    """
    power_samples = samples.filter(col("watts").isNotNull())
    seconds = split_seconds_into_blocks(
        power_samples, ["watts"], look_back=max(durations) - 1
    )
    window = block_window()
    running_sum = F.sum("watts").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seconds = seconds.withColumn("running", running_sum)
    work_cols = {
        f"joules_{n}": when(
            lag("time", n - 1).over(window) == col("time") - (n - 1),
            col("running") - lag("running", n, 0).over(window),
        )
        for n in durations
    }
    return (
        seconds.withColumns(work_cols)
        .filter(is_owned_by_block())
        .drop("block", "running")
    )


def _get_best_efforts_per_block(
    samples: DataFrame, durations: Sequence[int]
) -> DataFrame:
    """Return the maximum ``joules`` per block and ``duration``, with its earliest ``start_time``."""
    # Pack the work and a tiebreaker favouring earlier times into one integer, so max() can use
    # hash aggregation. A struct of the two would make Spark sort all the rows again.
    tiebreaker = block_start() + (BLOCK_SECONDS - 1) - col("time")
    max_scores = {
        str(n): F.max(col(f"joules_{n}") * BLOCK_SECONDS + tiebreaker)
        for n in durations
    }
    best = (
        compute_rolling_work(samples, durations)
        .groupBy("activity_id", block_start().alias("block"))
        .agg(*alias_columns(max_scores))
        .unpivot(["activity_id", "block"], None, "duration", "merit")
        .filter(col("merit").isNotNull())
        .withColumn("duration", col("duration").cast("int"))
    )
    end_time = col("block") + BLOCK_SECONDS - pmod("merit", lit(BLOCK_SECONDS))
    return best.select(
        "activity_id",
        "duration",
        integer_divide(floor_to("merit", BLOCK_SECONDS), BLOCK_SECONDS).alias("joules"),
        (end_time - col("duration")).alias("start_time"),
    )


def compute_duration_curve(
    samples: DataFrame,
    activities: DataFrame,
    durations: Sequence[int] = CURVE_DURATIONS,
) -> DataFrame:
    """Compute each athlete's best mean power per duration and locate its first occurrence."""
    workouts = records(activities, "athlete_id", "start_date")
    sort_key = struct(
        (-col("joules")).alias("deficit"), "start_date", "activity_id", "start_time"
    )
    best = (
        _get_best_efforts_per_block(samples, durations)
        .join(workouts, "activity_id")
        .groupBy("athlete_id", "duration")
        .agg(F.min(sort_key).alias("best"))
    )
    best_watts = (-col("best.deficit") / col("duration")).alias("best_watts")
    return best.select(
        "athlete_id", "duration", best_watts, "best.activity_id", "best.start_time"
    )


def suggest_zones(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Suggest power zone ``breaks`` for athletes with an effort long enough to estimate threshold."""
    efforts = compute_duration_curve(samples, activities, [THRESHOLD_DURATION])
    threshold = floor(col("best_watts") * THRESHOLD_SHARE + 0.5)
    breaks = (
        integer_divide(threshold * percent + 50, 100) for percent in ZONE_PERCENTAGES
    )
    return efforts.filter(threshold > 0).select(
        "athlete_id",
        "activity_id",
        threshold.alias("threshold_watts"),
        array_distinct(array(*breaks)).alias("breaks"),
    )


def find_personal_bests(
    samples: DataFrame, activities: DataFrame, duration: int = RECORD_DURATION
) -> DataFrame:
    """Find workouts in which an athlete strictly exceeded their previous best mean power."""
    workout_order = Ordering(["athlete_id"], ["start_date", "activity_id"])
    work_col = f"joules_{duration}"
    bests = (
        compute_rolling_work(samples, [duration])
        .filter(col(work_col).isNotNull())
        .groupBy("activity_id")
        .agg((F.max(work_col) / duration).alias("best_watts"))
        .join(records(activities, "athlete_id", "start_date"), "activity_id")
    )
    bests = workout_order.earlier(
        workout_order.sliced(bests), previous_watts=(F.max, "best_watts")
    )
    previous_best = col("previous_watts")
    personal_bests = bests.filter(
        previous_best.isNull() | (col("best_watts") > previous_best)
    )
    return workout_order.so_far(personal_bests, record_no=(F.sum, lit(1))).select(
        "athlete_id",
        col("record_no").cast("int"),
        "activity_id",
        "start_date",
        "best_watts",
        "previous_watts",
    )


def compute_weighted_power(
    samples: DataFrame, duration: int = WEIGHTING_DURATION
) -> DataFrame:
    """Compute each workout's fourth-power mean of rolling power, which gives surges more weight."""
    clipped = samples.withColumn(
        "watts", when(col("watts") < 0, 0).otherwise(col("watts"))
    )
    rolling_watts = col(f"joules_{duration}") / duration
    workouts = (
        compute_rolling_work(clipped, [duration])
        .groupBy("activity_id")
        .agg(
            count(rolling_watts).alias("window_count"),
            avg("watts").alias("mean_watts"),
            F.pow(avg(F.pow(rolling_watts, 4)), 0.25).alias("weighted_watts"),
        )
    )
    variability = try_divide("weighted_watts", "mean_watts")
    return workouts.filter(col("window_count") > 0).withColumn(
        "variability", variability
    )


def hard_efforts(
    samples: DataFrame,
    above_watts: int = HARD_WATTS,
    min_seconds: int = HARD_MIN_SECONDS,
) -> DataFrame:
    """Find contiguous high-power intervals in each workout, with the rest time before each."""
    high_power = samples.filter((col("watts") > above_watts) & col("time").isNotNull())
    high_power = high_power.groupBy("activity_id", "time").agg(
        F.max("watts").alias("watts")
    )
    high_power = high_power.select(
        "activity_id",
        col("time").alias("first"),
        col("time").alias("last"),
        col("watts").alias("joules"),
        col("watts").alias("max_watts"),
    )
    duration = col("last") - col("first") + 1
    efforts = merge_spans(high_power, 1, joules=F.sum, max_watts=F.max).filter(
        duration >= min_seconds
    )
    start_order = Ordering(["activity_id"], ["first"])
    efforts = start_order.sliced(efforts)
    efforts = start_order.earlier(
        efforts, before=(F.sum, lit(1)), rested_from=(F.max, "last")
    )
    return efforts.select(
        "activity_id",
        coalesce(col("before") + 1, lit(1)).cast("int").alias("effort_no"),
        col("first").alias("start_time"),
        duration.alias("seconds"),
        (col("joules") / duration).alias("mean_watts"),
        "max_watts",
        (col("first") - col("rested_from") - 1).alias("rest_seconds"),
    )
