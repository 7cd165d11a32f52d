"""Weekly and daily energy expenditure. All of a workout's energy is attributed to its start date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    grouping_id,
    lead,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from wattmill.core.ordered import Ordering, with_group_totals
from wattmill.functions.arithmetic import floor_to, zero_if_null
from wattmill.functions.dates import (
    date_sequence,
    seconds_to_hours,
    utc_date,
    week_start,
)

# Time constants, in days, of the long-term and the short-term training load.
FITNESS_DAYS = 42
FATIGUE_DAYS = 7

# Round energy to this many decimals before comparing, so that summation order cannot break a tie.
_COMPARISON_DECIMALS = 3

# Block size, in days, that keeps exponential scale factors well within the range of a double.
_DECAY_BLOCK_DAYS = 256


def weekly_energy(activities: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum kilojoules per week with a workout. The total is null, not 0, if none reports energy."""
    weeks = activities.groupBy(*by, week_start("start_date").alias("week_start"))
    return weeks.agg(F.sum("kilojoules").alias("energy"))


def compute_rounded_weekly_energy(activities: DataFrame) -> DataFrame:
    """Sum reported energy per athlete and week, rounded so that equal totals compare equal."""
    weeks = weekly_energy(
        activities.filter(col("kilojoules").isNotNull()), ["athlete_id"]
    )
    return weeks.withColumn("energy", F.round("energy", _COMPARISON_DECIMALS))


def compare_local_and_utc_weeks(activities: DataFrame) -> DataFrame:
    """Compare each athlete's weekly workout count and energy in local time and in UTC."""
    utc_week = week_start("start_date")
    local_week = coalesce(trunc(col("start_date_local").cast("date"), "week"), utc_week)
    activity_weeks = activities.withColumns(
        {"utc_week": utc_week, "local_week": local_week}
    ).withColumn("week_start", explode(array_distinct(array("utc_week", "local_week"))))
    in_utc_week = col("week_start") == col("utc_week")
    in_local_week = col("week_start") == col("local_week")
    return activity_weeks.groupBy("athlete_id", "week_start").agg(
        count_if(in_utc_week).alias("utc_count"),
        count_if(in_local_week).alias("local_count"),
        F.sum(when(in_utc_week, col("kilojoules"))).alias("utc_energy"),
        F.sum(when(in_local_week, col("kilojoules"))).alias("local_energy"),
        count_if(in_local_week & ~in_utc_week).alias("moved_in"),
    )


def compute_breakdown(activities: DataFrame) -> DataFrame:
    """Roll up energy by week, sport and power source, with subtotals.

    ``depth`` counts the grouping columns, which distinguishes a subtotal from a null sport.
    """
    dimensions = ["week_start", "sport_type", "source"]
    is_measured = col("device_watts")
    source = (
        when(is_measured, "measured")
        .when(~is_measured, "estimated")
        .otherwise("unknown")
    )
    totals = (
        activities.withColumns(
            {"week_start": week_start("start_date"), "source": source}
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("activity_count"),
            count_distinct("athlete_id").alias("athlete_count"),
            F.sum("kilojoules").alias("energy"),
            seconds_to_hours(F.sum("moving_time")).alias("moving_hours"),
        )
    )
    measures = ["activity_count", "athlete_count", "energy", "moving_hours"]
    return totals.select("depth", *dimensions, *measures)


def compute_weekly_trend(activities: DataFrame) -> DataFrame:
    """Return each athlete's gap-filled weeks with a four-week mean, running total and streak."""
    weeks = _build_gap_filled_series(
        activities, "week_start", week_start("start_date"), step_days=7
    )
    athlete_window = Window.partitionBy("athlete_id").orderBy("week_start")
    last_inactive_week = coalesce(
        F.max(when(col("activity_count") == 0, col("week_start"))).over(athlete_window),
        date_sub(F.min("week_start").over(athlete_window), 7),
    )
    return weeks.withColumns(
        {
            "mean_4_weeks": avg("energy").over(athlete_window.rowsBetween(-3, 0)),
            "running_energy": F.sum("energy").over(athlete_window),
            "streak_weeks": (datediff("week_start", last_inactive_week) / 7).cast(
                "int"
            ),
        }
    )


def rank_weekly_energy(activities: DataFrame) -> DataFrame:
    """Rank athletes by descending energy within each week; ties share a rank."""
    energy_desc = Ordering(["week_start"], ["deficit", "athlete_id"])
    weeks = compute_rounded_weekly_energy(activities).withColumn(
        "deficit", -col("energy")
    )
    weeks = energy_desc.sliced(weeks)
    # Small enough to broadcast: one row per calendar week.
    athlete_counts = broadcast(
        weeks.groupBy("week_start").agg(count("*").alias("athlete_count"))
    )
    weeks = energy_desc.so_far(weeks, place=(F.sum, lit(1)))
    weeks = with_group_totals(
        weeks, ["week_start", "energy"], energy_rank=(F.min, "place")
    )
    count_at_or_below = col("athlete_count") - col("energy_rank") + 1
    return weeks.join(athlete_counts, "week_start").select(
        "week_start",
        "athlete_id",
        "energy",
        "energy_rank",
        "athlete_count",
        (count_at_or_below / col("athlete_count")).alias("percentile"),
    )


def compute_training_load(activities: DataFrame) -> DataFrame:
    """Compute daily energy per athlete with slow (fitness) and fast (fatigue) exponential means."""
    days = _build_gap_filled_series(
        activities, "day", utc_date("start_date"), step_days=1
    )
    days = _with_exponential_mean(days, "fitness", FITNESS_DAYS)
    days = _with_exponential_mean(days, "fatigue", FATIGUE_DAYS)
    return days.select("athlete_id", "day", "energy", "fitness", "fatigue")


def _build_gap_filled_series(
    activities: DataFrame, period_name: str, period: Column, step_days: int
) -> DataFrame:
    """Aggregate workout count and energy per athlete and period, filling gaps with zeros.

    Each athlete has one row per period regardless of workout count, so window partitions over this
    series are bounded by the date range.
    """
    active_periods = activities.groupBy("athlete_id", period.alias("active")).agg(
        count("*").alias("activity_count"), F.sum("kilojoules").alias("energy")
    )
    next_active = lead("active").over(
        Window.partitionBy("athlete_id").orderBy("active")
    )
    periods = active_periods.withColumn(
        "until", coalesce(date_sub(next_active, step_days), "active")
    )
    periods = periods.withColumn(
        period_name, explode(date_sequence("active", "until", step_days))
    )
    is_active = col(period_name) == col("active")
    return periods.select(
        "athlete_id",
        period_name,
        zero_if_null(when(is_active, col("activity_count"))).alias("activity_count"),
        zero_if_null(when(is_active, col("energy"))).alias("energy"),
    )


def _with_exponential_mean(
    days: DataFrame, output_column: str, time_constant: int
) -> DataFrame:
    """Add the exponential moving average ``mean = previous * decay + energy / time_constant``.

    Scaling each day by ``decay ** -age`` turns the recurrence into a running sum, but would
    overflow over many years. The scale is therefore reset in each block of days, and the final
    value of every earlier block is added with its own decay.
    """
    decay = lit((time_constant - 1) / time_constant)
    day = unix_date("day")
    block_start = floor_to(day, _DECAY_BLOCK_DAYS)
    block_window = Window.partitionBy("athlete_id", block_start).orderBy("day")
    athlete_window = Window.partitionBy("athlete_id").orderBy(block_start)
    prior_blocks_window = athlete_window.rangeBetween(Window.unboundedPreceding, -1)

    scaled_sum = F.sum(col("energy") * F.pow(decay, block_start - day)).over(
        block_window
    )
    days = days.withColumn(
        output_column, scaled_sum * F.pow(decay, day - block_start) / time_constant
    )
    is_block_end = day - block_start == _DECAY_BLOCK_DAYS - 1
    block_end_state = when(
        is_block_end, struct(day.alias("day"), col(output_column).alias("mean"))
    )
    days = days.withColumn(
        "closings", collect_list(block_end_state).over(prior_blocks_window)
    )
    combined_mean = aggregate(
        "closings",
        col(output_column),
        lambda acc, block_end: acc
        + block_end["mean"] * F.pow(decay, day - block_end["day"]),
    )
    return days.withColumn(output_column, combined_mean).drop("closings")
