"""Forecast each athlete's energy one week ahead.

The forecast is a scaled, exponentially weighted moving average (EWMA) of recent weeks. The decay
and scale are chosen by grid search to minimize absolute error across all athletes in the weeks
before the target week. No data from the target week or later leaks into its forecast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    date_add,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from wattmill.core.scratch import checkpoint
from wattmill.functions.arithmetic import zero_if_null
from wattmill.operators.energy import weekly_energy

# An athlete gets a forecast only if they trained within this many weeks before the target week.
ACTIVE_WEEKS = 4
HISTORY_WEEKS = 12

_DECAY_GRID = (0.7, 0.3, 0.5, 0.6, 0.8, 0.9)
_SCALE_GRID = [step / 20 for step in range(25)]

# With no earlier weeks to tune on, fall back to the first decay and no scaling.
_DEFAULT_DECAY_NO, _DEFAULT_SCALE = 0, 1.0


def forecast_weeks(activities: DataFrame, week_starts: Sequence[date]) -> DataFrame:
    """Return ``predicted`` and ``actual`` weekly energy per active athlete for the given Mondays."""
    weeks = checkpoint(
        _build_weekly_history(activities).filter(col("week_start") <= max(week_starts))
    )
    # One row per target week, so this is small enough to broadcast.
    best_params = broadcast(_select_best_params(weeks, week_starts))
    level = get("levels", coalesce("best.decay_no", lit(_DEFAULT_DECAY_NO)))
    predicted = greatest(level * coalesce("best.scale", lit(_DEFAULT_SCALE)), lit(0.0))
    return (
        weeks.filter(col("week_start").isin(list(week_starts)))
        .join(best_params, "week_start", "left")
        .select(
            "athlete_id",
            "week_start",
            "actual",
            "previous",
            predicted.alias("predicted"),
        )
    )


def _build_weekly_history(activities: DataFrame) -> DataFrame:
    """Build one row per active athlete and week, with the EWMA of prior weeks for each decay."""
    age, energy = col("age"), col("energy")
    lagged_energy = (
        weekly_energy(activities, ["athlete_id"])
        .withColumn("age", explode(sequence(lit(0), lit(HISTORY_WEEKS))))
        .withColumn("week_start", date_add("week_start", 7 * age))
    )
    levels = (
        zero_if_null(F.sum(when(age > 0, energy * F.pow(lit(decay), age - 1))))
        / sum(decay**lag for lag in range(HISTORY_WEEKS))
        for decay in _DECAY_GRID
    )
    weeks = lagged_energy.groupBy("athlete_id", "week_start").agg(
        bool_or(age.between(1, ACTIVE_WEEKS)).alias("is_active"),
        zero_if_null(F.sum(when(age == 0, energy))).alias("actual"),
        zero_if_null(F.sum(when(age == 1, energy))).alias("previous"),
        array(*levels).alias("levels"),
    )
    return weeks.filter("is_active").drop("is_active")


def _select_best_params(weeks: DataFrame, week_starts: Sequence[date]) -> DataFrame:
    """For each target week, select the decay and scale with the lowest error on earlier weeks."""
    param_cols = ["decay_no", "scale"]
    weekly_errors = (
        weeks.select(
            "week_start", "actual", posexplode("levels").alias("decay_no", "level")
        )
        .withColumn("scale", explode(lit(_SCALE_GRID)))
        .groupBy("week_start", *param_cols)
        .agg(F.sum(F.abs(col("actual") - col("scale") * col("level"))).alias("error"))
    )
    return (
        weekly_errors.withColumn("target", explode(lit(sorted(set(week_starts)))))
        .filter(col("week_start") < col("target"))
        .groupBy("target", *param_cols)
        .agg(F.round(F.sum("error"), 3).alias("error"))
        .groupBy(col("target").alias("week_start"))
        .agg(F.min(struct("error", *param_cols)).alias("best"))
    )
