"""Impute energy for workouts without a power meter, using a model trained on measured workouts.

Energy is duration times power, so the model is log-linear. Residuals are added as offsets, first
per sport and then per athlete, and are shrunk towards 0 for groups with few training workouts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import checkpoint
from wattmill.functions.arithmetic import ColumnOrName, as_column, zero_if_null
from wattmill.functions.dates import timestamp_literal, week_start
from wattmill.functions.zones import MAX_HEARTRATE
from wattmill.models.linear import fill_with_means, fit_ridge
from wattmill.operators.totals import records

# An offset gets half its weight after this many training workouts.
_PRIOR_WORKOUTS = 2

# Keeps the estimate finite even for extreme input values.
_MAX_LOG_ENERGY = 50.0


def estimate_energy(
    activities: DataFrame, train_cutoff: datetime | None = None
) -> DataFrame:
    """Train on measured workouts (before ``train_cutoff``, if set) and predict energy for the rest.

    ``role`` is ``holdout`` for later measured workouts, which can be used for validation,
    ``missing`` for those without energy, and ``estimated`` where the source service estimated it.
    """
    features = _build_features()
    energy = col("kilojoules")
    is_measured = col("device_watts") & energy.isNotNull()
    is_before_cutoff = (
        col("start_date") < timestamp_literal(train_cutoff)
        if train_cutoff
        else lit(True)
    )
    role = (
        when(is_measured & is_before_cutoff, "training")
        .when(is_measured, "holdout")
        .when(energy.isNull(), "missing")
        .otherwise("estimated")
    )
    workouts = records(
        activities,
        "athlete_id",
        coalesce("sport_type", lit("")).alias("sport"),
        role.alias("role"),
        "kilojoules",
        log1p(greatest(energy, lit(0))).alias("log_energy"),
        *(value.alias(name) for name, value in features.items()),
    )
    is_training = col("role") == "training"
    feature_names = list(features)
    model = fit_ridge(
        fill_with_means(workouts.filter(is_training), feature_names),
        "log_energy",
        feature_names,
    )

    predicted = lit(None).cast("double")
    if model is not None:
        workouts = workouts.withColumn("estimate", model.predict())
        for group_key in ("sport", "athlete_id"):
            workouts = _with_group_offset(workouts, is_training, group_key)
        predicted = expm1(least(greatest("estimate", lit(0)), lit(_MAX_LOG_ENERGY)))
    non_training = workouts.filter(~is_training)
    return non_training.select(
        "activity_id", "role", "kilojoules", predicted.alias("predicted")
    )


def impute_weekly_energy(activities: DataFrame) -> DataFrame:
    """Sum each athlete's weekly energy, using predictions for workouts that report none."""
    estimates = estimate_energy(activities).filter(col("role") == "missing")
    week = week_start("start_date").alias("week_start")
    return (
        records(activities, "athlete_id", week, "kilojoules")
        .join(estimates.select("activity_id", "predicted"), "activity_id", "left")
        .groupBy("athlete_id", "week_start")
        .agg(
            count("*").alias("activity_count"),
            count("predicted").alias("estimated_count"),
            F.sum("kilojoules").alias("reported_energy"),
            F.sum(coalesce("kilojoules", "predicted")).alias("energy"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build the energy model's feature expressions without using any power fields."""

    def positive_or_null(value: ColumnOrName) -> Column:
        return when(as_column(value) > 0, as_column(value))

    # Elapsed time is the last fallback, because it keeps counting when a device is left running.
    seconds = coalesce(
        positive_or_null("moving_time"),
        positive_or_null(try_divide("distance", "average_speed")),
        positive_or_null("elapsed_time"),
    )
    avg_hr = col("average_heartrate")
    return {
        "log_seconds": log(seconds),
        "log_speed": log1p(positive_or_null("distance") / seconds),
        "log_climb_rate": log1p(60 * col("total_elevation_gain") / seconds),
        "pulse": when(avg_hr.between(1, MAX_HEARTRATE), avg_hr),
    }


def _with_group_offset(
    workouts: DataFrame, is_training: Column, group_key: str
) -> DataFrame:
    residual = col("log_energy") - col("estimate")
    offset = (F.sum(residual) / (count("*") + _PRIOR_WORKOUTS)).alias("offset")
    offsets = checkpoint(workouts.filter(is_training).groupBy(group_key).agg(offset))
    joined = lookup_join(workouts, offsets, [group_key], "left")
    return joined.withColumn("estimate", col("estimate") + zero_if_null("offset")).drop(
        "offset"
    )
