"""Queries for curve fitting, predictions and training recommendations."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattmill.models import (
    advice,
    clusters,
    curves,
    effects,
    forecast,
    heart_rate,
    imputation,
    robust,
)
from wattmill.sources.tables import InputTables

# Models are trained on workouts before this timestamp and evaluated on later ones.
TRAINING_CUTOFF = datetime(2025, 5, 19, tzinfo=UTC)
FORECAST_WEEKS = (
    date(2025, 5, 26),
    date(2025, 6, 2),
    date(2025, 6, 9),
    date(2025, 6, 16),
)


def temperature_normalized_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each athlete's monthly curve of heart rate against power, at 20 and 30 degrees."""
    tables = InputTables(spark, folder)
    return curves.fit_monthly_curves(tables.samples, tables.activities)


def performance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate heart rate at 200 watts and 20 degrees for each athlete and week."""
    tables = InputTables(spark, folder)
    return curves.performance_trend(tables.samples, tables.activities)


def robust_power_hr_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each athlete's heart rate on power and temperature with outlier-robust Huber loss."""
    tables = InputTables(spark, folder)
    return robust.fit_huber(tables.samples, tables.activities)


def weekly_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training week to one of four clusters by power distribution."""
    tables = InputTables(spark, folder)
    return clusters.cluster_weekly_patterns(tables.samples, tables.activities)


def heart_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual heart rate for each minute of the holdout workouts."""
    tables = InputTables(spark, folder)
    return heart_rate.score_later_workouts(
        tables.samples, tables.activities, TRAINING_CUTOFF
    )


def impute_missing_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate energy for every workout outside the training set."""
    return imputation.estimate_energy(
        InputTables(spark, folder).activities, TRAINING_CUTOFF
    )


def weekly_energy_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each athlete's weekly energy, imputing missing workout values."""
    return imputation.impute_weekly_energy(InputTables(spark, folder).activities)


def weekly_energy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest one-week-ahead energy forecasts for each active athlete over four weeks."""
    return forecast.forecast_weeks(
        InputTables(spark, folder).activities, FORECAST_WEEKS
    )


def energy_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Regress weekly energy on workout count, duration, intensity, commutes and indoor training."""
    return effects.regress_weekly_energy(InputTables(spark, folder).activities)


def distribution_response(spark: SparkSession, folder: str) -> DataFrame:
    """Regress next month's power per heartbeat on monthly power distribution and volume."""
    tables = InputTables(spark, folder)
    return effects.regress_next_month_efficiency(tables.samples, tables.activities)


def best_distribution_for_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the weekly power distribution that maximizes expected improvement per athlete."""
    tables = InputTables(spark, folder)
    return advice.for_performance(tables.samples, tables.activities)


def best_distribution_for_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend each athlete's weekly power distribution to maximize expected sustained energy."""
    tables = InputTables(spark, folder)
    return advice.for_energy(tables.samples, tables.activities)
