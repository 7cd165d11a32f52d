"""Data quality and performance queries over per-second recordings."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.operators import cardio, power, signals
from wattmill.sources.tables import InputTables


def recording_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each recording's deviation from 1 Hz sampling and how often its sensors fail."""
    return signals.compute_quality_metrics(InputTables(spark, folder).samples)


def resample_to_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Resample recordings to one row per second, forward-filling gaps of up to ten seconds."""
    return signals.resample(InputTables(spark, folder).samples)


def time_weighted_zone_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly heart-rate zone hours from elapsed time rather than row counts."""
    tables = InputTables(spark, folder)
    return signals.compute_time_weighted_zone_hours(tables.samples, tables.activities)


def chart_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each recording to at most 100 chart points, preserving power peaks."""
    return signals.downsample_for_chart(InputTables(spark, folder).samples)


def power_duration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each athlete's best mean power over 5 seconds and over 1, 5 and 20 minutes."""
    tables = InputTables(spark, folder)
    return power.compute_duration_curve(tables.samples, tables.activities)


def suggested_power_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest power zones per athlete from a threshold based on their best 20-minute power."""
    tables = InputTables(spark, folder)
    return power.suggest_zones(tables.samples, tables.activities)


def power_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find the workouts in which an athlete set a personal best for five-minute power."""
    tables = InputTables(spark, folder)
    return power.find_personal_bests(tables.samples, tables.activities)


def weighted_power(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each workout's weighted mean power, which emphasizes surges over steady riding."""
    return power.compute_weighted_power(InputTables(spark, folder).samples)


def hard_efforts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the high-intensity intervals in each recording and the rest periods between them."""
    return power.hard_efforts(InputTables(spark, folder).samples)


def power_hr_zone_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate power zones against heart-rate zones for each athlete."""
    tables = InputTables(spark, folder)
    return cardio.compute_zone_matrix(tables.samples, tables.activities)


def power_hr_temperature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each athlete's observed heart rate by power zone and temperature."""
    tables = InputTables(spark, folder)
    return cardio.summarize_hr_by_temperature(tables.samples, tables.activities)


def aerobic_decoupling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the decline in power per heartbeat between the two halves of each workout."""
    return cardio.compute_decoupling(InputTables(spark, folder).samples)


def heart_rate_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each athlete's heart rate with their power at lags of up to one minute."""
    tables = InputTables(spark, folder)
    return cardio.compute_lag_correlations(tables.samples, tables.activities)
