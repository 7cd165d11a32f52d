"""Queries for each athlete's training volume and intensity."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.jobs.reports import PUBLISHED_LOOKBACK_WEEKS
from wattmill.operators import (
    energy,
    estimates,
    grouping,
    intensity,
    personal_zones,
    routes,
)
from wattmill.sources.tables import InputTables


def local_week_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly energy in each athlete's local time with the UTC weeks used in reports."""
    return energy.compare_local_and_utc_weeks(InputTables(spark, folder).activities)


def energy_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate weekly energy by sport and by measured or estimated power, with subtotals."""
    return energy.compute_breakdown(InputTables(spark, folder).activities)


def weekly_energy_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap-filled weekly energy per athlete, with a four-week mean, running total and streaks."""
    return energy.compute_weekly_trend(InputTables(spark, folder).activities)


def weekly_energy_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each week's active athletes by energy."""
    return energy.rank_weekly_energy(InputTables(spark, folder).activities)


def fitness_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each athlete's daily long-term and short-term training load."""
    return energy.compute_training_load(InputTables(spark, folder).activities)


def overlapping_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Group each athlete's workouts that overlap in time and select one per group to count."""
    return grouping.group_overlapping_workouts(InputTables(spark, folder).activities)


def repeat_route_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group workouts by repeated route and compare each workout's energy with the route mean."""
    return grouping.group_repeated_routes(InputTables(spark, folder).activities)


def route_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Build a heatmap of training locations and energy on a 0.001-degree grid."""
    return routes.build_heatmap(InputTables(spark, folder).activities)


def personal_zone_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly hours per zone using each athlete's zone scheme in effect at the time."""
    tables = InputTables(spark, folder)
    return personal_zones.compute_zone_hours(
        tables.samples, tables.activities, tables.zone_schemes
    )


def three_zone_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each athlete's weekly time in three heart-rate bands and classify the pattern."""
    tables = InputTables(spark, folder)
    return intensity.classify_training_patterns(tables.samples, tables.activities)


def peak_week_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the power distribution for each athlete's three highest-energy weeks."""
    tables = InputTables(spark, folder)
    return intensity.compute_peak_week_distributions(tables.samples, tables.activities)


def zone_energy_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each athlete's time in each power zone with their weekly energy."""
    tables = InputTables(spark, folder)
    return intensity.compute_zone_energy_correlations(tables.samples, tables.activities)


def activity_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seconds spent in each power and heart-rate zone per workout."""
    tables = InputTables(spark, folder)
    return intensity.summarize_workout_zones(tables.samples, tables.activities)


def weekly_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly percentiles of power and heart rate across all athletes."""
    tables = InputTables(spark, folder)
    return estimates.estimate_weekly_quantiles(tables.samples, tables.activities)


def active_athletes_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct athlete count for each reporting week and its lookback window."""
    return estimates.estimate_active_athletes(
        InputTables(spark, folder).activities, PUBLISHED_LOOKBACK_WEEKS
    )


def zone_time_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the time in each zone from a 5% sample of the readings."""
    return estimates.estimate_zone_time(InputTables(spark, folder).samples)
