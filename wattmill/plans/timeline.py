"""Timeline queries for workouts and samples: sample enrichment and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattmill.functions import dates
from wattmill.functions.zones import HEART_RATE, POWER, Zones
from wattmill.jobs.reports import PUBLISHED_LOOKBACK_WEEKS
from wattmill.operators import audits, timeline
from wattmill.plans.workspace import REPORT_AS_OF
from wattmill.sources.tables import InputTables


def week_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workout with the Monday of its reporting week."""
    week_start_col = dates.week_start("start_date").alias("week_start")
    return InputTables(spark, folder).activities.select(
        "id", "start_date", week_start_col
    )


def lookback_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workout with the published lookback cutoff as of its start time."""
    cutoff = dates.lookback_cutoff(col("start_date"), PUBLISHED_LOOKBACK_WEEKS).alias(
        "cutoff"
    )
    return InputTables(spark, folder).activities.select("id", "start_date", cutoff)


def filter_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the workouts within the published lookback window."""
    activities = InputTables(spark, folder).activities
    recent_df = timeline.filter_recent(
        activities, PUBLISHED_LOOKBACK_WEEKS, REPORT_AS_OF
    )
    return recent_df.select("id", "athlete_id", "start_date", "kilojoules")


def join_samples_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Add the workout start time to each sample, or null if there is no matching record."""
    tables = InputTables(spark, folder)
    return timeline.with_start_date(tables.samples, tables.activities, how="left")


def project_sample_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp and all channels of each sample that has a workout record."""
    tables = InputTables(spark, folder)
    return timeline.with_timestamps(tables.samples, tables.activities)


def sample_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp of each sample that has a workout record."""
    return project_sample_columns(spark, folder).select("activity_id", "time", "ts")


def power_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the power zone of each sample."""
    return _assign_zones(InputTables(spark, folder).samples, POWER)


def hr_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heart-rate zone of each sample."""
    return _assign_zones(InputTables(spark, folder).samples, HEART_RATE)


def enriched_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last year's samples with their timestamp, power zone and heart-rate zone."""
    tables = InputTables(spark, folder)
    return timeline.enrich_samples(
        tables.samples, tables.activities, as_of=REPORT_AS_OF
    )


def filter_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enriched samples that count towards the power histogram."""
    countable_df = timeline.filter_countable_samples(
        enriched_samples(spark, folder), POWER
    )
    return countable_df.select("ts", "activity_id", "watts", "power_zone")


def seconds_to_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each workout's recorded duration, counting one second per sample."""
    totals = audits.compute_sample_totals(InputTables(spark, folder).samples).toDF(
        "activity_id", "seconds"
    )
    return totals.withColumn("hours", dates.seconds_to_hours("seconds"))


def sort_samples_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Assign global row numbers to the samples of all workouts, ordered by timestamp."""
    samples = project_sample_columns(spark, folder)
    return timeline.with_row_number(
        samples.select("ts", "activity_id", "watts", "heartrate")
    )


def _assign_zones(samples: DataFrame, zones: Zones) -> DataFrame:
    indexed_df = samples.select(
        "activity_id", "time", zones.channel, zones.index().alias("zone_idx")
    )
    return timeline.with_zones(indexed_df, [zones])
