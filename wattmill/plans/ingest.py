"""Queries that read and validate landed data and run the batch ingest scenarios."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit

from wattmill.core.scratch import checkpoint
from wattmill.core.session import run_concurrently
from wattmill.functions.arithmetic import zero_if_null
from wattmill.jobs import ingest
from wattmill.operators import audits, bundles, feed, recordings
from wattmill.plans.workspace import create_warehouse
from wattmill.sources.tables import InputTables
from wattmill.sources.warehouse import Warehouse

# In the restart scenario, the first run writes records only for workouts starting before this time.
RESTART_AT = datetime(2025, 6, 30, tzinfo=UTC)


def scan_activities_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse well-formed deliveries into typed rows with nested fields and UTC and local times."""
    deliveries = feed.with_record(feed.filter_readable(InputTables(spark, folder).feed))
    return deliveries.select("delivery_id", "record.*").select(
        "delivery_id",
        col("id").alias("record_id"),
        col("athlete.id").alias("owner_id"),
        "start_date",
        "start_date_local",
        "name",
        "sport_type",
        "kilojoules",
        "elapsed_time",
        "device_watts",
        get("start_latlng", 0).alias("start_lat"),
        get("start_latlng", 1).alias("start_lng"),
        "map.summary_polyline",
    )


def channels_to_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid bundles into samples and quarantine those with mismatched channel lengths."""
    raw_bundles = InputTables(spark, folder).bundles
    create_warehouse(spark).rejected_bundles.insert_missing(bundles.ragged(raw_bundles))
    samples = bundles.readings(raw_bundles)
    return samples.select("bundle_id", "pos", *samples.drop("bundle_id", "pos").columns)


def validate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's validation status and quarantine malformed deliveries."""
    raw_feed = InputTables(spark, folder).feed
    quarantine = create_warehouse(spark).rejected_deliveries
    statuses, _ = run_concurrently(
        spark,
        lambda: feed.statuses(raw_feed),
        lambda: quarantine.insert_missing(feed.unreadable(raw_feed)),
    )
    return statuses


def validate_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Check each bundle's channel lengths and time ordering, and quarantine length mismatches."""
    raw_bundles = InputTables(spark, folder).bundles
    create_warehouse(spark).rejected_bundles.insert_missing(bundles.ragged(raw_bundles))
    return bundles.statuses(raw_bundles)


def channel_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the channels in archived recordings and report numeric type drift."""
    return recordings.inventory(InputTables(spark, folder).channel_files)


def activity_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change history of each workout in the feed, with a validity period per version."""
    return feed.build_version_history(InputTables(spark, folder).feed)


def ingest_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cursor timestamp after which the next ingest resumes."""
    return ingest.get_cursor(InputTables(spark, folder).activities)


def source_activity_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each landed workout that starts after the cursor."""
    tables = InputTables(spark, folder)
    pending = ingest.filter_after_cursor(tables.feed, tables.activities)
    return feed.to_activities(pending, feed.EDITABLE_FIELDS)


def source_activity_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid bundle for each landed workout that starts after the cursor."""
    tables = InputTables(spark, folder)
    pending = ingest.filter_after_cursor(tables.feed, tables.activities)
    bundle_ids = bundles.current_ids(tables.bundles).join(
        pending, "activity_id", "left_semi"
    )
    return bundles.chosen(tables.bundles, bundle_ids).drop("landed_at")


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily incremental ingest and return all stored records with their sample totals."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark, tables.activities, tables.samples)
    ingested = ingest.ingest(warehouse, tables.feed, tables.bundles).due
    stored = audits.with_sample_totals(
        warehouse.records.read(), warehouse.samples.read(), "watts"
    )
    join_condition = col("id") == col("activity_id")
    return stored.join(ingested.select("activity_id"), join_condition, "left").select(
        "id",
        "athlete_id",
        "start_date",
        "kilojoules",
        col("activity_id").isNotNull().alias("ingested"),
        "sample_count",
        "watts_sum",
    )


def ingest_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of both stores and return all records with their sample totals."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark)
    ingest.ingest(warehouse, tables.feed, tables.bundles)
    stored = warehouse.records.read().select(
        "id",
        "athlete_id",
        "start_date",
        "start_date_local",
        "name",
        "sport_type",
        "kilojoules",
    )
    return audits.with_sample_totals(
        stored, warehouse.samples.read(), "watts", "heartrate"
    )


def ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interrupted ingest and summarize the stores before and after recovery."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark)
    first_run = ingest.Increment.find(warehouse, tables.feed, tables.bundles)
    first_run.write_samples()
    first_run.write_records(before=RESTART_AT)
    stopped_state = checkpoint(_summarize_store_state(warehouse, "stopped"))
    ingest.ingest(warehouse, tables.feed, tables.bundles)
    return stopped_state.union(_summarize_store_state(warehouse, "resumed"))


def ingest_per_athlete(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily ingest with per-athlete cursors and return ingested counts and cursors."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark, tables.activities)
    ingested = ingest.ingest(
        warehouse, tables.feed, tables.bundles, per_athlete=True
    ).due
    written = warehouse.records.read().join(
        ingested, col("id") == col("activity_id"), "left_semi"
    )
    ingested_totals = audits.with_sample_totals(
        written, warehouse.samples.read()
    ).select("athlete_id", col("start_date").alias("ingested_start"), "sample_count")
    cursor_before = ingest.cursor_or_default(F.max("start_date"))
    return (
        ingested_totals.unionByName(
            tables.activities.select("athlete_id", "start_date"), True
        )
        .unionByName(tables.feed.select("athlete_id"), True)
        .groupBy("athlete_id")
        .agg(
            cursor_before.alias("cursor_before"),
            count("ingested_start").alias("ingested_count"),
            zero_if_null(F.sum("sample_count")).alias("sample_count"),
            coalesce(F.max("ingested_start"), cursor_before).alias("cursor_after"),
        )
    )


def _summarize_store_state(warehouse: Warehouse, phase: str) -> DataFrame:
    state = audits.summarize_sample_coverage(
        warehouse.samples.read(), warehouse.records.read()
    )
    cursor = ingest.cursor_or_default("newest_start").alias("cursor_ts")
    return state.select(
        lit(phase).alias("phase"), cursor, *state.drop("newest_start").columns
    )
