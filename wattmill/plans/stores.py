"""Queries that write, maintain and audit the stores and their rollup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    get_json_object,
    json_object_keys,
    lit,
    map_keys,
    size,
)

from wattmill.core.scratch import checkpoint, create_scratch_folder
from wattmill.functions.arithmetic import zero_if_null
from wattmill.jobs import ingest, maintenance
from wattmill.jobs.rollups import WeeklyEnergy, WeeklyPowerZones
from wattmill.operators import audits, recordings, timeline
from wattmill.operators.distributions import LATEST_WEEK_LOOKBACK
from wattmill.operators.totals import records
from wattmill.plans.workspace import REPORT_AS_OF, new_sample_path, create_warehouse
from wattmill.schemas import (
    DOUBLE,
    LONG,
    OTHER_CHANNELS_COLUMN,
    STORED_CHANNEL_TYPES,
    struct,
)
from wattmill.sources import layouts, mixed
from wattmill.sources.tables import InputTables

_CHECKSUM_CHANNELS = ("time", "watts", "heartrate")
_DRIFTING_CHANNELS = dict.fromkeys(("time", "watts", "heartrate", "temp"), DOUBLE)


def sink_activities_json(spark: SparkSession, folder: str) -> DataFrame:
    """Insert all records as JSON twice to test idempotency, then read them with field counts."""
    activities = InputTables(spark, folder).activities
    store = create_warehouse(spark).records
    store.insert_missing(activities)
    store.insert_missing(activities)
    field_counts = store.lines().select(
        get_json_object("value", "$.id").cast(LONG).alias("id"),
        size(json_object_keys("value")).alias("field_count"),
    )
    return (
        store.read()
        .join(field_counts, "id")
        .select(
            "id",
            "athlete_id",
            "start_date",
            "start_date_local",
            "name",
            "kilojoules",
            "device_watts",
            "start_latlng",
            "map.summary_polyline",
            "field_count",
        )
    )


def scan_samples_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Export last week's samples partitioned by workout and read them back as one table."""
    tables = InputTables(spark, folder)
    root = create_scratch_folder(spark, "export")
    inputs = (tables.samples, tables.activities)
    recent = timeline.recent_samples(*inputs, LATEST_WEEK_LOOKBACK, REPORT_AS_OF)
    layouts.write_activity_partitions(recent, root)
    return layouts.read_activity_partitions(spark, root)


def sink_samples_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of every recording in the store after the landed bundles have replaced theirs."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark, samples=tables.samples)
    refetched = maintenance.replace_samples(warehouse, tables.bundles)
    totals = audits.compute_sample_totals(warehouse.samples.read(), *_CHECKSUM_CHANNELS)
    is_rewritten = col("bundle_id").isNotNull().alias("rewritten")
    joined = totals.join(refetched, "activity_id", "left")
    return joined.select(
        "activity_id", is_rewritten, *totals.drop("activity_id").columns
    )


def union_samples_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Write archived recordings with their inferred schemas and read them with a unified schema."""
    root = create_scratch_folder(spark, "recordings")
    validated = recordings.checked(InputTables(spark, folder).channel_files)
    parsed = recordings.typed(validated, _DRIFTING_CHANNELS)
    valid_recordings = parsed.filter(col("reason").isNull()).drop("body", "reason")
    mixed.write_with_inferred_types(valid_recordings, list(_DRIFTING_CHANNELS), root)
    return mixed.read_schema_groups(
        spark, root, struct(activity_id=LONG, **_DRIFTING_CHANNELS)
    )


def compact_sample_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact samples into partitions by workout start week and return totals per partition."""
    tables = InputTables(spark, folder)
    root = new_sample_path(spark)
    layouts.write_week_partitions(tables.samples, tables.activities, root)
    totals = audits.compute_sample_totals(
        layouts.read_week_partitions(spark, root),
        *_CHECKSUM_CHANNELS,
        by=["start_week"]
    )
    sums = (
        F.sum(name).alias(name)
        for name in totals.drop("start_week", "activity_id").columns
    )
    return totals.groupBy("start_week").agg(count("*").alias("activity_count"), *sums)


def upsert_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert landed records by id and return every stored record with its merge action."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark, tables.activities)
    upserted_ids = maintenance.merge_records(warehouse, tables.feed).select("id")
    existing = tables.activities.select("id", lit("replaced").alias("action"))
    actions = upserted_ids.join(existing, "id", "left").fillna({"action": "inserted"})
    stored = warehouse.records.read().select(
        "id", "athlete_id", "start_date", "name", "sport_type", "kilojoules"
    )
    return stored.join(actions, "id", "left").fillna({"action": "kept"})


def apply_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply deletions and compare each workout's record and sample count before and after."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark, tables.activities, tables.samples)
    maintenance.delete_workouts(warehouse, tables.deletions)
    combined = tables.deletions
    for flag_column, df in {
        "record_before": records(tables.activities),
        "record_after": records(warehouse.records.read()),
        "sample_before": tables.samples,
        "sample_after": warehouse.samples.read(),
    }.items():
        flagged = df.select("activity_id", lit(True).alias(flag_column))
        combined = combined.unionByName(flagged, allowMissingColumns=True)
    return combined.groupBy("activity_id").agg(
        F.min("deleted_at").alias("deleted_at"),
        (count("record_before") > 0).alias("had_record"),
        (count("record_after") > 0).alias("has_record"),
        count("sample_before").alias("samples_before"),
        count("sample_after").alias("samples_after"),
    )


def backfill_missing_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return samples from archived recordings for stored workouts that have none."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark, tables.activities, tables.samples)
    backfilled = maintenance.backfill_samples(warehouse, tables.channel_files)
    return recordings.in_landed_form(warehouse.samples.holding(backfilled))


def import_all_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Import recordings with all channels and return enriched samples for the full history."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark, tables.activities, tables.samples)
    maintenance.import_recordings(warehouse, tables.channel_files)
    timestamped = timeline.with_timestamps(
        warehouse.samples.read(), warehouse.records.read()
    )
    other_count = zero_if_null(array_size(map_keys(OTHER_CHANNELS_COLUMN))).alias(
        "other_count"
    )
    columns = (
        "activity_id",
        "ts",
        *STORED_CHANNEL_TYPES,
        other_count,
        "power_zone",
        "hr_zone",
    )
    return timeline.with_zones(timestamped).select(*columns)


def weekly_energy_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the weekly energy rollup before and after merging landed updates and deletions."""
    tables = InputTables(spark, folder)
    rollup = WeeklyEnergy(spark, create_scratch_folder(spark, "energy"))
    rollup.create(tables.activities)
    before = checkpoint(
        rollup.read().toDF(*rollup.group, "count_before", "energy_before")
    )
    rollup.merge(tables.feed, tables.deletions)
    after = rollup.read().toDF(*rollup.group, "count_after", "energy_after")
    joined = before.join(after, list(rollup.group), "full").fillna(
        0, ["count_before", "count_after"]
    )
    return joined.select(
        *rollup.group, "count_before", "count_after", "energy_before", "energy_after"
    )


def weekly_zones_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the power-zone rollup before and after merging refetched bundles and deletions."""
    tables = InputTables(spark, folder)
    rollup = WeeklyPowerZones(spark, create_scratch_folder(spark, "zones"))
    rollup.create(tables.samples, tables.activities)
    before = checkpoint(rollup.read().withColumnRenamed("seconds", "seconds_before"))
    rollup.merge(tables.bundles, tables.deletions, tables.activities)
    after = rollup.read().withColumnRenamed("seconds", "seconds_after")
    joined = before.join(after, list(rollup.group), "full")
    return joined.fillna(0, ["seconds_before", "seconds_after"])


def activity_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the monthly fill rate of each activity field."""
    return audits.profile_fields(InputTables(spark, folder).activities)


def cursor_miss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the backdated uploads, updates and deletions missed by the start-time ingest cursor."""
    tables = InputTables(spark, folder)
    cursor = ingest.get_cursor(tables.activities).scalar()
    return audits.find_cursor_misses(
        tables.activities, tables.feed, tables.deletions, cursor
    )


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned samples and activity records whose expected samples are missing."""
    tables = InputTables(spark, folder)
    return audits.find_integrity_violations(tables.samples, tables.activities)


def energy_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each workout's reported energy with the work computed from its power samples."""
    tables = InputTables(spark, folder)
    return audits.reconcile_energy(tables.samples, tables.activities)
