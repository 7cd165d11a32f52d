"""Tests that the shuffle and sort cost of sample store writes scales with activities, not samples."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tests.effort import measure_resource_usage
from tests.rows import (
    make_activity,
    make_bundle,
    make_delivery,
    make_dataframe,
    make_payload,
    utc,
    values,
)
from wattmill import schemas
from wattmill.core import files
from wattmill.core.folding import pack_rows, unpack_rows
from wattmill.jobs import reports
from wattmill.jobs.rollups import WeekArchive
from wattmill.sources.warehouse import Warehouse

SECONDS = 20_000


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def samples(spark):
    """Return synthetic, interleaved samples for activities 0 to 2."""
    columns = ("id % 3 AS activity_id", "id div 3 AS time", "100L AS watts")
    return spark.range(3 * SECONDS).selectExpr(*columns).to(schemas.SAMPLE_SCHEMA)


@pytest.fixture
def activities(spark):
    days = ["2025-01-07", "2025-01-08", "2025-01-14"]
    return make_dataframe(
        spark,
        schemas.ACTIVITY_SCHEMA,
        [make_activity(key, day) for key, day in enumerate(days)],
    )


@pytest.fixture
def refetch(spark):
    readings = {"time": list(range(SECONDS)), "watts": [7] * SECONDS}
    return make_dataframe(spark, schemas.BUNDLE_SCHEMA, [make_bundle(1, 1, **readings)])


def get_sample_counts(warehouse):
    return values(warehouse.samples.read().groupBy("activity_id", "watts").count())


def test_pack_unpack_round_trip_preserves_rows(spark):
    df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "CASE WHEN id % 500 = 0 THEN id WHEN id % 5 > 0 THEN id % 2 END AS key",
        "id AS time",
        "if(id % 7 > 0, id / 3, NULL) AS watts",
        "if(id % 11 > 0, id % 2 = 0, NULL) AS moving",
        "if(id % 3 > 0, array(id / 7, NULL), NULL) AS point",
        "if(id % 4 > 0, map('gear', string(id)), NULL) AS other",
    )
    packed_df = pack_rows(df, df.columns[1:])
    assert packed_df.count() < 200
    unpacked_df = unpack_rows(packed_df.sortWithinPartitions("time"), df.columns[1:])
    assert unpacked_df.orderBy("time").collect() == df.collect()


def test_session_config_is_restored_after_last_overlapping_write(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    first_write, second_write = (files.writing_in_given_order(spark) for _ in range(2))
    first_write.__enter__()
    with second_write:
        first_write.__exit__(None, None, None)
        assert spark.conf.get(config_key) != original_value
    assert spark.conf.get(config_key) == original_value


def test_initial_load_packs_samples_before_joining_activities(
    spark, warehouse, activities, samples, at_scale
):
    assert (
        measure_resource_usage(
            spark, lambda: warehouse.load(activities, samples)
        ).shuffled_rows
        < 500
    )
    weekly_counts_df = (
        warehouse.samples.filed().groupBy(col("week").cast("string")).count()
    )
    assert values(weekly_counts_df) == [
        ("2025-01-06", 2 * SECONDS),
        ("2025-01-13", SECONDS),
    ]


def test_upsert_memory_does_not_grow_with_store_size(spark, tmp_path):
    def measure_upsert_memory(sample_count):
        store = Warehouse(spark, str(tmp_path / str(sample_count))).samples
        df = spark.range(sample_count).selectExpr(
            "id % 50 AS activity_id", "id % 1000 AS time"
        )
        store.append(df.withColumn("start_date", lit(utc("2025-01-07"))))
        usage = measure_resource_usage(spark, lambda: store.upsert(df.limit(1)))
        assert store.read().count() == sample_count - sample_count // 50 + 1
        return usage.stage_memory

    assert measure_upsert_memory(2_000_000) < measure_upsert_memory(20_000) + (32 << 20)


def test_archive_aggregates_samples_before_shuffle(
    spark, warehouse, activities, samples, at_scale
):
    warehouse.load(activities, samples)
    assert (
        measure_resource_usage(spark, WeekArchive(warehouse).update).shuffled_rows
        < 2_000
    )
    assert values(warehouse.reports.archived(), "seconds") == [
        (SECONDS,),
        (2 * SECONDS,),
    ]


def test_daily_refresh_does_not_shuffle_individual_samples(
    spark, warehouse, activities, samples, refetch, at_scale
):
    warehouse.load(activities, samples)
    feed_df = make_dataframe(
        spark,
        schemas.DELIVERY_SCHEMA,
        [make_delivery(1, 1, make_payload("2025-01-21"))],
    )
    saved_reports = {}

    def run_daily_refresh():
        saved_reports.update(
            reports.refresh(warehouse, feed_df, refetch, as_of=utc("2025-01-22"))
        )

    assert measure_resource_usage(spark, run_daily_refresh).shuffled_rows < 2_000
    assert get_sample_counts(warehouse) == [
        (0, 100, SECONDS),
        (1, 7, SECONDS),
        (2, 100, SECONDS),
    ]
    assert values(saved_reports["latest_week"], "seconds") == [(SECONDS,)]


def test_daily_refresh_shuffle_does_not_grow_with_store_size(
    spark, tmp_path, activities, refetch, at_scale
):
    feed_df = make_dataframe(
        spark,
        schemas.DELIVERY_SCHEMA,
        [make_delivery(1, 1, make_payload("2025-01-21"))],
    )

    def measure_shuffle_bytes(retained_count):
        warehouse = Warehouse(spark, str(tmp_path / str(retained_count)))
        columns = (
            "bigint(id < 0) AS activity_id",
            "id % 1000 AS time",
            "rand(0) AS altitude",
        )
        warehouse.load(
            activities, spark.range(-100, retained_count).selectExpr(*columns)
        )
        usage = measure_resource_usage(
            spark,
            lambda: reports.refresh(
                warehouse, feed_df, refetch, as_of=utc("2025-01-22")
            ),
        )
        assert get_sample_counts(warehouse) == [
            (0, None, retained_count),
            (1, 7, SECONDS),
        ]
        return usage.shuffled_bytes

    assert measure_shuffle_bytes(100_000) < measure_shuffle_bytes(1_000) + 20_000


def test_delete_does_not_shuffle_retained_records(spark, warehouse, at_scale):
    warehouse.records.append(
        spark.range(5_000).withColumn("start_date", lit(utc("2025-01-07")))
    )
    assert (
        measure_resource_usage(
            spark, lambda: warehouse.records.delete(spark.range(3))
        ).shuffled_rows
        < 500
    )
    assert values(warehouse.records.read(), "id") == [(key,) for key in range(3, 5_000)]


def test_pack_rows_compresses_evenly_spaced_times(spark):
    df = spark.range(0, SECONDS, numPartitions=1).selectExpr("1 AS key", "id AS time")
    [packed_bytes] = pack_rows(df, ["time"]).agg(F.sum(length("_fold"))).first()
    assert packed_bytes < SECONDS / 4


def test_pack_unpack_round_trip_preserves_extreme_values(spark):
    df = spark.range(0, 101, numPartitions=1).selectExpr(
        "1 AS key",
        f"if(id % 2 = 0, {2**63 - 1}L, {-(2**63)}L) AS time",
        "double(array('NaN', '-0.0', '-Infinity', '4.9E-324')[id % 4]) AS watts",
    )
    unpacked_df = unpack_rows(pack_rows(df, ["time", "watts"]), ["time", "watts"])
    assert repr(unpacked_df.collect()) == repr(df.collect())
