"""Tests for batch ingestion and stored rollups: idempotency, failure recovery and invalid input."""

from datetime import date

import pytest

from tests.rows import (
    DEFAULT_LANDED_AT,
    make_activity,
    make_bundle,
    make_delivery,
    make_dataframe,
    make_payload,
    sample,
    values,
)
from wattmill import schemas
from wattmill.jobs.ingest import Increment, ingest
from wattmill.jobs.rollups import WeeklyEnergy, WeeklyPowerZones
from wattmill.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture(scope="module")
def feed(spark):
    # Synthetic deliveries; the fifth payload is intentionally truncated.
    rows = [
        make_delivery(1, 10, make_payload("2024-01-01")),
        make_delivery(2, 11, make_payload("2024-02-01", kilojoules=1)),
        make_delivery(3, 12, make_payload("2024-03-01", kilojoules=2)),
        make_delivery(4, 13, make_payload("2024-04-01")),
        make_delivery(5, 12, '{"start_date":"2024-'),
        make_delivery(6, 14, make_payload("2024-01-15")),
    ]
    return make_dataframe(spark, schemas.DELIVERY_SCHEMA, rows)


@pytest.fixture(scope="module")
def bundles(spark):
    rows = [
        make_bundle(key, key, time=[0, 1], watts=[key, None])
        for key in (10, 11, 12, 14)
    ]
    return make_dataframe(
        spark,
        schemas.BUNDLE_SCHEMA,
        [*rows, make_bundle(13, 13, time=[0, 1], watts=[5])],
    )


def get_stored_ids(warehouse):
    records_df = warehouse.records.read()
    samples_df = warehouse.samples.read()
    return [key for key, in values(records_df, "id")], [
        key for key, in values(samples_df, "activity_id")
    ]


def test_rerun_does_not_rewrite_files_or_duplicate_rejected_rows(
    warehouse, feed, bundles
):
    ingest(warehouse, feed, bundles)
    stores = (warehouse.records, warehouse.samples)
    files_before = [sorted(store.read().inputFiles()) for store in stores]
    assert ingest(warehouse, feed, bundles).due.isEmpty()

    assert [sorted(store.read().inputFiles()) for store in stores] == files_before
    assert get_stored_ids(warehouse) == ([11, 12, 14], [11, 11, 12, 12, 14, 14])
    rejected_df = warehouse.rejected_deliveries.read()
    assert values(rejected_df, "payload", "reason") == [
        ('{"start_date":"2024-', "malformed")
    ]
    assert values(warehouse.rejected_bundles.read(), "bundle_id", "reason") == [
        (13, "ragged")
    ]
    assert values(warehouse.held_back.read(), "activity_id") == [(13,)]


def test_ingest_recovers_from_interruption_after_sample_write(warehouse, feed, bundles):
    Increment.find(warehouse, feed, bundles).write_samples()
    assert get_stored_ids(warehouse) == ([], [11, 11, 12, 12, 14, 14])
    ingest(warehouse, feed, bundles)
    assert get_stored_ids(warehouse) == ([11, 12, 14], [11, 11, 12, 12, 14, 14])


def test_records_are_not_committed_if_sample_write_fails(
    warehouse, feed, bundles, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Increment, "write_samples", lambda _: 1 / 0)
        ingest(warehouse, feed, bundles)
    assert get_stored_ids(warehouse) == ([], [])
    ingest(warehouse, feed, bundles)
    assert get_stored_ids(warehouse) == ([11, 12, 14], [11, 11, 12, 12, 14, 14])


def test_ingest_fails_on_corrupt_store(warehouse, feed, bundles, tmp_path):
    segment_dir = tmp_path / "activities" / "month=2025-01-01" / "segment=1"
    segment_dir.mkdir(parents=True)
    # Synthetic, intentionally truncated record.
    (segment_dir / "part-0.json").write_text('{"id":1,"start_date":"2025-')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        ingest(warehouse, feed, bundles)
    assert warehouse.samples.read().isEmpty()


def test_weekly_energy_merge_is_idempotent(spark, tmp_path):
    table = WeeklyEnergy(spark, str(tmp_path))
    history = [
        make_activity(key, f"2025-01-{day}", 10.0)
        for key, day in enumerate((13, 20, 27, 28))
    ]
    table.create(make_dataframe(spark, schemas.ACTIVITY_SCHEMA, history))
    updates_df = make_dataframe(
        spark,
        schemas.DELIVERY_SCHEMA,
        [make_delivery(1, 0, make_payload("2025-01-21", kilojoules=5))],
    )
    deletions_df = make_dataframe(
        spark,
        schemas.DELETION_SCHEMA,
        [{"activity_id": 3, "deleted_at": DEFAULT_LANDED_AT}] * 2,
    )
    for _ in range(2):
        table.merge(updates_df, deletions_df)
        expected = [(1, date(2025, 1, 20), 2, 15.0), (1, date(2025, 1, 27), 1, 10.0)]
        assert values(table.read()) == expected


def test_weekly_power_zones_merge_is_idempotent(spark, tmp_path):
    table = WeeklyPowerZones(spark, str(tmp_path))
    activities_df = make_dataframe(
        spark,
        schemas.ACTIVITY_SCHEMA,
        [make_activity(key, "2025-01-13") for key in range(3)],
    )
    samples = [sample(0, 0, 100), sample(1, 0, 200), sample(2, 0, 400)]
    table.create(make_dataframe(spark, schemas.SAMPLE_SCHEMA, samples), activities_df)
    refetched_df = make_dataframe(
        spark, schemas.BUNDLE_SCHEMA, [make_bundle(1, 1, time=[0, 1], watts=[100, 250])]
    )
    deletions_df = make_dataframe(
        spark,
        schemas.DELETION_SCHEMA,
        [{"activity_id": 2, "deleted_at": DEFAULT_LANDED_AT}],
    )
    for _ in range(2):
        table.merge(refetched_df, deletions_df, activities_df)
        assert values(table.read(), "zone_idx", "seconds") == [(1, 2), (4, 1)]
