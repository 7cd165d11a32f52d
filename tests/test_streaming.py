"""Tests for streaming jobs: intermediate results, late and out-of-order data, and batch replay."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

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
from wattmill.core.scratch import create_scratch_folder
from wattmill.sources.warehouse import Warehouse
from wattmill.streaming.ingest import IngestStream
from wattmill.streaming.landing import (
    LandingZone,
    compute_quantile_boundaries,
    split_by_boundaries,
)
from wattmill.streaming.late_uploads import LateUploadStream
from wattmill.streaming.pairing import PairingStream
from wattmill.streaming.stretches import SessionizationStream
from wattmill.streaming.weekly import (
    LiveZonesStream,
    PooledReportStream,
    WeeklyEnergyStream,
    WeeklyZonesStream,
)


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landed feed"), schemas.DELIVERY_SCHEMA)


@pytest.fixture
def bundles(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landed bundles"), schemas.BUNDLE_SCHEMA)


@pytest.fixture
def samples(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landed samples"), schemas.SAMPLE_SCHEMA)


@pytest.fixture
def activities(spark):
    return make_dataframe(
        spark, schemas.ACTIVITY_SCHEMA, [make_activity(1, "2025-01-06")]
    )


def write_to_landing(landing, *rows):
    landing.add(make_dataframe(landing.spark, landing.schema, rows).coalesce(1))


def replay_last_batch(job, root):
    """Rerun the job as if it had crashed after writing its last batch but before committing it."""
    for commits_dir in root.rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    job.run()


def test_quantile_splits_contain_every_row_once_in_order(spark):
    df = spark.range(30).selectExpr("if(id % 10 > 0, id DIV 4, NULL) AS at")
    splits = [
        values(split)
        for split in split_by_boundaries(
            df, "at", compute_quantile_boundaries(df, "at", 3)
        )
    ]
    assert all(splits)
    assert splits[2][:3] + splits[0] + splits[1] + splits[2][3:] == values(df)


def test_ingest_waits_for_record_and_bundle_and_ignores_stale_versions(
    spark, feed, bundles, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    job = IngestStream(warehouse, feed, bundles)

    def read_stored_rows():
        records_df = warehouse.records.read()
        samples_df = warehouse.samples.read()
        return values(records_df, "id", "name"), values(
            samples_df, "activity_id", "watts"
        )

    write_to_landing(
        feed,
        make_delivery(5, 1, make_payload("2020-01-01", name="new")),
        make_delivery(6, 1, ""),
    )
    write_to_landing(
        bundles, make_bundle(5, 2, watts=[25]), make_bundle(6, 2, watts=[26], time=[])
    )
    job.run()
    assert read_stored_rows() == ([], [])

    write_to_landing(
        feed,
        *(
            make_delivery(key, key, make_payload("2025-01-01", name="old"))
            for key in (1, 2)
        ),
    )
    write_to_landing(
        bundles, make_bundle(1, 1, watts=[11]), make_bundle(2, 2, watts=[22])
    )
    job.run()
    replay_last_batch(job, tmp_path)
    assert read_stored_rows() == ([(1, "new"), (2, "old")], [(1, 11), (2, 25)])

    sample_files = warehouse.samples.read().inputFiles()
    write_to_landing(
        feed, make_delivery(7, 2, make_payload("2025-01-01", name="edited"))
    )
    job.run()
    assert read_stored_rows() == ([(1, "new"), (2, "edited")], [(1, 11), (2, 25)])
    assert sorted(warehouse.samples.read().inputFiles()) == sorted(sample_files)
    assert values(warehouse.rejected_deliveries.read(), "delivery_id", "reason") == [
        (6, "empty")
    ]
    assert values(warehouse.rejected_bundles.read(), "bundle_id") == [(6,)]


def test_update_retracts_energy_of_previous_version(feed, tmp_path):
    job = WeeklyEnergyStream(str(tmp_path), feed)
    for delivery_id, start, expected in [
        (2, "2025-01-07", (date(2025, 1, 6), 1, 2.0)),
        (1, "2025-01-21", (date(2025, 1, 6), 1, 2.0)),
        (3, "2025-01-14", (date(2025, 1, 13), 1, 3.0)),
    ]:
        write_to_landing(
            feed,
            make_delivery(delivery_id, 1, make_payload(start, kilojoules=delivery_id)),
        )
        job.run()
        assert values(job.read()) == [(1, *expected)]
    replay_last_batch(job, tmp_path)
    assert values(job.read()) == [(1, *expected)]


def test_replaying_sample_batch_is_idempotent(samples, activities, tmp_path):
    job = WeeklyZonesStream(str(tmp_path), samples, activities)
    for seconds in (1, 2):
        write_to_landing(samples, sample(1, 0, 200))
        job.run()
        assert values(job.read(), "seconds") == [(seconds,)]
    replay_last_batch(job, tmp_path)
    assert values(job.read(), "seconds") == [(2,)]


def test_late_sample_merges_two_sessions(samples, activities, tmp_path):
    job = SessionizationStream(str(tmp_path), samples, activities)
    write_to_landing(samples, sample(1, 7_150, 100), sample(1, 7_270, 300))
    job.run()
    assert values(job.read(), "sample_count") == [(1,), (1,)]
    write_to_landing(samples, sample(1, 7_210))
    job.run()
    replay_last_batch(job, tmp_path)
    assert values(job.read(), "sample_count", "mean_watts") == [(3, 200.0)]


def test_unmatched_delivery_is_paired_when_its_bundle_arrives(feed, bundles, tmp_path):
    job = PairingStream(str(tmp_path), feed, bundles)
    write_to_landing(feed, make_delivery(1, 1, None))
    write_to_landing(bundles, make_bundle(1, 2))
    job.run()
    assert values(job.read()) == [(1, None, 1, None)]
    write_to_landing(
        bundles, make_bundle(2, 1, landed_at=DEFAULT_LANDED_AT + timedelta(hours=1))
    )
    job.run()
    replay_last_batch(job, tmp_path)
    assert values(job.read()) == [(1, 2, 1, 3_600.0)]


def test_late_workout_raises_one_alert(feed, tmp_path):
    job = LateUploadStream(str(tmp_path), feed)
    write_to_landing(feed, make_delivery(1, 1, make_payload("2025-01-08")))
    job.run()
    backdated = make_payload("2025-01-07")
    write_to_landing(
        feed,
        make_delivery(2, 1, backdated),
        make_delivery(3, 2, backdated),
        make_delivery(4, 2, backdated),
    )
    job.run()
    replay_last_batch(job, tmp_path)
    assert values(job.read(), "activity_id", "delivery_id", "behind_seconds") == [
        (2, 3, 86_400)
    ]


def file_by_file(landing):
    return replace(landing, batch_bytes=1)


def test_bundle_is_paired_when_its_file_arrives_days_late(feed, bundles, tmp_path):
    sunday_night = DEFAULT_LANDED_AT - timedelta(days=1, minutes=10)
    write_to_landing(
        feed, make_delivery(2, 2, None, landed_at=sunday_night + timedelta(days=5))
    )
    write_to_landing(feed, make_delivery(1, 1, None, landed_at=sunday_night))
    for key, delay in [
        (2, timedelta(days=5)),
        (3, timedelta(days=6)),
        (1, timedelta(minutes=30)),
    ]:
        write_to_landing(bundles, make_bundle(key, key, landed_at=sunday_night + delay))
    job = PairingStream(str(tmp_path), file_by_file(feed), file_by_file(bundles))
    job.run()
    assert values(job.read()) == [(1, 1, 1, 1_800.0), (2, 2, 2, 0.0)]


@pytest.mark.parametrize("batch_bytes", [1, 1 << 30], ids=["file_by_file", "at_once"])
def test_alerts_use_delivery_id_order_not_file_order(feed, tmp_path, batch_bytes):
    deliveries = {1: (7, "05"), 2: (8, "20"), 3: (7, "06"), 4: (9, "21"), 5: (6, "10")}
    for delivery_ids in ([2, 3], [5], [1], [4]):
        rows = [
            make_delivery(
                key, deliveries[key][0], make_payload(f"2025-01-{deliveries[key][1]}")
            )
            for key in delivery_ids
        ]
        write_to_landing(feed, *rows)
    job = LateUploadStream(str(tmp_path), replace(feed, batch_bytes=batch_bytes))
    job.run()
    assert values(job.read(), "activity_id", "behind_seconds") == [(6, 11 * 86_400)]


def test_report_matches_batch_with_early_samples_and_duplicate_records(
    spark, samples, tmp_path
):
    workouts = LandingZone(
        spark, str(tmp_path / "landed records"), schemas.ACTIVITY_SCHEMA
    )
    job = PooledReportStream(str(tmp_path), workouts, samples)
    write_to_landing(workouts, make_activity(1, "2025-06-30", 5.0))
    write_to_landing(samples, sample(1, 0, 200), sample(2, 0, 200), sample(2, 0, 200))
    job.run()
    write_to_landing(
        workouts,
        make_activity(1, "2025-06-30", 5.0),
        *[make_activity(2, "2025-07-01", 10.0)] * 2,
    )
    write_to_landing(samples, sample(2, 1, 200), sample(3, 0, 200))
    job.run()
    replay_last_batch(job, tmp_path)
    expected = [("energy", None, 15.0), ("power", 4, 4 / 3_600)]
    assert values(job.read(), "series", "seconds", "value") == expected


def test_samples_are_counted_after_their_record_is_stored(
    spark, samples, activities, tmp_path
):
    store = Warehouse(spark, str(tmp_path)).records
    job = LiveZonesStream(str(tmp_path / "zones"), samples, store)
    write_to_landing(samples, sample(1, 0, 200), sample(1, 0, 200))
    job.run()
    assert values(job.read()) == []
    store.append(activities)
    job.run()
    assert values(job.read(), "seconds") == [(2,)]
    replay_last_batch(job, tmp_path)
    assert values(job.read(), "seconds") == [(2,)]


def test_batch_rewrites_only_its_month_partition_and_cleans_up_scratch(
    spark, feed, tmp_path
):
    job = WeeklyEnergyStream(str(tmp_path), feed)
    write_to_landing(
        feed,
        make_delivery(1, 1, make_payload("2025-01-07")),
        make_delivery(2, 2, make_payload("2025-06-10")),
    )
    job.run()
    scratch_root = Path(
        create_scratch_folder(spark, "probe").removeprefix("file:")
    ).parent

    def snapshot_paths():
        return sorted(tmp_path.glob("*/month=2025-01-01/*/part-*")), sorted(
            scratch_root.iterdir()
        )

    before = snapshot_paths()
    write_to_landing(
        feed, make_delivery(3, 2, make_payload("2025-06-11", kilojoules=4))
    )
    job.run()
    assert values(job.read(), "energy") == [(None,), (4.0,)]
    assert len(before[0]) == 2 and snapshot_paths() == before
