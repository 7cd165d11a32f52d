"""Tests for report publishing, failure recovery and incremental archive updates."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import assert_true, col

from tests.rows import (
    DEFAULT_LANDED_AT,
    make_activity,
    make_bundle,
    make_delivery,
    make_dataframe,
    make_payload,
    sample,
    utc,
    values,
)
from wattmill import schemas
from wattmill.core import files
from wattmill.jobs import reports
from wattmill.jobs.rollups import WeekArchive
from wattmill.sources.reports import ReportStore
from wattmill.sources.warehouse import Warehouse

AS_OF = utc("2025-01-22")


@pytest.fixture
def stores(spark):
    """Return samples and activities: one per week for three athletes, two sharing a partition."""
    activity_specs = {
        1: ("2025-01-07", 1),
        2: ("2025-01-14", 65),
        3: ("2025-01-21", -2),
    }
    activities = [
        make_activity(key, day, athlete_id=athlete_id)
        for key, (day, athlete_id) in activity_specs.items()
    ]
    samples = [sample(key, 0, 200) for key in activity_specs]
    return make_dataframe(spark, schemas.SAMPLE_SCHEMA, samples), make_dataframe(
        spark, schemas.ACTIVITY_SCHEMA, activities
    )


def test_failed_save_preserves_report_and_empty_save_overwrites_it(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    report_df = spark.range(50, numPartitions=4).select(
        (49 - col("id")).alias("zone_idx")
    )
    store.save("main", report_df)
    with pytest.raises(Exception, match="broken"):
        store.save(
            "main",
            report_df.filter(assert_true(col("zone_idx") > 3, "broken").isNull()),
        )
    [file] = (
        file for file in tmp_path.glob("pooled/name=main/part-*") if file.stat().st_size
    )
    assert [json.loads(line)["zone_idx"] for line in file.open()] == list(range(50))
    assert store.save("main", report_df.filter("zone_idx < 0")).isEmpty()


def test_save_succeeds_while_another_report_is_being_swapped(
    spark, tmp_path, monkeypatch
):
    store = ReportStore(spark, str(tmp_path))
    list_partitions = files.partition_values
    store.save("main", spark.range(1))
    # Simulate a race: another report's partition is listed, then disappears before it is read.
    monkeypatch.setattr(
        files, "partition_values", lambda *args: [*list_partitions(*args), "other"]
    )
    assert values(store.save("main", spark.range(2))) == [(0,), (1,)]
    assert store.save("main", spark.range(0)).isEmpty()


def test_athlete_reports_support_lookup_and_republish_removes_stale_reports(
    spark, stores, tmp_path
):
    store, (samples_df, activities_df) = ReportStore(spark, str(tmp_path)), stores
    reports.publish_per_athlete(store, samples_df, activities_df, as_of=AS_OF)
    assert set(values(store.of_athletes(65), "week_start")) == {(date(2025, 1, 13),)}
    assert store.of_athletes(-2).count() == 4
    reports.publish_per_athlete(
        store, samples_df, activities_df.filter("id = 1"), as_of=AS_OF
    )
    assert set(values(store.of_athletes(), "athlete_id")) == {(1,)}


def test_daily_refresh_recovers_from_failure_and_rewrites_only_affected_weeks(
    spark, stores, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(*reversed(stores))
    WeekArchive(warehouse).update()
    published_rows = values(warehouse.reports.archived())
    [unaffected_file] = tmp_path.glob(
        "reports/weekly-dists/week_start=2025-01-20/part-*"
    )

    def run_daily_refresh():
        updates_df = make_dataframe(
            spark,
            schemas.DELIVERY_SCHEMA,
            [make_delivery(1, 1, make_payload("2025-01-28"))],
        )
        refetched_df = make_dataframe(
            spark, schemas.BUNDLE_SCHEMA, [make_bundle(1, 1, time=[0, 1], watts=[5, 5])]
        )
        deletions_df = make_dataframe(
            spark,
            schemas.DELETION_SCHEMA,
            [{"activity_id": 2, "deleted_at": DEFAULT_LANDED_AT}],
        )
        reports.refresh(
            warehouse, updates_df, refetched_df, as_of=AS_OF, deletions=deletions_df
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ReportStore, "save_weeks", lambda *_: 1 / 0)
        run_daily_refresh()
    assert values(warehouse.reports.archived()) == published_rows

    run_daily_refresh()
    assert warehouse.reports.weeks() == [date(2025, 1, 27), date(2025, 1, 20)]
    assert values(warehouse.reports.archived(), "zone_idx", "seconds") == [
        (1, 2),
        (3, 1),
    ]
    assert (
        warehouse.reports.archived(date(2025, 1, 6)).isEmpty()
        and unaffected_file.exists()
    )
