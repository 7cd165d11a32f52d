"""Tests for scans, filter pushdown and expensive operators in the main reports' physical plans."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from wattmill.operators.totals import sum_by_week
from wattmill.plans import ingest, recordings, reports, timeline


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def find_sample_scans(plan):
    return [
        node for node in plan.split("\n\n") if re.search(r"Location: .*/samples", node)
    ]


@pytest.mark.parametrize(
    "query", [reports.athlete_weekly_dists, reports.athlete_latest_week]
)
def test_reports_scan_samples_once_with_column_pruning_and_filter_pushdown(
    spark, ordinary, plan_of, query
):
    [scan] = find_sample_scans(plan_of(query(spark, ordinary)))
    assert (
        "struct<activity_id:bigint,time:bigint,watts:bigint,heartrate:bigint>" in scan
    )
    assert "IsNotNull(time)" in scan
    assert "GreaterThanOrEqual(activity_id" in scan


@pytest.mark.parametrize("sunday_nights", [[], [3, 70]])
def test_only_activities_spanning_weeks_are_rescanned_without_broadcast(
    spark, at_scale, tmp_path, plan_of, sunday_nights
):
    path = str(tmp_path / "samples")
    spark.range(10_000).selectExpr(
        "id div 100 AS activity_id", "id % 100 AS time"
    ).write.save(path)
    start_date = when(col("id").isin(sunday_nights), "2025-06-15 23:59:00Z")
    start_date = start_date.otherwise("2025-06-11 12:00:00Z").cast("timestamp")
    activities_df = spark.range(100).withColumn("start_date", start_date)
    weekly_df = sum_by_week(
        spark.read.parquet(path), activities_df, {"seconds": lit(1)}
    )

    scans = find_sample_scans(plan_of(weekly_df))
    assert len(scans) == bool(sunday_nights)
    for activity_id in sunday_nights:
        assert f"LessThanOrEqual(activity_id,{activity_id})" in scans[0]
    expected = [9_920, 80] if sunday_nights else [10_000]
    assert [
        row.seconds for row in weekly_df.orderBy("week_start").collect()
    ] == expected


def test_sample_enrichment_avoids_sorts_and_python_udfs(spark, ordinary, plan_of):
    plan = plan_of(timeline.enriched_samples(spark, ordinary))
    assert "GreaterThanOrEqual(start_date" in plan
    assert not re.search("Sort|Python|Cartesian|NestedLoop", plan)


def test_lookback_prunes_week_partitions(spark, odd, plan_of):
    [scan] = find_sample_scans(plan_of(reports.weekly_dists_from_compacted(spark, odd)))
    assert re.search(r"PartitionFilters: .*start_week#\d+ >= 2024-12-30", scan)


@pytest.mark.parametrize(
    "query",
    [
        recordings.weighted_power,
        recordings.heart_rate_lag,
        recordings.resample_to_seconds,
    ],
)
def test_recording_windows_are_partitioned_by_block(spark, odd, plan_of, query):
    partition_cols = re.findall(
        r"windowspecdefinition\(\w+#\w+, (\w+)#", plan_of(query(spark, odd))
    )
    assert set(partition_cols) == {"block"}


def test_version_history_avoids_unbounded_following_frames(spark, odd, plan_of):
    assert "unboundedfollowing" not in plan_of(
        ingest.activity_version_history(spark, odd)
    )
