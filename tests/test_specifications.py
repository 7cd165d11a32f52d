"""Tests that every query with an exact result matches its SQL specification."""

import pytest

from tests.compare import assert_matches_specification
from wattmill.plans import catalog

QUERIES = catalog.get_named_queries()

# The main jobs are also checked against their specifications on realistic data.
MAIN_JOBS = [
    "daily_refresh",
    "enriched_samples",
    "report_weekly_dists",
    "route_heatmap",
    "scan_activities_json",
]

# Together, these queries cover every code path used only for large inputs.
SCALE_SENSITIVE = [
    "athlete_weekly_dists",
    "activity_version_history",
    "apply_deletions",
    "chart_downsample",
    "daily_refresh",
    "feed_bundle_pairing_stream",
    "hard_efforts",
    "ingest_stream",
    "late_uploads_stream",
    "overlapping_workouts",
    "personal_zone_hours",
    "power_hr_zone_matrix",
    "power_record_history",
    "recording_stretches_stream",
    "sort_samples_by_time",
    "upsert_activities",
    "weekly_energy_merge",
    "weekly_energy_ranking",
    "weekly_rollups_stream",
]


@pytest.mark.parametrize("name", catalog.list_queries_with_reference_sql())
def test_matches_specification_on_edge_case_data(spark, odd, name):
    assert_matches_specification(QUERIES[name](spark, odd), name, odd)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_specification_on_realistic_data(spark, ordinary, name):
    assert_matches_specification(QUERIES[name](spark, ordinary), name, ordinary)


@pytest.mark.parametrize("name", SCALE_SENSITIVE)
def test_matches_specification_with_sliced_groups_and_no_broadcast(
    spark, odd, at_scale, name
):
    assert_matches_specification(QUERIES[name](spark, odd), name, odd)
