"""Tests for the three reports' business rules, using a dataset small enough to verify by hand."""

import json
from datetime import date

import pytest

from tests.rows import make_activity, make_dataframe, sample, utc, values
from wattmill import schemas
from wattmill.functions.zones import Zones
from wattmill.jobs import reports
from wattmill.operators import distributions, energy, timeline
from wattmill.plans.reports import sort_week_zone, sort_weeks
from wattmill.sources.reports import ReportStore
from wattmill.sources.tables import InputTables

AS_OF = utc("2024-01-10 12:00")
FIRST = date(2024, 1, 1)
SECOND = date(2024, 1, 8)
THIRD = date(2024, 1, 15)


@pytest.fixture(scope="module")
def activities(spark):
    rows = [
        make_activity(1, "2023-12-31 23:59:59", 10.0),
        make_activity(2, "2024-01-01 00:00:00", 100.5),
        make_activity(3, "2024-01-07 23:59:58", 50.0),
        make_activity(4, "2024-01-09 08:00:00"),
        make_activity(5, "2024-01-15 08:00:00", 20.0),
        make_activity(6, "2024-01-29 08:00:00", 30.0),
    ]
    return make_dataframe(spark, schemas.ACTIVITY_SCHEMA, rows)


@pytest.fixture(scope="module")
def samples(spark):
    pre_cutoff_rows = [(1, 0, 100, 100), (1, 5, 100, 100)]
    zone_boundary_rows = [
        (2, 0, 0, 0),
        (2, 1, 138, 106),
        (2, 2, 139, 107),
        (2, 600, 1001, 222),
    ]
    week_boundary_rows = [(3, 0, -1, 140), (3, 1, None, 141), (3, 2, 1000, 210)]
    incomplete_rows = [
        (4, 0, None, 120),
        (4, None, 200, 120),
        (5, 0, None, 150),
        (99, 0, 200, 150),
    ]
    rows = pre_cutoff_rows + zone_boundary_rows + week_boundary_rows + incomplete_rows
    return make_dataframe(spark, schemas.SAMPLE_SCHEMA, [sample(*row) for row in rows])


def read_json_lines(directory):
    part_files = sorted(directory.glob("part-*.json"))
    return [
        json.loads(line)
        for file in part_files
        for line in file.read_text().splitlines()
    ]


def test_weekly_energy_omits_empty_weeks_and_is_null_without_values(activities):
    assert values(energy.weekly_energy(activities)) == [
        (date(2023, 12, 25), 10.0),
        (FIRST, 150.5),
        (SECOND, None),
        (THIRD, 20.0),
        (date(2024, 1, 29), 30.0),
    ]


def test_lookback_filters_by_activity_start_date(samples, activities):
    enriched_df = timeline.enrich_samples(samples, activities, 1, AS_OF)
    assert [row[0] for row in values(enriched_df, "activity_id")] == [
        2,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        5,
    ]


def test_lookback_after_all_activities_is_empty(spark, odd):
    tables = InputTables(spark, odd)
    assert timeline.enrich_samples(
        tables.samples, tables.activities, 1, utc("2030-01-01")
    ).isEmpty()


def test_each_sample_counts_as_one_second_in_week_of_its_timestamp(
    samples, activities, either_scale
):
    report_df = distributions.build_weekly_report(samples, activities, 1, AS_OF)
    zone_seconds = {}
    for row in report_df.collect():
        zone_seconds.setdefault((row.series, row.week_start), {})[
            row.zone_idx
        ] = row.seconds
    assert {
        key: zones for key, zones in zone_seconds.items() if key[0] != "energy"
    } == {
        ("power", FIRST): {0: 1, 1: 2, 2: 1, 8: 1},
        ("power", SECOND): {7: 1},
        ("hr", FIRST): {0: 1, 1: 1, 2: 2, 3: 1, 6: 1},
        ("hr", SECOND): {2: 1, 5: 1},
        ("hr", THIRD): {3: 1},
    }
    assert sum(series == "energy" for series, _ in zone_seconds) == 4


def test_zone_hours_supports_custom_zones(samples, activities):
    custom_zones = Zones("effort", "watts", (138,))
    hours_df = distributions.compute_zone_hours(
        samples, activities.filter("id = 2"), [custom_zones]
    )
    assert values(hours_df, "zone", "seconds") == [
        ("(-inf, 138]", 2),
        ("(138, inf]", 2),
    ]


def test_latest_week_report_uses_last_week_with_power_data(samples, activities):
    report_df = distributions.build_latest_week_report(samples, activities, AS_OF)
    title = (
        "Power and heart rate distributions for the latest week (starting 2024-01-08)"
    )
    assert values(report_df, "series", "zone_idx", "title") == [
        ("hr", 2, title),
        ("hr", 5, title),
        ("power", 7, title),
    ]


def test_latest_week_report_is_empty_without_power_data(samples, activities):
    no_power_df = samples.filter("watts IS NULL")
    assert distributions.build_latest_week_report(
        no_power_df, activities, AS_OF
    ).isEmpty()


def test_published_report_is_sorted_and_overwrites_previous_version(
    spark, samples, activities, tmp_path
):
    store = ReportStore(spark, str(tmp_path))
    reports.publish_weekly_distributions(store, samples.limit(1), activities, 1, AS_OF)
    reports.publish_weekly_distributions(store, samples, activities, 1, AS_OF)
    records = read_json_lines(tmp_path / "pooled" / "name=weekly-dists-1-weeks")
    keys = [
        (record["series"], record["week_start"], record["zone_idx"])
        for record in records
    ]
    assert len(keys) == 17
    assert keys == sorted(set(keys))


def test_overwriting_archived_week_preserves_other_partitions(
    spark, samples, activities, tmp_path
):
    store = ReportStore(spark, str(tmp_path))
    reports.publish_archive(store, samples, activities)
    first_week_rows = values(store.archived(FIRST))
    reports.publish_archive(store, samples, activities.filter("id = 4"))
    assert store.weeks() == [THIRD, SECOND, FIRST, date(2023, 12, 25)]
    assert values(store.archived(FIRST)) == first_week_rows
    assert values(store.archived(SECOND), "week_start", "zone") == [
        (SECOND, "(106, 140]")
    ]
    reports.publish_archive(store, samples, activities.filter("id = 4"), rebuild=True)
    assert store.weeks() == [SECOND]


def test_sort_queries_return_ordered_rows(spark, ordinary):
    weeks = [row.week_start for row in sort_weeks(spark, ordinary).collect()]
    zones = [
        (row.week_start, row.zone_idx)
        for row in sort_week_zone(spark, ordinary).collect()
    ]
    assert weeks and weeks == sorted(weeks)
    assert zones and zones == sorted(zones)
