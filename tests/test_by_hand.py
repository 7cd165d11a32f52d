"""Tests for queries on small synthetic inputs against hand-computed results."""

from datetime import date

import pytest
from pytest import approx

from tests.rows import (
    DEFAULT_LANDED_AT,
    make_activity,
    make_delivery,
    make_payload,
    sample,
    utc,
    values,
    write_tables,
)
from wattmill.plans import recordings, stores, training

# Samples are processed in two-hour blocks. Series that start here cross into the next block.
NEAR_BOUNDARY = 7_180


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_power_samples(activity_id, watts, start=NEAR_BOUNDARY):
    return [sample(activity_id, time, power) for time, power in enumerate(watts, start)]


def test_power_curve_uses_max_per_second_and_does_not_span_gaps(run):
    samples = make_power_samples(
        1, [100] * 57 + [400] * 3 + [None] + [900] * 4
    ) + make_power_samples(1, [160])
    curve_df = run(
        recordings.power_duration_curve,
        samples=samples,
        activities=[make_activity(1, DEFAULT_LANDED_AT)],
    )
    assert values(curve_df, "duration", "best_watts", "start_time") == [
        (5, 280, NEAR_BOUNDARY + 55),
        (60, 116, NEAR_BOUNDARY),
    ]


def test_power_records_require_strict_improvement_in_start_date_order(run):
    best_efforts = {4: ("01", 200), 3: ("02", 200), 2: ("03", 250), 1: ("04", 240)}
    history_df = run(
        recordings.power_record_history,
        activities=[
            make_activity(activity_id, f"2025-01-{day}")
            for activity_id, (day, _) in best_efforts.items()
        ],
        samples=[
            row
            for activity_id, (_, watts) in best_efforts.items()
            for row in make_power_samples(activity_id, [watts] * 300)
        ],
    )
    expected = [(1, 4, None), (2, 2, 200)]
    assert values(history_df, "record_no", "activity_id", "previous_watts") == expected


def test_zones_scale_with_each_athletes_best_20_minute_power(run):
    efforts = {
        1: [200] * 1_200,
        2: [100] * 600 + [321] * 600,
        3: [300] * 1_199,
        4: [0] * 1_200,
    }
    zones_df = run(
        recordings.suggested_power_zones,
        activities=[
            make_activity(activity_id, DEFAULT_LANDED_AT, athlete_id=activity_id)
            for activity_id in efforts
        ],
        samples=[
            row
            for activity_id, watts in efforts.items()
            for row in make_power_samples(activity_id, watts)
        ],
    )
    assert values(zones_df, "athlete_id", "threshold_watts", "breaks") == [
        (1, 190, [105, 143, 171, 200, 228, 285]),
        (2, 200, [110, 150, 180, 210, 240, 300]),
    ]


def test_weighted_power_is_quartic_mean_of_30_second_rolling_averages(run):
    [row] = run(
        recordings.weighted_power, samples=make_power_samples(1, [-1] + [0] * 29 + [60])
    ).collect()
    assert row[1:] == approx((2, 60 / 31, 8**0.25, 8**0.25 * 31 / 60))


def test_hard_efforts_require_30_seconds_above_threshold(run):
    watts = [264] * 30 + [263] + [500] * 29 + [None] + [300] * 20 + [400] * 20
    assert values(
        run(recordings.hard_efforts, samples=make_power_samples(1, watts))
    ) == [
        (1, 1, NEAR_BOUNDARY, 30, 264, 264, None),
        (1, 2, NEAR_BOUNDARY + 61, 40, 350, 400, 31),
    ]


def test_resampling_forward_fills_up_to_10_seconds(run):
    samples = [
        sample(1, 7_195, 100),
        sample(1, 7_197, heartrate=90),
        sample(1, 7_210, 5),
    ]
    assert values(
        run(recordings.resample_to_seconds, samples=samples).drop("activity_id")
    ) == [
        (7_195, 100, None, True),
        (7_196, 100, None, False),
        *((time, 100, 90, time == 7_197) for time in range(7_197, 7_206)),
        (7_206, None, 90, False),
        (7_207, None, 90, False),
        (7_210, 5, None, True),
    ]


def test_sample_duration_extends_to_next_sample_except_across_pauses(run):
    heart_rates = [(7_190, 100), (7_190, 150), (7_205, 150), (7_221, 100), (7_224, 100)]
    hours_df = run(
        recordings.time_weighted_zone_hours,
        activities=[make_activity(1, DEFAULT_LANDED_AT)],
        samples=[sample(1, time, heartrate=bpm) for time, bpm in heart_rates],
    )
    assert values(hours_df, "zone_idx", "reading_count", "seconds") == [
        (1, 2, 4),
        (3, 2, 16),
    ]


def test_recording_quality_counts_gaps_and_invalid_samples(run):
    rows = [
        (None, -1, 0),
        (1, 1_001, 211),
        (1, 1_000, 210),
        (2, None, 1),
        (20_000, 0, None),
    ]
    quality_df = run(
        recordings.recording_quality, samples=[sample(1, *row) for row in rows]
    )
    assert values(quality_df) == [(1, 5, 1, 3, 1, 19_998, 1, 1, 2, 2)]


def test_aerobic_decoupling_assigns_midpoint_to_first_half(run):
    rows = [
        (0, 200, 100),
        (300, 100, 100),
        (301, 150, 150),
        (600, 150, 100),
        (900, 0, 100),
    ]
    [row] = run(
        recordings.aerobic_decoupling, samples=[sample(1, *row) for row in rows]
    ).collect()
    assert row[1:5] == approx((4, 1.5, 1.2, 0.8))


def test_detects_20_second_heart_rate_lag(run):
    heart_rates = enumerate([91, 93, 92], NEAR_BOUNDARY + 20)
    samples = make_power_samples(1, [100, 300, 200]) + [
        sample(1, time, None, bpm) for time, bpm in heart_rates
    ]
    lags_df = run(
        recordings.heart_rate_lag,
        samples=samples,
        activities=[make_activity(1, DEFAULT_LANDED_AT)],
    )
    assert values(lags_df) == [(1, 20, 3, approx(1))]


def test_groups_overlapping_workouts_but_not_adjacent_ones(run):
    activities = [
        make_activity(3, "2025-01-06 10:00", None, elapsed_time=3_600),
        make_activity(2, "2025-01-06 10:10", 5.0, elapsed_time=None),
        make_activity(4, "2025-01-06 10:59", 5.0, elapsed_time=60),
        make_activity(1, "2025-01-06 11:00", 9.0, elapsed_time=60),
    ]
    groups_df = run(training.overlapping_workouts, activities=activities).drop(
        "athlete_id"
    )
    assert values(groups_df) == [
        (1, 1, 1, True),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 2, 3, False),
    ]


def test_groups_nearby_routes_transitively(run):
    activities = [
        make_activity(
            activity_id,
            DEFAULT_LANDED_AT,
            10.0 * activity_id,
            start_latlng=[latitude, 0],
            end_latlng=[0, 0],
        )
        for activity_id, latitude in enumerate([0.02, 0.0, 0.01, 0.04], 1)
    ]
    routes_df = run(training.repeat_route_groups, activities=activities).drop(
        "athlete_id"
    )
    assert values(routes_df) == [
        (1, 1, 3, 0.5),
        (2, 1, 3, 1),
        (3, 1, 3, 1.5),
        (4, 4, 1, 1),
    ]


def test_applies_latest_valid_zone_scheme(run):
    schemes = [
        dict(
            scheme_id=scheme_id,
            athlete_id=1,
            metric="power",
            valid_from=utc(day),
            breaks=breaks,
        )
        for scheme_id, (day, breaks) in enumerate(
            [("2025-01-08", [300]), ("2025-01-08", [100, 200]), ("2025-01-09", [5, 5])]
        )
    ]
    hours_df = run(
        training.personal_zone_hours,
        zone_schemes=schemes,
        activities=[
            make_activity(1, "2025-01-07"),
            make_activity(2, "2025-01-12 23:59:59"),
        ],
        samples=[sample(1, 0, 200), sample(2, 0, 200), sample(2, 1, 201)],
    )
    assert values(hours_df, "week_start", "scheme_id", "zone_idx") == [
        (date(2025, 1, 6), None, 3),
        (date(2025, 1, 6), 1, 1),
        (date(2025, 1, 13), 1, 2),
    ]


def test_integrity_audit_reports_activity_and_sample_mismatches(run):
    faults_df = run(
        stores.store_integrity_audit,
        activities=[
            make_activity(1, DEFAULT_LANDED_AT, device_watts=True, has_heartrate=True),
            make_activity(2, DEFAULT_LANDED_AT),
            make_activity(3, DEFAULT_LANDED_AT, manual=True),
        ],
        samples=[sample(1, 0, heartrate=90), sample(4, 0, 100)],
    )
    expected = [(1, "missing_power"), (2, "missing_samples"), (4, "orphan_samples")]
    assert values(faults_df, "activity_id", "fault") == expected


def test_energy_reconciliation_allows_10_percent_tolerance(run):
    reconciliation_df = run(
        stores.energy_reconciliation,
        activities=[
            make_activity(activity_id, DEFAULT_LANDED_AT, energy)
            for activity_id, energy in enumerate([1.0, 1.1, None])
        ],
        samples=[
            row
            for activity_id in range(3)
            for row in make_power_samples(activity_id, [400, -1, 500])
        ],
    )
    expected = [(0, "agrees"), (1, "differs"), (2, "unreported")]
    assert values(reconciliation_df, "activity_id", "verdict") == expected


def test_cursor_audit_reports_missed_changes_with_reason(run):
    deliveries = {1: ("01", 5), 2: ("02", 6), 3: ("02", 5), 4: ("03", 5)}
    misses_df = run(
        stores.cursor_miss_audit,
        activities=[
            make_activity(1, "2025-01-01", 5.0),
            make_activity(2, "2025-01-02", 5.0),
        ],
        activity_feed=[
            make_delivery(
                activity_id,
                activity_id,
                make_payload(f"2025-01-{day}", kilojoules=energy),
            )
            for activity_id, (day, energy) in deliveries.items()
        ],
        activity_deletions=[
            {"activity_id": activity_id, "deleted_at": DEFAULT_LANDED_AT}
            for activity_id in (1, 9)
        ],
    )
    expected = [(1, "deleted"), (2, "edited"), (3, "backdated")]
    assert values(misses_df, "activity_id", "reason") == expected
