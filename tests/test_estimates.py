"""Tests comparing the approximate queries with exact results."""

from datetime import timedelta

import numpy as np
import pytest

from tests.compare import run_sql
from wattmill.operators.estimates import QUANTILES
from wattmill.plans import training


@pytest.fixture(params=["ordinary", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    readings = run_sql(
        folder, "SELECT series, week_start::VARCHAR AS week, reading FROM readings"
    )
    groups = {
        key: group_pdf.reading.to_numpy()
        for key, group_pdf in readings.groupby(["series", "week"])
    }
    rows = training.weekly_quantiles_approx(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row.series, str(row.week_start)]
        assert row.reading_count == len(group)
        for name, probability in QUANTILES.items():
            assert row[name] in group
            assert np.mean(group < row[name]) <= probability + 0.005
            assert np.mean(group <= row[name]) >= probability - 0.005


def test_approx_athlete_counts_are_within_five_percent(spark, folder):
    workouts = run_sql(folder, "SELECT athlete_id, start_week FROM workouts")
    start_weeks = workouts.start_week.dt.date
    rows = training.active_athletes_approx(spark, folder).collect()
    assert sorted(row.week_start for row in rows) == sorted(set(start_weeks))
    for row in rows:
        assert row.activity_count == sum(start_weeks == row.week_start)
        for estimate, lookback_weeks in (
            (row.athletes_week, 0),
            (row.athletes_lookback, 24),
        ):
            in_window = start_weeks.between(
                row.week_start - timedelta(weeks=lookback_weeks), row.week_start
            )
            assert estimate == pytest.approx(
                workouts.athlete_id[in_window].nunique(), rel=0.05
            )


def test_sampled_zone_time_is_within_tolerance_for_every_zone(spark, folder):
    zones = run_sql(
        folder, "SELECT power_idx AS power, hr_idx AS hr FROM zoned_samples"
    )
    rows = training.zone_time_sampled(spark, folder).collect()
    assert len({(row.series, row.zone_idx) for row in rows}) == len(rows) == 16
    for row in rows:
        exact_seconds = (zones[row.series] == row.zone_idx).sum()
        assert row.drawn_count <= exact_seconds
        assert abs(row.estimated_seconds - exact_seconds) <= 100 + 25 * np.sqrt(
            exact_seconds
        )
