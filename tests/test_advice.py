"""Tests for recommended intensity distributions against brute force and known athlete responses."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest

from tests.compare import run_sql, to_sorted_pandas, run_specification
from tests.rows import make_activity, make_dataframe, sample, utc
from wattmill import schemas
from wattmill.models import advice
from wattmill.operators.intensity import BAND_SHARES
from wattmill.plans import models


@pytest.fixture(scope="module")
def responders(spark):
    """Return samples and activities for synthetic athletes who train in easy and hard blocks.

    Hard weeks raise fitness and lower energy output for athlete 1, and do the opposite for
    athlete 2. Athlete 3 has a single activity.
    """
    rng = Random(0)
    activities = [make_activity(0, "2024-01-01", 50.0, athlete_id=3)]
    samples = [sample(0, 0, 200)]
    for athlete_id, effect in ((1, 1), (2, -1)):
        fitness = 0
        is_hard_block = [rng.random() < 0.5 for _ in range(12)]
        for week, is_hard in enumerate(np.repeat(is_hard_block, 5).tolist()):
            activity_id = 1_000 * athlete_id + week
            start = utc("2024-01-02") + timedelta(weeks=week)
            energy = 500.0 - 200 * effect * is_hard
            activities.append(
                make_activity(activity_id, start, energy, athlete_id=athlete_id)
            )
            for time, watts in enumerate(
                [150] * 2 + [220] * 2 + [300 if is_hard else 150] * 6
            ):
                samples.append(
                    sample(activity_id, time, watts, 90 + watts // 5 - fitness, temp=20)
                )
            fitness += effect if is_hard else -effect
    return make_dataframe(spark, schemas.SAMPLE_SCHEMA, samples), make_dataframe(
        spark, schemas.ACTIVITY_SCHEMA, activities
    )


@pytest.mark.parametrize(
    "recommend, gain, high_shares",
    [
        (advice.for_performance, "expected_heartrate_drop", [0.6, 0, 0]),
        (advice.for_energy, "expected_energy_gain", [0, 0.6, 0]),
    ],
    ids=["performance", "energy"],
)
def test_advice_reflects_each_athletes_training_response(
    responders, recommend, gain, high_shares
):
    recommendations = to_sorted_pandas(recommend(*responders), "athlete_id")
    assert list(recommendations.high_share) == pytest.approx(high_shares)
    assert list(np.sign(recommendations[gain])) == [1, 1, 0]


@pytest.mark.parametrize(
    "query",
    [models.best_distribution_for_performance, models.best_distribution_for_energy],
)
def test_every_athlete_with_power_gets_distribution_with_non_negative_gain(
    spark, odd, query
):
    recommendations = to_sorted_pandas(query(spark, odd), "athlete_id")
    athletes_with_power = run_sql(
        odd,
        "SELECT DISTINCT athlete_id FROM readings WHERE series = 'power' ORDER BY 1",
    )
    assert list(recommendations.athlete_id) == list(athletes_with_power.athlete_id)
    np.testing.assert_allclose(recommendations[BAND_SHARES].sum(axis=1), 1)
    assert (recommendations.filter(like="expected_") >= 0).all(axis=None)


@pytest.mark.parametrize(
    "recommend, outcomes",
    [
        (advice.for_performance, advice.performance_outcomes),
        (advice.for_energy, advice.energy_outcomes),
    ],
    ids=["performance", "energy"],
)
def test_alignment_with_advice_correlates_with_holdout_outcomes(
    spark, plentiful, recommend, outcomes
):
    samples_df = spark.read.parquet(f"{plentiful}/coached_samples.parquet")
    activities_df = spark.read.parquet(f"{plentiful}/coached_activities.parquet")
    recommendations = recommend(
        samples_df, activities_df.where("start_date < '2025-01-06'")
    ).toPandas()
    weeks = outcomes(
        samples_df, activities_df.where("start_date >= '2025-01-06'")
    ).toPandas()
    weeks = weeks.dropna(subset="outcome")
    weeks = weeks.merge(recommendations, on="athlete_id", suffixes=("", "_advised"))
    weeks["lean"] = sum(
        weeks[column] * (weeks[f"{column}_advised"] - weeks[f"usual_{column}"])
        for column in BAND_SHARES
    )
    weeks_with_variance = weeks[weeks.groupby("athlete_id").lean.transform("std") > 0]
    correlations = (
        weeks_with_variance.groupby("athlete_id")
        .lean.corr(weeks_with_variance.outcome)
        .dropna()
    )
    assert correlations.mean() > 3 * correlations.sem()


def select_week_range(df, week, start_offset, end_offset):
    """Return the athlete's rows ``start_offset`` to ``end_offset`` weeks after ``week``, inclusive."""
    week_offset = (df.week_start - week.week_start).dt.days / 7
    return df[
        (df.athlete_id == week.athlete_id)
        & week_offset.between(start_offset, end_offset)
    ]


def fit_ridge(features, target):
    return np.linalg.solve(
        features.T @ features + np.eye(features.shape[1]), features.T @ target
    )


def brute_force_best_gains(weeks, controls):
    """Yield each athlete's best predicted gain over all intensity distributions they have sustained."""
    columns = ["mid_share", "high_share", *controls, "outcome"]
    labeled = weeks.dropna(subset="outcome")
    centred = (
        labeled[columns] - labeled.groupby("athlete_id")[columns].transform("mean")
    ).to_numpy()
    pooled_coefs = fit_ridge(centred[:, :-1], centred[:, -1])
    for athlete_id, athlete_weeks in weeks.groupby("athlete_id"):
        rows = centred[labeled.athlete_id == athlete_id]
        athlete_coefs = pooled_coefs[:2] + fit_ridge(
            rows[:, :2], rows[:, -1] - rows[:, :-1] @ pooled_coefs
        )
        windows = [
            select_week_range(athlete_weeks, week, -3, 0)
            for week in athlete_weeks.itertuples()
        ]
        median_seconds = np.median([window.seconds.sum() for window in windows])
        predictions = [
            np.average(window[columns[:2]], axis=0, weights=window.seconds)
            @ athlete_coefs
            for window in [athlete_weeks, *windows]
            if window.seconds.sum() >= median_seconds
        ]
        yield max(predictions) - predictions[0]


def test_energy_advice_matches_brute_force(spark, ordinary):
    activities = run_sql(ordinary, "SELECT *, start_week AS week_start FROM workouts")

    def compute_four_week_mean_energy(week):
        is_complete = (
            week.week_start + timedelta(weeks=4) <= activities.week_start.max()
        )
        return (
            select_week_range(activities, week, 0, 3).kilojoules.sum(min_count=1) / 4
            if is_complete
            else np.nan
        )

    weeks = run_specification(ordinary, "weekly_power_shares")
    weeks["outcome"] = list(map(compute_four_week_mean_energy, weeks.itertuples()))
    recommendations = to_sorted_pandas(
        models.best_distribution_for_energy(spark, ordinary), "athlete_id"
    )
    assert list(recommendations.expected_energy_gain) == pytest.approx(
        list(brute_force_best_gains(weeks, []))
    )


def test_performance_advice_matches_brute_force(spark, ordinary):
    trend = run_specification(ordinary, "performance_trend")

    def compute_mean_heartrate(df):
        return df.normalized_heartrate.repeat(df.sample_count).mean()

    def compute_heartrate_drop(week):
        return compute_mean_heartrate(
            select_week_range(trend, week, -4, -1)
        ) - compute_mean_heartrate(select_week_range(trend, week, 1, 4))

    weeks = run_specification(ordinary, "weekly_power_shares")
    weeks = weeks.assign(
        outcome=list(map(compute_heartrate_drop, weeks.itertuples())),
        volume=np.log(weeks.seconds),
    )
    recommendations = to_sorted_pandas(
        models.best_distribution_for_performance(spark, ordinary), "athlete_id"
    )
    expected = list(brute_force_best_gains(weeks, ["volume"]))
    assert list(recommendations.expected_heartrate_drop) == pytest.approx(expected)
