"""Tests validating the models against reference fits, holdout data and known ground truth."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.compare import run_sql, to_sorted_pandas, run_specification
from tests.rows import make_activity, make_dataframe, sample, utc, values
from wattmill import schemas
from wattmill.models import clusters, forecast, heart_rate, imputation, robust
from wattmill.operators.intensity import BAND_SHARES
from wattmill.plans import models
from wattmill.plans.models import FORECAST_WEEKS, TRAINING_CUTOFF
from wattmill.sources.tables import InputTables


@pytest.fixture(params=["ordinary", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query, examples_name",
    [
        (models.energy_drivers, "weekly_energy_examples"),
        (models.distribution_response, "monthly_efficiency_examples"),
    ],
    ids=["energy", "efficiency"],
)
def test_ridge_coefficients_match_direct_solution(spark, folder, query, examples_name):
    examples = run_specification(folder, examples_name).assign(intercept=1.0)
    target = examples.pop("target")
    penalty = np.eye(len(examples.columns))[:-1]
    solution = np.linalg.lstsq(
        np.r_[examples, penalty], np.r_[target, [0] * len(penalty)]
    )[0]
    rows = query(spark, folder).collect()
    assert all(row.example_count == len(examples) for row in rows)
    expected = {} if examples.empty else dict(zip(examples.columns, solution))
    assert {row.term: row.coefficient for row in rows} == pytest.approx(
        expected, rel=1e-8
    )


def huber_loss(residual):
    abs_residual = np.abs(residual)
    return np.where(
        abs_residual <= 10, abs_residual**2 / 2, 10 * (abs_residual - 5)
    ).mean()


def assert_minimizes_huber_loss(fits, samples):
    assert sorted(fit.athlete_id for fit in fits) == sorted(set(samples.athlete_id))
    for fit in fits:
        athlete_samples = samples[samples.athlete_id == fit.athlete_id]
        features = np.c_[
            np.ones(len(athlete_samples)),
            athlete_samples.watts,
            athlete_samples.temp - 20,
        ]
        target = athlete_samples.heartrate.to_numpy(float)
        sqrt_weights = np.ones(len(athlete_samples))
        for _ in range(300):
            residual = (
                target
                - features
                @ np.linalg.lstsq(
                    features * sqrt_weights[:, None], target * sqrt_weights
                )[0]
            )
            sqrt_weights = np.sqrt(10 / np.maximum(np.abs(residual), 10))
        fit_loss = huber_loss(
            target - features @ [fit.intercept, fit.watts_slope, fit.temp_slope]
        )
        assert fit.sample_count == len(athlete_samples)
        assert fit.mean_loss == pytest.approx(fit_loss, rel=1e-9, abs=1e-9)
        assert fit_loss <= huber_loss(residual) * 1.001 + 1e-6


def test_robust_fits_minimize_huber_loss(spark, folder):
    valid_filter = "watts BETWEEN 1 AND 1000 AND heartrate + temp IS NOT NULL"
    samples = run_sql(
        folder,
        f"SELECT athlete_id, watts, temp, heartrate FROM timeline WHERE {valid_filter}",
    )
    assert_minimizes_huber_loss(
        models.robust_power_hr_fit(spark, folder).collect(), samples
    )


def test_robust_fits_handle_outliers_and_constant_features(spark, either_scale):
    rng = Random(0)
    rows = [sample(0, 0, 200, 150, temp=20)]
    for watts in range(100, 300):
        heartrate = 0 if watts % 25 == 0 else 60 + watts // 2 + rng.randint(-3, 3)
        temps = {1: rng.randint(5, 35), 2: 27, 3: watts}
        rows += [
            sample(key, None, watts, heartrate, temp=temp)
            for key, temp in temps.items()
        ]
    activities = [make_activity(key, "2025-01-06", athlete_id=key) for key in range(4)]
    input_dfs = make_dataframe(spark, schemas.SAMPLE_SCHEMA, rows), make_dataframe(
        spark, schemas.ACTIVITY_SCHEMA, activities
    )
    fits = robust.fit_huber(*input_dfs).orderBy("athlete_id").collect()
    assert_minimizes_huber_loss(
        fits, pd.DataFrame(rows).rename(columns={"activity_id": "athlete_id"})
    )
    assert fits[1].watts_slope == pytest.approx(0.5, abs=0.02)


def test_energy_is_imputed_with_short_history(spark):
    measured = [
        make_activity(
            hours,
            "2026-01-06",
            600.0 * hours,
            device_watts=True,
            moving_time=3_600 * hours,
        )
        for hours in range(1, 9)
    ]
    unmeasured = make_activity(9, "2026-01-13", moving_time=14_400)
    activities_df = make_dataframe(
        spark, schemas.ACTIVITY_SCHEMA, [*measured, unmeasured]
    )
    imputed_week = (
        imputation.impute_weekly_energy(activities_df)
        .where("estimated_count = 1")
        .first()
    )
    assert imputed_week.energy == pytest.approx(2_400, rel=0.05)


def test_weeks_are_assigned_to_nearest_centroid(spark, folder):
    weeks = to_sorted_pandas(
        models.weekly_pattern_clusters(spark, folder), "athlete_id", "week_start"
    )
    expected = run_specification(folder, "weekly_power_shares")[BAND_SHARES]
    shares = weeks[BAND_SHARES].to_numpy()
    np.testing.assert_allclose(shares, expected)
    centroids = weeks.groupby("cluster")[BAND_SHARES].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(shares[:, None] - centroids.to_numpy(), axis=2)
    np.testing.assert_allclose(
        weeks.distance, distances[weeks.index, weeks.cluster], atol=1e-9
    )
    assert (weeks.distance <= distances.min(axis=1) + 0.02).all()
    assert (weeks.distance**2).sum() <= ((shares - shares.mean(axis=0)) ** 2).sum() / 2


def test_clusters_are_independent_of_input_partitioning(spark, ordinary):
    tables = InputTables(spark, ordinary)
    original_result, repartitioned_result = (
        values(
            clusters.cluster_weekly_patterns(samples_df, tables.activities).drop(
                "distance"
            )
        )
        for samples_df in (tables.samples, tables.samples.repartition(5))
    )
    assert original_result == repartitioned_result


def test_heart_rate_is_predicted_for_every_holdout_minute(spark, folder):
    minutes = run_specification(folder, "heart_rate_minutes")
    holdout = (
        minutes[~minutes.is_training].drop(columns="is_training").reset_index(drop=True)
    )
    scored = to_sorted_pandas(
        models.heart_rate_model(spark, folder), "activity_id", "minute"
    )
    pd.testing.assert_frame_equal(scored[holdout.columns], holdout)
    assert np.isfinite(scored.predicted).all()


def test_heart_rate_model_beats_baseline_without_target_leakage(spark, ordinary):
    minutes = run_specification(ordinary, "heart_rate_minutes")
    tables = InputTables(spark, ordinary)
    scored = to_sorted_pandas(
        models.heart_rate_model(spark, ordinary), "activity_id", "minute"
    )
    baseline_error = np.linalg.norm(
        scored.actual - minutes.actual[minutes.is_training].mean()
    )
    assert np.linalg.norm(scored.actual - scored.predicted) <= 0.6 * baseline_error

    is_holdout = col("activity_id").isin(set(scored.activity_id.tolist()))
    masked_heartrate = when(is_holdout, 100).otherwise(col("heartrate"))
    masked_df = tables.samples.withColumn("heartrate", masked_heartrate)
    masked_scored = heart_rate.score_later_workouts(
        masked_df, tables.activities, TRAINING_CUTOFF
    ).toPandas()
    merged = scored.merge(masked_scored, "left", ["activity_id", "minute"])
    np.testing.assert_allclose(merged.predicted_x, merged.predicted_y)


def test_energy_is_estimated_for_every_activity_outside_training_set(spark, folder):
    expected = run_specification(folder, "imputation_roles")
    estimates = to_sorted_pandas(
        models.impute_missing_energy(spark, folder), "activity_id"
    )
    pd.testing.assert_frame_equal(estimates[expected.columns], expected)
    assert estimates.predicted.between(0, 1e6).all()


def test_energy_estimates_beat_baseline_without_target_leakage(spark, plentiful):
    activities_df = InputTables(spark, plentiful).activities
    estimates = to_sorted_pandas(
        models.impute_missing_energy(spark, plentiful), "activity_id"
    )
    holdout = estimates[estimates.role == "holdout"]
    training_filter = "device_watts AND start_date < '2025-05-19'"
    median = run_sql(
        plentiful, f"SELECT median(kilojoules) FROM workouts WHERE {training_filter}"
    ).iat[0, 0]
    mae = (holdout.kilojoules - holdout.predicted).abs().mean()
    assert mae <= 0.25 * (holdout.kilojoules - median).abs().mean()

    perturbed_energy = col("kilojoules") * when(
        col("start_date") < TRAINING_CUTOFF, 1
    ).otherwise(9)
    masked_df = activities_df.drop(
        "average_watts", "max_watts", "weighted_average_watts"
    )
    masked_estimates_df = imputation.estimate_energy(
        masked_df.withColumn("kilojoules", perturbed_energy), TRAINING_CUTOFF
    )
    np.testing.assert_allclose(
        to_sorted_pandas(masked_estimates_df, "activity_id").predicted,
        estimates.predicted,
    )


def test_imputed_weekly_energy_sums_reported_and_estimated_values(spark, odd):
    workouts = run_sql(odd, "SELECT id AS activity_id, * FROM workouts")
    estimates_df = imputation.estimate_energy(InputTables(spark, odd).activities)
    workouts = workouts.merge(
        estimates_df.select("activity_id", "predicted").toPandas(), "left"
    )
    energy = workouts.kilojoules.fillna(workouts.predicted)
    weeks = to_sorted_pandas(
        models.weekly_energy_completed(spark, odd), "athlete_id", "week_start"
    )
    expected = energy.groupby([workouts.athlete_id, workouts.start_week]).sum()
    np.testing.assert_allclose(weeks.energy, expected, atol=1e-9)
    assert weeks.estimated_count.sum() == workouts.kilojoules.isna().sum()


def test_every_active_athlete_gets_a_forecast(spark, folder):
    expected = run_specification(folder, "forecast_targets")
    expected["week_start"] = expected.week_start.dt.date
    forecasts = to_sorted_pandas(
        models.weekly_energy_forecast(spark, folder), "athlete_id", "week_start"
    )
    pd.testing.assert_frame_equal(forecasts[expected.columns], expected)
    assert forecasts.predicted.between(0, 1e6).all()


def test_forecasts_beat_previous_week_baseline_without_lookahead(spark, plentiful):
    forecasts = to_sorted_pandas(
        models.weekly_energy_forecast(spark, plentiful), "athlete_id"
    )
    mae = (
        forecasts[["predicted", "previous"]].sub(forecasts.actual, axis=0).abs().mean()
    )
    assert mae.predicted < 0.9 * mae.previous

    forecast_week = FORECAST_WEEKS[1]
    history_df = InputTables(spark, plentiful).activities.where(
        col("start_date") < utc(str(forecast_week))
    )
    backtest = to_sorted_pandas(
        forecast.forecast_weeks(history_df, [forecast_week]), "athlete_id"
    )
    np.testing.assert_allclose(
        backtest.predicted, forecasts.predicted[forecasts.week_start == forecast_week]
    )
