"""Recommend a weekly mix of low, mid and high power for each athlete.

Both recommendations use the same method. Each training week is assigned an outcome. The effect of
the mix on that outcome is first pooled across all athletes, using only within-athlete variation to
avoid confounding by ability. Each athlete's own data then adjusts the pooled estimate, with more
weight the more their training has varied.

A linear model would always favor an extreme, so candidates are limited to mixes the athlete has
already sustained for a block of weeks at normal volume. The data is observational: the expected
gain suggests a mix worth trying but is not guaranteed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    desc,
    desc_nulls_first,
    lit,
    log,
    median,
    row_number,
    unix_date,
    when,
)

from wattmill.core.scratch import checkpoint
from wattmill.functions.arithmetic import zero_if_null, sum_aggregates, sum_columns
from wattmill.functions.dates import seconds_to_hours
from wattmill.models.curves import performance_trend
from wattmill.models.linear import fit_ridge, plane_moments, solve_plane
from wattmill.operators.energy import weekly_energy
from wattmill.operators.intensity import BAND_SECONDS, BAND_SHARES, compute_weekly_bands

BLOCK_WEEKS = 4

# An athlete's own data gets the same weight as the pooled estimate once a share's sum of squared
# deviations reaches this value, e.g. after 25 weeks that deviate by 20 percentage points.
_PRIOR_VARIATION = 1.0

_WEEK_KEYS = ["athlete_id", "week_start"]
_FREE_SHARE_COLUMNS = ["mid_share", "high_share"]


def for_performance(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Recommend the mix with the largest drop in heart rate at standard power and temperature.

    ``expected_heartrate_drop`` is in beats per minute, from the block before a week to the block
    after it, relative to the athlete's usual mix.
    """
    recommendations = recommend_intensity_mix(
        performance_outcomes(samples, activities), controls=["log_volume"]
    )
    return recommendations.withColumnRenamed("expected_gain", "expected_heartrate_drop")


def performance_outcomes(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Return each training week with its ``log_volume`` and the heart rate drop as ``outcome``."""
    trend = performance_trend(samples, activities)
    weeks = compute_weekly_bands(samples, activities).join(trend, _WEEK_KEYS, "left")

    def mean_heartrate(window: WindowSpec) -> Column:
        weighted_sum = F.sum(col("normalized_heartrate") * col("sample_count")).over(
            window
        )
        return weighted_sum / F.sum("sample_count").over(window)

    # Exclude the current week, since its own mix would bias the measurement.
    heartrate_drop = mean_heartrate(
        _week_range_window(-BLOCK_WEEKS, -1)
    ) - mean_heartrate(_week_range_window(1, BLOCK_WEEKS))
    return weeks.withColumns(
        {"outcome": heartrate_drop, "log_volume": log(sum_columns(BAND_SECONDS))}
    )


def for_energy(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Recommend the weekly mix with the highest energy over the block starting that week.

    Inactive weeks count as 0, which penalizes a mix that forces a rest. ``expected_energy_gain`` is
    in kilojoules per week, relative to the athlete's usual mix.
    """
    recommendations = recommend_intensity_mix(energy_outcomes(samples, activities))
    return recommendations.withColumnRenamed("expected_gain", "expected_energy_gain")


def energy_outcomes(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Return each training week with the mean weekly energy over its block as ``outcome``."""
    energy = weekly_energy(activities, ["athlete_id"])
    weeks = compute_weekly_bands(samples, activities).join(energy, _WEEK_KEYS, "full")
    latest_week = energy.agg(F.max("week_start")).scalar()
    is_block_complete = date_add("week_start", 7 * BLOCK_WEEKS) <= col("open_week")
    mean_energy = (
        F.sum("energy").over(_week_range_window(0, BLOCK_WEEKS - 1)) / BLOCK_WEEKS
    )
    weeks = weeks.withColumn("open_week", latest_week)
    weeks = weeks.withColumn("outcome", when(is_block_complete, mean_energy))
    return weeks.filter(col("low_seconds").isNotNull())


def recommend_intensity_mix(
    weeks: DataFrame, controls: Sequence[str] = ()
) -> DataFrame:
    """Select each athlete's best mix from ``compute_weekly_bands`` rows with a nullable ``outcome``.

    ``controls`` are covariates that may explain the outcome but are not part of the recommendation.
    ``evidence_weeks`` counts the athlete's weeks with a known (non-null) outcome.
    """
    weeks = checkpoint(
        weeks.select(*_WEEK_KEYS, *BAND_SECONDS, *BAND_SHARES, *controls, "outcome")
    )
    expected_gain = sum_columns(
        col(f"per_{name}") * (col(name) - col(f"usual_{name}"))
        for name in _FREE_SHARE_COLUMNS
    )
    candidates = _get_candidate_mixes(weeks).join(
        _estimate_share_effects(weeks, controls), "athlete_id"
    )
    rank_window = Window.partitionBy("athlete_id").orderBy(
        desc("expected_gain"), desc_nulls_first("block_end")
    )
    ranked = candidates.withColumn("expected_gain", expected_gain)
    ranked = ranked.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") == 1).select(
        "athlete_id",
        *BAND_SHARES,
        *(f"usual_{name}" for name in BAND_SHARES),
        "usual_hours",
        "expected_gain",
        "evidence_weeks",
    )


def _week_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    day_window = Window.partitionBy("athlete_id").orderBy(unix_date("week_start"))
    return day_window.rangeBetween(7 * start_offset, 7 * end_offset)


def _estimate_share_effects(weeks: DataFrame, controls: Sequence[str]) -> DataFrame:
    """Estimate each athlete's outcome change per unit of share moved from low to another band."""
    features = [*_FREE_SHARE_COLUMNS, *controls]
    has_outcome = col("outcome").isNotNull()
    athlete_window = Window.partitionBy("athlete_id")

    def demean(name: str) -> Column:
        observed = when(has_outcome, col(name))
        return (observed - avg(observed).over(athlete_window)).alias(name)

    demeaned = weeks.select("athlete_id", *map(demean, [*features, "outcome"]))
    pooled_model = fit_ridge(
        demeaned.filter(has_outcome), "outcome", features, _PRIOR_VARIATION
    )
    residual = col("outcome") - (pooled_model.predict() if pooled_model else 0.0)
    moments = plane_moments(
        *map(col, _FREE_SHARE_COLUMNS), residual, when(has_outcome, 1)
    )
    moment_sums = demeaned.groupBy("athlete_id").agg(*sum_aggregates(moments))
    effects = (
        (
            zero_if_null(slope_col)
            + (pooled_model.coefficients[name] if pooled_model else 0.0)
        ).alias(f"per_{name}")
        for name, slope_col in zip(_FREE_SHARE_COLUMNS, ("slope_a", "slope_b"))
    )
    athlete_fits = solve_plane(moment_sums, _PRIOR_VARIATION, _PRIOR_VARIATION)
    return athlete_fits.select(
        "athlete_id", zero_if_null("sum_1").alias("evidence_weeks"), *effects
    )


def _get_candidate_mixes(weeks: DataFrame) -> DataFrame:
    """Return each athlete's usual mix (null ``block_end``) and blocks of at least median volume."""
    athlete_window = Window.partitionBy("athlete_id")
    block_window = _week_range_window(1 - BLOCK_WEEKS, 0)
    total_seconds = sum_columns(BAND_SECONDS)

    def compute_shares(window: WindowSpec, prefix: str) -> list[Column]:
        return [
            (F.sum(seconds_col).over(window) / F.sum(total_seconds).over(window)).alias(
                prefix + share_col
            )
            for seconds_col, share_col in zip(BAND_SECONDS, BAND_SHARES)
        ]

    blocks = weeks.select(
        "athlete_id",
        col("week_start").alias("block_end"),
        F.sum(total_seconds).over(block_window).alias("volume"),
        seconds_to_hours(avg(total_seconds).over(athlete_window)).alias("usual_hours"),
        *compute_shares(block_window, ""),
        *compute_shares(athlete_window, "usual_"),
    ).withColumn("normal_volume", median("volume").over(athlete_window))
    usual_mixes = blocks.dropDuplicates(["athlete_id"]).withColumns(
        {"block_end": lit(None), **{name: col(f"usual_{name}") for name in BAND_SHARES}}
    )
    return blocks.filter(col("volume") >= col("normal_volume")).unionByName(usual_mixes)
