"""Huber regression of heart rate on power and temperature, robust to dropouts and spikes.

All athletes are fitted at once, with one join and one aggregation over the points per iteration, so
no task has to hold all of an athlete's data. Identical samples are pre-aggregated into weighted
points. Each iteration tries several steps between iteratively reweighted least squares (IRLS),
which always reduces the loss, and Newton's method, which converges quickly. The steps differ in how
much curvature they assign to residuals beyond the threshold.

Convergence is checked per athlete using the duality gap. The linearised loss derivatives after such
a step are orthogonal to the features. Scaled to stay within the threshold, they are a feasible
point of the dual problem, whose objective value is a lower bound on the loss of any fit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import checkpoint, release_checkpoints
from wattmill.core.sizing import repartition_if_small
from wattmill.functions.arithmetic import zero_if_null, sum_aggregates
from wattmill.functions.zones import MAX_WATTS
from wattmill.models.curves import STANDARD_TEMP
from wattmill.models.linear import plane_moments, solve_plane
from wattmill.operators.totals import sum_by_record

# Residuals beyond this many beats per minute are penalised linearly instead of quadratically.
HUBER_DELTA = 10.0

# Fraction of the IRLS curvature that outliers retain in each of an iteration's candidate steps.
_DAMPING_FACTORS = [1.0, 0.25, 0.04, 0.002]

_RELATIVE_TOLERANCE = 5e-4
_ABSOLUTE_TOLERANCE = 5e-7

# A relative loss improvement below this means the fit has hit the floating-point precision limit.
_STALL_TOLERANCE = 1e-12

# Minimal regularisation that keeps the system solvable when a feature is constant.
_JITTER = 1e-11

_COEFFICIENTS = ("level", "slope_a", "slope_b")
_HESSIAN_COLUMNS = ("sum_1", "sum_a", "sum_b", "sum_aa", "sum_ab", "sum_bb")


def fit_huber(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Return each athlete's intercept, power and temperature slopes, and mean Huber loss."""
    valid_samples = samples.filter(
        col("watts").between(1, MAX_WATTS) & isnotnull("heartrate") & isnotnull("temp")
    )
    point_keys = {
        "watts": col("watts"),
        "warmth": col("temp") - STANDARD_TEMP,
        "heartrate": col("heartrate"),
    }
    points = checkpoint(
        sum_by_record(
            valid_samples, activities, {"repeats": lit(1)}, ["athlete_id"], point_keys
        )
    )
    fits = checkpoint(_init_least_squares(points))
    while not (trials := fits.filter(~col("done"))).isEmpty():
        updated_fits = _run_iteration(points, trials).unionByName(
            fits.filter("done"), True
        )
        previous_fits = fits
        fits = checkpoint(updated_fits.hint("rebalance"))
        release_checkpoints(previous_fits)
    release_checkpoints(points)
    return fits.select("athlete_id", "sample_count", "fit.*", "loss").toDF(
        "athlete_id",
        "sample_count",
        "intercept",
        "watts_slope",
        "temp_slope",
        "mean_loss",
    )


def _init_least_squares(points: DataFrame) -> DataFrame:
    """Initialise each athlete with a null ``fit`` and the least-squares solution as ``trial``."""
    sums = points.groupBy("athlete_id").agg(
        *sum_aggregates(_weighted_moments(col("heartrate"), lit(1.0)))
    )
    trial = struct(*_COEFFICIENTS)
    return _solve_with_jitter(sums).select(
        "athlete_id",
        when(lit(False), trial).alias("fit"),
        lit(float("inf")).alias("loss"),
        lit(False).alias("done"),
        lit(1.0).alias("damping"),
        trial.alias("trial"),
    )


def _run_iteration(points: DataFrame, trials: DataFrame) -> DataFrame:
    """Accept each athlete's best trial and generate new trials unless it converged or stalled."""
    athlete_window = Window.partitionBy("athlete_id")
    dual_bound = F.max("floor").over(athlete_window)
    converged = (
        col("loss") <= dual_bound * (1 + _RELATIVE_TOLERANCE) + _ABSOLUTE_TOLERANCE
    )
    stalled = col("loss") >= col("last_loss") * (1 - _STALL_TOLERANCE)
    trial_rank = row_number().over(athlete_window.orderBy("loss", "damping"))
    damping_factors = when(col("done"), lit(_DAMPING_FACTORS[:1])).otherwise(
        lit(_DAMPING_FACTORS)
    )
    damped_hessian = {
        name: expr(f"damping * {name} + (1 - damping) * in_{name}")
        for name in _HESSIAN_COLUMNS
    }
    steps = _solve_with_jitter(
        _evaluate_trials(points, trials)
        .withColumns({"done": converged | stalled, "place": trial_rank})
        .filter(col("place") == 1)
        .withColumn("damping", explode(damping_factors))
        .withColumns(damped_hessian)
    )
    trial = struct(*(expr(f"fit.{name} + {name} AS {name}") for name in _COEFFICIENTS))
    state_columns = ("athlete_id", "sample_count", "fit", "loss", "done", "damping")
    return steps.select(*state_columns, trial.alias("trial"))


def _evaluate_trials(points: DataFrame, trials: DataFrame) -> DataFrame:
    """Return each trial as ``fit``, with its loss, dual bound and moment sums for the next step."""
    residual = col("residual")
    prev_residual = col("before")
    dual = col("pull")
    curvature_factor = when(
        F.abs(prev_residual) > HUBER_DELTA, col("damping")
    ).otherwise(1.0)
    trial_points = (
        lookup_join(
            repartition_if_small(points), trials, ["athlete_id"], typical_rows=points
        )
        .withColumns(
            {"residual": _residual("trial"), "before": zero_if_null(_residual("fit"))}
        )
        .withColumn(
            "pull",
            _huber_weight(prev_residual)
            * (prev_residual + curvature_factor * (residual - prev_residual)),
        )
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("repeats") * value) / F.sum("repeats")

    clipped = _huber_weight(residual) * residual
    scale = _huber_weight(F.max(F.abs(dual)))
    inlier_moments = _weighted_moments(
        residual, (F.abs(residual) <= HUBER_DELTA).cast("double")
    )
    sums = trial_points.groupBy("athlete_id", "damping").agg(
        F.sum("repeats").alias("sample_count"),
        weighted_mean(clipped * (residual - clipped / 2)).alias("loss"),
        (
            scale * weighted_mean(dual * residual)
            - scale * scale * weighted_mean(dual * dual) / 2
        ).alias("floor"),
        *sum_aggregates(_weighted_moments(residual, _huber_weight(residual))),
        *sum_aggregates(
            {f"in_{name}": inlier_moments[name] for name in _HESSIAN_COLUMNS}
        ),
    )
    fits = trials.selectExpr(
        "athlete_id", "damping", "trial AS fit", "loss AS last_loss"
    )
    return sums.join(fits, ["athlete_id", "damping"])


def _weighted_moments(target: Column, weight: Column) -> dict[str, Column]:
    return plane_moments(col("watts"), col("warmth"), target, weight * col("repeats"))


def _solve_with_jitter(sums: DataFrame) -> DataFrame:
    penalties = (_JITTER * (col(name) + col("sum_1")) for name in ("sum_aa", "sum_bb"))
    return solve_plane(sums, *penalties)


def _residual(fit: str) -> Column:
    return expr(
        f"heartrate - ({fit}.level + {fit}.slope_a * watts + {fit}.slope_b * warmth)"
    )


def _huber_weight(residual: Column) -> Column:
    return HUBER_DELTA / greatest(F.abs(residual), lit(HUBER_DELTA))
