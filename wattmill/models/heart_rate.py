"""Predict per-minute heart rate from power and other workout features.

A global linear model is trained across all athletes. A per-athlete correction is then fitted to the
residuals and weighted by the amount of training data; unseen athletes use the global model alone.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import checkpoint
from wattmill.functions.arithmetic import (
    floor_to,
    zero_if_null,
    sum_aggregates,
    integer_divide,
)
from wattmill.functions.dates import timestamp_literal
from wattmill.functions.zones import MAX_WATTS, is_valid_active_sample
from wattmill.models.curves import STANDARD_TEMP, STANDARD_WATTS
from wattmill.models.linear import (
    fill_with_means,
    fit_ridge,
    plane_moments,
    solve_plane,
)
from wattmill.operators.totals import records

MIN_SAMPLES_PER_MINUTE = 30
FEATURES = (
    "power",
    "power_squared",
    "earlier_power",
    "warmth",
    "cadence",
    "drift",
    "warming_up",
)

# An athlete's correction gets half its weight after this many minutes of training data.
_PRIOR_MINUTES = 3

# Per-athlete ridge penalties, equal to 10 minutes at 50 watts and 30 at 10 degrees from the mean.
_POWER_PENALTY = 10 * 50.0**2
_WARMTH_PENALTY = 30 * 10.0**2


def build_minute_features(samples: DataFrame) -> DataFrame:
    """Return features and mean heart rate (``actual``) per workout minute with enough samples.

    No feature depends on heart rate or on whether it was recorded.
    """
    power_samples = samples.filter(
        col("time").isNotNull() & col("watts").between(0, MAX_WATTS)
    )
    minute = integer_divide(floor_to("time", 60), 60).alias("minute")
    valid_hr = when(is_valid_active_sample(), col("heartrate"))
    minute_stats = power_samples.groupBy("activity_id", minute).agg(
        when(count(valid_hr) >= MIN_SAMPLES_PER_MINUTE, avg(valid_hr)).alias("actual"),
        (avg("watts") - STANDARD_WATTS).alias("power"),
        (avg("temp") - STANDARD_TEMP).alias("warmth"),
        avg("cadence").alias("cadence"),
    )
    # Lag power by exploding and regrouping. A window would put a long recording in one partition.
    exploded = minute_stats.withColumn("ahead", explode(lit([0, 1])))

    def value_at_lag(name: str, lag: int) -> Column:
        return F.max(when(col("ahead") == lag, col(name)))

    features = exploded.groupBy(
        "activity_id", (col("minute") + col("ahead")).alias("minute")
    ).agg(
        *(
            value_at_lag(name, 0).alias(name)
            for name in ("actual", "power", "warmth", "cadence")
        ),
        coalesce(value_at_lag("power", 1), value_at_lag("power", 0)).alias(
            "earlier_power"
        ),
    )
    return features.filter(col("actual").isNotNull()).withColumns(
        {
            "power_squared": col("power") * col("power") / STANDARD_WATTS,
            "drift": least(greatest("minute", lit(0)), lit(120)),
            "warming_up": (col("minute") == 0).cast("double"),
        }
    )


def score_later_workouts(
    samples: DataFrame, activities: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Train on workouts starting before ``train_cutoff`` and score each minute of the rest."""
    is_training = (col("start_date") < timestamp_literal(train_cutoff)).alias(
        "is_training"
    )
    workouts = records(activities, "athlete_id", is_training)
    examples = checkpoint(
        lookup_join(
            checkpoint(build_minute_features(samples)), workouts, ["activity_id"]
        )
    )
    training = examples.filter("is_training")
    holdout = examples.filter(~col("is_training"))
    output_columns = ["activity_id", "minute", "athlete_id", "actual"]

    global_model = fit_ridge(fill_with_means(training, FEATURES), "actual", FEATURES)
    if global_model is None:
        return holdout.select(
            *output_columns, lit(None).cast("double").alias("predicted")
        )

    weighted_power = (2 * col("power") + col("earlier_power")) / 3
    temp = zero_if_null("warmth")
    moments = plane_moments(weighted_power, temp, col("error"))
    residual_sums = (
        training.withColumn("error", col("actual") - global_model.predict())
        .groupBy("athlete_id")
        .agg(*sum_aggregates(moments))
    )
    athlete_fits = solve_plane(residual_sums, _POWER_PENALTY, _WARMTH_PENALTY)
    shrinkage_factor = col("sum_1") / (col("sum_1") + _PRIOR_MINUTES)
    correction = shrinkage_factor * (
        col("level") + col("slope_a") * weighted_power + col("slope_b") * temp
    )
    predicted = (global_model.predict() + zero_if_null(correction)).alias("predicted")
    return lookup_join(holdout, athlete_fits, ["athlete_id"], "left").select(
        *output_columns, predicted
    )
