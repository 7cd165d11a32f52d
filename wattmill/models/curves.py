"""Model heart rate as a function of power, controlling for temperature."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, first, lit, try_divide

from wattmill.functions.dates import month_start
from wattmill.functions.zones import POWER, is_valid_active_sample
from wattmill.models.linear import plane_moments, solve_plane
from wattmill.operators.totals import sum_by_record, sum_by_week

STANDARD_TEMP = 20
HOT_TEMP = 30
STANDARD_WATTS = 200
MIN_SAMPLES = 300
CURVE_WATTS = list(POWER.breaks[1:-1])

_RIDGE_PENALTY = 1.0


def fit_monthly_curves(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Estimate each athlete's monthly heart rate at power zone boundaries, when mild and hot."""
    activities_with_month = activities.withColumn(
        "month_start", month_start("start_date")
    )
    moment_sums = sum_by_record(
        _filter_usable_samples(samples),
        activities_with_month,
        _regression_moments(),
        ["athlete_id", "month_start"],
    )
    fits = solve_plane(
        moment_sums.filter(col("sum_1") >= MIN_SAMPLES), _RIDGE_PENALTY, _RIDGE_PENALTY
    )

    def predict_heartrate(temp: int) -> Column:
        power_effect = col("slope_a") * (col("watts") - STANDARD_WATTS)
        return col("level") + power_effect + col("slope_b") * (temp - STANDARD_TEMP)

    return fits.withColumn("watts", explode(lit(CURVE_WATTS))).select(
        "athlete_id",
        "month_start",
        "watts",
        col("sum_1").alias("sample_count"),
        *(
            predict_heartrate(temp).alias(f"heartrate_at_{temp}")
            for temp in (STANDARD_TEMP, HOT_TEMP)
        ),
    )


def performance_trend(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute each athlete's weekly heart rate, normalized to standard power and temperature.

    Lower values mean better fitness. Slopes reuse the weekly sums, so samples are scanned once.
    """
    moments = _regression_moments()
    weeks = sum_by_week(
        _filter_usable_samples(samples), activities, moments, ["athlete_id"]
    )
    athlete_window = Window.partitionBy("athlete_id")
    weeks = weeks.select(
        "athlete_id",
        "week_start",
        col("sum_1").alias("sample_count"),
        *((col(f"sum_{name}") / col("sum_1")).alias(f"mean_{name}") for name in "aby"),
        *(F.sum(name).over(athlete_window).alias(name) for name in moments),
    )
    weeks = solve_plane(
        weeks.filter(col("sum_1") >= MIN_SAMPLES), _RIDGE_PENALTY, _RIDGE_PENALTY
    )
    normalized = expr("mean_y - slope_a * mean_a - slope_b * mean_b")
    baseline = first(normalized).over(athlete_window.orderBy("week_start"))
    return weeks.select(
        "athlete_id",
        "week_start",
        "sample_count",
        col("mean_y").alias("mean_heartrate"),
        normalized.alias("normalized_heartrate"),
        try_divide(normalized, baseline).alias("ratio_to_first"),
    )


def _filter_usable_samples(samples: DataFrame) -> DataFrame:
    return samples.filter(is_valid_active_sample() & col("temp").isNotNull())


def _regression_moments() -> dict[str, Column]:
    return plane_moments(
        col("watts") - STANDARD_WATTS, col("temp") - STANDARD_TEMP, col("heartrate")
    )
