"""Linear regressions of energy and efficiency on training features, pooled across all athletes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, lead, when

from wattmill.functions.arithmetic import alias_columns, indicator, sum_columns
from wattmill.functions.dates import month_start, seconds_to_hours, week_start
from wattmill.functions.zones import POWER_BANDS, is_valid_active_sample
from wattmill.models.linear import build_coefficient_table
from wattmill.operators.intensity import BAND_SECONDS, band_indicators, band_shares
from wattmill.operators.totals import sum_by_record

MIN_MONTH_SECONDS = 600


def regress_weekly_energy(activities: DataFrame) -> DataFrame:
    """Regress weekly energy on workout count, duration, power and type."""
    features = {
        "workouts": count("*"),
        "mean_minutes": avg("moving_time") / 60,
        "mean_watts": avg("average_watts"),
        "commute_share": avg(indicator(col("commute"))),
        "trainer_share": avg(indicator(col("trainer"))),
    }
    weeks = (
        activities.dropna(subset=["kilojoules", "moving_time", "average_watts"])
        .groupBy("athlete_id", week_start("start_date"))
        .agg(F.sum("kilojoules").alias("energy"), *alias_columns(features))
    )
    return build_coefficient_table(weeks, "energy", list(features))


def regress_next_month_efficiency(
    samples: DataFrame, activities: DataFrame
) -> DataFrame:
    """Regress next month's change in power per heartbeat on this month's mix and hours."""
    measures = {
        **band_indicators(POWER_BANDS),
        "joules": col("watts"),
        "beats": col("heartrate"),
    }
    activities_with_month = activities.withColumn("month", month_start("start_date"))
    months = sum_by_record(
        samples.filter(is_valid_active_sample()),
        activities_with_month,
        measures,
        ["athlete_id", "month"],
    )

    total_seconds = sum_columns(BAND_SECONDS)
    efficiency = col("joules") / col("beats")
    month_window = Window.partitionBy("athlete_id").orderBy("month")
    has_next_month = lead("month").over(month_window) == add_months("month", 1)
    efficiency_ratio = when(
        has_next_month, lead(efficiency).over(month_window) / efficiency
    )
    training_df = (
        months.filter(total_seconds >= MIN_MONTH_SECONDS)
        .withColumns(
            {
                **band_shares(),
                "hours": seconds_to_hours(total_seconds),
                "change": efficiency_ratio,
            }
        )
        .filter(col("change").isNotNull())
    )
    return build_coefficient_table(
        training_df, "change", ["mid_share", "high_share", "hours"]
    )
