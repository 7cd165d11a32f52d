"""Data quality checks that reconcile the stores with each other and with the landing data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from wattmill.functions.arithmetic import zero_if_null
from wattmill.functions.dates import month_start
from wattmill.operators import feed as feed_ops
from wattmill.operators.totals import records

# Sampled and reported energy agree if their ratio, rounded to six decimals, is within these bounds.
AGREEMENT_RATIO_BOUNDS = (0.9, 1.1)


def compute_sample_totals(
    samples: DataFrame, *channels: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each activity's ``sample_count`` and integer checksums such as ``watts_sum``."""
    sums = (F.sum(col(name).try_cast("long")).alias(f"{name}_sum") for name in channels)
    return samples.groupBy(*by, "activity_id").agg(
        count("*").alias("sample_count"), *sums
    )


def with_sample_totals(
    activities: DataFrame, samples: DataFrame, *channels: str
) -> DataFrame:
    """Join ``compute_sample_totals`` to each activity; the count is 0 if it has no samples."""
    totals = compute_sample_totals(samples, *channels).withColumnRenamed(
        "activity_id", "id"
    )
    return activities.join(totals, "id", "left").withColumn(
        "sample_count", zero_if_null("sample_count")
    )


def summarize_sample_coverage(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Return one row with counts of activity records, samples, and samples visible to reports."""
    stored = records(activities, "start_date")
    workouts = stored.join(
        compute_sample_totals(samples, "watts"), "activity_id", "full"
    )
    has_record = col("start_date").isNotNull()
    return workouts.agg(
        F.max("start_date").alias("newest_start"),
        count_if(has_record).alias("record_count"),
        zero_if_null(F.sum("sample_count")).alias("sample_count"),
        zero_if_null(F.sum(when(has_record, col("sample_count")))).alias(
            "visible_count"
        ),
        zero_if_null(F.sum(when(has_record, col("watts_sum")))).alias("visible_watts"),
    )


def profile_fields(activities: DataFrame) -> DataFrame:
    """Compute each field's monthly null count and fill rate to help detect upstream changes."""
    non_null_counts = expr(
        "map(" + ", ".join(f"'{n}', count(`{n}`)" for n in activities.columns) + ")"
    )
    monthly_counts = activities.groupBy(
        month_start("start_date").alias("month_start")
    ).agg(count("*").alias("record_count"), non_null_counts.alias("filled"))
    field_counts = monthly_counts.select("*", explode("filled").alias("field", "count"))
    return field_counts.select(
        "month_start",
        "field",
        "record_count",
        (col("record_count") - col("count")).alias("null_count"),
        (col("count") / col("record_count")).alias("filled_share"),
    )


def find_cursor_misses(
    activities: DataFrame, feed: DataFrame, deletions: DataFrame, cursor: Column
) -> DataFrame:
    """Find ``backdated``, ``edited`` and ``deleted`` workouts missed by cursor-based ingestion."""
    content = feed_ops.editable_content()
    stored = records(activities, content.alias("stored"))
    up_to_cursor = feed_ops.get_latest_deliveries(feed).filter(
        col("start_date") <= cursor
    )
    delivered = records(
        feed_ops.to_activities(up_to_cursor, feed_ops.EDITABLE_FIELDS),
        content.alias("delivered"),
    )
    changed = (
        delivered.join(stored, "activity_id", "left")
        .filter(~col("delivered").eqNullSafe(col("stored")))
        .withColumn(
            "reason", when(col("stored").isNull(), "backdated").otherwise("edited")
        )
    )
    deleted = stored.join(
        deletions.select("activity_id").distinct(), "activity_id", "left_semi"
    )
    misses = changed.unionByName(
        deleted.withColumn("reason", lit("deleted")), allowMissingColumns=True
    )
    return misses.select(
        "activity_id",
        "reason",
        col("stored.start_date").alias("stored_start"),
        col("stored.kilojoules").alias("stored_kilojoules"),
        col("delivered.start_date").alias("delivered_start"),
        col("delivered.kilojoules").alias("delivered_kilojoules"),
    )


def find_integrity_violations(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Check activity records against their samples and return one row per workout and violation."""
    sample_counts = samples.groupBy("activity_id").agg(
        count("*").alias("sample_count"),
        count("watts").alias("power_count"),
        count("heartrate").alias("pulse_count"),
    )
    metadata = records(
        activities,
        "athlete_id",
        "start_date",
        "manual",
        "device_watts",
        "has_heartrate",
    )
    checks = {
        "orphan_samples": col("start_date").isNull(),
        "missing_samples": col("sample_count").isNull()
        & ~col("manual").eqNullSafe(True),
        "missing_power": col("device_watts") & (col("power_count") == 0),
        "missing_heartrate": col("has_heartrate") & (col("pulse_count") == 0),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return metadata.join(sample_counts, "activity_id", "full").select(
        "activity_id",
        explode(violations).alias("fault"),
        "athlete_id",
        "start_date",
        zero_if_null("sample_count").alias("sample_count"),
    )


def reconcile_energy(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Compare each workout's reported energy with the energy computed from its power samples."""
    sampled = (
        samples.filter(col("watts").isNotNull())
        .groupBy("activity_id")
        .agg((F.sum(greatest("watts", lit(0))) / 1000).alias("sampled_kj"))
    )
    reported = records(activities, "athlete_id", col("kilojoules").alias("reported_kj"))
    ratio = when(col("reported_kj") > 0, col("sampled_kj") / col("reported_kj"))
    verdict = (
        when(ratio.isNull(), "unreported")
        .when(F.round(ratio, 6).between(*AGREEMENT_RATIO_BOUNDS), "agrees")
        .otherwise("differs")
    )
    return reported.join(sampled, "activity_id").withColumns(
        {"ratio": ratio, "verdict": verdict}
    )
