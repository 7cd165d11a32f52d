"""Alternative sample layouts: partitioned by workout for data exchange, or by week for queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattmill import schemas
from wattmill.core.files import listing_many_folders
from wattmill.core.ordered import sort_balanced
from wattmill.functions.dates import lookback_cutoff, utc_date, week_start
from wattmill.operators.timeline import with_start_date

_WEEK_PARTITIONED_SCHEMA = schemas.struct(
    activity_id=schemas.LONG, **schemas.CHANNEL_TYPES, start_week=schemas.DATE
)


def write_activity_partitions(samples: DataFrame, root: str) -> None:
    """Write ``activity_id=ID`` folders, replacing those of the given workouts and no others."""
    (
        sort_balanced(samples, "activity_id", "time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("activity_id")
        .parquet(root)
    )


def read_activity_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Read ``activity_id=ID`` folders as one table, taking the id from the folder name.

    A channel that a file lacks is null. If number types differ too, use ``mixed.read_by_name``.
    """
    with listing_many_folders(spark):
        return (
            spark.read.schema(schemas.SAMPLE_SCHEMA)
            .parquet(root)
            .select(schemas.SAMPLE_SCHEMA.names)
        )


def write_week_partitions(samples: DataFrame, activities: DataFrame, root: str) -> None:
    """Write samples to a new ``root``, partitioned by their workout's start week.

    Files are sorted and contain multiple workouts. Samples without a record go to the null partition.
    """
    dated_df = with_start_date(samples, activities, how="left")
    dated_df = dated_df.select(
        *samples.columns, week_start("start_date").alias("start_week")
    )
    sorted_df = sort_balanced(dated_df, "start_week", "activity_id", "time")
    sorted_df.write.partitionBy("start_week").parquet(root)


def read_week_partitions(
    spark: SparkSession,
    root: str,
    lookback_weeks: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Read samples with their ``start_week``, pruning partitions before the optional lookback window."""
    with listing_many_folders(spark):
        samples = spark.read.schema(_WEEK_PARTITIONED_SCHEMA).parquet(root)
    if lookback_weeks is None:
        return samples
    return samples.filter(
        col("start_week") >= utc_date(lookback_cutoff(as_of, lookback_weeks))
    )
