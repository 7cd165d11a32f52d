"""DataFrame size estimation for broadcast and repartitioning decisions."""

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame

from wattmill.core.scratch import checkpoint

# Approximate minimum on-disk size of a Spark input split, regardless of how many cores are idle.
_BYTES_PER_SPLIT = 4 << 20

# Minimum input size that justifies a separate task when per-row processing is expensive.
_MIN_BYTES_PER_TASK = 128 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for join planning. It uses file sizes and triggers no job."""
    return int(str(_optimized_plan(df).stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def checkpoint_for_broadcast(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join if its size estimate would prevent a broadcast.

    Estimates ignore the rows removed by filters and aggregations. Materializing the small side to
    get its actual size is cheap compared with shuffling the large side.
    """
    is_plain_scan = _optimized_plan(df).children().isEmpty()
    if is_plain_scan or _broadcast_threshold(df) < 0 or fits_broadcast(df):
        return df
    return checkpoint(df)


def repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small DataFrame to increase parallelism before expensive per-row processing.

    A large DataFrame already has enough input splits and is not shuffled.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 + size_bytes // _BYTES_PER_SPLIT
        else df
    )


def _optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
