"""Typical weekly power distributions, found by k-means across all athletes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, sqrt

from wattmill.core.scratch import checkpoint
from wattmill.functions.arithmetic import sum_columns
from wattmill.operators.intensity import BAND_SHARES, compute_weekly_bands

PATTERN_COUNT = 4

_WEEK_KEYS = ["athlete_id", "week_start"]
_WEEKS_PER_TASK = 200_000


def cluster_weekly_patterns(
    samples: DataFrame,
    activities: DataFrame,
    patterns: int = PATTERN_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Assign each athlete's week to a ``cluster``, with its ``distance`` from the centre."""
    weeks = checkpoint(
        compute_weekly_bands(samples, activities).select(*_WEEK_KEYS, *BAND_SHARES)
    )
    assigned = _assign_clusters(weeks, patterns, seed)
    # One row per pattern.
    means = (avg(name).alias(f"mean_{name}") for name in BAND_SHARES)
    centres = assigned.groupBy("cluster").agg(*means)
    distance = sqrt(
        sum_columns((col(name) - col(f"mean_{name}")) ** 2 for name in BAND_SHARES)
    )
    return assigned.join(broadcast(centres), "cluster").select(
        *weeks.columns, "cluster", distance.alias("distance")
    )


def _assign_clusters(weeks: DataFrame, patterns: int, seed: int) -> DataFrame:
    week_count = weeks.count()
    if week_count == 0:
        return weeks.withColumn("cluster", lit(0))
    vectors = VectorAssembler(inputCols=BAND_SHARES, outputCol="features").transform(
        weeks
    )
    # The starting centres are drawn partition by partition. A layout that depends on nothing but
    # the rows gives the same groups on every run and on every cluster.
    tasks = 1 + week_count // _WEEKS_PER_TASK
    laid_out = vectors.repartition(tasks, *_WEEK_KEYS).sortWithinPartitions(*_WEEK_KEYS)
    means = KMeans(
        k=patterns, seed=seed, tol=1e-3, maxIter=300, predictionCol="cluster"
    )
    return means.fit(laid_out).transform(vectors).drop("features")
