"""Parquet landing zones and helpers for the streams that consume them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wattmill.core import files
from wattmill.core.session import is_local, overridden, shuffle_partitions
from wattmill.schemas import LONG


class TableStream(Protocol):
    """A streaming job that incrementally maintains one table."""

    def run(self) -> None:
        """Process data that has arrived since the last run."""

    def read(self) -> DataFrame:
        """Read the table as of the last run."""


@dataclass(frozen=True)
class LandingZone:
    """An append-only directory of files that share a schema.

    A backlog is processed in micro-batches of ``batch_bytes``, or one file if that is larger. Job
    results do not depend on how files are grouped into batches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    batch_bytes: int = 256 << 30

    def add(self, df: DataFrame) -> None:
        """Append rows to the landing zone."""
        df.select(self.schema.names).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all rows currently in the landing zone."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the landing zone as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(self.path)


@dataclass(frozen=True)
class MicroBatchTable:
    """A table partitioned by micro-batch, so a replayed batch overwrites its own output."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the output of one batch."""
        df.select(self.schema.names).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the output of one batch."""
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read the output of all batches."""
        if not files.exists(self.spark, self.path):
            return files.empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("batch")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


def run_streams_until_caught_up(
    spark: SparkSession, root: str, **writers: DataStreamWriter
) -> None:
    """Run streaming queries concurrently until all available data is processed, then stop them.

    Each query has a named checkpoint under ``root`` and resumes from it on the next call.
    """
    num_partitions = shuffle_partitions(spark)
    if is_local(spark):
        # AQE does not coalesce state partitions; in local mode, extra partitions only add commits.
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Stop once the input is exhausted. Expired state can be evicted on the next run.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    queries = []
    try:
        with overridden(spark, settings):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", f"{root}/progress/{name}"
                )
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def compute_quantile_boundaries(
    df: DataFrame, column: str, num_splits: int
) -> list[int]:
    """Return quantiles of an integer or timestamp column that split ``df`` roughly evenly."""
    fractions = [i / num_splits for i in range(1, num_splits + 1)]
    quantiles = df.select(
        percentile_approx(col(column).cast(LONG), fractions, 100)
    ).first()
    return (quantiles[0] or [0] * num_splits)[:-1]


def split_by_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split ``df`` at ascending boundary values of a column, for incremental loading.

    Every row belongs to exactly one split. Rows with a null value go in the last split.
    """
    value = col(column).cast(LONG)
    within_bounds = [
        lit(False),
        *(value <= boundary for boundary in boundaries),
        lit(True),
    ]
    return [
        df.filter((~prev | value.isNull()) & curr)
        for prev, curr in pairwise(within_bounds)
    ]
