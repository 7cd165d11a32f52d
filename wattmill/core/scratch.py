"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wattmill.core import files
from wattmill.core.session import is_local

_CHECKPOINT_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CHECKPOINT_SCOPE: ContextVar[list[DataFrame] | None] = ContextVar("pins", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory accessible to all executors. It is deleted when the application exits."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/wattmill-{purpose}-{uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def checkpoint(
    df: DataFrame, compression: str = "snappy", batch_rows: int | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, truncating its lineage.

    The result survives executor loss, is unaffected by later changes to its inputs, and has a
    known size for join planning.

    The Parquet reader decodes thousands of rows per batch regardless of their width, but a batch
    never spans row groups. For very wide rows, set ``batch_rows`` to cap the rows per row group.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "pinned")
    write_options = {"parquet.block.row.count.limit": batch_rows} if batch_rows else {}
    df.write.mode("append").options(**write_options).parquet(
        path, compression=compression
    )
    checkpointed_df = spark.read.schema(df.schema).parquet(path)
    _CHECKPOINT_PATHS[checkpointed_df] = path
    if (scope := _CHECKPOINT_SCOPE.get()) is not None:
        scope.append(checkpointed_df)
    return checkpointed_df


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``checkpoint``; ignore other DataFrames."""
    for df in dfs:
        if path := _CHECKPOINT_PATHS.pop(df, None):
            fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_pins() -> Iterator[None]:
    """Release all checkpoints created in a ``with`` block or decorated function when it exits."""
    checkpoints: list[DataFrame] = []
    token = _CHECKPOINT_SCOPE.set(checkpoints)
    try:
        yield
    finally:
        _CHECKPOINT_SCOPE.reset(token)
        release_checkpoints(*checkpoints)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattmill-"))
    return sc.getCheckpointDir()
