"""Shared Spark utilities for the operators: column handling, row keys and checkpointing."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from wattmill.core.scratch import checkpoint
from wattmill.core.session import overridden, add_package_to_worker_path

# Target batch size for text processing in Python. A longer text is never split.
TEXT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class OperatorInput:
    """An operator's input DataFrame. The ``used`` columns are read and all others pass through."""

    table: DataFrame
    used: Sequence[str] = ("doc_id", "text")

    def __post_init__(self) -> None:
        add_package_to_worker_path(self.table.sparkSession)

    @property
    def rows(self) -> DataFrame:
        """The input with passthrough columns renamed to avoid collisions with internal columns."""
        return self.table.toDF(*self._working_names())

    def result(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the original column names and add ``results``, replacing same-named columns."""
        columns = []
        for name, internal_name in zip(self.table.columns, self._working_names()):
            if name in self.used:
                columns.append(results.get(name, col(name)).alias(name))
            elif name.lower() not in results:
                columns.append(col(internal_name).alias(name))
        new_columns = (
            value.alias(name)
            for name, value in results.items()
            if name not in self.used
        )
        return rows.select(*columns, *new_columns)

    def _working_names(self) -> list[str]:
        names = enumerate(self.table.columns)
        return [
            name if name in self.used else f"_carried_{index}" for index, name in names
        ]


def document_key() -> Column:
    """Build a document key that sorts by id, nulls last, with a text hash as the tiebreaker."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files on query completion, not on garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stage(rows: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """Checkpoint an intermediate result to shared storage and delete its upstream shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return checkpoint(rows, compression="zstd", batch_rows=batch_rows)


def sample_by_hash(
    rows: DataFrame, max_rows: int, *hash_columns: Column | str
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash. The scan emits only about twice that many."""
    row_hash = xxhash64(*hash_columns)
    fraction = 2 * max_rows / max(rows.count(), 1)
    sampled = rows.filter(row_hash / 2.0**64 + 0.5 <= fraction).distinct()
    return sampled.orderBy(row_hash, *rows.columns).limit(max_rows)


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries, len(values)])
        if stop > start
    )


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``batch_bytes`` bytes without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return iter_runs((np.cumsum(lengths) - lengths) // batch_bytes)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF batched by text size. Its first argument must be the texts."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_batches(columns[0])
        return pa.concat_arrays(
            [func(*(values[chunk] for values in columns)) for chunk in chunks]
        )

    return arrow_udf(apply_in_batches, return_type)


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose i-th element is ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose i-th element is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a column built by ``pack_binary_array``."""
    buffers = column.to_pylist()
    offsets = (
        lengths_to_offsets([len(buffer) for buffer in buffers])
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(buffers), dtype), offsets


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
