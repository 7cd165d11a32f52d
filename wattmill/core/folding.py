"""Pack many narrow rows into a few compressed rows for cheaper joins, shuffles and sorts.

Spark shuffles and sorts in a row format, where readings take several times their columnar size.
Rows that differ only in their readings go to the same partition, so they can be packed together.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from wattmill.core.session import add_package_to_worker_path
from wattmill.schemas import LONG, struct

# Columns added to a packed row: source row count, compressed readings and uncompressed size.
PACKED_SCHEMA = struct(_fold_rows=LONG, _fold=BinaryType(), _fold_bytes=LONG)

# Groups with fewer rows than this are smaller unpacked, so scattered rows are not packed.
_MIN_PACK_ROWS = 32
_MAX_PACK_ROWS = 2048

# Target batch sizes per task: bytes when packing, approximate row count when unpacking.
_COALESCED_BATCH_BYTES = 16 << 20
_UNPACKED_BATCH_ROWS = 32768


def pack_rows(df: DataFrame, readings: Sequence[str]) -> DataFrame:
    """Pack rows that differ only in the ``readings`` columns, without a shuffle.

    The result can be joined, filtered and sorted on its other columns, and such columns can be
    added or dropped, before ``unpack_rows`` restores the rows. Packed input is returned unchanged.
    """
    if PACKED_SCHEMA.names[0] in df.columns or not (
        readings := _existing_columns(df, readings)
    ):
        return df
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(
        partial(_fold, readings), StructType([*df.schema, *PACKED_SCHEMA])
    )


def unpack_rows(df: DataFrame, readings: Sequence[str]) -> DataFrame:
    """Expand packed rows into their source rows, preserving order. Other rows are unchanged."""
    if PACKED_SCHEMA.names[0] not in df.columns:
        return df
    schema = df.drop(*PACKED_SCHEMA.names).schema
    return df.mapInArrow(
        partial(_unpack_batches, _existing_columns(df, readings)), schema
    )


def _existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if name in df.columns]


def _fold(
    readings: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for batch in _coalesce_batches(batches):
        sort_indices, offsets = _group_equal_keys(batch.drop_columns(readings))
        batch, counts = batch.take(sort_indices), np.diff(offsets, append=len(batch))
        values = batch.select(readings)
        payloads = [None] * len(offsets)
        sizes = np.zeros_like(counts)
        for i in np.flatnonzero(counts > 1):
            buffer = values.slice(offsets[i], counts[i]).serialize()
            payloads[i], sizes[i] = (
                codec.compress(_delta_encode(buffer), asbytes=True),
                buffer.size,
            )
        columns = [
            *batch.take(offsets).columns,
            counts,
            pa.array(payloads, pa.binary()),
            sizes,
        ]
        yield pa.record_batch(
            columns, names=[*batch.schema.names, *PACKED_SCHEMA.names]
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _COALESCED_BATCH_BYTES:
            yield _concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield _concat_batches(buffered)


def _group_equal_keys(keys: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal keys, and the offset of each pack or unpacked row."""
    codes = np.array(
        [key.dictionary_encode("encode").indices.to_numpy() for key in keys.columns]
    )
    sort_indices = np.lexsort(codes)
    group_starts = np.flatnonzero(
        np.diff(codes[:, sort_indices], prepend=-1).any(axis=0)
    )
    group_sizes = np.diff(group_starts, append=len(keys))
    index_in_group = np.arange(len(keys)) - np.repeat(group_starts, group_sizes)
    in_small_group = np.repeat(group_sizes < _MIN_PACK_ROWS, group_sizes)
    return sort_indices, np.flatnonzero(
        in_small_group | (index_in_group % _MAX_PACK_ROWS == 0)
    )


def _unpack_batches(
    readings: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, data = batch["_fold_rows"].to_numpy(), batch.drop_columns(
            PACKED_SCHEMA.names
        )
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(counts) // _UNPACKED_BATCH_ROWS, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts.tolist(), len(batch)]):
            parent_indices = np.repeat(np.arange(start, end), counts[start:end])
            keys = data.drop_columns(readings).take(parent_indices)
            values = _concat_batches(list(_decode_readings(batch[start:end], readings)))
            columns = [
                (values if name in readings else keys)[name]
                for name in data.schema.names
            ]
            yield pa.record_batch(columns, schema=data.schema)


def _decode_readings(
    packed_batch: pa.RecordBatch, readings: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield readings in row order, decoding packed rows and passing unpacked rows through."""
    codec = pa.Codec("zstd")
    values = packed_batch.select(readings)
    next_row = 0
    payloads = packed_batch["_fold"]
    sizes = packed_batch["_fold_bytes"].to_numpy()
    for i in np.flatnonzero(sizes).tolist():
        if next_row < i:
            yield values[next_row:i]
        buffer = _delta_decode(codec.decompress(payloads[i].as_buffer(), sizes[i]))
        yield pa.ipc.read_record_batch(buffer, values.schema)
        next_row = i + 1
    yield values[next_row:]


def _delta_encode(buffer: pa.Buffer) -> pa.Buffer:
    """Delta-encode a buffer as 64-bit words so that readings compress better.

    Arrow pads to whole words and deltas wrap on overflow, so this is lossless for any content.
    """
    return pa.py_buffer(np.diff(np.frombuffer(buffer, np.int64), prepend=0))


def _delta_decode(deltas: pa.Buffer) -> pa.Buffer:
    return pa.py_buffer(np.cumsum(np.frombuffer(deltas, np.int64)))


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    [batch] = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return batch
