"""Store a corpus as one concatenated token id array, with Elias-Fano encoded document boundaries.

The array is split at document boundaries into shards of a few megabytes. Each shard is one Parquet
row, so Spark's writer can commit it safely on any file system:

- ``ids``: the token ids, as little-endian unsigned integers of ``id_bytes`` (2 or 4) bytes;
- ``boundaries``: each document's start offset plus the final end offset, Elias-Fano encoded;
- ``doc_ids``: each document's id minus ``first_doc_id``, same encoding; trailing nulls are omitted.

``shards/`` holds these rows, and ``starts/`` holds each shard's global token offset. There is no
per-document table: boundaries and ids together take about two bytes per document.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattmill.core.joins import lookup_join
from wattmill.core.ordered import Ordering, sort_balanced
from wattmill.core.session import add_package_to_worker_path
from wattmill.llm import elias_fano
from wattmill.llm.elias_fano import EliasFano
from wattmill.llm.frames import (
    OperatorInput,
    eager_shuffle_cleanup,
    pack_binary_array,
    iter_text_batches,
)
from wattmill.llm.tokenizing import Vocabulary, encoder_for

_TEXT_BYTES_PER_SHARD = 4 << 20
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "id_bytes": pa.int32(),
        "ids": pa.binary(),
        "boundaries": pa.binary(),
        "doc_ids": pa.binary(),
    }
)

# Parquet's defaults assume small rows. These options flush a row group after a few shards.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def write_tokens(documents: DataFrame, path: str, vocabulary: Vocabulary) -> None:
    """Tokenize each text in full and write the token ids to a new directory, sorted by ``doc_id``.

    A null or empty text produces only the end-of-document token. Rows are not deduplicated. Rows
    with the same id are ordered by a hash of their text, and null ids sort last.
    """
    spark = documents.sparkSession
    input_df = OperatorInput(documents).rows.select(col("doc_id").cast("long"), "text")
    sorted_df = sort_balanced(input_df, asc_nulls_last("doc_id"), xxhash64("text"))
    indexed_df = sorted_df.withColumn("position", monotonically_increasing_id())
    encode_partition = partial(_encode_shards, spark.sparkContext.broadcast(vocabulary))
    shards = indexed_df.mapInArrow(encode_partition, from_arrow_schema(_SHARD_SCHEMA))
    with eager_shuffle_cleanup(spark):
        shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/shards")

    # All shards have the same id width, so grouping by id_bytes yields a single group.
    ordering = Ordering(group=["id_bytes"], order=["shard"])
    shard_sizes = ordering.sliced(
        _read_shards(spark, path).select("id_bytes", "shard", "n_tokens")
    )
    shard_offsets = ordering.earlier(shard_sizes, start=(F.sum, "n_tokens")).select(
        "shard", "start"
    )
    shard_offsets.fillna(0).write.parquet(f"{path}/starts")


def read_tokens(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read stored documents as ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. ``between`` filters to an inclusive range of
    document ids, and shards outside that range are not read.
    """
    add_package_to_worker_path(spark)
    shards = _read_shards(spark, path)
    if between is not None:
        min_doc_id, max_doc_id = between
        shards = shards.where(
            (col("last_doc_id") >= min_doc_id) & (col("first_doc_id") <= max_doc_id)
        )
    shard_offsets = spark.read.schema("shard long, start long").parquet(
        f"{path}/starts"
    )
    shards_with_offsets = lookup_join(
        shards, shard_offsets, ["shard"], salt_by=["shard"]
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return shards_with_offsets.mapInArrow(
        partial(_unpack_shard_batches, between), schema
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _encode_shards(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(vocabulary.value)
    for batch in batches:
        for row_slice in iter_text_batches(batch["text"], _TEXT_BYTES_PER_SHARD):
            token_ids, boundaries = encoder.encode(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice].drop_null().to_numpy()
            shard = {
                "shard": batch["position"][row_slice.start],
                "first_doc_id": doc_ids[0] if len(doc_ids) else None,
                "last_doc_id": doc_ids[-1] if len(doc_ids) else None,
                "n_tokens": len(token_ids),
                "id_bytes": token_ids.itemsize,
                "ids": token_ids.tobytes(),
                "boundaries": elias_fano.encode(boundaries),
                "doc_ids": elias_fano.encode((doc_ids - doc_ids[:1]).view(np.uint64)),
            }
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)


def _unpack_shard_batches(
    between: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            yield _unpack_shard(batch[i : i + 1].to_pylist()[0], between)


def _unpack_shard(shard: dict, between: tuple[int, int] | None) -> pa.RecordBatch:
    boundaries = EliasFano(shard["boundaries"])
    relative_doc_ids = EliasFano(shard["doc_ids"])
    base_doc_id = shard["first_doc_id"] or 0
    start, stop = 0, len(boundaries) - 1
    if between is not None:
        start = bisect_left(relative_doc_ids, between[0] - base_doc_id)
        stop = bisect_right(relative_doc_ids, between[1] - base_doc_id, start)
    offsets = boundaries.select(start, stop + 1).astype(np.int64)
    doc_ids = pa.array(
        relative_doc_ids.select(start, min(stop, len(relative_doc_ids))).view(np.int64)
        + base_doc_id
    )
    null_doc_ids = pa.nulls(stop - start - len(doc_ids), pa.int64())
    token_ids = np.frombuffer(shard["ids"], f"<u{shard['id_bytes']}")[
        offsets[0] : offsets[-1]
    ]
    return pa.record_batch(
        {
            "doc_id": pa.concat_arrays([doc_ids, null_doc_ids]),
            "start": shard["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pack_binary_array(token_ids.astype("<u4"), offsets - offsets[0]),
        }
    )
