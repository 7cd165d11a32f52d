"""Count word windows (n-grams) across a corpus and join the counts back to the documents.

A corpus has as many windows as words, so one Spark row per window would shuffle many times the
corpus size. Instead, documents are grouped into blocks of a few megabytes. Each block
pre-aggregates its windows and sends one count request, a row of packed 32-bit fingerprints, to each
hash bucket. The bucket responds with the fingerprints that occur more than once in the corpus.

With very many blocks, requests would become tiny and a frequent window would skew its bucket with
a request from every block. Counts are therefore tree-aggregated over as many shuffle rounds (hops)
as needed. Each round merges a bounded number of senders and narrows the hash range. The counts do
not depend on the number of rounds.

Fingerprint collisions merge the counts of about one window in 4,000. Counts are therefore upper
bounds, and operators verify candidate matches against the texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, gcd, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from wattmill.core.scratch import release_checkpoints
from wattmill.core.session import shuffle_partitions
from wattmill.core.sizing import repartition_if_small
from wattmill.functions.arithmetic import integer_divide
from wattmill.llm.frames import (
    lengths_to_offsets,
    document_key,
    pack_binary_array,
    iter_runs,
    stage,
    unpack_binary_array,
)

# Sentinel for a window that occurs in more than one distinct context.
MIXED_CONTEXT = 0

_BLOCK_BYTES = 2 << 20
_BLOCKS_PER_BUCKET = 3

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 32

# Maximum requests per group. One round handles up to 8 GB and two rounds up to 32 TB.
_MOST_SENDERS = 4096

_MESSAGE_SCHEMA = (
    "sender long, lane long, prints binary, counts binary, contexts binary"
)

# Maps texts to their window hashes and a 32-bit context per window.
WindowExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _ShuffleRound:
    """Merges ``fan_in`` senders and partitions their hash range into ``fan_out`` subranges (lanes).

    In the final round, where ``remaining`` is zero, each lane is one hash bucket.
    """

    fan_in: int
    fan_out: int
    remaining: int
    tasks: int

    @property
    def _lane_width(self) -> int:
        return self.fan_out**self.remaining << 32

    @property
    def _print_type(self) -> type:
        return np.int64 if self.remaining else np.uint32

    @property
    def _stride(self) -> int:
        """Partition stride between senders, coprime with ``tasks`` to avoid skipping partitions."""
        strides = range(self.fan_out, self.fan_out + self.tasks)
        return next(stride for stride in strides if gcd(stride, self.tasks) == 1)

    def parcels(self, sender: int, *windows: np.ndarray) -> pa.Table:
        """Aggregate window counts and contexts by fingerprint and build one request per lane."""
        fingerprints, _, counts, contexts = _aggregate_counts(*windows)
        lanes, fingerprints = np.divmod(fingerprints, self._lane_width)
        lane_starts = np.flatnonzero(np.diff(lanes, prepend=-1))
        routing_keys = {
            "sender": np.full(len(lane_starts), sender),
            "lane": lanes[lane_starts],
        }
        return self._packed(
            routing_keys,
            np.append(lane_starts, len(lanes)),
            fingerprints,
            counts,
            contexts,
        )

    def opened(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deserialize requests or responses into fingerprints, counts and contexts."""
        fingerprints, offsets = unpack_binary_array(
            messages["prints"], self._print_type
        )
        fingerprints = (
            np.repeat(messages["lane"].to_numpy(), np.diff(offsets)) * self._lane_width
            + fingerprints
        )
        counts, _ = unpack_binary_array(messages["counts"], np.int64)
        return (
            fingerprints,
            counts,
            unpack_binary_array(messages["contexts"], np.uint32)[0],
        )

    def replies(
        self, requests: pa.Table, totals: np.ndarray, contexts: np.ndarray
    ) -> pa.Table:
        """Build responses with corpus-wide counts, omitting windows that occur only once."""
        fingerprints, offsets = unpack_binary_array(
            requests["prints"], self._print_type
        )
        repeated = np.flatnonzero(totals > 1)
        offsets = np.searchsorted(repeated, offsets)
        routing_keys = {"sender": requests["sender"], "lane": requests["lane"]}
        responses = self._packed(
            routing_keys,
            offsets,
            fingerprints[repeated],
            totals[repeated],
            contexts[repeated] != MIXED_CONTEXT,
        )
        return responses.filter(np.diff(offsets) > 0)

    def dealt(self, df: DataFrame, sender: Column, lane: Column) -> GroupedData:
        """Group by sender and lane. Groups are similar in size, so use round-robin, not hashing."""
        partition_id = ((sender * self._stride + lane) % self.tasks).cast("int")
        group_keys = {
            "task": partition_id,
            "group_sender": sender,
            "group_lane": lane.cast("long"),
        }
        return (
            df.withColumns(group_keys)
            .repartitionById(self.tasks, "task")
            .groupBy(*group_keys)
        )

    def staged(self, messages: DataFrame) -> DataFrame:
        """Checkpoint messages, limiting scan batches to the size of one group."""
        return stage(messages, batch_rows=self.fan_in)

    def _packed(
        self, routing_keys: dict, offsets: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        dtypes = {"prints": self._print_type, "counts": np.int64, "contexts": np.uint32}
        arrays = (
            values.astype(dtype, copy=False)
            for values, dtype in zip(columns, dtypes.values())
        )
        return pa.table(
            routing_keys
            | {
                name: pack_binary_array(array, offsets)
                for name, array in zip(dtypes, arrays)
            }
        )


@dataclass(frozen=True)
class WindowCounts:
    """Corpus-wide count lookup for the windows in one block."""

    answers: pa.Table
    hop: _ShuffleRound

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's count and whether it repeats with the same context every time."""
        totals, contexts = _lookup_counts(
            _fingerprints(hashes, self.hop), *self.hop.opened(self.answers)
        )
        return totals, contexts != MIXED_CONTEXT


def assign_blocks(documents: DataFrame) -> DataFrame:
    """Checkpoint documents with a unique ``row``, ``key``, ``split`` and per-split ``block``."""
    indexed = repartition_if_small(documents).withColumns(
        {
            "row": monotonically_increasing_id(),
            "key": document_key(),
            "split": spark_partition_id(),
        }
    )
    size = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    offset = arrow_udf(_cumulative_offsets, "long")(size)
    return stage(indexed.withColumn("block", integer_divide(offset, _BLOCK_BYTES)))


def map_with_counts(
    blocks: DataFrame,
    windows_of: WindowExtractor,
    func: Callable[[pa.Table, WindowCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Count all windows, apply ``func`` to each block's row, key and text, and checkpoint."""
    block_counts = dict(blocks.groupBy("split").agg(F.max("block") + 1).collect())
    split_offsets = lengths_to_offsets(
        [
            block_counts.get(split, 0)
            for split in range(max(block_counts, default=0) + 1)
        ]
    )
    split_offset = from_json(lit(str(split_offsets.tolist())), "array<long>")[
        col("split")
    ]
    texts = blocks.select(
        (split_offset + col("block")).alias("block"), "row", "key", "text"
    )
    hop = _plan_first_round(
        max(int(split_offsets[-1]), 1), shuffle_partitions(blocks.sparkSession)
    )

    def process_block(documents: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(documents, WindowCounts(block_responses, hop))

    requests = texts.select("block", "text").mapInArrow(
        partial(_build_count_requests, windows_of, hop), _MESSAGE_SCHEMA
    )
    responses = _resolve_count_requests(requests, hop)
    cogrouped = hop.dealt(texts, col("block"), lit(0)).cogroup(
        _group_by_origin(responses, hop)
    )
    result = stage(cogrouped.applyInArrow(process_block, schema))
    release_checkpoints(responses)
    return result


def _plan_first_round(blocks: int, tasks: int) -> _ShuffleRound:
    num_rounds = max(ceil(log(blocks, _MOST_SENDERS)), 1)
    fan_in, fan_out = (
        ceil(count ** (1 / num_rounds))
        for count in (blocks, blocks / _BLOCKS_PER_BUCKET)
    )
    return _ShuffleRound(fan_in, fan_out, num_rounds - 1, min(blocks, tasks))


def _build_count_requests(
    windows_of: WindowExtractor, hop: _ShuffleRound, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for block_slice in iter_runs(block_ids):
            hashes, contexts = windows_of(batch["text"][block_slice])
            windows = _fingerprints(hashes, hop), np.ones(len(hashes)), contexts
            yield from hop.parcels(block_ids[block_slice.start], *windows).to_batches()


def _resolve_count_requests(requests: DataFrame, hop: _ShuffleRound) -> DataFrame:
    """Recursively aggregate requests over the remaining rounds and checkpoint the responses."""
    next_hop = replace(hop, remaining=hop.remaining - 1)

    def count_bucket(group: pa.Table) -> pa.Table:
        _, inverse, totals, contexts = _aggregate_counts(*hop.opened(group))
        return hop.replies(group, totals[inverse], contexts[inverse])

    def forward_requests(group: pa.Table) -> pa.Table:
        return next_hop.parcels(
            group["sender"][0].as_py() // hop.fan_in, *hop.opened(group)
        )

    def propagate_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        return hop.replies(
            group, *_lookup_counts(hop.opened(group)[0], *next_hop.opened(responses))
        )

    if not hop.remaining:
        return hop.staged(
            _group_by_destination(requests, hop).applyInArrow(
                count_bucket, _MESSAGE_SCHEMA
            )
        )
    requests = hop.staged(requests)
    grouped = _group_by_destination(requests, hop)
    next_responses = _resolve_count_requests(
        grouped.applyInArrow(forward_requests, _MESSAGE_SCHEMA), next_hop
    )
    cogrouped = grouped.cogroup(_group_by_origin(next_responses, next_hop))
    responses = hop.staged(cogrouped.applyInArrow(propagate_responses, _MESSAGE_SCHEMA))
    release_checkpoints(requests, next_responses)
    return responses


def _group_by_destination(messages: DataFrame, hop: _ShuffleRound) -> GroupedData:
    return hop.dealt(messages, integer_divide("sender", hop.fan_in), col("lane"))


def _group_by_origin(messages: DataFrame, hop: _ShuffleRound) -> GroupedData:
    return hop.dealt(messages, col("sender"), integer_divide("lane", hop.fan_out))


def _cumulative_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    running_total = 0
    for sizes in batches:
        offsets = running_total + lengths_to_offsets(sizes.to_numpy())
        yield pa.array(offsets[:-1])
        running_total = offsets[-1]


def _fingerprints(hashes: np.ndarray, first: _ShuffleRound) -> np.ndarray:
    """Pack the bucket id into the upper 32 bits and keep the hash's lower 32 bits."""
    num_buckets = np.uint64(first.fan_out ** (first.remaining + 1))
    return ((hashes >> 32) * num_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(
        np.int64
    )


def _aggregate_counts(
    keys: np.ndarray, counts: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted unique keys, inverse indices, and per-key totals and merged contexts."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, counts, len(unique_keys)).astype(np.int64)
    merged_contexts = np.empty(len(unique_keys), np.uint32)
    merged_contexts[inverse] = contexts
    merged_contexts[inverse[merged_contexts[inverse] != contexts]] = MIXED_CONTEXT
    return unique_keys, inverse, totals, merged_contexts


def _lookup_counts(
    keys: np.ndarray,
    repeated_keys: np.ndarray,
    totals: np.ndarray,
    contexts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each key's count and context. Keys not in ``repeated_keys`` have a count of 1."""
    indices = (
        pc.index_in(keys, pa.array(repeated_keys))
        .fill_null(len(repeated_keys))
        .to_numpy()
    )
    return np.append(totals, 1)[indices], np.append(contexts, MIXED_CONTEXT)[indices]
