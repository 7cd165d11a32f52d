"""Substring deduplication using a compacted De Bruijn graph of the corpus.

Each k-word window is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix, so a document
is a walk through the graph. A repeated edge extends a path if it has a single predecessor with the
same occurrence count; otherwise the graph branches. Joining these flags back to the documents
splits them into maximal non-branching paths in one step, regardless of path length (Minkin, Pham
and Medvedev, 2017). Later stages then process one row per passage instead of one per word.

Window hashes only identify candidate paths. Each occurrence is verified with a SHA-256 digest of
its source words and is removed only if an earlier occurrence has the same digest.
"""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import release_checkpoints
from wattmill.llm import census
from wattmill.llm.frames import OperatorInput, stage, make_text_udf
from wattmill.llm.words import Words

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also starts earlier.

    Occurrences are ordered by document id, then by position, and are all matched against the
    original input. Words are split on ASCII whitespace and compared without normalisation. Each
    word is removed with its trailing whitespace, and the rest of the text is unchanged. Adds
    ``n_words``, ``n_removed`` and ``removed`` (spans of zero-based word positions, end exclusive).

    Null text stays null and has no words. Null ids sort last, and rows sharing an id are ordered by
    text hash; among identical rows, one keeps its text. Long texts are not truncated. A duplicate
    is missed only if two different predecessors of an edge have a 32-bit hash collision.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    source = OperatorInput(documents)
    blocks = census.assign_blocks(source.rows)
    key_type = blocks.schema["key"].dataType.simpleString()
    paths = census.map_with_counts(
        blocks,
        partial(_build_edges, window),
        partial(_find_repeated_paths, window),
        f"row long, key {key_type}, start long, end long, digest binary",
    )
    with_spans = blocks.join(_find_duplicate_spans(paths), "row", "left")
    deduplicated = with_spans.withColumn(
        "cut", make_text_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)("text", "spans")
    )
    output_columns = ("text", "n_words", "n_removed", "removed")
    return source.result(
        deduplicated, **{name: col("cut")[name] for name in output_columns}
    )


def _build_edges(window: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each edge and its predecessor. A text's start counts as a branch."""
    words = Words(texts)
    window_starts, edges = words.windows(window)
    predecessors = np.maximum(
        np.roll(edges, 1).astype(np.uint32), census.MIXED_CONTEXT + 1
    )
    predecessors[window_starts == words.bounds[words.owners[window_starts]]] = (
        census.MIXED_CONTEXT
    )
    return edges, predecessors


def _find_repeated_paths(
    window: int, documents: pa.Table, counts: census.WindowCounts
) -> pa.Table:
    """Return the word spans of the repeated paths in each document.

    A path already seen in the same document is a confirmed duplicate. These spans get a null
    digest and are merged, so a text that repeats a single word produces only two rows.
    """
    words = Words(documents["text"])
    window_starts, edges = words.windows(window)
    occurrences, has_single_predecessor = counts.of(edges)
    extends_path = has_single_predecessor & (occurrences == np.roll(occurrences, 1))
    starts = window_starts[(occurrences > 1) & ~extends_path]
    ends = window_starts[(occurrences > 1) & ~np.roll(extends_path, -1)] + window
    candidates = [
        words.owners[starts],
        starts,
        ends,
        words.starts[starts],
        words.ends[ends - 1],
    ]

    spans, digests, seen = [], [], set()
    for doc_index, start, end, byte_start, byte_end in zip(
        *(column.tolist() for column in candidates)
    ):
        digest = sha256(b" ".join(words.data[byte_start:byte_end].split())).digest()
        is_duplicate = (doc_index, digest) in seen
        if is_duplicate and digests[-1] is None and start <= spans[-1][2]:
            spans[-1][2] = end
        else:
            seen.add((doc_index, digest))
            spans.append([doc_index, start, end])
            digests.append(None if is_duplicate else digest)

    doc_indices, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "row": documents["row"].take(doc_indices),
            "key": documents["key"].take(doc_indices),
            "start": starts - words.bounds[doc_indices],
            "end": ends - words.bounds[doc_indices],
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _find_duplicate_spans(paths: DataFrame) -> DataFrame:
    """Return each row's ``spans`` that duplicate an earlier occurrence."""
    position = struct("key", "row", "start")
    hashed_paths = paths.filter(col("digest").isNotNull())
    first_seen = stage(
        hashed_paths.groupBy("digest").agg(F.min(position).alias("origin"))
    )
    duplicates = (
        lookup_join(hashed_paths, first_seen, ["digest"])
        .filter(position != col("origin"))
        .drop("origin")
    )
    all_duplicates = duplicates.unionByName(paths.filter(col("digest").isNull()))
    spans = sort_array(collect_list(struct("start", "end")))
    result = stage(all_duplicates.groupBy("row").agg(spans.alias("spans")))
    release_checkpoints(paths, first_seen)
    return result


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    text_bytes = texts.cast(pa.binary()).to_pylist()
    removed = [_merge_spans(doc_spans or []) for doc_spans in spans.to_pylist()]
    for i, doc_spans in enumerate(removed):
        if doc_spans:
            starts = (
                words.starts[words.bounds[i] : words.bounds[i + 1]] - words.offsets[i]
            )
            boundaries = np.append(starts, len(text_bytes[i]))[
                np.ravel(doc_spans)
            ].tolist()
            keep_ranges = zip([0, *boundaries[1::2]], [*boundaries[0::2], None])
            text_bytes[i] = b"".join(
                text_bytes[i][byte_start:byte_end]
                for byte_start, byte_end in keep_ranges
            )
    columns = {
        "text": pa.array(text_bytes, pa.string()),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(
            [sum(end - start for start, end in doc_spans) for doc_spans in removed]
        ),
        "removed": pa.array(removed, _SPANS_TYPE),
    }
    return pa.record_batch(columns).to_struct_array()


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged
