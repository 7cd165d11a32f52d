"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao et al., 2008).

When sets are sorted by ascending shingle frequency, two similar sets must share a shingle in their
prefixes. Only prefixes are joined, and shingles unique to one document are never shuffled, so most
documents skip the join. Length, positional and suffix filters run as the join condition, and each
remaining candidate pair is verified once against the full sets.

Shingles are word n-grams, tokenized on ASCII whitespace with A-Z lowercased, and are compared by
64-bit hash. A text shorter than the shingle size produces a single shingle. Null or blank texts
produce none and never match. Long texts are not truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattmill.core.components import connected_components
from wattmill.core.joins import lookup_join
from wattmill.core.scratch import release_checkpoints
from wattmill.llm import census
from wattmill.llm.frames import (
    OperatorInput,
    lengths_to_offsets,
    iter_text_batches,
    concat_ranges,
    stage,
    unpack_binary_array,
)
from wattmill.llm.words import Words

# Parity bitmaps for the suffix filter. Each column covers 64 hash buckets.
_SUFFIX_COLUMNS = ("suffix_0", "suffix_1", "suffix_2", "suffix_3")
_POSTING_COLUMNS = ("position", "node", "size", *_SUFFIX_COLUMNS)

# Postings for a frequent shingle are compared in tiles of about _TILE x _TILE.
_TILE = 2048


@dataclass(frozen=True)
class Similarity:
    """Shingle size in ``words`` and the inclusive Jaccard ``threshold`` for documents to match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_length(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the prefix length that guarantees a shared shingle with every similar set."""
        numerator, denominator = self._ratio
        return size * (denominator - numerator) // denominator + 1

    def is_reached(self, overlap: Column, sizes: Column) -> Column:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        numerator, denominator = self._ratio
        return denominator * overlap >= numerator * (sizes - overlap)


def group_similar(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add each document's ``n_shingles`` and its connected component in the similarity graph.

    ``component_id`` is the component's smallest id, and ``is_first`` marks exactly one row with
    that id per component. Rows with null or duplicate ids are processed normally; null ids sort
    last, and ties are broken by a hash of the text.

    Components are exact, but near-duplicate clusters are not expanded into all pairs. Each set
    with a given prefix shingle is first compared with one center set, which connects most of a
    cluster. A second pass verifies the remaining candidates, skipping those already connected.
    """
    source = OperatorInput(documents)
    blocks = census.assign_blocks(source.rows)
    members, sets = _deduplicate_sets(blocks, similarity)
    grouped = _relabel(
        members.withColumn("group", col("node")), _find_components(sets, similarity)
    )
    grouped = stage(grouped.select("row", "key", "size", "group"))
    representatives = grouped.groupBy("group").agg(
        F.min(struct("key", "row")).alias("first")
    )
    labeled = lookup_join(grouped, representatives, ["group"]).select(
        "row", "size", "first"
    )
    release_checkpoints(members, sets)
    return source.result(
        blocks.join(labeled, "row"),
        n_shingles=col("size"),
        component_id=col("first.key.doc_id"),
        is_first=col("row") == col("first.row"),
    )


def find_similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a document-to-representative mapping.

    Documents with identical sets are represented by their smallest id. The first DataFrame has one
    row per pair, with ``doc_id``, ``other_id`` and ``jaccard``; the second has each document's
    ``doc_id`` and ``representative_id``. Null and duplicate ids are returned unchanged.
    """
    blocks = census.assign_blocks(
        OperatorInput(documents).rows.select("doc_id", "text")
    )
    members, sets = _deduplicate_sets(blocks, similarity)
    postings = _build_postings(sets, similarity).withColumn("group", col("own.node"))
    edges = _verify(
        stage(_cross_group_candidates(postings, similarity)), sets, similarity
    )
    representatives = members.groupBy("node").agg(
        F.min("key.doc_id").alias("representative_id")
    )
    for side in ("high", "low"):
        edges = lookup_join(edges, representatives.toDF(side, f"{side}_id"), [side])
    ids = sort_array(array("high_id", "low_id"))
    return (
        edges.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard"),
        lookup_join(members, representatives, ["node"]).select(
            "key.doc_id", "representative_id"
        ),
    )


def _shingle_sets(
    texts: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    window_starts, shingles = words.windows(similarity.words, keep_short=True)
    offsets = np.searchsorted(window_starts, words.bounds)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.append(shingles != np.roll(shingles, 1), True)
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def _deduplicate_sets(
    blocks: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its set's ``node`` id, and the distinct sets that may have a match."""

    def extract_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = _shingle_sets(texts, similarity)
        return shingles, np.full(len(shingles), census.MIXED_CONTEXT, np.uint32)

    def sort_by_frequency(documents: pa.Table, counts: census.WindowCounts) -> pa.Table:
        shingles, offsets = _shingle_sets(documents["text"], similarity)
        frequencies, _ = counts.of(shingles)
        sizes = np.diff(offsets)
        num_unshared = np.diff(lengths_to_offsets(frequencies == 1)[offsets])
        sorted_sets: list[bytes | None] = [None] * len(sizes)
        for index in np.flatnonzero(
            (sizes > 0) & (num_unshared < similarity.prefix_length(sizes))
        ):
            doc_slice = slice(offsets[index], offsets[index + 1])
            sorted_sets[index] = shingles[doc_slice][
                np.argsort(frequencies[doc_slice], kind="stable")
            ].tobytes()
        return pa.table(
            {
                "row": documents["row"],
                "key": documents["key"],
                "size": sizes,
                "unshared": num_unshared,
                "shingles": pa.array(sorted_sets, pa.binary()),
                "digest": pa.array(
                    [data and sha256(data).digest() for data in sorted_sets],
                    pa.binary(),
                ),
            }
        )

    key_type = blocks.schema["key"].dataType.simpleString()
    schema = f"row long, key {key_type}, size long, unshared long, shingles binary, digest binary"
    records = census.map_with_counts(
        blocks, extract_shingles, sort_by_frequency, schema
    )
    candidates = records.filter(col("digest").isNotNull())
    agg_exprs = (
        any_value(name).alias(name) for name in ("size", "unshared", "shingles")
    )
    sets = stage(
        candidates.groupBy("digest").agg(F.min("row").alias("node"), *agg_exprs)
    )
    member_columns = ("row", "key", "size")
    candidate_members = lookup_join(
        candidates.select(*member_columns, "digest"),
        sets.select("digest", "node"),
        ["digest"],
    )
    singletons = records.filter(col("digest").isNull()).select(
        *member_columns, col("row").alias("node")
    )
    members = stage(singletons.unionByName(candidate_members.drop("digest")))
    release_checkpoints(records)
    return members, sets


def _build_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one posting per set and shared prefix ``shingle``, with filter inputs in ``own``."""

    def iter_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_batches(batch["shingles"]):
                yield _extract_prefixes(batch[chunk], similarity)

    schema = ", ".join(f"{name} long" for name in ("shingle", *_POSTING_COLUMNS))
    postings = sets.select("node", "unshared", "shingles").mapInArrow(
        iter_prefixes, schema
    )
    return stage(postings.select("shingle", struct(*_POSTING_COLUMNS).alias("own")))


def _extract_prefixes(sets: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    shingles, offsets = unpack_binary_array(sets["shingles"], np.int64)
    sizes = np.diff(offsets)
    num_unshared = sets["unshared"].to_numpy()
    lengths = similarity.prefix_length(sizes) - num_unshared
    prefix_indices = concat_ranges(offsets[:-1] + num_unshared, lengths)
    set_indices = np.repeat(np.arange(len(sets)), lengths)
    columns = {
        "shingle": shingles[prefix_indices],
        "position": prefix_indices - offsets[set_indices],
        "node": sets["node"].take(set_indices),
        "size": sizes[set_indices],
    }
    column_indices = (shingles >> 6) % len(_SUFFIX_COLUMNS)
    bit_masks = 1 << (shingles & 63)
    for index, name in enumerate(_SUFFIX_COLUMNS):
        parities = np.bitwise_xor.accumulate(
            np.where(column_indices == index, bit_masks, 0)
        )
        columns[name] = (
            parities[offsets[set_indices + 1] - 1] ^ parities[prefix_indices]
        )
    return pa.record_batch(columns)


def _filter_candidate_pairs(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct node pairs whose ``own`` and ``other`` postings pass all three filters.

    Each filter bounds the overlap assuming the joined shingle is the first one the sets share,
    which holds for one joined row of every similar pair. The suffix filter partitions both suffixes
    into fixed buckets, so it needs only one bit per bucket instead of the full sets: a parity
    mismatch means the bucket contains a shingle present on only one side.
    """
    left, right = col("own"), col("other")
    left_remaining = left["size"] - left["position"]
    right_remaining = right["size"] - right["position"]
    hamming_distance = sum(
        bit_count(left[name].bitwiseXOR(right[name])) for name in _SUFFIX_COLUMNS
    )
    length_bound = least(left["size"], right["size"])
    position_bound = least(left_remaining, right_remaining)
    suffix_bound = shiftright(left_remaining + right_remaining - hamming_distance, 1)
    for max_overlap in (length_bound, position_bound, suffix_bound):
        candidates = candidates.filter(
            similarity.is_reached(max_overlap, left["size"] + right["size"])
        )
    nodes = left["node"], right["node"]
    return candidates.select(
        greatest(*nodes).alias("high"), least(*nodes).alias("low")
    ).distinct()


def _cross_group_candidates(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return all candidate pairs whose sets are in different groups.

    The largest group in a shingle's posting list is never self-joined. The remaining comparisons
    are tiled to limit skew, so that no task receives all postings for a frequent shingle.
    """
    multi_group_shingles = (
        postings.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("holders"),
            F.max(struct("count", "group")).alias("largest"),
        )
        .filter(col("holders") > col("largest.count"))
    )
    candidate_postings = stage(
        lookup_join(postings, stage(multi_group_shingles), ["shingle"])
    )
    outside_largest_group = col("group") != col("largest.group")
    num_tile_rows = ceil((col("holders") - col("largest.count")) / _TILE)
    num_tile_columns = ceil(col("holders") / _TILE)
    left = candidate_postings.filter(outside_largest_group).select(
        "shingle",
        pmod(xxhash64("own.node"), num_tile_rows).alias("tile_row"),
        explode(sequence(lit(0), num_tile_columns - 1)).alias("tile_column"),
        "own",
        "group",
    )
    right = candidate_postings.select(
        "shingle",
        explode(sequence(lit(0), num_tile_rows - 1)).alias("tile_row"),
        pmod(xxhash64("own.node"), num_tile_columns).alias("tile_column"),
        col("own").alias("other"),
        when(outside_largest_group, col("group")).alias("other_group"),
    )
    candidates = left.join(right, ["shingle", "tile_row", "tile_column"])
    is_canonical_pair = col("other_group").isNull() | (
        col("group") < col("other_group")
    )
    return _filter_candidate_pairs(candidates.filter(is_canonical_pair), similarity)


def _verify(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs that meet the threshold, with their exact ``jaccard`` similarity."""
    joined = pairs
    for side in ("high", "low"):
        side_sets = sets.select(
            col("node").alias(side), col("shingles").alias(f"{side}_set")
        )
        joined = lookup_join(
            joined, side_sets, [side], salt_by=["high", "low"], typical_rows=pairs
        )
    scored = joined.mapInArrow(
        _compute_overlaps, "high long, low long, overlap long, sizes long"
    )
    overlap, sizes = col("overlap"), col("sizes")
    edges = scored.filter(similarity.is_reached(overlap, sizes))
    return stage(
        edges.select("high", "low", (overlap / (sizes - overlap)).alias("jaccard"))
    )


def _compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        overlaps, sizes = np.zeros((2, len(batch)), np.int64)
        for index, pair in enumerate(zip(batch["high_set"], batch["low_set"])):
            left, right = (np.frombuffer(side.as_buffer(), np.int64) for side in pair)
            overlaps[index] = len(np.intersect1d(left, right, assume_unique=True))
            sizes[index] = len(left) + len(right)
        columns = {
            "high": batch["high"],
            "low": batch["low"],
            "overlap": overlaps,
            "sizes": sizes,
        }
        yield pa.record_batch(columns)


def _find_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the component ``root`` for every ``node`` connected to a node with a smaller id."""
    postings = _build_postings(sets, similarity)
    # Use the set with the fewest rarer shingles as the center, as it is most similar to the rest.
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("own").alias("other"), count("*").alias("n")
    )
    centers = stage(shingle_stats.filter(col("n") > 1).drop("n"))
    candidates = lookup_join(postings, centers, ["shingle"]).filter(
        col("own.node") != col("other.node")
    )
    center_pairs = stage(_filter_candidate_pairs(candidates, similarity))
    roots = connected_components(
        _verify(center_pairs, sets, similarity).drop("jaccard")
    )

    grouped = stage(_relabel(postings.withColumn("group", col("own.node")), roots))
    release_checkpoints(postings, centers)
    remaining_pairs = stage(
        _cross_group_candidates(grouped, similarity).join(
            center_pairs, ["high", "low"], "anti"
        )
    )
    release_checkpoints(grouped, center_pairs)
    if (
        remaining_pairs.isEmpty()
        or (edges := _verify(remaining_pairs, sets, similarity)).isEmpty()
    ):
        return roots
    return connected_components(edges.drop("jaccard").union(roots))


def _relabel(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's ``group`` with its component root, if it has one."""
    joined = lookup_join(
        df, roots.withColumnRenamed("node", "group"), ["group"], "left"
    )
    return joined.withColumn("group", coalesce("root", "group")).drop("root")
