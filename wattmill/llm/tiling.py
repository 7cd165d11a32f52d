"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Tiling covers a benchmark item with the word sequences it shares with a document, longest first and
without overlaps. Tile order is ignored, so an item is detected even if its sentences or answer
options were reordered or separated.

Only candidate pairs are tiled. Every tile contains a seed, an n-gram of the minimum tile length.
Document seeds are prefiltered with a fixed-size Bloom filter and joined to the benchmark seeds. A
pair is a candidate only if its shared seeds could reach the threshold. Benchmark size is unbounded.
"""

import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import release_checkpoints
from wattmill.core.sizing import repartition_if_small
from wattmill.functions.arithmetic import bit_mask
from wattmill.llm.frames import (
    OperatorInput,
    document_key,
    to_list_array,
    pack_binary_array,
    stage,
    make_text_udf,
)
from wattmill.llm.words import KarpRabin, Words, coverage_mask

# The Bloom filter takes 32 MB, with a false positive rate of 1 in 30 at 10 million benchmark words.
_BLOOM_FILTER_WORDS = 1 << 22

# A seed in more items than this is treated as boilerplate and joined only for items that need it.
_COMMON_SEED_ITEMS = 16

_INITIAL_SEARCH_LENGTH = 32


@dataclass(frozen=True)
class TilingConfig:
    """An item is leaked if tiles of at least ``min_tile`` words cover a ``threshold`` fraction.

    To avoid false positives from common phrases in short items, the tiles must also cover
    ``min_words`` words or the whole item. Items shorter than ``min_tile`` words never match.
    """

    min_tile: int = 4
    threshold: float = 0.5
    min_words: int = 10

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a tile needs a word, and the threshold must lie in (0, 1]"
            )

    def words_needed(self, length: Column) -> Column:
        """Return the number of tiled words required to flag an item of this length."""
        threshold_words = ceil(F.round(length * self.threshold, 9))
        return greatest(threshold_words, least(length, lit(self.min_words)))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Flag documents that contain an item from ``benchmark`` (``item_id``, ``text``).

    Adds ``contaminated``, the sorted ``item_ids`` of leaked items, and ``coverage``: the highest
    tiled fraction of a leaked item, or 0. Words are case-insensitive runs of letters and digits.

    Null and blank texts on either side never match. Ids may be null or duplicated; each row is
    evaluated on its own text, and item ids are deduplicated. Long texts are not truncated.
    """
    source = OperatorInput(documents)
    keyed_docs = source.rows.withColumn("key", document_key())
    items = _prepare_benchmark_items(benchmark, config)
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items)
    )
    prefilter_udf = make_text_udf(
        partial(_prefilter_texts, config.min_tile, bloom_filter),
        "words binary, seeds array<long>",
    )
    candidate_docs = repartition_if_small(keyed_docs.select("key", "text")).select(
        "key", inline(array(prefilter_udf("text")))
    )
    candidate_docs = stage(
        candidate_docs.filter(size("seeds") > 0).dropDuplicates(["key"])
    )

    pairs = stage(_find_candidate_pairs(candidate_docs, items, config))
    item_words = items.select(
        "item", "length", "needed", col("words").alias("item_words")
    )
    pair_words = lookup_join(
        pairs.join(candidate_docs.drop("seeds"), "key"),
        item_words,
        ["item"],
        salt_by=["key"],
    )
    count_tiled_udf = make_text_udf(
        partial(_count_tiled_words, config.min_tile), "long"
    )
    tiled = pair_words.withColumn(
        "tiled", explode(array(count_tiled_udf("words", "item_words")))
    )
    leaks = stage(
        tiled.filter(col("tiled") >= col("needed"))
        .groupBy("key")
        .agg(
            sort_array(collect_set("item.item_id")).alias("item_ids"),
            F.max(col("tiled") / col("length")).alias("coverage"),
        )
    )
    release_checkpoints(items, candidate_docs, pairs)
    bloom_filter.unpersist()
    return source.result(
        lookup_join(keyed_docs, leaks, ["key"], "left", salt_by=["key"]),
        contaminated=col("coverage").isNotNull(),
        coverage=coalesce("coverage", lit(0.0)),
        item_ids=coalesce("item_ids", array()),
    )


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two word sequences as (item start, text start, length) tuples.

    The longest unmarked match is always taken next, with ties broken by earliest position in the
    item, then in the text. Running Karp-Rabin finds matches by hashing runs of a search length,
    which is doubled while much longer matches exist and halved when no matches remain.
    """
    sequences = _TiledSequence(item), _TiledSequence(text)
    tiles: list[tuple[int, int, int]] = []
    search_length = max(min_tile, _INITIAL_SEARCH_LENGTH)
    while _has_common_run(*sequences, 2 * search_length):
        search_length *= 2
    upper_bound = 2 * search_length
    while upper_bound > min_tile:
        if not _has_common_run(*sequences, search_length):
            upper_bound = search_length
            search_length = max(min_tile, search_length // 2)
            continue
        longest = search_length
        while upper_bound - longest > 1:
            mid = (longest + upper_bound) // 2
            if _has_common_run(*sequences, mid):
                longest = mid
            else:
                upper_bound = mid
        tiles.extend(_mark_tiles(*sequences, longest))
        upper_bound = longest
        search_length = max(min_tile, min(search_length, longest - 1))
    return tiles


class _TiledSequence:
    """A word sequence with a mask of the words already covered by a tile."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), np.bool_)
        self._hashes = KarpRabin(words)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all runs of ``length`` unmarked words."""
        marked_cumsum = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(
            marked_cumsum[length:]
            == marked_cumsum[: max(len(marked_cumsum) - length, 0)]
        )
        return starts, self._hashes.of(starts, length)


def _has_common_run(item: _TiledSequence, text: _TiledSequence, length: int) -> bool:
    item_hashes = item.free_runs(length)[1].tolist()
    return bool(item_hashes) and not set(item_hashes).isdisjoint(
        text.free_runs(length)[1].tolist()
    )


def _mark_tiles(
    item: _TiledSequence, text: _TiledSequence, length: int
) -> Iterator[tuple[int, int, int]]:
    """Mark and yield matches of the given length, skipping any that overlap an earlier tile."""
    starts_by_hash = defaultdict(list)
    for start, run_hash in zip(
        *(column[::-1].tolist() for column in text.free_runs(length))
    ):
        starts_by_hash[run_hash].append(start)
    for start, run_hash in zip(*(column.tolist() for column in item.free_runs(length))):
        item_span = slice(start, start + length)
        while starts_by_hash.get(run_hash) and not item.marked[item_span].any():
            text_start = starts_by_hash[run_hash].pop()
            text_span = slice(text_start, text_start + length)
            if not text.marked[text_span].any() and np.array_equal(
                item.words[item_span], text.words[text_span]
            ):
                item.marked[item_span] = text.marked[text_span] = True
                yield start, text_start, length


def _tokenize_normalized(texts: pa.Array) -> Words:
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]+", " ")
    )
    return Words(normalized, string.whitespace + string.punctuation)


def _prefilter_texts(
    seed_length: int, sieve: Broadcast | None, texts: pa.Array
) -> pa.Array:
    """Return each text's seeds that pass the Bloom filter ``sieve``, and the words they cover.

    Only these words can be part of a tile. The word after each covered span is kept as a zeroed
    separator so that no tile crosses a gap.
    """
    words = _tokenize_normalized(texts)
    seed_starts, seeds = words.windows(seed_length)
    if sieve is not None:
        in_filter = (
            _decompress_bloom_filter(sieve.value)[(seeds >> 6) % _BLOOM_FILTER_WORDS]
            >> (seeds & 63)
        ) & 1 == 1
        seed_starts = seed_starts[in_filter]
        seeds = seeds[in_filter]
    is_covered = coverage_mask(
        seed_starts, seed_starts + seed_length, len(words.starts)
    )
    word_indices = np.flatnonzero(
        is_covered | np.roll(is_covered, 1) & (words.owners == np.roll(words.owners, 1))
    )
    columns = {
        "words": pack_binary_array(
            words.hashes[word_indices] * is_covered[word_indices],
            np.searchsorted(word_indices, words.bounds),
        ),
        "seeds": to_list_array(
            seeds.view(np.int64), np.searchsorted(seed_starts, words.bounds)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _prepare_benchmark_items(benchmark: DataFrame, config: TilingConfig) -> DataFrame:
    """Deduplicate items, extract their words and seeds, and drop those too short for a tile."""
    tokenize_udf = make_text_udf(
        partial(_prefilter_texts, config.min_tile, None),
        "words binary, seeds array<long>",
    )
    distinct_items = benchmark.select("item_id", "text").distinct()
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    items = distinct_items.select(
        item_key.alias("item"), inline(array(tokenize_udf("text")))
    )
    length = size("seeds") + (config.min_tile - 1)
    items_with_length = items.withColumns(
        {"length": length, "needed": config.words_needed(length)}
    )
    return stage(items_with_length.filter(size("seeds") > 0))


def _build_bloom_filter(items: DataFrame) -> bytes:
    """Build and compress a fixed-size Bloom filter with one bit set per benchmark seed."""
    seed = col("seed")
    filter_words = (
        items.select(explode("seeds").alias("seed"))
        .groupBy((shiftrightunsigned(seed, 6) % _BLOOM_FILTER_WORDS).alias("word"))
        .agg(bit_or(bit_mask(seed)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitset[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    return zlib.compress(bitset.tobytes(), 1)


@lru_cache(maxsize=1)
def _decompress_bloom_filter(sieve: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(sieve), np.uint64)


def _find_candidate_pairs(
    candidate_docs: DataFrame, items: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return the (document, item) pairs whose shared seeds could reach the coverage threshold.

    If an item's boilerplate seeds cannot reach the threshold alone, they are assumed to match and
    excluded from the join. This avoids a join explosion on phrases in many items and documents.
    """
    item_seeds = (
        items.select("item", "needed", explode("seeds").alias("seed"))
        .groupBy("item", "needed", "seed")
        .agg((count("*") * config.min_tile).alias("reach"))
    )
    seed_flags = item_seeds.groupBy("seed").agg(
        (count("*") > _COMMON_SEED_ITEMS).alias("is_common")
    )
    common_coverage = F.sum(when(col("is_common"), col("reach")).otherwise(0))
    assumed_coverage = common_coverage.over(Window.partitionBy("item"))
    join_seeds = stage(
        lookup_join(item_seeds, seed_flags, ["seed"])
        .withColumn(
            "granted",
            when(assumed_coverage < col("needed"), assumed_coverage).otherwise(0),
        )
        .filter(~col("is_common") | (col("granted") == 0))
    )
    doc_seeds = candidate_docs.select(
        "key", explode(array_distinct("seeds")).alias("seed")
    )
    seeds_by_pair = lookup_join(doc_seeds, join_seeds, ["seed"]).groupBy(
        "key", "item", "needed", "granted"
    )
    pair_coverage = seeds_by_pair.agg(F.sum("reach").alias("reach"))
    return pair_coverage.filter(col("reach") + col("granted") >= col("needed")).select(
        "key", "item"
    )


def _count_tiled_words(min_tile: int, texts: pa.Array, items: pa.Array) -> pa.Array:
    @cache
    def count_for_pair(text: bytes, item: bytes) -> int:
        sequences = np.frombuffer(item, np.uint64), np.frombuffer(text, np.uint64)
        return sum(length for _, _, length in find_greedy_tiles(*sequences, min_tile))

    return pa.array(
        map(count_for_pair, texts.to_pylist(), items.to_pylist()), pa.int64()
    )
