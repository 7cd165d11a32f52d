"""Tests for benchmark contamination detection against brute-force greedy string tiling."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from wattmill.llm.tiling import find_leaks, find_greedy_tiles
from wattmill.llm.words import mix64


def brute_force_tiles(item, text, min_tile):
    item, text, tiles = list(item), list(text), []

    def get_match_length(item_start, text_start):
        pairs = enumerate(zip([*item[item_start:], None], [*text[text_start:], None]))
        return next(i for i, (left, right) in pairs if left is None or left != right)

    while True:
        matches = [
            (item_start, text_start, get_match_length(item_start, text_start))
            for item_start, word in enumerate(item)
            for text_start in range(len(text))
            if word == text[text_start]
        ]
        item_start, text_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_tile:
            return tiles
        tiles.append((item_start, text_start, length))
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


PHRASE = st.lists(st.integers(1, 3), max_size=6)
PHRASES = st.lists(st.tuples(PHRASE, st.integers(1, 12)), max_size=3)


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(PHRASES, PHRASES, PHRASES, st.integers(1, 5))
def test_running_karp_rabin_tiling_matches_brute_force(
    shared, item_prefix, text_suffix, min_tile
):
    item, text = (
        [word for phrase, repeats in phrases for word in phrase * repeats]
        for phrases in (item_prefix + shared, shared + text_suffix)
    )
    hashed = (mix64(np.array(words, np.uint64)) for words in (item, text))
    assert find_greedy_tiles(*hashed, min_tile) == brute_force_tiles(
        item, text, min_tile
    )


def test_detected_leaks_match_all_pairs_tiling(spark, either_scale):
    rng = Random(0)
    common_prefix = "which of the following is true".split()
    items = [common_prefix + prose(rng, rng.randrange(35)) for _ in range(24)] + [
        common_prefix
    ]
    texts = []
    for _ in range(80):
        item, size = rng.choice(items), rng.randint(3, 9)
        chunks = [
            item[i : i + size] for i in range(0, len(item), size) if rng.random() < 0.8
        ]
        chunks += [prose(rng, 12), prose(rng, 3)]
        texts.append(
            [word for chunk in rng.sample(chunks, len(chunks)) for word in chunk]
        )

    documents_df = with_conflicting_columns(
        make_documents(spark, list(map(" ".join, texts))), "coverage", "seeds"
    )
    result_df = find_leaks(
        documents_df, make_benchmark(spark, list(map(" ".join, items)))
    )
    rows = result_df.orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        expected_leaks = {}
        for i, item in enumerate(items):
            matched_words = sum(tile[2] for tile in brute_force_tiles(item, text, 4))
            if matched_words >= max(len(item) / 2, min(len(item), 10)):
                expected_leaks[i] = matched_words / len(item)
        assert (row.contaminated, row.item_ids) == (
            bool(expected_leaks),
            list(expected_leaks),
        )
        assert row.coverage == max(expected_leaks.values(), default=0)
    assert 20 < sum(row.contaminated for row in rows) < 70
    assert preserves_conflicting_columns(rows)


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark):
    item = "Élan moves the quick fox; then seven owls count all the stars."
    leak = "“THEN seven owls — count all the stars”… élan moves, the quick fox!"
    texts = [*EDGE_CASE_TEXTS, "filler " * 100_000 + leak, leak, leak, leak, "clean"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, None, 21, 21, 21]
    benchmark_df = make_benchmark(
        spark, [item, item, None, "", "one"], [1, 1, 2, None, 3]
    )
    result_df = find_leaks(make_documents(spark, texts, ids), benchmark_df)
    assert result_df.count() == len(texts)
    contaminated = collect_multiset(
        result_df.filter("contaminated"), "doc_id", "coverage"
    )
    assert contaminated == {(20, 1.0): 1, (None, 1.0): 1, (21, 1.0): 2}


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            make_documents(spark, []), make_benchmark(spark, ["a b c d"])
        ).collect()
        == []
    )
    assert (
        not find_leaks(make_documents(spark, ["a b c d"]), make_benchmark(spark, []))
        .first()
        .contaminated
    )
