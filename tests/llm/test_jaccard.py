"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
    words_of,
)
from wattmill.llm import jaccard
from wattmill.llm.jaccard import Similarity, group_similar, find_similar_pairs


def get_shingles(text, size):
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    return {
        (i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j])
        for i, j in combinations(
            [idx for idx, shingles in enumerate(sets) if shingles], 2
        )
        if len(sets[i] & sets[j]) >= Fraction(str(threshold)) * len(sets[i] | sets[j])
    }


def brute_force_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts():
    """Generate chains of lightly edited copies, so many pairs are near the similarity threshold."""
    rng, texts = Random(1), []
    for _ in range(250):
        is_copy = texts and rng.random() < 0.9
        words = (
            list(rng.choice(texts)) if is_copy else prose(rng, rng.randint(1, 150), 40)
        )
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randrange(3)] = prose(rng, rng.randrange(3), 40)
        texts.append(words)
    return [rng.choice([str, str.upper])(" ".join(words)) for words in texts]


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 0.85), Similarity(1, 0.9)], ids=str
)
def test_groups_match_brute_force(spark, at_scale, similarity):
    long_text = " ".join(prose(Random(2), 20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_texts(),
        long_text,
        long_text[900:],
        *EDGE_CASE_TEXTS,
        "äö",
        "ÄÖ",
    ]
    shingle_sets = [get_shingles(text, similarity.words) for text in texts]
    input_df = with_conflicting_columns(
        make_documents(spark, texts), "size", "component_id"
    )
    actual = group_similar(input_df, similarity).orderBy("doc_id").collect()
    expected = brute_force_components(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets, similarity.threshold)
    )
    assert [row.component_id for row in actual] == expected
    assert [row.n_shingles for row in actual] == list(map(len, shingle_sets))
    assert all(row.is_first == (row.doc_id == row.component_id) for row in actual)
    assert preserves_conflicting_columns(actual)


def test_similar_pairs_of_distinct_shingle_sets_are_returned_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE", 5)
    texts = make_near_duplicate_texts()
    shingle_sets = [get_shingles(text, 5) for text in texts]
    representative_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    edges = brute_force_similar_pairs(shingle_sets, 0.8).items()
    pairs_df, members_df = find_similar_pairs(make_documents(spark, texts))
    assert collect_multiset(members_df, "doc_id", "representative_id") == dict.fromkeys(
        enumerate(representative_ids), 1
    )
    assert collect_multiset(pairs_df, "doc_id", "other_id", "jaccard") == {
        (*pair, similarity): 1
        for pair, similarity in edges
        if all(representative_ids[i] == i for i in pair)
    }


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(part) for part in (words[:20], words[:17], words[20:], words[20:36])
    ]
    result_df = group_similar(
        make_documents(spark, texts), Similarity(1, 0.85)
    ).orderBy("doc_id")
    assert [row.component_id for row in result_df.collect()] == [0, 0, 2, 3]


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify, pair_counts = jaccard._verify, []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    base_words = prose(Random(3), 200)
    edits = enumerate([*range(200)] * 4)
    texts = [
        " ".join([*base_words[:pos], f"own{i}", *base_words[pos + 1 :]])
        for i, pos in edits
    ]
    assert collect_multiset(
        group_similar(make_documents(spark, texts)), "component_id"
    ) == {(0,): 800}
    assert sum(pair_counts) < 20 * len(texts)


def test_marks_one_first_row_per_group_with_null_and_duplicate_ids(spark):
    input_df = make_documents(
        spark, ["a", "a", "b", "b", "c", "d"], [None, 7, 1, 1, 1, None]
    )
    assert collect_multiset(
        group_similar(input_df).filter("is_first"), "text", "doc_id", "component_id"
    ) == (dict.fromkeys([("a", 7, 7), ("b", 1, 1), ("c", 1, 1), ("d", None, None)], 1))


def test_empty_input_returns_no_rows(spark):
    assert group_similar(make_documents(spark, [])).collect() == []
