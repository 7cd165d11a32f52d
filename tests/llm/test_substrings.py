"""Tests for substring deduplication against a brute-force sliding-window reference."""

from random import Random

import numpy as np
import pyarrow as pa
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
from wattmill.llm import census
from wattmill.llm.substrings import remove_repeated_passages
from wattmill.llm.words import Words


def brute_force_deduplicate(texts, window):
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        yield [word for i, word in enumerate(words) if i not in removed]


def make_overlapping_texts(vocab_size):
    """Generate texts that share overlapping passages, so that the graph branches."""
    rng, texts = Random(vocab_size), []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 4)):
            if texts and rng.random() < 0.6:
                words += rng.choice(texts)[rng.randrange(30) :][: rng.randrange(90)]
            else:
                words += prose(rng, rng.randrange(40), vocab_size) * rng.choice(
                    [1, 1, 3]
                )
        texts.append(words)
    return [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]


@pytest.mark.parametrize("window, vocabulary", [(20, 5_000), (7, 3), (1, 5_000)])
def test_deduplication_matches_brute_force(spark, at_scale, window, vocabulary):
    long_text = " ".join(prose(Random(0), 30_000, vocabulary) * 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *make_overlapping_texts(vocabulary),
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    input_df = with_conflicting_columns(make_documents(spark, texts), "N_WORDS")
    rows = remove_repeated_passages(input_df, window).orderBy("doc_id").collect()
    assert [words_of(row.text) for row in rows] == list(
        brute_force_deduplicate(texts, window)
    )
    for row, text in zip(rows, texts):
        assert (
            row.n_words
            == len(words_of(text))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.n_removed or row.text == text
    assert preserves_conflicting_columns(rows)


def test_multi_stage_counting_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(census, "_BLOCK_BYTES", 500)
    monkeypatch.setattr(census, "_MOST_SENDERS", 6)
    texts = [*make_overlapping_texts(5_000), *EDGE_CASE_TEXTS]
    rows = (
        remove_repeated_passages(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [words_of(row.text) for row in rows] == list(
        brute_force_deduplicate(texts, 20)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    result_df = remove_repeated_passages(
        make_documents(spark, ["a b c", " x\n\na  b\tc y\n"]), window=3
    )
    row = result_df.filter("doc_id = 1").first()
    assert (row.text, [tuple(span) for span in row.removed]) == (" x\n\ny\n", [(1, 4)])


def test_orders_null_ids_last_and_keeps_text_of_one_duplicate_row(spark):
    input_df = make_documents(
        spark, ["a b", "a b", "c d", "c d", "e f"], [None, 9, 1, 1, None]
    )
    assert collect_multiset(
        remove_repeated_passages(input_df, window=2), "doc_id", "text"
    ) == dict.fromkeys([(None, ""), (9, "a b"), (1, "c d"), (1, ""), (None, "e f")], 1)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_word_hashes_match_iff_words_are_equal():
    stems = [letter * size for letter in "aß\0" for size in range(1, 40)]
    words = stems + [f"{stem}b" for stem in stems]
    hashes = Words(pa.array([" ".join(words), None, "\n".join(words)])).hashes
    assert len(set(hashes)) == len(words)
    assert np.array_equal(*np.split(hashes, 2))
