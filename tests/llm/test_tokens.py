"""Round-trip tests for token files and their Elias-Fano encoding."""

from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from wattmill.llm import elias_fano, tokenizing
from wattmill.llm.token_store import read_tokens, write_tokens
from wattmill.llm.tokenizing import Encoder, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=2, by_word=True)


def encode_texts(vocabulary, texts):
    encode = Tokenizer.from_str(vocabulary.definition).encode
    end_ids = [vocabulary.end_id]
    return [
        encode(text or "", add_special_tokens=False).ids + end_ids for text in texts
    ]


def unpack_token_ids(rows):
    return [np.frombuffer(row.ids, "<u4").tolist() for row in rows]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)), st.integers(1, 90))
def test_elias_fano_round_trips_sorted_values(values, repeats):
    values = sorted(values * repeats)
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert list(sequence) == sequence.select(0, len(values)).tolist() == values


def test_elias_fano_size_is_within_one_bit_per_value_of_lower_bound():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1_000, 50_000))
    min_bits_per_value = np.log2(np.e * offsets[-1] / len(offsets))
    assert 8 * len(elias_fano.encode(offsets)) / len(offsets) < min_bits_per_value + 1


def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    rng, encoder = Random(0), Encoder(vocabulary)
    fragments = [
        *"aAsΣß'1.,东İ \t\n\x0b\x0c\x1c\x85  ́\0",
        "'ll",
        "<|endoftext|>",
        "🙂",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(50)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            tokens.tolist() for tokens in np.split(ids, offsets[1:-1])
        ] == encode_texts(vocabulary, texts)


def test_documents_round_trip_in_id_order(spark, at_scale, vocabulary, tmp_path):
    rng = Random(0)
    texts = [" ".join(prose(rng, rng.randrange(30))) for _ in range(1_500)]
    texts += [*EDGE_CASE_TEXTS, "long " * 100_000, "twice", "twice", "unnamed"]
    ids = [-(2**63), *range(0, 3 * (len(texts) - 4), 3), 2**63 - 1, 2**63 - 1, None]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts, ids)
    ).repartition(3)
    write_tokens(documents_df, str(tmp_path), vocabulary)

    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = encode_texts(vocabulary, texts)
    assert [row.doc_id for row in rows] == ids
    assert unpack_token_ids(rows) == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    rows_in_range = (
        read_tokens(spark, str(tmp_path), between=(899, 2_400))
        .orderBy("start")
        .collect()
    )
    assert rows_in_range == [row for row in rows if 899 <= (row.doc_id or 0) <= 2_400]


def test_supports_large_token_ids_and_whitespace_preserving_tokenizers(spark, tmp_path):
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=70_000)
    write_tokens(make_documents(spark, EDGE_CASE_TEXTS), str(tmp_path), vocabulary)
    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert unpack_token_ids(rows) == encode_texts(vocabulary, EDGE_CASE_TEXTS)


def test_empty_input_returns_no_rows(spark, vocabulary, tmp_path):
    write_tokens(make_documents(spark, []), str(tmp_path), vocabulary)
    assert read_tokens(spark, str(tmp_path)).collect() == []
