"""Tests for the named corpus queries on realistic data against SQL and Python references."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import connect_duckdb
from tests.llm.corpus import words_of
from wattmill.llm import queries
from wattmill.llm.personal_patterns import PII_KINDS, find_pattern_spans
from wattmill.llm.tokenizing import Vocabulary


@pytest.fixture(scope="module")
def texts(ordinary):
    return dict(
        connect_duckdb(ordinary)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.similar_documents]
)
def test_exact_queries_match_reference_sql(spark, ordinary, query):
    result_df = query(spark, ordinary)
    expected = connect_duckdb(ordinary).sql(queries.get_reference_sql(query))
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_benchmark_leaks_reports_exactly_the_quoted_items(spark, ordinary, texts):
    items = (
        connect_duckdb(ordinary)
        .sql("SELECT item_id, text FROM benchmark ORDER BY 1")
        .fetchall()
    )
    actual = {
        row.doc_id: row.item_ids
        for row in queries.benchmark_leaks(spark, ordinary).collect()
    }
    assert actual == {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }


def test_source_mix_upsamples_corpus_by_50_percent(spark, plentiful):
    mix = queries.source_mix(spark, plentiful).toPandas()
    source_totals = mix.groupby(["source_size", "target"], as_index=False)[
        ["size", "taken"]
    ].sum()
    assert (
        source_totals["size"].equals(source_totals.source_size)
        and (mix.taken <= 2 * mix["size"]).all()
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    np.testing.assert_allclose(source_totals.taken, source_totals.target, rtol=0.15)


def test_nearest_embeddings_meets_recall_target(spark, plentiful):
    vectors = np.stack(
        connect_duckdb(plentiful).sql("FROM embeddings ORDER BY vec_id").df().embedding
    )
    vectors = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    true_neighbours = np.argsort(-vectors[::50] @ vectors.T, axis=1)[:, 1:6]
    actual = queries.nearest_embeddings(spark, plentiful).collect()
    assert (
        sum(row.vec_id in true_neighbours[row.query_id // 50] for row in actual)
        > 0.98 * true_neighbours.size
    )


def test_token_checksums_match_reference_tokenizer(spark, ordinary, texts):
    tokenizer = Tokenizer.from_str(Vocabulary.load("word_bpe_49k.json", 2).definition)
    expected, start = [], 0
    for doc_id, text in texts.items():
        token_ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.token_files(spark, ordinary).collect())) == expected
    )


def test_tagger_adds_no_spans_when_pii_is_not_obfuscated(spark, ordinary, texts):
    for row in queries.personal_data_spans(spark, ordinary).collect():
        spans = find_pattern_spans(texts[row.doc_id])
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            row.spans.count(kind) for kind in PII_KINDS
        ]


def test_extracts_article_text_from_every_page(spark, plentiful):
    expected = {}
    for page_id, page_html in (
        connect_duckdb(plentiful).sql("SELECT page_id, html FROM pages").fetchall()
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        expected[page_id] = " ".join(
            words_of(html.unescape(re.sub("<.*?>", " ", article)))
        )
    actual = queries.page_articles(spark, plentiful).collect()
    assert {row.page_id: row.text for row in actual} == expected
