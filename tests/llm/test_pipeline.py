"""Per-stage and end-to-end tests for the corpus pipeline. Injected test texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from wattmill.llm.queries import read_table
from wattmill.llm.token_store import read_tokens

OUTPUT_COLUMNS = (
    "score",
    "is_first",
    "component_id",
    "contaminated",
    "size",
    "copies",
    "copy",
)
JUNK, COPY, NEAR_COPY, LEAK = range(10_000, 10_004)


@pytest.fixture(scope="module")
def planted(spark, ordinary):
    """Build a corpus of six clean documents, rows for each filter to drop, and edge cases."""
    docs_df = read_table(spark, ordinary, "documents")
    high_quality_df = docs_df.join(
        read_table(spark, ordinary, "labels").filter("quality = 1"), "doc_id", "semi"
    )
    texts = [
        row.text
        for row in high_quality_df.filter("n_chars > 1500")
        .select("text")
        .distinct()
        .collect()
    ]
    # Reversing the word order removes shared passages while the text still looks high quality.
    *clean_texts, leak_base_text = [
        " ".join(text.split(" ")[::-1]) for text in sorted(texts)[::9][:7]
    ]
    benchmark_words = read_table(spark, ordinary, "benchmark").first().text.split()
    cases = {
        JUNK: "BUY!! NOW!! " * 100,
        COPY: clean_texts[0],
        NEAR_COPY: clean_texts[1] + " the end",
        LEAK: " ".join([*benchmark_words[8:], leak_base_text, *benchmark_words[:8]]),
    }
    rows = [
        *enumerate(clean_texts),
        (2, clean_texts[2]),
        (None, clean_texts[3]),
        *cases.items(),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 100)
    rows = [
        (doc_id, text, None, "web" if doc_id else None, len(text) if text else None)
        for doc_id, text in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, docs_df.schema), *OUTPUT_COLUMNS
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality", [JUNK]),
        ("near_copies", [COPY, NEAR_COPY, 2, None]),
        ("decontamination", [LEAK]),
    ],
)
def test_filter_stage_drops_only_expected_rows(spark, ordinary, planted, name, dropped):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, planted, ordinary)
    rows = filtered_df.collect()
    assert filtered_df.columns == planted.columns and preserves_conflicting_columns(
        rows
    )
    assert all(row[column] == column for row in rows for column in OUTPUT_COLUMNS)
    removed_ids = [
        row.doc_id for row in (Counter(planted.collect()) - Counter(rows)).elements()
    ]
    checked_ids = [
        doc_id
        for doc_id in removed_ids
        if name != "quality" or doc_id not in range(100, 200)
    ]
    assert Counter(checked_ids) == Counter(dropped)


def test_every_mixed_row_is_tokenized(spark, ordinary, planted):
    mixed_df = corpus_pipeline.mix_sources(spark, planted, ordinary)
    assert mixed_df.columns == planted.columns and mixed_df.count() > planted.count()
    assert collect_multiset(
        corpus_pipeline.write_token_files(spark, mixed_df, ordinary), "doc_id"
    ) == (collect_multiset(mixed_df, "doc_id"))


def test_every_stage_handles_empty_input(spark, ordinary, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, planted.limit(0), ordinary).collect() == []


def test_pipeline_writes_contiguous_tokens_for_clean_documents(
    spark, ordinary, tmp_path
):
    manifest = (
        corpus_pipeline.run(spark, ordinary, str(tmp_path)).orderBy("start").collect()
    )
    assert [row.start for row in manifest] == [
        0,
        *(row.start + row.n_tokens for row in manifest[:-1]),
    ]
    tokens_df = read_tokens(spark, str(tmp_path))
    assert set(collect_multiset(tokens_df, "doc_id").values()) == {1, 2}

    retained_df = read_table(spark, ordinary, "documents").join(
        tokens_df, "doc_id", "semi"
    )
    texts = [row.text for row in retained_df.collect()]
    benchmark_items = [
        row.text for row in read_table(spark, ordinary, "benchmark").collect()
    ]
    assert len(texts) == len(set(texts)) > 500
    assert not any(item in text for item in benchmark_items for text in texts)
    label_counts = collect_multiset(
        retained_df.join(read_table(spark, ordinary, "labels"), "doc_id"), "quality"
    )
    assert label_counts[(0,)] < 0.02 * label_counts[(1,)]
