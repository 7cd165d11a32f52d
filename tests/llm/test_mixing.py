"""Tests for source mixing against hand-computed targets."""

from dataclasses import replace
from random import Random

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words_of,
)
from wattmill.llm.mixing import Mixture, mix_documents, plan_mix

MIXTURE = Mixture((5, 2, 1), volume=1.5, max_repeats=2)
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build four sources of 2,000, 8,000, 10,000 and 20,000 words, in weight assignment order."""
    sources = ["B"] * 1_000 + ["a"] * 4_000 + ["é"] * 5_000 + [None] * 10_000
    rows = [(doc_id, "two words", source) for doc_id, source in enumerate(sources)]
    return spark.createDataFrame(rows, SCHEMA)


def test_excess_budget_from_capped_sources_is_redistributed_by_weight(
    corpus, either_scale
):
    totals_df = (
        plan_mix(corpus, MIXTURE)
        .groupBy("source", "target")
        .agg(expr("sum(size * copies)"))
    )
    expected = {"B": 4_000, "a": 14_000, "é": 7_000, None: 35_000}
    for source, target, sampled_size in totals_df.collect():
        assert target == pytest.approx(expected.pop(source))
        assert sampled_size == pytest.approx(target, rel=0.03)
    assert not expected


def test_output_matches_plan_regardless_of_partitioning(corpus):
    planned = plan_mix(corpus, MIXTURE).select("doc_id", "copies").collect()
    assert {copies for _, copies in planned} == {0, 1, 2}
    expected = {
        (doc_id, copy + 1): 1 for doc_id, copies in planned for copy in range(copies)
    }
    assert (
        collect_multiset(
            mix_documents(corpus.repartition(7), MIXTURE), "doc_id", "copy"
        )
        == expected
    )


def test_drops_unweighted_sources_and_enforces_max_repeats_despite_unused_budget(
    corpus,
):
    mixed_df = mix_documents(corpus, Mixture({"B": 1, "a": 9}, volume=1, max_repeats=3))
    assert collect_multiset(mixed_df, "source") == {("B",): 3_000, ("a",): 12_000}


def test_more_trials_reduce_target_error_for_small_sources_with_skewed_lengths(
    spark, at_scale
):
    rng = Random(0)
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1.2)), f"s{i % 12}") for i in range(600)
    ]
    skewed_df = spark.createDataFrame(rows, SCHEMA)
    multi_trial_config = replace(MIXTURE, trials=32)

    def get_relative_errors(plan_df):
        error = expr("abs(sum(size * copies) / target - 1)")
        return [
            row[-1]
            for row in sorted(plan_df.groupBy("source", "target").agg(error).collect())
        ]

    plan_df = plan_mix(skewed_df, multi_trial_config)
    baseline_errors = get_relative_errors(plan_mix(skewed_df, MIXTURE))
    multi_trial_errors = get_relative_errors(plan_df)
    assert all(
        after <= before
        for before, after in zip(baseline_errors, multi_trial_errors, strict=True)
    )
    assert max(multi_trial_errors) < 0.02 < 0.05 < max(baseline_errors)
    repartitioned_plan_df = plan_mix(skewed_df.repartition(7), multi_trial_config)
    assert collect_multiset(plan_df, "doc_id", "copies") == collect_multiset(
        repartitioned_plan_df, "doc_id", "copies"
    )


def test_trials_do_not_bias_sampling_by_document_length(spark):
    rows = [(i, "w " * (1 + i % 2 * 20), "only") for i in range(8_000)]
    plan_df = plan_mix(
        spark.createDataFrame(rows, SCHEMA), Mixture([1], volume=1.3, trials=32)
    )
    for _, avg_copies in plan_df.groupBy("size").avg("copies").collect():
        assert avg_copies == pytest.approx(1.3, abs=0.03)


def test_computes_size_and_copies_for_edge_case_rows(spark):
    rows = [(None, text, "odd") for text in EDGE_CASE_TEXTS] * 2 + [
        (1, None, "wordless")
    ]
    actual = plan_mix(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "Size"), MIXTURE
    ).collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        assert row.size == len(words_of(row.text))
        assert row.copies in ((0,) if row.source == "wordless" else (1, 2))


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(spark.createDataFrame([], SCHEMA), MIXTURE).collect() == []
