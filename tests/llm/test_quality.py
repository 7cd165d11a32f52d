"""Tests for the factorisation machine's scoring formula and its accuracy on held-out labels."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from wattmill.llm import queries
from wattmill.llm.quality import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    score_quality,
    train_quality_model,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 9))
    values = rng.normal(size=9)
    terms = weights[1:] * values
    pairwise_sum = sum(terms[:, i] @ terms[:, j] for i, j in combinations(range(9), 2))
    features = SparseRows(np.arange(9), values, np.array([0, 9]))
    actual = FactorisationMachine(0.5, weights).logits(features)
    assert actual == pytest.approx([0.5 + weights[0] @ values + pairwise_sum])


def test_learns_nonlinear_xor_interaction():
    features = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32), np.arange(5) * 2
    )
    model = FactorisationMachine.fit(
        features, np.array([0, 1, 1, 0]), 4, TrainingConfig()
    )
    assert (model.logits(features) * [-1, 1, 1, -1] > 1).all()


def test_predicts_held_out_labels(spark, plentiful):
    labelled_df = queries.quality_scores(spark, plentiful).join(
        queries.read_table(spark, plentiful, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        labelled_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] > 0.98
    assert acceptance_rates[0] < 0.1


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark):
    texts = [*EDGE_CASE_TEXTS, "long text " * 300_000, "one", "one"]
    docs_df = make_documents(spark, texts, [*range(len(texts) - 2), 3, None])
    docs_df = with_conflicting_columns(
        docs_df.withColumn("pages", length("text") - 5), "score", "metadata"
    )
    labels_df = spark.createDataFrame(
        [(0, 0), (3, 1), (3, 1), (4, None), (None, 1), (99, 0)], LABEL_SCHEMA
    )
    actual = score_quality(
        docs_df, train_quality_model(docs_df, labels_df, ["pages", "host"])
    ).collect()
    scores = {row.text: row.score for row in actual}
    assert len(actual) == len(texts) and preserves_conflicting_columns(actual)
    assert all(0 <= row.score == scores[row.text] <= 1 for row in actual)
    assert scores[None] < 0.1 and scores["one"] > 0.9


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_quality_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_quality(make_documents(spark, []), model).collect() == []
    null_row, empty_row = score_quality(
        make_documents(spark, [None, ""]), model
    ).collect()
    assert null_row.score == empty_row.score == pytest.approx(0.5, abs=0.01)
