"""Tests for nearest neighbour search with binary quantisation against exact cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from wattmill.llm import neighbours
from wattmill.llm.neighbours import Quantiser, build_index, search

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("offset", [0, 3], ids=["uniform", "in_a_cone"])
def test_search_has_high_recall_and_exact_scores(spark, monkeypatch, offset):
    monkeypatch.setattr(neighbours, "_NUMBERS_PER_SIDE", 256 * 120)
    vectors = np.random.default_rng(0).normal(offset, size=(3_000, 48))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    actual = search(build_index(df), df.filter("vec_id % 20 = 0"), k=5).collect()
    cosines = unit(vectors) @ unit(vectors).T - 3 * np.eye(len(vectors))
    assert len(actual) == 150 * 5
    assert all(
        abs(row.score - cosines[row.query_id, row.vec_id]) < 1e-14 for row in actual
    )
    assert (
        np.mean(
            [row.vec_id in np.argsort(-cosines[row.query_id])[:5] for row in actual]
        )
        > 0.98
    )


def test_cosine_estimates_are_unbiased_with_calibrated_errors():
    vectors = np.random.default_rng(1).normal(0.5, size=(2_000, 64))
    quantiser = Quantiser(256, 0, {64: unit(vectors).mean(axis=0)})
    codes = pa.table(quantiser.encode(vectors[100:]))
    [(_, estimates, std_errors)] = neighbours._estimate_cosines(
        vectors[:100], codes, quantiser
    )
    z_scores = (estimates - unit(vectors[:100]) @ unit(vectors[100:]).T) / std_errors
    assert abs(z_scores.mean()) < 0.05
    assert 0.7 < z_scores.std() < 1.05


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [3e300, 4e300]),
        (2, [0.0, 1.0]),
        (1, [0.0, 1e-300]),
    ]
    edge_case_rows = [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (0, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + edge_case_rows, SCHEMA), "score", "length"
    )
    result_df = search(
        build_index(df), df.filter("vec_id = 0 OR vec_id > 3"), k=5
    ).orderBy("rank")
    assert list(map(tuple, result_df.collect())) == [
        (0, 1, 3, pytest.approx(0.6)),
        (0, 2, 1, 0.0),
        (0, 3, 2, 0.0),
    ]


def test_returns_lowest_ids_among_many_identical_vectors(spark):
    df = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(500)], SCHEMA
    )
    result_df = search(build_index(df), df.filter("vec_id = 1"), k=3).orderBy("rank")
    assert [row.vec_id for row in result_df.collect()] == [0, 2, 3]


def test_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert search(build_index(df), df).collect() == []
