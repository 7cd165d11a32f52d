"""Tests for PII patterns and tagger gradients, decoding and held-out accuracy. All PII is synthetic."""

import re
from dataclasses import astuple
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from wattmill.llm import personal_data, queries
from wattmill.llm.personal_data import TrainingConfig, find_personal_data, mask_spans
from wattmill.llm.personal_patterns import is_plausible, find_pattern_spans
from wattmill.llm.tagger import CORE, Tagger, decode, may_end_span

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark, ordinary):
    return personal_data.bootstrap_tagger(
        queries.read_table(spark, ordinary, "documents")
    )


def test_pattern_spans_match_reference_regexes():
    rng = Random(0)
    fragments = [
        *"a@.-_+ (1",
        "12.",
        "256",
        "0001.",
        "b.c",
        "4111111111111111",
        "555 0100",
    ]
    for text in ("".join(rng.choices(fragments, k=25)) for _ in range(5_000)):
        assert find_pattern_spans(text) == [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if kind == "email" or is_plausible(kind, match[0])
        ]


def test_drops_matches_that_fail_validation():
    text = "1.2.3.256, 1.2.3.0255, 4111 1111 1111 1112, 4111-1111-1111-1111, "
    text += "+1 555 010, +1 555 01000"
    matches = [text[start:end] for _, start, end in find_pattern_spans(text)]
    assert matches == ["1.2.3.0255", "4111-1111-1111-1111", "+1 555 01000"]
    assert find_pattern_spans("a" * 500_000 + " @ " + "9" * 500_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [param.astype(np.float64) for param in astuple(Tagger.untrained(3))]
    batch = rng.integers(40, 44, (7, 5)), rng.integers(3, size=(7, 5))
    for i, gradient in enumerate(Tagger(*weights).loss_and_gradients(*batch)[1]):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            Tagger(*weights[:i], perturbed, *weights[i + 1 :]).loss_and_gradients(
                *batch
            )[0]
            for perturbed in (weights[i] + step, weights[i] - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_windowed_decoding_finds_globally_optimal_tag_sequence():
    rng = np.random.default_rng(0)
    for _ in range(10):
        scores = rng.normal(size=(2, 3, 5))
        transitions = rng.normal(0, 2, (3, 3))
        scores_by_text = np.split(scores.transpose(2, 0, 1).reshape(-1, 3), [8])
        for tags, emissions in zip(
            decode(scores, np.array([4, 1]), transitions), scores_by_text, strict=True
        ):
            paths = np.array(
                [(0, *path) for path in product(range(3), repeat=len(emissions))]
            )
            step_scores = emissions[np.arange(len(emissions)), paths[:, 1:]]
            step_scores += transitions[paths[:, :-1], paths[:, 1:]]
            assert tags.tolist() == paths[step_scores.sum(axis=1).argmax(), 1:].tolist()


def test_decoding_is_skipped_only_for_texts_without_spans():
    rng = np.random.default_rng(0)
    scores = rng.normal([[3.5], [0], [0]], 1.5, (12, 3, 2_000))
    transitions = 2 * np.eye(3) + rng.normal(0, 0.5, (3, 3))
    has_span = np.any(decode(scores, np.full(1_000, 2), transitions), axis=1)
    is_skipped = ~may_end_span(scores, transitions).reshape(-1, 2).any(axis=1)
    assert has_span.any() and is_skipped.any() and not (has_span & is_skipped).any()


def test_detects_held_out_pii_without_flagging_clean_texts(spark, plentiful, tagger):
    clean_df = queries.read_table(spark, plentiful, "documents").filter(
        "text NOT RLIKE '[0-9@]'"
    )
    clean_texts = [
        row.text for row in clean_df.filter("n_chars > 900").orderBy("doc_id").tail(600)
    ]
    rng, texts, expected_spans = Random(0), [], []
    for clean_text in clean_texts:
        name = rng.choice(["kim", "a.rivera", "sam42"])
        number = rng.randrange(100, 200)
        kind, value = rng.choice(
            [
                ("email", f"{name} [at] example [dot] org"),
                ("email", f"{name}(at)example.com"),
                ("ip", f"192[.]0[.]2[.]{number}"),
                ("card", "4111.1111.1111.1111"),
                ("phone", f"(202) 555-0{number}"),
                ("phone", f"202-555-0{number}"),
            ]
        )
        # Choose offsets so that many of the values cross a window boundary.
        offset = clean_text.find(" ", rng.randrange(CORE - 40, CORE + 10)) + 1
        texts.append(f"{clean_text[:offset]}{value} {clean_text[offset:]}")
        expected_spans.append((kind, offset, offset + len(value), False))
    result_df = find_personal_data(
        make_documents(spark, texts + clean_texts), tagger
    ).orderBy("doc_id")
    actual_spans = [list(map(tuple, row.spans)) for row in result_df.collect()]
    assert (
        np.mean([spans == [span] for spans, span in zip(actual_spans, expected_spans)])
        > 0.9
    )
    assert not any(actual_spans[len(texts) :])


def test_ignores_non_pii_numbers(spark, tagger):
    non_pii_values = [
        *(
            "2025-06-24 08:16:38",
            "1,234,567,890",
            "3.14159265358",
            "1234 5678 9012 3456",
        ),
        *(
            "999.1.1.1",
            "v10.2.33",
            "a0e990881234567890c1",
            "1234567890123456",
            "+1 555 010",
        ),
    ]
    texts = [f"the figure {value} was in the report" for value in non_pii_values]
    assert (
        find_personal_data(make_documents(spark, texts), tagger)
        .filter("size(spans) > 0")
        .isEmpty()
    )


def test_edge_case_rows_are_fully_scanned_and_masked(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "🙂 " * 300_000 + "jo@example.org",
        *["at +4222222222222 now"] * 2,
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "spans"
    )
    actual = (
        find_personal_data(input_df, tagger)
        .withColumn("safe", mask_spans("text", "spans"))
        .collect()
    )
    expected = {text: text for text in EDGE_CASE_TEXTS}
    expected |= {texts[-3]: "🙂 " * 300_000 + "<EMAIL>", texts[-1]: "at <PHONE> now"}
    assert {row.text: row.safe for row in actual} == expected
    assert len(actual) == len(texts) and preserves_conflicting_columns(actual)
    assert find_personal_data(make_documents(spark, []), tagger).collect() == []


def test_learns_new_pii_format_from_annotations(spark):
    rows = [(None, None), ("no spans here", None)]
    for i in range(200):
        start = 4 * (i % 30)
        text = f"{'and ' * (i % 30)}202~555~0{100 + i} {'or so ' * 20}"
        rows.append((text, [("phone", start, start + 12), ("other", 0, 1)]))
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    trained_tagger = personal_data.train_tagger(
        spark.createDataFrame(rows, schema), TrainingConfig(steps=60)
    )
    assert trained_tagger.spans(["and 303~555~0199 or so", ""]) == [[(4, 4, 16)], []]


def test_bootstrap_tagger_handles_empty_corpus(spark):
    trained_tagger = personal_data.bootstrap_tagger(
        make_documents(spark, []), TrainingConfig(steps=2)
    )
    assert trained_tagger.spans([""]) == [[]]
