"""PII detection and masking for e-mail addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level tagger scans every text in full and
adds what they miss, such as ``jo [at] example [dot] org`` or a phone number with no country code.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from wattmill.core.sizing import repartition_if_small
from wattmill.llm.frames import OperatorInput, sample_by_hash, make_text_udf
from wattmill.llm.personal_examples import generate_synthetic_examples
from wattmill.llm.personal_patterns import (
    PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    is_plausible,
    find_pattern_spans,
)
from wattmill.llm.tagger import Tagger

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_examples`` excerpts of ``width`` characters are collected."""

    max_examples: int = 12_000
    width: int = 80
    steps: int = 800
    seed: int = 0


def train_tagger(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger on ``text`` and its ``spans``, an array of (kind, start, exclusive end).

    The examples are one excerpt around each span and one at a random offset in each text. Null
    texts and spans of unsupported kinds are ignored.
    """
    width = config.width
    supported_spans = F.filter("spans", lambda span: span["kind"].isin(*PII_KINDS))
    valid_df = labelled_df.filter(col("text").isNotNull()).select(
        "text", supported_spans.alias("spans")
    )
    context_offsets = transform(
        "spans", lambda span: span["start"] - pmod(F.hash(span), width // 2)
    )
    offsets = array_append(
        coalesce(context_offsets, array()), _random_excerpt_offset(width)
    )
    offset = greatest("offset", lit(0))
    overlapping_spans = F.filter(
        "spans", lambda span: (span["end"] > offset) & (span["start"] < offset + width)
    )
    relative_spans = transform(
        overlapping_spans,
        lambda span: struct(span["kind"], span["start"] - offset, span["end"] - offset),
    )
    excerpts_df = valid_df.withColumn("offset", explode(offsets)).select(
        substring("text", offset + 1, width).alias("text"),
        relative_spans.alias("spans"),
    )
    sample = sample_by_hash(
        excerpts_df, config.max_examples, lit(config.seed), "text"
    ).collect()
    return _fit_tagger(
        [(text, [Span(*span) for span in spans or []]) for text, spans in sample],
        config,
    )


def bootstrap_tagger(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger without annotations by inserting synthetic values into corpus excerpts."""
    excerpt = substring("text", _random_excerpt_offset(config.width) + 1, config.width)
    excerpts_df = documents.select(excerpt.alias("text"))
    sample = sample_by_hash(
        excerpts_df, config.max_examples, lit(config.seed), "text"
    ).collect()
    texts = [row.text for row in sample if row.text]
    examples = generate_synthetic_examples(
        texts, config.max_examples, config.width, config.seed
    )
    return _fit_tagger(examples, config)


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add PII ``spans``: kind, start and exclusive end in code points, and a regex-match flag.

    Spans are sorted by kind, in ``PII_KINDS`` order, then by start. All regex matches are included.
    A tagger span is added if it overlaps no regex match, does not split a word and passes
    validation for its kind.

    Null or empty text has no spans. Ids are ignored, identical texts get identical spans, and long
    texts are not truncated. Detection itself requires no shuffle.
    """
    source = OperatorInput(documents, ("text",))
    detect_udf = make_text_udf(partial(_detect_spans, tagger), _SPANS_SCHEMA)
    return source.result(repartition_if_small(source.rows), spans=detect_udf("text"))


def mask_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a placeholder for its kind, such as ``<EMAIL>``, merging overlaps."""
    return make_text_udf(_mask_batch, "string")(text, spans)


def _random_excerpt_offset(width: int) -> Column:
    return pmod(xxhash64("text"), greatest(length("text") - width + 1, lit(1)))


def _fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], config: TrainingConfig
) -> Tagger:
    examples = examples or [("", [])]
    tags = np.zeros((len(examples), config.width), np.int8)
    for row, (_, spans) in zip(tags, examples):
        for kind, start, end in spans:
            row[max(start, 0) : end] = 1 + PII_KINDS.index(kind)
    texts = [text.ljust(config.width) for text, _ in examples]
    tagger = Tagger.untrained(1 + len(PII_KINDS), config.seed)
    return tagger.trained(texts, tags, config.steps, seed=config.seed)


def _detect_spans(tagger: Tagger, column: pa.Array) -> pa.Array:
    texts = column.fill_null("").to_pylist()
    results = []
    prefilter_mask = pc.match_substring_regex(column, PREFILTER_PATTERN).to_pylist()
    for text, passes_prefilter, tagger_spans in zip(
        texts, prefilter_mask, tagger.spans(texts)
    ):
        pattern_spans = find_pattern_spans(text) if passes_prefilter else []
        intervals = sorted((start, end) for _, start, end in pattern_spans)
        prefix_max_ends = list(
            accumulate((end for _, end in intervals), max, initial=0)
        )
        spans = [(*span, True) for span in pattern_spans]
        for tag, start, end in tagger_spans:
            is_disjoint = prefix_max_ends[bisect_left(intervals, (end, 0))] <= start
            is_word_aligned = not (
                text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
            )
            if (
                is_disjoint
                and is_word_aligned
                and is_plausible(PII_KINDS[tag - 1], text[start:end])
            ):
                spans.append((PII_KINDS[tag - 1], start, end, False))
        results.append(
            sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
        )
    return pa.array(results, pa.list_(_SPAN_ARROW_TYPE))


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        parts, pos = [], 0
        for span in sorted(
            text_spans if text and text_spans else [], key=lambda span: span["start"]
        ):
            if span["start"] >= pos:
                parts += [text[pos : span["start"]], f"<{span['kind'].upper()}>"]
            pos = max(pos, span["end"])
        results.append(text and "".join([*parts, text[pos:]]))
    return pa.array(results, pa.string())
