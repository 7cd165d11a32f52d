"""Tests for line chunk deduplication against a sequential reference implementation."""

from random import Random

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from wattmill.llm.line_chunks import remove_repeated_chunks

# The seed used by Spark's xxhash64.
SEED = 42


def split_into_chunks(lines, window, radius):
    rolling_hashes = []
    for i in range(len(lines)):
        state = SEED
        for line in reversed(lines[max(i - window + 1, 0) : i + 1]):
            line_hash = xxhash.xxh64_intdigest(line.encode(), SEED)
            state = xxhash.xxh64_intdigest(line_hash.to_bytes(8, "little"), state)
        rolling_hashes.append(state - (state >> 63 << 64))
    start = 0
    for i, current_hash in enumerate(rolling_hashes):
        nearby_hashes = (
            rolling_hashes[max(i - radius, 0) : i]
            + rolling_hashes[i + 1 : i + 1 + radius]
        )
        if (
            i == len(lines) - 1
            or 0 < i < len(lines) - 2
            and current_hash < min(nearby_hashes)
        ):
            yield tuple(lines[start : i + 1])
            start = i + 1


def brute_force_deduplicate(texts, window, radius):
    seen = set()
    for text in texts:
        output_lines = []
        for chunk in split_into_chunks((text or "").split("\n"), window, radius):
            if (
                chunk not in seen
                or sum(bool(line.encode().strip()) for line in chunk) < 2
            ):
                output_lines += chunk
            seen.add(chunk)
        yield text and "\n".join(output_lines)


@pytest.mark.parametrize("window, radius", [(2, 1), (3, 2)])
def test_deduplication_matches_brute_force(spark, at_scale, window, radius):
    rng = Random(0)
    blocks = [prose(rng, rng.randint(1, 15)) for _ in range(40)] + [["", " "], ["é\r"]]
    texts = [
        "\n".join(sum(rng.choices(blocks, k=rng.randint(1, 5)), [])) for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(prose(rng, 20_000) * 2),
        "same\n" * 50,
        *EDGE_CASE_TEXTS,
    ]
    input_df = with_conflicting_columns(make_documents(spark, texts), "n_lines")
    actual = (
        remove_repeated_chunks(input_df, window, radius).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == list(
        brute_force_deduplicate(texts, window, radius)
    )
    for row, text in zip(actual, texts):
        assert row.n_lines == (0 if text is None else text.count("\n") + 1)
        assert (
            not row.text
            or row.n_lines - row.n_removed_lines == row.text.count("\n") + 1
        )
    assert preserves_conflicting_columns(actual)


def test_detects_duplicate_block_at_any_offset(spark):
    block = [f"shared {i}" for i in range(60)]
    texts = [
        "\n".join([f"own {offset} {i}" for i in range(offset)] + block)
        for offset in range(9)
    ]
    for row in remove_repeated_chunks(make_documents(spark, texts)).collect():
        assert row.text.count("own") == row.doc_id
        assert row.n_removed_lines >= 52 if row.doc_id else row.n_removed_lines == 0


def test_null_ids_sort_last_and_identical_rows_count_as_one_document(spark):
    result_df = remove_repeated_chunks(
        make_documents(spark, ["a\nb"] * 4, [None, 1, 1, 2])
    )
    assert collect_multiset(result_df, "doc_id", "text") == {
        (1, "a\nb"): 2,
        (2, ""): 1,
        (None, ""): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).collect() == []
