"""Line-level deduplication with content-defined chunking, using only built-in Spark functions.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum.
Boundaries depend only on nearby content, so a shared block of lines is split into the same chunks
wherever it appears. Chunk hashes identify candidate duplicates, which are then verified by
comparing their bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import release_checkpoints
from wattmill.functions.json_text import evaluate_once
from wattmill.llm.frames import OperatorInput, document_key, stage


def remove_repeated_chunks(
    documents: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove duplicate chunks of two or more non-blank lines from ``text``.

    The first occurrence, by document id and then position, is kept. The rolling hash covers
    ``window`` lines and a boundary is a minimum within ``radius`` lines on either side, so chunks
    average ``2 * radius + 1`` lines. Lines are split on line feeds. Adds ``n_lines`` and
    ``n_removed_lines``.

    Null text stays null and has zero lines; empty text has one. Null ids sort last, and rows that
    share an id are ordered by text hash. Identical rows count as one document and all get the same
    result. Long texts are not truncated.
    """
    if window < 1 or radius < 1:
        raise ValueError("the window and the radius are at least one line")
    source = OperatorInput(documents)
    keyed_df = source.rows.withColumn("key", document_key())
    # Both span tables grow with the corpus, so force sort-merge joins to prevent a broadcast.
    flagged_df = stage(
        keyed_df.join(
            _find_candidate_duplicates(keyed_df, window, radius).hint("merge"),
            "key",
            "left",
        )
    )
    candidates_df = flagged_df.filter(col("suspects").isNotNull())
    verified_df = candidates_df.join(
        _verify_duplicates(candidates_df).hint("merge"), "key", "left"
    )

    duplicate_spans = col("repeats")
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    removed_count = aggregate(
        duplicate_spans, lit(0), lambda acc, span: acc + span.end - span.start
    )
    return source.result(
        verified_df.unionByName(
            flagged_df.filter(col("suspects").isNull()), allowMissingColumns=True
        ),
        text=when(duplicate_spans.isNull(), col("text")).otherwise(
            _remove_spans(col("text"), duplicate_spans)
        ),
        n_lines=coalesce(newline_count + 1, lit(0)).cast("long"),
        n_removed_lines=coalesce(removed_count, lit(0)).cast("long"),
    )


def _split_into_chunks(df: DataFrame, window: int, radius: int) -> DataFrame:
    """Return one row per multi-line chunk, with its ``start`` and ``end`` line offsets and hash."""
    lines, line_hashes, rolling_hashes, ends = map(
        col, ("lines", "hashes", "rolled", "ends")
    )

    def hash_window(_: Column, index: Column) -> Column:
        return xxhash64(*(get(line_hashes, index - lag) for lag in range(window)))

    def get_chunk_end(rolling_hash: Column, index: Column) -> Column:
        neighbours = [
            get(rolling_hashes, index + offset)
            for offset in range(-radius, radius + 1)
            if offset
        ]
        is_interior = (index > 0) & (index < size(rolling_hashes) - 2)
        is_boundary = is_interior & (rolling_hash < least(*neighbours))
        return when(is_boundary | (index == size(rolling_hashes) - 1), index + 1)

    def build_span(end: Column, index: Column) -> Column:
        start = coalesce(get(ends, index - 1), lit(0))
        return struct(
            start.alias("start"), end.alias("end"), _slice_lines(lines, start, end)
        )

    # Evaluate each array once; if inlined into a lambda, it would be recomputed for every line.
    spans_df = (
        df.select("key", evaluate_once(split("text", "\n")).alias("lines"))
        .withColumn(
            "hashes", evaluate_once(transform(lines, lambda line: xxhash64(line)))
        )
        .withColumn("rolled", evaluate_once(transform(line_hashes, hash_window)))
        .withColumn(
            "ends",
            evaluate_once(array_compact(transform(rolling_hashes, get_chunk_end))),
        )
        .select(
            "key", inline(transform(ends, build_span)).alias("start", "end", "lines")
        )
    )
    chunks_df = spans_df.filter(
        size(F.filter(lines, lambda line: line.rlike(r"\S"))) > 1
    )
    return chunks_df.select("key", "start", "end", xxhash64(lines).alias("chunk_hash"))


def _find_candidate_duplicates(df: DataFrame, window: int, radius: int) -> DataFrame:
    """Return the spans of chunks with a duplicate hash, per document, without shuffling text."""
    chunks_df = stage(_split_into_chunks(df, window, radius))
    duplicate_hashes_df = stage(
        chunks_df.groupBy("chunk_hash").count().filter(col("count") > 1).drop("count")
    )
    candidates_df = stage(
        _spans_by_document(
            lookup_join(chunks_df, duplicate_hashes_df, ["chunk_hash"]), "suspects"
        )
    )
    release_checkpoints(chunks_df, duplicate_hashes_df)
    return candidates_df


def _verify_duplicates(candidates_df: DataFrame) -> DataFrame:
    """Return each document's candidate spans that match an earlier chunk byte for byte."""

    def extract_chunk(span: Column) -> Column:
        body = array_join(_slice_lines(col("lines"), span.start, span.end), "\n").cast(
            "binary"
        )
        position = struct("key", span.start.alias("start"), span.end.alias("end"))
        return struct(position.alias("place"), body.alias("body"))

    lines_df = candidates_df.withColumn("lines", evaluate_once(split("text", "\n")))
    chunks_df = stage(lines_df.select(inline(transform("suspects", extract_chunk))))
    first_seen_df = stage(chunks_df.groupBy("body").agg(F.min("place").alias("origin")))
    duplicates_df = lookup_join(
        chunks_df, first_seen_df, ["body"], salt_by=["place"]
    ).filter("place != origin")
    duplicate_spans_df = stage(
        _spans_by_document(duplicates_df.select("place.*"), "repeats")
    )
    release_checkpoints(chunks_df, first_seen_df)
    return duplicate_spans_df


def _spans_by_document(chunks_df: DataFrame, output_col: str) -> DataFrame:
    spans = sort_array(collect_set(struct("start", "end")))
    return chunks_df.groupBy("key").agg(spans.alias(output_col))


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    return F.slice(lines, start + 1, end - start)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by ``spans``, which must be sorted and non-overlapping."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(lines))
        return flatten(
            zip_with(starts, ends, lambda start, end: _slice_lines(lines, start, end))
        )

    return array_join(transform(array(split(text, "\n")), get_remaining_lines)[0], "\n")
