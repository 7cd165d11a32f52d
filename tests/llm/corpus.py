"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections import Counter
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÄÖ straße 東京 🙂 \x00 é",
    "again " * 300,
    "x" * 5_000,
    "  padded   on\tall\n\nsides ",
]

# Column names that collide with the operators' internal columns or need special handling.
CONFLICTING_COLUMNS = (
    "row key block bytes node group first cut origin host template repeats lines offset position "
    "_salt _origin _carried_0 _carried_3 dotted.name"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: Random, num_words: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the conflicting columns and any extras, each with its own name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
