"""Queries that run each corpus operator with its production settings.

Each query takes a Spark session and a table folder. Results are compact: one row per document,
with counts and digests instead of the full text.
"""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wattmill.core.scratch import create_scratch_folder
from wattmill.llm import (
    jaccard,
    line_chunks,
    mixing,
    neighbours,
    personal_data,
    quality,
    substrings,
    templates,
    tiling,
    token_store,
)
from wattmill.llm.personal_patterns import PII_KINDS
from wattmill.llm.tokenizing import Vocabulary

MIXTURE = mixing.Mixture(weights=(5, 2, 1), volume=1.5, max_repeats=2, trials=32)

# Minimum score to keep a document. Below 0.5, as dropping good text costs more than keeping bad.
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from its Parquet file or directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 20-word sequences and summarise each document's remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents"), window=20
    )
    normalised = trim(regexp_replace("text", r"[\x09-\x0D]\s*|\x20\s+", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _hash_text(normalised).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items they contain, even if reordered."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    leaks = tiling.find_leaks(documents, benchmark)
    return leaks.select("doc_id", "contaminated", "coverage", "item_ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    documents = read_table(spark, folder, "documents")
    scored = quality.score_quality(documents, fit_quality_model(spark, folder))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of those with an id divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % 50 == 0)
    return neighbours.search(neighbours.build_index(vectors), query_vectors, k=5)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files and read back each document's offset and checksum."""
    return write_and_read_tokens(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the PII spans in each document. The counts and digest cover pattern matches only."""
    documents = read_table(spark, folder, "documents")
    tagged = personal_data.find_personal_data(
        documents, personal_data.bootstrap_tagger(documents)
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return tagged.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        _hash_text(format_spans(pattern_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = templates.extract_articles(read_table(spark, folder, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate line chunks and summarise each document's remaining text."""
    deduplicated = line_chunks.remove_repeated_chunks(
        read_table(spark, folder, "documents")
    )
    text_hash = _hash_text(col("text")).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", text_hash)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates, linking those with 4-word shingle Jaccard similarity >= 0.85."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    groups = jaccard.group_similar(
        documents, jaccard.Similarity(words=4, threshold=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def fit_quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train a quality model on ``text`` and ``n_chars``, excluding the holdout labels."""
    labels = read_table(spark, folder, "labels").filter(~_is_holdout())
    return quality.train_quality_model(
        read_table(spark, folder, "documents"), labels, ["n_chars"]
    )


def write_and_read_tokens(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files to ``path`` or a scratch folder, then read them back and summarise them."""
    spark = documents.sparkSession
    path = path or create_scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=2, by_word=True)
    token_store.write_tokens(documents, path, vocabulary)
    stored = token_store.read_tokens(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def get_reference_sql(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Return the DuckDB reference SQL for an exact query, written for clarity rather than scale."""
    return (
        resources.files("wattmill.llm") / "sql" / f"{query.__name__}.sql"
    ).read_text()


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _hash_text(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
