"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves its input
columns, regardless of their names. All stages handle nulls, duplicate rows and empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wattmill.core.scratch import create_scratch_folder, temporary_pins
from wattmill.core.session import get_session
from wattmill.llm import jaccard, mixing, quality, queries, tiling
from wattmill.llm.frames import OperatorInput, eager_shuffle_cleanup


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model trained on the labels in ``sf_dir``. Null text counts as empty."""
    model = queries.fit_quality_model(spark, sf_dir)
    source = OperatorInput(docs, ("text", *model.metadata))
    scored_df = quality.score_quality(source.rows, model)
    return source.result(scored_df.filter(col("score") >= queries.QUALITY_THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the lowest ID) per near-duplicate group. All blank texts are kept."""
    source = OperatorInput(docs)
    grouped_df = jaccard.group_similar(
        source.rows, jaccard.Similarity(words=5, threshold=0.8)
    )
    return source.result(grouped_df.filter("is_first"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Blank texts are kept."""
    source = OperatorInput(docs)
    flagged_df = tiling.find_leaks(
        source.rows, queries.read_table(spark, sf_dir, "benchmark")
    )
    return source.result(flagged_df.filter(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. Copies keep their ID; null is its own source."""
    source = OperatorInput(docs, ("doc_id", "text", "source"))
    return source.result(mixing.mix_documents(source.rows, queries.MIXTURE))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write tokens for every row, including duplicates, and return their offsets and checksums."""
    return queries.write_and_read_tokens(docs, output)


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and write the token files to ``output``.

    Each stage's output is checkpointed to shared storage, so losing an executor only recomputes
    part of one stage. If ``output`` is omitted, the files last only as long as the session.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        with temporary_pins():
            stage_df = stage(spark, docs, sf_dir)
            with eager_shuffle_cleanup(spark):
                stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return final_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token files")
    arguments = parser.parse_args()
    written = run(get_session(), arguments.tables, arguments.output)
    written.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
