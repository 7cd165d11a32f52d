"""Read and write sample files whose schemas differ in channels or numeric types."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, forall, when
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from wattmill.core import files
from wattmill.core.scratch import create_scratch_folder
from wattmill.core.session import run_concurrently, add_package_to_worker_path
from wattmill.functions.json_text import evaluate_once
from wattmill.operators.bundles import positions
from wattmill.schemas import LONG, struct

_ABSENT_TYPE = "absent"


def write_with_inferred_types(
    recordings: DataFrame, channels: Sequence[str], root: str
) -> None:
    """Write the channels present in each recording to an empty ``root``, inferring their types.

    ``recordings`` has ``activity_id``, ``length`` and an array of doubles per channel. A channel is
    stored as integers if all its values are whole numbers. Recordings with the same schema share a
    directory, so the number of writes does not grow with data volume.
    """
    spark = recordings.sparkSession
    staging_path = create_scratch_folder(spark, "shapes")
    schema_key = evaluate_once(
        concat_ws("-", *(_infer_narrowest_type(col(name)) for name in channels))
    )
    recordings.withColumn("shape", schema_key).write.mode("append").partitionBy(
        "shape"
    ).parquet(staging_path)

    def write_schema_group(schema_key: str) -> None:
        types = {
            name: data_type
            for name, data_type in zip(channels, schema_key.split("-"))
            if data_type != _ABSENT_TYPE
        }
        group_df = spark.read.schema(recordings.schema).parquet(
            f"{staging_path}/shape={schema_key}"
        )
        samples = positions(group_df, ["activity_id"], list(types), col("length"))
        cast_columns = (col(name).cast(data_type) for name, data_type in types.items())
        typed_df = samples.select("activity_id", *cast_columns)
        typed_df.write.parquet(f"{root}/{schema_key}")

    schema_keys = files.partition_values(spark, staging_path, "shape")
    run_concurrently(
        spark, *(partial(write_schema_group, schema_key) for schema_key in schema_keys)
    )


def _infer_narrowest_type(readings: Column) -> Column:
    all_integers = forall(
        readings, lambda value: value.try_cast(LONG).eqNullSafe(value)
    )
    return (
        when(readings.isNull(), _ABSENT_TYPE)
        .when(all_integers, "bigint")
        .otherwise("double")
    )


def read_schema_groups(
    spark: SparkSession, root: str, base_schema: StructType
) -> DataFrame:
    """Read the output of ``write_with_inferred_types`` as one table, with one scan per schema."""
    fs, root_path = files.resolve_hadoop_path(spark, root)
    schema_keys = sorted(
        status.getPath().getName() for status in fs.listStatus(root_path)
    )
    group_dfs = run_concurrently(
        spark, *(partial(spark.read.parquet, f"{root}/{name}") for name in schema_keys)
    )
    return _union_by_name([files.empty_dataframe(spark, base_schema), *group_dfs])


def read_with_merged_schema(
    spark: SparkSession, root: str, base_schema: StructType | None = None
) -> DataFrame:
    """Read a directory tree of Parquet files (up to 2 GB each), merging schemas by column name.

    Columns missing from a file are null, and numeric types are widened to fit every file's values.
    The result includes all columns of ``base_schema``. ``name=value`` directories become partition
    columns as usual.

    Spark's built-in schema merging fails when a column is an integer in one file and a double in
    another, so files are loaded as binary and decoded within each task. Only the distinct schemas
    are collected to the driver.
    """
    empty_df = files.empty_dataframe(spark, base_schema or struct(activity_id=LONG))
    if not files.exists(spark, root):
        return empty_df
    add_package_to_worker_path(spark)
    with files.listing_many_folders(spark):
        reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
        files_df = reader.load(root)
        if files_df.columns[-1] == "content":
            files_df = reader.option("recursiveFileLookup", True).load(root)
    files_df = files_df.drop("path", "modificationTime", "length")
    schema_rows = sorted(
        files_df.mapInArrow(_read_file_schemas, "own binary").distinct().collect()
    )
    schemas = [
        from_arrow_schema(pa.ipc.read_schema(pa.py_buffer(schema_bytes)))
        for (schema_bytes,) in schema_rows
    ]
    schema_dfs = [
        files.empty_dataframe(spark, schema)
        for schema in [*schemas, files_df.drop("content").schema]
    ]
    merged_schema = _union_by_name([empty_df, *schema_dfs]).schema
    return files_df.mapInArrow(
        partial(_read_file_rows, to_arrow_schema(merged_schema)), merged_schema
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _read_file_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    serialized_schemas = set()
    for content in (content for batch in batches for content in batch["content"]):
        footer = pq.read_metadata(content.as_buffer())
        if footer.num_rows > 0:
            # Null-typed columns carry no type information, so treat them as missing.
            fields = footer.schema.to_arrow_schema()
            typed_fields = sorted(
                (f.name, f.type) for f in fields if not pa.types.is_null(f.type)
            )
            serialized_schemas.add(pa.schema(typed_fields).serialize().to_pybytes())
    yield pa.record_batch({"own": pa.array(serialized_schemas, pa.binary())})


def _read_file_rows(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_row in (row for batch in batches for row in batch.to_pylist()):
        parquet_file = pq.ParquetFile(pa.py_buffer(file_row.pop("content")))
        for file_batch in (
            parquet_file.iter_batches() if parquet_file.metadata.num_rows else ()
        ):
            columns_by_name = dict(
                zip(map(str.lower, file_batch.schema.names), file_batch.columns)
            )
            columns_by_name |= {
                name.lower(): pa.repeat(value, len(file_batch))
                for name, value in file_row.items()
            }
            columns = (
                columns_by_name.get(field.name.lower(), pa.nulls(len(file_batch)))
                for field in schema
            )
            cast_columns = [
                column.cast(data_type, safe=False)
                for column, data_type in zip(columns, schema.types)
            ]
            yield pa.record_batch(cast_columns, schema=schema)
