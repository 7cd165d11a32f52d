"""Read and write workout records in JSON Lines format."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from wattmill import schemas
from wattmill.functions.dates import format_utc_timestamp, format_local_timestamp
from wattmill.sources.keyed import NULL_PARTITION, KeyedTable

_READ_OPTIONS = {
    # Fail the job on corrupt data instead of silently dropping records.
    "mode": "FAILFAST",
    "timeZone": "UTC",
    # Local timestamps also end in Z, so Spark would parse them as null without this format.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'",
}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of JSON files, each containing one or more workout records."""
    return (
        spark.read.schema(schemas.ACTIVITY_SCHEMA).options(**_READ_OPTIONS).json(path)
    )


class RecordStore(KeyedTable):
    """A keyed table of workout records, stored in the source JSON format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, schemas.ACTIVITY_SCHEMA, ["id"], dated_by="start_date"
        )

    def newest(self) -> DataFrame:
        """Read the latest non-empty month without parsing older or undated records.

        Falls back to a full read if no month has any records.
        """
        for month in reversed(
            [name for name in self.periods() if name != NULL_PARTITION]
        ):
            records = self.filed([month]).drop(*self._filing.names)
            if not records.isEmpty():
                return records
        return self.read()

    def lines(self) -> DataFrame:
        """Return the raw JSON text, one record per row, in a column named ``value``."""
        lines = self._committed(self._load(self.spark.read.format("text"), [self.path]))
        return lines.select("value").filter(col("value") != "")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("json").options(**_READ_OPTIONS)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        formatted_timestamps = {
            "start_date": format_utc_timestamp("start_date"),
            "start_date_local": format_local_timestamp("start_date_local"),
        }
        return (
            df.withColumns(formatted_timestamps)
            .write.format("json")
            .option("ignoreNullFields", False)
        )

    def _blank_writer(self, partitions: DataFrame) -> DataFrameWriter:
        return partitions.withColumn("value", lit("")).write.format("text")
