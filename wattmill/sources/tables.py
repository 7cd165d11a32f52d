"""Readers for input tables, each stored as a Parquet file or directory named after the table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattmill import schemas


@dataclass(frozen=True)
class InputTables:
    """The input tables under ``folder``, read with their declared schemas."""

    spark: SparkSession
    folder: str

    @property
    def activities(self) -> DataFrame:
        """One record per activity."""
        return self._read("activities", schemas.ACTIVITY_SCHEMA)

    @property
    def samples(self) -> DataFrame:
        """One row per sensor reading."""
        return self._read("samples", schemas.SAMPLE_SCHEMA)

    @property
    def feed(self) -> DataFrame:
        """Deliveries of activity records, as raw JSON."""
        return self._read("activity_feed", schemas.DELIVERY_SCHEMA)

    @property
    def bundles(self) -> DataFrame:
        """One row per fetch of an activity's samples, with one array per channel."""
        return self._read("channel_bundles", schemas.BUNDLE_SCHEMA)

    @property
    def channel_files(self) -> DataFrame:
        """Raw JSON recordings, including all channels sent by the device."""
        return self._read("channel_files", schemas.CHANNEL_FILE_SCHEMA)

    @property
    def zone_schemes(self) -> DataFrame:
        """The history of each athlete's custom zone settings."""
        return self._read("zone_schemes", schemas.ZONE_SCHEME_SCHEMA)

    @property
    def deletions(self) -> DataFrame:
        """Activity deletion events from the source system."""
        return self._read("activity_deletions", schemas.DELETION_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
