"""JSON report storage for charts and web pages.

Each report is staged and replaces the published version only once it is complete, so a failed run
leaves the previous report intact.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from wattmill.core import files
from wattmill.schemas import DATE, DOUBLE, INT, LONG, STRING, struct

_WEEK_REPORT_SCHEMA = struct(
    series=STRING,
    zone_idx=INT,
    zone=STRING,
    seconds=LONG,
    hours=DOUBLE,
    week_start=DATE,
)
_ATHLETE_REPORT_SCHEMA = struct(
    athlete_id=LONG,
    report=STRING,
    series=STRING,
    week_start=DATE,
    zone_idx=INT,
    zone=STRING,
    zone_lower=DOUBLE,
    seconds=LONG,
    value=DOUBLE,
    title=STRING,
    shelf=LONG,
)

# Athlete reports are partitioned by athlete ID modulo this bucket count.
_NUM_BUCKETS = 64

# Sort by zone index because zone labels do not sort in boundary order.
_SORT_COLUMNS = ("athlete_id", "report", "series", "week_start", "zone_idx")


@dataclass(frozen=True)
class ReportStore:
    """Storage under ``root`` for named pooled reports, per-athlete reports and a weekly archive."""

    spark: SparkSession
    root: str

    def save(self, name: str, report: DataFrame) -> DataFrame:
        """Overwrite a pooled report (a few rows per week) as one sorted file and read it back."""
        self._swap_in(report.withColumn("name", lit(name)), "pooled", "name", [name])
        return self._read(f"pooled/name={name}", report.schema)

    def save_athletes(self, reports: DataFrame) -> None:
        """Overwrite the reports for all athletes."""
        bucketed_df = reports.withColumn("shelf", pmod("athlete_id", lit(_NUM_BUCKETS)))
        self._swap_in(
            bucketed_df.select(_ATHLETE_REPORT_SCHEMA.names),
            "athletes",
            "shelf",
            range(_NUM_BUCKETS),
        )

    def of_athletes(self, athlete_id: int | None = None) -> DataFrame:
        """Read the reports for all athletes, or for one athlete by scanning a single partition."""
        reports = self._read("athletes", _ATHLETE_REPORT_SCHEMA)
        if athlete_id is not None:
            bucket_df = reports.filter(col("shelf") == athlete_id % _NUM_BUCKETS)
            reports = bucket_df.filter(col("athlete_id") == athlete_id)
        return reports.drop("shelf")

    def save_weeks(
        self, histogram: DataFrame, covered_weeks: Sequence[date] = ()
    ) -> None:
        """Overwrite the archived reports for the weeks in ``histogram``.

        Weeks in ``covered_weeks`` with no histogram rows are cleared. Other weeks are unchanged.
        """
        self._swap_in(
            histogram.select(_WEEK_REPORT_SCHEMA.names),
            "weekly-dists",
            "week_start",
            covered_weeks,
        )

    def weeks(self) -> list[date]:
        """List the start dates (Mondays) of the archived weeks, newest first."""
        week_partitions = files.partition_files(
            self.spark, f"{self.root}/weekly-dists", "week_start"
        )
        return sorted(map(date.fromisoformat, week_partitions), reverse=True)

    def archived(self, week_start: date | None = None) -> DataFrame:
        """Read the archived reports for all weeks, or for one week by scanning a single partition."""
        reports = self._read("weekly-dists", _WEEK_REPORT_SCHEMA)
        return (
            reports
            if week_start is None
            else reports.filter(col("week_start") == week_start)
        )

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("mode", "FAILFAST")
        if not files.exists(self.spark, f"{self.root}/{folder}"):
            return files.empty_dataframe(self.spark, schema)
        with files.listing_many_folders(self.spark):
            return reader.json(f"{self.root}/{folder}")

    def _swap_in(
        self,
        df: DataFrame,
        folder: str,
        partition_column: str,
        covered_partitions: Iterable,
    ) -> None:
        """Overwrite the partitions in ``df``, then clear any ``covered_partitions`` that got no rows."""
        path = f"{self.root}/{folder}"
        files_before = files.partition_files(
            self.spark, path, partition_column, set(map(str, covered_partitions))
        )
        sort_columns = [name for name in _SORT_COLUMNS if name in df.columns]
        (
            df.repartition(self.spark.sparkContext.defaultParallelism, partition_column)
            .sortWithinPartitions(partition_column, *sort_columns)
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", ignoreNullFields=False)
            .partitionBy(partition_column)
            .json(path)
        )
        files_after = (
            files.partition_files(self.spark, path, partition_column, files_before)
            if files_before
            else {}
        )
        for value in files_before:
            if files_after[value] == files_before[value]:
                empty_writer = files.empty_dataframe(self.spark, df.schema).write.mode(
                    "overwrite"
                )
                empty_writer.json(f"{path}/{partition_column}={value}")
