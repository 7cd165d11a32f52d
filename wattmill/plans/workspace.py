"""Temporary stores and fixed reporting dates for the named queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wattmill.core.scratch import create_scratch_folder
from wattmill.sources.reports import ReportStore
from wattmill.sources.warehouse import Warehouse

# Fixed as-of dates keep the results of named queries reproducible regardless of when they run.
REPORT_AS_OF = datetime(2025, 6, 18, tzinfo=UTC)
REFRESH_AS_OF = datetime(2025, 7, 5, tzinfo=UTC)


def create_warehouse(
    spark: SparkSession,
    activities: DataFrame | None = None,
    samples: DataFrame | None = None,
) -> Warehouse:
    """Create an isolated warehouse seeded with the given data. Omitted stores are not created."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.load(activities, samples)
    return warehouse


def new_sample_path(spark: SparkSession) -> str:
    """Return a path that does not exist yet, for writing samples in an alternative layout."""
    return create_scratch_folder(spark, "layout") + "/samples"


def create_report_folder(spark: SparkSession) -> ReportStore:
    """Create an empty report store in a scratch directory."""
    return ReportStore(spark, create_scratch_folder(spark, "reports"))
