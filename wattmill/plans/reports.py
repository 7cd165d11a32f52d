"""Queries for the overall and per-athlete weekly reports and their intermediate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, split

from wattmill.core.scratch import checkpoint
from wattmill.functions.zones import (
    DEFAULT_ZONES,
    HEART_RATE,
    POWER,
    Zones,
    lower_bound,
)
from wattmill.jobs import reports
from wattmill.jobs.reports import PUBLISHED_LOOKBACK_WEEKS
from wattmill.jobs.rollups import WeekArchive
from wattmill.operators import distributions, energy, timeline
from wattmill.operators.distributions import LATEST_WEEK_LOOKBACK
from wattmill.plans.workspace import (
    REFRESH_AS_OF,
    REPORT_AS_OF,
    create_report_folder,
    new_sample_path,
    create_warehouse,
)
from wattmill.sources import layouts
from wattmill.sources.reports import ReportStore
from wattmill.sources.tables import InputTables


def weekly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Kilojoules per week over all history."""
    return energy.weekly_energy(InputTables(spark, folder).activities)


def weekly_energy_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Sum kilojoules per week within the published lookback window."""
    activities = InputTables(spark, folder).activities
    return energy.weekly_energy(
        timeline.filter_recent(activities, PUBLISHED_LOOKBACK_WEEKS, REPORT_AS_OF)
    )


def sort_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Sort weekly energy chronologically for charting."""
    return distributions.sort_report(weekly_energy(spark, folder))


def weekly_power_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hours per power zone and week within the published lookback window."""
    return _build_histogram(spark, folder, PUBLISHED_LOOKBACK_WEEKS, POWER).drop(
        "series"
    )


def weekly_hr_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hours per heart-rate zone and week within the published lookback window."""
    return _build_histogram(spark, folder, PUBLISHED_LOOKBACK_WEEKS, HEART_RATE).drop(
        "series"
    )


def sort_week_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the power histogram by week, then by ascending zone, for a stacked chart."""
    return distributions.sort_report(weekly_power_zones(spark, folder))


def rename_histogram_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the power histogram's zone column to match the enriched samples."""
    histogram = weekly_power_zones(spark, folder).withColumnRenamed(
        "zone", "power_zone"
    )
    return histogram.select("power_zone", "week_start", "seconds", "hours")


def zone_lower_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Return each non-empty week and zone with the zone's lower bound, used for chart shading."""
    histogram = _build_histogram(
        spark, folder, PUBLISHED_LOOKBACK_WEEKS, *DEFAULT_ZONES
    )
    return histogram.select(
        "series", "week_start", "zone", lower_bound("zone").alias("zone_lower")
    )


def latest_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Monday of the latest week with power data in the lookback window, or null."""
    return distributions.get_latest_power_week(
        _build_histogram(spark, folder, LATEST_WEEK_LOOKBACK, POWER)
    )


def latest_week_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title of the latest-week report, or no rows if there is no latest week."""
    week = latest_week(spark, folder).filter(col("week_start").isNotNull())
    return week.withColumn("title", distributions.latest_week_title())


def filter_latest_week(spark: SparkSession, folder: str) -> DataFrame:
    """Filter both histograms to the latest week with power data in the lookback window."""
    histogram = _build_histogram(spark, folder, LATEST_WEEK_LOOKBACK, *DEFAULT_ZONES)
    return distributions.filter_latest_power_week(histogram)


def report_weekly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weekly energy report from a JSON record store and publish it."""
    warehouse = create_warehouse(spark, InputTables(spark, folder).activities)
    return reports.publish_weekly_energy(warehouse.reports, warehouse.records.read())


def report_weekly_dists(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the main report: energy and hours per zone for each recent week."""
    tables = InputTables(spark, folder)
    return reports.publish_weekly_distributions(
        create_report_folder(spark),
        tables.samples,
        tables.activities,
        as_of=REPORT_AS_OF,
    )


def weekly_dists_from_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main report from week-partitioned samples, pruned to the lookback window."""
    tables = InputTables(spark, folder)
    root = new_sample_path(spark)
    layouts.write_week_partitions(tables.samples, tables.activities, root)
    lookback = (PUBLISHED_LOOKBACK_WEEKS, REPORT_AS_OF)
    samples = layouts.read_week_partitions(spark, root, *lookback)
    return distributions.build_weekly_report(samples, tables.activities, *lookback)


def report_latest_week(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the latest-week report with its title."""
    tables = InputTables(spark, folder)
    return reports.publish_latest_week(
        create_report_folder(spark), tables.samples, tables.activities, REPORT_AS_OF
    )


def report_week_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one report per week over the full history; ``week_rank`` 1 is the latest."""
    tables = InputTables(spark, folder)
    archive = create_report_folder(spark)
    reports.publish_archive(archive, tables.samples, tables.activities, rebuild=True)
    return _rank_archived_weeks(archive)


def week_archive_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return archive snapshots with change status after a daily ingest run and a deletion run."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark, tables.activities, tables.samples)
    WeekArchive(warehouse).update()
    initial = checkpoint(_rank_archived_weeks(warehouse.reports))
    reports.refresh(warehouse, tables.feed, tables.bundles, as_of=REFRESH_AS_OF)
    after_ingest = checkpoint(_rank_archived_weeks(warehouse.reports))
    empty_inputs = (tables.feed.limit(0), tables.bundles.limit(0))
    reports.refresh(
        warehouse, *empty_inputs, as_of=REFRESH_AS_OF, deletions=tables.deletions
    )
    ingest_diff = distributions.with_week_status(after_ingest, initial)
    deletion_diff = distributions.with_week_status(
        _rank_archived_weeks(warehouse.reports), after_ingest
    )
    return ingest_diff.selectExpr("'ingest' AS phase", "*").union(
        deletion_diff.selectExpr("'deletions'", "*")
    )


def publish_athlete_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all three reports for each athlete, keyed by athlete id, and read them back."""
    tables = InputTables(spark, folder)
    return reports.publish_per_athlete(
        create_report_folder(spark),
        tables.samples,
        tables.activities,
        as_of=REPORT_AS_OF,
    )


def sink_report_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekly report as JSON using the default lookback window and read it back."""
    tables = InputTables(spark, folder)
    return reports.publish_weekly_distributions(
        create_report_folder(spark),
        tables.samples,
        tables.activities,
        distributions.DEFAULT_LOOKBACK_WEEKS,
        REPORT_AS_OF,
    )


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily pipeline and return the union of all three reports after the ingest."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark, tables.activities, tables.samples)
    published = reports.refresh(
        warehouse, tables.feed, tables.bundles, as_of=REFRESH_AS_OF
    )
    columns = ("report", "series", "week_start", "zone_idx", "seconds", "value")
    return reports.union_reports(published).select(*columns)


def athlete_weekly_dists(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weekly report per athlete, with each zone's share of the weekly total."""
    tables = InputTables(spark, folder)
    by = ["athlete_id"]
    report = distributions.build_weekly_report(
        tables.samples, tables.activities, as_of=REPORT_AS_OF, by=by
    )
    return distributions.with_weekly_share(report.drop("zone", "zone_lower"), by)


def athlete_latest_week(spark: SparkSession, folder: str) -> DataFrame:
    """Build the latest-week report per athlete, using their own latest week with power data."""
    tables = InputTables(spark, folder)
    report = distributions.build_latest_week_report(
        tables.samples, tables.activities, REPORT_AS_OF, by=["athlete_id"]
    )
    hours = col("value").alias("hours")
    return report.select(
        "athlete_id", "series", "zone_idx", "week_start", "seconds", hours
    )


def _build_histogram(
    spark: SparkSession, folder: str, lookback_weeks: int, *zones: Zones
) -> DataFrame:
    tables = InputTables(spark, folder)
    recent = timeline.apply_lookback(
        tables.samples, tables.activities, lookback_weeks, REPORT_AS_OF
    )
    return distributions.compute_zone_hours(*recent, zones)


def _rank_archived_weeks(archive: ReportStore) -> DataFrame:
    weeks_desc = split(lit(",".join(map(str, archive.weeks()))), ",")
    rank = array_position(weeks_desc, col("week_start").cast("string")).cast("int")
    columns = ("week_start", "series", "zone_idx", "zone", "seconds", "hours")
    return archive.archived().select(*columns, rank.alias("week_rank"))
