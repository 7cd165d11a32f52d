"""Jobs that build and save reports. Each returns its report as read back from storage."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wattmill.core.scratch import checkpoint, temporary_pins
from wattmill.core.session import run_concurrently
from wattmill.functions.zones import lower_bound
from wattmill.jobs.ingest import ingest
from wattmill.jobs.maintenance import delete_workouts
from wattmill.jobs.rollups import WeekArchive
from wattmill.operators import distributions, energy
from wattmill.operators.distributions import LATEST_WEEK_LOOKBACK
from wattmill.sources.reports import ReportStore
from wattmill.sources.warehouse import Warehouse

PUBLISHED_LOOKBACK_WEEKS = 24


def load_report_fields(warehouse: Warehouse) -> DataFrame:
    """Load the record fields used by reports, checkpointed so the JSON is parsed only once."""
    return checkpoint(
        warehouse.records.read().select("id", "athlete_id", "start_date", "kilojoules")
    )


def publish_weekly_energy(folder: ReportStore, activities: DataFrame) -> DataFrame:
    """Save kilojoules per week over all history."""
    return folder.save("weekly-energy", energy.weekly_energy(activities))


def publish_weekly_distributions(
    folder: ReportStore,
    samples: DataFrame,
    activities: DataFrame,
    lookback_weeks: int = PUBLISHED_LOOKBACK_WEEKS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Save weekly energy and time in zones, with the lookback period in the report name."""
    report = distributions.build_weekly_report(
        samples, activities, lookback_weeks, as_of
    )
    return folder.save(f"weekly-dists-{lookback_weeks}-weeks", report)


def publish_latest_week(
    folder: ReportStore,
    samples: DataFrame,
    activities: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Save the latest week's time in zones, with its caption."""
    report = distributions.build_latest_week_report(samples, activities, as_of)
    return folder.save("dists-latest-week", report)


def publish_archive(
    folder: ReportStore,
    samples: DataFrame,
    activities: DataFrame,
    rebuild: bool = False,
) -> DataFrame:
    """Save a report for each week with samples. With ``rebuild``, remove all other weeks."""
    weeks_to_replace = folder.weeks() if rebuild else []
    folder.save_weeks(
        distributions.compute_zone_hours(samples, activities), weeks_to_replace
    )
    return folder.archived()


def publish_per_athlete(
    folder: ReportStore,
    samples: DataFrame,
    activities: DataFrame,
    lookback_weeks: int = PUBLISHED_LOOKBACK_WEEKS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the three reports grouped by athlete and save them in a single write."""
    group_cols = ["athlete_id"]
    inputs = (samples, activities)
    reports = {
        "weekly_energy": energy.weekly_energy(activities, group_cols),
        "weekly_dists": distributions.build_weekly_report(
            *inputs, lookback_weeks, as_of, by=group_cols
        ),
        "latest_week": distributions.build_latest_week_report(
            *inputs, as_of, by=group_cols
        ),
    }
    folder.save_athletes(
        union_reports(reports).withColumn("zone_lower", lower_bound("zone"))
    )
    return folder.of_athletes()


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three reports into one series/value table, with the report name in ``report``."""
    energy_series = reports["weekly_energy"].withColumn(
        "series", lit(distributions.ENERGY_SERIES)
    )
    reports = {
        **reports,
        "weekly_energy": energy_series.withColumnRenamed("energy", "value"),
    }
    tagged_reports = (
        report.withColumn("report", lit(name)) for name, report in reports.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_reports
    )


@temporary_pins()
def refresh(
    warehouse: Warehouse,
    feed: DataFrame,
    bundles: DataFrame,
    lookback_weeks: int = PUBLISHED_LOOKBACK_WEEKS,
    as_of: datetime | None = None,
    per_athlete: bool = False,
    deletions: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Run the daily pipeline: ingest new data, apply deletions, then rebuild the three reports.

    With ``per_athlete``, each athlete has their own cursor and also gets individual reports. The
    archive is updated if the warehouse has one. Every stage is idempotent, so an interrupted run
    can be completed by repeating the same call.
    """
    ingest(warehouse, feed, bundles, per_athlete)
    if deletions is not None:
        delete_workouts(warehouse, deletions)
    report_store = warehouse.reports
    activities = load_report_fields(warehouse)
    lookback_args = (
        report_store,
        warehouse.recent_samples(lookback_weeks, as_of),
        activities,
    )
    latest_week_args = (
        report_store,
        warehouse.recent_samples(LATEST_WEEK_LOOKBACK, as_of),
        activities,
    )
    jobs = {
        "weekly_energy": partial(publish_weekly_energy, report_store, activities),
        "weekly_dists": partial(
            publish_weekly_distributions, *lookback_args, lookback_weeks, as_of
        ),
        "latest_week": partial(publish_latest_week, *latest_week_args, as_of),
    }
    published_reports = dict(
        zip(jobs, run_concurrently(warehouse.spark, *jobs.values()))
    )
    if per_athlete:
        publish_per_athlete(
            *(lookback_args if lookback_weeks else latest_week_args),
            lookback_weeks,
            as_of,
        )
    if (archive := WeekArchive(warehouse)).exists():
        archive.update()
    return published_reports
