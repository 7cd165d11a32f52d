"""Run the streaming jobs by replaying full input tables.

Each table is written to a landing zone in batches. After each batch, the job starts, processes the
available data and stops, so every query here spans several batches and checkpoint restarts.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattmill.core.scratch import create_scratch_folder
from wattmill.core.session import run_concurrently
from wattmill.operators import audits
from wattmill.plans.workspace import create_warehouse
from wattmill.sources.tables import InputTables
from wattmill.streaming.ingest import IngestStream
from wattmill.streaming.landing import (
    LandingZone,
    compute_quantile_boundaries,
    split_by_boundaries,
)
from wattmill.streaming.late_uploads import LateUploadStream
from wattmill.streaming.pairing import PairingStream
from wattmill.streaming.stretches import SessionizationStream
from wattmill.streaming.weekly import (
    PooledReportStream,
    WeeklyEnergyStream,
    WeeklyZonesStream,
)

NUM_BATCHES = 3

_READING_COLUMNS = ("activity_id", "time", "watts", "heartrate")


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming ingestion and return every stored record with its sample totals."""
    tables = InputTables(spark, folder)
    warehouse = create_warehouse(spark)
    feed = _TableReplay(tables.feed, "landed_at")
    bundles = _TableReplay(tables.bundles, "landed_at")
    _replay_batches(
        IngestStream(warehouse, feed.landing, bundles.landing).run, feed, bundles
    )
    records = warehouse.records.read().select(
        "id", "athlete_id", "start_date", "kilojoules"
    )
    return audits.with_sample_totals(records, warehouse.samples.read(), "watts")


def weekly_energy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute weekly energy per athlete from the delivery stream."""
    feed = _TableReplay(InputTables(spark, folder).feed, "landed_at")
    job = WeeklyEnergyStream(create_scratch_folder(spark, "energy"), feed.landing)
    _replay_batches(job.run, feed)
    return job.read()


def weekly_zones_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute weekly zone hours per athlete from the sample stream."""
    tables = InputTables(spark, folder)
    samples = _TableReplay(tables.samples.select(*_READING_COLUMNS), "time")
    job = WeeklyZonesStream(
        create_scratch_folder(spark, "zones"), samples.landing, tables.activities
    )
    _replay_batches(job.run, samples)
    return job.read()


def weekly_rollups_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally build the pooled weekly report over all history from records and samples."""
    tables = InputTables(spark, folder)
    workouts = _TableReplay(
        tables.activities.select("id", "start_date", "kilojoules"), "start_date"
    )
    samples = _TableReplay(tables.samples.select(*_READING_COLUMNS), "time")
    job = PooledReportStream(
        create_scratch_folder(spark, "report"), workouts.landing, samples.landing
    )
    _replay_batches(job.run, workouts, samples)
    return job.read()


def feed_bundle_pairing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each delivery to the bundles that landed within an hour of it."""
    tables = InputTables(spark, folder)
    feed = _TableReplay(
        tables.feed.select("delivery_id", "activity_id", "landed_at"), "landed_at"
    )
    bundles = _TableReplay(
        tables.bundles.select("bundle_id", "activity_id", "landed_at"), "landed_at"
    )
    job = PairingStream(
        create_scratch_folder(spark, "pairs"), feed.landing, bundles.landing
    )
    _replay_batches(job.run, feed, bundles)
    return job.read()


def late_uploads_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each workout that is behind its athlete's cursor on first arrival."""
    feed = _TableReplay(InputTables(spark, folder).feed, "delivery_id")
    job = LateUploadStream(create_scratch_folder(spark, "alerts"), feed.landing)
    _replay_batches(job.run, feed)
    return job.read()


def recording_stretches_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize streaming recordings, splitting on gaps longer than one minute."""
    tables = InputTables(spark, folder)
    samples = _TableReplay(tables.samples.select(*_READING_COLUMNS), "time")
    job = SessionizationStream(
        create_scratch_folder(spark, "stretches"), samples.landing, tables.activities
    )
    _replay_batches(job.run, samples)
    return job.read()


class _TableReplay:
    """A table split into batches by the ``order`` column, with a landing zone to replay them into."""

    def __init__(self, df: DataFrame, order: str) -> None:
        spark = df.sparkSession
        self.landing = LandingZone(
            spark, create_scratch_folder(spark, "landing"), df.schema
        )
        self.parts = split_by_boundaries(
            df, order, compute_quantile_boundaries(df, order, NUM_BATCHES)
        )


def _replay_batches(run_job: Callable[[], None], *replays: _TableReplay) -> None:
    for batch_index in range(NUM_BATCHES):
        write_tasks = (
            partial(replay.landing.add, replay.parts[batch_index]) for replay in replays
        )
        run_concurrently(replays[0].landing.spark, *write_tasks)
        run_job()
