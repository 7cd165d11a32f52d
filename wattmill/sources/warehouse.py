"""Warehouse tables and storage paths used by the jobs."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wattmill import schemas
from wattmill.core import files
from wattmill.core.folding import pack_rows
from wattmill.core.joins import lookup_join, prefilter_by_keys
from wattmill.core.scratch import checkpoint, temporary_pins
from wattmill.core.session import run_concurrently
from wattmill.functions.dates import lookback_cutoff, utc_date, week_start
from wattmill.operators.totals import join_workouts, records
from wattmill.schemas import TIMESTAMP, LONG, struct
from wattmill.sources.keyed import KeyedTable
from wattmill.sources.records import RecordStore
from wattmill.sources.reports import ReportStore

_CHANNEL_COLUMNS = (*schemas.STORED_CHANNEL_TYPES, schemas.OTHER_CHANNELS_COLUMN)
_ACTIVITY_ID_SCHEMA = struct(activity_id=LONG)
_DEFERRED_DELIVERY_SCHEMA = struct(
    activity_id=LONG, athlete_id=LONG, delivery_id=LONG, start_date=TIMESTAMP
)


@dataclass(frozen=True)
class Warehouse:
    """The record and sample stores under ``root``, plus derived reports and quarantined input.

    The activity record acts as a commit marker: reports ignore samples without one. Jobs therefore
    commit samples before their record, and delete a record before its samples.
    """

    spark: SparkSession
    root: str

    @property
    def records(self) -> RecordStore:
        """One JSON record per activity."""
        return RecordStore(self.spark, f"{self.root}/activities")

    @property
    def samples(self) -> KeyedTable:
        """All samples, stored as Parquet and partitioned by activity start week."""
        path = f"{self.root}/samples"
        schema = schemas.STORED_SAMPLE_SCHEMA
        key = ["activity_id"]
        return KeyedTable(
            self.spark, path, schema, key, "start_date", "week", _CHANNEL_COLUMNS
        )

    @property
    def reports(self) -> ReportStore:
        """The saved reports."""
        return ReportStore(self.spark, f"{self.root}/reports")

    @property
    def held_back(self) -> KeyedTable:
        """Activities deferred at ingestion for lack of a valid bundle, tracked until stored."""
        return KeyedTable(
            self.spark,
            f"{self.root}/held_back",
            _DEFERRED_DELIVERY_SCHEMA,
            ["activity_id"],
        )

    @property
    def archive_state(self) -> str:
        """The state directory for weekly report archive updates; absent until an archive exists."""
        return f"{self.root}/archive"

    @property
    def unarchived(self) -> KeyedTable:
        """Activities that may have changed since the last archive update."""
        return KeyedTable(
            self.spark,
            f"{self.archive_state}/changed",
            _ACTIVITY_ID_SCHEMA,
            ["activity_id"],
        )

    def stream_path(self, name: str) -> str:
        """Return the directory for a streaming job's checkpoints and tables."""
        return f"{self.root}/streams/{name}"

    @property
    def rejected_deliveries(self) -> KeyedTable:
        """Malformed deliveries, with their payload and rejection reason."""
        return self._quarantine("deliveries", schemas.DELIVERY_SCHEMA, "delivery_id")

    @property
    def rejected_bundles(self) -> KeyedTable:
        """Bundles with misaligned channels, with their arrays and rejection reason."""
        return self._quarantine("bundles", schemas.BUNDLE_SCHEMA, "bundle_id")

    @property
    def rejected_recordings(self) -> KeyedTable:
        """Invalid raw recordings, with their body and rejection reason."""
        return self._quarantine(
            "recordings", schemas.CHANNEL_FILE_SCHEMA, "activity_id"
        )

    def load(self, activities: DataFrame | None, samples: DataFrame | None) -> None:
        """Load historical data into a new warehouse. Must run before anything reads it."""
        if samples is not None and activities is not None:
            stored_columns = (
                name
                for name in samples.columns
                if name.lower() in self.samples.schema.names
            )
            packed = pack_rows(samples.select(*stored_columns), _CHANNEL_COLUMNS)
            start_dates = records(activities, "start_date")
            samples = lookup_join(
                packed, start_dates, ["activity_id"], "left", ["time"], samples
            )
        targets = ((self.samples, samples), (self.records, activities))
        writes = (partial(store.append, df) for store, df in targets if df is not None)
        run_concurrently(self.spark, *writes)

    def recent_samples(
        self, lookback_weeks: int, as_of: datetime | None = None
    ) -> DataFrame:
        """Read samples that may be in the lookback window, without listing older partitions."""
        return self.samples.read(since=utc_date(lookback_cutoff(as_of, lookback_weeks)))

    def announce(self, activities: DataFrame) -> None:
        """Flag activities for re-archiving before they change, so a crash cannot hide a change."""
        if files.exists(self.spark, self.archive_state):
            self.unarchived.append(activities.select("activity_id"))

    @temporary_pins()
    def refile_samples(self, start_dates: DataFrame) -> None:
        """Move misplaced samples to the week partition of their activity's ``start_date``."""
        locations = self.samples.filed().select("activity_id", "week")
        locations = (
            prefilter_by_keys(locations, start_dates, ["activity_id"])
            .distinct()
            .join(start_dates, "activity_id")
        )
        misplaced = locations.filter(~col("week").eqNullSafe(week_start("start_date")))
        to_move = checkpoint(misplaced.select("activity_id", "start_date").distinct())
        if not to_move.isEmpty():
            self.samples.replace(
                to_move, join_workouts(self.samples.holding(to_move), to_move)
            )

    def _quarantine(self, name: str, schema: StructType, key: str) -> KeyedTable:
        path = f"{self.root}/quarantine/{name}"
        return KeyedTable(self.spark, path, schemas.add_reason_field(schema), [key])
