"""Incremental batch ingestion of workouts that start after the latest stored workout.

The cursor (high-water mark) is derived only from stored records, which are committed last and
atomically. An interrupted run therefore leaves the cursor unchanged, and the next run reprocesses
the same data.

By design, the cursor misses backdated uploads, edits and deletions. These are handled by
``jobs.maintenance`` and ``streaming.ingest``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import checkpoint
from wattmill.core.session import run_concurrently
from wattmill.functions.dates import timestamp_literal
from wattmill.operators import bundles as bundle_ops
from wattmill.operators import feed as feed_ops
from wattmill.sources.records import RecordStore
from wattmill.sources.warehouse import Warehouse

# Cursor for the initial load.
DEFAULT_CURSOR = datetime(2024, 1, 1, tzinfo=UTC)


def get_cursor(activities: DataFrame) -> DataFrame:
    """Return one row with ``cursor_ts``: the latest start, or the default for an empty store."""
    return activities.agg(cursor_or_default(F.max("start_date")).alias("cursor_ts"))


def get_athlete_cursors(activities: DataFrame) -> DataFrame:
    """Return ``cursor_ts`` for each athlete who has a stored workout."""
    return activities.groupBy("athlete_id").agg(F.max("start_date").alias("cursor_ts"))


def cursor_or_default(latest_start: Column | str) -> Column:
    """Return ``latest_start``, or the default cursor if the store or athlete has no workouts."""
    return coalesce(latest_start, timestamp_literal(DEFAULT_CURSOR))


def filter_after_cursor(feed: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the latest deliveries of workouts that start strictly after the store's cursor."""
    return feed_ops.get_latest_deliveries(feed).filter(
        col("start_date") > get_cursor(activities).scalar()
    )


@dataclass(frozen=True)
class Increment:
    """The batch for one ingest run, determined before anything is written to the warehouse.

    ``new`` holds the deliveries after the cursor, each with the ``bundle_id`` of its samples.
    """

    warehouse: Warehouse
    bundles: DataFrame
    new: DataFrame
    unreadable: DataFrame
    ragged: DataFrame

    @classmethod
    def find(
        cls,
        warehouse: Warehouse,
        feed: DataFrame,
        bundles: DataFrame,
        per_athlete: bool = False,
    ) -> "Increment":
        """Read the cursor and validate the inputs once, then checkpoint the new deliveries."""
        classified_deliveries, validated_bundles = run_concurrently(
            warehouse.spark,
            lambda: checkpoint(
                _classify_deliveries(feed, warehouse.records, per_athlete)
            ),
            lambda: checkpoint(bundle_ops.verdicts(bundles)),
        )
        is_rejected = col("reason").isNotNull()
        deliveries = feed_ops.newest(classified_deliveries.filter(~is_rejected)).filter(
            "is_new"
        )
        latest_bundle_ids = bundle_ops.newest_ids(
            validated_bundles.filter(~is_rejected)
        )
        new_deliveries = checkpoint(
            deliveries.drop("reason", "is_new").join(
                latest_bundle_ids, "activity_id", "left"
            )
        )
        return cls(
            warehouse,
            bundles,
            new_deliveries,
            classified_deliveries.filter(is_rejected),
            validated_bundles.filter(is_rejected),
        )

    @property
    def due(self) -> DataFrame:
        """The new deliveries that have a valid bundle and are ready to be written."""
        return self.new.filter(col("bundle_id").isNotNull())

    @property
    def held_back(self) -> DataFrame:
        """The new workouts that have no valid bundle."""
        pending_deliveries = self.new.filter(col("bundle_id").isNull())
        return pending_deliveries.select(
            "activity_id", "athlete_id", "delivery_id", "start_date"
        )

    def write_samples(self) -> None:
        """Write the samples, replacing any left by a previous or interrupted run."""
        self.warehouse.announce(self.due)
        samples = bundle_ops.dated_samples(self.bundles, self.due)
        self.warehouse.samples.replace(self.due, samples)

    def write_records(self, before: datetime | None = None) -> None:
        """Commit the records, which makes their samples visible to reports and advances the cursor.

        With ``before``, only workouts that start earlier are written; the next run loads the rest.
        """
        commit = self.prepare_records(before)
        commit()

    def prepare_records(self, before: datetime | None = None) -> Callable[[], None]:
        """Stage the records without exposing them to readers, and return the commit function."""
        ready_deliveries = (
            self.due
            if before is None
            else self.due.filter(col("start_date") < timestamp_literal(before))
        )
        activity_ids = ready_deliveries.select(col("activity_id").alias("id"))
        return self.warehouse.records.prepare(
            activity_ids, feed_ops.to_activities(ready_deliveries)
        )


def ingest(
    warehouse: Warehouse, feed: DataFrame, bundles: DataFrame, per_athlete: bool = False
) -> Increment:
    """Idempotently load new workouts into the record and sample stores, and return the increment.

    Malformed deliveries and ragged bundles are quarantined once each, however often they are seen.
    A workout without samples stays in the held-back table until it is stored. With ``per_athlete``,
    each athlete resumes from their own latest workout.
    """
    increment = Increment.find(warehouse, feed, bundles, per_athlete)
    commit_records, *_ = run_concurrently(
        warehouse.spark,
        increment.prepare_records,
        increment.write_samples,
        lambda: warehouse.held_back.replace(increment.new, increment.held_back),
        lambda: warehouse.rejected_deliveries.insert_missing(increment.unreadable),
        lambda: warehouse.rejected_bundles.insert_missing(increment.ragged),
    )
    commit_records()
    return increment


def _classify_deliveries(
    feed: DataFrame, store: RecordStore, per_athlete: bool
) -> DataFrame:
    """Validate deliveries and add ``is_new``, keeping payloads only for new or rejected rows."""
    deliveries = feed_ops.checked(feed)
    if per_athlete:
        cursors = get_athlete_cursors(store.read())
        deliveries = lookup_join(
            deliveries, cursors, ["athlete_id"], "left", typical_rows=feed
        )
    else:
        deliveries = deliveries.withColumn(
            "cursor_ts", get_cursor(store.newest()).scalar()
        )
    is_new = col("start_date") > cursor_or_default("cursor_ts")
    payload = when(is_new | col("reason").isNotNull(), col("payload"))
    return deliveries.withColumns({"is_new": is_new, "payload": payload}).drop(
        "cursor_ts"
    )
