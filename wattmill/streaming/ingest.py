"""Streaming ingestion of records and bundles, in any order, into the record and sample stores.

There is no cursor, so backdated and edited activities are ingested too. Spark's state tracks the
IDs of each activity's latest delivery and bundle, not their payloads. Payloads are looked up by ID
once both have arrived, so landing zone files must be retained.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from wattmill.core.scratch import checkpoint, temporary_pins
from wattmill.core.session import run_concurrently
from wattmill.operators import bundles as bundle_ops
from wattmill.operators import feed as feed_ops
from wattmill.sources.keyed import KeyedTable
from wattmill.sources.warehouse import Warehouse
from wattmill.streaming.landing import LandingZone, run_streams_until_caught_up


@dataclass(frozen=True)
class IngestStream:
    """Upserts the latest version of each activity with a readable delivery and a valid bundle."""

    warehouse: Warehouse
    feed: LandingZone
    bundles: LandingZone

    def run(self) -> None:
        """Process data that has arrived since the last run."""
        warehouse = self.warehouse
        unreadable = feed_ops.unreadable(self.feed.stream())
        run_streams_until_caught_up(
            warehouse.spark,
            warehouse.stream_path("ingest"),
            workouts=self._newest()
            .writeStream.outputMode("update")
            .foreachBatch(self.store),
            unreadable=_build_quarantine_writer(
                warehouse.rejected_deliveries, unreadable
            ),
            ragged=_build_quarantine_writer(
                warehouse.rejected_bundles, bundle_ops.ragged(self.bundles.stream())
            ),
        )

    @temporary_pins()
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's activities that have both a delivery and a bundle. Idempotent."""
        warehouse = self.warehouse
        complete = batch_df.filter(
            col("delivery").isNotNull() & col("bundle").isNotNull()
        )
        latest_fields = (
            "delivery.delivery_id",
            "delivery.start_date",
            "bundle.bundle_id",
        )
        updates = checkpoint(
            complete.select("activity_id", *latest_fields, "needs_samples")
        )
        warehouse.announce(updates)
        writes = partial(self._prepare_records, updates), partial(
            self._write_samples, updates
        )
        commit_records, _ = run_concurrently(warehouse.spark, *writes)
        commit_records()
        warehouse.held_back.delete(updates)

    def _write_samples(self, updates: DataFrame) -> None:
        to_load = updates.filter("needs_samples")
        record_edits = updates.filter(~col("needs_samples"))
        bundles = _read_id_range(self.bundles, to_load, "bundle_id")
        self.warehouse.samples.replace(
            to_load, bundle_ops.dated_samples(bundles, to_load)
        )
        self.warehouse.refile_samples(record_edits)

    def _prepare_records(self, updates: DataFrame) -> Callable[[], None]:
        deliveries = _read_id_range(self.feed, updates, "delivery_id").join(
            updates, "delivery_id", "semi"
        )
        ids = updates.select(col("activity_id").alias("id"))
        return self.warehouse.records.prepare(ids, feed_ops.to_activities(deliveries))

    def _newest(self) -> DataFrame:
        """Track each activity's latest delivery and bundle. Record-only edits need no samples."""
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        batch_ts = current_timestamp()

        def to_arrival_events(
            df: DataFrame, kind: str, *extra_columns: str
        ) -> DataFrame:
            event = struct(f"{kind}_id", *extra_columns, batch_ts.alias("seen"))
            return df.select("activity_id", event.alias(kind))

        deliveries = to_arrival_events(
            feed_ops.filter_readable(self.feed.stream()), "delivery", "start_date"
        )
        bundles = to_arrival_events(
            self.bundles.stream().filter(bundle_ops.is_sound()), "bundle"
        )
        return (
            deliveries.unionByName(bundles, allowMissingColumns=True)
            .groupBy("activity_id")
            .agg(
                F.max("delivery").alias("delivery"),
                F.max("bundle").alias("bundle"),
                F.min("delivery.seen").alias("first_delivered"),
            )
            .withColumn(
                "needs_samples",
                batch_ts.isin(col("bundle.seen"), col("first_delivered")),
            )
        )


def _read_id_range(landing: LandingZone, ids: DataFrame, id_column: str) -> DataFrame:
    """Read rows in the range spanned by ``ids``. IDs grow over time, so old files are skipped."""
    min_id, max_id = ids.agg(F.min(id_column), F.max(id_column)).first()
    return landing.read().filter(col(id_column).between(lit(min_id), lit(max_id)))


def _build_quarantine_writer(
    quarantine: KeyedTable, rejected: DataFrame
) -> DataStreamWriter:
    return rejected.writeStream.foreachBatch(
        lambda batch_df, _: quarantine.insert_missing(batch_df)
    )
