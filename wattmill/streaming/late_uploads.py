"""Alerts for activities that first arrive behind their athlete's cursor, changing a past week."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, unix_seconds
from pyspark.sql.types import StructType

from wattmill.core.joins import lookup_join
from wattmill.core.ordered import Ordering
from wattmill.core.scratch import checkpoint, temporary_pins
from wattmill.core.session import run_concurrently
from wattmill.functions.dates import week_start
from wattmill.operators import feed as feed_ops
from wattmill.schemas import DATE, TIMESTAMP, LONG, struct
from wattmill.sources.keyed import KeyedTable
from wattmill.streaming.landing import LandingZone, run_streams_until_caught_up

# Each table is keyed by its first column.
_ALERT_SCHEMA = struct(
    activity_id=LONG,
    delivery_id=LONG,
    athlete_id=LONG,
    start_date=TIMESTAMP,
    cursor_ts=TIMESTAMP,
    behind_seconds=LONG,
    week_start=DATE,
)
_DELIVERY_SCHEMA = struct(
    delivery_id=LONG, activity_id=LONG, athlete_id=LONG, start_date=TIMESTAMP
)
_CURSOR_SCHEMA = struct(athlete_id=LONG, delivery_id=LONG, start_date=TIMESTAMP)
_FIRST_DELIVERY_SCHEMA = struct(activity_id=LONG, delivery_id=LONG)

_ARRIVAL_ORDER = Ordering(["athlete_id"], ["delivery_id"])


@dataclass(frozen=True)
class LateUploadStream:
    """Detects late uploads in ``delivery_id`` order, regardless of file arrival order.

    An athlete's cursor is the maximum start time of their earlier readable deliveries. Each batch
    evaluates all deliveries at or above its minimum ID; those below are considered settled. Usually
    this covers only the batch's own rows, but an out-of-order batch also re-evaluates previously
    processed deliveries with higher IDs and corrects their alerts.

    State is stored in tables so that a high-volume account's deliveries are spread across tasks.
    """

    root: str
    feed: LandingZone

    def run(self) -> None:
        """Process data that has arrived since the last run."""
        writer = self.feed.stream().writeStream.foreachBatch(self.watch)
        run_streams_until_caught_up(self.feed.spark, self.root, alerts=writer)

    @temporary_pins()
    def watch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Generate alerts for one micro-batch. Idempotent."""
        incoming = checkpoint(
            feed_ops.filter_readable(batch_df).select(_DELIVERY_SCHEMA.names)
        )
        min_delivery_id = incoming.agg(F.min("delivery_id")).first()[0]
        if min_delivery_id is None:
            return
        is_settled = col("delivery_id") < min_delivery_id
        deliveries = self._table("deliveries", _DELIVERY_SCHEMA)
        cursors = self._table("cursors", _CURSOR_SCHEMA)
        first_deliveries = self._table("firsts", _FIRST_DELIVERY_SCHEMA)
        deliveries.insert_missing(incoming)
        candidates = _ARRIVAL_ORDER.sliced(deliveries.read().filter(~is_settled))
        seen = first_deliveries.near(candidates).filter(is_settled)
        new_activities = checkpoint(
            _get_first_deliveries(candidates).join(seen, "activity_id", "left_anti")
        )
        stored_cursors = checkpoint(
            cursors.holding(candidates.select("athlete_id").distinct())
        )

        alerts = _build_alerts(
            new_activities,
            _compute_settled_cursors(stored_cursors, deliveries, is_settled),
        )
        run_concurrently(
            self.feed.spark,
            partial(
                self._table("alerts", _ALERT_SCHEMA).replace, new_activities, alerts
            ),
            partial(first_deliveries.replace, new_activities, new_activities),
            partial(
                cursors.upsert,
                _compute_cursors(
                    stored_cursors.union(candidates.select(_CURSOR_SCHEMA.names))
                ),
            ),
        )

    def read(self) -> DataFrame:
        """Read the current alerts, one per late activity."""
        return self._table("alerts", _ALERT_SCHEMA).read()

    def _table(self, name: str, schema: StructType) -> KeyedTable:
        return KeyedTable(
            self.feed.spark, f"{self.root}/{name}", schema, schema.names[:1]
        )


def _compute_cursors(deliveries: DataFrame) -> DataFrame:
    """Compute each athlete's cursor and the highest delivery ID it covers."""
    max_exprs = (F.max(name).alias(name) for name in ("delivery_id", "start_date"))
    return deliveries.groupBy("athlete_id").agg(*max_exprs)


def _compute_settled_cursors(
    stored_cursors: DataFrame, deliveries: KeyedTable, is_settled: Column
) -> DataFrame:
    """Compute cursors over settled deliveries, reading history only for cursors past that range."""
    athletes_to_rewind = stored_cursors.filter(~is_settled).select("athlete_id")
    if athletes_to_rewind.isEmpty():
        return stored_cursors
    recomputed = _compute_cursors(deliveries.read().filter(is_settled)).join(
        athletes_to_rewind, "athlete_id", "left_semi"
    )
    return stored_cursors.filter(is_settled).union(recomputed)


def _get_first_deliveries(candidates: DataFrame) -> DataFrame:
    """Return each activity's first delivery, with the cursor over the preceding candidates."""
    earliest = F.min(
        F.struct("delivery_id", "athlete_id", "start_date", "judged_cursor")
    )
    with_cursor = _ARRIVAL_ORDER.earlier(
        candidates, judged_cursor=(F.max, "start_date")
    )
    return (
        with_cursor.groupBy("activity_id")
        .agg(earliest.alias("own"))
        .select("activity_id", "own.*")
    )


def _build_alerts(new_activities: DataFrame, cursors: DataFrame) -> DataFrame:
    settled_cursors = cursors.selectExpr("athlete_id", "start_date AS settled_cursor")
    return (
        lookup_join(new_activities, settled_cursors, ["athlete_id"], "left")
        .withColumn("cursor_ts", greatest("judged_cursor", "settled_cursor"))
        .filter(col("start_date") <= col("cursor_ts"))
        .withColumn(
            "behind_seconds", unix_seconds("cursor_ts") - unix_seconds("start_date")
        )
        .withColumn("week_start", week_start("start_date"))
    )
