"""Sessionize recordings by inactivity gap, so a device left running yields separate sessions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide
from pyspark.sql.types import StructType

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import checkpoint, temporary_pins
from wattmill.functions.arithmetic import floor_to
from wattmill.functions.dates import sample_timestamp
from wattmill.operators.seconds import (
    merge_spans,
    merge_spans_within_blocks,
    block_start,
)
from wattmill.operators.totals import records
from wattmill.schemas import LONG, struct
from wattmill.sources.keyed import KeyedTable
from wattmill.streaming.landing import LandingZone, run_streams_until_caught_up

_MERGE_AGGREGATIONS = {
    "sample_count": F.sum,
    "watts_sum": F.sum,
    "watts_count": F.sum,
    "max_heartrate": F.max,
}
_SPAN_SCHEMA = struct(
    activity_id=LONG, first=LONG, last=LONG, **dict.fromkeys(_MERGE_AGGREGATIONS, LONG)
)


@dataclass(frozen=True)
class SessionizationStream:
    """Maintains each recording's sessions, split at gaps longer than ``max_pause`` seconds.

    Each batch is aggregated into spans, and the sessions of affected activities are recomputed from
    all their spans. Unlike a session window, this never finalizes a session: an arbitrarily late
    sample can still merge two sessions.
    """

    root: str
    samples: LandingZone
    activities: DataFrame
    max_pause: int = 60

    def run(self) -> None:
        """Process data that has arrived since the last run."""
        writer = self.samples.stream().writeStream.foreachBatch(self.add)
        run_streams_until_caught_up(self.samples.spark, self.root, stretches=writer)

    @temporary_pins()
    def add(self, samples: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored sessions. Idempotent."""
        spans = checkpoint(
            self._condensed(samples).withColumn("batch_id", lit(batch_id))
        )
        affected_keys = checkpoint(spans.select("activity_id", "batch_id").distinct())
        self._spans.replace(affected_keys, spans)
        activity_spans = self._spans.holding(affected_keys.drop("batch_id"))
        self._table.replace(
            affected_keys,
            merge_spans(activity_spans, self.max_pause, **_MERGE_AGGREGATIONS),
        )

    def read(self) -> DataFrame:
        """Read the sessions of all activities that have a record, including ongoing sessions."""
        start_dates = records(self.activities, "start_date")
        return lookup_join(self._table.read(), start_dates, ["activity_id"]).select(
            "activity_id",
            sample_timestamp(time="first").alias("first_ts"),
            sample_timestamp(time="last").alias("last_ts"),
            "sample_count",
            try_divide("watts_sum", "watts_count").alias("mean_watts"),
            "max_heartrate",
        )

    def _condensed(self, samples: DataFrame) -> DataFrame:
        """Build spans by pre-aggregating ``max_pause``-wide bins, which never cross sessions."""
        time_bins = (
            samples.filter(col("time").isNotNull())
            .groupBy("activity_id", block_start(), floor_to("time", self.max_pause))
            .agg(
                F.min("time").alias("first"),
                F.max("time").alias("last"),
                count("*").alias("sample_count"),
                F.sum("watts").alias("watts_sum"),
                count("watts").alias("watts_count"),
                F.max("heartrate").alias("max_heartrate"),
            )
        )
        return merge_spans_within_blocks(
            time_bins.select(_SPAN_SCHEMA.names), self.max_pause, **_MERGE_AGGREGATIONS
        )

    @property
    def _spans(self) -> KeyedTable:
        schema = StructType([*_SPAN_SCHEMA, *struct(batch_id=LONG)])
        path = f"{self.root}/spans"
        return KeyedTable(self.samples.spark, path, schema, ["activity_id", "batch_id"])

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.samples.spark, f"{self.root}/stretches", _SPAN_SCHEMA, ["activity_id"]
        )
