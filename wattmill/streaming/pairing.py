"""Join incoming deliveries to their bundles to detect activity records with missing samples."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
)

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import checkpoint, temporary_pins
from wattmill.core.session import run_concurrently
from wattmill.functions.arithmetic import floor_to
from wattmill.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
)
from wattmill.schemas import DOUBLE, TIMESTAMP, LONG, struct
from wattmill.sources.keyed import KeyedTable
from wattmill.streaming.landing import (
    MicroBatchTable,
    LandingZone,
    run_streams_until_caught_up,
)

_PAIR_SCHEMA = struct(
    delivery_id=LONG, bundle_id=LONG, activity_id=LONG, wait_seconds=DOUBLE
)
_ID_COLUMNS = ("delivery_id", "bundle_id")
_MICROS_PER_WEEK = 7 * SECONDS_PER_DAY * MICROS_PER_SECOND


@dataclass(frozen=True)
class PairingStream:
    """Pairs an activity's deliveries and bundles that land at most ``patience_seconds`` apart.

    There is no watermark. IDs and timestamps from both sides are stored in weekly partitions, and
    each batch is joined to nearby weeks, so files may arrive out of order or arbitrarily late. An
    unmatched delivery has a row with a null ``bundle_id``, retracted if a matching bundle arrives.
    """

    root: str
    feed: LandingZone
    bundles: LandingZone
    patience_seconds: int = SECONDS_PER_HOUR

    def run(self) -> None:
        """Process data that has arrived since the last run."""
        deliveries = self.feed.stream().select(
            "delivery_id", "activity_id", "landed_at"
        )
        bundles = self.bundles.stream().select("bundle_id", "activity_id", "landed_at")
        events = deliveries.unionByName(bundles, allowMissingColumns=True)
        run_streams_until_caught_up(
            self.feed.spark,
            self.root,
            pairs=events.writeStream.foreachBatch(self.match),
        )

    @temporary_pins()
    def match(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new pairs and update the unmatched deliveries. Idempotent."""
        spark, batch_df = self.feed.spark, checkpoint(batch_df)
        incoming = {
            name: batch_df.filter(isnotnull(name)).to(self._seen(name).schema)
            for name in _ID_COLUMNS
        }
        run_concurrently(
            spark,
            *(
                partial(self._seen(name).insert_missing, incoming[name])
                for name in _ID_COLUMNS
            ),
        )

        deliveries, bundles = incoming.values()
        prior_deliveries = self._around("delivery_id", bundles).join(
            deliveries, "delivery_id", "left_anti"
        )
        pairs = self._pairs(deliveries, self._around("bundle_id", deliveries))
        self._paired.write(
            pairs.union(self._pairs(prior_deliveries, bundles)), batch_id
        )

        matched_ids = self._paired.read_batch(batch_id).select("delivery_id").distinct()
        affected_ids = matched_ids.union(deliveries.select("delivery_id")).distinct()
        self._unmatched.replace(
            affected_ids, deliveries.join(matched_ids, "delivery_id", "left_anti")
        )

    def read(self) -> DataFrame:
        """Read all pairs and unmatched deliveries as of the last completed run."""
        return self._paired.read().unionByName(self._unmatched.read())

    def _pairs(self, deliveries: DataFrame, bundles: DataFrame) -> DataFrame:
        """Range-join deliveries to bundles, with a time bin in the join key to limit candidates."""
        tolerance = self.patience_seconds * MICROS_PER_SECOND
        landed_micros = unix_micros("landed_at")
        time_bins = transform(
            self._reach(), lambda bound: floor_to(bound, 2 * tolerance)
        )
        binned_bundles = bundles.select(
            "bundle_id",
            "activity_id",
            landed_micros.alias("bundled"),
            explode(time_bins).alias("slot"),
        )
        binned_deliveries = deliveries.withColumn(
            "slot", floor_to(landed_micros, 2 * tolerance)
        )
        wait = col("bundled") - landed_micros
        matched = lookup_join(
            binned_deliveries, binned_bundles, ["activity_id", "slot"]
        ).filter(F.abs(wait) <= tolerance)
        return matched.withColumn("wait_seconds", wait / MICROS_PER_SECOND).select(
            _PAIR_SCHEMA.names
        )

    def _reach(self) -> Column:
        """Return the inclusive bounds of a row's join window, in epoch microseconds."""
        tolerance = self.patience_seconds * MICROS_PER_SECOND
        landed_micros = unix_micros("landed_at")
        return array(landed_micros - tolerance, landed_micros + tolerance)

    def _around(self, id_column: str, other_side: DataFrame) -> DataFrame:
        """Read one side's weekly partitions that overlap the join windows of ``other_side``."""
        start, end = self._reach()[0], self._reach()[1]
        probe_micros = array_append(sequence(start, end, lit(_MICROS_PER_WEEK)), end)
        timestamps = transform(probe_micros, lambda micros: timestamp_micros(micros))
        return self._seen(id_column).near(
            other_side.select(explode(timestamps).alias("landed_at"))
        )

    def _seen(self, id_column: str) -> KeyedTable:
        schema = struct(**{id_column: LONG}, activity_id=LONG, landed_at=TIMESTAMP)
        path = f"{self.root}/{id_column}s"
        return KeyedTable(
            self.feed.spark, path, schema, [id_column], "landed_at", "week"
        )

    @property
    def _paired(self) -> MicroBatchTable:
        return MicroBatchTable(self.feed.spark, f"{self.root}/pairs", _PAIR_SCHEMA)

    @property
    def _unmatched(self) -> KeyedTable:
        return KeyedTable(
            self.feed.spark, f"{self.root}/unmatched", _PAIR_SCHEMA, ["delivery_id"]
        )
