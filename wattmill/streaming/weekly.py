"""Weekly aggregates maintained incrementally from streaming data.

These streams do not use watermarks: an activity uploaded months late still belongs to its week, and
users need to see the current week before it closes. Totals therefore always match a batch run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, when

from wattmill.core.scratch import checkpoint, temporary_pins
from wattmill.core.session import run_concurrently
from wattmill.functions.arithmetic import zero_if_null
from wattmill.functions.dates import seconds_to_hours, week_start
from wattmill.jobs.rollups import Rollup, WeeklyEnergy
from wattmill.operators.distributions import (
    ENERGY_SERIES,
    count_zone_seconds_per_workout,
    count_zone_seconds,
)
from wattmill.operators.energy import weekly_energy
from wattmill.operators.totals import records, filter_samples_by_ids
from wattmill.schemas import DATE, DOUBLE, TIMESTAMP, INT, LONG, STRING, struct
from wattmill.sources.keyed import KeyedTable
from wattmill.streaming.landing import LandingZone, run_streams_until_caught_up

_ZONE_FIELDS = {"week_start": DATE, "series": STRING, "zone_idx": INT}
_ZONE_KEY_FIELDS = {"athlete_id": LONG, **_ZONE_FIELDS}
_PENDING_SAMPLE_SCHEMA = struct(
    activity_id=LONG, batch_id=LONG, time=DOUBLE, watts=DOUBLE, heartrate=DOUBLE
)
_ACTIVITY_ENERGY_SCHEMA = struct(id=LONG, start_date=TIMESTAMP, kilojoules=DOUBLE)


@dataclass(frozen=True)
class WeeklyEnergyStream:
    """Activity count and energy per athlete and week, using each activity's latest version."""

    root: str
    feed: LandingZone

    def run(self) -> None:
        """Process data that has arrived since the last run."""
        table = self._table
        writer = self.feed.stream().writeStream.foreachBatch(
            lambda batch_df, _: table.merge(batch_df)
        )
        run_streams_until_caught_up(self.feed.spark, self.root, energy=writer)

    def read(self) -> DataFrame:
        """Read the stored weekly totals."""
        return self._table.read()

    @property
    def _table(self) -> WeeklyEnergy:
        return WeeklyEnergy(self.feed.spark, self.root)


@dataclass(frozen=True)
class WeeklyZonesStream:
    """Time in zones per athlete and week, given a complete table of ``activities``.

    Use ``LiveZonesStream`` if activity records may arrive after their samples.
    """

    root: str
    samples: LandingZone
    activities: DataFrame

    def run(self) -> None:
        """Process data that has arrived since the last run."""
        writer = self.samples.stream().writeStream.foreachBatch(self.add)
        run_streams_until_caught_up(self.samples.spark, self.root, zones=writer)

    @temporary_pins()
    def add(self, samples: DataFrame, batch_id: int) -> None:
        """Add a batch to the totals. Rows store their last batch ID, so replays are idempotent."""
        deltas = checkpoint(
            count_zone_seconds(samples, self.activities, by=["athlete_id"])
        )
        stored = self._table.near(deltas).withColumnRenamed("seconds", "stored_seconds")
        seconds_to_add = when(col("batch_id") >= batch_id, 0).otherwise(col("seconds"))
        totals = deltas.join(stored, list(_ZONE_KEY_FIELDS), "left").withColumns(
            {
                "seconds": zero_if_null("stored_seconds") + seconds_to_add,
                "batch_id": lit(batch_id),
            }
        )
        self._table.replace(deltas, totals)

    def read(self) -> DataFrame:
        """Read the stored weekly totals."""
        return (
            self._table.read()
            .drop("batch_id")
            .withColumn("hours", seconds_to_hours("seconds"))
        )

    @property
    def _table(self) -> KeyedTable:
        schema = struct(**_ZONE_KEY_FIELDS, seconds=LONG, batch_id=LONG)
        path = f"{self.root}/totals"
        return KeyedTable(
            self.samples.spark, path, schema, list(_ZONE_KEY_FIELDS), "week_start"
        )


class _BufferedZoneAggregator(Rollup):
    """Aggregates time in zones from batches of samples whose activity records may arrive later.

    Unmatched samples are buffered until their record arrives. Contributions are keyed by activity
    and batch, so the result is the same regardless of when or how often a batch is processed.
    """

    unit = {"activity_id": LONG, "batch_id": LONG}
    amounts = {"seconds": LONG}

    def __init__(self, spark: SparkSession, root: str, by: Sequence[str]) -> None:
        self.group = {**dict.fromkeys(by, LONG), **_ZONE_FIELDS}
        self.scope, self._by = ["week_start", *by], by
        super().__init__(spark, root)
        self._parked = KeyedTable(
            spark, f"{root}/parked", _PENDING_SAMPLE_SCHEMA, list(self.unit)
        )

    @temporary_pins()
    def add(self, samples: DataFrame, batch_id: int, activities: DataFrame) -> None:
        """Aggregate the batch's samples that have an activity record, and buffer the rest."""
        samples = samples.withColumn("batch_id", lit(batch_id)).to(
            _PENDING_SAMPLE_SCHEMA
        )
        keys = samples.select(*self.unit).distinct()
        keys = checkpoint(keys.join(self._starts(activities), "activity_id", "left"))
        unmatched_keys = keys.filter(col("start_date").isNull())
        run_concurrently(
            samples.sparkSession,
            lambda: self._parked.replace(
                keys, filter_samples_by_ids(samples, unmatched_keys)
            ),
            lambda: self._count(samples, keys.filter(col("start_date").isNotNull())),
        )

    @temporary_pins()
    def release(self, activities: DataFrame) -> None:
        """Aggregate and remove buffered samples whose activity record has arrived."""
        pending_keys = self._parked.read().select(*self.unit).distinct()
        matched_keys = checkpoint(
            pending_keys.join(self._starts(activities), "activity_id")
        )
        if not matched_keys.isEmpty():
            self._count(self._parked.holding(matched_keys), matched_keys)
            self._parked.delete(matched_keys)

    def _starts(self, activities: DataFrame) -> DataFrame:
        return records(activities, "start_date", *self._by)

    def _count(self, samples: DataFrame, matched_keys: DataFrame) -> None:
        activities = (
            matched_keys.drop("batch_id")
            .distinct()
            .withColumnRenamed("activity_id", "id")
        )
        contributions = count_zone_seconds_per_workout(
            samples, activities, by=self._by, within=["batch_id"]
        )
        self._apply(matched_keys.select(*self.unit), checkpoint(contributions))


@dataclass(frozen=True)
class LiveZonesStream:
    """Time in zones per athlete and week, using a record store that is still being populated.

    A sample is counted in the first run where its record exists, using the start date at that time.
    """

    root: str
    samples: LandingZone
    activities: KeyedTable

    def run(self) -> None:
        """Process new data and any buffered samples whose activity record is now available."""
        aggregator = self._zones
        activities = self.activities.read()
        process_batch = partial(aggregator.add, activities=activities)
        writer = self.samples.stream().writeStream.foreachBatch(process_batch)
        run_streams_until_caught_up(self.samples.spark, self.root, zones=writer)
        aggregator.release(activities)

    def read(self) -> DataFrame:
        """Read the stored weekly totals."""
        return self._zones.read().withColumn("hours", seconds_to_hours("seconds"))

    @property
    def _zones(self) -> _BufferedZoneAggregator:
        return _BufferedZoneAggregator(self.samples.spark, self.root, ["athlete_id"])


@dataclass(frozen=True)
class PooledReportStream:
    """The weekly report across all athletes, from record and sample streams in any arrival order.

    Records are deduplicated by ID, keeping the first version received. This input has no version
    ordering, so edits belong in the feed that ``WeeklyEnergyStream`` reads.
    """

    root: str
    activities: LandingZone
    samples: LandingZone

    def run(self) -> None:
        """Process data that has arrived since the last run."""
        activities = self.activities.stream().select(_ACTIVITY_ENERGY_SCHEMA.names)
        events = activities.unionByName(self.samples.stream(), allowMissingColumns=True)
        run_streams_until_caught_up(
            self.samples.spark,
            self.root,
            report=events.writeStream.foreachBatch(self.add),
        )
        self._zones.release(self._workouts.read())

    @temporary_pins()
    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of records and samples into the report. Idempotent."""
        records_by_id = batch_df.filter(col("id").isNotNull()).groupBy("id")
        max_record = F.max(F.struct("start_date", "kilojoules")).alias("one")
        deduplicated = checkpoint(records_by_id.agg(max_record).select("id", "one.*"))
        self._workouts.insert_missing(deduplicated)
        samples = batch_df.filter(col("activity_id").isNotNull())
        run_concurrently(
            self.samples.spark,
            partial(self._sum_energy, deduplicated),
            partial(self._zones.add, samples, batch_id, self._workouts.read()),
        )

    def read(self) -> DataFrame:
        """Read the stored report; ``value`` is in kilojoules for energy and hours for zones."""
        hours = self._zones.read().withColumn("value", seconds_to_hours("seconds"))
        energy = self._energy.read().withColumn("series", lit(ENERGY_SERIES))
        report = hours.unionByName(energy, allowMissingColumns=True)
        return report.select("series", "week_start", "zone_idx", "seconds", "value")

    def _sum_energy(self, activities: DataFrame) -> None:
        """Recompute energy totals for affected weeks. A week may span two monthly partitions."""
        weeks = checkpoint(
            activities.select(week_start("start_date").alias("week_start")).distinct()
        )
        week_bounds = explode(array("week_start", date_add("week_start", 6))).alias(
            "start_date"
        )
        totals = weekly_energy(self._workouts.near(weeks.select(week_bounds)))
        totals = totals.join(weeks, "week_start").withColumnRenamed("energy", "value")
        self._energy.replace(weeks, totals)

    @property
    def _workouts(self) -> KeyedTable:
        path = f"{self.root}/records"
        return KeyedTable(
            self.samples.spark, path, _ACTIVITY_ENERGY_SCHEMA, ["id"], "start_date"
        )

    @property
    def _energy(self) -> KeyedTable:
        schema = struct(week_start=DATE, value=DOUBLE)
        return KeyedTable(
            self.samples.spark, f"{self.root}/energy", schema, ["week_start"]
        )

    @property
    def _zones(self) -> _BufferedZoneAggregator:
        return _BufferedZoneAggregator(self.samples.spark, self.root, by=[])
