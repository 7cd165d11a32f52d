"""Incrementally maintained weekly aggregates that handle added, edited, moved and deleted workouts.

Per-workout contributions are stored alongside the totals. A change replaces the workout's
contribution and re-aggregates its old and new weeks. This avoids rereading historical samples and
accumulating error from repeated additions and subtractions, and makes updates idempotent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType

from wattmill.core import files
from wattmill.core.joins import lookup_join, prefilter_by_keys
from wattmill.core.scratch import checkpoint, temporary_pins
from wattmill.functions.dates import week_start
from wattmill.functions.zones import POWER
from wattmill.operators import bundles as bundle_ops
from wattmill.operators import feed as feed_ops
from wattmill.operators.distributions import (
    count_zone_seconds_per_workout,
    with_labels_and_hours,
)
from wattmill.operators.totals import records
from wattmill.schemas import DATE, DOUBLE, INT, LONG, STRING, struct
from wattmill.sources.keyed import KeyedTable
from wattmill.sources.warehouse import Warehouse


class Rollup:
    """Sums of ``amounts`` by ``group``, stored under ``root`` with contributions keyed by ``unit``.

    Totals are recomputed per ``scope``, a non-null subset of the grouping columns.
    """

    unit: Mapping[str, DataType] = {"activity_id": LONG}
    group: Mapping[str, DataType]
    scope: Sequence[str] = ("week_start", "athlete_id")
    amounts: Mapping[str, DataType]
    notes: Mapping[str, DataType] = {}

    def __init__(self, spark: SparkSession, root: str) -> None:
        contribution_schema = struct(
            **self.unit, **self.group, **self.amounts, **self.notes
        )
        totals_schema = struct(**self.group, **self.amounts)
        self._parts = KeyedTable(
            spark,
            f"{root}/contributions",
            contribution_schema,
            [*self.unit],
            "week_start",
        )
        self._totals = KeyedTable(
            spark, f"{root}/totals", totals_schema, self.scope, "week_start"
        )

    def read(self) -> DataFrame:
        """Return the stored totals. Groups with no contributions have no row."""
        return self._totals.read()

    def _create(self, contributions: DataFrame) -> None:
        self._parts.append(contributions)
        self._totals.append(self._summed(self._parts.read()))

    def _apply(self, changed_keys: DataFrame, contributions: DataFrame) -> None:
        """Replace all stored contributions for ``changed_keys`` and recompute the affected totals.

        Totals are written first. If the job fails between the two writes, a retry can still use
        the old contributions to find the groups the workouts previously belonged to.
        """
        scope = list(self.scope)
        previous = self._parts.holding(changed_keys)
        affected_scopes = checkpoint(
            previous.select(scope).union(contributions.select(scope)).distinct()
        )
        existing = lookup_join(
            self._parts.near(affected_scopes), affected_scopes, scope
        )
        updated = existing.join(changed_keys, list(self.unit), "left_anti").unionByName(
            contributions
        )
        self._store(affected_scopes, self._summed(updated))
        self._parts.replace(changed_keys, contributions)

    def _store(self, affected_scopes: DataFrame, totals: DataFrame) -> None:
        self._totals.replace(affected_scopes, totals)

    def _summed(self, contributions: DataFrame) -> DataFrame:
        return contributions.groupBy(*self.group).agg(
            *(F.sum(name).alias(name) for name in self.amounts)
        )


class WeeklyEnergy(Rollup):
    """Workout count and total kilojoules per athlete and week."""

    group = {"athlete_id": LONG, "week_start": DATE}
    amounts = {"activity_count": LONG, "energy": DOUBLE}
    notes = {"delivery_id": LONG}

    def create(self, activities: DataFrame) -> None:
        """Backfill a new table from stored activity records."""
        workouts = records(activities, "athlete_id", "start_date", "kilojoules")
        self._create(
            self._contributions(
                workouts.withColumn("delivery_id", lit(None).cast(LONG))
            )
        )

    @temporary_pins()
    def merge(self, feed: DataFrame, deletions: DataFrame | None = None) -> None:
        """Upsert feed deliveries, which may arrive out of order, then apply deletions."""
        deliveries = feed_ops.with_record(
            feed_ops.get_latest_deliveries(feed), ["kilojoules"]
        )
        contributions = checkpoint(
            self._contributions(deliveries.select("*", "record.kilojoules"))
        )
        existing = self._parts.holding(contributions).selectExpr(
            "activity_id", "delivery_id AS counted_id"
        )
        is_outdated = coalesce(col("delivery_id") < col("counted_id"), lit(False))
        updates = contributions.join(existing, "activity_id", "left").filter(
            ~is_outdated
        )
        contributions = checkpoint(updates.drop("counted_id"))
        changed_keys = contributions.select("activity_id")
        if deletions is not None:
            changed_keys = checkpoint(
                changed_keys.union(deletions.select("activity_id")).distinct()
            )
            contributions = contributions.join(deletions, "activity_id", "left_anti")
        self._apply(changed_keys, contributions)

    @staticmethod
    def _contributions(workouts: DataFrame) -> DataFrame:
        return workouts.select(
            "activity_id",
            "athlete_id",
            week_start("start_date").alias("week_start"),
            lit(1).cast(LONG).alias("activity_count"),
            col("kilojoules").alias("energy"),
            "delivery_id",
        )


class WeeklyPowerZones(Rollup):
    """Seconds per athlete, week and power zone."""

    group = {"athlete_id": LONG, "week_start": DATE, "zone_idx": INT}
    amounts = {"seconds": LONG}

    def create(self, samples: DataFrame, activities: DataFrame) -> None:
        """Backfill a new table from stored samples and activities."""
        self._create(self._contributions(samples, activities))

    @temporary_pins()
    def merge(
        self, bundles: DataFrame, deletions: DataFrame, activities: DataFrame
    ) -> None:
        """Upsert re-fetched recordings, then apply deletions."""
        current_ids = checkpoint(
            bundle_ops.current_ids(bundles).join(deletions, "activity_id", "left_anti")
        )
        samples = bundle_ops.as_samples(bundle_ops.chosen(bundles, current_ids))
        changed_keys = (
            current_ids.select("activity_id")
            .union(deletions.select("activity_id"))
            .distinct()
        )
        self._apply(
            checkpoint(changed_keys),
            checkpoint(self._contributions(samples, activities)),
        )

    def _contributions(self, samples: DataFrame, activities: DataFrame) -> DataFrame:
        return count_zone_seconds_per_workout(
            samples, activities, [POWER], ["athlete_id"]
        ).drop("series")


class WeekArchive(Rollup):
    """A warehouse's archive of weekly time-in-zones reports, aggregated across all athletes.

    Jobs enqueue the workouts they are about to change, and ``update`` rewrites only those workouts'
    old and new weeks. Workouts are dequeued last, so an interrupted update is safe to retry.
    """

    group = {"week_start": DATE, "series": STRING, "zone_idx": INT}
    scope = ("week_start",)
    amounts = {"seconds": LONG}

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.archive_state)
        self._warehouse = warehouse
        self._started = f"{warehouse.archive_state}/started"

    def read(self) -> DataFrame:
        """Return the archived reports for all weeks."""
        return self._warehouse.reports.archived()

    def exists(self) -> bool:
        """Return whether the archive has been initialized."""
        return files.exists(self._warehouse.spark, self._started)

    @temporary_pins()
    def update(self) -> None:
        """Incrementally refresh the archive from the source tables. The first call builds it."""
        warehouse = self._warehouse
        if not self.exists():
            warehouse.unarchived.append(records(warehouse.records.read()))
            files.write_text(warehouse.spark, self._started, "")
        changed_keys = checkpoint(warehouse.unarchived.read().distinct())
        if not changed_keys.isEmpty():
            ids = changed_keys.toDF("id")
            start_dates = warehouse.records.near(ids).select("id", "start_date")
            workouts = checkpoint(start_dates.join(ids, "id", "left_semi"))
            # Samples are aggregated in the scan. Other workouts match no start date and are dropped.
            samples = prefilter_by_keys(
                warehouse.samples.near(changed_keys), changed_keys, ["activity_id"]
            )
            self._apply(
                changed_keys,
                checkpoint(count_zone_seconds_per_workout(samples, workouts)),
            )
            warehouse.unarchived.delete(changed_keys)

    def _store(self, affected_scopes: DataFrame, totals: DataFrame) -> None:
        weeks = [row.week_start for row in affected_scopes.collect()]
        self._warehouse.reports.save_weeks(with_labels_and_hours(totals), weeks)
