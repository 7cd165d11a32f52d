"""Sample timestamps and zone labels, and lookback filters for selecting recent workouts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from wattmill.core.ordered import number_rows
from wattmill.functions.dates import lookback_cutoff, sample_timestamp
from wattmill.functions.zones import DEFAULT_ZONES, Zones
from wattmill.operators.totals import join_workouts, records, filter_samples_by_ids

ANALYSIS_LOOKBACK_WEEKS = 52

_MAX_ID = 2**63 - 1


def filter_recent(
    activities: DataFrame, lookback_weeks: int, as_of: datetime | None = None
) -> DataFrame:
    """Return workouts starting no earlier than ``lookback_weeks`` before the week of ``as_of``.

    Only the start time is checked: a workout starting just before the cutoff is excluded entirely.
    """
    return activities.filter(
        col("start_date") >= lookback_cutoff(as_of, lookback_weeks)
    )


def apply_lookback(
    samples: DataFrame, activities: DataFrame, weeks: int, as_of: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return candidate samples and the workouts in the lookback window, for the caller to join.

    Samples have no date column to prune on, so the minimum recent activity id is pushed down to
    the scan to skip files with lower ids. Correctness does not require chronological ids, but
    pruning is more effective the more closely ids correlate with time.
    """
    recent_activities = filter_recent(activities, weeks, as_of)
    # Spark cannot compile a pushed-down null, so fall back to _MAX_ID if the window is empty.
    min_id = recent_activities.agg(coalesce(F.min("id"), lit(_MAX_ID))).scalar()
    return samples.filter(col("activity_id") >= min_id), recent_activities


def recent_samples(
    samples: DataFrame, activities: DataFrame, weeks: int, as_of: datetime | None = None
) -> DataFrame:
    """Return all samples of the workouts in the lookback window, unchanged."""
    candidate_samples, recent_activities = apply_lookback(
        samples, activities, weeks, as_of
    )
    return filter_samples_by_ids(candidate_samples, records(recent_activities))


def with_start_date(
    samples: DataFrame, activities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the workout's ``start_date`` to each sample. A left join keeps unmatched samples."""
    return join_workouts(samples, records(activities, "start_date"), how)


def with_timestamps(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Add the timestamp ``ts`` to each sample, dropping samples without an activity record."""
    return with_start_date(samples, activities).select(
        sample_timestamp().alias("ts"), *samples.columns
    )


def with_zones(samples: DataFrame, zones: Sequence[Zones] = DEFAULT_ZONES) -> DataFrame:
    """Label each sample with its zones, in columns such as ``power_zone`` and ``hr_zone``."""
    return samples.withColumns(
        {f"{scheme.series}_zone": scheme.label() for scheme in zones}
    )


def enrich_samples(
    samples: DataFrame,
    activities: DataFrame,
    lookback_weeks: int = ANALYSIS_LOOKBACK_WEEKS,
    as_of: datetime | None = None,
    zones: Sequence[Zones] = DEFAULT_ZONES,
) -> DataFrame:
    """Return recent samples with timestamps and zone labels for ad hoc analysis, unsorted."""
    return with_zones(
        with_timestamps(*apply_lookback(samples, activities, lookback_weeks, as_of)),
        zones,
    )


def filter_countable_samples(enriched_samples: DataFrame, zones: Zones) -> DataFrame:
    """Keep samples with a non-null timestamp, channel value and zone for the given series."""
    has_zone = col(zones.channel).isNotNull() & col(f"{zones.series}_zone").isNotNull()
    return enriched_samples.filter(col("ts").isNotNull() & has_zone)


def with_row_number(timeline: DataFrame) -> DataFrame:
    """Add ``row_no``, ascending by ``ts`` and then by the other columns, with nulls last."""
    sort_columns = ["ts", *(name for name in timeline.columns if name != "ts")]
    return number_rows(
        timeline, [asc_nulls_last(name) for name in sort_columns], "row_no"
    )
