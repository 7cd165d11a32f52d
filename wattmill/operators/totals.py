"""Sample aggregations grouped by activity attributes, such as athlete and start date.

If the activity records fit in a broadcast, they are joined map-side and only partial sums are
shuffled. Otherwise, samples are pre-aggregated per workout before the join. This avoids a full
shuffle of the largest table and prevents skew from very long recordings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, width_bucket

from wattmill.core.joins import lookup_join, prefilter_by_keys
from wattmill.core.scratch import checkpoint
from wattmill.core.sizing import fits_broadcast, checkpoint_for_broadcast
from wattmill.functions.arithmetic import any_of, floor_to, alias_columns
from wattmill.functions.dates import SECONDS_PER_HOUR, sample_timestamp, week_start

_BLOCK_SECONDS = 4 * SECONDS_PER_HOUR
_BLOCK_KEYS = ["activity_id", "_block"]

# Approximate limit on the id ranges pushed down to a scan, regardless of the number of workouts.
_PUSHDOWN_RANGES = 32


def records(activities: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given activity columns, with ``id`` aliased to the join key ``activity_id``."""
    return activities.select(col("id").alias("activity_id"), *columns)


def join_workouts(
    samples: DataFrame, workouts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join samples to workouts on ``activity_id``, handling skew from long recordings."""
    return lookup_join(samples, workouts, ["activity_id"], how, salt_by=["time"])


def filter_samples_by_ids(samples: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter samples to a small subset of workouts. ``ids`` must be unique on ``activity_id``."""
    return join_workouts(
        prefilter_by_keys(samples, ids, ["activity_id"]), ids.select("activity_id")
    )


def sum_by_record(
    samples: DataFrame,
    activities: DataFrame,
    measures: Mapping[str, Column],
    by: Sequence[str],
    sample_keys: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum ``measures``, grouped by activity columns ``by`` and sample expressions ``sample_keys``.

    Samples without a matching activity record are excluded.
    """
    sample_keys = sample_keys or {}
    projected = samples.select(
        "activity_id", *alias_columns(sample_keys), *alias_columns(measures)
    )
    activity_lookup = records(activities, *by)
    if fits_broadcast(activity_lookup):
        activity_lookup = broadcast(activity_lookup)
    else:
        projected = projected.groupBy("activity_id", *sample_keys).agg(*_sums(measures))
    return (
        projected.join(activity_lookup, "activity_id")
        .groupBy(*by, *sample_keys)
        .agg(*_sums(measures))
    )


def sum_by_week(
    samples: DataFrame,
    activities: DataFrame,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    sample_keys: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate like ``sum_by_record``, also grouping by the ``week_start`` of each sample.

    A workout that runs past Sunday midnight contributes to both weeks. Samples with a null
    ``time`` are excluded.
    """
    sample_keys = sample_keys or {}
    timed = samples.filter(col("time").isNotNull())
    projected = timed.select(
        "activity_id", "time", *alias_columns(sample_keys), *alias_columns(measures)
    )
    start_dates = checkpoint_for_broadcast(records(activities, "start_date", *by))
    if fits_broadcast(start_dates):
        joined = projected.join(broadcast(start_dates), "activity_id")
    else:
        joined = _join_starts_by_block(
            projected, start_dates, measures, list(sample_keys)
        )
    week = week_start(sample_timestamp()).alias("week_start")
    return joined.groupBy(*by, week, *sample_keys).agg(*_sums(measures))


def _join_starts_by_block(
    samples: DataFrame,
    start_dates: DataFrame,
    measures: Mapping[str, Column],
    sample_keys: list[str],
) -> DataFrame:
    """Pre-aggregate samples into multi-hour blocks and join them to workout start dates.

    Blocks within a single week stay aggregated. Only the rare blocks that cross a week boundary,
    if any, are rescanned and joined at one-second granularity.
    """
    samples = samples.withColumn("_block", floor_to("time", _BLOCK_SECONDS))
    window = Window.partitionBy(*_BLOCK_KEYS)
    block_sums = (
        samples.groupBy(*_BLOCK_KEYS, *sample_keys)
        .agg(
            F.min("time").alias("time"), F.max("time").alias("_last"), *_sums(measures)
        )
        .withColumns(
            {"time": F.min("time").over(window), "_last": F.max("_last").over(window)}
        )
    )
    blocks = checkpoint(block_sums.join(start_dates, "activity_id"))
    in_one_week = week_start(sample_timestamp()) == week_start(
        sample_timestamp(time="_last")
    )
    boundary_blocks = checkpoint(
        blocks.filter(~in_one_week).select(*start_dates.columns, "_block").distinct()
    )
    candidates = samples.filter(_around(boundary_blocks))
    per_second = prefilter_by_keys(candidates, boundary_blocks, _BLOCK_KEYS).groupBy(
        *_BLOCK_KEYS, "time", *sample_keys
    )
    per_second = per_second.agg(*_sums(measures)).join(boundary_blocks, _BLOCK_KEYS)
    return blocks.filter(in_one_week).drop("_last").unionByName(per_second)


def _around(blocks: DataFrame) -> Column:
    """Build an id range predicate covering the blocks, so the scan can skip files and pages."""
    id_col = col("activity_id")
    bounds = (blocks.agg(agg_fn(id_col)).scalar() for agg_fn in (F.min, F.max))
    bucketed = blocks.withColumn(
        "stretch", width_bucket(id_col, *bounds, _PUSHDOWN_RANGES)
    )
    ranges = bucketed.groupBy("stretch").agg(F.min(id_col), F.max(id_col)).collect()
    return any_of([lit(False), *(id_col.between(low, high) for _, low, high in ranges)])


def _sums(measures: Mapping[str, Column]) -> list[Column]:
    return [F.sum(name).alias(name) for name in measures]
