"""Helpers for window operations on per-second time series.

A device left running can record for months, so no window here spans a whole recording. Samples are
first deduplicated to one row per second, then split into two-hour blocks. This limits each window
partition to a few thousand rows, regardless of recording length or duplicate count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    when,
)

from wattmill.core.session import shuffle_partitions
from wattmill.functions.arithmetic import floor_to, indicator, bit_mask

BLOCK_SECONDS = 7_200

# Number of seconds packed into each row for shuffling. Must divide BLOCK_SECONDS evenly.
_SLOT_SECONDS = 16


def block_start(time_col: str = "time") -> Column:
    """Return the start time of the block that contains ``time_col``."""
    return floor_to(time_col, BLOCK_SECONDS)


def split_seconds_into_blocks(
    samples: DataFrame, channels: Sequence[str], look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Return one row per workout and ``time``, with each channel's maximum and the ``block``.

    Each block also includes the overlap rows from adjacent blocks that its windows need. Filter
    them out with ``is_owned_by_block`` after computing the windows.
    """
    slots = split_slots_into_blocks(
        samples, channels, _SLOT_SECONDS, look_back, look_ahead
    )
    return explode_slots(slots, channels, _SLOT_SECONDS)


def split_slots_into_blocks(
    samples: DataFrame,
    channels: Sequence[str],
    width: int,
    look_back: int = 0,
    look_ahead: int = 0,
) -> DataFrame:
    """Like ``split_seconds_into_blocks``, but pack ``width`` seconds from ``time`` into arrays."""

    def collect_max_per_second(name: str) -> Column:
        max_exprs = (
            f"max(if(offset = {offset}, `{name}`, NULL))" for offset in range(width)
        )
        return expr(f"array({', '.join(max_exprs)})").alias(name)

    presence_mask = bit_or(bit_mask(col("offset"))).alias("present")
    first_block = floor_to(col("time") - look_ahead, BLOCK_SECONDS)
    last_block = floor_to(col("time") + (width - 1 + look_back), BLOCK_SECONDS)
    return (
        samples.filter(col("time").isNotNull())
        .withColumn("offset", pmod("time", lit(width)))
        .groupBy("activity_id", floor_to("time", width).alias("time"))
        .agg(presence_mask, *map(collect_max_per_second, channels))
        .withColumn(
            "block", explode(sequence(first_block, last_block, lit(BLOCK_SECONDS)))
        )
        .repartition(shuffle_partitions(samples.sparkSession), "activity_id", "block")
    )


def explode_slots(slots: DataFrame, channels: Sequence[str], width: int) -> DataFrame:
    """Explode each slot into one row per recorded second. ``width`` must be at most 64."""
    readings = {name: get(name, "offset") for name in channels}
    return (
        slots.withColumn("offset", explode(sequence(lit(0), lit(width - 1))))
        .filter(bit_get("present", "offset") == 1)
        .withColumns({"time": col("time") + col("offset"), **readings})
        .drop("offset", "present")
    )


def is_owned_by_block() -> Column:
    """Return a predicate that is false for overlap rows copied from another block."""
    return col("block") == block_start()


def block_window() -> WindowSpec:
    """Return a window partitioned by workout and block, ordered by time."""
    return Window.partitionBy("activity_id", "block").orderBy("time")


def merge_spans(
    spans: DataFrame, max_step: int, **aggs: Callable[[str], Column]
) -> DataFrame:
    """Merge a workout's spans where one starts at most ``max_step`` seconds after another ends.

    A span's ``first`` and ``last`` seconds must lie in the same block. ``aggs`` maps each additional
    column to its aggregate function. Spans are merged within blocks first; only those at a block
    boundary, at most two per block, are then merged in a window over the whole workout.
    """
    merged = merge_spans_within_blocks(spans, max_step, **aggs)
    block = block_start("first")
    next_block = block + BLOCK_SECONDS
    is_interior = (col("first") - max_step >= block) & (
        col("last") + max_step < next_block
    )
    return _merge_spans_within_partition(
        merged, when(is_interior, block), max_step, aggs
    )


def merge_spans_within_blocks(
    spans: DataFrame, max_step: int, **aggs: Callable[[str], Column]
) -> DataFrame:
    """Run the per-block stage of ``merge_spans``. The result can be merged again with more spans."""
    return _merge_spans_within_partition(spans, block_start("first"), max_step, aggs)


def _merge_spans_within_partition(
    spans: DataFrame,
    partition_key: Column,
    max_step: int,
    aggs: dict[str, Callable[[str], Column]],
) -> DataFrame:
    window = Window.partitionBy("activity_id", "part").orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("part", partition_key)
        .withColumn("opens", indicator(col("first") - max_previous_end > max_step))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy("activity_id", "part", "span")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(agg_func(name).alias(name) for name, agg_func in aggs.items()),
        )
        .drop("part", "span")
    )
