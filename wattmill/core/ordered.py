"""Running aggregates over groups that are too large for one task.

A window function sends an entire group to one task. This module instead range-partitions rows
into slices of roughly equal size, regardless of group boundaries. Windows run within each slice,
and one summary row per slice carries a group's partial aggregate across the slice boundary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
)

from wattmill.core.scratch import checkpoint
from wattmill.core.session import shuffle_partitions
from wattmill.functions.arithmetic import ColumnOrName, any_of

SLICE_COLUMN = "_slice"

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
Aggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

# Functions that merge two partial aggregates. Like the aggregates themselves, they ignore nulls.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Ordering:
    """A window spec that groups by the non-null ``group`` columns and sorts ascending by ``order``.

    ``order`` must be unique within each group. Call ``sliced`` once and pass its result to the
    other methods. Filtering rows or adding columns in between is safe.
    """

    group: Sequence[str]
    order: Sequence[str]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Range-partition and add a slice ID, checkpointing because range bounds are sampled."""
        partitioned_df = df.repartitionByRange(*self.group, *self.order)
        return checkpoint(partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id()))

    def earlier(self, df: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over the preceding rows in each group."""
        return self._accumulate(df, aggregates, _PRECEDING_FRAME, asc)

    def so_far(self, df: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add cumulative aggregates within each group, including the current row."""
        return self._accumulate(df, aggregates, _CUMULATIVE_FRAME, asc)

    def later(self, df: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregates over the following rows in each group."""
        # Sort descending to get a growing frame. Spark recomputes a shrinking frame for every row.
        return self._accumulate(df, aggregates, _PRECEDING_FRAME, desc)

    def _accumulate(
        self,
        df: DataFrame,
        aggregates: dict[str, Aggregate],
        row_frame: tuple[int, int],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        partition_cols = [*self.group, SLICE_COLUMN]
        row_order = map(direction, self.order)
        slice_order = direction(SLICE_COLUMN)
        row_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*row_order)
            .rowsBetween(*row_frame)
        )
        slice_window = (
            Window.partitionBy(*self.group)
            .orderBy(slice_order)
            .rowsBetween(*_PRECEDING_FRAME)
        )
        carry_cols = {name: f"_carried_{name}" for name in aggregates}
        # At most one group spans each boundary, so there are fewer carry-over rows than slices.
        carry_df = (
            _aggregate_slices(df, partition_cols, aggregates, slice_window)
            .filter(any_of(col(name).isNotNull() for name in aggregates))
            .withColumnsRenamed(carry_cols)
        )
        result_cols = {
            name: _MERGE_FUNCTIONS[agg_func](
                agg_func(value).over(row_window), col(carry_cols[name])
            )
            for name, (agg_func, value) in aggregates.items()
        }
        joined_df = df.join(broadcast(carry_df), partition_cols, "left")
        return joined_df.withColumns(result_cols).drop(*carry_cols.values())


def with_group_totals(
    df: DataFrame, group: Sequence[str], **aggregates: Aggregate
) -> DataFrame:
    """Add group-level aggregates to a sliced DataFrame, using the slice ID to salt the join."""
    partition_cols = [*group, SLICE_COLUMN]
    return df.join(
        _aggregate_slices(df, partition_cols, aggregates, Window.partitionBy(*group)),
        partition_cols,
    )


def _aggregate_slices(
    df: DataFrame,
    partition_cols: list[str],
    aggregates: dict[str, Aggregate],
    slice_window: Window,
) -> DataFrame:
    """Return one row per group and slice, with partial aggregates merged over ``slice_window``."""
    partial_aggs = [
        agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()
    ]
    merged_aggs = {
        name: agg_func(name).over(slice_window)
        for name, (agg_func, _) in aggregates.items()
    }
    return df.groupBy(*partition_cols).agg(*partial_aggs).withColumns(merged_aggs)


def sort_balanced(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort into partitions of roughly equal size, even when many rows are duplicates.

    The input partition ID breaks ties so that duplicates can be split across partitions. The
    partition count is fixed because duplicates compress well and AQE would coalesce them again.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *order_by, "_origin"
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, using one shuffle and no single-partition window."""
    sorted_df = checkpoint(
        sort_balanced(df, *order_by).select(
            *df.columns,
            spark_partition_id().alias(SLICE_COLUMN),
            monotonically_increasing_id().alias("_position"),
        )
    )
    slice_stats = (
        sorted_df.groupBy(SLICE_COLUMN).agg(count("*"), F.min("_position")).collect()
    )
    offsets, running_count = {}, 0
    for slice_id, row_count, first_position in sorted(slice_stats):
        offsets[slice_id] = running_count + 1 - first_position
        running_count += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number = col("_position") + expr(f"array({offsets_sql})[{SLICE_COLUMN}]")
    return sorted_df.select(row_number.alias(output_col), *df.columns)
