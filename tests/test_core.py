"""Tests for the core utilities, comparing skew-handling operations with plain Spark equivalents."""

from functools import partial
from random import Random
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.effort import measure_resource_usage
from tests.rows import make_dataframe, values
from wattmill.core.components import connected_components
from wattmill.core.joins import lookup_join, prefilter_by_keys
from wattmill.core.ordered import (
    SLICE_COLUMN,
    Ordering,
    number_rows,
    sort_balanced,
    with_group_totals,
)
from wattmill.core.scratch import checkpoint, create_scratch_folder
from wattmill.core.session import run_concurrently
from wattmill.schemas import LONG, struct


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, two thirds of which have key 0."""
    return spark.range(0, 3_000, numPartitions=4).selectExpr(
        "id",
        "if(id % 3 > 0, 0, id % 100) AS key",
        "if(id % 7 > 0, id * 37 % 101, NULL) AS amount",
    )


def largest_partition_fraction(df, partition_col):
    sizes = [
        size
        for _, size in values(
            df.select(partition_col.alias("part")).groupBy("part").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_splits_hot_key(
    spark, skewed, at_scale, how
):
    lookup_df = spark.range(0, 100, 2).selectExpr("int(id) AS key", "-id AS found")
    joined_df = lookup_join(skewed.coalesce(1), lookup_df, ["key"], how)
    assert values(joined_df) == values(skewed.join(lookup_df, "key", how))
    assert largest_partition_fraction(joined_df, spark_partition_id()) < 0.45


def test_salted_join_recovers_from_lost_shuffle_output(spark, skewed, at_scale):
    joined_df = lookup_join(
        skewed.repartition(4, "amount"), spark.range(100).toDF("key"), ["key"]
    )
    rows = joined_df.toLocalIterator()
    first_row = next(rows)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(row.id for row in (first_row, *rows)) == list(range(3_000))


def test_salted_join_replicates_few_lookup_rows_without_skew(spark, at_scale):
    keys_df = spark.range(10_000).toDF("key")
    usage = measure_resource_usage(
        spark,
        lookup_join(keys_df, keys_df.withColumn("found", lit(1)), ["key"]).collect,
    )
    assert 20_000 <= usage.shuffled_rows < 20_100


def test_bloom_filter_keeps_all_matches_and_drops_unmatched_rows(
    spark, skewed, at_scale
):
    keys_df = spark.range(1, 100, 7).selectExpr("int(id) AS key")
    assert values(prefilter_by_keys(skewed, keys_df, ["key"])) == values(
        skewed.filter("key % 7 = 1")
    )


def test_aggregates_across_slices_match_window_functions(skewed, at_scale):
    ordering = Ordering(["key"], ["id"])
    sliced_df = ordering.sliced(skewed)
    assert largest_partition_fraction(sliced_df, col(SLICE_COLUMN)) < 0.4

    base_window = Window.partitionBy("key").orderBy("id")
    aggregates = {
        "sum": (F.sum, "amount"),
        "min": (F.min, "amount"),
        "max": (F.max, "amount"),
    }
    for result_df, frame_start, frame_end in [
        (ordering.earlier(sliced_df, **aggregates), Window.unboundedPreceding, -1),
        (ordering.so_far(sliced_df, **aggregates), Window.unboundedPreceding, 0),
        (ordering.later(sliced_df, **aggregates), 1, Window.unboundedFollowing),
        (
            with_group_totals(sliced_df, ["key"], **aggregates),
            Window.unboundedPreceding,
            Window.unboundedFollowing,
        ),
    ]:
        window = base_window.rowsBetween(frame_start, frame_end)
        window_cols = {
            name: agg_func(column).over(window)
            for name, (agg_func, column) in aggregates.items()
        }
        assert values(result_df, "id", *window_cols) == values(
            skewed.withColumns(window_cols), "id", *window_cols
        )


def test_balanced_sort_spreads_duplicate_rows_across_partitions(skewed):
    assert (
        largest_partition_fraction(
            sort_balanced(skewed.select("key"), "key"), spark_partition_id()
        )
        < 0.45
    )


def test_duplicate_rows_are_numbered_without_gaps(skewed, at_scale):
    numbered_rows = values(number_rows(skewed.select("key"), [col("key")], "number"))
    assert numbered_rows == [
        (row_number, key) for row_number, (key,) in enumerate(values(skewed, "key"), 1)
    ]


def test_connected_components_handles_long_chains_of_random_ids(spark):
    nodes = Random(0).sample(range(1_000), 130)
    chain = nodes[:100]
    ring = nodes[100:110]
    star = nodes[110:]
    pairs = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    pairs += [(star[0], leaf) for leaf in star[1:]]
    edges = [{"high": max(pair), "low": min(pair)} for pair in pairs]
    components_df = connected_components(
        make_dataframe(spark, struct(high=LONG, low=LONG), edges)
    )
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in sorted(component)[1:]
    ]
    assert values(components_df) == sorted(expected)


def test_checkpoint_writes_to_checkpoint_dir(spark):
    [file] = checkpoint(spark.range(3).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def append_to_label(suffix):
        context.setLocalProperty("label", context.getLocalProperty("label") + suffix)
        barrier.wait()
        return context.getLocalProperty("label")

    context.setLocalProperty("label", "job ")
    assert run_concurrently(
        spark, partial(append_to_label, "a"), partial(append_to_label, "b")
    ) == ["job a", "job b"]


def test_concurrent_actions_propagate_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
