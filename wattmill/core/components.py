"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from wattmill.core.joins import lookup_join
from wattmill.core.scratch import checkpoint, release_checkpoints


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` must contain distinct pairs with ``high`` greater than ``low``. Each iteration
    shortens paths by a constant factor and never adds edges, so a long path converges in a
    logarithmic number of iterations.
    """
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        min_neighbours = checkpoint(_min_neighbours(edges))
        large_star_edges = _large_star(edges, min_neighbours)
        new_min_neighbours = checkpoint(_min_neighbours(large_star_edges))
        previous_edges = edges
        edges = checkpoint(_small_star(large_star_edges, new_min_neighbours))
        release_checkpoints(previous_edges, min_neighbours, new_min_neighbours)
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges, min_neighbours.withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges, min_neighbours, ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("has_lower")
    )
    return nodes.filter(col("has_lower") & (col("degree") > 1)).isEmpty()
