"""Grouping of each athlete's workouts by time overlap or spatial proximity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    struct,
    try_divide,
    unix_micros,
)

from wattmill.core.components import connected_components
from wattmill.core.joins import lookup_join
from wattmill.core.ordered import Ordering, with_group_totals
from wattmill.core.scratch import checkpoint
from wattmill.functions.arithmetic import all_of, floor_to
from wattmill.functions.dates import MICROS_PER_SECOND
from wattmill.operators.totals import records

_CELLS_PER_DEGREE = 100
_AXES = {
    "start_lat": ("start_latlng", 0),
    "start_lng": ("start_latlng", 1),
    "end_lat": ("end_latlng", 0),
    "end_lng": ("end_latlng", 1),
}


def group_overlapping_workouts(activities: DataFrame) -> DataFrame:
    """Group transitively overlapping workouts, e.g. one ride recorded by two devices.

    Ordered by start time, a workout starts a new group unless an earlier one is still in progress.
    The group's primary workout is the one with the highest energy.
    """
    start_micros = unix_micros("start_date").cast("decimal(30,0)")
    duration_micros = (
        greatest("elapsed_time", lit(1)).cast("decimal(19,0)") * MICROS_PER_SECOND
    )
    start_order = Ordering(["athlete_id"], ["begins", "activity_id"])
    workouts = records(
        activities,
        "athlete_id",
        "kilojoules",
        start_micros.alias("begins"),
        (start_micros + duration_micros).alias("ends"),
    )
    workouts = start_order.earlier(
        start_order.sliced(workouts), busy_until=(F.max, "ends")
    )
    is_new_group = coalesce(col("begins") >= col("busy_until"), lit(True))
    workouts = checkpoint(
        start_order.so_far(workouts, group_no=(F.sum, is_new_group.cast("int")))
    )

    energy = col("kilojoules")
    sort_key = struct(
        energy.isNull().alias("unknown"), (-energy).alias("deficit"), "activity_id"
    )
    groups = with_group_totals(
        workouts,
        ["athlete_id", "group_no"],
        group_id=(F.min, "activity_id"),
        group_size=(F.sum, lit(1)),
        primary=(F.min, sort_key),
    )
    is_primary = (col("activity_id") == col("primary.activity_id")).alias("is_primary")
    return groups.select(
        "activity_id", "athlete_id", "group_id", "group_size", is_primary
    )


def group_repeated_routes(activities: DataFrame) -> DataFrame:
    """Group workouts into routes and compare each workout's energy with its route's mean.

    Two workouts share an edge if both their start points and their end points lie in the same or
    adjacent 0.01-degree grid cells. A route is a connected component of this graph. Workouts with
    the same start and end cells collapse into one node, so a daily commute adds no edges.
    """
    cell_keys = ["athlete_id", *_AXES]
    with_cells = _assign_grid_cells(activities)
    nodes = checkpoint(
        with_cells.groupBy(*cell_keys).agg(
            F.min("activity_id").alias("node"),
            count("*").alias("workouts"),
            count("kilojoules").alias("reported"),
            F.sum("kilojoules").alias("energy"),
        )
    )
    route_nodes = nodes.join(
        connected_components(_find_neighbour_pairs(nodes)), "node", "left"
    )
    route_nodes = checkpoint(
        route_nodes.withColumn("route_id", coalesce("root", "node"))
    )
    routes = route_nodes.groupBy("route_id").agg(
        F.sum("workouts").alias("route_size"),
        try_divide(F.sum("energy"), F.sum("reported")).alias("mean_energy"),
    )
    workouts = lookup_join(
        lookup_join(with_cells, route_nodes.select(*cell_keys, "route_id"), cell_keys),
        routes,
        ["route_id"],
    )
    energy_ratio = try_divide("kilojoules", "mean_energy").alias("energy_ratio")
    return workouts.select(
        "activity_id", "athlete_id", "route_id", "route_size", energy_ratio
    )


def _assign_grid_cells(activities: DataFrame) -> DataFrame:
    """Assign grid cell indexes to workouts that have complete start and end coordinates."""
    has_coordinates = (array_size("start_latlng") == 2) & (
        array_size("end_latlng") == 2
    )
    geolocated = activities.filter(has_coordinates)
    cells = [
        F.round(get(point_col, index) * _CELLS_PER_DEGREE).alias(axis)
        for axis, (point_col, index) in _AXES.items()
    ]
    return records(geolocated, "athlete_id", "kilojoules", *cells).dropna(
        subset=list(_AXES)
    )


def _find_neighbour_pairs(nodes: DataFrame) -> DataFrame:
    """Find pairs of adjacent nodes using a binned spatial self-join.

    Bins are two cells wide. A node's neighbours fall in two bins along each of the four axes, and
    a bin holds at most 16 nodes, so the number of join candidates per node is bounded.
    """
    bin_cols = {axis: f"{axis}_box" for axis in _AXES}
    binned = nodes.select(
        "athlete_id",
        col("node").alias("low"),
        struct(*_AXES).alias("other"),
        *(floor_to(axis, 2).alias(bin_col) for axis, bin_col in bin_cols.items()),
    )
    probes = nodes.select("athlete_id", col("node").alias("high"), *_AXES)
    for axis, bin_col in bin_cols.items():
        neighbour_bins = array(floor_to(col(axis) - 1, 2), floor_to(col(axis) + 1, 2))
        probes = probes.withColumn(bin_col, explode(neighbour_bins))
    is_adjacent = all_of(F.abs(col(axis) - col(f"other.{axis}")) <= 1 for axis in _AXES)
    # Force a sort-merge join: Spark underestimates the exploded probe side and might broadcast it.
    candidates = probes.join(binned.hint("merge"), ["athlete_id", *bin_cols.values()])
    return candidates.filter(is_adjacent & (col("high") > col("low"))).select(
        "high", "low"
    )
