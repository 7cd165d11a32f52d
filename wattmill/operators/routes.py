"""Polyline decoding and heatmaps of training locations.

An encoded polyline alternates latitude and longitude, each stored as a delta from the previous
point in units of 0.00001 degree. Each value is zigzag-encoded (sign in the lowest bit) and written
five bits per character, least significant first, with a sixth continuation bit and an offset of 63.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bool_and,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    transform,
)

from wattmill.functions.json_text import evaluate_once
from wattmill.operators.totals import records

UNITS_PER_DEGREE = 100_000

_AXES = ("lat", "lng")
_ENCODED_NUMBER_PATTERN = r"[_-~]{0,5}[?-^]"
_MAX_ENCODED_NUMBER_LENGTH = 6


def decode_route_points(activities: DataFrame, *columns: str) -> DataFrame:
    """Decode routes to points with ``pos``, ``lat``/``lng`` in polyline units, and route ``length``.

    The entire route is dropped if it is not a sequence of complete pairs or a point is out of range.
    """
    polyline = col("map.summary_polyline")
    tokens = col("numbers")
    matches = evaluate_once(
        regexp_extract_all(polyline, lit(_ENCODED_NUMBER_PATTERN), 0)
    ).alias("numbers")
    is_well_formed = (array_join(tokens, "") == col("route")) & (size(tokens) % 2 == 0)

    def get_encoded_delta(_: Column, pos: Column) -> Column:
        pair = (get(tokens, 2 * pos + i).alias(axis) for i, axis in enumerate(_AXES))
        return struct(*pair)

    point_count = shiftright(size(tokens), 1)
    deltas = posexplode(transform(array_repeat(lit(0), "length"), get_encoded_delta))
    route_window = Window.partitionBy("activity_id")
    running_window = route_window.orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_bounds = (F.abs("lat") <= 90 * UNITS_PER_DEGREE) & (
        F.abs("lng") <= 180 * UNITS_PER_DEGREE
    )
    return (
        records(activities, *columns, polyline.alias("route"), matches)
        .filter(is_well_formed)
        .withColumn("length", point_count)
        .select("activity_id", *columns, "length", deltas.alias("pos", "step"))
        .withColumns(
            {
                axis: F.sum(_decode_polyline_number(f"step.{axis}")).over(
                    running_window
                )
                for axis in _AXES
            }
        )
        .withColumn("on_globe", bool_and(in_bounds).over(route_window))
        .filter("on_globe")
        .drop("step", "on_globe")
    )


def build_heatmap(activities: DataFrame, cell_units: int = 100) -> DataFrame:
    """Aggregate points, workouts, athletes and energy (split evenly over points) per grid cell."""
    cell_cols = {
        f"{axis}_cell": floor(col(axis) / cell_units).cast("int") for axis in _AXES
    }
    sums = [F.sum(name).alias(name) for name in ("point_count", "energy")]
    return (
        decode_route_points(activities, "athlete_id", "kilojoules")
        .withColumns(
            {**cell_cols, "point_count": lit(1), "energy": expr("kilojoules / length")}
        )
        .groupBy(*cell_cols, "athlete_id", "activity_id")
        .agg(*sums)
        .groupBy(*cell_cols, "athlete_id")
        .agg(*sums, count("*").alias("workouts"))
        .groupBy(*cell_cols)
        .agg(
            *sums,
            F.sum("workouts").alias("activity_count"),
            count("*").alias("athlete_count"),
        )
        .select(*cell_cols, "point_count", "activity_count", "athlete_count", "energy")
    )


def _decode_polyline_number(col_name: str) -> Column:
    chunks = (
        f"shiftleft(bigint(greatest(ascii(substr({col_name}, {i + 1}, 1)) - 63, 0) & 31), {5 * i})"
        for i in range(_MAX_ENCODED_NUMBER_LENGTH)
    )
    zigzag = expr(" + ".join(chunks))
    return shiftright(zigzag, 1).bitwiseXOR(-zigzag.bitwiseAND(1))
