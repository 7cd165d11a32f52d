"""Unit tests for the zone, date and strict JSON column functions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tests.rows import make_dataframe, utc
from wattmill.functions import dates, json_text
from wattmill.functions.zones import (
    HEART_RATE,
    POWER,
    Zones,
    zone_index_from_breaks,
    lower_bound,
)
from wattmill.schemas import DOUBLE, TIMESTAMP, STRING, struct


def evaluate(spark, expression, data_type=DOUBLE, **input_column):
    """Evaluate the expression for each value of a single input column, passed as name=values."""
    [(name, inputs)] = input_column.items()
    df = make_dataframe(
        spark, struct(**{name: data_type}), [{name: value} for value in inputs]
    )
    return [row[0] for row in df.select(expression).collect()]


def test_zones_are_right_closed_and_unbounded_at_both_ends(spark):
    watts = [-50, -1, 0, 138, 138.5, 1000, 1001, None, float("nan")]
    assert evaluate(spark, POWER.index(), watts=watts) == [
        0,
        0,
        1,
        1,
        2,
        7,
        8,
        None,
        None,
    ]
    labels = evaluate(spark, HEART_RATE.label(), heartrate=[0, 1, 222, None])
    assert labels == ["(-inf, 0]", "(0, 106]", "(210, inf]", None]


def test_zone_index_from_column_breaks_matches_fixed_breaks(spark):
    watts = [-50, -1, 0, 138, 139, 1001, None]
    zone_index = zone_index_from_breaks(
        "watts", lit([float(edge) for edge in POWER.breaks])
    )
    assert evaluate(spark, zone_index, watts=watts) == evaluate(
        spark, POWER.index(), watts=watts
    )


def test_lower_bound_is_parsed_from_zone_label(spark):
    lower_bounds = evaluate(
        spark, lower_bound("zone"), STRING, zone=[*POWER.labels, None]
    )
    assert lower_bounds == [float("-inf"), *POWER.breaks, None]


@pytest.mark.parametrize("breaks", [(), (2, 1), (1, 1)])
def test_breaks_must_be_nonempty_and_strictly_increasing(breaks):
    with pytest.raises(ValueError):
        Zones("power", "watts", breaks)


def test_weeks_start_on_monday_at_midnight_utc(spark):
    timestamps = [
        utc("2024-01-07 23:59:59.999999"),
        utc("2024-01-08"),
        utc("1969-12-28 23:59:59.5"),
    ]
    week_starts = evaluate(spark, dates.week_start("at"), TIMESTAMP, at=timestamps)
    assert week_starts == [date(2024, 1, 1), date(2024, 1, 8), date(1969, 12, 22)]


def test_lookback_cutoff_counts_full_weeks_before_current_week(spark):
    cutoff = dates.lookback_cutoff(datetime(2025, 6, 16), 24)
    assert evaluate(spark, dates.format_utc_timestamp(cutoff), unused=[0]) == [
        "2024-12-30T00:00:00Z"
    ]
    with pytest.raises(ValueError):
        dates.lookback_cutoff(None, -1)


def test_sample_timestamp_supports_fractional_seconds(spark):
    timestamp = dates.sample_timestamp(
        dates.timestamp_literal(utc("2025-03-09 02:00")), "time"
    )
    assert evaluate(
        spark, dates.format_utc_timestamp(timestamp), time=[1800.5, -1, None]
    ) == [
        "2025-03-09T02:30:00.5Z",
        "2025-03-09T01:59:59Z",
        None,
    ]


def test_is_json_object_accepts_only_single_complete_object(spark):
    # Synthetic, intentionally invalid input.
    invalid = [
        None,
        "",
        "null",
        "[]",
        "{} {}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{},{"_end":"1"}]',
    ]
    valid = ["{}", ' {"a":[1,{"b":null}]}\n', '{"_end":{"x":1}}', '{"a":1,"a":2}']
    results = evaluate(
        spark, json_text.is_json_object("text"), STRING, text=invalid + valid
    )
    assert results == [False] * len(invalid) + [True] * len(valid)
