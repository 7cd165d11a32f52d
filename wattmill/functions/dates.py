"""UTC date and timestamp expressions for the reports.

Spark's built-in truncation and formatting use the session time zone. These expressions use epoch
arithmetic instead, so week boundaries are the same in every session.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    sequence,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    transform,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from wattmill.functions.arithmetic import ColumnOrName, as_column
from wattmill.schemas import TIMESTAMP, TIMESTAMP_NTZ

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The fitness API's timestamp format: whole seconds and a trailing Z. Year 0000 is invalid.
_API_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC rather than local time."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def date_sequence(start: ColumnOrName, end: ColumnOrName, step: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, ``step`` days apart."""
    epoch_days = sequence(unix_date(start), unix_date(end), lit(step))
    return transform(epoch_days, lambda day: date_from_unix_date(day))


def lookback_cutoff(as_of: Column | datetime | None, weeks: int) -> Column:
    """Return the lookback start: ``weeks`` weeks before the Monday of ``as_of`` (now if None)."""
    if weeks < 0:
        raise ValueError(f"a lookback cannot be negative, got {weeks} weeks")
    if not isinstance(as_of, Column):
        as_of = timestamp_literal(as_of or datetime.now(UTC))
    return utc_midnight(date_sub(week_start(as_of), 7 * weeks))


def sample_timestamp(
    start: ColumnOrName = "start_date", time: ColumnOrName = "time"
) -> Column:
    """Return a sample's timestamp: ``start`` plus ``time`` seconds (any numeric type)."""
    offset_micros = (as_column(time) * lit(MICROS_PER_SECOND).cast("long")).cast("long")
    return timestamp_micros(unix_micros(start) + offset_micros)


def seconds_to_hours(seconds: ColumnOrName) -> Column:
    """Convert seconds to hours without rounding."""
    return as_column(seconds) / SECONDS_PER_HOUR


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp such as ``2025-06-24T08:16:38Z``; return null for any other format."""
    return when(text.rlike(_API_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP))


def parse_local_timestamp(text: Column) -> Column:
    """Parse a local timestamp in the ``parse_utc_timestamp`` format, ignoring the trailing Z."""
    return when(text.rlike(_API_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))


def format_local_timestamp(time: ColumnOrName) -> Column:
    """Format a local timestamp as ISO 8601 with a trailing Z; omit fractional seconds if zero."""
    return concat(translate(as_column(time).cast("string"), " ", "T"), lit("Z"))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC; omit fractional seconds if zero."""
    epoch = lit("1970-01-01").cast(TIMESTAMP_NTZ)
    return format_local_timestamp(
        timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    )
