"""Small numeric and logical expressions shared by the operators."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_aggregates(columns: Mapping[str, Column]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its key in the mapping."""
    return [F.sum(column).alias(name) for name, column in columns.items()]


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``; exact for 64-bit integers."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, without converting to double."""
    return call_function("div", as_column(dividend), lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    offset = pmod(position, lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), offset)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(value, lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, map(as_column, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)
