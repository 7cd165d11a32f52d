"""Strict JSON parsing for untrusted input.

Spark's JSON parser is permissive: it accepts single quotes, ignores trailing content, and coerces
any value to a string and any number to a timestamp. These helpers require exactly one well-formed
object, and a type mismatch sets only the affected value to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    explode,
    forall,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    reverse,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    transform_values,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from wattmill.functions.arithmetic import ColumnOrName
from wattmill.functions.dates import parse_utc_timestamp, parse_local_timestamp
from wattmill.schemas import (
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    LONG,
    POINT,
    STRING,
    TIMESTAMP_NTZ,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not
    inline through a generator, so a single-element ``explode`` prevents repeated parsing.
    """
    return explode(array(expression))


def is_json_object(json_col: ColumnOrName) -> Column:
    """Return whether the string is exactly one well-formed JSON object; never null.

    The string is wrapped in an array, followed by a sentinel containing its own hash. The sentinel
    is parsed as the second element only if the object has no trailing content.
    """
    sentinel = xxhash64(json_col).cast(STRING)
    wrapped_json = concat(lit("["), json_col, lit(',{"_end":"'), sentinel, lit('"}]'))
    element_checks = transform(
        from_json(wrapped_json, "array<struct<_end: string>>", _STRICT_JSON_OPTIONS),
        lambda item, i: when(i == 0, item.isNotNull()).otherwise(
            item["_end"] == sentinel
        ),
    )
    return element_checks.eqNullSafe(lit([True, True]))


def parse_fields(json_col: ColumnOrName, schema: StructType) -> Column:
    """Parse the fields of ``schema`` into a struct. Use ``typed_field`` to cast each one."""
    return from_json(json_col, _parsing_type(schema), _STRICT_JSON_OPTIONS)


def typed_field(parsed: Column, data_type: DataType) -> Column:
    """Cast a field from ``parse_fields`` to its declared type; return null on a type mismatch."""
    if isinstance(data_type, StructType):
        fields = [
            typed_field(parsed[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(parsed.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            parsed, lambda element: cast_variant(element, data_type.elementType)
        )
    return (
        parsed
        if _parsing_type(data_type) == data_type
        else cast_variant(parsed, data_type)
    )


def _parsing_type(data_type: DataType) -> DataType:
    """Map leaf types to variants for validation; Spark parses numbers and booleans strictly."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _parsing_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(VariantType())
    return data_type if data_type in (LONG, DOUBLE, BOOLEAN) else VariantType()


def with_json_members(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``members``, the key-value pairs of a JSON object of unknown schema; null if invalid.

    Nested objects may contain duplicate keys. Spark allows these only through a session setting
    that is read at execution time, so this function enables it and does not restore it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    members = map_entries(
        from_json(json_col, "map<string, variant>", _STRICT_JSON_OPTIONS)
    )
    return df.withColumn(
        "members", evaluate_once(when(is_json_object(json_col), members))
    )


def arrays_by_name(members: Column) -> Column:
    """Map each member key to an array of variants, keeping the last value for duplicate keys.

    Non-array members map to null.
    """
    reversed_keys = reverse(members["key"])
    deduplicated_members = F.filter(
        members,
        lambda member, i: array_position(reversed_keys, member["key"])
        == size(members) - i,
    )
    return transform_values(
        map_from_entries(deduplicated_members),
        lambda _, value: try_variant_get(value, "$", "array<variant>"),
    )


def is_written_as_decimal(value: Column) -> Column:
    """Return whether a variant number was written with a decimal point or an exponent."""
    variant_type = schema_of_variant(value)
    overflows_bigint = variant_type.rlike(r"^DECIMAL\((19|[23]\d),0\)")
    return (variant_type == "DOUBLE") | (
        variant_type.startswith("DECIMAL") & ~overflows_bigint
    )


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``; return null if its JSON type is incompatible.

    Decimals cast to integers are rounded half away from zero. A point must be exactly two numbers.
    """
    if data_type == POINT:
        coordinates = try_variant_get(value, "$", "array<variant>")
        is_point = (size(coordinates) == 2) & forall(
            coordinates, lambda x: cast_variant(x, DOUBLE).isNotNull()
        )
        return when(is_point, try_variant_get(value, "$", POINT.simpleString()))
    if data_type == TIMESTAMP:
        return parse_utc_timestamp(cast_variant(value, STRING))
    if data_type == TIMESTAMP_NTZ:
        return parse_local_timestamp(cast_variant(value, STRING))
    variant_type = schema_of_variant(value)
    if data_type == DOUBLE:
        is_compatible = substring_index(variant_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    else:
        is_compatible = variant_type == data_type.simpleString().upper()
    converted = when(
        is_compatible, try_variant_get(value, "$", data_type.simpleString())
    )
    if data_type == LONG:
        return converted.otherwise(F.round(cast_variant(value, DOUBLE)).try_cast(LONG))
    return converted
