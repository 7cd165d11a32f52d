"""Helpers for comparing query results with their reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wattmill.plans import catalog


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB with access to the reference queries' shared table definitions."""
    return connect_duckdb(data_dir).sql(catalog.with_shared_definitions(sql)).df()


def run_specification(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the reference SQL for the named query."""
    return connect_duckdb(data_dir).sql(catalog.get_reference_sql(query_name)).df()


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, sorted by the given columns."""
    return df.toPandas().sort_values(list(sort_columns), ignore_index=True)


def assert_matches_specification(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Float tolerance is 1e-9."""
    actual = _strip_timezones(result_df.toArrow())
    expected = _strip_timezones(
        connect_duckdb(data_dir)
        .sql(catalog.get_reference_sql(query_name))
        .to_arrow_table()
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    pd.testing.assert_frame_equal(
        _normalize_for_comparison(actual),
        _normalize_for_comparison(expected),
        rtol=1e-9,
        atol=1e-9,
    )


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    columns = (
        column.cast(pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype)
        for column, dtype in zip(table.columns, types)
    )
    return pa.table(list(columns), table.schema.names)


def _normalize_for_comparison(table: pa.Table) -> pd.DataFrame:
    """Cast non-float columns to strings for exact comparison and sort rows deterministically."""
    exact_columns, float_columns = {}, {}
    for name, column in zip(table.schema.names, table.columns):
        if pa.types.is_floating(column.type):
            float_columns[name] = column
            exact_columns[f"{name} is null"] = column.is_null()
        elif pa.types.is_list(column.type):
            exact_columns[name] = pa.array(map(str, column.to_pylist()), pa.string())
        else:
            exact_columns[name] = column.cast(pa.string())
    normalized = pa.table(exact_columns | float_columns)
    return normalized.sort_by(
        [(name, "ascending") for name in normalized.schema.names]
    ).to_pandas()
