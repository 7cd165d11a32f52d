"""Builders for synthetic test rows and tables."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattmill import schemas

TABLE_SCHEMAS = {
    "activities": schemas.ACTIVITY_SCHEMA,
    "samples": schemas.SAMPLE_SCHEMA,
    "activity_feed": schemas.DELIVERY_SCHEMA,
    "channel_bundles": schemas.BUNDLE_SCHEMA,
    "channel_files": schemas.CHANNEL_FILE_SCHEMA,
    "zone_schemes": schemas.ZONE_SCHEME_SCHEMA,
    "activity_deletions": schemas.DELETION_SCHEMA,
}

DEFAULT_LANDED_AT = datetime(2025, 7, 1, tzinfo=UTC)


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_activity(
    activity_id: int, start: str | datetime, kilojoules=None, **fields
) -> dict:
    start = utc(start) if isinstance(start, str) else start
    record = {
        "id": activity_id,
        "athlete_id": 1,
        "start_date": start,
        "kilojoules": kilojoules,
    }
    return record | fields


def sample(activity_id: int, time, watts=None, heartrate=None, **channels) -> dict:
    return dict(
        activity_id=activity_id, time=time, watts=watts, heartrate=heartrate, **channels
    )


def make_payload(start: str, **fields) -> str:
    return json.dumps({"start_date": f"{utc(start):%Y-%m-%dT%H:%M:%SZ}", **fields})


def make_delivery(
    delivery_id: int, activity_id: int, raw_payload: str | None, **columns
) -> dict:
    ids = {"delivery_id": delivery_id, "activity_id": activity_id, "athlete_id": 1}
    return ids | {"landed_at": DEFAULT_LANDED_AT, "payload": raw_payload} | columns


def make_bundle(bundle_id: int, activity_id: int, **columns) -> dict:
    return {
        "bundle_id": bundle_id,
        "activity_id": activity_id,
        "landed_at": DEFAULT_LANDED_AT,
    } | columns


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def row_group_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each row group in the DataFrame's Parquet input files."""
    footers = [pq.read_metadata(urlparse(file).path) for file in df.inputFiles()]
    return [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
