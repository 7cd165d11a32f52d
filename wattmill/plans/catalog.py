"""Registry of named queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wattmill.plans import (
    ingest,
    models,
    recordings,
    reports,
    stores,
    streams,
    timeline,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files("wattmill.plans") / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            reports,
            timeline,
            ingest,
            stores,
            training,
            recordings,
            models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def list_queries_with_reference_sql() -> list[str]:
    """Return the names of the queries that have a reference SQL file."""
    return [
        name for name in get_named_queries() if (_SQL_DIR / f"{name}.sql").is_file()
    ]


def get_reference_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which reads views named after the input tables.

    The SQL favors clarity over scalability, and tests compare the query's output against it. For
    models, only the input examples can be expressed in SQL; those files are named separately.
    """
    return with_shared_definitions((_SQL_DIR / f"{name}.sql").read_text())


def with_shared_definitions(sql: str) -> str:
    """Prepend the shared table definitions to a DuckDB query."""
    return f"{(_SQL_DIR / 'shared_tables.sql').read_text()}SELECT * FROM (\n{sql})"
