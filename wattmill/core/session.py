"""Spark session setup and concurrent execution of independent jobs."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect only performance, memory use and display. Results do not depend on them.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Samples compress to about four bytes per row, so small files and shuffles are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Store writes assign one partition directory per task; concurrent writers avoid sorting by it.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Unlike legacy INT96, this type has min/max statistics, so lookback filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the number of workouts, so it is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_CONCURRENT_JOBS = 8


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Cluster config and ``settings`` override the project defaults."""
    builder = SparkSession.builder.appName("wattmill").config(map=dict(settings or {}))
    spark = builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    ).getOrCreate()
    explicit_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        if not explicit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster, install the package on the executors or pass it with ``--py-files``.
    """
    source_root = str(Path(__file__).resolve().parents[2])
    worker_env = spark.sparkContext.environment
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and source_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, source_root])


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle."""
    # Local properties pass a query's ID and settings to its tasks, so each action needs a copy.
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
