"""File utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from threading import RLock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattmill.core.session import is_local, overridden

# In local mode, launching a listing job is slower than listing this many folders on the driver.
_PARALLEL_LISTING_THRESHOLD = 1024

# Spark settings are session-wide, so only one thread at a time may override them for a listing.
_LISTING_LOCK = RLock()

_WRITE_SETTINGS = {
    # A task that writes to more partitions than this falls back to sorting its remaining rows.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Limit Arrow batches by row count only. A size check after each row doubles the packing cost.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}

# Writes run concurrently, so a session's first write applies the settings and its last restores them.
_WRITE_LOCK = RLock()
_ACTIVE_WRITES: dict[SparkSession, list[ExitStack]] = {}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted partition values of ``column`` under ``path`` without opening any files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    prefix = f"{column}="
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def partition_files(
    spark: SparkSession, path: str, column: str, among: Collection[str] | None = None
) -> dict[str, str]:
    """Map each non-empty partition's value to a data file name, which changes on every write.

    If ``among`` is given, other partitions are not listed, so they can be replaced concurrently.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return {
        value: status.getPath().getName()
        for value in partition_values(spark, path, column)
        if among is None or value in among
        for status in fs.listStatus(hadoop_path.suffix(f"/{column}={value}"))
        if status.getLen() > 0 and status.getPath().getName().startswith("part-")
    }


@contextmanager
def listing_many_folders(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to a few tasks per core instead of one per folder."""
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {
        f"{conf_prefix}.parallelism": str(4 * spark.sparkContext.defaultParallelism)
    }
    if is_local(spark):
        settings[f"{conf_prefix}.threshold"] = str(_PARALLEL_LISTING_THRESHOLD)
    with _LISTING_LOCK, overridden(spark, settings):
        yield


@contextmanager
def writing_in_given_order(spark: SparkSession) -> Iterator[None]:
    """Temporarily make writes keep one file open per output partition instead of sorting rows."""
    with _WRITE_LOCK:
        active_writes = _ACTIVE_WRITES.setdefault(spark, [])
        active_writes.append(ExitStack())
        active_writes[-1].enter_context(overridden(spark, _WRITE_SETTINGS))
    try:
        yield
    finally:
        with _WRITE_LOCK:
            active_writes.pop().close()
            if not active_writes:
                del _ACTIVE_WRITES[spark]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets Catalyst prune joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)
