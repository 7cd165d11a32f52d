"""File-based tables with copy-on-write upserts and deletes by key.

A table is partitioned by week or month, if it has a date, and then into segments sorted by key.
Appends create new segments. Replacing a key rewrites only the segments that contain it, once each.
Every segment alternates between two sibling directories, or slots: a rewrite goes to the alternate
slot, and the old slot is then overwritten with a placeholder and reused by the next rewrite.

Each write uses a begin marker and a commit marker. Readers skip the new segments before the commit
and the old ones after it, so a crash at any point cannot lose or duplicate rows. Concurrent writers
to the same table are not supported.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from secrets import token_hex

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Row,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    from_json,
    lit,
    spark_partition_id,
    trunc,
    try_element_at,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from wattmill.core import files
from wattmill.core.folding import PACKED_SCHEMA, pack_rows, unpack_rows
from wattmill.core.joins import lookup_join, prefilter_by_keys, split_by_key_filter
from wattmill.core.scratch import temporary_pins
from wattmill.core.sizing import fits_broadcast, checkpoint_for_broadcast
from wattmill.functions.dates import utc_date
from wattmill.schemas import DATE, LONG, STRING, struct

SEGMENT_COLUMN = "segment"

# Spark's directory name for a null partition value. It sorts after every date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The last character of a segment name identifies its slot.
_SEGMENT_SLOTS = "xy"

# New rows are merged into rewritten segments with files up to this size, to limit small files.
_LARGE_FILE_BYTES = 16 << 20


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table at ``path`` with a non-null ``key`` that need not be unique.

    Rows are partitioned by the date or timestamp column ``dated_by``, truncated to ``period``. That
    column need not be stored, and rows without it go to the null partition. A missing directory is
    treated as an empty table. A DataFrame of stored rows is valid until the next write completes.

    For tables with many rows per key, ``readings`` lists the columns that vary within a key. These
    rows are packed for shuffling and sorting, and may also be passed in already packed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    dated_by: str | None = None
    period: str = "month"
    readings: Sequence[str] = ()

    def read(self, since: Column | None = None) -> DataFrame:
        """Read committed rows. If ``since`` is given, earlier partitions are pruned before listing."""
        if since is None:
            return self.filed().drop(*self._filing.names)
        period = col(self.period)
        cutoff = trunc(since, self.period)
        [first_period] = (
            self.spark.sql("VALUES (0)").select(cutoff.cast(STRING)).first()
        )
        df = self.filed([name for name in self.periods() if name >= first_period])
        return df.filter((period >= cutoff) | period.isNull()).drop(*self._filing.names)

    def periods(self) -> list[str]:
        """List the start date of each period partition in order, with ``NULL_PARTITION`` last."""
        return files.partition_values(self.spark, self.path, self.period)

    def filed(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read committed rows from some or all periods, with partition columns and file size."""
        if not (paths := self._paths(periods)):
            return files.empty_dataframe(
                self.spark, StructType([*self.schema, *self._filing])
            )
        df = self._load(
            self._reader().schema(StructType([*self.schema, *self._folders])), paths
        )
        df = df.withColumn("file_size", col("_metadata.file_size"))
        return self._committed(df.filter(col(self.key[0]).isNotNull()))

    def near(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows within the periods and leading-key range of ``lookup_df``."""
        df = self._narrowed(lookup_df) if self._exists() else self.filed()
        return df.drop(*self._filing.names)

    def holding(self, keys: DataFrame) -> DataFrame:
        """Look up rows by the given distinct keys. Trailing key columns may be omitted."""
        join_keys = [name for name in self.key if name in keys.columns]
        keys = keys.select(join_keys)
        return lookup_join(
            prefilter_by_keys(self.near(keys), keys, join_keys),
            keys,
            join_keys,
            salt_by=join_keys,
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        write_id = token_hex(8)
        commit = self._write(write_id, self._segmented(write_id, df, []), [])
        commit()

    def insert_missing(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        join_keys = list(self.key)
        self.append(
            df.join(
                self.near(df.select(join_keys)).select(join_keys),
                join_keys,
                "left_anti",
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing all existing rows with matching keys."""
        self.replace(df.select(*self.key).distinct(), df)

    def delete(self, keys: DataFrame) -> None:
        """Physically delete the rows matching the given distinct keys."""
        if self._exists():
            self.replace(keys, files.empty_dataframe(self.spark, self.schema))

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Atomically replace all rows matching the distinct ``keys`` with ``df``."""
        commit = self.prepare(keys, df)
        commit()

    @temporary_pins()
    def prepare(self, keys: DataFrame, df: DataFrame) -> Callable[[], None]:
        """Stage a ``replace`` and return a callback that commits it.

        The staged change is discarded if the table is written again before the commit.
        """
        write_id = token_hex(8)
        replaced_keys = keys.select(*self.key, lit(True).alias("_replaced"))
        affected_segments = (
            self._segments_holding(replaced_keys) if self._exists() else []
        )
        output_df = self._segmented(write_id, df, affected_segments)
        if affected_segments:
            output_df = output_df.unionByName(
                self._kept(replaced_keys, affected_segments)
            )
        return self._write(write_id, output_df, affected_segments)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _blank_writer(self, partitions: DataFrame) -> DataFrameWriter:
        """Return a writer of null placeholder rows, as Spark only overwrites partitions that get rows."""
        return self._writer(
            partitions.to(StructType([*self.schema, *partitions.schema]))
        )

    @property
    def _folders(self) -> StructType:
        return struct(**({self.period: DATE} if self.dated_by else {}), segment=STRING)

    @property
    def _filing(self) -> StructType:
        return self._folders.add("file_size", LONG)

    def _paths(self, periods: Collection[str] | None) -> list[str]:
        if periods is None:
            return [self.path] if self._exists() else []
        return [
            f"{self.path}/{self.period}={name}"
            for name in self.periods()
            if name in periods
        ]

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        with files.listing_many_folders(self.spark):
            return reader.load(paths, basePath=self.path)

    def _periods_of(self, segments: list[Row]) -> set[str] | None:
        return (
            {segment[self.period] or NULL_PARTITION for segment in segments}
            if self.dated_by
            else None
        )

    def _period_of(self, df: DataFrame) -> Column:
        if self.dated_by not in df.columns:
            return lit(None).cast(DATE)
        is_date = df.schema[self.dated_by].dataType == DATE
        return trunc(self.dated_by if is_date else utc_date(self.dated_by), self.period)

    def _exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def _narrowed(self, lookup_df: DataFrame) -> DataFrame:
        """Read candidate rows, pruning partitions by period and skipping files by key statistics."""
        leading_key = col(self.key[0]) if self.key[0] in lookup_df.columns else lit(0)
        periods_agg = collect_set(self._period_of(lookup_df)).cast("array<string>")
        min_key, max_key, periods = lookup_df.agg(
            F.min(leading_key), F.max(leading_key), periods_agg
        ).first()
        if min_key is None:
            return self.filed([])
        return self.filed(periods or None).filter(
            leading_key.between(lit(min_key), lit(max_key))
        )

    def _segments_holding(self, keys: DataFrame) -> list[Row]:
        """Return partition values and the largest matching file size for segments containing ``keys``."""
        stored_keys = self._narrowed(keys).select(*self.key, *self._filing.names)
        if not fits_broadcast(keys):
            stored_keys = stored_keys.distinct()
        by_segment = stored_keys.join(keys, list(self.key), "left_semi").groupBy(
            *self._folders.names
        )
        string_casts = {name: col(name).cast(STRING) for name in self._folders.names}
        return (
            by_segment.agg(F.max("file_size").alias("file_size"))
            .withColumns(string_casts)
            .collect()
        )

    def _segmented(
        self, write_id: str, df: DataFrame, affected_segments: list[Row]
    ) -> DataFrame:
        """Add partition columns to new rows. Each task produces one segment per period."""
        dated_df = df.withColumn(self.period, self._period_of(df))
        target_schema = StructType([*self.schema, *struct(**{self.period: DATE})])
        if self.readings:
            columns = (
                name
                for name in dated_df.columns
                if name.lower() in target_schema.names + PACKED_SCHEMA.names
            )
            dated_df = pack_rows(dated_df.select(*columns), self.readings)
        else:
            dated_df = dated_df.to(target_schema)
        period = coalesce(col(self.period).cast(STRING), lit(""))
        small_segments = {
            segment.asDict().get(self.period) or "": segment[SEGMENT_COLUMN]
            for segment in affected_segments
            if segment.file_size <= _LARGE_FILE_BYTES
        }
        task_id = col("_task")
        segment_map = from_json(lit(json.dumps(small_segments)), "map<string, string>")
        reused_segment = (
            when(
                task_id == 0,
                _get_alternate_segment(try_element_at(segment_map, period)),
            )
            if small_segments
            else lit(None)
        )
        new_segment = concat_ws(
            "-", lit(write_id), task_id, unix_date(self.period), lit(_SEGMENT_SLOTS[0])
        )
        undated_key = when(col(self.period).isNull(), col(self.key[0]))
        return self._in_order(
            dated_df.withColumn("_undated_key", undated_key)
            .hint("rebalance", self.period, "_undated_key")
            .withColumn("_task", spark_partition_id())
            .withColumn(SEGMENT_COLUMN, coalesce(reused_segment, new_segment))
            .drop("_task", "_undated_key", *([] if self.dated_by else [self.period]))
        )

    def _kept(
        self, replaced_keys: DataFrame, affected_segments: list[Row]
    ) -> DataFrame:
        """Return the unchanged rows of the affected segments, reassigned to their alternate slots.

        Rows go from scan to writer without a shuffle where possible. If ``replaced_keys`` is too
        large to broadcast, only the rows that match its Bloom filter are joined to it.
        """
        stored_df = self.filed(self._periods_of(affected_segments)).drop("file_size")
        stored_df = stored_df.filter(
            col(SEGMENT_COLUMN).isin(
                [segment[SEGMENT_COLUMN] for segment in affected_segments]
            )
        )
        stored_df = stored_df.withColumn(
            SEGMENT_COLUMN, _get_alternate_segment(col(SEGMENT_COLUMN))
        )
        join_keys = list(self.key)
        replaced_keys = checkpoint_for_broadcast(replaced_keys)
        if fits_broadcast(replaced_keys):
            return self._as_scanned(
                stored_df.join(broadcast(replaced_keys), join_keys, "left_anti")
            )
        candidates_df, unmatched_df = split_by_key_filter(
            stored_df, replaced_keys, join_keys
        )
        candidates_df = pack_rows(candidates_df, self.readings)
        joined_df = lookup_join(
            candidates_df,
            replaced_keys,
            join_keys,
            "left",
            salt_by=join_keys,
            typical_rows=stored_df,
        )
        false_positives_df = joined_df.filter(col("_replaced").isNull()).drop(
            "_replaced"
        )
        # Rebalance after the join, or each segment would be written as one file per task.
        false_positives_df = self._in_order(
            false_positives_df.hint("rebalance", *self._folders.names)
        )
        return self._as_scanned(unmatched_df).unionByName(false_positives_df)

    def _as_scanned(self, df: DataFrame) -> DataFrame:
        """Sort scanned rows for writing, unless the table has ``readings``.

        Readings are scanned file by file and already in order, so sorting would only cause spill.
        """
        return df if self.readings else self._in_order(df)

    def _in_order(self, df: DataFrame) -> DataFrame:
        """Sort each task's rows by partition columns and key, then unpack them to the full schema."""
        df = unpack_rows(
            df.sortWithinPartitions(*self._folders.names, *self.key), self.readings
        )
        return (
            df.to(StructType([*self.schema, *self._folders])) if self.readings else df
        )

    def _write(
        self, write_id: str, df: DataFrame, affected_segments: list[Row]
    ) -> Callable[[], None]:
        self._blank_skipped()
        begin_marker = json.dumps(
            {
                "name": write_id,
                "outdated": [segment[SEGMENT_COLUMN] for segment in affected_segments],
            }
        )
        files.write_text(self.spark, f"{self.path}/_begun", begin_marker)
        with files.writing_in_given_order(df.sparkSession):
            self._overwrite(self._writer(df))

        def commit() -> None:
            if files.read_text(self.spark, f"{self.path}/_begun") != begin_marker:
                raise RuntimeError(
                    f"another write to {self.path} has discarded this one"
                )
            files.write_text(self.spark, f"{self.path}/_committed", write_id)
            if affected_segments:
                self._blank_skipped(self._periods_of(affected_segments))
            files.write_text(self.spark, f"{self.path}/_begun", "")

        return commit

    def _committed(self, df: DataFrame) -> DataFrame:
        is_skipped = self._skipped()
        return df if is_skipped is None else df.filter(~is_skipped)

    def _skipped(self) -> Column | None:
        """Return a predicate for the segments that readers must skip during an unfinished write.

        An empty or partially written begin marker is ignored and returns None.
        """
        try:
            begin_marker = json.loads(
                files.read_text(self.spark, f"{self.path}/_begun")
            )
        except json.JSONDecodeError:
            return None
        segment = col(SEGMENT_COLUMN)
        if (
            files.read_text(self.spark, f"{self.path}/_committed")
            == begin_marker["name"]
        ):
            return segment.isin(begin_marker["outdated"])
        return _get_alternate_segment(segment).isin(
            begin_marker["outdated"]
        ) | segment.startswith(begin_marker["name"])

    def _blank_skipped(self, periods: Collection[str] | None = None) -> None:
        if (is_skipped := self._skipped()) is not None:
            files_df = self._load(
                self.spark.read.format("binaryFile"), self._paths(periods)
            )
            if SEGMENT_COLUMN in files_df.columns:
                partition_columns = (
                    col(field.name).cast(field.dataType) for field in self._folders
                )
                self._overwrite(
                    self._blank_writer(
                        files_df.filter(is_skipped).select(*partition_columns)
                    )
                )

    def _overwrite(self, writer: DataFrameWriter) -> None:
        """Write with dynamic partition overwrite, even for new partitions.

        Append mode would also publish files left behind by a killed job.
        """
        dynamic_writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        dynamic_writer.partitionBy(*self._folders.names).save(self.path)


def _get_alternate_segment(segment: Column) -> Column:
    """Swap the slot suffix of a segment name.

    This runs for every rewritten row, where ``translate`` would cost as much as the write itself.
    """
    slot_x, slot_y = map(lit, _SEGMENT_SLOTS)
    swapped = when(segment.endswith(slot_x), F.replace(segment, slot_x, slot_y))
    return swapped.otherwise(F.replace(segment, slot_y, slot_x))
