"""Tests for replacing rows by key, crash recovery, and reading external layouts."""

import json
import re
from datetime import datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.rows import make_activity, make_dataframe, sample, utc, values
from wattmill import schemas
from wattmill.core import files
from wattmill.sources import layouts, mixed
from wattmill.sources.tables import InputTables
from wattmill.sources.warehouse import Warehouse

BIG_ID = 20_000_000_001


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def store(spark, warehouse):
    """Return a sample store with three segments."""
    for activity_ids in ([1, 1, 2], [3], [4]):
        warehouse.samples.append(
            readings(spark, *((key, 100) for key in activity_ids)).coalesce(1)
        )
    return warehouse.samples


def readings(spark, *rows):
    return make_dataframe(
        spark, schemas.SAMPLE_SCHEMA, [sample(key, 0, watts) for key, watts in rows]
    )


def ids(spark, *keys):
    return readings(spark, *((key, None) for key in keys)).select("activity_id")


def read_store_rows(store):
    return values(store.read(), "activity_id", "watts")


def read_ids_from_files(folder):
    """Read activity ids directly from the Parquet files, including those in hidden folders."""
    tables = (pq.ParquetFile(file).read() for file in folder.rglob("part-*.parquet"))
    return sorted(
        key for table in tables for key in table["activity_id"].drop_null().to_pylist()
    )


def test_replace_rewrites_only_segments_with_matching_keys(spark, store, either_scale):
    before = set(store.read().inputFiles())
    store.replace(ids(spark, 1, 3, 5), readings(spark, (1, 7), (5, 8)))
    assert read_store_rows(store) == [(1, 7), (2, 100), (4, 100), (5, 8)]
    assert len(before & set(store.read().inputFiles())) == 1


def test_delete_physically_removes_rows(spark, store, tmp_path):
    store.delete(ids(spark, 1, 3, 4))
    assert read_ids_from_files(tmp_path) == [2]
    store.delete(ids(spark, 2))
    assert read_ids_from_files(tmp_path) == read_store_rows(store) == []


@pytest.mark.parametrize(
    "marker, kept_letters, is_committed",
    [
        (1, -1, False),
        (2, 0, False),
        (2, -1, False),
        (2, None, True),
        (3, "unwritten", True),
    ],
    ids=["announcement_torn", "written", "commit_torn", "committed", "blanked"],
)
def test_crash_during_replace_does_not_lose_or_duplicate_rows(
    spark, store, tmp_path, monkeypatch, marker, kept_letters, is_committed
):
    write_text = files.write_text
    marker_counter = count(1)

    def crashing_write_text(session, path, text):
        if next(marker_counter) < marker:
            return write_text(session, path, text)
        if kept_letters != "unwritten":
            write_text(session, path, text[:kept_letters])
        raise SimulatedCrash

    original_rows = read_store_rows(store)
    replaced_rows = [(1, 7), (2, 100), (4, 100), (5, 8)]
    updates_df = readings(spark, (1, 7), (5, 8)).withColumn(
        "start_date", expr("if(activity_id = 5, TIMESTAMP '2025-01-01', NULL)")
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_text", crashing_write_text)
        store.replace(ids(spark, 1, 3, 5), updates_df)

    expected = replaced_rows if is_committed else original_rows
    assert read_store_rows(store) == expected
    store.insert_missing(readings(spark, (2, 0), (9, 9)))
    assert read_store_rows(store) == [*expected, (9, 9)]
    assert read_ids_from_files(tmp_path) == [key for key, _ in read_store_rows(store)]


@pytest.fixture
def two_seasons(spark, warehouse):
    """Return a warehouse with two January workouts and one in June, with ids out of time order."""
    workouts = [
        make_activity(1, "2025-01-07"),
        make_activity(2, "2025-06-10"),
        make_activity(3, "2025-01-08"),
    ]
    samples = readings(spark, (1, 1), (2, 2), (3, 3))
    warehouse.load(make_dataframe(spark, schemas.ACTIVITY_SCHEMA, workouts), samples)
    return warehouse


def test_newest_excludes_records_with_null_start_date(spark, two_seasons):
    two_seasons.records.append(
        make_dataframe(spark, schemas.ACTIVITY_SCHEMA, [{"id": 4, "athlete_id": 1}])
    )
    assert values(two_seasons.records.newest(), "id") == [(2,)]


def test_lookback_prunes_to_recent_and_undated_partitions(spark, two_seasons):
    two_seasons.samples.append(readings(spark, (4, 4)))
    recent_df = two_seasons.recent_samples(1, utc("2025-06-18"))
    assert values(recent_df, "watts") == [(2,), (4,)]
    assert len(recent_df.inputFiles()) == 2


def test_missing_partitions_return_no_rows(spark, two_seasons):
    assert values(two_seasons.recent_samples(1, utc("2026-01-01"))) == []
    march_df = make_dataframe(
        spark, schemas.ACTIVITY_SCHEMA, [make_activity(2, "2025-03-03")]
    )
    assert values(two_seasons.records.near(march_df)) == []
    assert two_seasons.records.near(march_df).columns == schemas.ACTIVITY_SCHEMA.names


def test_prepared_change_is_visible_only_after_commit(spark, two_seasons):
    store = two_seasons.records
    update_df = make_dataframe(
        spark, schemas.ACTIVITY_SCHEMA, [make_activity(2, "2025-06-10", 5.0)]
    )
    before = values(store.read(), "id", "kilojoules"), values(store.lines())
    commit = store.prepare(update_df, update_df)
    assert (values(store.read(), "id", "kilojoules"), values(store.lines())) == before
    commit()
    assert values(store.read().filter("id = 2"), "kilojoules") == [(5.0,)]


def test_commit_fails_after_another_write_discards_the_change(spark, store):
    before = read_store_rows(store)
    commit = store.prepare(ids(spark, 1), readings(spark, (1, 7)))
    store.append(readings(spark, (9, 9)))
    with pytest.raises(RuntimeError, match="discarded"):
        commit()
    assert read_store_rows(store) == [*before, (9, 9)]


def test_repeated_upserts_do_not_accumulate_segments(spark, store, tmp_path):
    for watts in range(4):
        store.upsert(readings(spark, (3, watts)))
    assert len(list(tmp_path.glob("samples/*/segment=*"))) == 4


def test_orphaned_task_output_is_never_published(spark, store):
    before = read_store_rows(store)
    for staging_dir in (
        "_temporary/0/task_1_0_m_0",
        ".spark-staging-1/_temporary/0/task_1_0_m_0",
    ):
        readings(spark, (9, 9)).write.parquet(f"{store.path}/{staging_dir}/segment=1")
    store.append(readings(spark, (9, 9)))
    assert read_store_rows(store) == [*before, (9, 9)]


def test_json_store_round_trips_all_record_fields(spark, warehouse, odd):
    activities = InputTables(spark, odd).activities
    warehouse.records.append(activities)
    assert (
        warehouse.records.read().orderBy("id").collect()
        == activities.orderBy("id").collect()
    )


def test_records_preserve_null_fields_and_source_timestamp_format(spark, warehouse):
    late_sunday = make_activity(
        1, "2024-01-08 00:25:06", start_date_local=datetime(2024, 1, 7, 16, 25)
    )
    warehouse.records.append(
        make_dataframe(spark, schemas.ACTIVITY_SCHEMA, [late_sunday])
    )
    record = json.loads(warehouse.records.lines().first().value)
    assert list(record) == schemas.ACTIVITY_SCHEMA.names
    assert record["start_date"] == "2024-01-08T00:25:06Z"
    assert record["start_date_local"] == "2024-01-07T16:25:00Z"


def test_reexporting_workout_overwrites_only_its_partition(spark, tmp_path):
    layouts.write_activity_partitions(
        readings(spark, (1, 5), (BIG_ID, 6)), str(tmp_path)
    )
    layouts.write_activity_partitions(readings(spark, (1, 7)), str(tmp_path))
    result_df = layouts.read_activity_partitions(spark, str(tmp_path))
    assert values(result_df, "activity_id", "watts") == [(1, 7), (BIG_ID, 6)]
    [file] = (tmp_path / f"activity_id={BIG_ID}").glob("part-*")
    assert pq.read_schema(file).names == list(schemas.CHANNEL_TYPES)


@pytest.fixture
def drifting_folders(tmp_path):
    """Write one file per workout, with schema drift, under a path with special characters."""
    root = tmp_path / "old samples 100%"
    for key, columns in {
        1: {"time": [0], "watts": [5]},
        2: {"watts": [6.5], "time": [0], "distance": [1.5], "grade_smooth": [-2.5]}
        | {"left.balance": [48.5], "gear": ["53x11"]},
        3: {"time": [0], "watts": [None]},
        4: {},
        BIG_ID: {"time": [0, 0], "heartrate": [90, 90], "latlng": [[1.5, 2.5], None]},
    }.items():
        (root / f"activity_id={key}").mkdir(parents=True)
        pq.write_table(pa.table(columns), root / f"activity_id={key}" / "data.parquet")
    return str(root)


def test_different_schemas_are_merged_by_column_name(spark, drifting_folders):
    result_df = mixed.read_with_merged_schema(spark, drifting_folders)
    assert dict(result_df.dtypes)["watts"] == "double"
    assert values(result_df, "activity_id", "watts", "heartrate", "distance") == [
        (1, 5.0, None, None),
        (2, 6.5, None, 1.5),
        (3, None, None, None),
        (BIG_ID, None, 90, None),
        (BIG_ID, None, 90, None),
    ]
