"""Command-line interface. Each command is a function whose parameters define its options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattmill import schemas
from wattmill.core import files
from wattmill.core.session import get_session
from wattmill.jobs import ingest, maintenance, reports
from wattmill.jobs.rollups import WeekArchive
from wattmill.operators import timeline
from wattmill.operators.distributions import LATEST_WEEK_LOOKBACK
from wattmill.plans.catalog import get_named_queries
from wattmill.sources import layouts
from wattmill.sources.reports import ReportStore
from wattmill.sources.tables import InputTables
from wattmill.sources.warehouse import Warehouse
from wattmill.streaming.ingest import IngestStream
from wattmill.streaming.landing import LandingZone, TableStream
from wattmill.streaming.late_uploads import LateUploadStream
from wattmill.streaming.pairing import PairingStream
from wattmill.streaming.stretches import SessionizationStream
from wattmill.streaming.weekly import (
    LiveZonesStream,
    PooledReportStream,
    WeeklyEnergyStream,
)


def _refresh(
    warehouse: Warehouse,
    feed: LandingZone,
    bundles: LandingZone,
    lookback_weeks: int,
    as_of: datetime | None,
    per_athlete: bool,
) -> None:
    """Run the daily pipeline: ingest landed data, then rebuild the three reports."""
    reports.refresh(
        warehouse, feed.read(), bundles.read(), lookback_weeks, as_of, per_athlete
    )
    print(f"reports saved under {warehouse.reports.root}")


def _ingest(
    warehouse: Warehouse, feed: LandingZone, bundles: LandingZone, per_athlete: bool
) -> None:
    """Incrementally ingest workouts that start after the latest stored one."""
    increment = ingest.ingest(warehouse, feed.read(), bundles.read(), per_athlete)
    print(
        f"{increment.due.count()} workouts stored, {increment.held_back.count()} held back"
    )


def _publish_weekly_energy(warehouse: Warehouse) -> None:
    """Save the report of energy per week over all history."""
    _preview(reports.publish_weekly_energy(warehouse.reports, warehouse.records.read()))


def _publish_distributions(
    warehouse: Warehouse, lookback_weeks: int, as_of: datetime | None
) -> None:
    """Publish the weekly and latest-week distribution reports."""
    inputs = _load_report_inputs(warehouse, lookback_weeks, as_of)
    reports.publish_weekly_distributions(*inputs, lookback_weeks, as_of)
    _preview(reports.publish_latest_week(*inputs, as_of))


def _publish_athlete_reports(
    warehouse: Warehouse, lookback_weeks: int, as_of: datetime | None
) -> None:
    """Publish all three reports for every athlete."""
    inputs = _load_report_inputs(warehouse, lookback_weeks, as_of)
    _preview(reports.publish_per_athlete(*inputs, lookback_weeks, as_of))


def _print_athlete_reports(warehouse: Warehouse, athlete_id: int) -> None:
    """Print one athlete's published reports as JSON lines."""
    json_df = warehouse.reports.of_athletes(athlete_id).selectExpr("to_json(struct(*))")
    print(*(line for (line,) in json_df.collect()), sep="\n")


def _update_archive(warehouse: Warehouse) -> None:
    """Build or update the weekly report archive and list its weeks, newest first."""
    WeekArchive(warehouse).update()
    print(*warehouse.reports.weeks(), sep="\n")


def _merge(warehouse: Warehouse, feed: LandingZone) -> None:
    """Merge all landed records by id, edits and backdated uploads included."""
    print(f"{maintenance.merge_records(warehouse, feed.read()).count()} records merged")


def _refetch(warehouse: Warehouse, bundles: LandingZone) -> None:
    """Replace stored readings by those of the newest landed bundles."""
    print(
        f"{maintenance.replace_samples(warehouse, bundles.read()).count()} recordings replaced"
    )


def _delete(warehouse: Warehouse, deletions: LandingZone) -> None:
    """Remove workouts deleted at the source from the record and sample stores."""
    maintenance.delete_workouts(warehouse, deletions.read())


def _backfill(warehouse: Warehouse, recordings: LandingZone) -> None:
    """Backfill samples from raw recordings for stored workouts that have no samples."""
    print(
        f"{maintenance.backfill_samples(warehouse, recordings.read()).count()} workouts filled"
    )


def _import_recordings(warehouse: Warehouse, recordings: LandingZone) -> None:
    """Replace stored samples with those from raw recordings, preserving every channel."""
    imported_df = maintenance.import_recordings(warehouse, recordings.read())
    print(f"{imported_df.count()} recordings imported")


def _import_tables(warehouse: Warehouse, tables: InputTables) -> None:
    """Import historical data from the activities and samples Parquet tables."""
    maintenance.import_history(warehouse, tables.activities, tables.samples)


def _import_folders(
    warehouse: Warehouse, record_files: str, workout_folders: str
) -> None:
    """Import historical data from JSON records and Parquet samples partitioned by workout."""
    maintenance.import_folders(warehouse, record_files, workout_folders)


def _export_folders(
    warehouse: Warehouse,
    workout_folders: str,
    lookback_weeks: int,
    as_of: datetime | None,
) -> None:
    """Export the samples of recent workouts as Parquet, partitioned by workout."""
    inputs = (warehouse.recent_samples(lookback_weeks, as_of), warehouse.records.read())
    recent_df = timeline.recent_samples(*inputs, lookback_weeks, as_of)
    layouts.write_activity_partitions(recent_df, workout_folders)


def _compact(warehouse: Warehouse, week_folders: str) -> None:
    """Write a copy of the samples partitioned by workout start week."""
    layouts.write_week_partitions(
        warehouse.samples.read(), warehouse.records.read(), week_folders
    )


def _stream_ingest(
    warehouse: Warehouse, feed: LandingZone, bundles: LandingZone
) -> None:
    """Ingest data landed since the last run, including late and edited workouts."""
    IngestStream(warehouse, feed, bundles).run()


def _stream_energy(warehouse: Warehouse, feed: LandingZone) -> None:
    """Incrementally update weekly energy per athlete."""
    _run_stream(WeeklyEnergyStream(warehouse.stream_path("energy"), feed))


def _stream_zones(warehouse: Warehouse, samples: LandingZone) -> None:
    """Incrementally update weekly zone hours per athlete."""
    _run_stream(
        LiveZonesStream(warehouse.stream_path("zones"), samples, warehouse.records)
    )


def _stream_report(
    warehouse: Warehouse, activities: LandingZone, samples: LandingZone
) -> None:
    """Incrementally update the pooled weekly report for the full history."""
    _run_stream(
        PooledReportStream(warehouse.stream_path("report"), activities, samples)
    )


def _stream_segments(warehouse: Warehouse, samples: LandingZone) -> None:
    """Incrementally sessionize each recording into segments separated by pauses."""
    _run_stream(
        SessionizationStream(
            warehouse.stream_path("stretches"), samples, warehouse.records.read()
        )
    )


def _stream_pairs(
    warehouse: Warehouse, feed: LandingZone, bundles: LandingZone
) -> None:
    """Match newly landed records with their readings."""
    _run_stream(PairingStream(warehouse.stream_path("pairs"), feed, bundles))


def _stream_late_alerts(warehouse: Warehouse, feed: LandingZone) -> None:
    """Raise alerts for workouts that arrived behind their athlete's high-water mark."""
    _run_stream(LateUploadStream(warehouse.stream_path("late"), feed))


def _run_query(name: str, tables: InputTables, output: str | None) -> None:
    """Run a named query on a folder of input tables."""
    result_df = get_named_queries()[name](tables.spark, tables.folder)
    if output:
        result_df.write.parquet(output)
    else:
        _preview(result_df)


def _list_queries() -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {query.__doc__}")


_COMMANDS: dict[str, Callable[..., None]] = {
    "refresh": _refresh,
    "ingest": _ingest,
    "weekly-energy": _publish_weekly_energy,
    "distributions": _publish_distributions,
    "athlete-reports": _publish_athlete_reports,
    "athlete": _print_athlete_reports,
    "archive": _update_archive,
    "merge": _merge,
    "refetch": _refetch,
    "delete": _delete,
    "backfill": _backfill,
    "import-recordings": _import_recordings,
    "import-tables": _import_tables,
    "import-folders": _import_folders,
    "export-folders": _export_folders,
    "compact": _compact,
    "stream-ingest": _stream_ingest,
    "stream-energy": _stream_energy,
    "stream-zones": _stream_zones,
    "stream-report": _stream_report,
    "stream-stretches": _stream_segments,
    "stream-pairs": _stream_pairs,
    "stream-late": _stream_late_alerts,
    "query": _run_query,
    "queries": _list_queries,
}

_EMPTY_WAREHOUSE_COMMANDS = {
    "refresh",
    "ingest",
    "import-tables",
    "import-folders",
    "stream-ingest",
    "stream-energy",
    "stream-report",
    "stream-pairs",
    "stream-late",
}

_PATH_HELP = {
    "warehouse": "folder of the stores and reports",
    "tables": "folder of input tables, each named like activities.parquet",
    "feed": "Parquet of landed record deliveries",
    "bundles": "Parquet of landed channel bundles",
    "activities": "Parquet of landed typed records",
    "samples": "Parquet of landed readings",
    "deletions": "Parquet of deletion notices",
    "recordings": "Parquet of recordings kept as raw JSON",
    "record_files": "folder of JSON records",
    "workout_folders": "folder of activity_id=ID folders",
    "week_folders": "new folder for the start_week=DATE folders",
}

_LANDING_SCHEMAS = {
    "feed": schemas.DELIVERY_SCHEMA,
    "bundles": schemas.BUNDLE_SCHEMA,
    "activities": schemas.ACTIVITY_SCHEMA,
    "samples": schemas.SAMPLE_SCHEMA,
    "deletions": schemas.DELETION_SCHEMA,
    "recordings": schemas.CHANNEL_FILE_SCHEMA,
}


def _parse_week_count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected a whole number of weeks, got {text!r}"
        )
    return int(text)


_OPTION_SPECS = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "ISO date or time, UTC; default: now",
    },
    "lookback_weeks": {
        "type": _parse_week_count,
        "default": reports.PUBLISHED_LOOKBACK_WEEKS,
        "help": "full weeks before the current one; default: %(default)s",
    },
    "per_athlete": {
        "action": "store_true",
        "help": "a cursor and reports for every account",
    },
    "athlete_id": {"type": int, "required": True, "help": "the account to look up"},
    "output": {
        "help": "new Parquet folder for the result; default: print the first rows"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if options:
        spark = SparkSession.getActiveSession() or get_session()
        options = {
            name: _resolve_option(spark, name, value) for name, value in options.items()
        }
        for resolved_option in options.values():
            if error := _validate_path(command, resolved_option):
                parser.error(error)
    _COMMANDS[command](**options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wattmill", description="Endurance-training analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in inspect.signature(command).parameters:
            flag = "--" + option.replace("_", "-")
            if option == "name":
                subparser.add_argument(
                    option, choices=list(get_named_queries()), metavar="NAME"
                )
            elif option in _PATH_HELP:
                subparser.add_argument(
                    flag, required=True, metavar="PATH", help=_PATH_HELP[option]
                )
            else:
                subparser.add_argument(flag, **_OPTION_SPECS[option])
    return parser


def _resolve_option(spark: SparkSession, option: str, value: str) -> object:
    """Resolve a path option to its data source object, returning other values unchanged."""
    if option in _LANDING_SCHEMAS:
        return LandingZone(spark, value, _LANDING_SCHEMAS[option])
    if option == "warehouse":
        return Warehouse(spark, value)
    if option == "tables":
        return InputTables(spark, value)
    return value


def _validate_path(command: str, resolved_option: object) -> str | None:
    """Return an error message if the path is invalid for the command, otherwise None.

    This prevents a mistyped warehouse path from being treated as an empty warehouse.
    """
    if (
        isinstance(resolved_option, Warehouse)
        and command not in _EMPTY_WAREHOUSE_COMMANDS
    ):
        if not files.exists(resolved_option.spark, resolved_option.records.path):
            return (
                f"no records under {resolved_option.root}; ingest or import some first"
            )
    if isinstance(resolved_option, LandingZone):
        if not files.exists(resolved_option.spark, resolved_option.path):
            return f"nothing has landed at {resolved_option.path}"
        if command.startswith("stream-") and not files.is_folder(
            resolved_option.spark, resolved_option.path
        ):
            return f"a stream watches a folder, but {resolved_option.path} is a file"
    return None


def _load_report_inputs(
    warehouse: Warehouse, lookback_weeks: int, as_of: datetime | None
) -> tuple[ReportStore, DataFrame, DataFrame]:
    samples = warehouse.recent_samples(max(lookback_weeks, LATEST_WEEK_LOOKBACK), as_of)
    return warehouse.reports, samples, reports.load_report_fields(warehouse)


def _run_stream(stream: TableStream) -> None:
    stream.run()
    _preview(stream.read())


def _preview(df: DataFrame) -> None:
    df.show(truncate=False)
