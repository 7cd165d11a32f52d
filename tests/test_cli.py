"""End-to-end CLI tests, from ingesting landed files to writing reports."""

import json

import pytest

from tests.rows import make_bundle, make_delivery, make_payload, values, write_tables
from wattmill.cli import main


def test_ingest_report_and_archive_commands(spark, tmp_path, capsys):
    write_tables(
        tmp_path,
        activity_feed=[
            make_delivery(1, 1, make_payload("2025-01-07", kilojoules=12.5))
        ],
        channel_bundles=[make_bundle(1, 1, time=[0, 1], watts=[200, 200])],
    )
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    feed_arg = f"--feed={tmp_path}/activity_feed.parquet"
    main(
        [
            "ingest",
            warehouse_arg,
            feed_arg,
            f"--bundles={tmp_path}/channel_bundles.parquet",
        ]
    )
    assert "1 workouts stored, 0 held back" in capsys.readouterr().out
    main(["weekly-energy", warehouse_arg])
    main(["distributions", warehouse_arg, "--as-of=2025-01-13", "--lookback-weeks=2"])

    def read_report(name, *columns):
        report_df = spark.read.json(f"{tmp_path}/warehouse/reports/pooled/name={name}")
        return values(report_df, *columns)

    assert read_report("weekly-energy", "week_start", "energy") == [
        ("2025-01-06", 12.5)
    ]
    assert read_report("weekly-dists-2-weeks", "series", "seconds") == [
        ("energy", None),
        ("power", 2),
    ]
    assert read_report("dists-latest-week", "zone") == [("(188, 225]",)]

    main(["athlete-reports", warehouse_arg, "--as-of=2025-01-13"])
    capsys.readouterr()
    main(["athlete", warehouse_arg, "--athlete-id=1"])
    report_names = [
        json.loads(line)["report"] for line in capsys.readouterr().out.splitlines()
    ]
    assert report_names == [
        "latest_week",
        "weekly_dists",
        "weekly_dists",
        "weekly_energy",
    ]
    main(["archive", warehouse_arg])
    assert capsys.readouterr().out == "2025-01-06\n"


def test_query_command_writes_output(spark, odd, tmp_path):
    main(["query", "ingest_cursor", f"--tables={odd}", f"--output={tmp_path}/cursor"])
    assert spark.read.parquet(f"{tmp_path}/cursor").count() == 1


def test_queries_command_lists_queries_with_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert "weekly_energy: Kilojoules per week over all history." in lines
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "no_such_query", "--tables=x"],
        ["distributions", "--warehouse=x", "--lookback-weeks=-1"],
        ["distributions", "--warehouse=x", "--as-of=yesterday"],
        ["ingest", "--warehouse=x"],
        ["ingest", "--warehouse=x", "--feed=no/such/feed", "--bundles=no/such/bundles"],
        ["weekly-energy", "--warehouse=no/such/warehouse"],
        ["stream-late", "--warehouse=x", f"--feed={__file__}"],
    ],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments)
