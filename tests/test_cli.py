"""Tests for the command-line interface."""

import pytest

from cohortkit.cli import EXIT_NOT_READY, build_parser, main
from cohortkit.period import ALL_TIME, Period
from cohortkit.plans.catalog import JOBS, reports
from tests.support import event, land_file, on, collect_sorted_rows


def run(ws, command: str, *options: str) -> int:
    return main(
        [command, "--input", ws.inputs.folder, "--output", ws.output.path, *options]
    )


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for name in [*(job.__name__ for jobs in JOBS.values() for job in jobs), *reports()]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--input" in capsys.readouterr().out
    assert "update_kpi_daily" in parser.format_help()


def test_parses_period_strings():
    start, end = on("2024-01-01"), on("2024-02-01")
    assert Period.parse("..") == ALL_TIME
    assert Period.parse("2024-01-01") == Period.day(start)
    assert Period.parse("2024-01-01..") == Period(start)
    assert Period.parse(str(Period(start, end))) == Period(start, end)
    with pytest.raises(ValueError, match="ends before"):
        Period.parse("2024-02-01..2024-01-01")


def test_job_parameters_become_options(workspace):
    ws = workspace(events_client=[event(n, f"2024-06-01 10:{n}0") for n in (0, 3)])
    options = ["--run-date", "2024-07-01", "--days", "..", "--gap-minutes", "30"]
    assert run(ws, "update_device_sessions", *options) == 0
    assert collect_sorted_rows(ws.table("device_sessions").read(), "duration_s") == [
        (1800,)
    ]


def test_parses_feed_and_landing_folder_options(workspace, inbox):
    ws = workspace()
    land_file(inbox, "exports/2024-06-01/10/platform_tags/0.ld", "1~tag")
    options = [
        "--landing",
        str(inbox),
        "--feed",
        "platform_tags",
        "--run-hour",
        "2024-06-01T11:00",
    ]
    assert run(ws, "import_exports", *options) == 0
    assert collect_sorted_rows(ws.table("platform_tags").read(), "tag") == [("tag",)]


def test_missing_data_returns_retry_exit_code(workspace):
    ws = workspace()
    assert run(ws, "update_user_day", "--run-date", "2024-06-01") == EXIT_NOT_READY
    assert not ws.table("user_day").exists()
    assert run(ws, "update_user_day", "--run-date", "2024-06-01", "--lenient") == 0


def test_writes_report_to_new_folder(workspace, spark):
    ws = workspace(dim_users=[{"user_id": 1, "zip": "A-12"}])
    assert run(ws, "profile_text_features") == 0
    assert collect_sorted_rows(spark.read.parquet(ws.output.path), "zip_int") == [(12,)]
