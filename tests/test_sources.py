"""Tests for table storage, scratch directories, landing files and input schema validation."""

import os
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortkit.period import ALL_TIME, Period
from cohortkit.plans.housekeeping import compact_tables
from cohortkit.session import default_setting
from cohortkit.sources.inputs import SchemaMismatch
from cohortkit.sources.landing import read_lines, read_ordered_lines
from cohortkit.sources.replay import replay_lines
from cohortkit.sources.scratch import materialize, scratch_folder
from cohortkit.sources.tables import date_partition_filter
from tests.support import (
    at,
    list_data_files,
    land_file,
    on,
    collect_sorted_rows,
    stopped_before_publishing,
)

JANUARY = on("2024-01-31")
FEBRUARY = on("2024-02-01")
LEAP_DAY = on("2024-02-29")
LAYOUTS = {
    "plain": lambda ws: ws.table("t"),
    "by day": lambda ws: ws.table("t", "day"),
    "by month": lambda ws: ws.table("t", month_of="day"),
}


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, value int")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_replace_days_overwrites_only_target_dates(workspace, days, layout):
    table = LAYOUTS[layout](workspace())
    table.overwrite(days((None, 1), (JANUARY, 1), (FEBRUARY, 1), (LEAP_DAY, 1)))
    january_files = list_data_files(table, "=2024-01")
    table.replace_days(days((JANUARY, 2), (FEBRUARY, 2)), "day", Period.day(FEBRUARY))
    assert collect_sorted_rows(table.read()) == [
        (None, 1),
        (JANUARY, 1),
        (FEBRUARY, 2),
        (LEAP_DAY, 1),
    ]
    table.replace_days(days(), "day", Period(LEAP_DAY))
    assert collect_sorted_rows(table.read()) == [(None, 1), (JANUARY, 1), (FEBRUARY, 2)]
    assert list_data_files(table, "=2024-01") == january_files


def test_interrupted_write_preserves_previous_version(workspace, days):
    table = workspace().table("t", "day").overwrite(days((JANUARY, 1)))
    snapshot_df = table.read()
    with stopped_before_publishing("t"):
        table.overwrite(days((JANUARY, 2)))
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1)]
    assert table.retired_folders() == []

    table.overwrite(table.read().union(days((FEBRUARY, 3))))
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 3)]
    assert collect_sorted_rows(snapshot_df) == [(JANUARY, 1)]
    assert len(table.retired_folders()) == 2


def test_dropped_partitions_are_soft_deleted(workspace, days):
    table = workspace().table("t", "day").overwrite(days((JANUARY, 1), (FEBRUARY, 2)))
    table.drop_partitions(date_partition_filter("day", Period(last=JANUARY)))
    assert collect_sorted_rows(table.read()) == [(FEBRUARY, 2)]
    (dropped_dir,) = table.retired_folders()
    assert dropped_dir.endswith("day=2024-01-31") and os.listdir(dropped_dir)


def test_read_or_returns_fallback_until_full_load(workspace, days):
    table = (
        workspace()
        .table("t")
        .replace_days(days((JANUARY, 1)), "day", Period.day(JANUARY))
    )
    assert collect_sorted_rows(table.read_or(days)) == []
    table.replace_days(days((JANUARY, 2)), "day", ALL_TIME).append(days((FEBRUARY, 3)))
    assert collect_sorted_rows(table.read_or(days)) == [(JANUARY, 2), (FEBRUARY, 3)]


def test_compaction_merges_small_appends(workspace, days):
    ws = workspace()
    table = ws.table("t", month_of="day").append(days((JANUARY, 0)), progress="kept")
    january_files = list_data_files(table)
    for value in range(4):
        table.append(days((FEBRUARY, value)))
    for _ in range(2):
        compact_tables(ws, most_folders=3)
    assert (len(table.partitions()), table.version(), table.progress()) == (
        2,
        6,
        "kept",
    )
    assert collect_sorted_rows(table.read()) == [
        (JANUARY, 0),
        *((FEBRUARY, value) for value in range(4)),
    ]
    assert january_files < list_data_files(table)


def test_default_setting_persists_until_last_context_exits(spark):
    key = "spark.sql.files.openCostInBytes"
    first_ctx = default_setting(spark, key, 7)
    second_ctx = default_setting(spark, key, 7)
    with ExitStack() as stack:
        stack.enter_context(first_ctx)
        with second_ctx:
            stack.close()
            assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None


def test_schema_mismatch_and_missing_table_raise_errors(workspace, days):
    table = workspace().table("t").overwrite(days((JANUARY, 1)))
    with pytest.raises(ValueError, match="holds"):
        table.append(days().drop("value"))
    with pytest.raises(FileNotFoundError):
        workspace().table("absent").read()


def test_second_commit_of_same_version_fails(workspace):
    version_file = workspace().output / "version.json"
    version_file.create_text("first")
    with pytest.raises(FileExistsError):
        version_file.create_text("second")
    assert version_file.read_text() == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_schema_validation_reports_all_errors(workspace, spark):
    inputs = workspace().inputs
    inputs.validate(["events_client", "dim_users"])
    invalid_df = spark.createDataFrame([("1", 1)], "user_id string, platform_id int")
    invalid_inputs = type(inputs)(spark, f"{inputs.folder}-other")
    invalid_df.write.parquet(invalid_inputs.path("login_activity"))
    with pytest.raises(
        SchemaMismatch, match="is string.*activity_date.*missing.*dim_users cannot"
    ):
        invalid_inputs.validate(["login_activity", "dim_users"])


def test_read_lines_includes_relative_path_and_arrival_time(inbox, landing):
    land_file(inbox, "feed/a+b 100%.txt", "one\r", "", modified=86_400)
    landed_at = at("1970-01-02")
    assert collect_sorted_rows(read_lines(landing, ["feed", "absent/*"])) == [
        ("feed/a+b 100%.txt", landed_at, ""),
        ("feed/a+b 100%.txt", landed_at, "one\r"),
    ]
    assert read_lines(landing, ["absent"]).isEmpty()


def test_replayed_lines_round_trip_in_order(spark, inbox, landing):
    landed_at = at("2024-03-10 02:30:00.000001")
    line_numbers = [1, 2, 10, 999_999, 1_000_000, 12_000_000]
    paths = ["../../out of/bounds", "_hidden/é@x=1:{%}+.txt"]
    lines = [(path, landed_at, f"~{n}", n) for path in paths for n in line_numbers]
    schema = "file_path string, landed_at timestamp_ntz, line string, line_no int"
    replay_lines(spark.createDataFrame(lines[::-1], schema), landing / "feed")
    result_df = (
        read_ordered_lines(landing, ["feed"])
        .orderBy("file_path", "position")
        .drop("position")
    )
    assert [tuple(row) for row in result_df.collect()] == [line[:3] for line in lines]
    assert [path.name for path in Path(inbox).iterdir()] == ["feed"]
