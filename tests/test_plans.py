"""Test the physical plan properties that the jobs rely on at scale."""

import io
import re
from contextlib import ExitStack, redirect_stdout

import pytest
from pyspark.sql import functions as F

from cohortkit.acquisition.attribution import attribute_devices
from cohortkit.acquisition.summary import build_summary
from cohortkit.activity.daily import (
    build_device_days,
    build_user_days,
    build_device_lifetimes,
)
from cohortkit.activity.sessions import build_device_sessions
from cohortkit.features.installs import prior_value_features
from cohortkit.ingest.partner_reports import CLICKS
from cohortkit.kpi.apps import compute_app_metrics
from cohortkit.kpi.cash import compute_daily_kpis
from cohortkit.operators.joins import salted_join
from cohortkit.period import REPORTED, RUN_DATE, Period
from cohortkit.revenue.entries import entries_with_device
from cohortkit.revenue.fraud import find_idle_depositors
from cohortkit.revenue.ledger import with_channel
from cohortkit.session import default_setting
from cohortkit.sources.workspace import Workspace

RANGE_JOINS = {
    "as-of": lambda ws: entries_with_device(ws.inputs),
    "cohorts": build_summary,
    "calendar": lambda ws: compute_daily_kpis(ws.inputs, REPORTED),
    "trailing": lambda ws: compute_app_metrics(ws.inputs.events, REPORTED),
    "look-back": lambda ws: prior_value_features(ws.inputs),
    "idle": lambda ws: find_idle_depositors(
        ws.inputs.users, ws.inputs.games, ws.inputs.ledger, RUN_DATE
    ),
}


@pytest.fixture
def ws(spark, awkward_dir):
    """Yield a workspace with auto-broadcast disabled so plans match those for large inputs."""
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield Workspace.scratch(spark, awkward_dir)


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", RANGE_JOINS)
def test_range_joins_avoid_cross_joins_single_partitions_and_python_udfs(ws, name):
    plan = explain_plan(RANGE_JOINS[name](ws))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition|Python", plan)


def test_sessions_days_and_lifetimes_share_two_shuffles(ws):
    plan = explain_plan(
        build_device_lifetimes(
            build_device_days(build_device_sessions(ws.inputs.events))
        )
    )
    assert len(re.findall(r"\) Exchange", plan)) == 2
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "event_time",
        "event_day",
        "idfv",
        "device_model",
    ]


def test_window_group_limit_is_applied_before_shuffle(ws):
    plan = explain_plan(attribute_devices(ws.inputs.installs, ws.inputs.events))
    assert plan.count("row_number(), 1, Partial") == 2


def test_date_filter_is_pushed_down_through_aggregation(ws):
    filtered_df = build_user_days(ws.inputs.events).filter(
        Period.day(RUN_DATE).covers("event_day")
    )
    assert f"GreaterThanOrEqual(event_day,{RUN_DATE})" in explain_plan(filtered_df)


def test_salted_join_spreads_duplicate_clicks_across_partitions(ws):
    lines_df = ws.spark.range(200).selectExpr(
        "'click/a/b/c/1' AS file_path", "'{}' AS line"
    )
    clicks_df = CLICKS.flatten(lines_df).withColumn(
        "id", F.length("report_month").cast("bigint")
    )
    with default_setting(
        ws.spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        joined_df = salted_join(clicks_df, ws.spark.range(3), ["id"], hot_key_rows=10)
        assert len(set(joined_df.select(F.spark_partition_id()).collect())) > 3


def test_aqe_splits_skewed_client_partition(ws):
    ledger_df = ws.spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS client_id", "md5(string(id)) AS description"
    )
    aqe_settings = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "skewJoin.skewedPartitionFactor": "2",
        "advisoryPartitionSizeInBytes": "1k",
    }
    with ExitStack() as stack:
        for key, value in aqe_settings.items():
            stack.enter_context(
                default_setting(ws.spark, f"spark.sql.adaptive.{key}", value)
            )
        channels_df = with_channel(ledger_df, ws.inputs.clients)
        channels_df = channels_df.groupBy("channel").agg(F.max("description"))
        channels_df.collect()
    assert "skew=true" in explain_plan(channels_df)
