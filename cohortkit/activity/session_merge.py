"""Incrementally merge new events into device sessions without rereading historical events.

Only a stored session's start and end timestamps are needed to decide whether a new event belongs
to it. Sessions shorter than one second are also stored, since a later event may extend them, but
they are not reported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.events import filter_events_with_device
from cohortkit.activity.sessions import DEVICE_GAP_MINUTES
from cohortkit.functions.clock import (
    HOUR,
    MINUTE,
    add_seconds,
    day_of,
    timestamp_literal,
)
from cohortkit.functions.columns import flag
from cohortkit.functions.rules import first_match
from cohortkit.operators.joins import union_by_name
from cohortkit.operators.key_filters import prefilter_by_keys
from cohortkit.operators.sessions import merge_spans, sessionize
from cohortkit.period import RUN_DATE, Period, add_days
from cohortkit.sources.arrivals import read_events_received
from cohortkit.sources.scratch import materialize
from cohortkit.sources.tables import Table
from cohortkit.sources.workspace import Workspace


def upsert_sessions(table: Table, events: DataFrame, gap_minutes: int) -> Table:
    """Upsert device sessions from new events, creating, extending or merging them as needed.

    Only the monthly partitions in which an affected session starts are rewritten. Rows for other
    devices in those partitions are preserved.
    """
    gap = gap_minutes * MINUTE
    incoming = sessionize(
        filter_events_with_device(events), ["idfv"], "event_time", gap, {}
    )
    incoming = incoming.withColumns(
        {"absorbed": F.lit(0).cast("bigint"), "change_type": F.lit("inserted")}
    )
    merge_run = F.lit(table.version() + 1).alias("merge_run")
    if not table.exists():
        return table.overwrite(incoming.select("*", merge_run))

    incoming = materialize(incoming)
    candidates = _find_candidate_sessions(
        prefilter_by_keys(table.read(), incoming, "idfv"), incoming, gap
    )
    affected_partitions = table.partitions_of(union_by_name([incoming, candidates]))
    existing = table.read(affected_partitions)
    devices = incoming.select("idfv").distinct()
    merged = _merge_sessions(existing.join(devices, "idfv", "left_semi"), incoming, gap)
    unchanged = existing.join(devices, "idfv", "left_anti")
    return table.replace(
        unchanged.unionByName(merged.select("*", merge_run)), affected_partitions
    )


def _merge_sessions(existing: DataFrame, incoming: DataFrame, gap: int) -> DataFrame:
    """Merge existing and incoming sessions and assign each result a ``change_type``.

    ``absorbed`` counts the previously reported sessions included in each merged session.
    """
    is_reported = F.col("duration_s") > 0
    old_bounds = {
        f"_{name}": F.when(is_reported, F.col(name)) for name in ("start_ts", "end_ts")
    }
    annotated = existing.withColumns({"absorbed": flag(is_reported), **old_bounds})
    aggregations = {"absorbed": F.sum, "_start_ts": F.max, "_end_ts": F.min}
    same_bounds = (F.col("_start_ts") == F.col("start_ts")) & (
        F.col("_end_ts") == F.col("end_ts")
    )
    change = first_match(
        [(F.col("absorbed") == 0, "inserted"), (same_bounds, "kept")], "extended"
    )
    merged = merge_spans(
        union_by_name([annotated, incoming]), ["idfv"], gap, aggregations
    )
    return merged.withColumn("change_type", change).select(*incoming.columns)


def _find_candidate_sessions(
    existing: DataFrame, incoming: DataFrame, gap: int
) -> DataFrame:
    """Find existing sessions that share a device and month with an incoming session.

    Incoming sessions are padded by ``gap`` seconds on both sides.
    """

    def explode_months(padding_seconds: int) -> Column:
        first_month = F.trunc(
            day_of(add_seconds("start_ts", -padding_seconds)), "month"
        )
        last_day = day_of(add_seconds("end_ts", padding_seconds))
        return F.explode(
            F.sequence(first_month, last_day, F.expr("INTERVAL 1 MONTH"))
        ).alias("_month")

    incoming_months = incoming.select("idfv", explode_months(gap))
    existing_months = existing.select("idfv", "start_ts", explode_months(0))
    return existing_months.join(incoming_months, ["idfv", "_month"], "left_semi")


def session_changes(table: Table) -> DataFrame:
    """Return all sessions of at least one second, with their change type in the latest run."""
    in_latest_run = F.col("merge_run") == table.version()
    return (
        table.read()
        .filter(F.col("duration_s") > 0)
        .select(
            "idfv",
            "start_ts",
            "end_ts",
            "duration_s",
            F.when(in_latest_run, F.col("absorbed")).otherwise(1).alias("absorbed"),
            F.when(in_latest_run, F.col("change_type"))
            .otherwise("kept")
            .alias("change_type"),
        )
    )


def _merged_sessions_table(ws: Workspace) -> Table:
    return ws.table("merged_sessions", month_of="start_ts")


def merge_device_sessions(
    ws: Workspace, received: Period, gap_minutes: int = DEVICE_GAP_MINUTES
) -> DataFrame:
    """Merge events received in a period into the sessions. Runs can safely overlap or repeat."""
    events = read_events_received(ws, received)
    return session_changes(
        upsert_sessions(_merged_sessions_table(ws), events, gap_minutes)
    )


def device_sessions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session changes after an initial load and one incremental merge.

    The initial load contains on-time events received more than two weeks before the run date.
    The incremental merge adds the remaining events.
    """
    ws = Workspace.scratch(spark, data_dir)
    table = _merged_sessions_table(ws)
    received_at = F.col("received_at")
    is_on_time = received_at <= add_seconds("event_time", HOUR)
    in_initial_load = is_on_time & (
        received_at < timestamp_literal(add_days(RUN_DATE, -14))
    )
    for batch_filter in (in_initial_load, ~in_initial_load):
        upsert_sessions(
            table, ws.inputs.events.filter(batch_filter), DEVICE_GAP_MINUTES
        )
    return session_changes(table)
