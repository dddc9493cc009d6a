"""Maintain the identity map: every ID reported by each device, with its first-seen time.

``id_combinations`` holds the distinct combinations of IDs that co-occur in an event, and
``device_id_map`` holds one row per device and ID. Both keep only the earliest timestamp, so
updates are idempotent and tolerate late, duplicate and out-of-order events.
"""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.clock import timestamp_literal
from cohortkit.functions.ids import NOT_AVAILABLE
from cohortkit.operators.key_filters import prefilter_by_keys
from cohortkit.period import RUN_DATE
from cohortkit.quality.probes import check_not_empty, enforce_checks
from cohortkit.sources.arrivals import read_events_since
from cohortkit.sources.scratch import materialize
from cohortkit.sources.tables import Progress, Table
from cohortkit.sources.workspace import Workspace

TABLE = "device_id_map"
COMBINATIONS_TABLE = "id_combinations"
ID_TYPES = ["user_id", "idfa", "android_id", "install_id", "synthetic_id"]
COMBINATION = ["idfv", "user_key", *ID_TYPES[1:]]


def _aggregate_first_seen(df: DataFrame) -> DataFrame:
    key_cols = [name for name in df.columns if name != "first_seen"]
    return df.groupBy(*key_cols).agg(F.min("first_seen").alias("first_seen"))


def with_string_ids(events: DataFrame) -> DataFrame:
    """Add ``user_key`` (``user_id`` as a string) and fill null combination IDs with 'N/A'."""
    with_user_key = events.withColumn("user_key", F.col("user_id").cast("string"))
    return with_user_key.fillna(NOT_AVAILABLE, COMBINATION)


def id_combinations(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the distinct ID combinations with ``first_seen`` and any extra aggregates."""
    grouped = with_string_ids(events).groupBy(*COMBINATION)
    return grouped.agg(F.min("event_time").alias("first_seen"), *extra_aggs)


def id_map(combinations: DataFrame) -> DataFrame:
    """Unpivot ID combinations to one row per device, ``id_type`` and ``id``."""
    pairs = (
        combinations.withColumnRenamed("user_key", "user_id")
        .unpivot(["idfv", "first_seen"], ID_TYPES, "id_type", "id")
        .filter((F.col("idfv") != NOT_AVAILABLE) & (F.col("id") != NOT_AVAILABLE))
    )
    return _aggregate_first_seen(pairs)


def first_seen_table(ws: Workspace, name: str) -> Table:
    return ws.table(name, month_of="first_seen")


def upsert_first_seen(
    table: Table, batch: DataFrame, progress: Progress = None
) -> Table:
    """Upsert a deduplicated batch, keeping the earliest ``first_seen`` per key.

    Only existing rows for the devices in the batch are compared.
    """
    if not table.exists():
        return table.overwrite(batch, progress)
    key_cols = batch.drop("first_seen").columns
    prev_first_seen = F.col("seen_before")
    existing = prefilter_by_keys(table.read(), batch, "idfv")
    joined = batch.join(
        existing.withColumnRenamed("first_seen", "seen_before"), key_cols, "left"
    )
    changes = joined.filter(
        prev_first_seen.isNull() | (F.col("first_seen") < prev_first_seen)
    )
    return store_news(table, materialize(changes), progress)


def store_news(table: Table, news: DataFrame, progress: Progress = None) -> Table:
    """Write rows that are new or whose ``first_seen`` precedes the stored one (``seen_before``).

    New rows are appended. A monthly partition is read and rewritten only if one of its rows
    gets an earlier ``first_seen``.
    """
    upserts = news.drop("seen_before")
    updates = news.dropna(subset="seen_before")
    affected_partitions = table.partitions_of(
        updates.withColumn("first_seen", F.col("seen_before"))
    )
    key_cols = upserts.drop("first_seen").columns
    unchanged = table.read_like(upserts, affected_partitions).join(
        updates, key_cols, "left_anti"
    )
    return table.replace(upserts.unionByName(unchanged), affected_partitions, progress)


def current_id_map(ws: Workspace) -> DataFrame:
    return ws.table(TABLE).read_or(lambda: id_map(id_combinations(ws.inputs.events)))


def unmapped_events(ws: Workspace) -> DataFrame:
    """Read the events that may be missing from the map, starting at its high-water mark.

    The bound is inclusive because more events may have arrived with that same timestamp.
    """
    return read_events_since(
        ws, "received_at", (ws.table(TABLE).progress() or {}).get("reached")
    )


def update_id_map(ws: Workspace, received_before: datetime | None = None) -> DataFrame:
    """Load the events received since the last run, optionally up to ``received_before``.

    The map is committed together with its high-water mark, so the next run recovers from an
    interrupted one. A run requires events past that mark unless it reuses the last run's cutoff.
    """
    table = first_seen_table(ws, TABLE)
    events = unmapped_events(ws)
    checkpoint = table.progress() or {}
    cutoff = received_before and str(received_before)
    if received_before:
        events = events.filter(
            F.col("received_at") < timestamp_literal(received_before)
        )
    batch = materialize(
        id_combinations(events, F.max("received_at").cast("string").alias("newest"))
    )
    if not cutoff or cutoff != checkpoint.get("run"):
        new_rows = batch.filter(F.col("newest") > (checkpoint.get("reached") or ""))
        enforce_checks(ws, check_not_empty("new events for the identity map", new_rows))

    high_water_mark = batch.agg(F.max("newest")).first()[0] or checkpoint.get("reached")
    combinations = batch.drop("newest")
    upsert_first_seen(first_seen_table(ws, COMBINATIONS_TABLE), combinations)
    return upsert_first_seen(
        table, id_map(combinations), {"reached": high_water_mark, "run": cutoff}
    ).read()


def device_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the identity map in two incremental runs: up to the run date, then the remainder."""
    ws = Workspace.scratch(spark, data_dir)
    update_id_map(ws, received_before=datetime.combine(RUN_DATE, time.min))
    return update_id_map(ws)
