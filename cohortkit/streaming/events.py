"""Streaming jobs that incrementally update tables from app events.

Streams that would otherwise have unbounded state take a lateness threshold. Rows exceeding it
are filtered out explicitly, and the watermark delay is long enough that no other rows are
dropped, provided files land in ``received_at`` order. Results are then independent of
micro-batch boundaries.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.activity.cash_events import append_cash_events, cash_events_table
from cohortkit.activity.events import CASH_EVENTS, filter_events_with_device
from cohortkit.activity.sessions import DEVICE_GAP_MINUTES
from cohortkit.activity.sketches import add_to_sketches, trailing_estimates
from cohortkit.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    day_of,
    time_bucket,
    timestamp_literal,
)
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import money_total
from cohortkit.identity.id_map import (
    COMBINATION,
    ID_TYPES,
    first_seen_table,
    store_news,
    with_string_ids,
)
from cohortkit.sources.location import Location
from cohortkit.sources.tables import Table
from cohortkit.sources.workspace import Workspace
from cohortkit.streaming.runner import (
    event_stream,
    make_idempotent_writer,
    validate_shard_count,
    replay_events,
    start_stream,
)
from cohortkit.streaming.state import (
    STATE_SHARDS,
    track_first_seen,
    track_session_changes,
)

LATE_DAYS = 7
# Allow for device clock skew, which can put event_time after received_at.
EARLY_DAYS = 1
TRAILING_DAYS = 30

SESSIONS_TABLE = "live_sessions"
COMBINATIONS_TABLE = "live_id_combinations"
HOURLY_TABLE = "live_hourly_counts"
TRAILING_TABLE = "live_trailing_active"

_TIME_COLUMNS = ["event_time", "received_at"]
_ID_COLUMNS = ["idfv", *ID_TYPES, "event_time"]
_CASH_COLUMNS = [
    "event_id",
    "event_day",
    "event_time",
    "event_name",
    "num_attr1",
    "app_name",
    "idfv",
    "user_id",
    "platform",
    "country",
]


def _received_within(seconds: int) -> Column:
    return F.col("received_at") <= add_seconds("event_time", seconds)


def filter_on_time_events(events: DataFrame, late_days: int) -> DataFrame:
    """Keep events within the lateness and clock skew thresholds, with a watermark on ``hour``.

    Watermarks require a timezone-aware timestamp, so ``hour`` is the event's wall-clock hour
    interpreted as UTC.
    """
    within_clock_skew = F.col("received_at") >= add_seconds(
        "event_time", -EARLY_DAYS * DAY
    )
    return (
        events.filter(_received_within(late_days * DAY) & within_clock_skew)
        .withColumn("hour", F.timestamp_seconds(time_bucket("event_time", HOUR) * HOUR))
        .withWatermark("hour", f"{late_days + EARLY_DAYS} days 2 hours")
    )


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch before the shuffle.

    Spark's streaming deduplication has no map-side step, so many duplicates would skew one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def follow_sessions(
    ws: Workspace,
    landing: Location,
    late_days: int = LATE_DAYS,
    gap_minutes: int = DEVICE_GAP_MINUTES,
    every_seconds: int | None = None,
    shards: int = STATE_SHARDS,
) -> StreamingQuery:
    """Start a stream that sessionizes deduplicated events by device, including open sessions.

    ``session_window`` would not emit a session until the lateness threshold has passed.
    Instead, streaming state tracks each device's open sessions and emits the changes from each
    micro-batch, which avoids looking them up in the output table.
    """
    events_df = filter_events_with_device(event_stream(landing)).select(
        "event_id", "idfv", *_TIME_COLUMNS
    )
    on_time_df = filter_on_time_events(
        _deduplicate_within_batches(events_df), late_days
    )
    deduped_df = on_time_df.dropDuplicates(["event_id", "hour"])
    validate_shard_count(ws, SESSIONS_TABLE, shards)
    changes_df = track_session_changes(
        deduped_df, gap_minutes * MINUTE, watermarked="hour", shards=shards
    )
    write_batch = make_idempotent_writer(
        ws.table(SESSIONS_TABLE, "start_day"), store_session_changes
    )
    return start_stream(
        ws, SESSIONS_TABLE, changes_df, write_batch, every_seconds, large_state=True
    )


def store_session_changes(table: Table, changes: DataFrame, progress: int) -> Table:
    """Append new sessions, reading and rewriting only the daily partitions with retractions."""
    changes = changes.withColumn("start_day", day_of("start_ts"))
    retracted_df = changes.filter("retracted")
    new_df = changes.filter("NOT retracted").drop("retracted")
    is_affected = table.partitions_of(retracted_df)
    retained_df = table.read_like(new_df, is_affected).join(
        retracted_df, ["idfv", "start_ts"], "left_anti"
    )
    return table.replace(new_df.unionByName(retained_df), is_affected, progress)


def follow_hourly_counts(
    ws: Workspace,
    landing: Location,
    late_days: int = LATE_DAYS,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Start a stream that upserts total, identified and late row counts per app and hour."""
    metrics = {
        "row_count": F.count("*"),
        "identified_rows": F.count("synthetic_id"),
        "late_rows": F.count_if(~_received_within(HOUR)),
        "last_received": F.max("received_at"),
    }
    hour_start = add_seconds(
        timestamp_literal("1970-01-01"), F.unix_seconds("hour")
    ).alias("hour_start")
    counts_df = (
        filter_on_time_events(event_stream(landing), late_days)
        .groupBy("app_name", "hour")
        .agg(*alias_columns(**metrics))
        .select("app_name", hour_start, *metrics)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ws.table(HOURLY_TABLE, month_of="hour_start").upsert(
            batch_df, ["app_name", "hour_start"]
        )

    return start_stream(
        ws, HOURLY_TABLE, counts_df, write_batch, every_seconds, mode="update"
    )


def follow_cash_events(
    ws: Workspace, landing: Location, every_seconds: int | None = None
) -> StreamingQuery:
    """Start a stream that appends each deposit and withdrawal exactly once.

    Events are deduplicated against the output table, so no lateness threshold is needed.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_cash_events(cash_events_table(ws), batch_df)

    events_df = event_stream(landing).filter(F.col("event_name").isin(*CASH_EVENTS))
    return start_stream(
        ws, "cash_events", events_df.select(*_CASH_COLUMNS), write_batch, every_seconds
    )


def follow_id_combinations(
    ws: Workspace,
    landing: Location,
    every_seconds: int | None = None,
    shards: int = STATE_SHARDS,
) -> StreamingQuery:
    """Start a stream that tracks the first-seen time of each device and account ID combination."""
    validate_shard_count(ws, COMBINATIONS_TABLE, shards)
    updates_df = track_first_seen(
        with_string_ids(event_stream(landing)), COMBINATION, shards
    )
    write_batch = make_idempotent_writer(
        first_seen_table(ws, COMBINATIONS_TABLE), store_news
    )
    return start_stream(
        ws, COMBINATIONS_TABLE, updates_df, write_batch, every_seconds, large_state=True
    )


def follow_trailing_active(
    ws: Workspace,
    landing: Location,
    late_days: int = LATE_DAYS,
    trailing_days: int = TRAILING_DAYS,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Start a stream that estimates active devices per app over a trailing window.

    Each event updates one daily sketch, whereas a sliding window would duplicate it for every day.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sketches_df = add_to_sketches(
            ws.table("live_device_sketches"), batch_df, "event_time"
        ).read()
        estimates_df = trailing_estimates(sketches_df, active_devices=trailing_days)
        ws.table(TRAILING_TABLE).overwrite(estimates_df)

    events_df = filter_on_time_events(event_stream(landing), late_days).select(
        "app_name", "idfv", "event_time"
    )
    return start_stream(ws, TRAILING_TABLE, events_df, write_batch, every_seconds)


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored events and return the device sessions lasting at least one second."""
    ws = Workspace.scratch(spark, data_dir)
    replay_events(ws, follow_sessions, ["event_id", "idfv", *_TIME_COLUMNS])
    sessions_df = ws.table(SESSIONS_TABLE).read().filter(F.col("duration_s") > 0)
    return sessions_df.select("idfv", "start_ts", "end_ts", "duration_s", "events")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored events and return the counts per app and hour."""
    ws = Workspace.scratch(spark, data_dir)
    replay_events(
        ws, follow_hourly_counts, ["app_name", "synthetic_id", *_TIME_COLUMNS]
    )
    return ws.table(HOURLY_TABLE).read()


def stream_cash_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored events and return daily deposit and withdrawal totals."""
    ws = Workspace.scratch(spark, data_dir)
    replay_events(ws, follow_cash_events, _CASH_COLUMNS)
    return (
        cash_events_table(ws)
        .read()
        .groupBy("app_name", "event_day", "event_name")
        .agg(
            *alias_columns(
                events=F.count("*"),
                amount=money_total("amount"),
                users=F.count_distinct("user_id"),
            )
        )
    )


def stream_id_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored events and return each ID combination with its first-seen time."""
    ws = Workspace.scratch(spark, data_dir)
    replay_events(ws, follow_id_combinations, _ID_COLUMNS)
    return ws.table(COMBINATIONS_TABLE).read()


def stream_trailing_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored events and return the estimated 30-day active devices per app."""
    ws = Workspace.scratch(spark, data_dir)
    replay_events(ws, follow_trailing_active, ["app_name", "idfv", *_TIME_COLUMNS])
    return ws.table(TRAILING_TABLE).read()
