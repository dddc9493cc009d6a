"""Sessionization of app events by device and of games by user."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.activity.events import filter_events_with_device
from cohortkit.functions.clock import MINUTE, time_bucket
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.rules import first_match
from cohortkit.functions.text import truncate, starts_with_any
from cohortkit.operators.sessions import aggregate_event_spans, merge_spans, sessionize
from cohortkit.period import ALL_TIME, RUN_DATE, Period, add_days
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

TABLE = "device_sessions"
DEVICE_GAP_MINUTES = 15
GAME_GAP_MINUTES = 20
MODEL_LENGTH = 80

# Case-insensitive model name prefixes.
APPLE_DEVICE_TYPES = {
    "iphone": ("iphone",),
    "ipad": ("ipad",),
    "ipod": ("ipod",),
    "apple laptop": ("imac", "macbook"),
}
AMAZON_MODELS = ("kf", "kindle")


def classify_device(model: str) -> list[Column]:
    """Derive ``platform`` and ``device_type`` from the model name, which only iOS clients omit."""
    device_type = first_match(
        (starts_with_any(model, *prefixes), name)
        for name, prefixes in APPLE_DEVICE_TYPES.items()
    )
    platform_rules = [
        (device_type.isNotNull() | F.col(model).isNull(), "ios"),
        (starts_with_any(model, *AMAZON_MODELS), "amazon"),
    ]
    return alias_columns(
        platform=first_match(platform_rules, "android"), device_type=device_type
    )


def build_device_sessions(
    events: DataFrame, days: Period = ALL_TIME, gap_minutes: int = DEVICE_GAP_MINUTES
) -> DataFrame:
    """Build sessions of at least one second that start in ``days``, numbered per device and day.

    Each session is assigned to its start date. One extra day of lookback is enough to identify
    sessions that started before the period.
    """
    read_period = Period(days.first).widen(before=1 + gap_minutes // (24 * 60))
    events = filter_events_with_device(events).filter(read_period.covers("event_day"))
    aggregations = {"event_day": F.min, "device_model": F.max}
    sessions = sessionize(
        events, ["idfv"], "event_time", gap_minutes * MINUTE, aggregations
    )
    daily_window = Window.partitionBy("idfv", "event_day").orderBy("start_ts")
    return sessions.filter((F.col("duration_s") > 0) & days.covers("event_day")).select(
        "idfv",
        "event_day",
        F.row_number().over(daily_window).alias("session_no"),
        "start_ts",
        "end_ts",
        "duration_s",
        *classify_device("device_model"),
        truncate("device_model", MODEL_LENGTH).alias("device_model"),
    )


def outline_of(events: DataFrame) -> DataFrame:
    """Downsample events while preserving each device's sessions and first event.

    Events are grouped into time buckets the size of the session gap, so only the first and last
    timestamps in each bucket are needed. ``device_model`` is set to null.
    """
    event = F.struct("event_time", "event_id", "app_name", "platform")
    buckets = filter_events_with_device(events).groupBy(
        "idfv", time_bucket("event_time", DEVICE_GAP_MINUTES * MINUTE)
    )
    bounds = alias_columns(
        first=F.min(event), last=F.max("event_time"), event_day=F.min("event_day")
    )
    aggregated = materialize(
        buckets.agg(*bounds).select("idfv", "event_day", "last", "first.*")
    )
    boundary_events = aggregated.withColumn(
        "event_time", F.explode(F.array("event_time", "last"))
    )
    return boundary_events.withColumn("device_model", F.lit(None).cast("string"))


def get_current_sessions(ws: Workspace, days: Period = ALL_TIME) -> DataFrame:
    sessions = ws.table(TABLE).read_or(
        lambda: build_device_sessions(ws.inputs.events, days)
    )
    return sessions.filter(days.covers("event_day"))


def update_device_sessions(
    ws: Workspace,
    run_date: date,
    days: Period | None = None,
    gap_minutes: int = DEVICE_GAP_MINUTES,
) -> DataFrame:
    """Recompute device sessions for a period, by default from the day before the run date."""
    days = days or Period(add_days(run_date, -1))
    sessions = build_device_sessions(ws.inputs.events, days, gap_minutes)
    return ws.table(TABLE, "event_day").replace_days(sessions, "event_day", days).read()


def build_app_user_sessions(
    events: DataFrame, gap_minutes: int = DEVICE_GAP_MINUTES
) -> DataFrame:
    """Build device sessions of at least one second, with one row per user active in the session.

    A time bucket the size of the session gap overlaps at most one session per device. Users can
    therefore be matched to sessions with an equi-join on device and bucket, avoiding a range join.
    """
    gap = gap_minutes * MINUTE
    spans = materialize(
        aggregate_event_spans(
            filter_events_with_device(events),
            ["idfv", "user_id"],
            "event_time",
            gap,
            {},
        )
    )
    user_spans = spans.withColumn("slot", time_bucket("start_ts", gap))
    device_spans = user_spans.groupBy("idfv", "slot").agg(
        *alias_columns(start_ts=F.min("start_ts"), end_ts=F.max("end_ts"))
    )
    session_slots = F.explode(
        F.sequence(time_bucket("start_ts", gap), time_bucket("end_ts", gap))
    )
    return (
        merge_spans(device_spans, ["idfv"], gap, {})
        .filter(F.col("duration_s") > 0)
        .withColumn("slot", session_slots)
        .join(user_spans.select("idfv", "slot", "user_id").dropna(), ["idfv", "slot"])
        .select("user_id", "idfv", "start_ts", "duration_s")
        .distinct()
    )


def build_player_sessions(
    games: DataFrame, gap_minutes: int = GAME_GAP_MINUTES
) -> DataFrame:
    """Sessionize game starts and number each user's sessions across their full history.

    Single-game sessions are included.
    """
    starts = games.select("user_id", "start_time", F.lit(1).alias("games"))
    sessions = sessionize(
        starts, ["user_id"], "start_time", gap_minutes * MINUTE, {"games": F.sum}
    )
    return sessions.select(
        "user_id",
        *alias_columns(
            session_no=F.row_number().over(
                Window.partitionBy("user_id").orderBy("start_ts")
            ),
            start_time=F.col("start_ts"),
            end_time=F.col("end_ts"),
            duration_seconds=F.col("duration_s"),
        ),
        "games",
    )


def update_web_sessions(
    ws: Workspace, gap_minutes: int = GAME_GAP_MINUTES
) -> DataFrame:
    """Rebuild the table of game sessions."""
    sessions = build_player_sessions(ws.inputs.games, gap_minutes)
    return ws.table("web_sessions").overwrite(sessions).read()


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all device sessions, split on inactivity gaps of more than 15 minutes."""
    return update_device_sessions(
        Workspace.scratch(spark, data_dir), RUN_DATE, ALL_TIME
    )


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all game sessions, split on gaps of more than 20 minutes between game starts."""
    return update_web_sessions(Workspace.scratch(spark, data_dir))
