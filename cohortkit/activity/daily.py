"""Daily and lifetime activity per device, and daily activity per user."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.sessions import get_current_sessions
from cohortkit.functions.columns import alias_columns
from cohortkit.period import ALL_TIME, RUN_DATE, Period
from cohortkit.quality.probes import enforce_checks, check_day_present
from cohortkit.sources.tables import Table
from cohortkit.sources.workspace import Workspace

TABLE = "device_day"
_DEVICE_ATTRIBUTES = ["platform", "device_type", "device_model"]


def build_device_days(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by device and session start day."""
    return sessions.groupBy("idfv", "event_day").agg(
        *alias_columns(
            first_active=F.min("start_ts"),
            last_active=F.max("end_ts"),
            sessions=F.count("*"),
            play_duration_s=F.sum("duration_s"),
        ),
        *(F.max(name).alias(name) for name in _DEVICE_ATTRIBUTES),
    )


def build_device_lifetimes(device_days: DataFrame) -> DataFrame:
    """Return one row per device with its first and last activity."""
    return device_days.groupBy("idfv").agg(
        *alias_columns(
            install_day=F.min("event_day"),
            install_time=F.min("first_active"),
            last_active=F.max("last_active"),
        ),
        *(F.max(name).alias(name) for name in _DEVICE_ATTRIBUTES),
    )


def build_user_days(events: DataFrame) -> DataFrame:
    """Return first and last event times per logged-in user and day, across apps and devices."""
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_day")
        .agg(*alias_columns(start_ts=F.min("event_time"), end_ts=F.max("event_time")))
    )


def device_day_table(ws: Workspace) -> Table:
    return ws.table(TABLE, "event_day")


def current_device_days(ws: Workspace) -> DataFrame:
    return device_day_table(ws).read_or(
        lambda: build_device_days(get_current_sessions(ws))
    )


def update_device_day(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute daily device activity for ``days`` (default: the run date and the day before)."""
    days = days or Period.ending(run_date, 2)
    enforce_checks(
        ws,
        check_day_present("events", ws.inputs.events, "event_day", run_date),
        check_day_present(
            "sessions",
            get_current_sessions(ws, Period.day(run_date)),
            "event_day",
            run_date,
        ),
    )
    device_days = build_device_days(get_current_sessions(ws, days))
    return device_day_table(ws).replace_days(device_days, "event_day", days).read()


def update_device_lifetime(ws: Workspace) -> DataFrame:
    """Rebuild the device dimension from the daily activity."""
    lifetimes = build_device_lifetimes(current_device_days(ws))
    return ws.table("device_lifetime").overwrite(lifetimes).read()


def update_user_activity(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute daily user activity for ``days`` (default: the run date)."""
    table = ws.table("user_activity_day", "event_day")
    days = days or Period.day(run_date)
    return table.replace_days(
        build_user_days(ws.inputs.events), "event_day", days
    ).read()


def device_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts and seconds played per device and day."""
    return update_device_day(Workspace.scratch(spark, data_dir), RUN_DATE, ALL_TIME)


def device_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the install day and last activity of every device that had a session."""
    return update_device_lifetime(Workspace.scratch(spark, data_dir))


def user_activity_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and last app event times per user and day."""
    return update_user_activity(Workspace.scratch(spark, data_dir), RUN_DATE, ALL_TIME)
