"""App event transformations shared across jobs."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.clock import (
    DATABASE_AHEAD_OF_APPS,
    HOUR,
    add_seconds,
    to_micros,
)
from cohortkit.functions.columns import alias_columns
from cohortkit.operators.joins import span_join
from cohortkit.operators.ranking import first_per_key

CASH_EVENTS = ("cashDeposit", "cashWithdrawal")
PAYMENT_EVENTS = ("iapPurchase", "cashDeposit")


def filter_events_with_device(events: DataFrame) -> DataFrame:
    return events.filter(F.col("idfv").isNotNull())


def deduplicate_events(
    events: DataFrame, event_names: Sequence[str], *columns: str
) -> DataFrame:
    """Select ``event_id`` and ``columns`` for the named events, deduplicating collector replays."""
    return (
        events.filter(F.col("event_name").isin(*event_names))
        .select("event_id", *columns)
        .distinct()
    )


def first_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return each device's first event time as ``install_time``, with that event's ``columns``.

    Event time and ID are packed into one numeric sort key so Spark can use hash aggregation. With
    a window or a struct minimum, each task would buffer and sort all the events it reads.
    """
    micros = F.coalesce(to_micros("event_time"), F.lit(-(1 << 62))).cast(
        "decimal(19,0)"
    )
    sort_key = micros * F.lit(Decimal(1 << 64)) + F.coalesce(
        "event_id", F.lit(-(1 << 63))
    )
    install_time = F.when(F.every(F.col("event_time").isNotNull()), F.min("event_time"))
    grouped = filter_events_with_device(events).groupBy("idfv", *columns)
    candidates = grouped.agg(
        *alias_columns(_place=F.min(sort_key), install_time=install_time)
    )
    return first_per_key(candidates, ["idfv"], ["_place"]).select(
        "idfv", "install_time", *columns
    )


def device_users(events: DataFrame) -> DataFrame:
    """Return the ``first_seen`` time per device and user. A null user means logged out."""
    return (
        filter_events_with_device(events)
        .groupBy("idfv", "user_id")
        .agg(F.min("event_time").alias("first_seen"))
    )


def device_models(events: DataFrame) -> DataFrame:
    """Return the maximum ``device_model`` reported by each device."""
    reported_models = (
        filter_events_with_device(events).select("idfv", "device_model").distinct()
    )
    return reported_models.groupBy("idfv").agg(
        F.max("device_model").alias("device_model")
    )


def get_events_near_time(
    events: DataFrame, users: DataFrame, database_time_col: str
) -> DataFrame:
    """Return each user's events within an hour of their game database timestamp, in app time."""
    app_time = add_seconds(database_time_col, -DATABASE_AHEAD_OF_APPS)
    intervals = users.select(
        "user_id",
        *alias_columns(
            _from=add_seconds(app_time, -HOUR), _to=add_seconds(app_time, HOUR)
        )
    )
    return span_join(events, intervals, ["user_id"], "event_time", "_from", "_to").drop(
        "_from", "_to"
    )
