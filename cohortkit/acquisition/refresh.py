"""Lifetime totals per device, refreshed incrementally by recomputing only changed devices."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.events import PAYMENT_EVENTS, filter_events_with_device
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.ids import install_idfv
from cohortkit.functions.numbers import money_total
from cohortkit.operators.joins import union_by_name
from cohortkit.operators.key_filters import prefilter_by_keys
from cohortkit.operators.merge import upsert
from cohortkit.period import ALL_TIME, RUN_DATE, Period, add_days
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

TABLE = "device_totals"


def device_totals(events: DataFrame) -> DataFrame:
    """Return each device's first and last active day and bookings from deduplicated payments."""
    is_payment = F.col("event_name").isin(*PAYMENT_EVENTS)
    payment_key = [
        F.when(is_payment, F.col(name)).alias(name)
        for name in ("event_id", "num_attr1")
    ]
    return (
        filter_events_with_device(events)
        .groupBy("idfv", *payment_key)
        .agg(*alias_columns(first_day=F.min("event_day"), last_day=F.max("event_day")))
        .groupBy("idfv")
        .agg(
            *alias_columns(
                install_day=F.min("first_day"),
                last_active_day=F.max("last_day"),
                bookings=money_total("num_attr1"),
            )
        )
    )


def rebuild_device_totals(ws: Workspace, received: Period = ALL_TIME) -> DataFrame:
    """Rebuild all device totals from the events received in the given period."""
    totals = device_totals(ws.inputs.events.filter(received.covers("received_at")))
    return (
        ws.table(TABLE).overwrite(totals.withColumn("refreshed", F.lit(False))).read()
    )


def refresh_device_totals(
    ws: Workspace,
    run_date: date,
    install_days: int = 0,
    partner_days: int = 1,
    activity_days: int = 3,
    payment_days: int = 7,
) -> DataFrame:
    """Recompute totals for devices with recent installs, partner reports, activity or payments.

    Each source has its own look-back window, sized to cover its typical late-arriving data.
    """

    def in_look_back(days: int, date_col: str = "event_day") -> Column:
        return Period(add_days(run_date, -days)).covers(date_col)

    events, table = ws.inputs.events, ws.table(TABLE)
    is_recent_payment = F.col("event_name").isin(*PAYMENT_EVENTS) & in_look_back(
        payment_days
    )
    needs_refresh = in_look_back(activity_days) | is_recent_payment
    # A device seen within the install look-back may be new; only its recomputed totals confirm it.
    recent_devices = events.filter(needs_refresh | in_look_back(install_days)).select(
        "idfv", needs_refresh.alias("touched")
    )
    reported_devices = ws.inputs.installs.filter(
        in_look_back(partner_days, "inserted_on")
    ).select(*alias_columns(idfv=install_idfv(), touched=F.lit(True)))
    candidates = materialize(
        union_by_name([recent_devices, reported_devices])
        .groupBy("idfv")
        .agg(F.max("touched").alias("touched"))
    )
    # The prefilter drops nearly all non-candidate events at the scan, for any number of candidates.
    recomputed = device_totals(prefilter_by_keys(events, candidates, "idfv"))
    is_changed = F.col("touched") | in_look_back(install_days, "install_day")
    changed = materialize(recomputed.join(candidates, "idfv").filter(is_changed))

    stored = table.read().withColumn("refreshed", F.lit(False))
    refreshed = changed.drop("touched").withColumn("refreshed", F.lit(True))
    return table.overwrite(upsert(stored, refreshed, ["idfv"])).read()


def device_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build device totals as of the day before the run date, then refresh them incrementally."""
    ws = Workspace.scratch(spark, data_dir)
    rebuild_device_totals(ws, Period(last=add_days(RUN_DATE, -1)))
    return refresh_device_totals(ws, RUN_DATE)
