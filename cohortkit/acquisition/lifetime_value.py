"""Lifetime value (LTV) base table: per-user revenue by account age and acquisition source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.attribution import paid_installs
from cohortkit.acquisition.networks import UNATTRIBUTED
from cohortkit.activity.events import get_events_near_time, filter_events_with_device
from cohortkit.activity.logins import app_registrations
from cohortkit.functions.clock import days_between
from cohortkit.functions.rules import look_up
from cohortkit.operators.joins import salted_join
from cohortkit.operators.ranking import first_per_key
from cohortkit.revenue.ledger import fees, is_entry, ledger_day, compute_margins
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

# Source labels for unpaid networks; all others are 'Paid'.
UNPAID_SOURCES = {UNATTRIBUTED: "Unattributed", "EMBERLINK": "CRM"}


def app_registrant_networks(inputs: Inputs) -> DataFrame:
    """Return in-app registrants with the ``network`` of their registration device, if known."""
    registrations = materialize(app_registrations(inputs.users, inputs.logins))
    nearby_events = get_events_near_time(
        filter_events_with_device(inputs.events), registrations, "createdate"
    )
    earliest_events = first_per_key(
        nearby_events, ["user_id"], ["event_time", "event_id"]
    )
    devices = materialize(earliest_events.select("user_id", "idfv"))
    device_networks = paid_installs(inputs.installs).select("idfv", "network")
    user_networks = salted_join(devices, device_networks, ["idfv"], "left").fillna(
        UNATTRIBUTED
    )
    return registrations.join(user_networks, "user_id", "left").select(
        "user_id", "network"
    )


def value_by_age(inputs: Inputs) -> DataFrame:
    """Compute revenue (fees times the daily margin) for each user and day with an entry."""
    entries = inputs.ledger.filter(is_entry())
    daily_fees = entries.groupBy("user_id", ledger_day()).agg(fees().alias("cef"))
    app_registrants = app_registrant_networks(inputs).withColumn(
        "reg_platform", F.lit("APP")
    )
    source = F.when(
        F.col("network").isNotNull(), look_up("network", UNPAID_SOURCES, "Paid")
    )
    return (
        daily_fees.join(inputs.users, "user_id")
        .join(app_registrants, "user_id", "left")
        # Safe to broadcast: one row per calendar day, regardless of ledger size.
        .join(F.broadcast(compute_margins(inputs.ledger, [ledger_day()])), "event_day")
        .select(
            "user_id",
            "event_day",
            days_between("createdate", "event_day").alias("days_since_reg"),
            days_between("real_money_date", "event_day").alias("days_since_ftd"),
            "cef",
            "margin",
            (F.col("cef") * F.col("margin")).alias("nar"),
            F.coalesce("reg_platform", F.lit("DESKTOP")).alias("reg_platform"),
            "network",
            source.alias("ua_source"),
        )
    )


def update_value_by_age(ws: Workspace) -> DataFrame:
    """Rebuild the lifetime value base table."""
    return ws.table("ltv_by_age").overwrite(value_by_age(ws.inputs)).read()


def ltv_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's fees and revenue by days since registration and first deposit."""
    return update_value_by_age(Workspace.scratch(spark, data_dir))
