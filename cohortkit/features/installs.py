"""Early post-install device features for lifetime value (LTV) prediction.

A device's N-day window (span) runs from its install time to N * 86400 seconds later, with both
bounds inclusive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.attribution import current_attribution
from cohortkit.acquisition.networks import UNATTRIBUTED
from cohortkit.activity.events import device_users, deduplicate_events, first_events
from cohortkit.features.blocks import store_cohorts, encode_time_of_day
from cohortkit.functions.clock import (
    DAY,
    add_seconds,
    day_of,
    days_between,
    seconds_between,
    to_app_time,
)
from cohortkit.functions.columns import flag, alias_columns
from cohortkit.functions.numbers import money, money_total
from cohortkit.functions.rules import ordinal_encode
from cohortkit.identity.hardware import match_hardware
from cohortkit.operators.asof import join_running_aggregates
from cohortkit.operators.joins import left_join_all, salted_join, span_join
from cohortkit.period import ALL_TIME, Period
from cohortkit.revenue.entries import current_entries
from cohortkit.revenue.ledger import CHANNELS, is_entry
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

OBSERVED_DAYS = 7
HORIZON_DAYS = 90
OTHER_APP_LOOK_BACK_DAYS = 730
PLATFORMS = ("ios", "android")


def span_end(days: Column | int) -> Column:
    return add_seconds("install_time", days * DAY)


def _join_within_span(
    facts: DataFrame, time_col: str, devices: DataFrame, days: int
) -> DataFrame:
    spans = devices.withColumn("span_end", span_end(days))
    return span_join(facts, spans, ["idfv"], time_col, "install_time", "span_end")


def _entries_since_install(entries: DataFrame, devices: DataFrame) -> DataFrame:
    """Return entries at or after each device's install time; callers apply the upper bound."""
    fees = entries.select("idfv", "entry_time", "channel", "cef")
    joined = salted_join(
        materialize(fees), devices.select("idfv", "install_time"), ["idfv"]
    )
    return joined.filter(F.col("entry_time") >= F.col("install_time"))


def early_value_features(
    devices: DataFrame,
    entries: DataFrame,
    events: DataFrame,
    observed_days: int = OBSERVED_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute daily cumulative fees and activity per device; the horizon total is the label."""
    devices = materialize(devices)
    cumulative_fee_aggs = (
        money_total("cef", F.col("entry_time") <= span_end(n)).alias(f"day{n}_cef")
        for n in [*range(1, observed_days + 1), horizon_days]
    )
    fees = (
        _entries_since_install(entries, devices)
        .groupBy("idfv")
        .agg(*cumulative_fee_aggs)
    )
    event_times = events.select("idfv", "event_id", "event_time")
    elapsed_seconds = seconds_between(F.min("event_time"), F.max("event_time"))
    activity = (
        _join_within_span(
            event_times,
            "event_time",
            devices.select("idfv", "install_time"),
            observed_days,
        )
        .groupBy("idfv")
        .agg(
            *alias_columns(
                num_events=F.count_distinct("event_id"), event_seconds=elapsed_seconds
            )
        )
    )
    final_cef = F.col(f"day{observed_days}_cef")
    stagnant_spans = sum(
        (flag(F.col(f"day{n}_cef") == final_cef) for n in range(1, observed_days)),
        F.lit(0),
    )
    return left_join_all(devices, [fees, activity], ["idfv"]).select(
        *fees.columns,
        stagnant_spans.alias("stagnant_spans"),
        "num_events",
        "event_seconds",
        F.dayofweek("install_day").alias("day_of_week"),
        *encode_time_of_day("install_time", "installed"),
        ordinal_encode("platform", PLATFORMS).alias("platform_code"),
        flag(F.col("network") == UNATTRIBUTED).alias("is_organic"),
        "install_day",
    )


def _prior_fees(observed_ids: DataFrame, ledger: DataFrame) -> DataFrame:
    users = (
        observed_ids.dropna(subset=["user_id"])
        .groupBy("idfv", "user_id")
        .agg(
            *alias_columns(first_seen=F.min("first_seen"), last_seen=F.max("last_seen"))
        )
    )
    entries = ledger.filter(is_entry()).withColumn("cef", -F.col("amount"))
    user_prior_fees = join_running_aggregates(
        users,
        entries,
        ["user_id"],
        "first_seen",
        "trans_date",
        {"cef": F.sum},
        strict=True,
    )
    # Bitwise NOT reverses the ordering, so ties on last_seen resolve to the smallest user_id.
    latest_user = F.max(F.struct("last_seen", F.bitwise_not("user_id"), "cef"))
    return user_prior_fees.groupBy("idfv").agg(
        *alias_columns(
            users=F.count("*"),
            prior_cef=money_total("cef"),
            last_user_prior_cef=money(latest_user["cef"]),
        )
    )


def _other_app_purchases(
    observed_ids: DataFrame, events: DataFrame, observed_days: int
) -> DataFrame:
    """Sum other-app purchases per device, pre-aggregating by ``synthetic_id`` and install day."""
    daily_purchases = (
        deduplicate_events(
            events,
            ["iapPurchase"],
            "synthetic_id",
            "app_name",
            "event_day",
            "num_attr1",
        )
        .groupBy("synthetic_id", F.col("app_name").alias("other_app"), "event_day")
        .agg(*alias_columns(purchases=F.count("*"), revenue=F.sum("num_attr1")))
    )
    install_keys = ["synthetic_id", "install_day"]
    device_installs = (
        observed_ids.select("idfv", "app_name", *install_keys).dropna().distinct()
    )
    in_window = days_between("install_day", "event_day").between(
        -OTHER_APP_LOOK_BACK_DAYS, observed_days
    )
    purchases_per_install = (
        device_installs.select(*install_keys)
        .distinct()
        .join(daily_purchases, "synthetic_id")
        .filter(in_window)
        .groupBy(*install_keys, "other_app")
        .agg(*alias_columns(purchases=F.sum("purchases"), revenue=F.sum("revenue")))
    )
    return (
        device_installs.join(purchases_per_install, install_keys)
        .filter(F.col("other_app") != F.col("app_name"))
        .groupBy("idfv")
        .agg(
            *alias_columns(
                other_apps=F.count_distinct("other_app"),
                other_purchases=F.sum("purchases"),
                other_revenue=money_total("revenue"),
            )
        )
    )


def prior_value_features(
    inputs: Inputs, observed_days: int = OBSERVED_DAYS
) -> DataFrame:
    """Compute prior fees of each device's observed users and other-app purchases on its phone."""
    devices = materialize(first_events(inputs.events, "app_name"))
    events = inputs.events.select("idfv", "user_id", "synthetic_id", "event_time")
    observed_ids = materialize(
        _join_within_span(events, "event_time", devices, observed_days)
        .groupBy(
            "idfv",
            "app_name",
            day_of("install_time").alias("install_day"),
            "user_id",
            "synthetic_id",
        )
        .agg(
            *alias_columns(
                first_seen=F.min("event_time"), last_seen=F.max("event_time")
            )
        )
    )
    feature_dfs = [
        _prior_fees(observed_ids, inputs.ledger),
        _other_app_purchases(observed_ids, inputs.events, observed_days),
    ]
    return left_join_all(devices.select("idfv"), feature_dfs, ["idfv"])


def device_profile_features(
    inputs: Inputs, entries: DataFrame, observed_days: int = OBSERVED_DAYS
) -> DataFrame:
    """Compute each device's hardware, early fees per channel and days to earliest registration.

    ``days_to_registration`` is negative if the account predates the install, and defaults to
    ``observed_days`` if no registered user logged in during the observation window.
    """
    device_user_pairs = materialize(device_users(inputs.events))
    devices = device_user_pairs.groupBy("idfv").agg(
        F.min("first_seen").alias("install_time")
    )
    fees = (
        _entries_since_install(entries, devices)
        .filter(F.col("entry_time") <= span_end(observed_days))
        .groupBy("idfv")
        .agg(
            *(
                money_total("cef", F.col("channel") == c).alias(f"cef_{c}")
                for c in CHANNELS
            )
        )
    )
    registrations = (
        salted_join(device_user_pairs, devices, ["idfv"])
        .filter(F.col("first_seen") <= span_end(observed_days))
        .join(inputs.users, "user_id")
        .groupBy("idfv")
        .agg(to_app_time(F.min("createdate")).alias("registered"))
    )
    days_to_registration = F.coalesce(
        days_between("install_time", "registered"), F.lit(observed_days)
    )
    profiles = (
        devices.join(match_hardware(inputs.events, inputs.hardware), "idfv")
        .join(registrations, "idfv", "left")
        .select(
            "idfv",
            days_between("release_date", "install_time").alias("days_since_release"),
            "screen_width",
            "screen_height",
            "num_pixels",
            days_to_registration.alias("days_to_registration"),
        )
    )
    return left_join_all(profiles.fillna(0), [fees], ["idfv"])


def build_value_features(
    ws: Workspace,
    cohorts: Period,
    observed_days: int = OBSERVED_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    devices = current_attribution(ws).filter(cohorts.covers("install_day"))
    events = ws.inputs.events.filter(
        cohorts.widen(after=observed_days).covers("event_time")
    )
    entries = current_entries(ws, cohorts.widen(after=horizon_days))
    return early_value_features(devices, entries, events, observed_days, horizon_days)


def update_value_features(
    ws: Workspace,
    cohorts: Period,
    observed_days: int = OBSERVED_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Recompute and store value features for devices installed in the given period."""
    features = build_value_features(ws, cohorts, observed_days, horizon_days)
    table_name = f"install_value_features_{observed_days}_{horizon_days}"
    return store_cohorts(ws, table_name, features, "install_day", cohorts)


def update_profile_features(
    ws: Workspace, observed_days: int = OBSERVED_DAYS
) -> DataFrame:
    """Rebuild the stored profile features of all devices."""
    features = device_profile_features(ws.inputs, current_entries(ws), observed_days)
    return (
        ws.table(f"install_profile_features_{observed_days}").overwrite(features).read()
    )


def install_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's fees and activity in its first seven days, with the 90-day label."""
    return update_value_features(Workspace.scratch(spark, data_dir), ALL_TIME).drop(
        "install_day"
    )


def install_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prior fees of each device's users and other-app purchases on the same phone."""
    return prior_value_features(Inputs(spark, data_dir))


def install_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's hardware, days to registration and first-week fees per channel."""
    return update_profile_features(Workspace.scratch(spark, data_dir))
