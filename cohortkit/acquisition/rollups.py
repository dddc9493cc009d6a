"""Reporting tables that aggregate devices by campaign and report key."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.attribution import current_attribution
from cohortkit.acquisition.installs import get_latest_reports, filter_valid_reports
from cohortkit.acquisition.networks import UNATTRIBUTED, report_key
from cohortkit.acquisition.summary import HORIZONS, get_current_earnings
from cohortkit.activity.events import first_events
from cohortkit.functions.clock import (
    DATABASE_AHEAD_OF_APPS,
    add_seconds,
    day_of,
    days_between,
)
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import FINE_MONEY, money_total, total
from cohortkit.functions.rules import first_match
from cohortkit.operators.joins import union_by_name
from cohortkit.operators.merge import upsert
from cohortkit.period import ALL_TIME, RUN_DATE, Period
from cohortkit.scoring.imported import is_headline_horizon, latest_value_scores
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

INSTALLS_TABLE = "install_rollup"
PAYERS_TABLE = "payer_retention_rollup"
PREDICTIONS_TABLE = "predicted_ltv_rollup"
CAMPAIGN = ["install_day", "app_name", "platform", "network", "campaign_id"]
# Maps each prediction column to the kind of score it sums.
PREDICTIONS = {"predicted_revenue": "ltv", "predicted_ad_revenue": "ad_ltv"}


def return_by_campaign(
    summary: DataFrame, horizons: Sequence[int] = HORIZONS, details: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by campaign, install day and ``details``. Organic devices have no campaign."""
    measures = {
        "installs": F.count("*"),
        "todate_bookings": money_total("todate_bookings", dtype=FINE_MONEY),
        "todate_payers": F.sum("todate_payer"),
        "last_active_day": F.max("last_active_day"),
        **{
            f"day{n}_bookings": money_total(f"day{n}_bookings", dtype=FINE_MONEY)
            for n in horizons
        },
        **{f"day{n}_payers": F.sum(f"day{n}_payer") for n in horizons},
        **{f"day{n}_retained": F.sum(f"day{n}_retained") for n in horizons},
    }
    return summary.groupBy(*CAMPAIGN, *details).agg(*alias_columns(**measures))


def _devices_of_prior_registrants(inputs: Inputs) -> DataFrame:
    first_logins = first_events(inputs.events.dropna(subset=["user_id"]), "user_id")
    registered_at = add_seconds("createdate", -DATABASE_AHEAD_OF_APPS)
    return (
        first_logins.join(inputs.users, "user_id")
        .filter(days_between(registered_at, "install_time") > 0)
        .select("idfv", F.lit(True).alias("registered_before"))
    )


def installs_by_report_key(summary: DataFrame, inputs: Inputs) -> DataFrame:
    """Aggregate first-party devices and unattributed partner installs by report key and source.

    An organic device whose first user registered before the install day is not a new player, and
    is reported separately as a ``prior_registrant``.
    """
    devices = summary.join(_devices_of_prior_registrants(inputs), "idfv", "left")
    organic_reports = get_latest_reports(filter_valid_reports(inputs.installs)).filter(
        "NOT attributed"
    )
    partner_installs = organic_reports.select(
        "app_name",
        "platform",
        *alias_columns(network=F.lit(UNATTRIBUTED), install_day=day_of("install_date")),
    )
    user_type_rules = [
        (F.col("network") != UNATTRIBUTED, "attributed"),
        (F.col("registered_before"), "prior_registrant"),
    ]
    sources = {"device": devices, "partner": partner_installs}
    return (
        union_by_name(
            df.withColumn("source", F.lit(name)) for name, df in sources.items()
        )
        .groupBy(
            report_key().alias("report_key"),
            "source",
            first_match(user_type_rules, "new_unattributed").alias("existing_user"),
        )
        .agg(
            *alias_columns(
                installs=F.count("*"),
                day7_bookings=money_total("day7_bookings", dtype=FINE_MONEY),
                day30_bookings=money_total("day30_bookings", dtype=FINE_MONEY),
                day7_payers=total("day7_payer"),
                day7_retained=total("day7_retained"),
            )
        )
    )


def payer_retention(
    summary: DataFrame,
    active_period: Period = ALL_TIME,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute retention of devices that ever paid, for keys with a payer last active in a period."""
    return (
        summary.filter(F.col("todate_payer") == 1)
        .groupBy(report_key().alias("report_key"))
        .agg(
            *alias_columns(
                payers=F.count("*"),
                _changed=F.max(active_period.covers("last_active_day")),
            ),
            *(
                F.sum(f"day{n}_retained").alias(f"day{n}_payers_retained")
                for n in horizons
            ),
        )
        .filter("_changed")
        .drop("_changed")
    )


def predicted_value_by_report_key(devices: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate installs and their predicted purchase and ad revenue by report key."""
    latest_scores = latest_value_scores(scores, *PREDICTIONS.values()).filter(
        is_headline_horizon()
    )
    predictions = latest_scores.groupBy("idfv").agg(
        *(
            total("score", F.col("kind") == kind).alias(name)
            for name, kind in PREDICTIONS.items()
        )
    )
    return (
        devices.join(predictions, "idfv", "left")
        .groupBy(report_key().alias("report_key"))
        .agg(
            *alias_columns(
                installs=F.count("*"), scored_devices=F.count("predicted_revenue")
            ),
            *(total(name).alias(name) for name in PREDICTIONS),
        )
    )


def update_campaign_roas(ws: Workspace) -> DataFrame:
    """Rebuild the table of returns per campaign and install day."""
    return (
        ws.table("campaign_roas")
        .overwrite(return_by_campaign(get_current_earnings(ws)))
        .read()
    )


def update_install_rollup(
    ws: Workspace, earnings: DataFrame | None = None
) -> DataFrame:
    """Fully refresh the install rollup, dropping keys that no longer exist."""
    rollup = installs_by_report_key(earnings or get_current_earnings(ws), ws.inputs)
    return ws.table(INSTALLS_TABLE).overwrite(rollup).read()


def update_payer_retention(
    ws: Workspace,
    run_date: date,
    days: Period | None = None,
    earnings: DataFrame | None = None,
) -> DataFrame:
    """Upsert report keys with a payer last active in ``days`` (default: since the run date).

    A late attribution moves a payer to another key, so keys whose payer count has changed are
    recomputed too, and those left without payers are removed.
    """
    days = days or Period(run_date)
    table = ws.table(PAYERS_TABLE)
    payers = (earnings or get_current_earnings(ws)).filter(F.col("todate_payer") == 1)
    if days == ALL_TIME or not table.exists():
        return table.overwrite(payer_retention(payers, days)).read()
    payers = materialize(payers)
    active_rollup = payer_retention(payers, days)
    full_rollup = payer_retention(payers)
    existing = table.read()
    join_keys = ["report_key", "payers"]
    unchanged = existing.join(full_rollup, join_keys, "left_semi")
    changed = full_rollup.join(existing, join_keys, "left_anti")
    return table.overwrite(
        upsert(unchanged.union(changed), active_rollup, ["report_key"])
    ).read()


def update_predicted_value(
    ws: Workspace, devices: DataFrame | None = None
) -> DataFrame:
    """Fully refresh the predicted LTV rollup, dropping keys that no longer exist."""
    rollup = predicted_value_by_report_key(
        devices or current_attribution(ws), ws.inputs.scores
    )
    return ws.table(PREDICTIONS_TABLE).overwrite(rollup).read()


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installs, bookings, payers and retained devices per campaign and install day."""
    return update_campaign_roas(Workspace.scratch(spark, data_dir))


def install_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installs and early cohort metrics per report key, source and user type."""
    return update_install_rollup(Workspace.scratch(spark, data_dir))


def payer_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention of paying devices per report key."""
    return update_payer_retention(
        Workspace.scratch(spark, data_dir), RUN_DATE, ALL_TIME
    )


def predicted_ltv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted purchase and ad revenue of installs per report key."""
    return update_predicted_value(Workspace.scratch(spark, data_dir))
