"""Ad spend by report key and install cohort, and cost per install."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.attribution import current_attribution, fresh_attribution
from cohortkit.acquisition.networks import (
    UNATTRIBUTED,
    clean_app,
    clean_network,
    clean_platform,
    report_key,
)
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import money_total, ratio
from cohortkit.ingest.spend import (
    load_current_spend,
    get_latest_report_lines,
    cast_spend_columns,
)
from cohortkit.period import ALL_TIME, RUN_DATE, Period, add_days
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

ROLLUP_TABLE = "spend_rollup"
CPI_TABLE = "daily_cpi"
DELIVERY_LOOK_BACK_DAYS = 2
# Networks whose install and spend reports use the same ad group identifiers.
AD_GROUP_NETWORKS = ("DUNEMARKSEARCH", "CLIPWAVE")

_COUNTS = {
    "impressions": "adn_impressions",
    "ad_clicks": "adn_clicks",
    "reported_installs": "adn_installs",
}


def _spend_totals() -> list[Column]:
    return [
        money_total("cost").alias("cost"),
        *(F.sum(name).alias(name) for name in _COUNTS),
    ]


def _with_report_key(spend: DataFrame, *extra_cols: str) -> DataFrame:
    """Pre-aggregate spend by day and raw labels, then add a clean ``network`` and ``report_key``."""
    return (
        spend.groupBy("start_date", "app", "source", "platform", *extra_cols)
        .agg(
            *alias_columns(
                cost=money_total("adn_cost"), updated_at=F.max("updated_at")
            ),
            *(F.sum(source_col).alias(name) for name, source_col in _COUNTS.items()),
        )
        .withColumn("network", clean_network("source"))
        .withColumn("report_key", report_key("app", "start_date"))
    )


def spend_by_report_key(spend: DataFrame) -> DataFrame:
    """Aggregate spend by report key."""
    dimensions = alias_columns(
        app_clean=clean_app("app"),
        network=F.col("network"),
        platform_clean=clean_platform("platform"),
    )
    return (
        _with_report_key(spend)
        .groupBy("report_key", *dimensions, "start_date")
        .agg(*_spend_totals())
    )


def cost_per_install(devices: DataFrame, spend_rollup: DataFrame) -> DataFrame:
    """Compute CPI per app and day from report keys that have both paid installs and spend."""
    paid_installs = devices.filter(F.col("network") != UNATTRIBUTED)
    return (
        paid_installs.groupBy(report_key().alias("report_key"))
        .count()
        .join(spend_rollup, "report_key")
        .groupBy("app_clean", F.col("start_date").alias("event_day"))
        .agg(*alias_columns(installs=F.sum("count"), cost=money_total("cost")))
        .withColumn("cpi", ratio("cost", "installs"))
    )


def spend_by_cohort(
    devices: DataFrame,
    spend: DataFrame,
    ad_group_networks: Sequence[str] = AD_GROUP_NETWORKS,
) -> DataFrame:
    """Join install cohorts to spend, on ad group for the listed networks, otherwise on report key.

    The network determines the join key on both sides, so a single join handles both cases and no
    spend row can be matched twice.
    """
    by_ad_group = F.col("network").isin(*ad_group_networks)

    def build_spend_key(ad_group_col: str, fallback_key: Column) -> Column:
        ad_group_key = F.coalesce(ad_group_col, F.lit(""))
        return (
            F.when(by_ad_group, ad_group_key).otherwise(fallback_key).alias("spend_key")
        )

    cohorts = devices.groupBy(
        "network", "install_day", build_spend_key("request_adgroup", report_key())
    )
    ad_group_col = "adn_sub_campaign_id"
    costs = (
        _with_report_key(spend, ad_group_col)
        .filter(F.col(ad_group_col).isNotNull() | ~by_ad_group)
        .withColumnRenamed("start_date", "install_day")
        .groupBy(
            "network", "install_day", build_spend_key(ad_group_col, F.col("report_key"))
        )
        .agg(*_spend_totals())
    )
    join_keys = ["network", "install_day", "spend_key"]
    route = F.when(by_ad_group, "ad_group").otherwise("report_key").alias("route")
    return (
        cohorts.agg(F.count("*").alias("installs"))
        .join(costs, join_keys, "left")
        .select(*join_keys, route, "installs", "cost", "ad_clicks", "impressions")
    )


def update_spend_rollup(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute keys with spend reports delivered in ``days`` (default: a two-day lookback).

    A delivery replaces a full day of spend, so that day's keys missing from it are removed.
    """
    days = days or Period(add_days(run_date, -DELIVERY_LOOK_BACK_DAYS))
    table = ws.table(ROLLUP_TABLE, month_of="start_date")
    if days == ALL_TIME:
        return table.overwrite(spend_by_report_key(load_current_spend(ws))).read()
    delivered_reports = ws.inputs.spend_reports.filter(days.covers("updated_at"))
    # Safe to broadcast: one row per calendar day, regardless of report size.
    spend_days = F.broadcast(
        materialize(delivered_reports.select("start_date").distinct())
    )
    updates = spend_by_report_key(
        load_current_spend(ws).join(spend_days, "start_date", "left_semi")
    )
    affected_partitions = table.partitions_of(spend_days)
    unchanged = table.read_like(updates, affected_partitions).join(
        spend_days, "start_date", "left_anti"
    )
    return table.replace(updates.unionByName(unchanged), affected_partitions).read()


def build_cpi(ws: Workspace) -> DataFrame:
    rollup = ws.table(ROLLUP_TABLE).read_or(
        lambda: spend_by_report_key(load_current_spend(ws))
    )
    return cost_per_install(current_attribution(ws), rollup)


def update_daily_cpi(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute cost per install for ``days`` (default: the run date).

    Recomputes from raw inputs, since the stored spend and attribution tables may be stale.
    """
    inputs = ws.inputs
    days = days or Period.day(run_date)
    spend = cast_spend_columns(
        get_latest_report_lines(inputs.spend_reports.filter(days.covers("start_date")))
    )
    devices = fresh_attribution(ws).filter(days.covers("install_day"))
    costs = cost_per_install(devices, spend_by_report_key(spend))
    return ws.table(CPI_TABLE).replace_days(costs, "event_day", days).read()


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad spend per app, network, platform and day."""
    return update_spend_rollup(Workspace.scratch(spark, data_dir), RUN_DATE, ALL_TIME)


def daily_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid installs, cost and CPI per app and day."""
    return update_daily_cpi(Workspace.scratch(spark, data_dir), RUN_DATE, ALL_TIME)


def acquisition_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every install cohort with its acquisition spend."""
    ws = Workspace.scratch(spark, data_dir)
    return spend_by_cohort(current_attribution(ws), load_current_spend(ws))
