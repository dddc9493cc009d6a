"""Cohort metrics for casual apps, which have no accounts and monetize through in-app purchases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.acquisition.installs import RANKED_TABLE, get_winning_attributions
from cohortkit.acquisition.networks import UNATTRIBUTED
from cohortkit.activity.events import deduplicate_events
from cohortkit.functions.clock import day_of, days_between
from cohortkit.functions.columns import flag, alias_columns
from cohortkit.functions.numbers import money_total
from cohortkit.operators.cohorts import cumulative_day_n_aggs, exact_day_n_aggs
from cohortkit.operators.joins import union_by_name
from cohortkit.period import RUN_DATE
from cohortkit.quality.probes import (
    enforce_checks,
    check_day_present,
    check_stored_tables_have_day,
)
from cohortkit.sources.workspace import Workspace

CASH_APPS = ("ARENA", "SPRINT")
HORIZONS = (1, 2, 3, 7, 14, 30, 60, 90, 180, 360, 540)

_PHONE_KEY = ["app_name", "synthetic_id"]


def _aggregate_daily_phone_activity(events: DataFrame) -> DataFrame:
    """Aggregate by app, phone and day: one activity row per country, plus a purchase row if any.

    Country is a grouping key because ``max`` on a string column would make Spark sort all events.
    """
    day_key = [*_PHONE_KEY, "event_day"]
    country = F.nullif("country", F.lit("NULL")).alias("country")
    activity = events.groupBy(*day_key, country).agg(
        F.min("event_time").alias("first_event")
    )
    purchases = deduplicate_events(
        events, ["iapPurchase"], *day_key, "event_time", "num_attr1"
    ).groupBy(*day_key)
    time_aggs = alias_columns(
        first_purchase=F.min("event_time"), last_purchase=F.max("event_time")
    )
    return union_by_name(
        [
            activity,
            purchases.agg(*time_aggs, money_total("num_attr1").alias("bookings")),
        ]
    )


def purchase_cohorts(
    events: DataFrame, attributions: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Return cohort metrics for each app and phone that has events or a winning attribution.

    ``attributions`` must include a ``country_code`` column.
    """
    first_event = F.min("first_event").over(Window.partitionBy(*_PHONE_KEY))
    cohort_key = [
        *_PHONE_KEY,
        "install_time",
        day_of("install_time").alias("install_day"),
    ]
    network = F.coalesce("network_name", F.lit(UNATTRIBUTED.lower())).alias(
        "network_name"
    )
    has_purchase = F.col("first_purchase").isNotNull()
    return (
        _aggregate_daily_phone_activity(events.dropna(subset=["synthetic_id"]))
        .withColumn("first_event", first_event)
        .join(attributions, _PHONE_KEY, "full")
        .withColumn("install_time", F.coalesce("first_event", "install_date"))
        .withColumn("age", days_between("install_time", "event_day"))
        .groupBy(*cohort_key, network, "campaign_id")
        .agg(
            *alias_columns(
                country=F.coalesce(F.max("country_code"), F.max("country")),
                first_purchase=F.min("first_purchase"),
                last_purchase=F.max("last_purchase"),
                last_active_day=F.max("event_day"),
                todate_bookings=money_total("bookings"),
            ),
            *cumulative_day_n_aggs(
                "bookings",
                lambda in_horizon: money_total("bookings", in_horizon),
                horizons,
            ),
            *cumulative_day_n_aggs(
                "payer",
                lambda in_horizon: F.max(flag(in_horizon & has_purchase)),
                horizons,
            ),
            *exact_day_n_aggs("retained", lambda on_day: F.max(flag(on_day)), horizons),
        )
    )


def update_casual_cohorts(
    ws: Workspace, run_date: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Check that events and installs cover the run date, then rebuild the casual cohort table."""
    is_casual = ~F.col("app_name").isin(*CASH_APPS)
    events = ws.inputs.events.filter(is_casual)
    installs = ws.inputs.installs.filter(is_casual)
    enforce_checks(
        ws,
        check_day_present("casual events", events, "event_day", run_date),
        check_day_present("casual installs", installs, "install_date", run_date),
        *check_stored_tables_have_day(ws, {RANKED_TABLE: "install_date"}, run_date),
    )
    attributions = get_winning_attributions(ws).join(
        installs.select("load_id", "country_code"), "load_id"
    )
    cohorts = purchase_cohorts(events, attributions, horizons)
    return ws.table("casual_purchase_cohorts").overwrite(cohorts).read()


def casual_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning attribution, purchases and retention per casual app and phone."""
    return update_casual_cohorts(Workspace.scratch(spark, data_dir), RUN_DATE)
