"""Cost per install and return on ad spend, from the four tables that share the report key."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition import rollups, spend, summary
from cohortkit.acquisition.networks import parse_report_key_date
from cohortkit.acquisition.sources import CohortSources
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import FINE_MONEY, money_total, ratio, total
from cohortkit.ingest.spend import TABLE as SPEND_TABLE
from cohortkit.operators.joins import union_by_name
from cohortkit.period import ALL_TIME, RUN_DATE, add_days
from cohortkit.quality.probes import (
    enforce_checks,
    check_day_present,
    check_stored_tables_have_day,
)
from cohortkit.session import run_concurrently
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace


def return_on_spend(ws: Workspace) -> DataFrame:
    """Compute CPI and ROAS for every report key in the four rollup tables. Ratios require a cost.

    The partner's organic installs duplicate our own devices, so only their keys are included.
    """
    installs = ws.table(rollups.INSTALLS_TABLE).read()
    is_first_party = F.col("source") == "device"
    combined = union_by_name(
        [
            installs.filter(is_first_party),
            installs.filter(~is_first_party).select("report_key"),
            ws.table(rollups.PAYERS_TABLE).read(),
            ws.table(rollups.PREDICTIONS_TABLE).read().drop("installs"),
            ws.table(spend.ROLLUP_TABLE).read(),
        ]
    )
    booking_cols = ["day7_bookings", "day30_bookings"]
    prediction_cols = rollups.PREDICTIONS
    totals = combined.groupBy("report_key").agg(
        total("installs").alias("installs"),
        *(money_total(name, dtype=FINE_MONEY).alias(name) for name in booking_cols),
        *(
            total(name).alias(name)
            for name in ["payers", "day7_payers_retained", *prediction_cols]
        ),
        F.max("cost").alias("cost"),
    )
    ratios = alias_columns(
        cpi=ratio("cost", "installs"),
        day7_roas=ratio("day7_bookings", "cost"),
        day30_roas=ratio("day30_bookings", "cost"),
        predicted_roas=ratio(sum(map(F.col, prediction_cols)), "cost"),
    )
    return totals.select("*", *ratios)


def update_return_report(ws: Workspace, run_date: date) -> DataFrame:
    """Fully refresh the four rollup tables and publish the return on ad spend report.

    Late installs, bookings, scores and spend can change any key, so every key is recomputed.
    """
    sources = CohortSources(ws)
    summary_checks = check_stored_tables_have_day(
        ws, {summary.TABLE: "install_day"}, run_date
    )
    spend_checks = check_stored_tables_have_day(
        ws, {SPEND_TABLE: "start_date"}, run_date
    )
    enforce_checks(ws, *(summary_checks or sources.verdicts(run_date)), *spend_checks)
    earnings = ws.table(summary.TABLE).read_or(
        lambda: materialize(summary.build_earnings(sources))
    )
    installs, _, predictions, costs = run_concurrently(
        ws.spark,
        lambda: rollups.update_install_rollup(ws, earnings),
        lambda: rollups.update_payer_retention(ws, run_date, ALL_TIME, earnings),
        lambda: rollups.update_predicted_value(ws, earnings),
        lambda: spend.update_spend_rollup(ws, run_date, ALL_TIME),
    )
    # Skip the freshness check on the payer rollup: a day's installs may have no payers yet.
    outputs = {"installs": installs, "predictions": predictions, "spend": costs}
    with_day = {
        name: df.withColumn("day", parse_report_key_date())
        for name, df in outputs.items()
    }
    enforce_checks(
        ws,
        *(
            check_day_present(f"{name} by key", df, "day", run_date)
            for name, df in with_day.items()
        ),
    )
    return ws.table("acquisition_returns").overwrite(return_on_spend(ws)).read()


def acquisition_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPI and ROAS per report key after a run as of two weeks ago and a catch-up run."""
    ws = Workspace.scratch(spark, data_dir)
    as_of_date = add_days(RUN_DATE, -14)
    update_return_report(ws.as_of(as_of_date), add_days(as_of_date, -1))
    return update_return_report(ws, RUN_DATE)
