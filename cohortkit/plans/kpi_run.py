"""Daily KPI report pipeline, from raw inputs to published rows.

Each stage writes its table and then a success marker under ``runs/kpi_report/<days>/<number>``.
An interrupted run resumes at the first stage without a marker; otherwise a new run starts.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.acquisition.networks import clean_app
from cohortkit.acquisition.spend import CPI_TABLE, update_daily_cpi
from cohortkit.activity.first_events import update_first_events
from cohortkit.functions.columns import alias_columns, null_to_zero
from cohortkit.functions.numbers import FINE_MONEY, money_total, ratio
from cohortkit.kpi import ads
from cohortkit.kpi.annotations import get_display_notes, update_notes
from cohortkit.kpi.apps import (
    append_version,
    load_current_app_metrics,
    read_latest_version,
    update_app_metrics,
)
from cohortkit.kpi.report import WEEKLY_LAG_DAYS, weekly_lags
from cohortkit.operators.joins import left_join_all
from cohortkit.period import Period
from cohortkit.quality.probes import (
    enforce_checks,
    check_day_present,
    check_no_violations,
    report,
)
from cohortkit.quality.publishing import EXEMPT_APPS, EXEMPT_METRICS, find_metric_drops
from cohortkit.sources.workspace import Workspace

log = logging.getLogger(__name__)

HISTORY_TABLE = "daily_report_history"
_APP_DAY_KEYS = ["app_name", "event_day"]


def _with_comparison_days(period: Period) -> Period:
    return period.widen(before=max(WEEKLY_LAG_DAYS))


def build_daily_report(ws: Workspace, period: Period) -> DataFrame:
    """Build one row per day and app from stored tables. Missing ad revenue or spend counts as 0."""
    metrics_df = load_current_app_metrics(ws, _with_comparison_days(period))
    ad_revenue = ws.table(ads.TABLE).read().groupBy(*_APP_DAY_KEYS)
    ad_revenue = ad_revenue.agg(
        money_total("revenue", dtype=FINE_MONEY).alias("ad_revenue")
    )
    costs_df = ws.table(CPI_TABLE).read().withColumnRenamed("installs", "paid_installs")
    kpis_df = left_join_all(metrics_df, [ad_revenue], _APP_DAY_KEYS).withColumn(
        "app_clean", clean_app("app_name")
    )
    notes_df = (
        get_display_notes(ws)
        .filter(F.col("level") == "app")
        .select("name", "report_date", "kind")
    )
    drops_df = find_metric_drops(
        metrics_df, period, EXEMPT_METRICS, EXEMPT_APPS
    ).filter("blocking")

    def sum_weekly_lags(col_name: str) -> Column:
        return sum(weekly_lags(col_name, "app_name").values())

    return (
        left_join_all(kpis_df, [costs_df], ["app_clean", "event_day"])
        .join(notes_df.toDF(*_APP_DAY_KEYS, "note_kind"), _APP_DAY_KEYS, "left")
        .join(drops_df.select("event_day", "blocking").distinct(), "event_day", "left")
        .select(
            F.col("event_day").alias("report_date"),
            "app_name",
            "bookings",
            "daily_active_users",
            "installs",
            "payers",
            "ad_revenue",
            *alias_columns(
                ad_revenue_baseline=ratio(
                    sum_weekly_lags("ad_revenue"), F.lit(len(WEEKLY_LAG_DAYS))
                ),
                cpi=F.col("cpi"),
                cpi_baseline=null_to_zero(
                    ratio(*map(sum_weekly_lags, ("cost", "paid_installs")))
                ),
                note_kind=F.col("note_kind"),
                quality_passed=F.col("blocking").isNull(),
            ),
        )
        .filter(period.covers("report_date"))
    )


def _build_stages(ws: Workspace, period: Period) -> dict[str, Callable[[], object]]:
    input_period = _with_comparison_days(period)
    end_date = period.last
    return {
        "metrics": lambda: update_app_metrics(
            ws, end_date, (end_date - input_period.first).days
        ),
        "ad_revenue": lambda: ads.update_ad_revenue(ws, end_date, input_period),
        "first_events": lambda: update_first_events(ws),
        "cost_per_install": lambda: update_daily_cpi(ws, end_date, input_period),
        "notes": lambda: update_notes(ws, end_date, period),
        "report": lambda: append_version(
            ws.table(HISTORY_TABLE), build_daily_report(ws, period), end_date
        ),
    }


def run_kpi_report(
    ws: Workspace, run_date: date, first_date: date | None = None
) -> DataFrame:
    """Publish the daily report for the run date, optionally backfilling from ``first_date``.

    Only missing events block the run. Missing ad revenue, missing spend and failed quality checks
    are reported, but the rows are still published. Returns the latest version of each day's report.
    """
    period = Period(first_date or run_date, run_date)
    enforce_checks(
        ws, check_day_present("events", ws.inputs.events, "event_day", run_date)
    )
    runs_dir = ws.output / "runs" / "kpi_report" / str(period)
    stages = _build_stages(ws, period)
    marker_dir = runs_dir / str(len(runs_dir.glob("*/report")) + 1)
    for name, run_stage in stages.items():
        if not (marker_dir / name).exists():
            log.info("Report of %s: %s", period, name)
            run_stage()
            (marker_dir / name).create_text("")

    published_df = read_latest_version(
        ws.table(HISTORY_TABLE), ["report_date", "app_name"]
    )
    quality_failed = (F.col("report_date") == run_date) & ~F.col("quality_passed")
    report(
        check_day_present(
            "ad revenue", ws.table(ads.TABLE).read(), "event_day", run_date
        ),
        check_day_present(
            "spend on installs", ws.table(CPI_TABLE).read(), "event_day", run_date
        ),
        check_no_violations(
            f"quality of the report on {run_date}", published_df.filter(quality_failed)
        ),
    )
    return published_df
