"""Data quality checks on the daily report's metrics, run before publishing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import money
from cohortkit.ingest.budget import parse_budget
from cohortkit.kpi.apps import load_current_app_metrics
from cohortkit.operators.calendar import calendar, day_window, explode_days
from cohortkit.operators.joins import left_join_all
from cohortkit.operators.statistics import summary_statistics
from cohortkit.period import FIRST_DAY, RUN_DATE, Period, add_days
from cohortkit.quality.probes import enforce_daily_check
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.workspace import Workspace

WATCHED_METRICS = (
    "bookings",
    "daily_active_users",
    "installs",
    "payers",
    "day7_retained",
    "day30_retained",
)
# These are based on so few devices that a zero does not indicate missing data.
EXEMPT_METRICS = ("day7_retained", "day30_retained")
EXEMPT_APPS = ("SPRINT",)
FORECAST_DAYS_AHEAD = 7


def find_metric_drops(
    metrics_df: DataFrame,
    days: Period,
    exempt_metrics: Sequence[str],
    exempt_apps: Sequence[str],
) -> DataFrame:
    """Return metrics that dropped to zero day over day, flagging those that block the report."""
    keys = ["app_name", "event_day"]
    prior_day_window = day_window(["app_name", "metric"], "event_day", -1, -1)
    is_exempt = F.col("metric").isin(*exempt_metrics) | F.col("app_name").isin(
        *exempt_apps
    )
    return (
        metrics_df.unpivot(
            keys,
            [money(name).alias(name) for name in WATCHED_METRICS],
            "metric",
            "value",
        )
        .withColumn("yesterday_value", F.max("value").over(prior_day_window))
        .filter(
            days.covers("event_day")
            & (F.col("value") == 0)
            & (F.col("yesterday_value") > 0)
        )
        .select(*keys, "metric", "yesterday_value", (~is_exempt).alias("blocking"))
    )


def find_forecast_gaps(
    apps_df: DataFrame, budget_df: DataFrame, run_dates: Period, days_ahead: int
) -> DataFrame:
    """Count, per run date, the app-days in the forecast horizon that lack either forecast."""
    join_keys = ["app_name", "event_day"]
    complete_df = (
        budget_df.dropna()
        .select(*join_keys)
        .distinct()
        .withColumn("complete", F.lit(True))
    )
    missing_day = F.when(F.col("complete").isNull(), F.col("event_day"))
    gap_stats_df = (
        apps_df.withColumn("run_date", explode_days(run_dates))
        .withColumn(
            "event_day",
            F.explode(F.sequence("run_date", F.col("run_date") + days_ahead)),
        )
        .join(complete_df, join_keys, "left")
        .groupBy("run_date")
        .agg(
            *alias_columns(
                expected=F.count("*"),
                missing=F.count(missing_day),
                first_missing_day=F.min(missing_day),
            )
        )
    )
    gaps_df = left_join_all(
        calendar(apps_df.sparkSession, run_dates, "run_date"),
        [gap_stats_df],
        ["run_date"],
    )
    return gaps_df.withColumn("valid", F.col("missing") == 0)


def check_metric_drops(
    ws: Workspace,
    run_date: date,
    days: Period | None = None,
    exempt_metrics: Sequence[str] = EXEMPT_METRICS,
    exempt_apps: Sequence[str] = EXEMPT_APPS,
) -> DataFrame:
    """Check that no metric dropped to zero on the run date, unless it is exempt."""
    days = days or Period.day(run_date)
    metrics_df = load_current_app_metrics(ws, days.widen(before=1))
    drops_df = find_metric_drops(metrics_df, days, exempt_metrics, exempt_apps)
    return enforce_daily_check(
        ws, "metric drops", drops_df, run_date, failed=F.col("blocking")
    )


def check_forecasts(
    ws: Workspace,
    run_date: date,
    days: Period | None = None,
    days_ahead: int = FORECAST_DAYS_AHEAD,
) -> DataFrame:
    """Check that every app has both forecasts for the run date and the next ``days_ahead`` days."""
    apps_df = ws.inputs.events.select("app_name").distinct()
    budget_df = parse_budget(ws.inputs.feed("budget"))
    gaps_df = find_forecast_gaps(
        apps_df, budget_df, days or Period.day(run_date), days_ahead
    )
    return enforce_daily_check(
        ws, "forecasts", gaps_df, run_date, failed=~F.col("valid"), day="run_date"
    )


def metric_drop_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every metric that was positive on one day and zero on the next."""
    days = Period(add_days(FIRST_DAY, 1), RUN_DATE)
    return check_metric_drops(Workspace.scratch(spark, data_dir), RUN_DATE, days)


def forecast_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the week-ahead budget for each day of the month to date."""
    days = Period(RUN_DATE.replace(day=1), RUN_DATE)
    return check_forecasts(Workspace.scratch(spark, data_dir), RUN_DATE, days)


def ledger_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics of ledger amounts per transaction type."""
    stats_df = summary_statistics(
        Inputs(spark, data_dir).ledger, ["trans_type"], "amount"
    )
    amount_cols = {name: money(name) for name in ("total", "min", "max")}
    return stats_df.withColumns(amount_cols).withColumnsRenamed(
        {name: f"{name}_amount" for name in ("mean", "min", "median", "max", "stddev")}
    )
