"""Daily KPI report metrics, compared with prior weeks, the previous month and the budget."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns, null_to_zero
from cohortkit.functions.numbers import money, ratio, relative_change
from cohortkit.functions.rules import look_up
from cohortkit.ingest.budget import parse_budget
from cohortkit.kpi.ads import ad_revenue
from cohortkit.kpi.apps import RETENTION_DAYS, append_version, load_current_app_metrics
from cohortkit.operators.calendar import day_window, fill_missing_days
from cohortkit.operators.joins import left_join_all
from cohortkit.period import FIRST_DAY, RUN_DATE, Period, add_days
from cohortkit.sources.workspace import Workspace

STUDIOS = {"ARENA": "cash", "SPRINT": "cash"}
DEFAULT_STUDIO = "casual"
WEEKLY_LAG_DAYS = (7, 14, 21, 28)
# Days with four full weeks of history to compare against.
COMPARABLE_DAYS = Period(add_days(FIRST_DAY, max(WEEKLY_LAG_DAYS)), RUN_DATE)

ADDITIVE_METRICS = ("bookings", "daily_active_users", "installs", "payers")
RATE_METRICS = {
    "payer_rate": ("payers", "daily_active_users"),
    **{
        f"day{n}_retention": (f"day{n}_retained", f"day{n}_installs")
        for n in RETENTION_DAYS
    },
}

_UNIT_KEY = ["level", "name"]


def weekly_lags(column: str, *partition_cols: str) -> dict[int, Column]:
    """Return the column lagged by one to four weeks, keyed by the lag in days."""
    return {
        n: F.sum(column).over(day_window([*partition_cols], "event_day", -n, -n))
        for n in WEEKLY_LAG_DAYS
    }


def rollup_metrics(
    metrics: DataFrame, studios: Mapping[str, str] = STUDIOS
) -> DataFrame:
    """Sum all metrics per day at the app, studio and company levels."""
    name_by_level = {
        "app": F.col("app_name"),
        "studio": look_up("app_name", studios, DEFAULT_STUDIO),
        "total": F.lit("all"),
    }
    rollup_keys = [
        F.struct(*alias_columns(level=F.lit(level), name=name))
        for level, name in name_by_level.items()
    ]
    metric_cols = [
        name for name in metrics.columns if name not in ("app_name", "event_day")
    ]
    return (
        metrics.select("*", F.inline(F.array(*rollup_keys)))
        .groupBy(*_UNIT_KEY, "event_day")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def _build_comparison_rows(
    rollup_df: DataFrame, days: Period, comparisons: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Unpivot (current value, baseline) pairs into one row per reporting unit, day and metric."""
    keys = ["report_date", *_UNIT_KEY]
    wide_df = rollup_df.select(
        F.col("event_day").alias("report_date"),
        *_UNIT_KEY,
        *(value.alias(f"{metric}_now") for metric, (value, _) in comparisons.items()),
        *(
            baseline.alias(f"{metric}_before")
            for metric, (_, baseline) in comparisons.items()
        ),
    )

    def build_metric_struct(metric: str) -> Column:
        current = F.col(f"{metric}_now")
        baseline = F.col(f"{metric}_before")
        value_cols = alias_columns(
            current_value=current.cast("double"), baseline=baseline.cast("double")
        )
        return F.struct(
            *value_cols, relative_change(current, baseline).alias("delta")
        ).alias(metric)

    return (
        wide_df.filter(days.covers("report_date"))
        .unpivot(
            keys,
            [build_metric_struct(metric) for metric in comparisons],
            "metric",
            "figures",
        )
        .select(*keys, "metric", "figures.*")
    )


def compare_to_weekday_baseline(rollup_df: DataFrame, days: Period) -> DataFrame:
    """Compare each day with the same-weekday average of the previous four weeks.

    Rolling 7-day ARPDAU is compared week over week instead.
    """

    def compute_rolling_arpdau(lag_days: int) -> Column:
        window = day_window(_UNIT_KEY, "event_day", -lag_days - 6, -lag_days)
        return null_to_zero(
            ratio(
                F.sum("bookings").over(window), F.sum("daily_active_users").over(window)
            )
        )

    comparisons = {
        metric: (
            F.col(metric),
            sum(weekly_lags(metric, *_UNIT_KEY).values()) / len(WEEKLY_LAG_DAYS),
        )
        for metric in ADDITIVE_METRICS
    }
    return _build_comparison_rows(
        rollup_df,
        days,
        {
            **comparisons,
            "rolling_arpdau": (compute_rolling_arpdau(0), compute_rolling_arpdau(7)),
        },
    )


def compare_rates_to_baseline(rollup_df: DataFrame, days: Period) -> DataFrame:
    """Compare payer and retention rates with the pooled same-weekday rate of four prior weeks."""

    def sum_weekly_lags(column: str) -> Column:
        return sum(weekly_lags(column, *_UNIT_KEY).values())

    comparisons = {
        metric: (
            null_to_zero(ratio(num, denom)),
            null_to_zero(ratio(sum_weekly_lags(num), sum_weekly_lags(denom))),
        )
        for metric, (num, denom) in RATE_METRICS.items()
    }
    return _build_comparison_rows(rollup_df, days, comparisons)


def compare_month_to_date(
    daily_df: DataFrame,
    budget: DataFrame,
    days: Period,
    value_col: str,
    forecast_col: str,
) -> DataFrame:
    """Compare each app's month-to-date daily average with last month's average and the budget."""
    join_keys = ["app_name", "event_day"]
    daily_budget = budget.groupBy(*join_keys).agg(F.sum(forecast_col).alias("planned"))
    month_index = F.year("event_day") * 12 + F.month("event_day")
    mtd_window = Window.partitionBy("app_name", month_index).orderBy("event_day")
    last_month_window = (
        Window.partitionBy("app_name").orderBy(month_index).rangeBetween(-1, -1)
    )
    days_elapsed = F.dayofmonth("event_day")
    days_last_month = F.dayofmonth(F.trunc("event_day", "month") - 1)
    mtd_col = f"mtd_{value_col}"
    previous_col = f"previous_{value_col}"
    daily_averages = {
        mtd_col: ratio(null_to_zero(F.sum(value_col).over(mtd_window)), days_elapsed),
        previous_col: ratio(
            null_to_zero(F.sum(value_col).over(last_month_window)), days_last_month
        ),
        "mtd_budget": ratio(F.sum("planned").over(mtd_window), days_elapsed),
    }
    return (
        left_join_all(daily_df, [daily_budget], join_keys)
        .withColumns(daily_averages)
        .filter(days.covers("event_day"))
        .select(
            "app_name",
            F.col("event_day").alias("report_date"),
            mtd_col,
            previous_col,
            relative_change(mtd_col, previous_col).alias("delta"),
            "mtd_budget",
            relative_change(mtd_col, "mtd_budget").alias("pct_to_budget"),
        )
    )


def load_metrics_with_lookback(ws: Workspace, days: Period) -> DataFrame:
    return load_current_app_metrics(ws, days.widen(before=max(WEEKLY_LAG_DAYS)))


def build_weekly_history(metrics: DataFrame, days: Period) -> DataFrame:
    """Return daily bookings per app with the same-weekday values of the previous four weeks."""
    lagged_bookings = weekly_lags("bookings", "app_name")
    return metrics.select(
        "app_name",
        F.col("event_day").alias("report_date"),
        "bookings",
        *(
            money(value).alias(f"bookings_{n}_days_ago")
            for n, value in lagged_bookings.items()
        ),
    ).filter(days.covers("report_date"))


def _publish(
    ws: Workspace, table_name: str, report_df: DataFrame, run_date: date
) -> DataFrame:
    """Append a report section to its history table and read back the new version."""
    table = append_version(ws.table(table_name), report_df, run_date)
    return (
        table.read()
        .filter(F.col("version") == table.version())
        .select(*report_df.columns)
    )


def update_weekday_report(
    ws: Workspace,
    run_date: date,
    days: Period | None = None,
    studios: Mapping[str, str] = STUDIOS,
) -> DataFrame:
    """Append the weekday report for ``days`` (default: the run date) to the report history."""
    days = days or Period.day(run_date)
    report_df = compare_to_weekday_baseline(
        rollup_metrics(load_metrics_with_lookback(ws, days), studios), days
    )
    return _publish(ws, "kpi_report_history", report_df, run_date)


def update_rate_report(
    ws: Workspace,
    run_date: date,
    days: Period | None = None,
    studios: Mapping[str, str] = STUDIOS,
) -> DataFrame:
    """Append the payer and retention rates for ``days`` (default: the run date)."""
    days = days or Period.day(run_date)
    report_df = compare_rates_to_baseline(
        rollup_metrics(load_metrics_with_lookback(ws, days), studios), days
    )
    return _publish(ws, "kpi_rate_history", report_df, run_date)


def update_weekly_history(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Append the five-week bookings history for ``days`` (default: the run date)."""
    days = days or Period.day(run_date)
    report_df = build_weekly_history(load_metrics_with_lookback(ws, days), days)
    return _publish(ws, "kpi_weekly_history", report_df, run_date)


def update_month_to_date(ws: Workspace, run_date: date) -> DataFrame:
    """Append month-to-date bookings for each day of the month through the run date."""
    days = Period(run_date.replace(day=1), run_date)
    budget = parse_budget(ws.inputs.feed("budget"))
    metrics = load_current_app_metrics(ws, days.widen(before=31))
    report_df = compare_month_to_date(metrics, budget, days, "bookings", "forecast_iap")
    return _publish(ws, "bookings_to_date_history", report_df, run_date)


def update_ads_to_date(ws: Workspace, run_date: date) -> DataFrame:
    """Append month-to-date ad revenue for each day of the month through the run date."""
    days = Period(run_date.replace(day=1), run_date)
    budget = parse_budget(ws.inputs.feed("budget"))
    events = ws.inputs.events.filter(days.widen(before=31).covers("event_day"))
    revenue_df = (
        ad_revenue(events)
        .groupBy("app_name", "event_day")
        .agg(F.sum("revenue").alias("revenue"))
    )
    daily_df = fill_missing_days(revenue_df, ["app_name"], "event_day", days)
    report_df = compare_month_to_date(daily_df, budget, days, "revenue", "forecast_ad")
    return _publish(ws, "ad_revenue_to_date_history", report_df, run_date)


def kpi_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app, studio and company KPIs compared with their four-week same-weekday baseline."""
    return update_weekday_report(
        Workspace.scratch(spark, data_dir), RUN_DATE, COMPARABLE_DAYS
    )


def kpi_rate_report(
    spark: SparkSession, data_dir: str, days: Period = COMPARABLE_DAYS
) -> DataFrame:
    """Return payer and retention rates per app, studio and company with four-week baselines."""
    return update_rate_report(Workspace.scratch(spark, data_dir), RUN_DATE, days)


def kpi_weekly_history(
    spark: SparkSession, data_dir: str, days: Period = COMPARABLE_DAYS
) -> DataFrame:
    """Return daily bookings per app with the same-weekday values of the previous four weeks."""
    return update_weekly_history(Workspace.scratch(spark, data_dir), RUN_DATE, days)


def kpi_month_to_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return month-to-date bookings per app for each day of the month through the run date."""
    return update_month_to_date(Workspace.scratch(spark, data_dir), run_date)


def ad_revenue_month_to_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return month-to-date ad revenue per ad-serving app for each day through the run date."""
    return update_ads_to_date(Workspace.scratch(spark, data_dir), run_date)
