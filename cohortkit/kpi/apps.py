"""Daily metrics per app and per product, stored in versioned history tables.

Late-arriving data changes past days, so each run appends its results as a new version. This
preserves what each report showed when it ran. Device counts come from stored bitmaps, so
only the first run scans all events.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.activity.bitmaps import (
    activity_counts,
    daily_bitmaps,
    update_activity_bitmaps,
)
from cohortkit.activity.events import PAYMENT_EVENTS, deduplicate_events
from cohortkit.activity.logins import login_channel
from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import alias_columns, null_to_zero
from cohortkit.functions.numbers import money_total, ratio
from cohortkit.functions.rules import look_up
from cohortkit.operators.calendar import count_active_members, calendar
from cohortkit.operators.joins import left_join_all
from cohortkit.operators.ranking import latest_per_key
from cohortkit.period import REPORTED, RUN_DATE, Period
from cohortkit.revenue.ledger import (
    fees,
    is_entry,
    is_winnings,
    ledger_day,
    winnings,
    with_channel,
)
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.tables import Table
from cohortkit.sources.workspace import Workspace

APP_HISTORY = "app_daily_metrics_history"
MONTH_DAYS = 30
LOOKBACK_DAYS = 7
RETENTION_DAYS = (1, 7, 30)
PRODUCTS = {"desktop": "web", "moweb": "web", "app": "app"}

_APP_DAY_KEY = ["app_name", "event_day"]
_PRODUCT_DAY_KEY = ["product", "event_day"]


def compute_app_metrics(events: DataFrame, days: Period) -> DataFrame:
    """Compute metrics per app and day from the full event history."""
    device_days = events.groupBy(*_APP_DAY_KEY, "idfv").agg(
        F.max(F.col("event_name").isin(*PAYMENT_EVENTS)).alias("paid")
    )
    has_device_id = F.col("idfv").isNotNull()
    days_since_install = F.when(has_device_id, F.datediff("event_day", "first_day"))
    activity = count_active_members(
        device_days,
        ["app_name"],
        "idfv",
        "event_day",
        days,
        MONTH_DAYS,
        installs=F.count_if(days_since_install == 0),
        payers=F.count_if(has_device_id & F.col("paid")),
        **{
            f"day{n}_retained": F.count_if(days_since_install == n)
            for n in RETENTION_DAYS
        },
    )
    return _finalize_app_metrics(activity, events, days)


def compute_metrics_from_bitmaps(ws: Workspace, days: Period) -> DataFrame:
    """Update the stored bitmaps and derive the same metrics as :func:`compute_app_metrics`."""
    arrival_cutoff = ws.inputs.arrived_before
    watermark = daily_bitmaps(ws).progress()
    if arrival_cutoff and watermark and watermark >= str(arrival_cutoff):
        # This is a historical rerun, and the bitmaps already include events past its cutoff.
        return compute_app_metrics(ws.inputs.events, days)
    update_activity_bitmaps(ws)
    cohort_period = days.widen(before=max(RETENTION_DAYS))
    activity = activity_counts(ws, cohort_period, MONTH_DAYS, RETENTION_DAYS)
    return _finalize_app_metrics(activity, ws.inputs.events, days)


def _finalize_app_metrics(
    activity: DataFrame, events: DataFrame, days: Period
) -> DataFrame:
    """Add bookings and cohort sizes. Day-N retention is reported N days after the install date."""
    app_window = Window.partitionBy("app_name").orderBy("event_day")
    cohort_sizes = {
        f"day{n}_installs": F.lag("installs", n, 0).over(app_window)
        for n in RETENTION_DAYS
    }
    bookings = (
        deduplicate_events(
            events.filter(days.covers("event_day")),
            PAYMENT_EVENTS,
            *_APP_DAY_KEY,
            "num_attr1",
        )
        .groupBy(*_APP_DAY_KEY)
        .agg(money_total("num_attr1").alias("bookings"))
    )
    activity = activity.withColumns(cohort_sizes).filter(days.covers("event_day"))
    return left_join_all(activity, [bookings], _APP_DAY_KEY).select(
        *_APP_DAY_KEY,
        *alias_columns(
            daily_active_users=F.col("active"),
            monthly_active_users=F.col("trailing_active"),
        ),
        "installs",
        "bookings",
        "payers",
        *(
            f"day{n}_{suffix}"
            for n in RETENTION_DAYS
            for suffix in ("installs", "retained")
        ),
    )


def compute_product_metrics(inputs: Inputs, days: Period) -> DataFrame:
    """Compute daily web and app metrics. They share tournaments, so both use one daily margin."""
    transactions = inputs.ledger.filter(
        (is_entry() | is_winnings()) & days.covers("trans_date")
    )
    ledger_totals = (
        with_channel(transactions, inputs.clients)
        .groupBy(look_up("channel", PRODUCTS).alias("product"), ledger_day())
        .agg(
            *alias_columns(cef=fees(), won=winnings()),
            F.count_distinct(F.when(is_entry(), F.col("user_id"))).alias("payers"),
        )
    )
    user_days = (
        inputs.logins.filter(days.widen(before=MONTH_DAYS).covers("activity_date"))
        .select(
            "user_id",
            *alias_columns(
                product=look_up(login_channel(), PRODUCTS),
                event_day=day_of("activity_date"),
            ),
        )
        .distinct()
    )
    activity = count_active_members(
        user_days, ["product"], "user_id", "event_day", days, MONTH_DAYS
    )
    products = F.explode(F.lit(sorted(set(PRODUCTS.values()))))
    date_spine = calendar(inputs.spark, days, "event_day").withColumn(
        "product", products
    )
    total_fees, total_winnings = (
        F.sum(name).over(Window.partitionBy("event_day")) for name in ("cef", "won")
    )
    return left_join_all(
        date_spine, [ledger_totals, activity], _PRODUCT_DAY_KEY
    ).select(
        *_PRODUCT_DAY_KEY,
        "cef",
        "payers",
        *alias_columns(
            bookings=null_to_zero(
                F.col("cef") * ratio(total_fees - total_winnings, total_fees)
            ),
            daily_active_users=F.col("active"),
            monthly_active_users=F.col("trailing_active"),
        ),
    )


def append_version(history: Table, df: DataFrame, run_date: date) -> Table:
    version_cols = alias_columns(
        version=F.lit(history.version() + 1),
        run_date=F.lit(run_date),
        stored_at=F.current_timestamp(),
    )
    return history.append(df.select("*", *version_cols))


def read_latest_version(history: Table, keys: list[str]) -> DataFrame:
    return latest_per_key(history.read(), keys, ["version"]).drop(
        "version", "run_date", "stored_at"
    )


def load_current_app_metrics(ws: Workspace, days: Period) -> DataFrame:
    """Return the latest stored metrics for ``days``, or recompute them if any day is missing."""
    history = ws.table(APP_HISTORY)
    if history.exists():
        stored_metrics = read_latest_version(history, _APP_DAY_KEY).filter(
            days.covers("event_day")
        )
        if (
            calendar(ws.spark, days, "event_day")
            .join(stored_metrics, "event_day", "left_anti")
            .isEmpty()
        ):
            return stored_metrics
    if daily_bitmaps(ws).exists():
        return compute_metrics_from_bitmaps(ws, days)
    return compute_app_metrics(ws.inputs.events, days)


def update_app_metrics(
    ws: Workspace, run_date: date, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """Append app metrics for the run date and lookback window; return the latest row per key."""
    metrics = compute_metrics_from_bitmaps(ws, Period.ending(run_date, days_back + 1))
    return read_latest_version(
        append_version(ws.table(APP_HISTORY), metrics, run_date), _APP_DAY_KEY
    )


def update_product_metrics(
    ws: Workspace, run_date: date, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """Append product metrics for the run date and lookback window; return the latest row per key."""
    metrics = compute_product_metrics(ws.inputs, Period.ending(run_date, days_back + 1))
    history = ws.table("allocated_daily_metrics_history")
    return read_latest_version(
        append_version(history, metrics, run_date), _PRODUCT_DAY_KEY
    )


def app_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active devices, installs, bookings and retention per app and day."""
    ws = Workspace.scratch(spark, data_dir)
    return update_app_metrics(ws, RUN_DATE, (RUN_DATE - REPORTED.first).days)


def allocated_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fees, bookings and active users for the cash business, split by web and app."""
    ws = Workspace.scratch(spark, data_dir)
    return update_product_metrics(ws, RUN_DATE, (RUN_DATE - REPORTED.first).days)
