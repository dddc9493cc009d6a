"""Daily KPIs for the cash tournament business, overall and per channel.

Each source is pre-aggregated to one row per user and day, so distinct user counts become plain
counts. This avoids the row expansion caused by multiple distinct counts in one aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.logins import first_logins, login_channel, registration_time
from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import ColumnOrName, alias_columns
from cohortkit.functions.numbers import money, money_total, ratio
from cohortkit.operators.calendar import calendar
from cohortkit.operators.joins import left_join_all
from cohortkit.period import REPORTED, RUN_DATE, Period
from cohortkit.quality.probes import enforce_checks, check_day_present
from cohortkit.revenue.ledger import (
    CHANNELS,
    fees,
    get_first_deposits,
    is_deposit,
    is_entry,
    is_withdrawal,
    ledger_day,
    winnings,
    with_channel,
)
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.workspace import Workspace

# Each daily run recomputes this many days to pick up late-arriving rows.
RECOMPUTE_DAYS = 35
LARGE_DEPOSIT_THRESHOLD = 100
PROMOTION_MARKER = "CHUM"


def _count_per_day(
    df: DataFrame, time_col: ColumnOrName, alias: str, *group_cols: str
) -> DataFrame:
    return df.groupBy(day_of(time_col).alias("event_day"), *group_cols).agg(
        F.count("*").alias(alias)
    )


def _distinct_user_days(
    df: DataFrame, time_col: str, days: Period, *group_cols: str
) -> DataFrame:
    period_df = df.filter(days.covers(time_col))
    return period_df.select(
        "user_id", day_of(time_col).alias("event_day"), *group_cols
    ).distinct()


def _compute_account_kpis(inputs: Inputs) -> list[DataFrame]:
    users = inputs.users
    first_games = inputs.games.groupBy("user_id").agg(
        F.min("finish_time").alias("finished")
    )
    return [
        _count_per_day(users, registration_time(), "registrations"),
        _count_per_day(
            users.dropna(subset=["guest_play_account"]), "createdate", "guest_accounts"
        ),
        _count_per_day(users, "real_money_date", "ftds"),
        _count_per_day(first_games, "finished", "new_players"),
    ]


def _compute_player_kpis(inputs: Inputs, days: Period) -> DataFrame:
    """Count daily active players, and the cash and practice players with no entry that day."""
    entrants = _distinct_user_days(inputs.ledger.filter(is_entry()), "trans_date", days)
    is_free_player = F.col("createdate").isNotNull() & F.col("entered").isNull()
    first_deposit_day = day_of("real_money_date")
    not_paying_yet = first_deposit_day.isNull() | (
        first_deposit_day > F.col("event_day")
    )
    return (
        _distinct_user_days(inputs.games, "start_time", days)
        .join(
            entrants.withColumn("entered", F.lit(True)),
            ["user_id", "event_day"],
            "left",
        )
        .join(inputs.users, "user_id", "left")
        .groupBy("event_day")
        .agg(
            *alias_columns(
                daps=F.count("*"),
                cash_free_players=F.count_if(
                    is_free_player & first_deposit_day.isNotNull()
                ),
                practice_players=F.count_if(is_free_player & not_paying_yet),
            )
        )
    )


def _compute_financial_kpis(
    ledger: DataFrame, days: Period, *group_cols: str
) -> DataFrame:
    is_bonus = F.col("trans_type") == "BONUS-CR"
    is_promotion = is_bonus & F.col("description").contains(PROMOTION_MARKER)
    amount_aggs = {
        "cef": fees(),
        "pef": fees("play_money_amount"),
        "bbef": fees("deposit_credits_amount"),
        "nar": money(fees() - winnings()),
        "deposits": money_total("amount", is_deposit()),
        "withdrawals": money_total("amount", is_withdrawal()),
    }
    return (
        ledger.filter(days.covers("trans_date"))
        .groupBy("user_id", ledger_day(), *group_cols)
        .agg(
            *alias_columns(**amount_aggs),
            *alias_columns(
                entries=F.count_if(is_entry()),
                deposited=F.max(is_deposit()),
                promoted=F.max(is_promotion),
            ),
        )
        .groupBy("event_day", *group_cols)
        .agg(
            *(money_total(name).alias(name) for name in amount_aggs),
            *alias_columns(
                signups=F.sum("entries"),
                umps=F.count_if(F.col("entries") > 0),
                depositors=F.count_if("deposited"),
                depositors_100_plus=F.count_if(
                    F.col("deposits") >= LARGE_DEPOSIT_THRESHOLD
                ),
                promo_users=F.count_if("promoted"),
            ),
        )
    )


def compute_daily_kpis(inputs: Inputs, days: Period) -> DataFrame:
    """Return one row of KPIs per day in the period, including days when a source has no data."""
    revenue_cols = ["umps", "cef", "nar"]
    deposit_cols = ["deposits", "depositors", "depositors_100_plus", "promo_users"]
    user_kpi_dfs = [
        *_compute_account_kpis(inputs),
        _count_per_day(
            _distinct_user_days(inputs.logins, "activity_date", days),
            "event_day",
            "daus",
        ),
        _compute_player_kpis(inputs, days),
    ]
    counts = left_join_all(
        calendar(inputs.spark, days, "event_day"), user_kpi_dfs, ["event_day"]
    )
    return left_join_all(
        counts, [_compute_financial_kpis(inputs.ledger, days)], ["event_day"]
    ).select(
        *counts.columns,
        *revenue_cols,
        ratio("nar", "cef").alias("margin"),
        *deposit_cols,
    )


def compute_daily_channel_kpis(inputs: Inputs, days: Period) -> DataFrame:
    """Return KPIs per day and channel, attributing registrations to the first login's channel."""
    logins = inputs.logins.withColumn("channel", login_channel())
    registrations = first_logins(logins).join(inputs.users, "user_id")
    first_deposits = with_channel(get_first_deposits(inputs.ledger, 1), inputs.clients)
    active_users = _distinct_user_days(logins, "activity_date", days, "channel")
    kpi_dfs = [
        _count_per_day(active_users, "event_day", "daus", "channel"),
        _count_per_day(registrations, registration_time(), "registrations", "channel"),
        _compute_financial_kpis(
            with_channel(inputs.ledger, inputs.clients), days, "channel"
        ),
        _count_per_day(first_deposits, "trans_date", "ftds", "channel"),
    ]
    spine = calendar(inputs.spark, days, "event_day")
    spine = spine.withColumn("channel", F.explode(F.lit(list(CHANNELS))))
    return left_join_all(spine, kpi_dfs, spine.columns).select(
        *spine.columns,
        "daus",
        "registrations",
        "signups",
        "umps",
        "cef",
        "pef",
        "bbef",
        "deposits",
        "depositors",
        "ftds",
        "withdrawals",
    )


def update_kpi_daily(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute the daily KPIs for an inclusive date range (default: the last 35 days)."""
    inputs = ws.inputs
    days = days or Period.ending(run_date, RECOMPUTE_DAYS)
    enforce_checks(
        ws,
        check_day_present("accounts", inputs.users, "createdate", run_date),
        check_day_present("games", inputs.games, "start_time", run_date),
        check_day_present("logins", inputs.logins, "activity_date", run_date),
        check_day_present("ledger", inputs.ledger, "trans_date", run_date),
    )
    return (
        ws.table("kpi_daily")
        .replace_days(compute_daily_kpis(inputs, days), "event_day", days)
        .read()
    )


def update_kpi_by_channel(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute the per-channel KPIs for an inclusive date range (default: the last 35 days)."""
    days = days or Period.ending(run_date, RECOMPUTE_DAYS)
    kpi_df = compute_daily_channel_kpis(ws.inputs, days)
    return (
        ws.table("kpi_daily_by_channel").replace_days(kpi_df, "event_day", days).read()
    )


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations, active players, entry fees, margin and deposits per day."""
    return update_kpi_daily(Workspace.scratch(spark, data_dir), RUN_DATE, REPORTED)


def kpi_daily_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPIs for desktop, mobile web and app."""
    return update_kpi_by_channel(Workspace.scratch(spark, data_dir), RUN_DATE, REPORTED)
