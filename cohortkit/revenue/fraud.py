"""Alerts for the fraud team."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.clock import day_of, days_between
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import FINE_MONEY, money_total
from cohortkit.operators.calendar import day_window
from cohortkit.operators.joins import union_by_name
from cohortkit.period import FIRST_DAY, RUN_DATE, Period, add_days
from cohortkit.revenue.ledger import fees, is_deposit, is_entry, ledger_day
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.workspace import Workspace

ALERTS_TABLE = "fraud_alerts"
IDLE_DAYS = 10
# Late-arriving entries can increase a progressive prize, so alert on both days after it closes.
PROGRESSIVE_ALERT_DAYS = (1, 2)

# Message template for each rule, formatted with the subject ID and amount.
_ALERT_TEMPLATES = {
    "idle_depositor": "user %d made a first deposit of %s and has not played since",
    "deposit_spike": "user %d deposited %s yesterday, far more than on the days before",
    "open_entry_prize": "tournament %d closes with a purse of %s",
    "progressive_prize": "tournament %d closed with a progressive prize of %s",
}


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for flagging a daily deposit spike as a possible account takeover.

    Established high-value depositors are exempt: those who have been paying for at least
    ``established_days`` and have deposited more than ``established_total``.
    """

    baseline_days: int = 2
    min_increase: int = 500
    min_factor: int = 2
    min_account_days: int = 30
    established_days: int = 180
    established_total: int = 15_000


def find_idle_depositors(
    users: DataFrame,
    games: DataFrame,
    ledger: DataFrame,
    end_date: date,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Find new cash players with no game on their conversion day or in the next ``idle_days``."""
    candidates = (
        users.withColumn("event_day", day_of("real_money_date"))
        .withColumn("alert_day", F.date_add("event_day", idle_days + 1))
        .filter(F.col("alert_day") <= end_date)
    )
    daily_deposits = ledger.groupBy("user_id", ledger_day()).agg(
        F.count_if(is_deposit() & F.col("amount").isNotNull()).alias("deposits"),
        money_total("amount", is_deposit()).alias("deposit_amount"),
    )
    play_days = games.select(
        *alias_columns(player=F.col("user_id"), play_day=day_of("start_time"))
    )
    in_idle_window = days_between("event_day", "play_day").between(0, idle_days)
    return (
        candidates.join(
            play_days.distinct(),
            (F.col("user_id") == F.col("player")) & in_idle_window,
            "left_anti",
        )
        .join(daily_deposits, ["user_id", "event_day"])
        .select(
            "user_id",
            "alert_day",
            "deposits",
            "deposit_amount",
            "username",
            "advertiser_id",
            "user_banned_date",
        )
    )


def find_deposit_spikes(
    users: DataFrame, ledger: DataFrame, rule: SpikeRule
) -> DataFrame:
    """Find days on which a user's deposits far exceed their average over recent deposit days."""
    day_total = F.col("day_total")
    baseline = F.col("baseline")
    baseline_window = day_window(["user_id"], "event_day", -rule.baseline_days, -1)
    cumulative_window = day_window(
        ["user_id"], "event_day", Window.unboundedPreceding, 0
    )
    payer_tenure_days = days_between("real_money_date", "event_day")
    is_established = (payer_tenure_days >= rule.established_days) & (
        F.col("ever") > rule.established_total
    )
    return (
        ledger.filter(is_deposit())
        .groupBy("user_id", ledger_day())
        .agg(money_total("amount").alias("day_total"))
        .withColumn("baseline", F.avg(day_total).over(baseline_window))
        .withColumn("ever", F.sum(day_total).over(cumulative_window))
        .filter(
            day_total
            > F.greatest(baseline + rule.min_increase, baseline * rule.min_factor)
        )
        .join(users.filter(F.col("real_money_date").isNotNull()), "user_id")
        .filter(
            (days_between("createdate", "event_day") >= rule.min_account_days)
            & ~is_established
        )
        .select(
            "user_id",
            "event_day",
            "day_total",
            *alias_columns(
                baseline=baseline.cast("double"),
                increase=(day_total - baseline).cast("double"),
            ),
        )
    )


def find_large_prizes(
    tournaments: DataFrame,
    ledger: DataFrame,
    min_purse: int = 2100,
    min_progressive: int = 1000,
) -> DataFrame:
    """Find closed tournaments with a large fixed purse or a large fee-funded progressive prize."""
    fee_totals = (
        ledger.filter(is_entry())
        .groupBy(F.col("product_id").alias("tournament_id"))
        .agg((fees() + fees("play_money_amount")).alias("pot"))
    )
    progressive_prize = F.col("pot") * F.col("prize_percent") / 100
    is_open_entry = (F.col("type_name") == "Open Entry") & (F.col("fee") > 0)
    is_progressive = F.col("type_name") == "Progressive"
    prize = F.when(is_open_entry & (F.col("purse") >= min_purse), F.col("purse")).when(
        is_progressive & (progressive_prize >= min_progressive), progressive_prize
    )
    return (
        tournaments.filter(
            F.col("reg_close").isNotNull() & (is_open_entry | is_progressive)
        )
        .join(fee_totals, "tournament_id", "left")
        .filter(prize.isNotNull())
        .select(
            "tournament_id",
            day_of("reg_close").alias("close_day"),
            "type_name",
            "game_name",
            prize.cast(FINE_MONEY).alias("prize"),
        )
    )


def _format_alerts(
    df: DataFrame, rule: str, alert_date: Column, subject_col: str, amount_col: str
) -> DataFrame:
    message = F.format_string(
        f"{rule}: {_ALERT_TEMPLATES[rule]}.",
        subject_col,
        F.col(amount_col).cast("string"),
    )
    return df.withColumns(
        {
            "alert_date": alert_date,
            "rule": F.lit(rule),
            "subject_id": F.col(subject_col),
            "amount": F.col(amount_col).cast(FINE_MONEY),
            "message": message,
        }
    )


def _build_user_alerts(inputs: Inputs, days: Period) -> DataFrame:
    """Build user alerts, checking only accounts that deposited shortly before the alert dates."""
    lookback_period = days.widen(before=IDLE_DAYS + 1)
    ledger = inputs.ledger
    idle_depositors = find_idle_depositors(
        inputs.users.filter(lookback_period.covers("real_money_date")),
        inputs.games.filter(lookback_period.covers("start_time")),
        ledger.filter(lookback_period.covers("trans_date")),
        days.last or date.max,
    )
    recent_deposits = ledger.filter(
        is_deposit() & days.widen(before=1).covers("trans_date")
    )
    depositor_ledger = ledger.join(
        recent_deposits.select("user_id").distinct(), "user_id", "left_semi"
    )
    spikes = find_deposit_spikes(inputs.users, depositor_ledger, SpikeRule())
    alerts = [
        _format_alerts(
            idle_depositors,
            "idle_depositor",
            F.col("alert_day"),
            "user_id",
            "deposit_amount",
        ),
        _format_alerts(
            spikes, "deposit_spike", F.col("event_day") + 1, "user_id", "day_total"
        ),
    ]
    accounts = inputs.users.withColumnRenamed("username", "subject_name")
    return union_by_name(alerts).drop("advertiser_id").join(accounts, "user_id")


def _build_prize_alerts(inputs: Inputs, days: Period) -> DataFrame:
    """Build prize alerts, checking only tournaments that closed in or just before the period."""
    closed_recently = days.widen(before=max(PROGRESSIVE_ALERT_DAYS)).covers("reg_close")
    tournaments = inputs.tournaments.filter(closed_recently)
    join_condition = F.col("product_id") == F.col("tournament_id")
    prizes = find_large_prizes(
        tournaments, inputs.ledger.join(tournaments, join_condition, "left_semi")
    )
    is_fixed = F.col("type_name") == "Open Entry"
    close_day = F.col("close_day")
    progressive_prizes = prizes.filter(~is_fixed).withColumn(
        "later", F.explode(F.lit([*PROGRESSIVE_ALERT_DAYS]))
    )
    alerts = [
        _format_alerts(
            prizes.filter(is_fixed),
            "open_entry_prize",
            close_day,
            "tournament_id",
            "prize",
        ),
        _format_alerts(
            progressive_prizes,
            "progressive_prize",
            close_day + F.col("later"),
            "tournament_id",
            "prize",
        ),
    ]
    return union_by_name(alerts).withColumnRenamed("game_name", "subject_name")


def build_alerts(inputs: Inputs, days: Period) -> DataFrame:
    """Build the period's alerts for all four rules, with one row per day, rule and subject."""
    subject_cols = ["alert_date", "rule", "subject_id", "subject_name"]
    detail_cols = ["amount", "message"]
    user_alerts = _build_user_alerts(inputs, days).select(
        *subject_cols, "email", "advertiser_id", *detail_cols
    )
    prize_alerts = _build_prize_alerts(inputs, days).select(*subject_cols, *detail_cols)
    return union_by_name([user_alerts, prize_alerts]).filter(days.covers("alert_date"))


def update_fraud_alerts(
    ws: Workspace, alert_date: date, days: Period | None = None
) -> DataFrame:
    """Overwrite the stored alerts for a date or period, clearing days that have no alerts."""
    table = ws.table(ALERTS_TABLE, "alert_date")
    days = days or Period.day(alert_date)
    return table.replace_days(build_alerts(ws.inputs, days), "alert_date", days).read()


def fraud_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts after a backfill, two daily runs and a rerun of the last day."""
    ws = Workspace.scratch(spark, data_dir)
    yesterday = add_days(RUN_DATE, -1)
    tomorrow = add_days(RUN_DATE, 1)
    update_fraud_alerts(ws, yesterday, Period(FIRST_DAY, yesterday))
    for alert_date in (RUN_DATE, tomorrow, tomorrow):
        alerts = update_fraud_alerts(ws, alert_date)
    return alerts


def fraud_idle_depositors(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all alerts for idle first-time depositors through the day after the run date."""
    inputs = Inputs(spark, data_dir)
    return find_idle_depositors(
        inputs.users, inputs.games, inputs.ledger, add_days(run_date, 1)
    )


def fraud_deposit_spike(
    spark: SparkSession, data_dir: str, baseline_days: int = 2
) -> DataFrame:
    """Return all alerts for deposits far above a user's recent average."""
    inputs = Inputs(spark, data_dir)
    return find_deposit_spikes(inputs.users, inputs.ledger, SpikeRule(baseline_days))


def fraud_large_prize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts for closed tournaments with a large prize."""
    inputs = Inputs(spark, data_dir)
    return find_large_prizes(inputs.tournaments, inputs.ledger)
