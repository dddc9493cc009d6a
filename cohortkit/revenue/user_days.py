"""Daily payments and winnings per user, in total and by game title."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import flag, alias_columns
from cohortkit.functions.numbers import money, money_total, ratio
from cohortkit.period import ALL_TIME, RUN_DATE, Period
from cohortkit.quality.probes import enforce_checks, check_day_present
from cohortkit.revenue.ledger import (
    CHANNELS,
    fees,
    fees_by_channel,
    get_first_deposits,
    is_deposit,
    is_entry,
    is_winnings,
    is_withdrawal,
    ledger_day,
    count_paid_entries,
    winnings,
    with_channel,
)
from cohortkit.sources.workspace import Workspace

# Ladder entries have no tournament, so the game name is parsed from the description.
_LADDER_GAME_PATTERN = r"\A(?s:(?>.*?Ladder Joining Fee: ))([^\n]*) Ladder"
_DEPOSIT_MILESTONES = {"ftd": 1, "ftd2": 2}


def _deposit_milestones(ledger: DataFrame) -> DataFrame:
    deposit = F.struct(
        day_of("trans_date").alias("date"), money("amount").alias("amount")
    )
    milestones = (
        F.max(F.when(F.col("place") == rank, deposit)).alias(name)
        for name, rank in _DEPOSIT_MILESTONES.items()
    )
    return (
        get_first_deposits(ledger, len(_DEPOSIT_MILESTONES))
        .groupBy("user_id")
        .agg(*milestones)
    )


def _milestone_field_if_reached(milestone: str, field: str) -> Column:
    is_reached = F.col(f"{milestone}.date") <= F.col("event_day")
    return F.when(is_reached, F.col(f"{milestone}.{field}")).alias(
        f"{milestone}_{field}"
    )


def aggregate_ledger_by_user_day(ledger: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate entries, prizes, deposits and withdrawals by user and day.

    Prizes have no reliable channel, so net revenue is allocated to channels in proportion to fees.
    """
    transactions = ledger.filter(
        is_entry() | is_winnings() | is_deposit() | is_withdrawal()
    )
    aggregates = {
        "cef": fees(),
        "pef": fees("play_money_amount"),
        "cgp": count_paid_entries(),
        "ump": flag(count_paid_entries() > 0),
        "winnings": winnings(),
        "deposits": money_total("amount", is_deposit()),
        "withdrawals": money_total(-F.col("amount"), is_withdrawal()),
        "nar": money(fees() - winnings()),
    }
    daily_totals = (
        with_channel(transactions, clients)
        .groupBy("user_id", ledger_day())
        .agg(*alias_columns(**aggregates), *fees_by_channel())
    )
    return daily_totals.join(_deposit_milestones(ledger), "user_id", "left").select(
        *daily_totals.columns,
        *(
            ratio(F.col("nar") * F.col(f"cef_{c}"), "cef").alias(f"nar_{c}")
            for c in CHANNELS
        ),
        *(
            _milestone_field_if_reached(name, field)
            for name in _DEPOSIT_MILESTONES
            for field in ("date", "amount")
        ),
    )


def aggregate_ledger_by_user_day_game(
    ledger: DataFrame, tournaments: DataFrame, clients: DataFrame
) -> DataFrame:
    """Aggregate entries and prizes by user, day and game title."""
    game_names = tournaments.select(
        F.col("tournament_id").alias("product_id"), "game_name"
    )
    ladder_game = F.get(
        F.regexp_extract_all("description", F.lit(_LADDER_GAME_PATTERN)), 0
    )
    return (
        with_channel(ledger.filter(is_entry() | is_winnings()), clients)
        .join(game_names, "product_id", "left")
        .withColumn("game", F.coalesce("game_name", ladder_game))
        .filter(F.col("game").isNotNull())
        .groupBy("user_id", ledger_day(), "game")
        .agg(
            *alias_columns(
                cef=fees(),
                pef=fees("play_money_amount"),
                cgp=count_paid_entries(),
                fgp=count_paid_entries("play_money_amount"),
                winnings=winnings(),
                nar=money(fees() - winnings()),
            ),
            *fees_by_channel(),
        )
    )


def update_user_day(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute daily ledger totals per user, by default for the run date."""
    enforce_checks(
        ws, check_day_present("ledger", ws.inputs.ledger, "trans_date", run_date)
    )
    daily_totals = aggregate_ledger_by_user_day(ws.inputs.ledger, ws.inputs.clients)
    table = ws.table("user_day", "event_day")
    return table.replace_days(
        daily_totals, "event_day", days or Period.day(run_date)
    ).read()


def update_user_day_game(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute daily ledger totals per user and game, by default for the run date."""
    daily_totals = aggregate_ledger_by_user_day_game(
        ws.inputs.ledger, ws.inputs.tournaments, ws.inputs.clients
    )
    table = ws.table("user_day_game", "event_day")
    return table.replace_days(
        daily_totals, "event_day", days or Period.day(run_date)
    ).read()


def user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fees, net revenue by channel, deposits and withdrawals per user and day."""
    return update_user_day(Workspace.scratch(spark, data_dir), RUN_DATE, ALL_TIME)


def user_day_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fees and net revenue per user, day and game title."""
    return update_user_day_game(Workspace.scratch(spark, data_dir), RUN_DATE, ALL_TIME)
