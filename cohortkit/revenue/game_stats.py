"""Daily margin per cash game, with fee and player metrics by platform."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.clock import days_between
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import money_total, total
from cohortkit.functions.rules import first_match
from cohortkit.functions.text import contains_any
from cohortkit.period import ALL_TIME, RUN_DATE, Period
from cohortkit.revenue.ledger import (
    fees,
    is_entry,
    is_winnings,
    ledger_day,
    compute_margins,
    winnings,
)
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.workspace import Workspace

_GAME_DAY_KEYS = ["event_day", "gametype_id"]


def get_tournament_transactions(inputs: Inputs, days: Period) -> DataFrame:
    """Return the period's entry and prize transactions for tournaments with a known game type."""
    game_types = inputs.tournaments.select(
        F.col("tournament_id").alias("product_id"), "gametype_id"
    )
    return (
        inputs.ledger.filter((is_entry() | is_winnings()) & days.covers("trans_date"))
        .join(game_types.dropna(), "product_id")
        .select("*", ledger_day())
    )


def _mobile_platforms(clients: DataFrame) -> DataFrame:
    rules = [
        (F.col("platform") == "skill-sprint", "SPRINT"),
        (~F.col("platform").eqNullSafe("skill-app"), "MOWEB"),
        (contains_any("operating_system", "ios"), "IOS"),
        (contains_any("operating_system", "android"), "ANDROID"),
    ]
    mobile_clients = clients.filter(F.col("device").isNotNull())
    return mobile_clients.select(
        "client_id", first_match(rules, "UNKNOWN").alias("platform")
    )


def aggregate_platform_stats(
    inputs: Inputs, transactions: DataFrame, daily_margins: DataFrame
) -> DataFrame:
    """Aggregate by day, game and platform. Net revenue is fees times the game's overall margin."""
    keys = [*_GAME_DAY_KEYS, "platform"]
    player_keys = [*keys, "user_id", "tenure"]
    tournament_keys = [*keys, "product_id"]
    # Two grouping sets give all four distinct counts, avoiding countDistinct's 5x row expansion.
    subtotals = (
        transactions.join(inputs.users.select("user_id", "createdate"), "user_id")
        .join(_mobile_platforms(inputs.clients), "client_id", "left")
        .fillna("DESKTOP", ["platform"])
        .withColumn("tenure", days_between("createdate", "event_day"))
        .groupingSets([player_keys, tournament_keys], *player_keys, "product_id")
        .agg(*alias_columns(cef=fees(), won=winnings(), signups=F.count_if(is_entry())))
    )
    is_player_row = F.col("user_id").isNotNull()
    has_entries = is_player_row & (F.col("signups") > 0)
    counts = {
        "total_players": F.count_if(has_entries),
        "new_players": F.count_if(has_entries & (F.col("tenure") == 0)),
        "legacy_players": F.count_if(has_entries & (F.col("tenure") > 0)),
        "signups": total("signups", is_player_row),
        "tournaments": F.count("product_id"),
    }
    amounts = alias_columns(
        cef=money_total("cef", is_player_row),
        winnings=money_total(-F.col("won"), is_player_row),
    )
    return (
        subtotals.groupBy(*keys)
        .agg(*amounts, *alias_columns(**counts))
        .join(daily_margins, _GAME_DAY_KEYS)
        .withColumn("nar", F.col("cef") * F.col("margin"))
        .select(*keys, "margin", "cef", "winnings", "nar", *counts)
    )


def update_game_stats(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute game margins and statistics, by default starting from the run date."""
    days = days or Period(run_date)
    transactions = get_tournament_transactions(ws.inputs, days)
    margin_table = ws.table("daily_margin").replace_days(
        compute_margins(transactions, _GAME_DAY_KEYS), "event_day", days
    )
    stats = aggregate_platform_stats(ws.inputs, transactions, margin_table.read())
    return ws.table("cash_game_stats").replace_days(stats, "event_day", days).read()


def daily_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's daily margin: the share of cash fees not paid out as prizes."""
    return compute_margins(
        get_tournament_transactions(Inputs(spark, data_dir), ALL_TIME), _GAME_DAY_KEYS
    )


def cash_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fees, revenue and new vs. returning player counts per day, game and platform."""
    return update_game_stats(Workspace.scratch(spark, data_dir), RUN_DATE, ALL_TIME)
