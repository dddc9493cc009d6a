"""User behaviour snapshots: lifetime totals and recent affinities."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.audiences.members import is_not_banned, is_contact, is_mailable
from cohortkit.functions.columns import alias_columns, yes_no
from cohortkit.functions.numbers import MONEY, money
from cohortkit.operators.joins import left_join_all, salted_join
from cohortkit.operators.ranking import first_per_key, most_frequent
from cohortkit.period import Period
from cohortkit.revenue.ledger import CHANNELS, fees, is_deposit, is_entry, with_channel
from cohortkit.sources.inputs import Inputs

AFFINITY_DAYS = 120


def lifetime_summary(inputs: Inputs, run_date: date) -> DataFrame:
    """Summarize the balance, game activity and transactions of each mailable user.

    Transactions are counted from the date the user became a cash player.
    """
    history_period = Period(last=run_date)
    users = inputs.users.filter(
        is_mailable(run_date) & history_period.covers("createdate")
    )
    first_game = F.min(F.struct("start_time", "game_id", "gametype_id"))
    game_stats = (
        inputs.games.filter(history_period.covers("start_time"))
        .groupBy("user_id")
        .agg(
            *alias_columns(
                first_game_time=F.min("start_time"),
                last_game_time=F.max("start_time"),
                first_gametype_id=first_game["gametype_id"],
            )
        )
    )
    amount_cols = ["amount", "play_money_amount", "deposit_credits_amount"]
    transactions = inputs.ledger.filter(
        (is_entry() | is_deposit()) & history_period.covers("trans_date")
    )
    transactions = transactions.select(
        "user_id", "trans_date", "trans_type", *amount_cols
    )
    spending = (
        salted_join(
            transactions, users.select("user_id", "real_money_date"), ["user_id"]
        )
        .filter(F.col("trans_date") >= F.col("real_money_date"))
        .groupBy("user_id")
        .agg(
            *alias_columns(
                signups=F.count_if(is_entry()),
                last_entry_time=F.max(F.when(is_entry(), F.col("trans_date"))),
                total_entry_fees=money(
                    sum(fees(amount_col) for amount_col in amount_cols)
                ),
                deposit_count=F.count_if(is_deposit()),
                last_deposit_time=F.max(F.when(is_deposit(), F.col("trans_date"))),
            )
        )
    )
    balance = F.col("balance") + F.col("play_money") + F.col("deposit_credits")
    accounts = users.select("user_id", balance.cast(MONEY).alias("total_balance"))
    return left_join_all(
        accounts.join(game_stats, "user_id", "left"), [spending], ["user_id"]
    )


def affinities(inputs: Inputs, run_date: date, days: int = AFFINITY_DAYS) -> DataFrame:
    """Return each user's top two games, top tournament type and top channel in the lookback period.

    Also flags users who have ever used an app.
    """
    lookback = Period.ending(run_date, days).widen(after=1)
    games = inputs.games.filter(lookback.covers("start_time"))
    top_games = (
        most_frequent(games, ["user_id"], "gametype_id", 2)
        .groupBy("user_id")
        .agg(
            *(
                F.max(F.when(F.col("place") == rank, F.col("gametype_id"))).alias(name)
                for rank, name in enumerate(
                    ("primary_gametype_id", "secondary_gametype_id"), 1
                )
            )
        )
    )
    types = inputs.tournaments.select(
        "tournament_id", F.col("type_name").alias("tournament_type")
    )
    channel_fees = (
        with_channel(
            inputs.ledger.filter(is_entry() & lookback.covers("trans_date")),
            inputs.clients,
        )
        .groupBy("user_id", "channel")
        .agg(fees().alias("cef"))
    )
    app_users = (
        inputs.events.select("user_id").distinct().withColumn("in_app", F.lit(True))
    )
    return (
        inputs.users.filter(is_contact(run_date) & is_not_banned())
        .join(top_games, "user_id", "left")
        .join(
            most_frequent(
                games.join(types, "tournament_id"), ["user_id"], "tournament_type"
            ),
            "user_id",
            "left",
        )
        .join(
            first_per_key(channel_fees, ["user_id"], [F.desc("cef"), "channel"]),
            "user_id",
            "left",
        )
        .join(app_users, "user_id", "left")
        .select(
            *top_games.columns,
            "tournament_type",
            *(
                yes_no(F.col("channel") == name).alias(f"{name}_aff")
                for name in CHANNELS
            ),
            yes_no(F.col("in_app")).alias("app_installed"),
        )
    )
