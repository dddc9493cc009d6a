"""Game, time-of-day and platform preference features for the player segmentation models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.sessions import build_app_user_sessions, build_player_sessions
from cohortkit.features.blocks import with_tournament
from cohortkit.functions.columns import holds, alias_columns
from cohortkit.functions.numbers import ratio
from cohortkit.operators.cohorts import share_aggs
from cohortkit.operators.joins import left_join_all
from cohortkit.period import ALL_TIME, RUN_DATE, Period
from cohortkit.revenue.ledger import CHANNELS, fees, is_entry, with_channel
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.workspace import Workspace

CATEGORIES = ("Arcade", "Card", "Game Show", "Sports", "Strategy", "Word")
TOURNAMENT_SIZES = (2, 3, 5, 10, 25)
HOUR_SHARES = tuple(f"hour_{hour}" for hour in range(24))
TOURNAMENT_SHARES = (
    "free_share",
    *(f"paid_{size}" for size in TOURNAMENT_SIZES),
    "paid_other",
)
MIN_GAMES = 50
# Avoids division by zero, so users with no sessions get time shares of 0.
_EPSILON = 0.000001


def game_mix(
    games: DataFrame, tournaments: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute each player's share of games per category, most-played title and its share."""
    category = F.col("category")
    gametype_id = F.col("gametype_id")
    buckets = {
        f"share_{name.lower().replace(' ', '_')}": category == name
        for name in categories
    }
    buckets["share_other"] = ~holds(category.isin(*categories))
    total_games = F.sum("games")
    return (
        with_tournament(games, tournaments, "category")
        .groupBy("user_id", gametype_id)
        .agg(
            F.count("*").alias("games"),
            *(F.count_if(condition).alias(name) for name, condition in buckets.items()),
        )
        .groupBy("user_id")
        .agg(
            *alias_columns(games=total_games, titles=F.count("*")),
            *(ratio(F.sum(name), total_games).alias(name) for name in buckets),
            F.min(F.struct(-F.col("games"), gametype_id))["gametype_id"].alias(
                "favorite_gametype_id"
            ),
            ratio(F.max("games"), total_games).alias("favorite_share"),
        )
    )


def _frequent_players(games: DataFrame, min_games: int, **buckets: Column) -> DataFrame:
    hour_buckets = {
        name: F.col("hour") == hour for hour, name in enumerate(HOUR_SHARES)
    }
    return (
        games.withColumn("hour", F.hour("start_time"))
        .groupBy("user_id")
        .agg(F.count("*").alias("games"), *share_aggs({**hour_buckets, **buckets}))
        .filter(F.col("games") >= min_games)
    )


def hour_preferences(games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute the share of games per hour of day for players with at least ``min_games`` games."""
    return _frequent_players(games, min_games)


def play_preferences(
    games: DataFrame,
    tournaments: DataFrame,
    sizes: Sequence[int] = TOURNAMENT_SIZES,
    min_games: int = MIN_GAMES,
) -> DataFrame:
    """Compute :func:`hour_preferences` plus the free share and paid shares by tournament size."""
    fee = F.col("fee")
    max_players = F.col("max_players")
    return _frequent_players(
        with_tournament(games, tournaments, "fee", "max_players"),
        min_games,
        free_share=fee == 0,
        **{f"paid_{n}": (fee > 0) & (max_players == n) for n in sizes},
        paid_other=(fee > 0) & ~holds(max_players.isin(*sizes)),
        unknown_share=~holds(fee >= 0),
    )


def platform_preferences(inputs: Inputs) -> DataFrame:
    """Compute each user's app and web shares of session time and share of fees per channel."""
    app_sessions_by_user = build_app_user_sessions(inputs.events).groupBy("user_id")
    web_sessions_by_user = build_player_sessions(inputs.games).groupBy("user_id")
    entries_by_user = with_channel(
        inputs.ledger.filter(is_entry()), inputs.clients
    ).groupBy("user_id")
    fee_shares = {
        f"cef_share_{c}": ratio(fees(where=F.col("channel") == c), fees())
        for c in CHANNELS
    }
    feature_dfs = [
        app_sessions_by_user.agg(F.sum("duration_s").alias("app_seconds")),
        web_sessions_by_user.agg(F.sum("duration_seconds").alias("web_seconds")),
        entries_by_user.agg(*alias_columns(**fee_shares)),
    ]
    app_seconds = F.col("app_seconds")
    web_seconds = F.col("web_seconds")
    total_seconds = app_seconds + web_seconds + _EPSILON
    return left_join_all(
        inputs.users.select("user_id"), feature_dfs, ["user_id"]
    ).select(
        "user_id",
        app_seconds,
        web_seconds,
        *alias_columns(
            pct_app=app_seconds / total_seconds, pct_web=web_seconds / total_seconds
        ),
        *fee_shares,
    )


def update_play_preferences(
    ws: Workspace,
    run_date: date,
    played: Period = ALL_TIME,
    sizes: Sequence[int] = TOURNAMENT_SIZES,
    min_games: int = MIN_GAMES,
) -> DataFrame:
    """Compute play preferences from the period's games and overwrite the ``run_date`` partition."""
    games = ws.inputs.games.filter(played.covers("start_time"))
    features = play_preferences(games, ws.inputs.tournaments, sizes, min_games)
    table = ws.table("play_preference_features", "run_date")
    return table.replace_partition(features, run_date=run_date).read_partition(
        run_date=run_date
    )


def game_mix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's share of games per category, most-played title and its share."""
    inputs = Inputs(spark, data_dir)
    return game_mix(inputs.games, inputs.tournaments)


def play_preference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent player's all-time share of games by hour and by tournament type."""
    return update_play_preferences(Workspace.scratch(spark, data_dir), RUN_DATE)


def platform_preference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's app and web shares of session time and share of fees per channel."""
    return platform_preferences(Inputs(spark, data_dir))
