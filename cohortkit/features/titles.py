"""Game counts by title and category for new accounts, used as retention model features."""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.blocks import store_cohorts
from cohortkit.features.retention import OBSERVED_DAYS, select_cohort, filter_first_days
from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import holds, alias_columns
from cohortkit.functions.numbers import total
from cohortkit.operators.joins import left_join_all
from cohortkit.period import ALL_TIME, Period
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

# Categories and titles with a dedicated feature column.
CATEGORIES = ("Arcade", "Card", "Game Show", "Strategy", "Word")
TITLES = (
    "Harbor Patience",
    "Gem Cartwheel",
    "Letter Loft",
    "Triple Summit",
    "Bubble Belfry",
    "Quiz Carousel",
    "Tile & Tide",
    "Café Crosswords",
    "Pocket Putter",
    "Moat Keeper",
)


def games_column_name(name: str) -> str:
    """Build a snake_case column name without accents: 'Tile & Tide' -> 'tile_and_tide_games'."""
    base_chars = (
        c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)
    )
    return "_".join(
        [
            *re.findall(r"\w+", "".join(base_chars).lower().replace("&", " and ")),
            "games",
        ]
    )


def early_title_features(
    inputs: Inputs, cohorts: Period, observed_days: int, titles: Sequence[str]
) -> DataFrame:
    """Count each account's observation-window games, finished or not, by category and title."""
    # Materialize the small lookup table so Spark knows its size and can broadcast it.
    game_types = materialize(
        inputs.tournaments.groupBy("gametype_id").agg(
            *alias_columns(title=F.max("game_name"), category=F.max("category"))
        )
    )
    cohort = select_cohort(inputs.users, "createdate", cohorts).select(
        "user_id", "cohort_day"
    )
    games = inputs.games.filter(cohorts.widen(after=observed_days).covers("start_time"))
    daily_counts = games.groupBy(
        "user_id", day_of("start_time").alias("event_day"), "gametype_id"
    ).count()
    conditions = {
        "games": F.lit(True),
        **{games_column_name(name): F.col("category") == name for name in CATEGORIES},
        **{games_column_name(name): F.col("title") == name for name in titles},
        "other_games": ~holds(F.col("title").isin(*titles)),
    }
    if len(conditions) < len(CATEGORIES) + len(titles) + 2:
        raise ValueError(f"Some of these titles would share a column: {titles}")
    game_counts = (
        filter_first_days(cohort, daily_counts, observed_days)
        .join(game_types, "gametype_id", "left")
        .groupBy("user_id")
        .agg(
            *(
                total("count", condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return left_join_all(cohort, [game_counts], ["user_id"])


def update_title_features(
    ws: Workspace,
    cohorts: Period,
    observed_days: int = OBSERVED_DAYS,
    titles: Sequence[str] = TITLES,
) -> DataFrame:
    """Recompute and store title features for accounts created in the given period."""
    features = early_title_features(ws.inputs, cohorts, observed_days, titles)
    table_name = f"registration_title_features_{observed_days}"
    return store_cohorts(ws, table_name, features, "cohort_day", cohorts)


def registration_title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's game counts per title and per category in its first seven days."""
    return update_title_features(Workspace.scratch(spark, data_dir), ALL_TIME).drop(
        "cohort_day"
    )
