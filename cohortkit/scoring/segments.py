"""Behavioral player segmentation and platform preference tiers."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.preferences import (
    HOUR_SHARES,
    TOURNAMENT_SHARES,
    hour_preferences,
    platform_preferences,
    play_preferences,
)
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.rules import first_match, look_up
from cohortkit.operators.joins import union_by_name
from cohortkit.period import ALL_TIME, RUN_DATE, Period
from cohortkit.scoring.clusters import Clusters
from cohortkit.scoring.registry import (
    latest_scores,
    load_model,
    record_scores,
    store_model,
)
from cohortkit.session import run_concurrently
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

log = logging.getLogger(__name__)

SEGMENT_KIND = "segment"
TIER_KIND = "tier"


@dataclass(frozen=True)
class SegmentType:
    """A segmentation of frequent players by play preferences, with an optional lookback window."""

    cluster_type: str
    features: tuple[str, ...]
    recent_days: int | None = None
    segments: int = 4

    def players(self, inputs: Inputs, run_date: date) -> DataFrame:
        lookback = (
            Period.ending(run_date, self.recent_days) if self.recent_days else ALL_TIME
        )
        games = inputs.games.filter(lookback.covers("start_time"))
        if self.features == HOUR_SHARES:
            return hour_preferences(games)
        return play_preferences(games, inputs.tournaments).select(
            "user_id", *self.features
        )

    def fit(self, players: DataFrame) -> Clusters:
        """Fit clusters, numbered from 1 by descending size with ties broken by lowest user ID."""
        clusters = Clusters.fit(players, self.features, self.segments)
        sizes = players.groupBy(clusters.assign().alias("label")).agg(
            *alias_columns(users=F.count("*"), first_user=F.min("user_id"))
        )
        ranked_clusters = sorted(
            sizes.collect(), key=lambda row: (-row.users, row.first_user)
        )
        return clusters.labelled([row.label for row in ranked_clusters], start=1)


TIME_OF_DAY = SegmentType("lifetime_time_of_day_preference", HOUR_SHARES)
PLAY_STYLES = (
    SegmentType("monthly_time_of_day_preference", HOUR_SHARES, recent_days=30),
    SegmentType("lifetime_tournament_preference", TOURNAMENT_SHARES),
    SegmentType("monthly_tournament_preference", TOURNAMENT_SHARES, recent_days=30),
)
SEGMENT_TYPES = {
    grouping.cluster_type: grouping for grouping in (TIME_OF_DAY, *PLAY_STYLES)
}


@dataclass(frozen=True)
class TierRule:
    """Tiers for a share: 1 at or above ``top``, last below ``bottom``, and clustered in between.

    The outer tiers are fixed because most users are at the extremes and would dominate clustering.
    """

    cluster_type: str
    bottom: float = 0.01
    top: float = 0.99
    learned_tiers: int = 3

    def fit(self, preferences: DataFrame) -> Clusters:
        share = F.col("share")
        shares = preferences.select(F.col(self.cluster_type).alias("share"))
        mid_range_df = shares.filter((share >= self.bottom) & (share < self.top))
        ascending_clusters = Clusters.fit(mid_range_df, ["share"], self.learned_tiers)
        return ascending_clusters.labelled(ascending_clusters.labels[::-1], start=2)

    def tier(self, clusters: Clusters) -> Column:
        share = F.col("share")
        fixed_tiers = [
            (share >= self.top, 1),
            (share < self.bottom, self.learned_tiers + 2),
        ]
        return first_match(fixed_tiers, F.coalesce(clusters.assign(), F.lit(2)))


TIER_RULES = tuple(
    TierRule(name)
    for name in (
        "pct_app",
        "pct_web",
        "cef_share_desktop",
        "cef_share_moweb",
        "cef_share_app",
    )
)


def segment_players(
    ws: Workspace, grouping: SegmentType, run_date: date, retrain: bool = False
) -> DataFrame:
    """Segment frequent players using the stored model; ``retrain`` fits a new model first."""
    name = grouping.cluster_type
    players = materialize(grouping.players(ws.inputs, run_date))
    if retrain:
        store_model(
            ws, name, run_date, grouping.features, asdict(grouping.fit(players))
        )

    model = load_model(ws, name, run_date)
    segment = Clusters(**model.parameters).assign()
    assignments = players.select(
        "user_id", *alias_columns(cluster_type=F.lit(name), segment=segment)
    )
    stored_df = record_scores(ws, replace(model, kind=SEGMENT_KIND), assignments)
    for row in segment_sizes(ws).collect():
        log.info("%s segment %s: %s users", row.cluster_type, row.segment, row.users)
    return stored_df


def segment_sizes(ws: Workspace) -> DataFrame:
    """Count users per segment, based on each user's latest assignment."""
    latest_df = latest_scores(ws, SEGMENT_KIND, ["user_id", "cluster_type"])
    return latest_df.groupBy("cluster_type", "segment").agg(F.count("*").alias("users"))


def tier_players(
    ws: Workspace,
    run_date: date,
    retrain: bool = False,
    rules: Sequence[TierRule] = TIER_RULES,
) -> DataFrame:
    """Assign each user a tier per platform preference; ``retrain`` refits the boundaries first."""
    preferences = materialize(platform_preferences(ws.inputs))
    names = [rule.cluster_type for rule in rules]
    if retrain:
        models = run_concurrently(
            ws.spark, *(partial(rule.fit, preferences) for rule in rules)
        )
        store_model(
            ws, TIER_KIND, run_date, names, dict(zip(names, map(asdict, models)))
        )

    model = load_model(ws, TIER_KIND, run_date)
    tier_exprs = {
        name: rule.tier(Clusters(**model.parameters[name]))
        for name, rule in zip(names, rules)
    }
    shares = preferences.unpivot("user_id", names, "cluster_type", "share")
    return record_scores(
        ws, model, shares.withColumn("tier", look_up("cluster_type", tier_exprs))
    )


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequent players into four segments by time-of-day preference."""
    return segment_players(
        Workspace.scratch(spark, data_dir), TIME_OF_DAY, RUN_DATE, retrain=True
    )


def play_style_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment frequent players by tournament preference and by their last month of activity."""
    ws = Workspace.scratch(spark, data_dir)
    return union_by_name(
        segment_players(ws, grouping, RUN_DATE, retrain=True)
        for grouping in PLAY_STYLES
    )


def preference_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a tier per platform preference, from 1 (strongest) to 5 (weakest)."""
    return tier_players(Workspace.scratch(spark, data_dir), RUN_DATE, retrain=True)
