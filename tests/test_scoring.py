"""Tests for scoring models on held-out cohorts and with insufficient training data."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit.definitions import build_query
from cohortkit.features.preferences import HOUR_SHARES
from cohortkit.scoring import predictions, segments
from cohortkit.scoring.registry import (
    StoredModel,
    load_model,
    record_scores,
    store_model,
)
from cohortkit.scoring.regression import Regression
from cohortkit.scoring.reports import ltv_bootstrap_interval
from tests.support import event, on, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def large_dir():
    """Return the path of the only sample with enough users in each class to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(build_query(name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    ranks = scores.astype(float).rank()
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(scores) - n_pos)
    )


def min_max_scale(features: pd.DataFrame) -> np.ndarray:
    return (
        ((features - features.min()) / (features.max() - features.min()))
        .fillna(0)
        .to_numpy()
    )


def nearest_centroid_agreement(points: np.ndarray, labels: np.ndarray) -> float:
    clusters, assigned_idx = np.unique(labels, return_inverse=True)
    centroids = np.stack(
        [points[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    return np.mean(
        distances[np.arange(len(points)), assigned_idx] <= distances.min(axis=1)
    )


@pytest.mark.parametrize(
    "report, features, baseline",
    [
        (
            predictions.registration_retention_scoring,
            "registration_features",
            "days_played",
        ),
        (
            predictions.depositor_retention_scoring,
            "first_deposit_features",
            "entry_days",
        ),
    ],
)
def test_retention_scores_generalize_to_later_cohorts(
    spark, large_dir, report, features, baseline
):
    scores_df = report(spark, large_dir)
    scored = scores_df.toPandas().merge(
        run_sql_definition(features, large_dir), validate="1:1"
    )
    retained = scored.retained == 1
    assert scored.cohort_day.between(on("2024-02-01"), on("2024-05-16")).all()
    assert (
        compute_roc_auc(scored.p_retained, retained)
        >= compute_roc_auc(scored[baseline], retained) - 0.05
    )
    assert scored.p_retained.mean() == pytest.approx(retained.mean(), abs=0.1)
    assert collect_sorted_rows(report(spark, large_dir)) == collect_sorted_rows(
        scores_df
    )


def test_ltv_predictions_generalize_to_later_installs(spark, large_dir):
    ground_truth = run_sql_definition("install_value_features", large_dir)
    scored = (
        predictions.ltv_scoring(spark, large_dir)
        .toPandas()
        .merge(ground_truth, validate="1:1")
    )
    predicted = scored.predicted_revenue - scored.observed_revenue.astype(float)
    actual = (scored.day90_cef - scored.day7_cef).astype(float)
    assert (scored.observed_revenue == scored.day7_cef).all() and (predicted >= 0).all()
    assert 1 / 3 < predicted.sum() / actual.sum() < 3
    assert (
        compute_roc_auc(predicted, actual > 0)
        >= compute_roc_auc(scored.day7_cef, actual > 0) - 0.1
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(3, 0), (3, 0), (3, 0), (3, 1)], 0.25)],
    ids=["no rows", "one outcome", "no signal"],
)
def test_regression_falls_back_to_base_rate_on_degenerate_data(spark, rows, expected):
    train_df = spark.createDataFrame(rows, "x int, y int")
    model = Regression.fit(train_df, ["x"], F.col("y"), "binomial", default=0.5)
    assert collect_sorted_rows(spark.range(1).toDF("x").select(model.predict())) == [
        (expected,)
    ]


def test_separable_data_yields_finite_scores_without_extrapolation(spark):
    train_df = spark.createDataFrame(
        [(n, n, int(n > 4)) for n in range(10)], "x int, twin int, y int"
    )
    model = Regression.fit(train_df, ["x", "twin"], F.col("y"), "binomial", default=0.5)
    test_df = spark.createDataFrame([(0, 0), (9, 9), (10**9, 10**9)], "x int, twin int")
    (low,), (high,), (extreme,) = collect_sorted_rows(test_df.select(model.predict()))
    assert 0 < low < 0.5 < high == extreme < 1


def test_scoring_uses_latest_model_as_of_date_and_keeps_history(workspace, spark):
    ws = workspace()
    for day in ("2024-01-01", "2024-01-01", "2024-03-01"):
        store_model(ws, "churn", on(day), ["x"], {"mean": 0.5})
    model = load_model(ws, "churn", on("2024-02-29"))
    assert (model.version, model.features, model.parameters) == (
        2,
        ["x"],
        {"mean": 0.5},
    )
    with pytest.raises(LookupError):
        load_model(ws, "churn", on("2023-12-31"))
    for _ in range(2):
        assert collect_sorted_rows(record_scores(ws, model, spark.range(2))) == [
            (0,),
            (1,),
        ]
    history_df = ws.table("churn_scores").read().where("model_version = 2").dropna()
    assert history_df.select("score_id").distinct().count() == 4


def test_segments_are_compact_ordered_by_size_and_deterministic(spark, large_dir):
    segments_df = segments.player_segments(spark, large_dir)
    players = segments_df.toPandas().merge(
        run_sql_definition("play_preference_features", large_dir), how="outer"
    )
    assert (
        nearest_centroid_agreement(
            min_max_scale(players[list(HOUR_SHARES)]), players.segment.to_numpy()
        )
        >= 0.95
    )
    sizes = players.groupby("segment", dropna=False).size()
    assert list(sizes.index) == [1, 2, 3, 4] and sizes.is_monotonic_decreasing
    assert collect_sorted_rows(
        segments.player_segments(spark, large_dir)
    ) == collect_sorted_rows(segments_df)


def test_play_style_segments_cluster_players_within_lookback_window(spark, large_dir):
    segments_by_type = (
        segments.play_style_segments(spark, large_dir)
        .toPandas()
        .groupby("cluster_type")
    )
    lifetime_sql = build_query("play_preference_features")
    recent_sql = "(FROM played_games WHERE start_time::DATE BETWEEN '2024-05-31' AND '2024-06-29')"
    for config in segments.PLAY_STYLES:
        sql = (
            lifetime_sql.replace("played_games", recent_sql)
            if config.recent_days
            else lifetime_sql
        )
        columns, rows = run_sql(sql, large_dir)
        assignments = segments_by_type.get_group(config.cluster_type)
        players = assignments.merge(pd.DataFrame(rows, columns=columns), validate="1:1")
        assert len(players) == len(assignments) == len(rows)
        points = min_max_scale(players[list(config.features)])
        assert nearest_centroid_agreement(points, players.segment.to_numpy()) >= 0.95


def test_score_distribution_counts_each_user_once(workspace, spark):
    ws = workspace(events_client=[event(1, "2024-06-01", user_id=1)] * 2)
    task = predictions.NEW_ACCOUNTS
    model = StoredModel(task.kind, 1, on("2024-06-01"), [], {})
    for scores in ([(1, 0.0), (2, 0.25)], [(1, 1.0), (3, 0.25)]):
        record_scores(
            ws, model, spark.createDataFrame(scores, "user_id long, p_retained double")
        )
    distribution_df = predictions.report_retention_scores(ws, task)
    assert collect_sorted_rows(distribution_df) == [
        (False, 0.2, 2, 0.25),
        (True, 0.9, 1, 1.0),
    ]


def test_reported_distribution_matches_score_histogram(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = (
        predictions.registration_retention_scoring(spark, data_dir)
        .toPandas()
        .p_retained
    )
    actual = predictions.retention_score_distribution(spark, data_dir).toPandas()
    expected = (np.floor(scores * 10).clip(upper=9) / 10).value_counts()
    assert actual.groupby("lower_edge").users.sum().to_dict() == expected.to_dict()


def test_segmentation_reuses_stored_model_and_counts_latest_assignments(workspace):
    def make_games(hours: list[int]) -> list[dict]:
        start_times = enumerate(f"2024-06-01 {hour:02d}:00" for hour in hours)
        return [
            {"user_id": user_id, "start_time": start} for user_id, start in start_times
        ] * 50

    config = segments.TIME_OF_DAY
    run_date = on("2024-06-01")
    ws = workspace(played_games=make_games([8, 20, 20]))
    segments_df = segments.segment_players(ws, config, run_date, retrain=True)
    assert collect_sorted_rows(segments_df, "user_id", "segment") == [
        (0, 2),
        (1, 1),
        (2, 1),
    ]
    ws = workspace(played_games=make_games([8, 8]))
    segments.segment_players(ws, config, run_date)
    assert collect_sorted_rows(segments.segment_sizes(ws), "segment", "users") == [
        (1, 1),
        (2, 2),
    ]


def test_tier_number_decreases_as_share_increases(spark, data_dir):
    actual = segments.preference_tiers(spark, data_dir).toPandas()
    assert len(actual) == 5 * len(
        run_sql_definition("platform_preference_features", data_dir)
    )
    for _, users in actual.groupby("cluster_type"):
        assert users.sort_values(["share", "tier"]).tier.is_monotonic_decreasing
        assert ((users.tier == 1) == (users.share >= 0.99)).all()
        assert ((users.tier == 5) == (users.share < 0.01)).all()
        clustered_users = users[users.tier.between(2, 4)]
        assert set(clustered_users.tier) == set(
            [2, 3, 4][: clustered_users.share.nunique()]
        )
        if len(clustered_users):
            points = clustered_users[["share"]].to_numpy()
            tiers = clustered_users.tier.to_numpy()
            assert nearest_centroid_agreement(points, tiers) >= 0.95


def test_bootstrap_interval_matches_numpy_resampling(spark, large_dir):
    rng = np.random.default_rng(0)
    scores = (
        run_sql_definition("value_scores", large_dir)
        .groupby(["days_observation", "days_horizon"])
        .score
    )
    intervals = ltv_bootstrap_interval(spark, large_dir).collect()
    assert len(intervals) == len(scores)
    for row in intervals:
        values = scores.get_group((row.days_observation, row.days_horizon))
        means = [
            rng.choice(values.to_numpy(), len(values)).mean() for _ in range(10_000)
        ]
        assert (row.devices, row.mean_score) == pytest.approx(
            (len(values), values.mean())
        )
        expected = pytest.approx(
            np.quantile(means, [0.05, 0.95]), abs=0.3 * values.sem()
        )
        assert [row.lower_bound, row.upper_bound] == expected
