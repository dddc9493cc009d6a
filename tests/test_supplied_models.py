"""Externally trained models are selected by date, applied as trained, and never executed as code."""

import json
import math
import os
import random
from dataclasses import asdict, replace

import pytest
from cohortkit.period import Period
from cohortkit.scoring.predictors import build_prediction_expr
from cohortkit.scoring.supplied_scores import (
    score_with_supplied_models,
)
from tests.support import on
from tests.test_cli import run

MAY_31 = Period.day(on("2024-05-31"))


def players(
    days_played: dict[int, list[int]], signup_dates: dict[int, str] | None = None
) -> dict:
    """Build users (created 2020-01-01 by default) with a game on each given day of May 2024."""
    signup_dates = dict.fromkeys(days_played, "2020-01-01") | (signup_dates or {})
    return {
        "dim_users": [
            {"user_id": user_id, "createdate": day}
            for user_id, day in signup_dates.items()
        ],
        "played_games": [
            {"user_id": user_id, "start_time": f"2024-05-{day:02d}"}
            for user_id, days in days_played.items()
            for day in days
        ],
    }


def test_large_ensemble_matches_reference_tree_traversal(spark):
    rng = random.Random(9)

    def build_tree(depth: int):
        if not depth:
            return rng.uniform(-1, 1) * 1e-1
        split = {"feature": rng.choice("abc"), "threshold": rng.randint(-3, 3)}
        split["missing"] = rng.choice(["above", "otherwise"])
        return {
            **split,
            "above": build_tree(depth - 1),
            "otherwise": build_tree(depth - 1),
        }

    def evaluate_tree(tree, row: dict) -> float:
        if not isinstance(tree, dict):
            return tree
        if (value := row[tree["feature"]]) is None:
            return evaluate_tree(tree[tree["missing"]], row)
        return evaluate_tree(
            tree["above" if value > tree["threshold"] else "otherwise"], row
        )

    trees = [build_tree(4) for _ in range(300)]
    score_expr = build_prediction_expr(
        {"type": "trees", "trees": trees, "combine": "sum", "intercept": -1}, [*"abc"]
    )
    values = [
        tuple(rng.choice([None, *range(-4, 5)]) for _ in "abc") for _ in range(50)
    ]
    features_df = spark.createDataFrame(values, "a int, b int, c int")
    for row in features_df.withColumn("p", score_expr).collect():
        assert row.p == pytest.approx(
            1 / (1 + math.exp(1 - sum(evaluate_tree(t, row) for t in trees)))
        )
