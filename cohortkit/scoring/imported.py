"""Import scores from externally trained models and select the latest valid ones."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.rules import bucketize
from cohortkit.operators.ranking import latest_per_key
from cohortkit.sources.workspace import Workspace

# Upper probability bound of each churn risk band.
RISK_BANDS = {"low": 0.3, "medium": 0.7, "high": 1.0}
VALUE_MODEL_VERSION = 2
HEADLINE_OBSERVED_DAYS = 7
HEADLINE_HORIZON_DAYS = 90

HORIZON_COLUMNS = ["days_observation", "days_horizon"]


def import_scores(ws: Workspace) -> DataFrame:
    """Append new scores to a copy in the output directory, where erasure requests can apply."""
    table = ws.table("model_scores", month_of="predict_date")
    scores = ws.inputs.scores
    return table.append(
        scores.join(table.read_like(scores), "score_id", "left_anti")
    ).read()


def is_headline_horizon() -> Column:
    """Match the predictions used in reports: a 7-day observation window and 90-day horizon."""
    observation_days, horizon_days = (F.col(name) for name in HORIZON_COLUMNS)
    return (observation_days == HEADLINE_OBSERVED_DAYS) & (
        horizon_days == HEADLINE_HORIZON_DAYS
    )


def latest_churn_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid churn score and its risk ``category`` per user and prediction date.

    The highest model version takes precedence, followed by the most recent update.
    """
    valid_scores = scores.filter(
        (F.col("kind") == "churn") & F.col("score").between(0, 1)
    )
    order_cols = ["model_version", "updated_at", "score_id"]
    latest = latest_per_key(
        valid_scores.dropna(subset=["user_id"]), ["user_id", "predict_date"], order_cols
    )
    return latest.withColumn("category", bucketize("score", RISK_BANDS))


def latest_value_scores(
    scores: DataFrame, *kinds: str, version: int = VALUE_MODEL_VERSION
) -> DataFrame:
    """Return the latest finite score per device, kind and horizon for the given model version."""
    matches_model = F.col("kind").isin(*kinds) & (F.col("model_version") == version)
    valid_scores = scores.filter(
        matches_model & F.col("idfv").isNotNull() & (F.abs("score") < math.inf)
    )
    return latest_per_key(
        valid_scores, ["idfv", "kind", *HORIZON_COLUMNS], ["updated_at", "score_id"]
    )
