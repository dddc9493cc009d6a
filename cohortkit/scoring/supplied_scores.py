"""Daily churn, retention and LTV scoring with externally trained models.

In addition to ``version``, ``model_date``, ``features`` and ``predictor``, a model card specifies
the feature window lengths (in days) used in training, listed per kind in :data:`MODEL_KINDS`. It
may also define score ``bands``: upper ``edges`` and ``labels``, with one more label than edges.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features.churn import ChurnWindow, veteran_features
from cohortkit.features.installs import build_value_features
from cohortkit.features.retention import new_account_features, new_depositor_features
from cohortkit.functions.rules import bucketize
from cohortkit.operators.joins import create_empty_df, union_by_name
from cohortkit.period import Period, add_days
from cohortkit.scoring.example_models import CHURN_MODELS
from cohortkit.scoring.model_store import (
    SuppliedModel,
    UnusableModel,
    model_in_force,
    save_model,
)
from cohortkit.scoring.predictors import build_prediction_expr, with_score
from cohortkit.session import run_concurrently
from cohortkit.sources.location import Location
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

log = logging.getLogger(__name__)

# The day before the first example model, the last active days of two, and the third's first day.
EXAMPLE_RUN_DATES = (
    date(2024, 2, 29),
    date(2024, 4, 30),
    date(2024, 5, 31),
    date(2024, 6, 1),
)
_DATES_PER_BATCH = 4


@dataclass(frozen=True)
class ModelKind:
    """The entity key schema, score column and feature builder for a kind of model.

    ``features`` takes a workspace, a run date and the card's ``day_counts``. It returns features
    for the entities to score on that date, with the label dropped to prevent target leakage.
    """

    name: str
    subject: str
    score: str
    day_counts: tuple[str, ...]
    features: Callable[..., DataFrame]


def _build_veteran_features(
    ws: Workspace, run_date: date, *day_counts: int
) -> DataFrame:
    window = ChurnWindow(add_days(run_date, 1), *day_counts)
    features = veteran_features(ws.inputs, window).drop("churned")
    return features.withColumn("predict_date", F.lit(window.predict_date))


def _build_cohort_features(
    build: Callable[..., DataFrame],
    ws: Workspace,
    run_date: date,
    observed: int,
    horizon: int,
) -> DataFrame:
    cohort_day = Period.day(add_days(run_date, 1 - observed))
    return build(ws.inputs, cohort_day, observed, horizon).drop("retained")


def _installs(ws: Workspace, run_date: date, observed: int, horizon: int) -> DataFrame:
    install_day = Period.day(add_days(run_date, -observed))
    return build_value_features(ws, install_day, observed, horizon).drop(
        f"day{horizon}_cef"
    )


def _retention(name: str, build: Callable[..., DataFrame]) -> ModelKind:
    key_schema = "cohort_day date, user_id bigint"
    return ModelKind(
        name,
        key_schema,
        "p_retained",
        _HORIZON_FIELDS,
        partial(_build_cohort_features, build),
    )


_HORIZON_FIELDS = ("observed_days", "horizon_days")
CHURN = ModelKind(
    "churn",
    "predict_date date, user_id bigint",
    "p_churn",
    ("observed_days", "churn_days", "veteran_days"),
    _build_veteran_features,
)
MODEL_KINDS = {
    kind.name: kind
    for kind in (
        CHURN,
        _retention("registration_retention", new_account_features),
        _retention("depositor_retention", new_depositor_features),
        ModelKind(
            "ltv",
            "install_day date, idfv string",
            "predicted_revenue",
            _HORIZON_FIELDS,
            _installs,
        ),
    )
}


def add_model(
    ws: Workspace, kind: ModelKind, card: dict, pipeline: PipelineModel | None = None
) -> SuppliedModel:
    """Validate the model card and save the model."""
    if missing := {
        "version",
        "model_date",
        "features",
        "predictor",
        *kind.day_counts,
    } - set(card):
        raise UnusableModel(f"The card of a {kind.name} model lacks {sorted(missing)}")
    _score_category(card, kind.score)
    if card["predictor"]["type"] != "pipeline":
        build_prediction_expr(card["predictor"], card["features"])
    elif pipeline is None:
        raise UnusableModel("The card describes a pipeline, but none was supplied")
    return save_model(ws, kind.name, card, pipeline)


def register_model(
    ws: Workspace, kind: ModelKind, card: Location, pipeline: str | None = None
) -> None:
    """Register a model from a JSON model card and an optional saved Spark ML pipeline."""
    add_model(
        ws,
        kind,
        json.loads(card.read_text()),
        pipeline and PipelineModel.load(pipeline),
    )


def _score_category(card: dict, score_col: str) -> Column:
    if "bands" not in card:
        return F.lit(None).cast("string")
    edges = card["bands"]["edges"]
    labels = card["bands"]["labels"]
    if len(set(labels)) != len(edges) + 1 or edges != sorted(edges):
        raise UnusableModel("Bands need ascending edges, and one more label than edges")
    return bucketize(score_col, dict(zip(labels, [*edges, float("inf")])))


def score_with_supplied_models(
    ws: Workspace, kind: ModelKind, run_dates: Period
) -> DataFrame:
    """Score each run date with the model that was active on that date.

    Churn is predicted for the next day; other kinds score the cohort whose observation window ends
    on the run date. Scores are appended to ``supplied_<kind>_scores`` and returned. Dates without
    a model are skipped with a warning.
    """
    return _score_dates(ws, kind, run_dates.days())


def _score_dates(
    ws: Workspace, kind: ModelKind, run_dates: Sequence[date]
) -> DataFrame:
    schema = f"{kind.subject}, model_version int, {kind.score} double, category string"
    pending_runs, score_dfs = [], [empty_df := create_empty_df(ws.spark, schema)]
    for run_date in run_dates:
        if model := model_in_force(ws, kind.name, run_date):
            pending_runs.append((model, run_date))
        else:
            log.warning(
                "No %s model is dated %s or earlier; nobody is scored",
                kind.name,
                run_date,
            )

    def compute_scores(model: SuppliedModel, run_date: date) -> DataFrame:
        features = kind.features(
            ws, run_date, *(model.card[name] for name in kind.day_counts)
        )
        scored_df = with_score(features, model, kind.score)
        categorized_df = scored_df.withColumn(
            "category", _score_category(model.card, kind.score)
        )
        return materialize(
            categorized_df.select(*empty_df.drop("model_version").columns)
        )

    history = ws.table(f"supplied_{kind.name}_scores", "score_run")
    for offset in range(0, len(pending_runs), _DATES_PER_BATCH):
        batch = pending_runs[offset : offset + _DATES_PER_BATCH]
        results = run_concurrently(
            ws.spark, *(partial(compute_scores, *run) for run in batch)
        )
        score_dfs += [
            model.record(history, scores) for (model, _), scores in zip(batch, results)
        ]
    return union_by_name(score_dfs).select(*empty_df.columns)


def supplied_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score churn on four run dates using successive models: one linear and two tree ensembles."""
    ws = Workspace.scratch(spark, data_dir)
    for card in CHURN_MODELS:
        add_model(ws, CHURN, card)
    return _score_dates(ws, CHURN, EXAMPLE_RUN_DATES)
