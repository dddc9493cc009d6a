"""Model registry, point-in-time model selection and score history."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.functions.text import DATE, INT, TEXT, piece
from cohortkit.operators.calendar import fill_missing_days
from cohortkit.operators.ranking import latest_per_key
from cohortkit.period import REPORTED, Period
from cohortkit.scoring.imported import HORIZON_COLUMNS
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

MODELS_TABLE = "models"

_MODEL_FILE_PATTERN = r"\A([a-z_]+)_model_v(\d+)_(\d+)_(\d+)_([\d-]+)\.pkl\z"
_MODEL_FILE_PARTS = {
    "kind": TEXT,
    "model_version": INT,
    "days_observation": INT,
    "days_horizon": INT,
    "model_date": DATE,
}


@dataclass(frozen=True)
class StoredModel:
    """A registered model. Its ``parameters`` are stored as JSON, so loading never executes code."""

    kind: str
    version: int
    model_date: date
    features: list[str]
    parameters: dict


def store_model(
    ws: Workspace,
    kind: str,
    model_date: date,
    features: Sequence[str],
    parameters: dict,
) -> DataFrame:
    """Add a model to the registry under the next version, and return the registry."""
    table = ws.table(MODELS_TABLE)
    model_df = ws.spark.range(1, numPartitions=1).select(
        *alias_columns(
            kind=F.lit(kind),
            version=F.lit(table.version() + 1),
            model_date=F.lit(model_date),
            features=F.lit(list(features)).cast("array<string>"),
            parameters=F.lit(json.dumps(parameters)),
        )
    )
    return table.append(model_df).read()


def load_model(ws: Workspace, kind: str, as_of: date) -> StoredModel:
    """Load the latest model of a kind as of a date, to avoid look-ahead bias in backfills."""
    candidates = (
        ws.table(MODELS_TABLE)
        .read()
        .filter((F.col("kind") == kind) & (F.col("model_date") <= as_of))
    )
    row = candidates.orderBy(F.desc("model_date"), F.desc("version")).first()
    if row is None:
        raise LookupError(f"No {kind} model is dated {as_of} or earlier")
    return StoredModel(**{**row.asDict(), "parameters": json.loads(row.parameters)})


def record_scores(ws: Workspace, model: StoredModel, scores: DataFrame) -> DataFrame:
    """Append scores to ``<kind>_scores`` with model version, timestamp and UUID; return them."""
    history = ws.table(f"{model.kind}_scores", "score_run")
    run_id = history.version() + 1
    audit_cols = alias_columns(
        model_version=F.lit(model.version),
        scored_at=F.current_timestamp(),
        score_id=F.uuid(),
    )
    history.replace_partition(scores.select("*", *audit_cols), score_run=run_id)
    return history.read_partition(score_run=run_id).select(*scores.columns)


def latest_scores(ws: Workspace, kind: str, key_cols: list[str]) -> DataFrame:
    """Return the latest recorded score of the given kind for each key."""
    return latest_per_key(ws.table(f"{kind}_scores").read(), key_cols, ["score_run"])


def select_models_asof(model_paths: DataFrame, period: Period) -> DataFrame:
    """Select the latest model, if any, as of each day for each model kind and horizon."""
    file_name = piece("model_path", "/", -1)
    parsed_cols = (
        parser.parse(
            F.regexp_extract(file_name, _MODEL_FILE_PATTERN, group_index)
        ).alias(name)
        for group_index, (name, parser) in enumerate(_MODEL_FILE_PARTS.items(), 1)
    )
    key_cols = ["kind", *HORIZON_COLUMNS]
    releases = (
        materialize(model_paths.select("model_path").distinct())
        .select("model_path", *parsed_cols)
        .dropna()
        .groupBy(*key_cols, F.col("model_date").alias("predict_date"))
        .agg(
            F.max(F.struct("model_date", "model_version", "model_path")).alias("model")
        )
    )
    return (
        fill_missing_days(releases, key_cols, "predict_date", period)
        .withColumn(
            "model",
            F.max("model").over(Window.partitionBy(*key_cols).orderBy("predict_date")),
        )
        .filter(period.covers("predict_date"))
        .select(
            *key_cols,
            "predict_date",
            "model.model_path",
            "model.model_version",
            "model.model_date",
        )
    )


def model_selection_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active imported model per kind, horizon and day, through run date + 1."""
    return select_models_asof(Inputs(spark, data_dir).scores, REPORTED.widen(after=1))
