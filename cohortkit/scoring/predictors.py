"""Run inference in the JVM for externally trained models.

The ``predictor`` in a model card has one of three types:

* ``linear``: per-feature ``weights`` and an ``intercept``;
* ``trees``: a list of ``trees`` whose ``mean`` or ``sum`` (``combine``) is added to an
  ``intercept``, which covers random forests and boosting. A tree is a leaf value or a split
  ``{"feature", "threshold", "above", "otherwise"}``; nulls follow the branch named by ``missing``,
  which defaults to ``otherwise``;
* ``pipeline``: a Spark ML pipeline saved alongside the card. The score is its ``output`` column or,
  if ``target_class`` is set, that class's element of the output vector.

The first two apply the inverse of a ``link`` function: ``logit`` (default), ``log`` or ``identity``.
"""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.scoring.model_store import SuppliedModel, UnusableModel

Tree = float | dict

_INVERSE_LINKS = {
    "logit": lambda value: 1 / (1 + F.exp(-value)),
    "log": F.exp,
    "identity": lambda value: value,
}


def with_score(df: DataFrame, model: SuppliedModel, score_col: str) -> DataFrame:
    """Add a score column, using only the ``features`` in the model card, cast to double."""
    features = model.card["features"]
    predictor = model.card["predictor"]
    model.require(features, df)
    if predictor["type"] != "pipeline":
        return df.withColumn(score_col, build_prediction_expr(predictor, features))

    input_df = df.select(
        F.struct("*").alias("_row"),
        *(F.col(feature).cast("double") for feature in features),
    )
    pipeline = PipelineModel.load((model.folder / model.card["pipeline"]).path)
    score = F.col(predictor["output"])
    if "target_class" in predictor:
        score = vector_to_array(score)[predictor["target_class"]]
    return pipeline.transform(input_df).select(
        "_row.*", score.cast("double").alias(score_col)
    )


def build_prediction_expr(predictor: dict, features: Sequence[str]) -> Column:
    """Compile a linear model or tree ensemble into a single column expression."""

    def feature_to_sql(feature: str) -> str:
        if feature not in features or not feature.isidentifier():
            raise UnusableModel(f"{feature!r} is not among the model's features")
        return f"CAST(`{feature}` AS DOUBLE)"

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, dict):
            return _number(tree)
        is_above = f"{feature_to_sql(tree['feature'])} > {_number(tree['threshold'])}"
        if tree.get("missing") == "above":
            is_above = f"({is_above}) IS NOT FALSE"
        return f"IF({is_above}, {tree_to_sql(tree['above'])}, {tree_to_sql(tree['otherwise'])})"

    # A SQL string is parsed in one JVM call, whereas the Column API needs several calls per split.
    match predictor:
        case {"type": "linear", "weights": dict(weights)}:
            terms = [
                f"{_number(weight)} * {feature_to_sql(name)}"
                for name, weight in weights.items()
            ]
            divisor = 1
        case {
            "type": "trees",
            "trees": [_, *_] as trees,
            "combine": "mean" | "sum" as combine,
        }:
            terms = list(map(tree_to_sql, trees))
            divisor = len(trees) if combine == "mean" else 1
        case _:
            raise UnusableModel(
                "Expected linear weights, or trees and how to combine them"
            )
    if (link := predictor.get("link", "logit")) not in _INVERSE_LINKS:
        raise UnusableModel(f"Unknown link {link!r}")
    # A flat array keeps the expression shallow and codegen methods small for any ensemble size.
    total = F.aggregate(
        F.array(*map(F.expr, ["0D", *terms])), F.lit(0.0), lambda acc, x: acc + x
    )
    return _INVERSE_LINKS[link](total / divisor + float(predictor.get("intercept", 0)))


def _number(value: float) -> str:
    if not isinstance(value, int | float) or not math.isfinite(value):
        raise UnusableModel(f"Expected a finite number, not {value!r}")
    return f"{float(value)!r}D"
