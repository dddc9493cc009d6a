"""Generalized linear models, trained with Spark ML and applied as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortkit.session import cached

# Ridge penalty strength as an equivalent row count, so it weakens as the training set grows.
PRIOR_ROWS = 100
_MIN_PENALTY = 1e-4
# Further digits depend on floating-point summation order and are not reproducible.
_STORED_DECIMAL_PLACES = 6


def _signed_log(feature: str) -> Column:
    """Apply signed log1p so outliers in long-tailed counts and amounts do not dominate the fit."""
    value = F.col(feature).cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


@dataclass(frozen=True)
class Regression:
    """A 'binomial' model of a probability or a 'poisson' model of a non-negative amount.

    ``terms`` holds each feature's weight and training range. Values are clipped to that range to
    prevent extrapolation. Without terms, the model predicts the training ``mean``.
    """

    family: str
    mean: float
    intercept: float = 0.0
    terms: dict[str, tuple[float, float, float]] = field(default_factory=dict)

    def predict(self) -> Column:
        if not self.terms:
            return F.lit(self.mean)
        linear = self.intercept + sum(
            weight * F.least(F.greatest(_signed_log(name), F.lit(low)), F.lit(high))
            for name, (weight, low, high) in self.terms.items()
        )
        return 1 / (1 + F.exp(-linear)) if self.family == "binomial" else F.exp(linear)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: Column,
        family: str,
        default: float,
    ) -> Regression:
        """Fit on the non-constant features. If ``df`` is empty, the model predicts ``default``."""
        feature_cols = [_signed_log(name).alias(name) for name in features]
        with cached(
            df.select(*feature_cols, label.cast("double").alias("label"))
        ) as train_df:
            summary = (
                train_df.agg(*map(_feature_stats, train_df.columns)).first().asDict()
            )
            label_stats = summary.pop("label")
            if not label_stats.n:
                return cls(family, default)
            mean = round(label_stats.mean, 2 * _STORED_DECIMAL_PLACES)
            nonconstant = {
                name: stats for name, stats in summary.items() if stats.low < stats.high
            }
            if not nonconstant or label_stats.low == label_stats.high:
                return cls(family, mean)
            penalty = max(PRIOR_ROWS / label_stats.n, _MIN_PENALTY)
            return cls(
                family, mean, *_fit_ridge(train_df, nonconstant, family, penalty)
            )


def _feature_stats(column: str) -> Column:
    agg_fns = {
        "n": F.count,
        "mean": F.avg,
        "stddev": F.stddev_pop,
        "low": F.min,
        "high": F.max,
    }
    return F.struct(*(fn(column).alias(name) for name, fn in agg_fns.items())).alias(
        column
    )


def _fit_ridge(
    train_df: DataFrame, summary: dict[str, Row], family: str, penalty: float
) -> tuple[float, dict]:
    """Fit on standardized features and return the unstandardized intercept and terms."""
    standardized = (
        (F.col(name) - stats.mean) / stats.stddev for name, stats in summary.items()
    )
    vectors = train_df.select(
        array_to_vector(F.array(*standardized)).alias("features"), "label"
    )
    model = GeneralizedLinearRegression(family=family, regParam=penalty).fit(vectors)
    intercept, terms = model.intercept, {}
    for (name, stats), coefficient in zip(summary.items(), model.coefficients):
        weight = float(coefficient) / stats.stddev
        intercept -= weight * stats.mean
        terms[name] = round(weight, _STORED_DECIMAL_PLACES), stats.low, stats.high
    return round(intercept, _STORED_DECIMAL_PLACES), terms
