"""Reports on imported predictions: adjusted values, trends and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.events import PAYMENT_EVENTS, deduplicate_events
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import money_total
from cohortkit.operators.cohorts import with_age
from cohortkit.operators.joins import null_safe_join
from cohortkit.operators.order_statistics import quantiles
from cohortkit.operators.statistics import bootstrap_mean, cumulative_share, histograms
from cohortkit.scoring.imported import (
    HEADLINE_OBSERVED_DAYS,
    HORIZON_COLUMNS,
    is_headline_horizon,
    latest_churn_scores,
    latest_value_scores,
)
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize

RESIDUAL_MULTIPLIERS = (0.25, 0.5)
BIAS_QUANTILE = 0.001
TREND_QUANTILES = {
    "p01": 0.01,
    "p025": 0.025,
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p975": 0.975,
    "p99": 0.99,
}


def adjust_residuals(
    residuals: DataFrame,
    events: DataFrame,
    multipliers: Sequence[float] = RESIDUAL_MULTIPLIERS,
) -> DataFrame:
    """Convert residual scores to total revenue predictions by adding multiples of observed revenue.

    Even devices that never pay get a small positive prediction. This bias is estimated as a low
    quantile of all predictions and subtracted from each.
    """
    daily_revenue = (
        deduplicate_events(events, PAYMENT_EVENTS, "idfv", "event_day", "num_attr1")
        .groupBy("idfv", "event_day")
        .agg(F.sum("num_attr1").alias("paid"))
    )
    observed = F.col("observed")
    in_window = F.col("age").between(0, HEADLINE_OBSERVED_DAYS - 1)
    future_revenue = F.greatest(
        F.lit(0.0), F.col("score") + sum(multipliers) * observed
    )
    raw_df = materialize(
        with_age(residuals, daily_revenue, "idfv", "install_date", "event_day")
        .groupBy("idfv", "score")
        .agg(money_total("paid", in_window).alias("observed"))
        .select("idfv", "observed", (observed + future_revenue).alias("raw_prediction"))
    )
    (bias,) = quantiles(raw_df, [], "raw_prediction", floor=BIAS_QUANTILE).first()
    return raw_df.withColumn("predicted_revenue", F.col("raw_prediction") - bias)


def score_trend(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the count, mean and exact quantiles of the scores per group."""
    means = scores.groupBy(*keys).agg(
        *alias_columns(devices=F.count("*"), mean_score=F.avg("score"))
    )
    return null_safe_join(
        means, quantiles(scores, keys, "score", **TREND_QUANTILES), keys, "inner"
    )


def _value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_value_scores(Inputs(spark, data_dir).scores, "ltv")


def ltv_residual_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's predicted 90-day LTV from its residual score and first-week revenue."""
    residuals = _value_scores(spark, data_dir).filter(is_headline_horizon())
    return adjust_residuals(residuals, Inputs(spark, data_dir).events)


def churn_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count and score range per prediction date and churn-risk category."""
    return (
        latest_churn_scores(Inputs(spark, data_dir).scores)
        .groupBy("predict_date", "category")
        .agg(
            *alias_columns(
                users=F.count("*"), min_score=F.min("score"), max_score=F.max("score")
            )
        )
    )


def ltv_prediction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact percentiles of predicted LTV per install date and horizon."""
    return score_trend(
        _value_scores(spark, data_dir), ["install_date", *HORIZON_COLUMNS]
    )


def ltv_bootstrap_interval(
    spark: SparkSession, data_dir: str, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute the mean predicted LTV per horizon, with a 90% bootstrap confidence interval."""
    scores = _value_scores(spark, data_dir)
    return bootstrap_mean(
        scores, HORIZON_COLUMNS, "idfv", "score", resamples, seed=seed
    ).select(
        *HORIZON_COLUMNS,
        *alias_columns(
            devices=F.col("n"), mean_score=F.col("mean"), resamples=F.lit(resamples)
        ),
        "lower_bound",
        "upper_bound",
    )


def ltv_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices by descending predicted LTV and compute their cumulative share of the total."""
    scores = _value_scores(spark, data_dir).select(*HORIZON_COLUMNS, "idfv", "score")
    return cumulative_share(scores, HORIZON_COLUMNS, "score", "idfv")


def ltv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of predicted 90-day LTV using the Freedman-Diaconis and Scott rules."""
    scores = _value_scores(spark, data_dir).filter(is_headline_horizon())
    return histograms(scores, "score").withColumnRenamed("count", "devices")
