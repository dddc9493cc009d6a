"""Train and apply the churn, retention and lifetime value models.

Training and scoring are separate jobs that share only the model registry. Models are retrained
periodically, and each daily cohort is scored with the latest model as of that day.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.features import installs, retention
from cohortkit.features.churn import (
    PREDICT_DATE,
    ChurnWindow,
    check_coverage,
    veteran_features,
)
from cohortkit.functions.columns import flag, holds, alias_columns
from cohortkit.functions.rules import bucketize
from cohortkit.period import FIRST_DAY, RUN_DATE, Period, add_days
from cohortkit.scoring.imported import RISK_BANDS
from cohortkit.scoring.registry import (
    latest_scores,
    load_model,
    record_scores,
    store_model,
)
from cohortkit.scoring.regression import Regression
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

CHURN_FEATURES = [
    "days_played",
    "recency_days",
    "games",
    "tournaments",
    "free_games",
    "paid_games",
    "deposit_count",
    "deposit_amount",
    "withdrawal_amount",
    "last_balance",
    "sessions",
    "session_seconds",
    "has_app",
    "country_code",
]
VALUE_FEATURES = [
    "day1_cef",
    "day3_cef",
    "day5_cef",
    "day7_cef",
    "stagnant_spans",
    "num_events",
    "event_seconds",
    "platform_code",
    "is_organic",
]
# Train/test split date for standalone reports: train on earlier cohorts and score the rest.
FIRST_SCORED_COHORT = date(2024, 2, 1)
# Skip the first month of data, in which existing devices look like new installs.
TRAINING_INSTALL_PERIOD = Period(date(2023, 11, 1), add_days(FIRST_SCORED_COHORT, -1))
SCORING_INSTALL_PERIOD = Period(
    FIRST_SCORED_COHORT, add_days(RUN_DATE, -installs.HORIZON_DAYS)
)


@dataclass(frozen=True)
class RetentionTask:
    """Configuration for a retention model: its kind, cohort feature builder and feature columns."""

    kind: str
    build: Callable[[Inputs, Period], DataFrame]
    features: tuple[str, ...]


NEW_ACCOUNTS = RetentionTask(
    "registration_retention",
    retention.new_account_features,
    (
        "days_played",
        "first_played",
        "last_played",
        "no_payout_games",
        "free_games",
        "paid_games",
        "max_fee",
        "avg_fee",
        "median_fee",
        "var_fee",
        "cef",
        "net_winnings",
        "last_balance",
        "is_banned",
    ),
)
# Calendar features are excluded because later cohorts always fall outside their training range.
NEW_DEPOSITORS = RetentionTask(
    "depositor_retention",
    retention.new_depositor_features,
    (
        "entry_days",
        "cef",
        "deposit_count",
        "deposit_amount",
        "awards",
        "intro_p1_events",
        "intro_p2_events",
        "used_wallet",
    ),
)
RETENTION_TASKS = {task.kind: task for task in (NEW_ACCOUNTS, NEW_DEPOSITORS)}


def _train_classifier(
    ws: Workspace,
    kind: str,
    model_date: date,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    model = Regression.fit(
        train_df, feature_cols, F.col(label_col), "binomial", default=0.5
    )
    return store_model(ws, kind, model_date, feature_cols, asdict(model))


def train_churn_model(ws: Workspace, model_date: date) -> DataFrame:
    """Train the churn model on the latest prediction date with labels known by the model date."""
    window = ChurnWindow(add_days(model_date, -ChurnWindow.churn_days))
    check_coverage(ws, window, with_labels=True)
    train_df = materialize(veteran_features(ws.inputs, window))
    return _train_classifier(
        ws, "churn", model_date, train_df, CHURN_FEATURES, "churned"
    )


def score_churn(ws: Workspace, predict_date: date) -> DataFrame:
    """Score each veteran player's risk of not playing in the 30 days from the prediction date."""
    model = load_model(ws, "churn", predict_date)
    churn_probability = Regression(**model.parameters).predict()
    scores = veteran_features(ws.inputs, ChurnWindow(predict_date)).select(
        "user_id",
        *alias_columns(predict_date=F.lit(predict_date), p_churn=churn_probability),
    )
    return record_scores(
        ws, model, scores.withColumn("category", bucketize("p_churn", RISK_BANDS))
    )


def train_retention_model(
    ws: Workspace, task: RetentionTask, cohorts: Period, model_date: date
) -> DataFrame:
    """Train a retention model on the users in the given cohorts."""
    train_df = materialize(task.build(ws.inputs, cohorts))
    return _train_classifier(
        ws, task.kind, model_date, train_df, task.features, "retained"
    )


def score_retention(
    ws: Workspace, task: RetentionTask, cohorts: Period, run_date: date
) -> DataFrame:
    """Predict the probability that users in the given cohorts return after their first week."""
    return _score_retention(ws, task, task.build(ws.inputs, cohorts), run_date)


def _score_retention(
    ws: Workspace, task: RetentionTask, features: DataFrame, run_date: date
) -> DataFrame:
    model = load_model(ws, task.kind, run_date)
    scores = features.select(
        "user_id",
        "cohort_day",
        *alias_columns(
            days_observation=F.lit(retention.OBSERVED_DAYS),
            days_horizon=F.lit(retention.HORIZON_DAYS),
            p_retained=Regression(**model.parameters).predict(),
        ),
    )
    return record_scores(ws, model, scores)


def report_retention_scores(
    ws: Workspace, task: RetentionTask, bins: int = 10
) -> DataFrame:
    """Write a histogram of users' latest retention scores, split by app and non-app users."""
    app_users = ws.inputs.events.select(
        "user_id", F.lit(True).alias("uses_app")
    ).distinct()
    bin_index = F.least(F.floor(F.col("p_retained") * bins), F.lit(bins - 1))
    distribution = (
        latest_scores(ws, task.kind, ["user_id"])
        .join(app_users, "user_id", "left")
        .groupBy(
            *alias_columns(
                uses_app=holds(F.col("uses_app")), lower_edge=bin_index / bins
            )
        )
        .agg(*alias_columns(users=F.count("*"), mean_score=F.avg("p_retained")))
    )
    return ws.table(f"{task.kind}_distribution").overwrite(distribution).read()


def _train_value(ws: Workspace, features: DataFrame, model_date: date) -> DataFrame:
    """Train a two-part (hurdle) lifetime value model.

    Most devices never pay again, so payment probability and amount are modeled separately.
    """
    future_fees = F.col(f"day{installs.HORIZON_DAYS}_cef") - F.col(
        f"day{installs.OBSERVED_DAYS}_cef"
    )
    propensity_model = Regression.fit(
        features, VALUE_FEATURES, flag(future_fees > 0), "binomial", default=0.0
    )
    amount_model = Regression.fit(
        features.filter(future_fees > 0),
        VALUE_FEATURES,
        future_fees,
        "poisson",
        default=0.0,
    )
    return store_model(
        ws,
        "ltv",
        model_date,
        VALUE_FEATURES,
        {"pays": asdict(propensity_model), "amount": asdict(amount_model)},
    )


def _score_value(ws: Workspace, features: DataFrame, run_date: date) -> DataFrame:
    model = load_model(ws, "ltv", run_date)
    pay_probability, amount = (
        Regression(**model.parameters[component]).predict()
        for component in ("pays", "amount")
    )
    observed_fees = F.col(f"day{installs.OBSERVED_DAYS}_cef")
    revenue_cols = alias_columns(
        observed_revenue=observed_fees,
        predicted_revenue=observed_fees + pay_probability * amount,
    )
    return record_scores(
        ws, model, features.select("idfv", "install_day", *revenue_cols)
    )


def train_value_model(ws: Workspace, cohorts: Period, model_date: date) -> DataFrame:
    """Train a model on the given install cohorts to predict entry fees after the first week."""
    return _train_value(
        ws, materialize(installs.build_value_features(ws, cohorts)), model_date
    )


def score_value(ws: Workspace, cohorts: Period, run_date: date) -> DataFrame:
    """Predict 90-day entry fees for the devices in the given install cohorts."""
    return _score_value(ws, installs.build_value_features(ws, cohorts), run_date)


def churn_scoring(
    spark: SparkSession, data_dir: str, predict_date: date = PREDICT_DATE
) -> DataFrame:
    """Train on the previous month and return each veteran player's churn score and risk band."""
    ws = Workspace.scratch(spark, data_dir)
    train_churn_model(ws, predict_date)
    return score_churn(ws, predict_date)


def _backtest_retention(ws: Workspace, task: RetentionTask) -> DataFrame:
    mature_cohorts = Period(FIRST_DAY, add_days(RUN_DATE, 1 - retention.HORIZON_DAYS))
    features = materialize(task.build(ws.inputs, mature_cohorts))
    is_holdout = F.col("cohort_day") >= FIRST_SCORED_COHORT
    _train_classifier(
        ws, task.kind, RUN_DATE, features.filter(~is_holdout), task.features, "retained"
    )
    return _score_retention(ws, task, features.filter(is_holdout), RUN_DATE)


def registration_retention_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier accounts and score later ones' chance of playing again before day 45."""
    return _backtest_retention(Workspace.scratch(spark, data_dir), NEW_ACCOUNTS)


def depositor_retention_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier depositors and score later ones' chance of entering again before day 45."""
    return _backtest_retention(Workspace.scratch(spark, data_dir), NEW_DEPOSITORS)


def retention_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of holdout accounts' retention scores, split by app and non-app users."""
    ws = Workspace.scratch(spark, data_dir)
    _backtest_retention(ws, NEW_ACCOUNTS)
    return report_retention_scores(ws, NEW_ACCOUNTS)


def ltv_scoring(
    spark: SparkSession,
    data_dir: str,
    training_period: Period = TRAINING_INSTALL_PERIOD,
    scoring_period: Period = SCORING_INSTALL_PERIOD,
) -> DataFrame:
    """Train a lifetime value model and predict 90-day entry fees per install.

    By default, train on three months of installs and score the following two.
    """
    ws = Workspace.scratch(spark, data_dir)
    features = materialize(
        installs.build_value_features(
            ws, Period(training_period.first, scoring_period.last)
        )
    )
    _train_value(ws, features.filter(training_period.covers("install_day")), RUN_DATE)
    return _score_value(
        ws, features.filter(scoring_period.covers("install_day")), RUN_DATE
    )
