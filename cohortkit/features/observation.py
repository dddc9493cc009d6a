"""Device features computed over multiple observation windows."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.activity.events import device_users
from cohortkit.activity.sessions import get_current_sessions
from cohortkit.features.blocks import store_cohorts
from cohortkit.features.installs import span_end
from cohortkit.functions.clock import day_of, hours_between
from cohortkit.functions.columns import alias_columns, null_to_zero
from cohortkit.functions.numbers import money
from cohortkit.operators.asof import join_running_aggregates
from cohortkit.operators.joins import union_by_name, with_group_totals
from cohortkit.period import ALL_TIME, RUN_DATE, Period
from cohortkit.revenue.ledger import is_deposit
from cohortkit.session import run_concurrently
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

LENGTHS = (3, 7, 14, 30, 60)

_SPAN_KEY = ["idfv", "n_days"]
_USER_TOTALS = ["games", "deposit_count", "deposit_amount"]


def _totals_per_user(
    inputs: Inputs, users: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Compute games, deposits and the first post-install deposit per device, user and window.

    A window's total is the user's running total at its end minus the running total just before
    its start. Each user's history is therefore read once, regardless of their number of devices.
    """
    games = inputs.games.select(
        "user_id", *alias_columns(time=F.col("start_time"), games=F.lit(1))
    )
    deposits = inputs.ledger.filter(is_deposit()).select(
        "user_id",
        *alias_columns(
            time=F.col("trans_date"),
            deposit_count=F.lit(1),
            deposit_amount=F.col("amount"),
        ),
    )
    deposit_times = deposits.withColumn("next_deposit", F.col("time"))
    users = materialize(
        join_running_aggregates(
            users,
            deposit_times,
            ["user_id"],
            "install_time",
            "time",
            {"next_deposit": F.min},
            forward=True,
        )
    )
    # The row with null n_days is the baseline, taken just before the install.
    baseline_time = F.col("install_time") - F.expr("INTERVAL 1 MICROSECOND")
    cutoffs = users.withColumn("n_days", F.explode(F.lit([None, *lengths])))
    cutoffs = cutoffs.withColumn(
        "end", F.coalesce(span_end(F.col("n_days")), baseline_time)
    )
    aggs = dict.fromkeys(_USER_TOTALS, F.sum)
    running_totals = join_running_aggregates(
        cutoffs, union_by_name([games, deposits]), ["user_id"], "end", "time", aggs
    )
    user_window = Window.partitionBy("idfv", "user_id").orderBy(
        F.asc_nulls_first("n_days")
    )
    return running_totals.withColumns(
        {
            name: null_to_zero(name) - null_to_zero(F.first(name).over(user_window))
            for name in _USER_TOTALS
        }
    ).filter(F.col("first_seen") <= F.col("end"))


def observation_features(
    inputs: Inputs,
    sessions: DataFrame,
    run_date: date,
    cohorts: Period = ALL_TIME,
    lengths: Sequence[int] = LENGTHS,
) -> DataFrame:
    """Return one row per device installed in the period and window completed by the run date.

    For devices with multiple users, each game and deposit total is the maximum across users.
    """
    device_user_pairs = materialize(device_users(inputs.events))
    device_user_pairs = with_group_totals(
        device_user_pairs, ["idfv"], install_time=F.min("first_seen")
    )
    device_user_pairs = materialize(
        device_user_pairs.filter(
            cohorts.covers("install_time")
            & (F.col("first_seen") <= span_end(max(lengths)))
        )
    )
    spans = (
        device_user_pairs.select("idfv", "install_time")
        .distinct()
        .withColumn("n_days", F.explode(F.lit(list(lengths))))
        .withColumn("end", span_end(F.col("n_days")))
        .filter(day_of("end") <= run_date)
    )
    in_window = F.col("start_ts").between(F.col("install_time"), F.col("end"))
    session_seconds = F.when(in_window, F.col("duration_s"))
    session_metrics = (
        spans.join(sessions, "idfv", "left")
        .groupBy(*_SPAN_KEY, day_of("install_time").alias("install_day"))
        .agg(
            *alias_columns(
                sessions=F.count(session_seconds),
                session_seconds=null_to_zero(F.sum(session_seconds)),
                max_session_seconds=null_to_zero(F.max(session_seconds)),
            )
        )
    )
    hours_to_deposit = F.when(
        F.col("next_deposit") <= F.col("end"),
        hours_between("install_time", "next_deposit"),
    )
    user_metrics = (
        _totals_per_user(inputs, device_user_pairs.dropna(subset=["user_id"]), lengths)
        .groupBy(*_SPAN_KEY)
        .agg(
            *alias_columns(
                users=F.count("*"),
                games=F.max("games"),
                deposit_count=F.max("deposit_count"),
                deposit_amount=money(F.max("deposit_amount")),
                first_deposit_hours=F.min(hours_to_deposit),
            )
        )
    )
    return session_metrics.join(user_metrics, _SPAN_KEY, "left").fillna(
        0, ["users", *_USER_TOTALS]
    )


def update_observation_features(
    ws: Workspace,
    run_date: date,
    cohorts: Period = ALL_TIME,
    lengths: Sequence[int] = LENGTHS,
) -> DataFrame:
    """Recompute features for devices installed in the period, with one table per window length."""
    sessions = get_current_sessions(ws, cohorts.widen(after=max(lengths)))
    features = materialize(
        observation_features(ws.inputs, sessions, run_date, cohorts, lengths)
    )

    def write_features(n_days: int) -> DataFrame:
        window_features = features.filter(F.col("n_days") == n_days)
        return store_cohorts(
            ws,
            f"observation_features_{n_days}",
            window_features,
            "install_day",
            cohorts,
        )

    return union_by_name(
        run_concurrently(
            ws.spark, *(partial(write_features, n_days) for n_days in lengths)
        )
    )


def fixed_observation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions, games and deposits in its first 3, 7, 14, 30 and 60 days."""
    ws = Workspace.scratch(spark, data_dir)
    return update_observation_features(ws, RUN_DATE).drop("install_day")
