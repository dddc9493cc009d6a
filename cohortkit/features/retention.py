"""Retention prediction features from the first days after registration or first deposit.

``age`` is the number of days since the user's ``cohort_day`` (age 0). Features use the first
``observed_days`` days; the ``retained`` label flags later activity before ``horizon_days``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.events import deduplicate_events
from cohortkit.activity.sessions import build_app_user_sessions, build_player_sessions
from cohortkit.features.blocks import (
    calendar_features,
    latest_balance,
    store_cohorts,
    encode_time_of_day,
    with_tournament,
)
from cohortkit.functions.clock import day_of, days_between
from cohortkit.functions.columns import flag, alias_columns
from cohortkit.functions.numbers import money, money_total, ratio, total
from cohortkit.operators.cohorts import with_age
from cohortkit.operators.joins import left_join_all
from cohortkit.period import ALL_TIME, Period
from cohortkit.revenue.ledger import fees, is_deposit, is_entry, ledger_day, winnings
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

OBSERVED_DAYS = 7
HORIZON_DAYS = 45


def select_cohort(users: DataFrame, date_col: str, cohorts: Period) -> DataFrame:
    """Select users whose ``date_col`` falls in the period and add that date as ``cohort_day``."""
    members = users.filter(F.col(date_col).isNotNull() & cohorts.covers(date_col))
    return members.withColumn("cohort_day", day_of(date_col))


def filter_first_days(cohort: DataFrame, daily_df: DataFrame, days: int) -> DataFrame:
    """Filter daily rows to each cohort member's first ``days`` days."""
    daily_with_age = with_age(
        cohort.select("user_id", "cohort_day"),
        daily_df,
        "user_id",
        "cohort_day",
        "event_day",
    )
    return daily_with_age.filter(F.col("age").between(0, days - 1))


def _early_play_features(game_counts: DataFrame, observed_days: int) -> DataFrame:
    """Compute per-user play features from game counts by ``age``, ``fee`` and ``prize`` flag."""
    fee = F.col("fee")
    prize = F.col("prize")
    age = F.col("age")
    in_window = age < observed_days
    return game_counts.groupBy("user_id").agg(
        *alias_columns(
            days_played=F.count_distinct(F.when(in_window, age)),
            first_played=F.min(F.when(in_window, age)) + 1,
            last_played=F.max(F.when(in_window, age)) + 1,
            no_payout_games=total("count", in_window & (fee == 0) & (prize == 0)),
            free_games=total("count", in_window & (fee == 0) & (prize > 0)),
            retained=F.max(flag(~in_window)),
        )
    )


def _early_fee_features(game_counts: DataFrame, observed_days: int) -> DataFrame:
    fee, game_count = F.col("fee"), F.col("count")
    n, fee_sum, sum_of_squares = (
        F.sum(game_count * value) for value in (1, fee, fee * fee)
    )
    paid_games = game_counts.filter((F.col("age") < observed_days) & (fee > 0))
    return paid_games.groupBy("user_id").agg(
        *alias_columns(
            paid_games=n,
            max_fee=money(F.max(fee)),
            avg_fee=ratio(fee_sum, n),
            # The exact percentile keeps one counter per distinct fee, and fees are low-cardinality.
            median_fee=F.percentile(fee, 0.5, game_count),
            var_fee=ratio(n * sum_of_squares - fee_sum * fee_sum, n * (n - 1)),
        )
    )


def new_account_features(
    inputs: Inputs,
    cohorts: Period = ALL_TIME,
    observed_days: int = OBSERVED_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute early play and spend for the period's new accounts; ``retained`` flags later play."""
    cohort = select_cohort(inputs.users, "createdate", cohorts)
    scan_period = cohorts.widen(after=horizon_days)
    games = inputs.games.filter(scan_period.covers("start_time"))
    group_cols = alias_columns(event_day=day_of("start_time"), prize=F.signum("purse"))
    grouped_games = with_tournament(games, inputs.tournaments, "fee", "purse").groupBy(
        "user_id", "fee", *group_cols
    )
    game_counts = materialize(
        filter_first_days(cohort, grouped_games.count(), horizon_days)
    )
    play_feature_dfs = [
        _early_play_features(game_counts, observed_days),
        _early_fee_features(game_counts, observed_days),
    ]
    daily_ledger = (
        inputs.ledger.filter(scan_period.covers("trans_date"))
        .groupBy("user_id", ledger_day())
        .agg(*alias_columns(cef=fees(), won=winnings(), last=latest_balance()))
    )
    spending = (
        filter_first_days(cohort, daily_ledger, observed_days)
        .groupBy("user_id")
        .agg(
            *alias_columns(
                cef=money_total("cef"),
                net_winnings=money_total(F.col("won") - F.col("cef")),
                last_balance=F.max("last")["balance"],
            )
        )
    )
    is_banned = flag(
        days_between("cohort_day", "user_banned_date").between(0, observed_days - 1)
    )
    base = cohort.select("user_id", "cohort_day", is_banned.alias("is_banned"))
    return _move_columns_last(
        left_join_all(base, [*play_feature_dfs, spending], ["user_id"]),
        "is_banned",
        "retained",
    )


def _move_columns_last(features: DataFrame, *last_cols: str) -> DataFrame:
    return features.select(
        *(name for name in features.columns if name not in last_cols), *last_cols
    )


def _onboarding_features(
    events: DataFrame, cohort: DataFrame, observed_days: int
) -> DataFrame:
    event_name = F.col("event_name")
    event_attr = F.col("str_attr1")
    steps = {
        "awards": ("awardRedeemEvent", F.lit(True)),
        "intro_p1_events": ("tutorialClickEvent", event_attr.startswith("intro_p1_")),
        "intro_p2_events": ("tutorialClickEvent", event_attr.startswith("intro_p2_")),
        "used_wallet": ("cashDeposit", event_attr == "wallet"),
    }
    event_names = sorted({name for name, _ in steps.values()})
    daily_counts = (
        deduplicate_events(
            events, event_names, "user_id", "event_day", "event_name", "str_attr1"
        )
        .groupBy("user_id", "event_day")
        .agg(
            *(
                F.count_if((event_name == name) & condition).alias(step)
                for step, (name, condition) in steps.items()
            )
        )
    )
    return (
        filter_first_days(cohort, daily_counts, observed_days)
        .groupBy("user_id")
        .agg(*(F.sum(step).alias(step) for step in steps))
        .withColumn("used_wallet", flag(F.col("used_wallet") > 0))
    )


def new_depositor_features(
    inputs: Inputs,
    cohorts: Period = ALL_TIME,
    observed_days: int = OBSERVED_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute calendar, spend and onboarding features for the period's first-time depositors.

    ``retained`` flags a tournament entry after the observation window.
    """
    cohort = select_cohort(inputs.users, "real_money_date", cohorts)
    scan_period = cohorts.widen(after=horizon_days)
    daily_ledger = (
        inputs.ledger.filter(
            (is_entry() | is_deposit()) & scan_period.covers("trans_date")
        )
        .groupBy("user_id", ledger_day())
        .agg(
            *alias_columns(
                entered=F.max(is_entry()),
                cef=fees(),
                deposits=F.count_if(is_deposit()),
                deposited=money_total("amount", is_deposit()),
            )
        )
    )
    in_window = F.col("age") < observed_days
    has_entry = F.col("entered")
    spending = (
        filter_first_days(cohort, daily_ledger, horizon_days)
        .groupBy("user_id")
        .agg(
            *alias_columns(
                entry_days=F.count_if(in_window & has_entry),
                cef=money_total("cef", in_window),
                deposit_count=total("deposits", in_window),
                deposit_amount=money_total("deposited", in_window),
                retained=F.max(flag(~in_window & has_entry)),
            )
        )
    )
    onboarding = _onboarding_features(
        inputs.events.filter(scan_period.covers("event_day")), cohort, observed_days
    )
    base = cohort.select("user_id", "cohort_day", *calendar_features("cohort_day"))
    return _move_columns_last(
        left_join_all(base, [spending, onboarding], ["user_id"]), "retained"
    )


def new_account_sessions(
    inputs: Inputs, cohorts: Period = ALL_TIME, observed_days: int = OBSERVED_DAYS
) -> DataFrame:
    """Compute registration time features and app and game session metrics per account.

    Only sessions that start within the observation window are counted.
    """
    cohort = select_cohort(inputs.users, "createdate", cohorts)

    def aggregate_sessions(
        sessions: DataFrame, start_col: str, duration_col: str, prefix: str
    ) -> DataFrame:
        daily_sessions = sessions.groupBy(
            "user_id", day_of(start_col).alias("event_day")
        ).agg(*alias_columns(sessions=F.count("*"), seconds=F.sum(duration_col)))
        aggs = {
            "sessions": F.sum("sessions"),
            "seconds": F.sum("seconds"),
            "days": F.count("*"),
            "first_day": F.min("age") + 1,
            "last_day": F.max("age") + 1,
        }
        sessions_by_user = filter_first_days(
            cohort, daily_sessions, observed_days
        ).groupBy("user_id")
        return sessions_by_user.agg(
            *(expr.alias(f"{prefix}_{name}") for name, expr in aggs.items())
        )

    feature_dfs = [
        aggregate_sessions(
            build_app_user_sessions(inputs.events), "start_ts", "duration_s", "app"
        ),
        aggregate_sessions(
            build_player_sessions(inputs.games), "start_time", "duration_seconds", "web"
        ),
    ]
    weekday = F.dayofweek("cohort_day").alias("day_of_week")
    base = cohort.select(
        "user_id",
        "cohort_day",
        weekday,
        *encode_time_of_day("createdate", "registered"),
    )
    return left_join_all(base, feature_dfs, ["user_id"])


def update_registration_features(
    ws: Workspace,
    cohorts: Period,
    observed_days: int = OBSERVED_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Recompute and store features for accounts created in the given period."""
    features = new_account_features(ws.inputs, cohorts, observed_days, horizon_days)
    table_name = f"registration_features_{observed_days}_{horizon_days}"
    return store_cohorts(ws, table_name, features, "cohort_day", cohorts)


def update_first_deposit_features(
    ws: Workspace,
    cohorts: Period,
    observed_days: int = OBSERVED_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Recompute and store features for users who first deposited in the given period."""
    features = new_depositor_features(ws.inputs, cohorts, observed_days, horizon_days)
    table_name = f"first_deposit_features_{observed_days}_{horizon_days}"
    return store_cohorts(ws, table_name, features, "cohort_day", cohorts)


def update_session_features(
    ws: Workspace, cohorts: Period, observed_days: int = OBSERVED_DAYS
) -> DataFrame:
    """Recompute and store session features for accounts created in the given period."""
    features = new_account_sessions(ws.inputs, cohorts, observed_days)
    table_name = f"registration_session_features_{observed_days}"
    return store_cohorts(ws, table_name, features, "cohort_day", cohorts)


def registration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first-week play and spend features, with the 45-day label."""
    ws = Workspace.scratch(spark, data_dir)
    return update_registration_features(ws, ALL_TIME).drop("cohort_day")


def first_deposit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for the seven days from each user's first deposit, with the 45-day label."""
    ws = Workspace.scratch(spark, data_dir)
    return update_first_deposit_features(ws, ALL_TIME).drop("cohort_day")


def registration_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's registration time and first-week app and web session features."""
    return update_session_features(Workspace.scratch(spark, data_dir), ALL_TIME)
