"""Device-level training sets, assembled from feature groups that are each stored once.

A feature group aggregates the activity of all users of a device, from a lookback period before
the install to the end of the observation window. Its source data is reliable only from a given
start date, so training sets that start earlier exclude the group, as do their test sets.

The device table and all feature group tables share the same bucketing and sort order, so any
combination of them can be assembled with a sort-merge join that needs no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.activity.events import device_users
from cohortkit.features.installs import OBSERVED_DAYS, span_end
from cohortkit.functions.clock import DAY, add_seconds, day_of
from cohortkit.functions.columns import flag, alias_columns
from cohortkit.functions.numbers import MONEY, from_units, to_units, total
from cohortkit.operators.asof import with_interval_totals
from cohortkit.operators.joins import salted_join, union_by_name, with_group_totals
from cohortkit.operators.key_filters import prefilter_by_keys
from cohortkit.period import FIRST_DAY, RUN_DATE, Period
from cohortkit.revenue.ledger import is_entry, is_winnings
from cohortkit.session import run_concurrently
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.parquet import BucketSpec
from cohortkit.sources.scratch import materialize
from cohortkit.sources.tables import Table
from cohortkit.sources.workspace import Workspace

# Increase as needed to keep the widest group's buckets near 128 MB, then rebuild all groups.
DEVICE_BUCKETS = 16
FEES_START = date(2024, 2, 1)
EXAMPLE_TRAINING_STARTS = (FIRST_DAY, FEES_START)


@dataclass(frozen=True)
class FeatureGroup:
    """A set of device features that are computed and stored together.

    ``build`` maps spans (``idfv``, ``user_id``, ``begin``, ``end``) to one row per device.
    Devices missing from its output get zeros if the group is ``additive``, and nulls otherwise.
    """

    name: str
    start_date: date
    look_back_days: int
    build: Callable[[Inputs, DataFrame], DataFrame]
    additive: bool = True


def _user_totals(
    spans: DataFrame, facts: DataFrame, time: str, *extra_keys: str, **measures: Column
) -> DataFrame:
    """Sum measures per span, aggregating each user's facts once regardless of device count."""
    keys = ["user_id", *extra_keys]
    user_facts = prefilter_by_keys(facts, spans, "user_id").select(
        *keys, time, *alias_columns(**measures)
    )
    return with_interval_totals(spans, user_facts, keys, time, list(measures))


def winnings_features(inputs: Inputs, spans: DataFrame) -> DataFrame:
    """Sum winnings, entry fees (negative) and net winnings across each device's users."""
    conditions = {"total_winnings": is_winnings(), "total_signups": is_entry()}
    amounts_in_cents = {
        name: F.when(condition, to_units("amount"))
        for name, condition in conditions.items()
    }
    transactions = inputs.ledger.filter(is_entry() | is_winnings())
    aggs = {name: total(name) for name in conditions}
    aggs["net_winnings"] = aggs["total_winnings"] + aggs["total_signups"]
    by_device = _user_totals(
        spans, transactions, "trans_date", **amounts_in_cents
    ).groupBy("idfv")
    return by_device.agg(
        *(from_units(amount).alias(name) for name, amount in aggs.items())
    )


def _priced_games(inputs: Inputs) -> DataFrame:
    prices = inputs.tournaments.select("tournament_id", "fee", "purse")
    return inputs.games.join(prices, "tournament_id")


def _is_paid() -> Column:
    return (F.col("fee") > 0) & (F.col("purse") > 0)


def game_features(inputs: Inputs, spans: DataFrame) -> DataFrame:
    """Count no-payout, free-entry and paid games across each device's users."""
    fee, purse = F.col("fee"), F.col("purse")
    indicators = {
        "no_payout_games": flag(purse == 0),
        "free_games": flag((fee == 0) & (purse > 0)),
        "paid_games": flag(_is_paid()),
    }
    game_counts = _user_totals(spans, _priced_games(inputs), "start_time", **indicators)
    return game_counts.groupBy("idfv").agg(
        *(F.sum(name).alias(name) for name in indicators)
    )


def fee_features(inputs: Inputs, spans: DataFrame) -> DataFrame:
    """Compute the maximum, mean, exact median and sample variance of paid game fees per device.

    All are derived from a per-device fee histogram, so no task has to collect a device's games.
    """
    paid_games = prefilter_by_keys(
        _priced_games(inputs).filter(_is_paid()), spans, "user_id"
    )
    paid_games = materialize(paid_games.select("user_id", "fee", "start_time"))
    spans = materialize(
        salted_join(spans, paid_games.select("user_id", "fee").distinct(), ["user_id"])
    )
    histogram = (
        _user_totals(spans, paid_games, "start_time", "fee", games=F.lit(1))
        .groupBy("idfv", "fee")
        .agg(F.sum("games").alias("games"))
        .filter("games > 0")
    )
    device_window = Window.partitionBy("idfv")
    fee_cents = to_units("fee").cast("double")
    game_count = F.col("games")
    n = F.col("n")
    mean = F.col("mean")
    cumulative_histogram = histogram.withColumns(
        {
            "n": F.sum(game_count).over(device_window),
            "mean": F.sum(game_count * fee_cents).over(device_window)
            / F.sum(game_count).over(device_window),
            "upto": F.sum(game_count).over(device_window.orderBy("fee")),
        }
    )
    median_low, median_high = (
        F.min(F.when(2 * F.col("upto") >= n + offset, fee_cents)) for offset in (0, 1)
    )
    return cumulative_histogram.groupBy("idfv").agg(
        *alias_columns(
            max_fee=F.max("fee").cast(MONEY),
            avg_fee=F.max(mean) / 100,
            median_fee=(median_low + median_high) / 200,
            var_fee=F.try_divide(
                F.sum(game_count * (fee_cents - mean) ** 2), F.max(n) - 1
            )
            / 100**2,
        )
    )


GROUPS = (
    FeatureGroup("winnings", date(2014, 1, 1), 365, winnings_features),
    FeatureGroup("games", FIRST_DAY, 90, game_features),
    FeatureGroup("fees", FEES_START, 270, fee_features, additive=False),
)


def _group_table(
    ws: Workspace, name: str, observed_days: int, buckets: BucketSpec | None = None
) -> Table:
    return ws.table(f"device_group_{name}_{observed_days}", buckets=buckets)


def update_feature_groups(
    ws: Workspace,
    run_date: date,
    installs: Period,
    observed_days: int = OBSERVED_DAYS,
    buckets: int = DEVICE_BUCKETS,
    groups: Sequence[FeatureGroup] = GROUPS,
) -> None:
    """Recompute all feature groups for the period's installs whose observation window has ended."""
    device_user_pairs = materialize(device_users(ws.inputs.events))
    device_user_pairs = with_group_totals(
        device_user_pairs, ["idfv"], install_time=F.min("first_seen")
    )
    end = F.col("end")
    device_user_pairs = materialize(
        device_user_pairs.withColumn("end", span_end(observed_days)).filter(
            installs.covers("install_time")
            & (day_of(end) <= run_date)
            & (F.col("first_seen") <= end)
        )
    )
    devices = device_user_pairs.select(
        "idfv", day_of("install_time").alias("install_day")
    ).distinct()

    def write_table(name: str, df: DataFrame) -> None:
        table = _group_table(ws, name, observed_days, BucketSpec("idfv", buckets))
        table.replace_days(df, "install_day", installs)

    def write_group(group: FeatureGroup) -> None:
        begin = add_seconds("install_time", -group.look_back_days * DAY).alias("begin")
        spans = device_user_pairs.dropna(subset="user_id").select(
            "idfv", "user_id", begin, end
        )
        features = devices.join(group.build(ws.inputs, spans), "idfv", "left")
        write_table(group.name, features.fillna(0) if group.additive else features)

    write_tasks = (partial(write_group, group) for group in groups)
    run_concurrently(ws.spark, partial(write_table, "devices", devices), *write_tasks)


def assemble_training_set(
    ws: Workspace,
    installs: Period,
    training_start: date,
    observed_days: int = OBSERVED_DAYS,
    groups: Sequence[FeatureGroup] = GROUPS,
) -> DataFrame:
    """Join stored devices installed in the period to the groups available at ``training_start``."""
    dataset = (
        _group_table(ws, "devices", observed_days)
        .read()
        .filter(installs.covers("install_day"))
    )
    for group in groups:
        if group.start_date <= training_start:
            group_df = _group_table(ws, group.name, observed_days).read()
            features = group_df.filter(installs.covers("install_day")).drop(
                "install_day"
            )
            dataset = dataset.join(features.hint("merge"), "idfv", "left")
    return dataset


def build_device_set(
    ws: Workspace,
    installs: Period,
    training_start: date,
    name: str = "training_set",
    observed_days: int = OBSERVED_DAYS,
    groups: Sequence[FeatureGroup] = GROUPS,
) -> DataFrame:
    """Write a dataset of the period's installs, with its schema determined by ``training_start``.

    For a test set, pass later install days and a different ``name`` but the same ``training_start``.
    """
    dataset = assemble_training_set(ws, installs, training_start, observed_days, groups)
    return (
        ws.table(f"{name}_{observed_days}_{training_start:%Y%m%d}")
        .overwrite(dataset)
        .read()
    )


def device_training_sets(
    spark: SparkSession,
    data_dir: str,
    training_starts: Sequence[date] = EXAMPLE_TRAINING_STARTS,
) -> DataFrame:
    """Union the training sets for the given start dates; columns of excluded groups are null."""
    ws = Workspace.scratch(spark, data_dir)
    update_feature_groups(ws, RUN_DATE, Period(min(training_starts)))

    def build_training_set(start_date: date) -> DataFrame:
        dataset = build_device_set(ws, Period(start_date), start_date).drop(
            "install_day"
        )
        return dataset.select(F.lit(start_date).alias("training_start"), "*")

    return union_by_name(
        run_concurrently(
            spark, *(partial(build_training_set, day) for day in training_starts)
        )
    )
