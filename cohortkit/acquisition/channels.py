"""Per-device payments by channel and cash transactions at each horizon after install."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.attribution import current_attribution
from cohortkit.acquisition.sources import CohortSources
from cohortkit.activity.events import CASH_EVENTS, deduplicate_events
from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import flag, alias_columns
from cohortkit.functions.numbers import FINE_MONEY, MONEY, from_units, to_units, total
from cohortkit.operators.cohorts import with_age
from cohortkit.operators.joins import union_by_name
from cohortkit.revenue.ledger import CHANNELS
from cohortkit.sources.workspace import Workspace

HORIZONS = (1, 2, 3, 7, 14, 30, 60, 90, 180, 360, 540, 735)


def _daily_facts(
    revenue: DataFrame, entries: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate amounts (smallest units), counts and times by device, day, ``kind`` and channel."""

    def select_amounts(
        df: DataFrame, time_col: str, kind: str, units: Column
    ) -> DataFrame:
        return df.select(
            "idfv",
            "channel",
            *alias_columns(day=day_of(time_col), kind=F.lit(kind), units=units),
        )

    cash_events = deduplicate_events(
        events, CASH_EVENTS, "idfv", "event_day", "event_name", "event_time"
    )
    facts = [
        select_amounts(
            revenue, "close_time", "bookings", to_units("entry_nar", FINE_MONEY)
        ),
        select_amounts(entries, "entry_time", "cef", to_units("cef")),
        cash_events.withColumnsRenamed({"event_day": "day", "event_name": "kind"}),
    ]
    return (
        union_by_name(facts)
        .groupBy("idfv", "day", "kind", "channel")
        .agg(
            *alias_columns(units=F.sum("units"), facts=F.count("*")),
            *alias_columns(first=F.min("event_time"), last=F.max("event_time")),
        )
    )


def _is_within_horizon(kind: str) -> Column:
    return (F.col("kind") == kind) & (F.col("age") <= F.col("horizon"))


def _channel_aggregates(kind: str, flag_prefix: str, dtype: str) -> list[Column]:
    conditions = {
        name: _is_within_horizon(kind) & (F.col("channel") == name) for name in CHANNELS
    }
    sums = {
        f"{kind}_{name}": from_units(total("units", c), dtype)
        for name, c in conditions.items()
    }
    return alias_columns(
        **sums,
        **{f"{flag_prefix}_{name}": F.max(flag(c)) for name, c in conditions.items()},
    )


def _cash_transaction_aggregates(
    event_name: str, transaction_type: str, flag_name: str
) -> list[Column]:
    in_horizon = _is_within_horizon(event_name)
    return [
        total("facts", in_horizon).alias(f"{transaction_type}_count"),
        F.max(flag(in_horizon)).alias(flag_name),
        F.min(F.when(in_horizon, F.col("first"))).alias(f"first_{transaction_type}"),
        F.max(F.when(in_horizon, F.col("last"))).alias(f"last_{transaction_type}"),
    ]


def update_channel_cohorts(
    ws: Workspace, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Rebuild channel cohorts with one row per device and horizon, including pre-install facts."""
    sources = CohortSources(ws)
    devices = current_attribution(ws).select("idfv", "install_day")
    daily_facts = _daily_facts(sources.revenue, sources.entries, ws.inputs.events)
    cohorts = (
        with_age(devices, daily_facts, "idfv", "install_day", "day")
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .groupBy("idfv", "horizon")
        .agg(
            *_channel_aggregates("bookings", "payer", FINE_MONEY),
            *_channel_aggregates("cef", "entrant", MONEY),
            *_cash_transaction_aggregates("cashDeposit", "deposit", "depositor"),
            *_cash_transaction_aggregates("cashWithdrawal", "withdrawal", "withdrawer"),
        )
    )
    return ws.table("device_channel_cohorts").overwrite(cohorts).read()


def device_channel_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings and fees by channel, deposits and withdrawals per device and horizon."""
    return update_channel_cohorts(Workspace.scratch(spark, data_dir))
