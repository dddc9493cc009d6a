"""Device cohort table: revenue, payments and activity per device by days since install."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.sources import CohortSources
from cohortkit.activity.events import CASH_EVENTS, deduplicate_events
from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import flag, alias_columns
from cohortkit.functions.numbers import FINE_MONEY, from_units, to_units, total
from cohortkit.operators.cohorts import (
    Measure,
    cumulative_day_n_aggs,
    exact_day_n_aggs,
    with_age,
)
from cohortkit.operators.joins import union_by_name
from cohortkit.period import RUN_DATE
from cohortkit.quality.probes import enforce_checks
from cohortkit.revenue.ledger import CHANNELS
from cohortkit.sources.tables import among
from cohortkit.sources.workspace import Workspace

TABLE = "device_summary"
HORIZONS = (1, 3, 7, 14, 30, 90, 180)
CHANNEL_HORIZON = 30

_DEVICE_COLUMNS = [
    "idfv",
    "app_name",
    "platform",
    "install_day",
    "network",
    "campaign_id",
]
_EARNINGS_MEASURES: dict[str, Measure] = {
    "bookings": lambda in_horizon: from_units(
        total("bookings", in_horizon), FINE_MONEY
    ),
    "payer": lambda in_horizon: F.max(flag(in_horizon & F.col("bookings").isNotNull())),
}
_PAYMENT_MEASURES: dict[str, Measure] = {
    "cef": lambda in_horizon: from_units(total("cef", in_horizon)),
    "deposits": lambda in_horizon: from_units(total("deposits", in_horizon)),
    "withdrawals": lambda in_horizon: from_units(total("withdrawals", in_horizon)),
}


def _select_facts(rows: DataFrame, time: str, **measures: Column) -> DataFrame:
    """Select ``idfv``, ``day`` and the given measures. Amounts are in their smallest units."""
    return rows.select("idfv", day_of(time).alias("day"), *alias_columns(**measures))


def _earning_facts(revenue: DataFrame, device_days: DataFrame) -> list[DataFrame]:
    return [
        _select_facts(
            revenue, "close_time", bookings=to_units("entry_nar", FINE_MONEY)
        ),
        _select_facts(device_days, "event_day", active=F.lit(1)),
    ]


def _payment_facts(entries: DataFrame, events: DataFrame) -> list[DataFrame]:
    fee = to_units("cef")
    amount = to_units("num_attr1")
    event_name = F.col("event_name")
    fees_by_channel = {
        f"cef_{name}": F.when(F.col("channel") == name, fee) for name in CHANNELS
    }
    return [
        _select_facts(entries, "entry_time", cef=fee, **fees_by_channel),
        _select_facts(
            deduplicate_events(
                events, CASH_EVENTS, "idfv", "event_day", "event_name", "num_attr1"
            ),
            "event_day",
            deposits=F.when(event_name == "cashDeposit", amount),
            withdrawals=F.when(event_name == "cashWithdrawal", amount),
        ),
    ]


def _cohort_columns(
    cumulative_measures: dict[str, Measure], horizons: Sequence[int]
) -> list[Column]:
    """Build aggregates for last active day, each measure to date and per horizon, and retention."""
    is_active = F.col("active").isNotNull()
    aggs = [F.max(F.when(is_active, F.col("day"))).alias("last_active_day")]
    for name, measure in cumulative_measures.items():
        aggs.append(measure(F.lit(True)).alias(f"todate_{name}"))
    for name, measure in cumulative_measures.items():
        aggs += cumulative_day_n_aggs(name, measure, horizons)
    return aggs + exact_day_n_aggs(
        "retained", lambda on_day: F.max(flag(on_day & is_active)), horizons
    )


def _aggregate_per_device(
    devices: DataFrame, facts: list[DataFrame], aggs: list[Column]
) -> DataFrame:
    """Aggregate facts per device. Sources are unioned rather than joined to avoid join fan-out."""
    all_facts = union_by_name(facts)
    sums = (F.sum(name).alias(name) for name in all_facts.drop("idfv", "day").columns)
    daily_facts = all_facts.groupBy("idfv", "day").agg(*sums)
    facts_with_age = with_age(
        devices.select(*_DEVICE_COLUMNS), daily_facts, "idfv", "install_day", "day"
    )
    return facts_with_age.groupBy(*_DEVICE_COLUMNS).agg(*aggs)


def build_summary(ws: Workspace, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Build one row per attributed device from stored tables, falling back to raw inputs."""
    return _build_summary(CohortSources(ws), horizons)


def _build_summary(sources: CohortSources, horizons: Sequence[int]) -> DataFrame:
    facts = _earning_facts(sources.revenue, sources.device_days)
    facts += _payment_facts(sources.entries, sources.ws.inputs.events)
    aggs = _cohort_columns(_EARNINGS_MEASURES | _PAYMENT_MEASURES, horizons)
    for channel in CHANNELS:
        fees = from_units(total(f"cef_{channel}", F.col("age") <= CHANNEL_HORIZON))
        aggs.append(fees.alias(f"day{CHANNEL_HORIZON}_cef_{channel}"))
    return _aggregate_per_device(sources.devices, facts, aggs)


def build_earnings(sources: CohortSources) -> DataFrame:
    """Build only the summary's bookings, payer and retention columns."""
    facts = _earning_facts(sources.revenue, sources.device_days)
    return _aggregate_per_device(
        sources.devices, facts, _cohort_columns(_EARNINGS_MEASURES, HORIZONS)
    )


def get_current_earnings(ws: Workspace) -> DataFrame:
    """Read the stored summary, or build its bookings, payer and retention columns if missing."""
    return ws.table(TABLE).read_or(lambda: build_earnings(CohortSources(ws)))


def update_device_summary(
    ws: Workspace, run_date: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Rebuild the device summary and overwrite its apps' partitions in ``all_app_summary``."""
    sources = CohortSources(ws)
    enforce_checks(ws, *sources.verdicts(run_date))
    summary = ws.table(TABLE).overwrite(_build_summary(sources, horizons)).read()
    ws.table("all_app_summary", "app_name").replace(summary, among(summary, "app_name"))
    return summary


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, entry fees, deposits and retention per device by days since install."""
    return update_device_summary(Workspace.scratch(spark, data_dir), RUN_DATE)
