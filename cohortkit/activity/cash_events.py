"""Deduplicated table of app deposit and withdrawal events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.events import CASH_EVENTS
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import MONEY
from cohortkit.period import RUN_DATE, Period, add_days
from cohortkit.session import cached
from cohortkit.sources.arrivals import read_events_received
from cohortkit.sources.tables import Table, month_partition_filter
from cohortkit.sources.workspace import Workspace


def cash_events_table(ws: Workspace) -> Table:
    return ws.table("cash_events", month_of="event_day")


def append_cash_events(table: Table, events: DataFrame) -> Table:
    """Append cash events that are not already in the table, tagged with the load run number.

    Duplicates share an event day, so only the batch's date range is scanned for existing events.
    """
    batch = events.filter(F.col("event_name").isin(*CASH_EVENTS)).select(
        "event_id",
        "event_day",
        "event_time",
        "event_name",
        *alias_columns(
            amount=F.col("num_attr1").cast(MONEY), event_source=F.lit("client")
        ),
        "idfv",
        "user_id",
        "platform",
        "country",
        F.lit(table.version() + 1).alias("load_run"),
        "app_name",
    )
    if not table.exists():
        return table.append(batch.distinct())
    with cached(batch):
        days = Period(*batch.agg(F.min("event_day"), F.max("event_day")).first())
        existing = table.read(month_partition_filter(days)).filter(
            days.covers("event_day")
        )
        return table.append(batch.distinct().join(existing, "event_id", "left_anti"))


def extract_cash_events(ws: Workspace, received: Period) -> DataFrame:
    """Load cash events received in the given period. Idempotent, so runs may overlap or repeat."""
    return append_cash_events(
        cash_events_table(ws), read_events_received(ws, received)
    ).read()


def cash_event_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash events after two runs that overlap on the last day of the previous month."""
    ws = Workspace.scratch(spark, data_dir)
    overlap_day = add_days(RUN_DATE.replace(day=1), -1)
    extract_cash_events(ws, Period(last=overlap_day))
    return extract_cash_events(ws, Period(first=overlap_day)).drop("app_name")
