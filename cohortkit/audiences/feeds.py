"""Daily audience feed pipeline: check inputs, snapshot, export changes and expire old snapshots."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortkit.audiences import behaviour, profiles
from cohortkit.period import RUN_DATE, Period, add_days
from cohortkit.quality.probes import enforce_checks, has_afternoon, check_day_present
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.tables import Table, date_partition_filter
from cohortkit.sources.workspace import Workspace

SNAPSHOT_RETENTION_DAYS = 7


def _account_readiness_probes(inputs: Inputs, run_date: date) -> list[DataFrame]:
    return [check_day_present("accounts", inputs.users, "createdate", run_date)]


def _afternoon_readiness_probes(inputs: Inputs, run_date: date) -> list[DataFrame]:
    return [
        has_afternoon("accounts", inputs.users, "createdate", run_date),
        has_afternoon("games", inputs.games, "start_time", run_date),
        has_afternoon("ledger", inputs.ledger, "trans_date", run_date),
    ]


@dataclass(frozen=True)
class AudienceFeed:
    """A feed's snapshot builder (one row per user) and the readiness checks it must pass first."""

    name: str
    snapshot: Callable[[Inputs, date], DataFrame]
    probes: Callable[[Inputs, date], list[DataFrame]] | None = None

    def table(self, ws: Workspace) -> Table:
        return ws.table(f"audience_{self.name}", "run_date")


CONTACTS = AudienceFeed("contacts", profiles.contacts, _account_readiness_probes)
SUMMARY = AudienceFeed(
    "summary", behaviour.lifetime_summary, _afternoon_readiness_probes
)
AFFINITY = AudienceFeed("affinity", behaviour.affinities)
TAGS_AND_FLAGS = AudienceFeed("tags_and_flags", profiles.tags_and_flags)
CHURN_FLAGS = AudienceFeed("churn_flags", profiles.churn_flags)
UNSUBSCRIBE = AudienceFeed("unsubscribe", profiles.unsubscribe_keys)
LOYALTY = AudienceFeed("loyalty", profiles.loyalty)

FEEDS = {
    feed.name: feed
    for feed in (
        CONTACTS,
        SUMMARY,
        AFFINITY,
        TAGS_AND_FLAGS,
        CHURN_FLAGS,
        UNSUBSCRIBE,
        LOYALTY,
    )
}


def audience_changes(ws: Workspace, feed: AudienceFeed, run_date: date) -> DataFrame:
    """Return rows in the run date's snapshot that are new or changed since the previous one."""
    table = feed.table(ws)
    snapshot_dates = (
        date.fromisoformat(partition["run_date"]) for partition in table.partitions()
    )
    prev_date = max((day for day in snapshot_dates if day < run_date), default=None)
    snapshot = table.read_partition(run_date=run_date)
    return (
        snapshot.subtract(table.read_partition(run_date=prev_date))
        if prev_date
        else snapshot
    )


def publish_audience(
    ws: Workspace,
    feed: AudienceFeed,
    run_date: date,
    kept_days: int = SNAPSHOT_RETENTION_DAYS,
) -> DataFrame:
    """Write a feed's snapshot for the run date, export the changes and drop expired snapshots."""
    if feed.probes:
        enforce_checks(ws, *feed.probes(ws.inputs, run_date))
    table = feed.table(ws).replace_partition(
        feed.snapshot(ws.inputs, run_date), run_date=run_date
    )
    ws.export_csv(
        audience_changes(ws, feed, run_date), f"audience_{feed.name}/{run_date}"
    )
    table.drop_partitions(
        date_partition_filter("run_date", Period(last=add_days(run_date, -kept_days)))
    )
    return table.read_partition(run_date=run_date)


def audience_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email address, permission status and opt-ins for each contact."""
    return publish_audience(Workspace.scratch(spark, data_dir), CONTACTS, RUN_DATE)


def audience_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime game activity and transaction totals for each mailable user."""
    return publish_audience(Workspace.scratch(spark, data_dir), SUMMARY, RUN_DATE)


def audience_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary feed rows that are new or changed since the day before the run date."""
    ws = Workspace.scratch(spark, data_dir)
    for day in (add_days(RUN_DATE, -1), RUN_DATE):
        publish_audience(ws, SUMMARY, day)
    return audience_changes(ws, SUMMARY, RUN_DATE)


def audience_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's top games, tournament type and channel over the last 120 days."""
    return publish_audience(Workspace.scratch(spark, data_dir), AFFINITY, RUN_DATE)


def audience_tags_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mailable user's tags and bit flags as Y/N columns."""
    return publish_audience(
        Workspace.scratch(spark, data_dir), TAGS_AND_FLAGS, RUN_DATE
    )


def audience_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low, medium and high churn-risk flags based on each user's latest score."""
    return publish_audience(Workspace.scratch(spark, data_dir), CHURN_FLAGS, RUN_DATE)


def audience_unsub_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return obfuscated user IDs and hashed email addresses for unsubscribe links."""
    return publish_audience(Workspace.scratch(spark, data_dir), UNSUBSCRIBE, RUN_DATE)


def loyalty_tiers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each club member's points and tier for the previous, current and next month."""
    return profiles.loyalty(Inputs(spark, data_dir), run_date)
