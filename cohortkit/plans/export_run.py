"""Hourly import pipeline: load each feed's new files, then apply the purge list.

``export_runs`` maps each feed load to its run and records the table's row count after that run.
Rerunning the latest run hour with no new files is a no-op.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.ingest.export_feeds import (
    EMAIL_PREFERENCES,
    FEEDS,
    PURGE_LIST,
    ExportFeed,
)
from cohortkit.ingest.exports import (
    LOOK_BACK_HOURS,
    RECENT_DAYS,
    file_log,
    get_look_back_hours,
    load_new_files,
    purge_users,
    replay_exports,
)
from cohortkit.operators.joins import create_empty_df, union_by_name, with_group_totals
from cohortkit.period import RUN_DATE, add_days
from cohortkit.session import run_concurrently
from cohortkit.sources.location import Location
from cohortkit.sources.workspace import Workspace

log = logging.getLogger(__name__)

RUNS_TABLE = "export_runs"
# Two regular runs, one after a two-day outage, and a final catch-up run for all remaining files.
REPLAYED_RUNS = (
    datetime(2024, 6, 26, 3),
    datetime(2024, 6, 26, 5),
    datetime(2024, 6, 28, 14),
    None,
)

_RUNS_SCHEMA = "feed string, load_run int, run_no int, stored_rows bigint"
_FILES_SCHEMA = (
    "feed string, load_run int, file_path string, accepted bigint, rejected bigint"
)


def run_export_import(
    ws: Workspace,
    landing: Location,
    run_hour: datetime | None = None,
    look_back_hours: int = LOOK_BACK_HOURS,
    updated_after: date | None = None,
    landed_by: datetime | None = None,
    feeds: tuple[ExportFeed, ...] = tuple(FEEDS.values()),
    purged_feeds: tuple[ExportFeed, ...] = (EMAIL_PREFERENCES,),
) -> DataFrame:
    """Load each feed's new files from the complete hours before the run hour, then purge users.

    If ``run_hour`` is omitted, all directories are scanned to catch up after an outage. If
    ``updated_after`` is set, feeds with dated rows replace only rows updated after that date.
    ``landed_by`` replays a past run using only the files that had landed by that time. If a feed
    fails, the others are still loaded and purged before the errors are raised, and the next run
    retries it. Returns the log of all imported files.
    """
    hours = get_look_back_hours(run_hour, range(1, look_back_hours + 1))

    def try_load_feed(feed: ExportFeed) -> Exception | None:
        try:
            load_new_files(ws, landing, feed, hours, landed_by, updated_after)
        except Exception as error:
            log.error("The import of %s failed", feed.name)
            return error
        return None

    errors = run_concurrently(
        ws.spark, *(partial(try_load_feed, feed) for feed in feeds)
    )
    for feed in purged_feeds:
        if file_log(ws, feed).exists() and file_log(ws, PURGE_LIST).exists():
            purge_users(ws, feed)
    _record_run(ws, feeds, str(run_hour))
    if errors_by_feed := {
        feed.name: error for feed, error in zip(feeds, errors) if error
    }:
        raise ExceptionGroup(
            f"Not imported: {', '.join(errors_by_feed)}", list(errors_by_feed.values())
        )
    return imported_files(ws, feeds)


def _record_run(ws: Workspace, feeds: Sequence[ExportFeed], run_hour: str) -> None:
    """Record all unassigned loads under a new run, including loads from interrupted runs."""
    runs_table = ws.table(RUNS_TABLE)
    last_run = runs_table.progress() or {"run_no": 0, "run_hour": None, "loads": {}}
    latest_loads = last_run["loads"] | {
        feed.name: file_log(ws, feed).progress() or 0 for feed in feeds
    }
    if (run_hour, latest_loads) == (last_run["run_hour"], last_run["loads"]):
        return

    def build_load_records(name: str, first_load: int) -> DataFrame:
        row_count_df = ws.table(name).read().agg(F.count("*").alias("stored_rows"))
        load_numbers = F.explode(
            F.sequence(F.lit(first_load), F.lit(latest_loads[name]))
        )
        return row_count_df.select(
            "*",
            *alias_columns(
                feed=F.lit(name), load_run=load_numbers, run_no=F.lit(run_no)
            ),
        )

    run_no = last_run["run_no"] + 1
    first_loads = {name: last_run["loads"].get(name, 0) + 1 for name in latest_loads}
    load_dfs = [
        build_load_records(name, first)
        for name, first in first_loads.items()
        if first <= latest_loads[name]
    ]
    progress = {"run_no": run_no, "run_hour": run_hour, "loads": latest_loads}
    runs_table.append(
        union_by_name([create_empty_df(ws.spark, _RUNS_SCHEMA), *load_dfs]), progress
    )


def imported_files(ws: Workspace, feeds: Sequence[ExportFeed]) -> DataFrame:
    """Return each loaded file with its run, line counts, and table row count after that run."""
    log_dfs = (
        file_log(ws, feed).read().withColumn("feed", F.lit(feed.name))
        for feed in feeds
        if file_log(ws, feed).exists()
    )
    files_df = union_by_name([create_empty_df(ws.spark, _FILES_SCHEMA), *log_dfs])
    return files_df.join(ws.table(RUNS_TABLE).read(), ["feed", "load_run"]).select(
        "feed", "file_path", "run_no", "accepted", "rejected", "stored_rows"
    )


def export_import_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and import all archived exports with a simulated outage, and return the file log."""
    ws = Workspace.scratch(spark, data_dir)
    landing = ws.output / "landing"
    cutoff = add_days(RUN_DATE, -RECENT_DAYS)
    # A file's landing time is the latest landing time of its lines.
    lines_df = with_group_totals(
        ws.inputs.feed(*FEEDS), ["feed", "file_path"], at=F.max("landed_at")
    )
    replay_exports(lines_df.withColumn("landed_at", F.col("at")), landing)
    for run_hour in REPLAYED_RUNS:
        files_df = run_export_import(
            ws, landing, run_hour, updated_after=cutoff, landed_by=run_hour
        )
    return files_df
