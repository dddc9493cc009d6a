"""Hourly ingestion of the game database's exports.

Files land as ``exports/<date>/<hour>/<feed>/<file>``. Each feed maintains four tables:

* ``<feed>``: the current rows;
* ``<feed>_history``: every accepted line with its load time;
* ``<feed>_rejects``: every rejected line with its source file;
* ``<feed>_files``: the log of loaded files, with their line counts.

Files are listed and checked against the log before any is read. A load takes its run ID from the
log and writes the log last, so an interrupted load is retried under the same ID and writes only
what is still missing. An upsert rewrites only the shards that contain its keys.
"""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.clock import timestamp_literal
from cohortkit.ingest.export_feeds import (
    EMAIL_PREFERENCES,
    PLATFORM_TAGS,
    POINT_ACCOUNT,
    PURGE_LIST,
    USER_AUX,
    ExportFeed,
    export_hour,
)
from cohortkit.ingest.rejects import audit_rejects
from cohortkit.operators.joins import union_by_name
from cohortkit.operators.key_filters import prefilter_by_keys
from cohortkit.operators.merge import (
    KEY_SHARD,
    merge_latest,
    with_key_shard,
    semi_join,
    anti_join,
)
from cohortkit.operators.ranking import latest_per_key
from cohortkit.period import RUN_DATE, Period, add_days
from cohortkit.session import cached, run_concurrently
from cohortkit.sources.landing import list_files, read_listed_files
from cohortkit.sources.location import Location
from cohortkit.sources.replay import replay_lines
from cohortkit.sources.tables import (
    PartitionFilter,
    Table,
    among,
    month_partition_filter,
)
from cohortkit.sources.workspace import Workspace

REJECT_LIMIT = 90.0
LOOK_BACK_HOURS = 5
RECENT_DAYS = 90

_DELIVERY_KEY = ["file_path", "landed_at"]
# Paths sort by export time. Within a file, the line text is the only available tiebreaker.
_RECENCY_ORDER = ["file_path", "line"]


def feed_folder_glob(feed: ExportFeed, hour: datetime | None = None) -> str:
    """Build a glob for a feed's folders for one or all hours; replayed ones use ``name=value``."""
    hour_glob = f"*{hour:%Y-%m-%d}/*{hour:%H}" if hour else "*/*"
    return f"exports/{hour_glob}/{{,feed=}}{feed.name}"


def import_exports(
    ws: Workspace,
    landing: Location,
    feed: ExportFeed,
    run_hour: datetime | None = None,
    look_back_hours: int = LOOK_BACK_HOURS,
    recent_days: int | None = None,
) -> DataFrame:
    """Load a feed's new files for the run hour and its lookback window.

    Without a run hour, all folders are scanned, which backfills after an outage. With
    ``recent_days``, only existing rows updated within that many days are replaced.
    """
    if recent_days is not None and run_hour is None:
        raise ValueError("recent_days counts back from run_hour, which is missing")
    hours = get_look_back_hours(run_hour, range(look_back_hours + 1))
    cutoff = None if recent_days is None else add_days(run_hour.date(), -recent_days)
    table = load_new_files(ws, landing, feed, hours, updated_after=cutoff)
    return table.read().select(*feed.columns, "file_path")


def get_look_back_hours(
    run_hour: datetime | None, offsets: Iterable[int]
) -> list[datetime | None]:
    """Return the hours whose folders a run should scan; ``[None]`` means all hours."""
    return (
        [run_hour - timedelta(hours=offset) for offset in offsets]
        if run_hour
        else [None]
    )


def file_log(ws: Workspace, feed: ExportFeed) -> Table:
    """Return the log table, with one row per loaded file. Its progress is the last completed run ID."""
    return ws.table(f"{feed.name}_files")


def load_new_files(
    ws: Workspace,
    landing: Location,
    feed: ExportFeed,
    hours: Iterable[datetime | None],
    landed_by: datetime | None = None,
    updated_after: date | None = None,
) -> Table:
    """Load the given hours' files that are not yet in the log, and return the feed's table."""
    files = list_files(landing, [feed_folder_glob(feed, h) for h in hours])
    log = file_log(ws, feed)
    if landed_by:
        files = files.filter(F.col("landed_at") <= timestamp_literal(landed_by))
    if log.exists():
        files = files.join(log.read(), _DELIVERY_KEY, "left_anti")
    lines = read_listed_files(landing, files)
    return (
        ws.table(feed.name)
        if lines is None
        else _load_lines(ws, feed, lines, updated_after)
    )


def load_lines(
    ws: Workspace, feed: ExportFeed, lines: DataFrame, updated_after: date | None = None
) -> Table:
    """Load streamed or archived lines whose files are not in the log, and return the table."""
    log = file_log(ws, feed)
    lines = lines.select(*_DELIVERY_KEY, "line")
    if log.exists():
        lines = lines.join(log.read(), _DELIVERY_KEY, "left_anti")
        if lines.isEmpty():
            return ws.table(feed.name)
    return _load_lines(ws, feed, lines, updated_after)


def _load_lines(
    ws: Workspace, feed: ExportFeed, lines: DataFrame, updated_after: date | None
) -> Table:
    log = file_log(ws, feed)
    run_id = (log.progress() or 0) + 1
    with cached(feed.parse(lines)) as parsed:
        accepted = parsed.filter("accepted")
        incoming = accepted.select(
            *feed.columns, *_RECENCY_ORDER, F.lit(run_id).alias("load_run")
        )
        loaded_at = F.current_timestamp().alias("loaded_at")
        history = accepted.select(*feed.columns, "file_path", loaded_at)
        rejects = parsed.filter("NOT accepted").select("file_path", "line")
        table, *_ = run_concurrently(
            ws.spark,
            lambda: _upsert_rows(ws, feed, incoming, run_id, updated_after),
            lambda: _append_run_rows(ws, f"{feed.name}_history", history, run_id),
            lambda: _append_run_rows(ws, f"{feed.name}_rejects", rejects, run_id),
        )
        audit = audit_rejects(parsed, _DELIVERY_KEY, REJECT_LIMIT)
        log.append(
            audit.select("*", F.lit(run_id).alias("load_run"), loaded_at),
            progress=run_id,
        )
    return table


def _append_run_rows(
    ws: Workspace, table_name: str, df: DataFrame, run_id: int
) -> Table:
    """Append a run's rows idempotently, skipping files written by an interrupted attempt."""
    table = ws.table(table_name)
    if table.progress() == run_id:
        df = anti_join(
            df, table.read().filter(F.col("load_run") == run_id), ["file_path"]
        )
    return table.append(df.withColumn("load_run", F.lit(run_id)), progress=run_id)


def _upsert_rows(
    ws: Workspace,
    feed: ExportFeed,
    incoming: DataFrame,
    run_id: int,
    updated_after: date | None,
) -> Table:
    if not feed.key:
        table = ws.table(feed.name)
        deduplicated = latest_per_key(incoming, feed.columns, _RECENCY_ORDER)
        existing = table.read_like(incoming)
        first_field = feed.fields[0]
        if first_field.required and table.exists():
            existing = prefilter_by_keys(existing, incoming, first_field.name)
        return table.append(anti_join(deduplicated, existing, feed.columns))

    table = ws.table(feed.name, KEY_SHARD, month_of=feed.updated)
    key_cols = list(feed.key)
    incoming = with_key_shard(incoming, key_cols[:1], feed.shards)
    batch = latest_per_key(incoming, key_cols, _RECENCY_ORDER)
    if not table.exists():
        return table.overwrite(batch, progress=feed.shards)
    if table.progress() != feed.shards:
        table.overwrite(
            with_key_shard(table.read(), key_cols[:1], feed.shards),
            progress=feed.shards,
        )
    shard_filter = among(incoming, KEY_SHARD)
    if feed.updated and updated_after:
        return _upsert_recent(table, shard_filter, feed, batch, run_id, updated_after)
    return table.replace(
        merge_latest(table.read(shard_filter), incoming, key_cols, _RECENCY_ORDER),
        shard_filter,
    )


def _upsert_recent(
    table: Table,
    shard_filter: PartitionFilter,
    feed: ExportFeed,
    batch: DataFrame,
    run_id: int,
    cutoff: date,
) -> Table:
    """Upsert the batch, replacing only existing rows updated after the cutoff.

    Earlier monthly partitions are not rewritten, so an older row remains alongside its new
    version. Rows already inserted by an interrupted attempt of this run are skipped.
    """

    def should_rewrite(partition: dict) -> bool:
        return shard_filter(partition) and month_partition_filter(Period(cutoff))(
            partition
        )

    key_cols = list(feed.key)
    existing = table.read(should_rewrite)
    already_inserted = table.read(shard_filter).filter(F.col("load_run") == run_id)
    batch = anti_join(batch, already_inserted, [*key_cols, *_RECENCY_ORDER])
    is_recent = F.col(feed.updated) > timestamp_literal(cutoff)
    unchanged = [
        existing.filter(~is_recent),
        anti_join(existing.filter(is_recent), batch, key_cols),
    ]
    return table.replace(union_by_name([*unchanged, batch]), should_rewrite)


def purge_users(ws: Workspace, feed: ExportFeed) -> DataFrame:
    """Delete the users on the imported purge list from a feed's current and history tables."""
    users_to_purge = ws.table(PURGE_LIST.name).read()

    def purge_table(table: Table) -> None:
        affected_partitions = table.partitions_of(
            semi_join(table.read(), users_to_purge, ["user_id"])
        )
        if any(map(affected_partitions, table.partitions())):
            table.replace(
                anti_join(table.read(affected_partitions), users_to_purge, ["user_id"]),
                affected_partitions,
            )

    tables = [
        ws.table(name).as_stored() for name in (feed.name, f"{feed.name}_history")
    ]
    run_concurrently(ws.spark, *(partial(purge_table, table) for table in tables))
    return tables[0].read().select(*feed.columns, "file_path")


def audit_exports(ws: Workspace, reject_limit: float = REJECT_LIMIT) -> DataFrame:
    """Rebuild the audit table with line counts and pass/fail status per archived export file."""
    feeds = (USER_AUX, EMAIL_PREFERENCES, PLATFORM_TAGS, POINT_ACCOUNT)
    parsed = union_by_name(
        feed.parse(ws.inputs.feed(feed.name)).select("feed", "file_path", "accepted")
        for feed in feeds
    )
    day, hour = export_hour()
    audit = audit_rejects(parsed, ["feed", "file_path"], reject_limit).select(
        "feed",
        "file_path",
        day.alias("file_date"),
        hour.alias("file_hour"),
        "accepted",
        "rejected",
        "pct_diff",
        "passed",
    )
    return ws.table("export_load_audit").overwrite(audit).read()


def replay_exports(lines: DataFrame, landing: Location) -> None:
    """Replay archived export lines into their hourly folders in the landing zone."""
    day, hour = export_hour()
    padded_hour = F.lpad(hour.cast("string"), 2, "0")
    replay_lines(
        lines, landing / "exports", day=day, hour=padded_hour, feed=F.col("feed")
    )


def _split_at_day(lines: DataFrame, cutoff: date) -> list[DataFrame]:
    is_before_cutoff = F.col("landed_at") < timestamp_literal(cutoff)
    return [lines.filter(is_before_cutoff), lines.filter(~is_before_cutoff)]


def hourly_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account details table with one run over two days of files, then a backfill run."""
    ws = Workspace.scratch(spark, data_dir)
    landing = ws.output / "landing"
    replay_exports(ws.inputs.feed(USER_AUX.name), landing)
    yesterday = datetime.combine(add_days(RUN_DATE, -1), time.min)
    import_exports(ws, landing, USER_AUX, run_hour=yesterday, look_back_hours=48)
    return import_exports(ws, landing, USER_AUX)


def export_upsert_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert email preferences by user and category, then delete the users on the purge list."""
    ws = Workspace.scratch(spark, data_dir)
    for feed in (EMAIL_PREFERENCES, PURGE_LIST):
        load_lines(ws, feed, ws.inputs.feed(feed.name))
    return purge_users(ws, EMAIL_PREFERENCES)


def export_insert_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyless tag table in two runs split at yesterday; return rows with their run ID."""
    ws = Workspace.scratch(spark, data_dir)
    for lines in _split_at_day(
        ws.inputs.feed(PLATFORM_TAGS.name), add_days(RUN_DATE, -1)
    ):
        table = load_lines(ws, PLATFORM_TAGS, lines)
    return table.read().select(*PLATFORM_TAGS.columns, "load_run", "file_path")


def export_upsert_recent(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Load point accounts up to yesterday, then upsert later files, replacing only recent rows."""
    ws = Workspace.scratch(spark, data_dir)
    for lines in _split_at_day(
        ws.inputs.feed(POINT_ACCOUNT.name), add_days(run_date, -1)
    ):
        table = load_lines(ws, POINT_ACCOUNT, lines, add_days(run_date, -recent_days))
    origin = F.when(F.col("load_run") == 1, "stored").otherwise("batch")
    return table.read().select(
        "account_id", origin.alias("origin"), "points", "updated_at"
    )


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's accepted and rejected line counts and reject limit check result."""
    return audit_exports(Workspace.scratch(spark, data_dir))
