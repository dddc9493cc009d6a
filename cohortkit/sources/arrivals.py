"""Data-skipping indexes for reading events by time or ID without a full scan.

Spark does not push timezone-naive timestamp filters down to Parquet, late events can have any
``event_day``, and IDs are scattered across all row groups. Each input file is therefore indexed
once: ``event_files`` stores its maximum timestamps, ``event_file_days`` its daily row counts and
``event_file_marks`` a 32-bit hash of each ID it contains. Jobs then read only files that may match.

Input files must be immutable; new events arrive in new files. As with Spark's own file listing,
file paths are collected on the driver.
"""

from collections.abc import Callable
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.clock import timestamp_literal
from cohortkit.operators.joins import union_by_name
from cohortkit.operators.key_filters import prefilter_by_keys
from cohortkit.period import Period
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

TABLE = "event_files"
FILE_DAYS_TABLE = "event_file_days"
ID_HASHES_TABLE = "event_file_marks"
INDEXED_ID_COLUMNS = ("user_id", "idfv", "synthetic_id")
_TIME_COLUMNS = ("received_at", "event_time")
_FILE_PATH_COLUMN = "_metadata.file_path"


def read_events_since(
    ws: Workspace, time_col: str, since: date | datetime | str | None
) -> DataFrame:
    """Read events with ``received_at`` or ``event_time`` at or after ``since``, or all if None."""
    events = ws.inputs.events
    if since is None:
        return events
    is_recent = F.col(time_col) >= timestamp_literal(since)
    if len(events.inputFiles()) > 1:
        events = _filter_by_files(
            events,
            _refresh_file_index(ws, TABLE, _max_times_per_file).filter(is_recent),
        )
    return events.filter(is_recent)


def read_events_received(ws: Workspace, period: Period) -> DataFrame:
    """Read the events received during the given period."""
    return read_events_since(ws, "received_at", period.first).filter(
        period.covers("received_at")
    )


def count_events_per_day(ws: Workspace) -> DataFrame:
    """Return the row ``count`` per ``event_day``, including duplicates."""
    events = ws.inputs.events
    if ws.inputs.arrived_before or len(events.inputFiles()) <= 1:
        return events.groupBy("event_day").count()
    counts_by_file = _refresh_file_index(
        ws, FILE_DAYS_TABLE, _day_counts_per_file
    ).distinct()
    return counts_by_file.groupBy("event_day").agg(F.sum("count").alias("count"))


def read_event_files_with_ids(
    ws: Workspace, ids: DataFrame, *id_cols: str
) -> DataFrame:
    """Read all event files containing any of the IDs. Rare hash collisions may add extra files.

    Data erasure keeps the hashes, since they do not link IDs and reveal less than the file itself.
    """
    if unindexed_cols := [col for col in id_cols if col not in INDEXED_ID_COLUMNS]:
        raise ValueError(
            f"Files are marked by {INDEXED_ID_COLUMNS}, not by {unindexed_cols[0]!r}"
        )
    events = ws.inputs.events
    if len(events.inputFiles()) <= 1:
        return events
    id_hashes = union_by_name(
        ids.dropna(subset=col).select(_hash_id(col).alias("mark")) for col in id_cols
    )
    if id_hashes.isEmpty():
        return events.limit(0)
    index_df = _refresh_file_index(
        ws, ID_HASHES_TABLE, _id_hashes_per_file, once_per_file=F.col("mark").isNull()
    )
    return _filter_by_files(
        events,
        prefilter_by_keys(index_df, id_hashes, "mark").join(
            id_hashes, "mark", "left_semi"
        ),
    )


def _filter_by_files(events: DataFrame, index_df: DataFrame) -> DataFrame:
    return events.filter(
        F.col(_FILE_PATH_COLUMN).isin(sorted(_collect_file_paths(index_df)))
    )


def _collect_file_paths(index_df: DataFrame) -> set[str]:
    return {path for (path,) in index_df.select("file").distinct().collect()}


def _max_times_per_file(events: DataFrame) -> DataFrame:
    return materialize(
        events.groupBy("file").agg(*(F.max(name).alias(name) for name in _TIME_COLUMNS))
    )


def _day_counts_per_file(events: DataFrame) -> DataFrame:
    return materialize(events.groupBy("file", "event_day").count())


def _hash_id(kind: str) -> Column:
    return F.hash(F.lit(kind), F.col(kind).cast("string"))


def _id_hashes_per_file(events: DataFrame) -> DataFrame:
    """Return each file's ID hashes and a null sentinel, sorted so lookups skip most row groups."""
    id_hash = F.explode(F.array(F.lit(None), *map(_hash_id, INDEXED_ID_COLUMNS))).alias(
        "mark"
    )
    distinct_ids = events.select("file", *INDEXED_ID_COLUMNS).distinct()
    return materialize(distinct_ids.select("file", id_hash).distinct()).orderBy(
        "mark", "file"
    )


def _refresh_file_index(
    ws: Workspace,
    table_name: str,
    build_index: Callable[[DataFrame], DataFrame],
    once_per_file: Column | bool = True,
) -> DataFrame:
    """Index any new input files and return the index entries for all current input files."""
    table = ws.table(table_name)
    events = ws.as_of(None).inputs.events
    index_dfs = [table.read()] if table.exists() else []
    indexed_files = (
        _collect_file_paths(index_dfs[0].filter(F.lit(once_per_file)))
        if index_dfs
        else set()
    )
    input_files = {path.replace(":///", ":/", 1) for path in events.inputFiles()}
    if new_files := sorted(input_files - indexed_files):
        new_events = (
            events.filter(F.col(_FILE_PATH_COLUMN).isin(new_files))
            if indexed_files
            else events
        )
        index_dfs.append(
            build_index(new_events.withColumn("file", F.col(_FILE_PATH_COLUMN)))
        )
        # Another job may be updating the index concurrently. The next run indexes any missed files.
        with suppress(FileExistsError):
            table.append(index_dfs[-1])
    return union_by_name(index_dfs).filter(
        ~F.col("file").isin(sorted(indexed_files - input_files))
    )
