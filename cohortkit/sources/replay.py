"""Replay archived data into a landing directory to backfill an importer or a stream."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.clock import timestamp_literal
from cohortkit.session import parallel_writes
from cohortkit.sources.landing import REPLAY_FOLDER, replay_folder_name
from cohortkit.sources.location import Location

_LINES_PER_PART = 1_000_000


def replay_lines(lines: DataFrame, folder: Location, **subfolders: Column) -> None:
    """Reconstruct the source text files from archived lines.

    Each file becomes a directory whose name encodes its path and arrival time, nested under one
    ``name=value`` partition level per keyword argument. Large files are split into ordered parts
    so that no single task has to write an entire file.
    """
    part = F.floor(F.col("line_no") / _LINES_PER_PART)
    folder_name = replay_folder_name(F.col("file_path"), part, F.col("landed_at"))
    partition_cols = {**subfolders, REPLAY_FOLDER: folder_name}
    sorted_df = (
        lines.withColumns(partition_cols)
        .repartition(REPLAY_FOLDER)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line")
    )
    with parallel_writes(lines.sparkSession):
        sorted_df.write.mode("append").partitionBy(*partition_cols).text(
            folder.path, lineSep="\n"
        )


def split_deliveries(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive batches covering equal intervals of arrival time."""
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts == max_ts:
        return [df]
    starts = [
        timestamp_literal(min_ts + (max_ts - min_ts) * i / num_batches)
        for i in range(num_batches)
    ]
    arrival_ts = F.col(arrival_col)
    batches = [
        df.filter((arrival_ts >= start) & (arrival_ts < end))
        for start, end in pairwise(starts)
    ]
    return [*batches, df.filter(arrival_ts >= starts[-1])]
