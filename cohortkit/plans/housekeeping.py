"""Table maintenance: compact partitions and list unused folders for retention cleanup."""

import logging
from collections import Counter

from pyspark.sql import DataFrame

from cohortkit.sources.scratch import application_folders
from cohortkit.sources.tables import Table
from cohortkit.sources.workspace import Workspace

log = logging.getLogger(__name__)

MAX_FOLDERS = 16


def compact_tables(ws: Workspace, most_folders: int = MAX_FOLDERS) -> None:
    """Compact partitions that small appends have fragmented across too many folders.

    Tables do not support concurrent writers, so do not run this while another job writes to them.
    """
    for name in ws.table_names():
        if num_compacted := _compact(ws.table(name).as_stored(), most_folders):
            log.info("Compacted %d partitions of %s", num_compacted, name)


def _compact(table: Table, most_folders: int) -> int:
    folder_counts = Counter(
        tuple(partition.items()) for partition in table.partitions()
    )
    fragmented = {
        partition for partition, count in folder_counts.items() if count > most_folders
    }

    def is_fragmented(partition: dict) -> bool:
        return tuple(partition.items()) in fragmented

    if fragmented:
        table.replace(table.read(is_fragmented).hint("rebalance"), is_fragmented)
    return len(fragmented)


def list_retired_folders(ws: Workspace) -> DataFrame:
    """Export the paths of all superseded, expired and orphaned data in the output folder.

    Jobs never delete files, since a reader may still be using an earlier version. Erased personal
    data is permanently deleted only after removing both these folders and those listed by
    :func:`list_scratch_folders`, which this job also exports.
    """
    table_names = ws.table_names()
    rows = [
        (name, folder)
        for name in table_names
        for folder in ws.table(name).retired_folders()
    ]
    folders_df = ws.spark.createDataFrame(rows, "table string, folder string")
    ws.export_csv(folders_df, "retired_folders")
    list_scratch_folders(ws)
    return folders_df


def list_scratch_folders(ws: Workspace) -> DataFrame:
    """Export the path of each Spark application's scratch folder, which may contain personal IDs.

    A folder can be deleted once its application has finished; ``last_written`` indicates its age.
    """
    rows = [
        (folder.path, folder.modified()) for folder in application_folders(ws.spark)
    ]
    folders_df = ws.spark.createDataFrame(rows, "folder string, last_written timestamp")
    ws.export_csv(folders_df, "scratch_folders")
    return folders_df
