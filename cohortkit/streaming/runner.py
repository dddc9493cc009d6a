"""Helpers for starting streaming queries and backfilling them from historical data."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortkit.session import default_setting, run_concurrently
from cohortkit.sources.location import Location
from cohortkit.sources.replay import split_deliveries
from cohortkit.sources.schemas import SCHEMAS
from cohortkit.sources.scratch import scratch_folder
from cohortkit.sources.tables import Table
from cohortkit.sources.workspace import Workspace

REPLAY_DELIVERIES = 3
# Keep state off-heap in RocksDB and upload only each batch's changes when checkpointing.
_LARGE_STATE_CONFIG = {
    "stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def event_stream(landing: Location) -> DataFrame:
    """Stream events from Parquet files in the landing directory and its subdirectories."""
    reader = landing.spark.readStream.schema(SCHEMAS["events_client"])
    return reader.parquet(landing.path, recursiveFileLookup=True)


def start_stream(
    ws: Workspace,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    every_seconds: int | None,
    mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query triggered every ``every_seconds``, or else ``availableNow``.

    Offsets and state are checkpointed in the workspace, so a restart resumes the previous run.
    An interrupted micro-batch is replayed, so ``write_batch`` must be idempotent. With
    ``large_state``, state is kept in RocksDB unless the session configures another provider.
    """
    writer = stream_df.writeStream.foreachBatch(write_batch).outputMode(mode)
    if every_seconds:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    # No stream buffers output until the watermark advances, so no-data batches write nothing.
    settings = {
        "noDataMicroBatches.enabled": "false",
        **(_LARGE_STATE_CONFIG if large_state else {}),
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(
                default_setting(ws.spark, f"spark.sql.streaming.{key}", value)
            )
        return writer.start(checkpointLocation=(ws.output / "checkpoints" / name).path)


def validate_shard_count(ws: Workspace, name: str, shards: int) -> None:
    """Record the shard count and reject later changes, which would map keys to the wrong state."""
    shard_count_file = ws.output / "checkpoints" / name / "shards"
    if not shard_count_file.exists():
        shard_count_file.create_text(str(shards))
    elif (stored_shards := int(shard_count_file.read_text())) != shards:
        raise ValueError(
            f"The state of {name} has {stored_shards} shards, not {shards}"
        )


def make_idempotent_writer(
    table: Table, write_batch: Callable[[Table, DataFrame, int], object]
) -> Callable[[DataFrame, int], None]:
    """Wrap ``write_batch``, which must commit the batch id with its rows, to skip replayed batches.

    Each batch is materialized once and read back in the table's session. A stateful stream's
    session has adaptive query execution disabled and would write a file per task and partition.
    """
    spark = table.location.spark

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.progress()
        if last_batch_id is None or last_batch_id < batch_id:
            batch_df.write.parquet(path := scratch_folder(spark).path)
            write_batch(
                table, spark.read.schema(batch_df.schema).parquet(path), batch_id
            )
        elif last_batch_id == batch_id:
            # Committed before the restart, but must still be evaluated to update streaming state.
            batch_df.count()
        else:
            raise RuntimeError(f"{table.location} is ahead of its stream's checkpoint")

    return write_once


def replay_events(
    ws: Workspace,
    start_query: Callable[[Workspace, Location], StreamingQuery],
    columns: Sequence[str],
    deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Backfill a stream by landing stored events in arrival order and running it on each delivery.

    A rerun after an interruption writes only the missing deliveries.
    """
    landing = ws.output / "landing" / "events"
    batches = enumerate(split_deliveries(ws.inputs.events, "received_at", deliveries))
    pending = {str(n): df for n, df in batches if not (landing / str(n)).exists()}

    def stage_batch(batch_df: DataFrame) -> Location:
        # Spark ignores underscore-prefixed directories, so all batches can be staged concurrently.
        staging_dir = landing / f"_{uuid.uuid4().hex}"
        batch_df.select(*columns).write.parquet(staging_dir.path)
        return staging_dir

    staging_dirs = run_concurrently(
        ws.spark, *(partial(stage_batch, df) for df in pending.values())
    )
    for name, staging_dir in zip(pending, staging_dirs):
        staging_dir.rename(landing / name)
        start_query(ws, landing).awaitTermination()
    if not pending:
        start_query(ws, landing).awaitTermination()
