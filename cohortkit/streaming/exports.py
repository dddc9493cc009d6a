"""Upsert the game database's export files into their target table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortkit.ingest.export_feeds import POINT_ACCOUNT, ExportFeed
from cohortkit.ingest.exports import feed_folder_glob, load_lines, replay_exports
from cohortkit.sources.landing import stream_lines
from cohortkit.sources.location import Location
from cohortkit.sources.replay import split_deliveries
from cohortkit.sources.workspace import Workspace
from cohortkit.streaming.runner import REPLAY_DELIVERIES, start_stream


def follow_exports(
    ws: Workspace, landing: Location, feed: ExportFeed, every_seconds: int | None = None
) -> StreamingQuery:
    """Stream a feed's new files using the same load logic and tables as the hourly import."""
    lines_df = stream_lines(landing, feed_folder_glob(feed))
    return start_stream(
        ws,
        feed.name,
        lines_df,
        lambda batch_df, _: load_lines(ws, feed, batch_df),
        every_seconds,
    )


def stream_export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived point account files through the stream and return the final table."""
    ws = Workspace.scratch(spark, data_dir)
    landing = ws.output / "landing"
    archive_df = ws.inputs.feed(POINT_ACCOUNT.name)
    for delivery_df in split_deliveries(archive_df, "landed_at", REPLAY_DELIVERIES):
        replay_exports(delivery_df, landing)
        follow_exports(ws, landing, POINT_ACCOUNT).awaitTermination()
    accounts_df = ws.table(POINT_ACCOUNT.name).read_like(
        POINT_ACCOUNT.parse(archive_df)
    )
    return accounts_df.select(*POINT_ACCOUNT.columns, "file_path")
