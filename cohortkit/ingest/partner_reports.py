"""Ingest the attribution partner's reports.

Each import reads the folders matching ``<app>/<platform>/<month>``. Besides its main table, it
writes malformed lines to ``<feed>_rejects`` and row counts to ``<feed>_audit``. In a strict
workspace, an import with too many rejects publishes nothing.

Clicks and impressions are redelivered regularly. ``<feed>_files`` records which files a later
delivery has superseded; see :func:`cohortkit.ingest.partner_records.delivered_files`.
Imports that run together can share a materialized :func:`build_phone_lookup` via ``directory``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.ids import DEVICE_IDS
from cohortkit.identity.resolution import build_phone_lookup, resolve_by_first_id
from cohortkit.ingest.partner_records import (
    CLICK_SCHEMA,
    IMPRESSION_SCHEMA,
    INSTALL_SCHEMA,
    SLICE_COLUMNS,
    accepted_rows,
    click_columns,
    delivered_files,
    flatten_lines,
    impression_columns,
    install_columns,
    get_latest_delivery_lines,
)
from cohortkit.ingest.rejects import audit_rejects
from cohortkit.operators.merge import anti_join
from cohortkit.quality.probes import enforce_checks, build_check_result
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.landing import read_lines
from cohortkit.sources.location import Location
from cohortkit.sources.replay import replay_lines
from cohortkit.sources.scratch import materialize
from cohortkit.sources.tables import Table, among
from cohortkit.sources.workspace import Workspace

# Files that land within this many seconds of each other belong to the same delivery.
UPLOAD_SECONDS = 60


@dataclass(frozen=True)
class Report:
    """Configuration for a report type; ``reject_limit`` is in percent (see :func:`audit_rejects`)."""

    feed: str
    schema: str
    columns: Callable[[], list[Column]]
    reject_limit: float

    def flatten(self, lines: DataFrame) -> DataFrame:
        """Flatten and materialize lines, adding a ``line_id`` so joins can salt duplicate rows."""
        df = flatten_lines(lines, self.schema, self.columns())
        return materialize(df.withColumn("line_id", F.monotonically_increasing_id()))

    def table(self, ws: Workspace) -> Table:
        return ws.table(f"ad_{self.feed}s", "report_month")


INSTALLS = Report("install", INSTALL_SCHEMA, install_columns, reject_limit=0.75)
CLICKS = Report("click", CLICK_SCHEMA, click_columns, reject_limit=1.0)
IMPRESSIONS = Report(
    "impression", IMPRESSION_SCHEMA, impression_columns, reject_limit=0.75
)


def import_installs(ws: Workspace, landing: Location, folders: str = "*") -> DataFrame:
    """Overwrite the staged installs with those from the matching folders."""
    valid_df, _ = _validate_report_lines(
        ws, INSTALLS, read_lines(landing, [f"{INSTALLS.feed}/{folders}"])
    )
    return (
        ws.table("staged_installs")
        .overwrite(valid_df.drop(*SLICE_COLUMNS, "line_id"))
        .read()
    )


def import_clicks(
    ws: Workspace,
    landing: Location,
    folders: str = "*",
    upload_seconds: int = UPLOAD_SECONDS,
    directory: DataFrame | None = None,
) -> DataFrame:
    """Replace each matching folder's stored clicks with its latest delivery."""
    return _import_report_partitions(
        ws, landing, CLICKS, folders, upload_seconds, directory
    ).drop(*SLICE_COLUMNS)


def import_impressions(
    ws: Workspace,
    landing: Location,
    folders: str = "*",
    upload_seconds: int = UPLOAD_SECONDS,
    directory: DataFrame | None = None,
) -> DataFrame:
    """Replace each matching folder's stored impressions with its latest delivery."""
    impressions = _import_report_partitions(
        ws, landing, IMPRESSIONS, folders, upload_seconds, directory
    )
    return impressions.drop(*SLICE_COLUMNS, *DEVICE_IDS)


def read_archived_clicks(inputs: Inputs) -> DataFrame:
    """Read the clicks from the latest archived deliveries, without resolving them to phones."""
    archive = inputs.feed(CLICKS.feed)
    # The archive is highly compressed, so its scan yields too few partitions for parsing.
    lines = get_latest_delivery_lines(archive, delivered_files(archive)).repartition(
        "file_path", "line_no"
    )
    return accepted_rows(CLICKS.flatten(lines)).drop("line_id")


def _import_report_partitions(
    ws: Workspace,
    landing: Location,
    report: Report,
    folders: str,
    upload_seconds: int,
    directory: DataFrame | None,
) -> DataFrame:
    lines = read_lines(landing, [f"{report.feed}/{folders}"])
    files = delivered_files(lines, upload_seconds)
    valid_df, delivered_folders = _validate_report_lines(
        ws, report, get_latest_delivery_lines(lines, files)
    )
    resolved_df = resolve_by_first_id(
        valid_df, directory or build_phone_lookup(ws)
    ).drop("line_id")
    table = _overwrite_partitions(report.table(ws), resolved_df, delivered_folders)
    ws.table(f"{report.feed}_files").upsert(files, ["file_path"])
    return table.read()


def _validate_report_lines(
    ws: Workspace, report: Report, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Quarantine rejects and check the reject rate; return valid rows and the delivered folders."""
    flattened = report.flatten(lines)
    delivered_folders = flattened.select(*SLICE_COLUMNS)
    rejects = flattened.filter("NOT accepted").select(
        "file_path", "line", *SLICE_COLUMNS
    )
    _overwrite_partitions(
        ws.table(f"{report.feed}_rejects", "report_month"), rejects, delivered_folders
    )

    audit = audit_rejects(flattened, [], report.reject_limit)
    ws.table(f"{report.feed}_audit").append(
        audit.withColumn("loaded_at", F.current_timestamp())
    )
    metrics = {name: F.first(name) for name in ("accepted", "rejected", "pct_diff")}
    enforce_checks(
        ws,
        build_check_result(
            audit, f"{report.feed} rejects", F.first("passed"), **metrics
        ),
    )
    return accepted_rows(flattened), delivered_folders


def _overwrite_partitions(
    table: Table, df: DataFrame, delivered_folders: DataFrame
) -> Table:
    """Overwrite the affected month partitions, preserving existing rows from other folders."""
    if not table.exists():
        return table.overwrite(df)
    partition_filter = among(delivered_folders, "report_month")
    retained_df = anti_join(
        table.read(partition_filter), delivered_folders, ["report_folder"]
    )
    return table.replace(df.unionByName(retained_df), partition_filter)


def _replay_archive(
    spark: SparkSession, data_dir: str, report: Report
) -> tuple[Workspace, Location]:
    """Replay the archive into a scratch landing zone. Timestamps are per delivery, not per file."""
    ws = Workspace.scratch(spark, data_dir)
    landing = ws.output / "landing"
    replay_lines(ws.inputs.feed(report.feed), landing / report.feed)
    return ws, landing


def install_report_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and import all archived install reports."""
    return import_installs(*_replay_archive(spark, data_dir, INSTALLS))


def click_report_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and import the archived click reports, resolving each click to a phone."""
    return import_clicks(*_replay_archive(spark, data_dir, CLICKS), upload_seconds=0)


def impression_report_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and import the archived impression reports, resolving each impression to a phone."""
    return import_impressions(
        *_replay_archive(spark, data_dir, IMPRESSIONS), upload_seconds=0
    )
