"""Ingest the mail service's daily CSV feeds.

Files land as ``mail/<account>_<kind>_<date>_<number>.txt``, plain or zipped. Each file's header
defines its columns and their order. Each kind is loaded into its own ``mail_<kind>`` table,
and ``mail_files`` records the load status of every file.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.functions.rules import first_match
from cohortkit.functions.text import (
    BIGINT,
    INT,
    TEXT,
    TIMESTAMP,
    csv_fields,
    csv_unquote,
    piece,
)
from cohortkit.operators.joins import union_by_name
from cohortkit.operators.merge import anti_join
from cohortkit.session import run_concurrently
from cohortkit.sources.landing import read_ordered_lines
from cohortkit.sources.location import Location
from cohortkit.sources.replay import replay_lines
from cohortkit.sources.scratch import materialize
from cohortkit.sources.tables import among
from cohortkit.sources.workspace import Workspace

log = logging.getLogger(__name__)

COMMON_COLUMNS = {
    "riid": BIGINT,
    "customer_id": TEXT,
    "campaign_id": BIGINT,
    "event_captured_dt": TIMESTAMP,
    "email": TEXT,
    "reason": TEXT,
    "offer_url": TEXT,
}
_EVENT_COLUMNS = {**COMMON_COLUMNS, "event_type_id": INT}
KINDS = {
    "bounce": {**_EVENT_COLUMNS, "bounce_type": TEXT},
    "click": _EVENT_COLUMNS,
    "fail": _EVENT_COLUMNS,
    "launch_state": {**COMMON_COLUMNS, "subject": TEXT},
    "open": {**_EVENT_COLUMNS, "email_format": TEXT},
    "program": _EVENT_COLUMNS,
    "sent": {**_EVENT_COLUMNS, "message_size": BIGINT},
}


def parse_file_kind(file_name: Column) -> Column:
    """Extract the kind, e.g. 'launch_state' from '70311_LAUNCH_STATE_20240626_000.txt'."""
    return F.lower(F.regexp_replace(piece(file_name, ".", 1), r"\A\d+_|_\d+", ""))


def inspect_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header and ``status``: loaded, skipped or failed.

    Unknown kinds are skipped. A file fails if any record's field count differs from the
    header's, because its columns may be misaligned.
    """
    field_count = F.size(csv_fields("line"))
    file_name = piece("file_path", "/", -1)
    status_rules = [
        (~F.col("kind").isin(*KINDS), "skipped"),
        (F.col("ragged"), "failed"),
    ]
    return (
        lines.groupBy("file_path")
        .agg(
            F.min(F.struct("position", "line")).alias("top"),
            (F.count("*") - 1).alias("records"),
            (F.min(field_count) != F.max(field_count)).alias("ragged"),
        )
        .withColumns({"file_name": file_name, "kind": parse_file_kind(file_name)})
        .select(
            "file_path",
            "file_name",
            "kind",
            "records",
            *alias_columns(
                status=first_match(status_rules, "loaded"),
                header=F.transform(csv_fields("top.line"), csv_unquote),
                header_position=F.col("top.position"),
            ),
        )
    )


def typed_records(lines: DataFrame, files: DataFrame, kind: str) -> DataFrame:
    """Parse the valid files of one kind into its schema, matching columns by header name."""

    def get_raw_field(column: str) -> Column:
        return csv_unquote(
            F.get("fields", (F.array_position("header", column) - 1).cast("int"))
        )

    valid_files = files.filter((F.col("kind") == kind) & (F.col("status") == "loaded"))
    return (
        lines.join(valid_files, ["file_path", "kind"])
        .filter(F.col("position") != F.col("header_position"))
        .withColumn("fields", csv_fields("line"))
        .select(
            "file_name",
            *(
                fmt.parse(get_raw_field(column)).alias(column)
                for column, fmt in KINDS[kind].items()
            ),
        )
    )


def import_mail(ws: Workspace, landing: Location, pattern: str = "*") -> DataFrame:
    """Load mail files matching a pattern such as ``*_20240629_*`` and return each file's status.

    Tables are partitioned by the date in the file name. Reloading a file replaces its rows.
    """
    file_kind = parse_file_kind(piece("file_path", "/", -1))
    lines = read_ordered_lines(landing, [f"mail/{pattern}"])
    lines = materialize(
        lines.withColumn("kind", F.when(file_kind.isin(*KINDS), file_kind)), "kind"
    )
    files = materialize(inspect_files(lines))
    report = files.drop("header", "header_position")
    file_date = F.nullif(F.regexp_extract("file_name", r"_(\d{8})_", 1), F.lit(""))
    loaded_files = report.filter(F.col("status") == "loaded").withColumn(
        "file_date", file_date
    )
    partition_filter = among(loaded_files, "file_date")

    def write_table(kind: str) -> None:
        table = ws.table(f"mail_{kind}", "file_date")
        df = typed_records(lines, files, kind).withColumn("file_date", file_date)
        if table.exists():
            df = df.unionByName(
                anti_join(table.read(partition_filter), loaded_files, ["file_name"])
            )
        table.replace(df, partition_filter)

    run_concurrently(ws.spark, *(partial(write_table, kind) for kind in KINDS))
    ws.table("mail_files").upsert(report, ["file_path"])
    status_counts = dict(report.groupBy("status").count().collect())
    log.log(
        logging.WARNING if "failed" in status_counts else logging.INFO,
        "Mail files: %s",
        status_counts,
    )
    return report


def mail_events(ws: Workspace) -> DataFrame:
    """Union the stored records of all kinds, keeping their common columns."""
    return union_by_name(
        ws.table(f"mail_{kind}")
        .read()
        .select("file_name", F.lit(kind).alias("kind"), *COMMON_COLUMNS)
        for kind in KINDS
    )


def mail_feed_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and import all archived mail files, and return their records."""
    ws = Workspace.scratch(spark, data_dir)
    landing = ws.output / "landing"
    replay_lines(ws.inputs.feed("mail"), landing / "mail")
    import_mail(ws, landing)
    return mail_events(ws)
