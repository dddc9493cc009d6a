"""Audits that verify erased data stays erased. Only counts are persisted, never the IDs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.casual import update_casual_cohorts
from cohortkit.acquisition.installs import (
    RANKED_TABLE,
    update_first_sources,
    update_installs,
)
from cohortkit.acquisition.summary import update_device_summary
from cohortkit.activity.cash_events import extract_cash_events
from cohortkit.activity.daily import update_device_day, update_device_lifetime
from cohortkit.activity.sessions import update_device_sessions
from cohortkit.functions.columns import any_of, alias_columns
from cohortkit.functions.ids import DEVICE_IDS
from cohortkit.identity.hardware import update_device_hardware
from cohortkit.identity.resolution import build_phone_lookup
from cohortkit.ingest.export_feeds import USER_AUX
from cohortkit.ingest.exports import load_lines
from cohortkit.ingest.partner_reports import (
    CLICKS,
    IMPRESSIONS,
    import_clicks,
    import_impressions,
)
from cohortkit.operators.joins import create_empty_df, union_by_name
from cohortkit.period import ALL_TIME, FIRST_DAY, RUN_DATE, Period
from cohortkit.privacy.erasure import erase_requested
from cohortkit.privacy.stages import (
    ACCOUNT,
    ADS,
    DEVICES,
    PHONES,
    STAGES,
    Stage,
    copy_events,
)
from cohortkit.quality.probes import enforce_checks, check_no_violations
from cohortkit.revenue.entries import update_entries, update_net_revenue
from cohortkit.scoring.imported import import_scores
from cohortkit.session import run_concurrently
from cohortkit.sources.replay import replay_lines
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

# Maps each audited dataset to its table and identifier column.
AUDITED_TABLES = {
    "cash_event_extract": ("cash_events", "idfv"),
    "device_sessions": ("device_sessions", "idfv"),
    "device_day": ("device_day", "idfv"),
    "device_lifetime": ("device_lifetime", "idfv"),
    "entry_device_asof": ("entry_device_asof", "idfv"),
    "entry_net_revenue": ("entry_net_revenue", "idfv"),
    "hourly_export_import": (USER_AUX.name, "display_name"),
    "device_summary": ("device_summary", "idfv"),
    "device_hardware_match": ("device_hardware", "idfv"),
    "model_scores": ("model_scores", "idfv"),
}
# Maps each dataset keyed by phone to its table and additional identifier columns.
PHONE_AUDITED_TABLES = {
    "casual_purchase_cohorts": ("casual_purchase_cohorts", []),
    "device_first_source": ("device_first_source", []),
    "resolve_installs": (RANKED_TABLE, ["ad_partner_id"]),
    "click_report_import": ("ad_clicks", DEVICE_IDS),
    "impression_report_import": ("ad_impressions", ["origination_ip"]),
    "events_client": ("events_client", ["android_id", "install_id"]),
}
_AUDIT_SCHEMA = "table_name string, user_id bigint, identifier string"


def audit_erasure(ws: Workspace) -> DataFrame:
    """Count the stored rows that still contain erased data, per table and stage.

    Counts are zero unless a job was writing during an erasure or a table was restored manually.
    """

    def count_remaining_rows(stage: Stage) -> list[tuple[str, str, int]]:
        erased_ids = ws.erased.of_stage(stage.field)
        rules = stage.rules(ws).items() if erased_ids else ()
        return [
            (
                name,
                stage.field,
                rule.affected(ws.table(name).read(), erased_ids).count(),
            )
            for name, rule in rules
        ]

    stage_counts = run_concurrently(
        ws.spark, *(partial(count_remaining_rows, stage) for stage in STAGES)
    )
    schema = "table_name string, stage string, rows_left bigint"
    counts_df = ws.spark.createDataFrame(
        [row for rows in stage_counts for row in rows], schema
    )
    audit_df = ws.table("erasure_audit").overwrite(counts_df.coalesce(1)).read()
    enforce_checks(
        ws,
        check_no_violations(
            "tables that hold erased data", audit_df.filter("rows_left > 0")
        ),
    )
    return audit_df


def audit_identifiers(ws: Workspace) -> DataFrame:
    """Count the rows in each derived table by user and identifier."""

    def select_identifiers(dataset: str, df: DataFrame, id_col: str) -> DataFrame:
        audit_cols = alias_columns(table_name=F.lit(dataset), identifier=F.col(id_col))
        return df.select(*audit_cols, *{"user_id"}.intersection(df.columns))

    table_dfs = (
        select_identifiers(dataset, ws.table(table).read(), id_col)
        for dataset, (table, id_col) in AUDITED_TABLES.items()
        if ws.table(table).exists()
    )
    ids_df = union_by_name([create_empty_df(ws.spark, _AUDIT_SCHEMA), *table_dfs])
    return ids_df.groupBy(*ids_df.columns).agg(F.count("*").alias("row_count"))


def audit_phones(ws: Workspace) -> DataFrame:
    """Count total rows and rows with an additional identifier, per table and phone."""
    phones_df = union_by_name(
        ws.table(table)
        .read()
        .select(
            F.lit(dataset).alias("table_name"),
            "synthetic_id",
            any_of(F.col(name).isNotNull() for name in id_cols).alias("identified"),
        )
        for dataset, (table, id_cols) in PHONE_AUDITED_TABLES.items()
    )
    count_cols = alias_columns(
        row_count=F.count("*"), identified_rows=F.count_if("identified")
    )
    return phones_df.groupBy("table_name", "synthetic_id").agg(*count_cols)


def _erase_in_two_runs(ws: Workspace, *stages: Stage) -> None:
    for account_filter in (Period(FIRST_DAY).covers("createdate"), None):
        erase_requested(ws, account_filter, stages)


def privacy_erase_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit identifiers in derived tables after two erasure runs and a rebuild from the inputs."""
    ws = Workspace.scratch(spark, data_dir)

    def update_activity() -> None:
        update_device_sessions(ws, RUN_DATE, ALL_TIME)
        update_device_day(ws, RUN_DATE, ALL_TIME)

    def update_revenue() -> None:
        update_entries(ws, RUN_DATE, ALL_TIME)
        update_net_revenue(ws, RUN_DATE, ALL_TIME)

    run_concurrently(
        spark,
        update_activity,
        update_revenue,
        partial(extract_cash_events, ws, ALL_TIME),
        partial(load_lines, ws, USER_AUX, ws.inputs.feed(USER_AUX.name)),
        *(
            partial(job, ws)
            for job in (update_installs, update_device_hardware, import_scores)
        ),
    )
    run_concurrently(
        spark,
        partial(update_device_lifetime, ws),
        partial(update_device_summary, ws, RUN_DATE),
    )
    _erase_in_two_runs(ws, DEVICES, ACCOUNT, ADS)
    run_concurrently(
        spark, update_activity, partial(update_entries, ws, RUN_DATE, ALL_TIME)
    )
    return audit_identifiers(ws)


def privacy_erase_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit phones in ad tables and events after two erasure runs and a rebuild from the inputs."""
    ws = Workspace.scratch(spark, data_dir)
    landing = ws.output / "landing"

    def update_cohorts(directory: DataFrame) -> None:
        update_installs(ws, directory=directory)
        run_concurrently(
            spark,
            partial(update_first_sources, ws),
            partial(update_casual_cohorts, ws, RUN_DATE),
        )

    def update_ad_tables() -> None:
        import_jobs = (import_clicks, import_impressions)
        phone_lookup_df = materialize(build_phone_lookup(ws))
        jobs = [
            update_cohorts,
            *(partial(job, ws, landing, upload_seconds=0) for job in import_jobs),
        ]
        run_concurrently(
            spark, *(partial(job, directory=phone_lookup_df) for job in jobs)
        )

    feeds = (CLICKS.feed, IMPRESSIONS.feed)
    run_concurrently(
        spark, *(partial(replay_lines, ws.inputs.feed(f), landing / f) for f in feeds)
    )
    run_concurrently(spark, update_ad_tables, partial(copy_events, ws))
    _erase_in_two_runs(ws, PHONES)
    update_ad_tables()
    return audit_phones(ws)
