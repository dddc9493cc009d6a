"""Daily pipeline that builds the acquisition tables, from raw inputs to reports.

Each run date has its own directory with one table per stage and a ``run_log``. Downstream stages
read upstream tables, and a retry resumes at the first stage missing from the log.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition import attribution, rollups, spend, summary
from cohortkit.activity.daily import current_device_days
from cohortkit.functions.columns import alias_columns
from cohortkit.ingest.spend import load_current_spend
from cohortkit.period import RUN_DATE
from cohortkit.revenue import entries
from cohortkit.sources.workspace import Workspace

log = logging.getLogger(__name__)

INPUTS = (
    "events_client",
    "internal_transactions",
    "client_combos",
    "ad_partner_installs",
    "campaign_stats",
)
STAGES: dict[str, Callable[[Workspace], DataFrame]] = {
    "device_day": current_device_days,
    entries.ENTRIES_TABLE: entries.current_entries,
    entries.REVENUE_TABLE: entries.current_net_revenue,
    attribution.TABLE: attribution.current_attribution,
    summary.TABLE: summary.build_summary,
    "campaign_roas": lambda ws: rollups.return_by_campaign(
        summary.get_current_earnings(ws)
    ),
    spend.ROLLUP_TABLE: lambda ws: spend.spend_by_report_key(load_current_spend(ws)),
    "daily_cpi": spend.build_cpi,
}


def run_acquisition(
    ws: Workspace, run_date: date, last_stage: int = len(STAGES)
) -> DataFrame:
    """Run the date's pending acquisition stages up to a given stage and return the run log."""
    ws = replace(ws, prefix=f"acquisition/{run_date}/")
    ws.inputs.validate(INPUTS)
    run_log = ws.table("run_log")
    completed_stages = (
        dict(run_log.read().select("stage", "attempt").collect())
        if run_log.exists()
        else {}
    )
    attempt = max(completed_stages.values(), default=0) + 1

    for stage_no, (stage, build_fn) in enumerate(list(STAGES.items())[:last_stage], 1):
        if stage in completed_stages:
            continue
        log.info(
            "Stage %d of %d, attempt %d: %s", stage_no, len(STAGES), attempt, stage
        )
        stage_df = ws.table(stage).overwrite(build_fn(ws)).read()
        log_cols = alias_columns(
            stage=F.lit(stage),
            stage_no=F.lit(stage_no),
            attempt=F.lit(attempt),
            status=F.lit("success"),
            row_count=F.count("*"),
        )
        run_log.append(stage_df.agg(*log_cols))
    return run_log.read()


def acquisition_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through stage 4, resume it to completion, and return the run log."""
    ws = Workspace.scratch(spark, data_dir)
    run_acquisition(ws, RUN_DATE, last_stage=4)
    return run_acquisition(ws, RUN_DATE)
