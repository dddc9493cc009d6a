"""Ingest ad spend reports. Numeric values arrive as strings, and days can be redelivered."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import all_of, alias_columns
from cohortkit.functions.numbers import MONEY
from cohortkit.functions.text import TextFormat, empty_to_null
from cohortkit.ingest.rejects import audit_rejects
from cohortkit.period import Period
from cohortkit.quality.probes import enforce_checks, check_no_violations
from cohortkit.session import cached, run_concurrently
from cohortkit.sources.tables import among
from cohortkit.sources.workspace import Workspace

TABLE = "ad_spend"
REJECT_LIMIT = 0.75

_DIMENSION_COLUMNS = [
    "app",
    "source",
    "platform",
    "country_field",
    "adn_campaign_id",
    "adn_sub_campaign_id",
]
_COUNT_COLUMNS = ["adn_impressions", "adn_clicks", "adn_installs"]
_NUMERIC_COLUMNS = [*_COUNT_COLUMNS, "adn_cost"]
_NUMBER_FORMAT = TextFormat(r"-?\d{1,12}(\.\d+)?", "string")
# The ad networks' placeholder for a missing value, with an optional explanation in parentheses.
_NOT_AVAILABLE_PATTERN = r"(?s)N/A(\s+\(.*)?"


def _placeholders_to_null(column: Column) -> Column:
    cleaned = F.when(
        column.contains("N/A"), F.regexp_replace(column, _NOT_AVAILABLE_PATTERN, "")
    )
    return empty_to_null(cleaned.otherwise(column))


def get_latest_report_lines(reports: DataFrame) -> DataFrame:
    """Return each day's latest delivery with missing values normalized and an ``accepted`` flag."""
    latest_updates = reports.groupBy("start_date").agg(
        F.max("updated_at").alias("updated_at")
    )
    string_cols = [name for name, dtype in reports.dtypes if dtype == "string"]
    return (
        # Safe to broadcast: one row per calendar day, regardless of report size.
        reports.join(
            F.broadcast(latest_updates), ["start_date", "updated_at"], "left_semi"
        )
        .withColumns({name: _placeholders_to_null(F.col(name)) for name in string_cols})
        .fillna("0", _NUMERIC_COLUMNS)
        .withColumn(
            "accepted",
            all_of(_NUMBER_FORMAT.parse(name).isNotNull() for name in _NUMERIC_COLUMNS),
        )
    )


def cast_spend_columns(lines: DataFrame) -> DataFrame:
    """Cast the numeric columns of accepted lines, truncating counts and rounding cost to cents."""
    return lines.filter("accepted").select(
        "start_date",
        *_DIMENSION_COLUMNS,
        *(
            F.substring_index(name, ".", 1).try_cast("bigint").alias(name)
            for name in _COUNT_COLUMNS
        ),
        *alias_columns(adn_cost=F.col("adn_cost").try_cast(MONEY)),
        "updated_at",
    )


def load_current_spend(ws: Workspace) -> DataFrame:
    return ws.table(TABLE).read_or(
        lambda: cast_spend_columns(get_latest_report_lines(ws.inputs.spend_reports))
    )


def import_spend(
    ws: Workspace,
    delivered_since: date | None = None,
    reject_limit: float = REJECT_LIMIT,
) -> DataFrame:
    """Overwrite the daily spend partitions delivered since a date, or all of them by default.

    Malformed lines go to ``ad_spend_rejects`` and daily row counts to ``ad_spend_audit``.
    Days that reach the reject limit are reported only after all days have been written.
    """
    reports = ws.inputs.spend_reports.filter(
        Period(delivered_since).covers("updated_at")
    )
    spend_table = ws.table(TABLE, "start_date")
    rejects_table = ws.table(f"{TABLE}_rejects")
    with cached(get_latest_report_lines(reports)) as lines:
        partition_filter = among(lines, "start_date")
        is_full_refresh = delivered_since is None
        audit = audit_rejects(lines, ["start_date"], reject_limit)
        run_concurrently(
            ws.spark,
            lambda: spend_table.replace(
                cast_spend_columns(lines), partition_filter, complete=is_full_refresh
            ),
            lambda: rejects_table.upsert(
                lines.filter("NOT accepted"), ["start_date", "updated_at"]
            ),
            lambda: ws.table(f"{TABLE}_audit").upsert(audit, ["start_date"]),
        )
        enforce_checks(
            ws,
            check_no_violations(
                "spend days over the reject limit", audit.filter("NOT passed")
            ),
        )
    return spend_table.read()


def spend_report_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each day's latest spend report and return the valid rows."""
    return import_spend(Workspace.scratch(spark, data_dir))
