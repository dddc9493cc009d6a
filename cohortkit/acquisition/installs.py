"""Select the latest partner install reports, resolve them to phones and rank attributions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.networks import is_attributed
from cohortkit.functions.columns import ColumnOrName, holds
from cohortkit.functions.ids import DEVICE_IDS
from cohortkit.identity.resolution import build_phone_lookup, resolve_in_passes
from cohortkit.operators.joins import union_by_name, with_group_totals
from cohortkit.operators.merge import upsert
from cohortkit.operators.order_statistics import with_row_number
from cohortkit.operators.ranking import first_per_key
from cohortkit.period import Period
from cohortkit.session import run_concurrently
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

RANKED_TABLE = "ranked_installs"
_SPLIT_TABLES = ("attributed_installs", "unattributed_installs")
_PARTNER_DEVICE_KEY = ["app_name", "ad_partner_id"]
_SOURCE_COLUMNS = ["network_name", "campaign_id", "install_date"]


def filter_valid_reports(installs: DataFrame) -> DataFrame:
    """Keep staged rows with a device, network and install date, and add an ``attributed`` flag."""
    return installs.dropna(
        subset=["ad_partner_id", "network_name", "install_date"]
    ).select(
        "load_id",
        *_PARTNER_DEVICE_KEY,
        *_SOURCE_COLUMNS,
        is_attributed().alias("attributed"),
        "platform",
        "inserted_on",
        "matched_on",
        *DEVICE_IDS,
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each device's latest reports, preferring attributed over unattributed ones.

    Stored reports whose device ID has been erased are all kept.
    """
    precedence = F.struct("attributed", "inserted_on")
    with_max_precedence = with_group_totals(
        reports, _PARTNER_DEVICE_KEY, _best=F.max(precedence)
    )
    should_keep = (precedence == F.col("_best")) | F.col("ad_partner_id").isNull()
    return with_max_precedence.filter(should_keep).drop("_best")


def _attribution_order() -> list[ColumnOrName]:
    """Return sort keys that rank partner matches ahead of self-attributed network claims."""
    return [holds(F.col("matched_on").endswith("claim")), "install_date", "load_id"]


def rank_attributions(installs: DataFrame) -> DataFrame:
    """Rank each app's attributed installs per partner device and per phone."""

    def with_rank(df: DataFrame, id_col: str, rank_col: str) -> DataFrame:
        df = with_row_number(df, ["app_name", id_col], _attribution_order(), rank_col)
        return df.withColumn(rank_col, F.col(rank_col).cast("int"))

    is_eligible = F.col("attributed") & F.col("ad_partner_id").isNotNull()
    device_ranked = materialize(
        with_rank(installs.filter(is_eligible), "ad_partner_id", "device_rank")
    )
    has_phone = F.col("synthetic_id").isNotNull()
    phone_ranked = with_rank(device_ranked.filter(has_phone), "synthetic_id", "id_rank")
    return union_by_name(
        [phone_ranked, device_ranked.filter(~has_phone), installs.filter(~is_eligible)]
    )


def get_winning_attributions(ws: Workspace) -> DataFrame:
    """Return the top-ranked attributed install for each app and phone."""
    attributed = (
        get_current_installs(ws).filter("attributed").dropna(subset=["synthetic_id"])
    )
    return first_per_key(attributed, ["app_name", "synthetic_id"], _attribution_order())


def get_first_touch_sources(installs: DataFrame) -> DataFrame:
    """Return each phone's earliest attributed installs across all apps, including ties."""
    paid = installs.filter("attributed").dropna(subset=["synthetic_id"])
    paid = paid.select("synthetic_id", "app_name", *_SOURCE_COLUMNS)
    with_first_date = with_group_totals(
        paid, ["synthetic_id"], _first=F.min("install_date")
    )
    return (
        with_first_date.filter(F.col("install_date") == F.col("_first"))
        .drop("_first")
        .distinct()
    )


def _resolve_installs(
    ws: Workspace, directory: DataFrame, inserted_since: date | None = None
) -> DataFrame:
    staged = ws.inputs.installs.filter(Period(inserted_since).covers("inserted_on"))
    latest_reports = materialize(get_latest_reports(filter_valid_reports(staged)))
    return materialize(resolve_in_passes(latest_reports, directory, ["load_id"]))


def get_current_installs(ws: Workspace) -> DataFrame:
    return ws.table(RANKED_TABLE).read_or(
        lambda: _resolve_installs(ws, build_phone_lookup(ws))
    )


def update_installs(
    ws: Workspace,
    inserted_since: date | None = None,
    directory: DataFrame | None = None,
) -> DataFrame:
    """Resolve and upsert reports staged since a date (default: all), dropping superseded ones.

    Jobs that run together can share a materialized :func:`build_phone_lookup` via ``directory``.
    """
    attributed, unattributed = (ws.table(name) for name in _SPLIT_TABLES)
    installs = _resolve_installs(
        ws, directory or build_phone_lookup(ws), inserted_since
    )
    if stored := [
        table.read() for table in (attributed, unattributed) if table.exists()
    ]:
        installs = materialize(
            get_latest_reports(upsert(union_by_name(stored), installs, ["load_id"]))
        )
    *_, ranked = run_concurrently(
        ws.spark,
        lambda: attributed.overwrite(installs.filter("attributed")),
        lambda: unattributed.overwrite(installs.filter("NOT attributed")),
        lambda: ws.table(RANKED_TABLE).overwrite(rank_attributions(installs)),
    )
    return ranked.read()


def update_first_sources(ws: Workspace) -> DataFrame:
    """Rebuild the table of each phone's first paid source."""
    return (
        ws.table("device_first_source")
        .overwrite(get_first_touch_sources(get_current_installs(ws)))
        .read()
    )


def resolve_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current install reports with their resolved phone and attribution ranks."""
    ranked = update_installs(Workspace.scratch(spark, data_dir))
    return ranked.drop("platform", "inserted_on", "matched_on", *DEVICE_IDS)


def device_first_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first paid source of each phone."""
    return update_first_sources(Workspace.scratch(spark, data_dir))
