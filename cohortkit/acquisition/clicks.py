"""Identity resolution retries for ad clicks, and last-click attribution for installs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.events import first_events, filter_events_with_device
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.ids import is_valid_id
from cohortkit.identity.resolution import (
    build_phone_lookup,
    resolve_by_first_id,
    resolve_in_passes,
)
from cohortkit.ingest.partner_reports import CLICKS, read_archived_clicks
from cohortkit.operators.asof import asof_join
from cohortkit.operators.joins import salted_join
from cohortkit.operators.merge import upsert
from cohortkit.operators.ranking import first_per_key
from cohortkit.period import ALL_TIME, RUN_DATE, Period, add_days
from cohortkit.sources.scratch import materialize
from cohortkit.sources.tables import among
from cohortkit.sources.workspace import Workspace

LOOK_BACK_DAYS = 15

# Deduplication key for clicks.
_CLICK_KEY = [
    "app_name",
    "platform",
    "click_id",
    "click_date",
    "idfa",
    "idfv",
    "adid",
    "android_id",
]


def retry_clicks(
    ws: Workspace, run_date: date, look_back_days: int | None = LOOK_BACK_DAYS
) -> DataFrame:
    """Retry identity resolution for recent unresolved clicks and return the newly resolved ones.

    A click precedes its install, so its device is often unknown at ingestion. Upserting a resolved
    click replaces the original and its duplicates; only affected month partitions are rewritten.
    """
    table = CLICKS.table(ws)
    phone_lookup = materialize(build_phone_lookup(ws))
    if not table.exists():
        table.overwrite(
            resolve_by_first_id(read_archived_clicks(ws.inputs), phone_lookup)
        )
    period = (
        ALL_TIME
        if look_back_days is None
        else Period(add_days(run_date, -look_back_days))
    )
    unresolved = table.read().filter(F.col("synthetic_id").isNull())
    pending = unresolved.filter(
        F.col("click_date").isNotNull() & period.covers("click_date")
    )
    deduplicated = first_per_key(
        pending, _CLICK_KEY, ["report_folder", "network_name", "campaign_name"]
    )
    retried = resolve_in_passes(
        materialize(deduplicated.drop("synthetic_id")), phone_lookup, _CLICK_KEY
    )
    resolved = materialize(retried.dropna(subset=["synthetic_id"]))

    affected_months = among(resolved, "report_month")
    table.replace(
        upsert(table.read(affected_months), resolved.drop("match_pass"), _CLICK_KEY),
        affected_months,
    )
    return resolved.select(*_CLICK_KEY, "synthetic_id", "match_pass")


def add_last_clicks(
    devices: DataFrame, events: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Add each device's last pre-install click, matching on app and any of its device IDs."""
    # Map placeholder IDs to null so they never match but the device stays in the result.
    id_columns = ["idfv", "idfa", "android_id"]
    valid_ids = F.array_distinct(
        F.array(*(F.when(is_valid_id(c), F.col(c)) for c in id_columns))
    )
    observed_ids = materialize(
        filter_events_with_device(events).select(*id_columns).distinct()
    )
    device_ids = salted_join(observed_ids, devices, ["idfv"]).select(
        *devices.columns, F.explode(valid_ids).alias("id")
    )
    click_device_id = F.when(
        F.col("platform") == "ios", F.coalesce("idfa", "idfv")
    ).otherwise(F.coalesce("android_id", "adid"))
    click_columns = {
        "last_click_time": F.col("click_date"),
        "last_click_id": F.col("click_id"),
        "last_click_network": F.col("network_name"),
    }
    tiebreakers = [
        F.asc_nulls_last("last_click_id"),
        F.asc_nulls_last("last_click_network"),
    ]
    join_keys = ["app_name", "id"]
    clicks = clicks.select(
        "app_name", click_device_id.alias("id"), *alias_columns(**click_columns)
    )
    last_click_by_id = asof_join(
        materialize(device_ids),
        first_per_key(clicks, [*join_keys, "last_click_time"], tiebreakers),
        join_keys,
        "install_time",
        "last_click_time",
        strict=True,
    )
    return first_per_key(
        last_click_by_id, ["idfv"], [F.desc("last_click_time"), *tiebreakers]
    ).drop("id")


def stamp_last_clicks(ws: Workspace) -> DataFrame:
    """Upsert the last click for devices that have none yet, leaving other devices unchanged."""
    table = ws.table("device_last_click")
    devices = first_events(ws.inputs.events, "app_name").select(
        "idfv", "app_name", "install_time"
    )
    if table.exists():
        devices = devices.join(
            table.read().dropna(subset=["last_click_time"]), "idfv", "left_anti"
        )
    clicks = CLICKS.table(ws).read_or(lambda: read_archived_clicks(ws.inputs))
    return table.upsert(
        add_last_clicks(devices, ws.inputs.events, clicks), ["idfv"]
    ).read()


def resolve_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated clicks that resolve to a phone on retry, with no look-back limit."""
    return retry_clicks(
        Workspace.scratch(spark, data_dir), RUN_DATE, look_back_days=None
    )


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every device with the last ad click strictly before its first event."""
    return stamp_last_clicks(Workspace.scratch(spark, data_dir))
