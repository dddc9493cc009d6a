"""Attribute each device to its winning paid install, or mark it as organic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.networks import UNATTRIBUTED, clean_network, is_attributed
from cohortkit.activity.events import first_events
from cohortkit.activity.first_events import earliest_events
from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.ids import install_idfv
from cohortkit.operators.ranking import first_per_key
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.workspace import Workspace

TABLE = "device_attribution"


def paid_installs(installs: DataFrame) -> DataFrame:
    """Return the last-click attributed install per ``idfv``, with its normalized ``network``."""
    attributed = installs.withColumn("idfv", install_idfv()).filter(is_attributed())
    valid = attributed.dropna(subset=["idfv", "install_date"])
    latest = first_per_key(
        valid, ["idfv"], [F.desc("click_date"), "network_name", "load_id"]
    )
    return latest.withColumn("network", clean_network("network_name"))


def attribute_devices(installs: DataFrame, events: DataFrame) -> DataFrame:
    """Return one attribution row per device that has events or an attributed install.

    The install time is the device's first event time, falling back to the reported install date.
    """
    first_seen = first_events(events, "app_name", "platform").withColumnsRenamed(
        {"app_name": "own_app", "platform": "own_platform"}
    )
    install_time = F.coalesce("install_time", "install_date")
    return first_seen.join(paid_installs(installs), "idfv", "full").select(
        "idfv",
        *alias_columns(
            app_name=F.coalesce("app_name", "own_app"),
            platform=F.coalesce("platform", "own_platform"),
            install_time=install_time,
            install_day=day_of(install_time),
            network=F.coalesce("network", F.lit(UNATTRIBUTED)),
        ),
        "campaign_id",
        "request_adgroup",
    )


def fresh_attribution(ws: Workspace) -> DataFrame:
    """Compute the rows :func:`update_attribution` would write, excluding erased devices."""
    return ws.table(TABLE).screen(
        attribute_devices(ws.inputs.installs, earliest_events(ws))
    )


def current_attribution(ws: Workspace) -> DataFrame:
    return ws.table(TABLE).read_or(lambda: fresh_attribution(ws))


def update_attribution(ws: Workspace) -> DataFrame:
    """Rebuild the device attribution table used by downstream jobs."""
    devices = attribute_devices(ws.inputs.installs, earliest_events(ws))
    return ws.table(TABLE).overwrite(devices).read()


def device_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's install time and attributed network and campaign."""
    inputs = Inputs(spark, data_dir)
    return attribute_devices(inputs.installs, inputs.events)
