"""Ad placement attribution, and rules for each device's reporting network and platform."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.attribution import current_attribution, paid_installs
from cohortkit.acquisition.networks import UNATTRIBUTED, clean_platform
from cohortkit.acquisition.rollups import return_by_campaign
from cohortkit.acquisition.summary import get_current_earnings
from cohortkit.activity.events import device_models, device_users
from cohortkit.functions.columns import all_of, any_of, holds
from cohortkit.functions.rules import first_match
from cohortkit.operators.ranking import first_per_key
from cohortkit.period import ALL_TIME, Period
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.workspace import Workspace

PLACEMENT = ["campaign_name", "site_id", "request_adgroup", "country_code"]


@dataclass(frozen=True)
class SourceRule:
    """Rule that assigns ``label`` to devices installed in a period that match all listed columns.

    A column matches if it satisfies any of its case-insensitive LIKE patterns. Nulls never match.
    """

    label: str
    like: Mapping[str, Sequence[str]]
    installed: Period = ALL_TIME

    def applies(self) -> Column:
        matches = (
            any_of(map(F.col(name).ilike, patterns))
            for name, patterns in self.like.items()
        )
        return all_of(matches) & self.installed.covers("install_day")


_AMAZON = ["%amazon%", "%kindle%"]
# Overrides that report traffic under a name other than its source network. The first match wins.
REPORTED_NETWORKS = (
    SourceRule(
        "CROSSPROMO", {"network": ["EMBERLINK"], "campaign_id": ["cmp1601", "cmp3601"]}
    ),
    SourceRule("STOREPRELOAD", {"network": [UNATTRIBUTED], "device_model": _AMAZON}),
    SourceRule("STOREPRELOAD", {"network": [UNATTRIBUTED], "platform": _AMAZON}),
    SourceRule("ADLUMENAGENCY", {"network": ["ADLUMEN"], "site_id": ["site-2%"]}),
    SourceRule(
        "GULLWINGDIRECT", {"network": ["GULLWING"], "campaign_name": ["%video%"]}
    ),
    SourceRule("ADLUMEN", {"network": ["CLIPWAVE"], "app_name": ["ORCHARD"]}),
    SourceRule(
        "CLIPWAVEAGENCY", {"network": ["CLIPWAVE"]}, Period.parse("2024-03-01..")
    ),
)
# Overrides that are more reliable than a device's self-reported platform. The first match wins.
REPORTED_PLATFORMS = (
    SourceRule("IPHONE", {"network": ["DUNEMARKSEARCH"], "device_model": ["%ipad%"]}),
    SourceRule("IPHONE", {"device_model": ["%iphone%", "%ipod%"]}),
    SourceRule("IPAD", {"device_model": ["%ipad%"]}),
    SourceRule("AMAZON", {"device_model": _AMAZON}),
    SourceRule("IPAD", {"platform": ["ios"], "campaign_id": ["cmp3%"]}),
)


def with_placement(devices: DataFrame, inputs: Inputs) -> DataFrame:
    """Add each device's model and the placement of its winning install (null if organic)."""
    placements = paid_installs(inputs.installs).select("idfv", *PLACEMENT)
    device_placements = devices.drop(*PLACEMENT).join(placements, "idfv", "left")
    return device_placements.join(device_models(inputs.events), "idfv", "left")


def apply_source_rules(
    devices: DataFrame, networks: Sequence[SourceRule], platforms: Sequence[SourceRule]
) -> DataFrame:
    """Derive the reporting network and platform for each device from :func:`with_placement`."""

    def match_label(rules: Sequence[SourceRule], default: Column) -> Column:
        return first_match(((rule.applies(), rule.label) for rule in rules), default)

    return devices.select(
        "idfv",
        "network",
        "platform",
        match_label(networks, F.col("network")).alias("network_clean"),
        match_label(platforms, clean_platform("platform")).alias("platform_clean"),
    )


def return_by_placement(summary: DataFrame, inputs: Inputs) -> DataFrame:
    """Aggregate campaign returns by placement, model and whether the first user is registered."""
    logins = device_users(inputs.events).dropna(subset=["user_id"])
    registered = (
        first_per_key(logins, ["idfv"], ["first_seen", "user_id"])
        .join(inputs.users, "user_id", "left_semi")
        .select("idfv", F.lit(True).alias("registered"))
    )
    devices = with_placement(summary, inputs).join(registered, "idfv", "left")
    devices = devices.withColumn("registered", holds(F.col("registered")))
    return return_by_campaign(
        devices, details=[*PLACEMENT, "device_model", "registered"]
    )


def update_device_sources(
    ws: Workspace,
    networks: Sequence[SourceRule] = REPORTED_NETWORKS,
    platforms: Sequence[SourceRule] = REPORTED_PLATFORMS,
) -> DataFrame:
    """Rebuild the table of each device's reporting network and platform."""
    sources = apply_source_rules(
        with_placement(current_attribution(ws), ws.inputs), networks, platforms
    )
    return ws.table("device_sources").overwrite(sources).read()


def update_placement_roas(ws: Workspace) -> DataFrame:
    """Rebuild the table of returns per ad placement and install day."""
    placement_returns = return_by_placement(get_current_earnings(ws), ws.inputs)
    return ws.table("placement_roas").overwrite(placement_returns).read()


def install_source_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's reporting network and platform."""
    return update_device_sources(Workspace.scratch(spark, data_dir))


def placement_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installs, bookings, payers and retention by placement, model and registration flag."""
    return update_placement_roas(Workspace.scratch(spark, data_dir))
