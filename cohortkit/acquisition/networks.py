"""Normalize ad network, app and platform names, and build the join key shared by all reports.

Partners and networks use inconsistent spellings. Every job normalizes names with the rules
in this module, so installs, spend and predictions can be joined on ``report_key``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.clock import DAY, epoch_seconds
from cohortkit.functions.columns import ColumnOrName, as_column
from cohortkit.functions.rules import first_match
from cohortkit.functions.text import contains_any
from cohortkit.sources.workspace import Workspace

UNATTRIBUTED = "UNATTRIBUTED"
UNKNOWN = "UNKNOWN"

# Maps LIKE patterns on the upper-cased name to canonical networks. The first match wins.
NETWORK_RULES = (
    ("%GULL%", "GULLWING"),
    ("%FERN%PATH%", "FERNPATH"),
    ("CLIPWAVE%", "CLIPWAVE"),
)
# Maps case-insensitive keywords in the name to canonical platforms. The first match wins.
PLATFORM_RULES = (
    (("android",), "ANDROID"),
    (("amazon", "kindle"), "AMAZON"),
    (("ipad",), "IPAD"),
    (("ios", "iphone", "ipod"), "IPHONE"),
)
_SYSTEM_SUFFIX = "[-\N{EN DASH}] ?(IOS|ANDROID|AMAZON)"


def _keep_alphanumeric(text: Column) -> Column:
    return F.regexp_replace(text, "[^A-Z0-9]", "")


def clean_network(
    name: ColumnOrName, rules: Sequence[tuple[str, str]] = NETWORK_RULES
) -> Column:
    """Return the first matching rule's network, or the normalized name without its OS suffix."""
    upper = F.upper(F.coalesce(as_column(name), F.lit(UNKNOWN)))
    stripped = _keep_alphanumeric(F.regexp_replace(upper, _SYSTEM_SUFFIX, ""))
    return first_match(
        ((upper.like(pattern), network) for pattern, network in rules), stripped
    )


def clean_app(name: ColumnOrName) -> Column:
    return F.coalesce(_keep_alphanumeric(F.upper(name)), F.lit(UNKNOWN))


def clean_platform(name: ColumnOrName) -> Column:
    return first_match(
        (
            (contains_any(name, *keywords), platform)
            for keywords, platform in PLATFORM_RULES
        ),
        UNKNOWN,
    )


def report_key(app_col: str = "app_name", day_col: str = "install_day") -> Column:
    """Build a composite join key from app, already normalized ``network``, ``platform`` and day."""
    return F.concat_ws(
        "||",
        clean_app(app_col),
        "network",
        clean_platform("platform"),
        epoch_seconds(day_col),
    )


def parse_report_key_date() -> Column:
    seconds = F.substring_index("report_key", "||", -1).try_cast("bigint")
    return F.date_from_unix_date((seconds / DAY).cast("int"))


def is_attributed() -> Column:
    """Return whether the partner attributes an install to a network; null if the name is null."""
    return F.lower("network_name") != UNATTRIBUTED.lower()


def update_network_aliases(ws: Workspace) -> DataFrame:
    """Append raw network names that are not yet in the alias table."""
    aliases = (
        ws.inputs.installs.dropna(subset=["network_name"])
        .groupBy("network_name")
        .agg(F.min("install_date").alias("date_added"))
        .select(
            "network_name", clean_network("network_name").alias("network"), "date_added"
        )
    )
    table = ws.table("network_alias_map")
    return table.append(
        aliases.join(table.read_like(aliases), "network_name", "left_anti")
    ).read()


def network_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw network name with its canonical name and first install date."""
    return update_network_aliases(Workspace.scratch(spark, data_dir))
