"""Flatten the attribution partner's JSON reports of installs, ad clicks and ad impressions.

Reports land as ``<feed>/<app>/<platform>/<month>/<file>``, one JSON object per line. Members
that arrive in varying shapes are declared as ``variant``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.clock import APP_ZONE, add_seconds, convert_zone
from cohortkit.functions.columns import holds, alias_columns
from cohortkit.functions.ids import clean_uuid
from cohortkit.functions.json_fields import (
    clean_text,
    parse_json_line,
    get_variant_field,
    get_field_or_parameter,
    unpack_variant,
    get_variant_text,
)
from cohortkit.functions.rules import first_match
from cohortkit.functions.text import (
    TIMESTAMP,
    truncate,
    empty_to_null,
    piece,
    starts_with_any,
    without,
)
from cohortkit.sources.scratch import materialize

INSTALL_SCHEMA = """
    install_device_id string, install_date_adjusted string, attribution_network_name string,
    attribution_site variant, install_devices_ids variant, install_original_request variant
"""
CLICK_SCHEMA = """
    click_id string, click_date_adjusted string, click_network_name string,
    click_campaign_name string, click_identifiers variant
"""
IMPRESSION_SCHEMA = """
    impression_id string, impression_date_adjusted string, impression_network_name string,
    impression_campaign_name string, impression_site variant, impression_identifiers variant,
    impression_original_request variant
"""

NAME_LENGTH = 80
SITE_LENGTH = 512

MANIFEST = "manifest.txt"
DELIVERED_FILE_KEY = ["file_path", "landed_at"]
# The folder that a record was delivered to, and that folder's month.
SLICE_COLUMNS = ["report_folder", "report_month"]


@dataclass(frozen=True)
class RequestField:
    """A value from the ad request behind an install: the first non-null of some paths.

    Networks that put the value elsewhere have paths of their own, by the start of their name.
    """

    paths: tuple[str, ...]
    length: int | None = None
    paths_by_network: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def extract(self, request: str, network: Column) -> Column:
        def first_of(paths: tuple[str, ...]) -> Column:
            return F.coalesce(
                *(get_field_or_parameter(request, path) for path in paths)
            )

        exceptions = (
            (starts_with_any(network, prefix), first_of(paths))
            for prefix, paths in self.paths_by_network.items()
        )
        value = first_match(exceptions, first_of(self.paths))
        return truncate(value, self.length) if self.length else value


REQUEST_FIELDS = {
    "request_campaign_id": RequestField(
        ("campaignid", "iad-campaign-id", "campaign_id"), NAME_LENGTH
    ),
    "request_adgroup": RequestField(
        ("adgroup_id", "adgroup"),
        paths_by_network={"clipwave": ("adgroup_name", "meta_data.adgroup_name")},
    ),
    "request_keyword": RequestField(("keyword",), NAME_LENGTH),
}


def _report_folder() -> Column:
    file_name = F.substring_index("file_path", "/", -1)
    return F.left("file_path", F.length("file_path") - F.length(file_name) - 1)


def delivered_files(lines: DataFrame, upload_seconds: int = 0) -> DataFrame:
    """One row per file, and whether a later delivery into its folder has ``superseded`` it.

    A folder's ``manifest.txt`` lists the file names of its current delivery. Without one, a new
    delivery begins wherever more than ``upload_seconds`` pass between two files.
    """
    name = F.substring_index("file_path", "/", -1)
    arrival = F.col("landed_at")
    folder = Window.partitionBy("report_folder")
    newest_first = folder.orderBy(arrival.desc())
    ends_delivery = F.lag(arrival).over(newest_first) > add_seconds(
        arrival, upload_seconds
    )
    listed = F.collect_set("listed").over(folder)
    superseded = F.when(F.size(listed) > 0, ~F.array_contains(listed, name)).otherwise(
        F.count_if("ends_delivery").over(newest_first) > 0
    )
    entry = F.when(name == MANIFEST, F.btrim("line", F.lit(" \r"))).alias("listed")
    files = (
        lines.select(*DELIVERED_FILE_KEY, entry)
        .distinct()
        .withColumn("report_folder", _report_folder())
        .withColumn("ends_delivery", ends_delivery)
        .withColumn("superseded", superseded)
        .filter(name != MANIFEST)
    )
    # Stored, the short list of files has a known size, which spares the lines a shuffle.
    return materialize(files.select(*DELIVERED_FILE_KEY, "superseded"))


def get_latest_delivery_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of each folder's last delivery, which replaces all before it."""
    return lines.join(files.filter("NOT superseded"), DELIVERED_FILE_KEY, "left_semi")


def flatten_lines(lines: DataFrame, schema: str, columns: list[Column]) -> DataFrame:
    """One row per line: the columns made from its members, its slice and if it is ``accepted``.

    A rejected line keeps its ``file_path`` and its text as ``line``.
    """
    # As the output of a generator the parsed line is not parsed again by each later filter.
    parsed = lines.withColumn(
        "_values", F.explode(F.array(parse_json_line("line", schema)))
    )
    accepted = holds((F.size("_values") == 1) & F.col("_record").isNotNull())
    records = parsed.withColumn("_record", F.get("_values", 0)).select(
        "file_path", "line", accepted.alias("accepted"), "_record.*"
    )
    variants = [name for name, dtype in records.dtypes if dtype == "variant"]
    app, platform, month = (
        empty_to_null(piece("file_path", "/", n)) for n in (2, 3, 4)
    )
    return records.withColumns(
        {name: unpack_variant(name) for name in variants}
    ).select(
        *alias_columns(app_name=app, platform=platform),
        *columns,
        *alias_columns(report_folder=_report_folder(), report_month=month),
        "accepted",
        *(
            F.when(~F.col("accepted"), F.col(name)).alias(name)
            for name in ("file_path", "line")
        ),
    )


def accepted_rows(flattened: DataFrame) -> DataFrame:
    return flattened.filter("accepted").drop("accepted", "file_path", "line")


def _device_ids(identifiers: str) -> dict[str, Column]:
    def given(name: str) -> Column:
        return get_field_or_parameter(identifiers, name)

    return {
        "idfa": clean_uuid(given("idfa")),
        "idfv": clean_uuid(given("idfv")),
        "android_id": given("android_id"),
        "adid": F.coalesce(given("adid"), given("device_id")),
    }


def _clean_name(column: str, unwanted: str) -> Column:
    return without(truncate(clean_text(column), NAME_LENGTH), unwanted)


def install_columns(
    request_fields: Mapping[str, RequestField] = REQUEST_FIELDS,
) -> list[Column]:
    network = clean_text("attribution_network_name")
    site = F.coalesce(
        get_variant_field("attribution_site", "site_id"),
        get_variant_text("attribution_site"),
    )
    request = "install_original_request"
    return alias_columns(
        ad_partner_id=clean_text("install_device_id"),
        network_name=network,
        install_date=TIMESTAMP.parse(clean_text("install_date_adjusted")),
        site_id=truncate(site, SITE_LENGTH),
        android_id=get_variant_field("install_devices_ids", "android_id"),
        idfa=clean_uuid(get_variant_field("install_devices_ids", "idfa")),
        idfv=clean_uuid(get_variant_field("install_devices_ids", "idfv")),
        **{
            name: wanted.extract(request, network)
            for name, wanted in request_fields.items()
        },
    )


def click_columns() -> list[Column]:
    return alias_columns(
        click_id=clean_text("click_id"),
        click_date=TIMESTAMP.parse(clean_text("click_date_adjusted")),
        network_name=_clean_name("click_network_name", "`"),
        campaign_name=_clean_name("click_campaign_name", "`"),
        **_device_ids("click_identifiers"),
    )


def impression_columns() -> list[Column]:
    """Unlike installs and clicks, impressions are reported in UTC; they are moved to app time."""
    in_utc = TIMESTAMP.parse(clean_text("impression_date_adjusted"))
    request = "impression_original_request"
    return alias_columns(
        impression_id=clean_text("impression_id"),
        impression_date=convert_zone(in_utc, "UTC", APP_ZONE),
        network_name=_clean_name("impression_network_name", ","),
        campaign_name=_clean_name("impression_campaign_name", ","),
        site_id=truncate(get_variant_text("impression_site"), SITE_LENGTH),
        origination_ip=get_field_or_parameter(request, "ip_address"),
        user_country_code=get_variant_field(request, "meta_data.user_country"),
        **_device_ids("impression_identifiers"),
    )
