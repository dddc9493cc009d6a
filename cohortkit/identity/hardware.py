"""Enrich devices with hardware attributes based on their reported model code."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.events import device_models
from cohortkit.functions.columns import ColumnOrName, alias_columns
from cohortkit.functions.text import empty_to_null, without
from cohortkit.operators.ranking import first_per_key
from cohortkit.sources.workspace import Workspace

# Maximum length of the region or carrier suffix that devices append to the catalog code.
MAX_CHARS_DROPPED = 2
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def _normalize_code(code: ColumnOrName) -> Column:
    return empty_to_null(without(F.upper(code), "-"))


def hardware_by_code(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by normalized ``code``, keeping the earliest released model."""
    year, month = (
        F.regexp_extract("released", r"\A(?!0000)(\d{4}) (\w+)\z", n) for n in (1, 2)
    )
    month_number = F.nullifzero(F.array_position(F.lit(_MONTHS), month)).cast("int")
    width, height = (
        F.regexp_extract("display_resolution", r"\A(\d{1,5})x(\d{1,5})\z", n).try_cast(
            "bigint"
        )
        for n in (1, 2)
    )
    models = catalog.select(
        "catalog_id",
        "brand",
        "category",
        *alias_columns(
            release_date=F.make_date(year.try_cast("int"), month_number, F.lit(1)),
            num_pixels=width * height,
            screen_width=width,
            screen_height=height,
            code=_normalize_code("model_code"),
        ),
    )
    return first_per_key(
        models, ["code"], [F.asc_nulls_last("release_date"), "catalog_id"]
    )


def match_hardware(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per device, joined to the catalog by longest prefix match on model code."""
    models = hardware_by_code(catalog)
    attribute_cols = [name for name in models.columns if name != "code"]
    devices = device_models(events)
    reported_code = F.substr("device_model", F.instr("device_model", " ") + 1)
    suffix_lengths = range(MAX_CHARS_DROPPED + 1)
    for suffix_len in suffix_lengths:
        match = F.struct(
            F.lit(suffix_len).alias("chars_dropped"), *attribute_cols
        ).alias(f"hit_{suffix_len}")
        prefix = _normalize_code(
            F.left(reported_code, F.length(reported_code) - suffix_len)
        )
        devices = devices.withColumn("code", prefix).join(
            models.select("code", match), "code", "left"
        )
    best_match = F.coalesce(*(f"hit_{suffix_len}" for suffix_len in suffix_lengths))
    return devices.withColumn("hit", best_match).select("idfv", "device_model", "hit.*")


def update_device_hardware(ws: Workspace) -> DataFrame:
    """Rebuild the table of devices and their hardware attributes."""
    matched = match_hardware(ws.inputs.events, ws.inputs.hardware)
    return ws.table("device_hardware").overwrite(matched).read()


def device_hardware_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every device with its catalog entry, release date and pixel count."""
    device_hardware = update_device_hardware(Workspace.scratch(spark, data_dir))
    return device_hardware.drop("screen_width", "screen_height")
