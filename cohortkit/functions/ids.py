"""Device identifiers and their placeholder values."""

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column, holds

ZERO_UUID = "00000000-0000-0000-0000-000000000000"
NOT_AVAILABLE = "N/A"
# ID columns of a partner record, from highest to lowest priority.
DEVICE_IDS = ["idfa", "idfv", "android_id", "adid"]


def is_valid_id(value: ColumnOrName) -> Column:
    """Return false for nulls and for placeholder IDs, which many unrelated devices share."""
    return holds(~as_column(value).isin(NOT_AVAILABLE, ZERO_UUID))


def clean_uuid(value: Column) -> Column:
    """Uppercase a UUID, returning null if it is all zeros or has the wrong length."""
    return F.when(
        (F.length(value) == len(ZERO_UUID)) & (value != ZERO_UUID), F.upper(value)
    )


def install_idfv() -> Column:
    """Derive the ``idfv`` that a device reports in its events from a partner install row."""
    return F.when(F.col("platform") == "ios", F.col("idfv")).otherwise(
        F.md5("android_id")
    )


def sha3_256(text: ColumnOrName) -> Column:
    """Return the hex SHA3-256 digest of UTF-8 text. Uses a pandas UDF as Spark lacks SHA-3."""

    @F.pandas_udf("string")
    def digest(values: pd.Series) -> pd.Series:
        return values.map(
            lambda raw: hashlib.sha3_256(raw).hexdigest(), na_action="ignore"
        )

    return digest(as_column(text).cast("binary"))
