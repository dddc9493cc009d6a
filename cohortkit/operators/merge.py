"""Operators for merging updates into existing rows. All key comparisons are null-safe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import null_safe_join
from cohortkit.operators.ranking import latest_per_key

KEY_SHARD = "key_shard"


def with_key_shard(df: DataFrame, keys: list[str], num_shards: int) -> DataFrame:
    """Add a key-hash partition column so that a merge rewrites only the affected shards."""
    return df.withColumn(
        KEY_SHARD, F.pmod(F.xxhash64(*keys), F.lit(num_shards)).cast("int")
    )


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is in ``right``."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Return all updates, plus the target rows whose key has no update.

    Keys need not be unique: keying by file or slice replaces whole files or slices.
    """
    return anti_join(target, updates, keys).unionByName(updates)


def merge_latest(
    target: DataFrame, updates: DataFrame, keys: list[str], version_cols: list[str]
) -> DataFrame:
    """Merge updates, keeping the highest version of each key. Idempotent and order-independent.

    Only target rows whose key has updates are shuffled; the rest pass through unchanged.
    """
    candidates = semi_join(target, updates, keys).unionByName(updates)
    return anti_join(target, updates, keys).unionByName(
        latest_per_key(candidates, keys, version_cols)
    )
