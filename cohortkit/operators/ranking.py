"""Top-N row selection per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame, keys: list[str], order_by: list[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows for each key, with their 1-based rank in ``place``.

    Spark applies the limit map-side (``WindowGroupLimit``), so a hot key shuffles at most ``n``
    rows per task. ``order_by`` should break all ties for the result to be deterministic.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def first_per_key(
    df: DataFrame, keys: list[str], order_by: list[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def latest_per_key(
    df: DataFrame, keys: list[str], version_cols: list[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in ``version_cols``."""
    return first_per_key(df, keys, [F.desc(name) for name in version_cols])


def most_frequent(
    df: DataFrame, keys: list[str], item_col: str, n: int = 1
) -> DataFrame:
    """Return the ``n`` most frequent non-null items per key, with ``count`` and rank (``place``).

    Ties go to the smallest item.
    """
    counts = df.filter(F.col(item_col).isNotNull()).groupBy(*keys, item_col).count()
    return top_per_key(counts, keys, [F.desc("count"), item_col], n)
