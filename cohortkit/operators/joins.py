"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import all_of, any_of, alias_columns
from cohortkit.sources.scratch import materialize

# Keys with more rows than this are treated as hot and split across multiple tasks.
HOT_KEY_ROWS = 200_000
# Spans are never broadcast if exploding them by day yields more rows than this.
BROADCAST_SPAN_DAYS = 200_000
_NULL_KEY_SALTS = 4096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join facts to a dimension with few rows per key, salting hot and null keys to avoid skew.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregated dimension does not. Instead, each hot key gets one salt per
    ``hot_key_rows`` facts. The hot key list is broadcast, as it has at most one row per
    ``hot_key_rows`` facts. Pass ``sizes`` (keys and ``count``) to skip counting the facts.
    ``how`` must be an inner, left, semi or anti join.
    """
    sizes = facts.groupBy(*keys).count() if sizes is None else sizes
    hot_keys = F.broadcast(
        sizes.filter(F.col("count") > hot_key_rows).select(
            *keys, F.ceil(F.col("count") / hot_key_rows).alias("_salts")
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    has_null_key = any_of(F.col(key).isNull() for key in keys)
    salt_range = F.when(has_null_key, _NULL_KEY_SALTS).otherwise(num_salts)
    salt = F.when(
        salt_range > 1, F.pmod(F.xxhash64(*facts.columns), salt_range)
    ).otherwise(0)
    salted_facts = facts.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated_dimension = dimension.join(hot_keys, keys, "left").select(
        *dimension.columns,
        F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1)).alias("_salt"),
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def with_group_totals(
    df: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, using a salted join to avoid a skewed window."""
    aggregated = df.groupBy(*keys).agg(*alias_columns(**aggregates))
    return salted_join(df, aggregated, keys, "left").select(*df.columns, *aggregates)


def span_join(
    facts: DataFrame,
    spans: DataFrame,
    keys: list[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Range-join facts to the same-key spans that contain their timestamp, bounds inclusive.

    Spans are exploded to one row per day and the day is added to the join key. This spreads a
    hot key across days and compares each fact only with spans that overlap its day.

    Spark's size estimate ignores the explode and could trigger a broadcast of millions of rows,
    so the spans are materialized and the exploded rows counted to choose the join strategy.
    """
    spans = materialize(spans)
    days = F.sequence(day_of(start_col), day_of(end_col))
    daily_spans = spans.withColumn("_day", F.explode(days))
    if daily_spans.count() > BROADCAST_SPAN_DAYS:
        daily_spans = daily_spans.hint("merge")
    return (
        facts.withColumn("_day", day_of(time_col))
        .join(daily_spans, [*keys, "_day"])
        .filter(F.col(time_col).between(F.col(start_col), F.col(end_col)))
        .drop("_day")
    )


def left_join_all(
    base: DataFrame, dfs: Iterable[DataFrame], keys: list[str]
) -> DataFrame:
    """Left-join DataFrames with one row per key, filling nulls in added numeric columns with 0."""
    joined = reduce(lambda acc, df: acc.join(df, keys, "left"), dfs, base)
    return joined.fillna(
        0, [name for name in joined.columns if name not in base.columns]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune, to seed :func:`union_by_name`."""
    return spark.createDataFrame([], schema).limit(0)
