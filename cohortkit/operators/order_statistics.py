"""Exact ranks, running totals and quantiles for groups too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, alias_columns, null_to_zero
from cohortkit.operators.joins import HOT_KEY_ROWS, null_safe_join
from cohortkit.sources.scratch import materialize


def with_running_totals(
    rows: DataFrame, by: list[str], order_by: list[ColumnOrName], **amounts: Column
) -> DataFrame:
    """Add each amount's running total within its group, and the group total as ``<name>_total``.

    Rows are range-partitioned evenly. Each partition is summed independently, then offset by the
    totals of the preceding partitions. The partitions are materialized because their boundaries
    are sampled and must not change between the two passes or on a retry.
    """
    range_partitioned = rows.repartitionByRange(*by, *order_by)
    tagged = materialize(
        range_partitioned.withColumn("_stretch", F.spark_partition_id())
    )
    # These windows process one row per range partition, regardless of group size.
    group_window = Window.partitionBy(*by)
    preceding = group_window.orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        tagged.groupBy(*by, "_stretch")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *by,
            "_stretch",
            *(
                null_to_zero(F.sum(name).over(preceding)).alias(f"_before_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return null_safe_join(tagged, offsets, [*by, "_stretch"], "inner").select(
        *rows.columns,
        *(
            (F.col(f"_before_{name}") + F.sum(amount).over(running_window)).alias(name)
            for name, amount in amounts.items()
        ),
        *(f"{name}_total" for name in amounts),
    )


def with_row_number(
    rows: DataFrame,
    by: list[str],
    order_by: list[ColumnOrName],
    name: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each group, range-partitioning groups too large for a window.

    The hot key list is broadcast, as it has at most one row per ``hot_key_rows`` input rows.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)).cast("bigint")
    )
    sizes = rows.groupBy(*by).count()
    hot_keys = F.broadcast(
        materialize(sizes.filter(F.col("count") > hot_key_rows).select(*by))
    )
    if hot_keys.isEmpty():
        return rows.withColumn(name, row_number)
    regular, skewed = (
        null_safe_join(rows, hot_keys, by, how) for how in ("left_anti", "left_semi")
    )
    return regular.withColumn(name, row_number).union(
        with_running_totals(skewed, by, order_by, **{name: F.lit(1)}).drop(
            f"{name}_total"
        )
    )


def order_statistics(
    rows: DataFrame, by: list[str], value: str, **positions: Column
) -> DataFrame:
    """Return the values at the given positions in each group's sorted non-null values.

    Positions are 0-based, may reference the group size as column ``n``, and are linearly
    interpolated. Unlike ``percentile``, this does not collect a group's distinct values in one task.
    """
    counts = (
        rows.dropna(subset=[value])
        .groupBy(*by, value)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_counts = with_running_totals(counts, by, [value], _upto=F.col("_copies"))

    def interpolate(position: Column) -> Column:
        low, high = (
            F.min(F.when(F.col("_upto") > index, F.col(value))).cast("double")
            for index in (F.floor(position), F.ceil(position))
        )
        return F.least(high, low + (high - low) * F.first(position - F.floor(position)))

    return (
        cumulative_counts.withColumnRenamed("_upto_total", "n")
        .groupBy(*by)
        .agg(
            *alias_columns(
                **{name: interpolate(pos) for name, pos in positions.items()}
            )
        )
    )


def quantiles(
    rows: DataFrame, by: list[str], value: str, **probabilities: float
) -> DataFrame:
    """Return each group's exact quantile for each probability p, at position p * (n - 1)."""
    positions = {name: p * (F.col("n") - 1) for name, p in probabilities.items()}
    return order_statistics(rows, by, value, **positions)
