"""Daily time series: date spines, gap filling and exact rolling distinct counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns, null_to_zero
from cohortkit.period import Period


def explode_days(period: Period) -> Column:
    """Return a generator expression that emits one row per day of a bounded period."""
    if not (period.first and period.last):
        raise ValueError(f"A calendar needs a first and a last day, not {period}")
    return F.explode(
        F.sequence(F.lit(period.first), F.lit(period.last), F.expr("INTERVAL 1 DAY"))
    )


def calendar(spark: SparkSession, period: Period, day: str) -> DataFrame:
    """Return a date spine with one row per day of a bounded period."""
    return spark.range(1, numPartitions=1).select(explode_days(period).alias(day))


def day_window(by: list[str], day: str, start: int, end: int) -> WindowSpec:
    """Return a per-series range window from ``start`` to ``end`` days after the current row."""
    return Window.partitionBy(*by).orderBy(F.unix_date(day)).rangeBetween(start, end)


def fill_missing_days(
    daily: DataFrame, by: list[str], day: str, period: Period
) -> DataFrame:
    """Insert a row with null values for each day missing from a series.

    The input must have at most one row per series and day. Each output series is contiguous over
    the period, extended to cover any of its rows outside it. Each row is exploded to fill the
    preceding gap, so the input is scanned once and no join is needed.
    """
    window = Window.partitionBy(*by).orderBy(day)
    start = F.coalesce(F.lag(day).over(window) + 1, F.least(day, F.lit(period.first)))
    is_last = F.lead(day).over(window).isNull()
    end = F.when(is_last, F.greatest(day, F.lit(period.last))).otherwise(F.col(day))
    value_cols = [c for c in daily.columns if c not in (*by, day)]
    return (
        daily.withColumns({"_start": start, "_end": end, "_own": F.col(day)})
        .withColumn(day, F.explode(F.sequence("_start", "_end")))
        .withColumns(
            {c: F.when(F.col(day) == F.col("_own"), F.col(c)) for c in value_cols}
        )
        .select(*daily.columns)
    )


def count_active_members(
    member_days: DataFrame,
    by: list[str],
    member_col: str,
    day: str,
    period: Period,
    trailing_days: int,
    **measures: Column,
) -> DataFrame:
    """Count daily (``active``) and rolling (``trailing_active``) distinct members per series.

    The input has one row per series, member and day. A null member is not counted but keeps its
    series in the result. To avoid exploding each row across the trailing window, the count is
    incremented when a member becomes active and decremented after ``trailing_days`` of inactivity.
    Additional measures may reference ``first_day``, the member's first active day. See
    :func:`fill_missing_days` for the date range returned.
    """
    member_window = Window.partitionBy(*by, member_col).orderBy(day)
    has_member = F.col(member_col).isNotNull()

    def is_inactivity_gap(gap_days: Column) -> Column:
        return has_member & F.coalesce(gap_days > trailing_days, F.lit(True))

    daily = (
        member_days.withColumns(
            {
                "first_day": F.first(day).over(member_window),
                "_returns": is_inactivity_gap(
                    F.datediff(day, F.lag(day).over(member_window))
                ),
                "_leaves": is_inactivity_gap(
                    F.datediff(F.lead(day).over(member_window), day)
                ),
            }
        )
        .groupBy(*by, day)
        .agg(
            *alias_columns(
                active=F.count(member_col),
                _in=F.count_if("_returns"),
                _out=F.count_if("_leaves"),
            ),
            *alias_columns(**measures),
        )
    )
    total_entries = F.sum("_in").over(day_window(by, day, Window.unboundedPreceding, 0))
    total_exits = F.sum("_out").over(
        day_window(by, day, Window.unboundedPreceding, -trailing_days)
    )
    return (
        fill_missing_days(daily, by, day, period)
        .fillna(0, ["active", "_in", "_out", *measures])
        .withColumn("trailing_active", total_entries - null_to_zero(total_exits))
        .drop("_in", "_out")
    )
