"""Cohort metrics by age, the number of days since an entity's cohort date."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.clock import days_between
from cohortkit.functions.numbers import ratio

# Builds an aggregate over the rows that match the given condition.
Measure = Callable[[Column], Column]


def with_age(
    cohort: DataFrame, daily: DataFrame, key: str, cohort_day: str, day: str
) -> DataFrame:
    """Left-join cohort members to their daily facts and add ``age`` in days.

    A member with no facts gets one row with null fact columns. Facts must be pre-aggregated by
    key and day, which keeps the join small and avoids skew: even the most active key then has at
    most one row per calendar day.
    """
    return cohort.join(daily, key, "left").withColumn(
        "age", days_between(cohort_day, day)
    )


def cumulative_day_n_aggs(
    name: str, measure: Measure, horizons: Iterable[int]
) -> list[Column]:
    """Build a ``day<N>_<name>`` aggregate over rows with ``age <= N`` for each horizon N."""
    return [measure(F.col("age") <= n).alias(f"day{n}_{name}") for n in horizons]


def exact_day_n_aggs(
    name: str, measure: Measure, horizons: Iterable[int]
) -> list[Column]:
    """Build a ``day<N>_<name>`` aggregate over rows with ``age == N`` for each horizon N."""
    return [measure(F.col("age") == n).alias(f"day{n}_{name}") for n in horizons]


def share_aggs(buckets: Mapping[str, Column]) -> list[Column]:
    """Build aggregates for the fraction of a group's rows that match each named condition."""
    return [
        ratio(F.count_if(cond), F.count("*")).alias(name)
        for name, cond in buckets.items()
    ]
