"""Shared helpers for building feature sets."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.clock import DAY, HOUR, MINUTE, day_of
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import money
from cohortkit.period import Period
from cohortkit.sources.workspace import Workspace


def with_tournament(
    games: DataFrame, tournaments: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given tournament columns onto games, leaving nulls for unmatched games."""
    return games.join(
        tournaments.select("tournament_id", *columns), "tournament_id", "left"
    )


def latest_balance() -> Column:
    """Aggregate to the latest ledger balance, as a struct ordered by transaction date and ID."""
    return F.max(
        F.struct("trans_date", "int_trans_id", money("balance").alias("balance"))
    )


def encode_time_of_day(time_col: str, name: str) -> list[Column]:
    """Cyclically encode time of day as ``sin_<name>`` and ``cos_<name>`` so 23:59 is near 00:00."""
    seconds = F.hour(time_col) * HOUR + F.minute(time_col) * MINUTE + F.second(time_col)
    angle = 2 * math.pi * seconds / DAY
    return [
        F.round(F.sin(angle), 6).alias(f"sin_{name}"),
        F.round(F.cos(angle), 6).alias(f"cos_{name}"),
    ]


def calendar_features(date_col: str) -> list[Column]:
    """Return day of week (Sunday is 1), day of year, ISO week, quarter and days since 2008."""
    return alias_columns(
        day_of_week=F.dayofweek(date_col),
        day_of_year=F.dayofyear(date_col),
        iso_week=F.weekofyear(date_col),
        quarter_no=F.quarter(date_col),
        days_since_2008=F.datediff(date_col, day_of(F.lit("2008-01-01"))),
    )


def store_cohorts(
    ws: Workspace, table_name: str, features: DataFrame, date_col: str, cohorts: Period
) -> DataFrame:
    """Overwrite the features for the given cohort dates and return the full feature table."""
    return (
        ws.table(table_name, month_of=date_col)
        .replace_days(features, date_col, cohorts)
        .read()
    )
