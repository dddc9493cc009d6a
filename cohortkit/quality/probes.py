"""Reusable data readiness checks and the quality gate that enforces them.

Each check returns one result row with ``check``, ``valid`` and a ``detail`` message for logging.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import all_of, holds, alias_columns
from cohortkit.functions.numbers import ratio
from cohortkit.operators.joins import union_by_name
from cohortkit.period import Period, add_days
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

log = logging.getLogger(__name__)

NOON = 12


class CheckFailed(RuntimeError):
    """Raised when data is missing or implausible. The scheduler should retry the job later."""


def report(*results: DataFrame) -> list[str]:
    """Log the check results and return the failure messages."""
    failures = []
    for check, valid, detail in union_by_name(results).collect():
        log.log(logging.INFO if valid else logging.WARNING, "%s: %s", check, detail)
        if not valid:
            failures.append(f"{check}: {detail}")
    return failures


def enforce_checks(ws: Workspace, *results: DataFrame) -> bool:
    """Log the results and return whether all passed. Raise on failure if the workspace is strict."""
    failures = report(*results)
    if failures and ws.strict:
        raise CheckFailed("; ".join(failures))
    return not failures


def enforce_daily_check(
    ws: Workspace,
    check: str,
    rows: DataFrame,
    run_date: date,
    failed: Column,
    day: str = "event_day",
) -> DataFrame:
    """Materialize and return all rows, enforcing that none on the run date matches ``failed``."""
    rows = materialize(rows)
    enforce_checks(
        ws,
        check_no_violations(
            f"{check} on {run_date}", rows.filter((F.col(day) == run_date) & failed)
        ),
    )
    return rows


def build_check_result(
    rows: DataFrame, check: str, valid: Column, **metrics: Column
) -> DataFrame:
    """Aggregate rows into one check result. ``valid`` and ``metrics`` are aggregate expressions."""
    status = F.when(valid, "passed").otherwise("failed")
    formatted_metrics = (
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in metrics.items()
    )
    detail = F.concat_ws(", ", status, *formatted_metrics)
    return rows.agg(
        *alias_columns(check=F.lit(check), valid=holds(valid), detail=detail)
    )


def check_not_empty(check: str, rows: DataFrame) -> DataFrame:
    """Check that there is at least one row."""
    return build_check_result(rows.limit(1), check, F.count("*") > 0)


def check_no_violations(check: str, violations_df: DataFrame) -> DataFrame:
    """Check that ``violations_df`` is empty."""
    return build_check_result(
        violations_df, check, F.count("*") == 0, offending=F.count("*")
    )


def check_day_present(
    source: str, rows: DataFrame, time_col: str, day: date
) -> DataFrame:
    """Check that the source has at least one row for the given day."""
    return check_not_empty(
        f"{source} on {day}", rows.filter(Period.day(day).covers(time_col))
    )


def check_all_days_present(
    source: str, rows: DataFrame, time_col: str, days: Period
) -> DataFrame:
    """Check that the source has at least one row for every day of a bounded period."""
    present_days_df = (
        rows.filter(days.covers(time_col)).select(day_of(time_col)).distinct()
    )
    missing_count = (days.last - days.first).days + 1 - F.count("*")
    return build_check_result(
        present_days_df,
        f"{source} on every day of {days}",
        missing_count == 0,
        missing_days=missing_count,
    )


def check_stored_tables_have_day(
    ws: Workspace, time_cols: Mapping[str, str], day: date
) -> list[DataFrame]:
    """Check that each given table has data for the day, if jobs read it in place of raw inputs."""
    complete_tables = (name for name in time_cols if ws.table(name).is_complete())
    return [
        check_day_present(f"stored {name}", ws.table(name).read(), time_cols[name], day)
        for name in complete_tables
    ]


def has_afternoon(source: str, rows: DataFrame, time_col: str, day: date) -> DataFrame:
    """Check that the day has rows from noon onward, not just spillover from the previous load."""
    return check_day_present(
        f"afternoon {source}", rows.filter(F.hour(time_col) >= NOON), time_col, day
    )


def check_daily_volume(
    source: str,
    rows: DataFrame,
    time_col: str,
    id_col: str,
    day: date,
    min_ratio: float,
) -> DataFrame:
    """Check that the day-over-day ratio of distinct ``id_col`` values is at least ``min_ratio``."""
    recent_df = rows.filter(
        Period.ending(day, 2).covers(time_col) & F.col(id_col).isNotNull()
    )
    volume_ratio = ratio(
        *(F.count_if(F.col("day") == d) for d in (day, add_days(day, -1)))
    )
    daily_ids_df = recent_df.select(id_col, day_of(time_col).alias("day")).distinct()
    return build_check_result(
        daily_ids_df,
        f"volume of {source} on {day}",
        volume_ratio >= min_ratio,
        ratio=volume_ratio,
    )


def check_min_groups(
    check: str, rows: DataFrame, group_col: str, min_groups: int, **conditions: Column
) -> DataFrame:
    """Check that at least ``min_groups`` groups exist and meet every named aggregate condition."""
    groups_df = (
        rows.dropna(subset=[group_col])
        .groupBy(group_col)
        .agg(F.count("*"), *alias_columns(**conditions))
    )
    passing_count = F.count_if(all_of(F.col(name) for name in conditions))
    return build_check_result(
        groups_df,
        check,
        passing_count >= min_groups,
        complete=passing_count,
        groups=F.count("*"),
    )
