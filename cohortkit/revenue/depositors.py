"""Deposit and retention metrics for daily cohorts of first-time depositors."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import money_total
from cohortkit.operators.cohorts import with_age
from cohortkit.period import RUN_DATE, Period
from cohortkit.revenue.ledger import (
    get_first_deposits,
    is_deposit,
    is_entry,
    is_withdrawal,
    ledger_day,
)
from cohortkit.sources.inputs import Inputs


def build_depositor_cohorts(
    users_df: DataFrame,
    ledger_df: DataFrame,
    run_date: date,
    horizons: Sequence[int] = (7, 30),
    weeks: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Aggregate second deposits, net deposits and weekly retention by first-deposit day.

    A cohort counts towards a week's retention only once that week is complete.
    """
    as_of_period = Period(last=run_date)
    ledger_df = ledger_df.filter(as_of_period.covers("trans_date"))
    is_transfer = is_deposit() | is_withdrawal()
    daily_activity_df = (
        ledger_df.filter(is_entry() | is_transfer)
        .groupBy("user_id", ledger_day())
        .agg(
            *alias_columns(
                entered=F.max(is_entry()), net=money_total("amount", is_transfer)
            )
        )
    )
    second_deposits_df = get_first_deposits(ledger_df, 2).filter("place = 2")
    cohort_df = (
        users_df.filter(as_of_period.covers("real_money_date"))
        .select("user_id", day_of("real_money_date").alias("cohort_day"))
        .join(
            second_deposits_df.select(
                "user_id", day_of("trans_date").alias("second_day")
            ),
            "user_id",
            "left",
        )
    )
    age = F.col("age")
    user_metrics_df = (
        with_age(cohort_df, daily_activity_df, "user_id", "cohort_day", "event_day")
        .groupBy(*cohort_df.columns)
        .agg(
            *(
                money_total("net", age.between(0, n)).alias(f"net_{n}")
                for n in horizons
            ),
            *(
                F.max(F.col("entered") & age.between(7 * week - 6, 7 * week)).alias(
                    f"week_{week}"
                )
                for week in weeks
            ),
        )
    )

    days_to_second_deposit = F.datediff("second_day", "cohort_day")
    measures = {"ftds": F.count("*")}
    measures |= {
        f"second_depositors_{n}d": F.count_if(days_to_second_deposit.between(0, n))
        for n in horizons
    }
    measures |= {f"net_deposits_{n}d": money_total(f"net_{n}") for n in horizons}
    for week in weeks:
        is_week_complete = F.datediff(F.lit(run_date), "cohort_day") >= 7 * week
        measures[f"eligible_w{week}"] = F.count_if(is_week_complete)
        measures[f"retained_w{week}"] = F.count_if(
            is_week_complete & F.col(f"week_{week}")
        )
    return user_metrics_df.groupBy("cohort_day").agg(*alias_columns(**measures))


def depositor_cohorts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return second deposits, net deposits and weekly retention per first-deposit day."""
    inputs = Inputs(spark, data_dir)
    return build_depositor_cohorts(inputs.users, inputs.ledger, run_date)
