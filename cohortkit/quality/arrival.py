"""Daily completeness checks for the raw sources.

Each job computes its check over a date range, by default just the run date. Only the run date's
rows determine whether it passes or fails.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.acquisition.networks import clean_app, is_attributed
from cohortkit.functions.clock import (
    APP_ZONE,
    HOUR,
    add_seconds,
    convert_zone,
    day_of,
    timestamp_literal,
)
from cohortkit.functions.columns import holds, alias_columns, null_to_zero
from cohortkit.functions.numbers import ratio
from cohortkit.operators.calendar import calendar, day_window, fill_missing_days
from cohortkit.operators.joins import left_join_all, union_by_name
from cohortkit.period import FIRST_DAY, REPORTED, RUN_DATE, Period, add_days
from cohortkit.quality.probes import (
    NOON,
    enforce_checks,
    enforce_daily_check,
    has_afternoon,
    check_day_present,
    check_min_groups,
    check_daily_volume,
)
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

# Upstream sources of the daily jobs, mapped to their timestamp columns.
SOURCE_TIME_COLUMNS = {
    "events_client": "event_time",
    "internal_transactions": "trans_date",
    "played_games": "start_time",
    "login_activity": "activity_date",
    "dim_users": "createdate",
}


def compute_source_readiness(
    inputs: Inputs,
    days: Period,
    sources: Mapping[str, str],
    min_ratio: float,
    min_next_day_users: int,
) -> DataFrame:
    """Compute readiness per source and day.

    A day is ready if it has afternoon data, its day-over-day user ratio is at least ``min_ratio``,
    and the next day has at least ``min_next_day_users`` users.
    """
    scan_period = days.widen(1, 1)
    counts_df = union_by_name(
        inputs.read(source)
        .filter(scan_period.covers(time_col))
        .groupBy(F.lit(source).alias("source"), day_of(time_col).alias("event_day"))
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                users=F.count_distinct("user_id"),
                last_hour=F.hour(F.max(time_col)),
            )
        )
        for source, time_col in sources.items()
    )
    date_spine_df = calendar(inputs.spark, scan_period, "event_day").withColumn(
        "source", F.explode(F.lit(list(sources)))
    )
    source_window = Window.partitionBy("source").orderBy("event_day")
    is_ready = (
        F.col("has_afternoon") & F.col("next_day_begun") & (F.col("ratio") >= min_ratio)
    )
    return (
        left_join_all(date_spine_df, [counts_df], ["source", "event_day"])
        .select(
            "source",
            "event_day",
            "row_count",
            "users",
            *alias_columns(
                has_afternoon=F.col("last_hour") >= NOON,
                ratio=ratio("users", F.lag("users").over(source_window)),
                next_day_begun=F.lead("users").over(source_window)
                >= min_next_day_users,
            ),
        )
        .withColumn("ready", holds(is_ready))
        .filter(days.covers("event_day"))
    )


def _existing_hours_bitmask(day_col: str, zone: str, hours: Sequence[int]) -> Column:
    """Return a bitmask of the given local hours that exist on the day.

    An hour skipped by DST is detected because it changes on a round trip through UTC.
    """

    def set_hour_bit(acc: Column, hour: Column) -> Column:
        hour_start = add_seconds(F.col(day_col).cast("timestamp_ntz"), hour * HOUR)
        hour_exists = (
            convert_zone(convert_zone(hour_start, zone, "UTC"), "UTC", zone)
            == hour_start
        )
        return F.when(hour_exists, acc.bitwiseOR(_bit_mask(hour))).otherwise(acc)

    return F.aggregate(F.lit(list(hours)), F.lit(0), set_hour_bit)


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), position)


def compute_hourly_coverage(
    df: DataFrame,
    group: str,
    time: str,
    metric: str,
    days: Period,
    zone: str = APP_ZONE,
    hours: Sequence[int] = range(24),
    ignored: Sequence[date] = (),
) -> DataFrame:
    """Compute, per group and day, whether every expected hour has a non-null ``metric``.

    Each day's hours are encoded as a bitmask, so the rows are aggregated only once. Ignored
    days, such as known outages, are always valid.
    """
    hour_bit = _bit_mask(F.hour(time))
    hour_masks_df = df.groupBy(group, day_of(time).alias("event_day")).agg(
        *alias_columns(
            with_rows=F.bit_or(hour_bit),
            covered=F.bit_or(F.when(F.col(metric).isNotNull(), hour_bit)),
        )
    )
    expected_mask = F.col("expected")
    missing_mask = expected_mask.bitwiseAND(F.bitwise_not("covered"))
    first_missing_hour = F.bit_count(missing_mask.bitwiseAND(-missing_mask) - 1)
    return (
        fill_missing_days(hour_masks_df, [group], "event_day", days)
        .filter(days.covers("event_day"))
        .fillna(0, ["with_rows", "covered"])
        .withColumn("expected", _existing_hours_bitmask("event_day", zone, hours))
        .select(
            group,
            "event_day",
            *alias_columns(
                expected_hours=F.bit_count(expected_mask),
                hours_with_rows=F.bit_count(
                    expected_mask.bitwiseAND(F.col("with_rows"))
                ),
                hours_covered=F.bit_count(expected_mask.bitwiseAND(F.col("covered"))),
                first_missing_hour=F.when(missing_mask != 0, first_missing_hour),
                valid=(missing_mask == 0) | F.col("event_day").isin(*ignored),
            ),
        )
    )


def _daily_installs(installs_df: DataFrame, days: Period) -> DataFrame:
    """Count attributed installs per app and day, with totals for the prior day and prior 7 days."""
    counts_df = (
        installs_df.filter(
            is_attributed() & days.widen(before=7).covers("install_date")
        )
        .groupBy("app_name", day_of("install_date").alias("event_day"))
        .count()
    )

    def sum_prior_days(lookback_days: int) -> Column:
        return null_to_zero(
            F.sum("count").over(
                day_window(["app_name"], "event_day", -lookback_days, -1)
            )
        )

    return fill_missing_days(counts_df, ["app_name"], "event_day", days).select(
        "event_day",
        *alias_columns(
            today=null_to_zero("count"),
            yesterday=sum_prior_days(1),
            week=sum_prior_days(7),
        ),
    )


def check_sources(
    ws: Workspace,
    run_date: date,
    days: Period | None = None,
    sources: Mapping[str, str] = SOURCE_TIME_COLUMNS,
    min_ratio: float = 0.9,
    min_next_day_users: int = 2,
) -> DataFrame:
    """Check that every source is ready for the run date's jobs."""
    readiness_df = compute_source_readiness(
        ws.inputs, days or Period.day(run_date), sources, min_ratio, min_next_day_users
    )
    return enforce_daily_check(
        ws, "source readiness", readiness_df, run_date, failed=~F.col("ready")
    )


def check_hourly_coverage(
    ws: Workspace,
    run_date: date,
    days: Period | None = None,
    expected: Sequence[str] | None = None,
    table: str = "events_client",
    group: str = "app_name",
    time: str = "event_time",
    metric: str = "synthetic_id",
    zone: str = APP_ZONE,
    hours: Sequence[int] = range(24),
    ignored: Sequence[date] = (),
) -> DataFrame:
    """Check that every group has data for every hour.

    By default, every group in the table's history is expected. Pass ``expected`` to exclude
    retired groups and avoid scanning days outside the period.
    """
    days = days or Period.day(run_date)
    df = ws.inputs.read(table).filter(F.col(time).isNotNull())
    if expected is not None:
        # A placeholder row just before the period keeps groups with no data in the result.
        placeholder_time = timestamp_literal(add_days(days.first, -1)).alias(time)
        group_names = F.explode(F.lit(list(expected))).alias(group)
        placeholder_df = ws.spark.range(1).select(group_names, placeholder_time)
        df = union_by_name(
            [
                df.filter(F.col(group).isin(*expected) & days.covers(time)),
                placeholder_df,
            ]
        )
    coverage_df = compute_hourly_coverage(
        df, group, time, metric, days, zone, hours, ignored
    )
    return enforce_daily_check(
        ws, f"hourly coverage of {table}", coverage_df, run_date, failed=~F.col("valid")
    )


def check_install_volume(
    ws: Workspace,
    run_date: date,
    days: Period | None = None,
    installs_above: int = 100,
    min_apps: int = 4,
    min_percent_of_week: int = 50,
    collapse_from: int = 500,
    collapse_percent: int = 40,
    max_collapsed: int = 1,
) -> DataFrame:
    """Check that the feed has enough installs and apps, with no app far below its recent volume.

    By default, one large app may drop sharply day over day, as happens whenever a campaign stops.
    """
    days = days or Period.day(run_date)
    today = F.col("today")
    yesterday = F.col("yesterday")
    is_sharp_drop = (yesterday > collapse_from) & (
        today * 100 < yesterday * collapse_percent
    )
    daily_stats_df = (
        _daily_installs(ws.inputs.installs, days)
        .groupBy("event_day")
        .agg(
            *alias_columns(
                installs=F.sum(today),
                apps_present=F.count_if(today > 0),
                apps_below_week=F.count_if(
                    today * 7 * 100 < F.col("week") * min_percent_of_week
                ),
                apps_collapsed=F.count_if(is_sharp_drop),
            )
        )
    )
    has_min_volume = (F.col("installs") > installs_above) & (
        F.col("apps_present") >= min_apps
    )
    is_stable = (F.col("apps_below_week") == 0) & (
        F.col("apps_collapsed") <= max_collapsed
    )
    volume_df = left_join_all(
        calendar(ws.spark, days, "event_day"), [daily_stats_df], ["event_day"]
    )
    volume_df = volume_df.withColumn("valid", has_min_volume & is_stable)
    return enforce_daily_check(
        ws, "install volume", volume_df, run_date, failed=~F.col("valid")
    )


def check_gates(
    ws: Workspace,
    run_date: date,
    min_device_ratio: float = 0.9,
    min_apps: int = 4,
    min_hours: int = 20,
) -> DataFrame:
    """Run all upstream readiness checks for the run date and return one result row per check."""
    inputs = ws.inputs
    run_period = Period.day(run_date)
    events_df = inputs.events.filter(run_period.covers("event_day"))
    spend_df = inputs.spend_reports.filter(run_period.covers("start_date"))
    has_min_hours = F.count_distinct(F.hour("event_time")) >= min_hours
    checks = [
        *(
            has_afternoon(name, inputs.read(name), time_col, run_date)
            for name, time_col in SOURCE_TIME_COLUMNS.items()
        ),
        check_day_present(
            "events_client", inputs.events, "event_day", add_days(run_date, 1)
        ),
        check_day_present(
            "ad_partner_installs", inputs.installs, "install_date", run_date
        ),
        check_daily_volume(
            "devices", inputs.events, "event_day", "idfv", run_date, min_device_ratio
        ),
        check_min_groups(
            "apps with events all day",
            events_df,
            "app_name",
            min_apps,
            hours=has_min_hours,
        ),
        check_min_groups(
            "apps with spend",
            spend_df.withColumn("app", clean_app("app")),
            "app",
            min_apps,
        ),
    ]
    results_df = materialize(union_by_name(checks))
    enforce_checks(ws, results_df)
    return results_df


def run_date_readiness_checks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the pass/fail status of each upstream readiness check for the run date."""
    return check_gates(Workspace.scratch(spark, data_dir), run_date).select(
        "check", "valid"
    )


def source_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's readiness for every day that has a prior day as a baseline."""
    days = Period(add_days(FIRST_DAY, 1), add_days(RUN_DATE, 1))
    return check_sources(Workspace.scratch(spark, data_dir), RUN_DATE, days)


def hourly_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly coverage of events with a ``synthetic_id``, per app and day."""
    ws = Workspace.scratch(spark, data_dir)
    return check_hourly_coverage(ws, RUN_DATE, REPORTED.widen(after=1))


def install_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return install volume check results for every day that has a prior week as a baseline."""
    days = Period(add_days(FIRST_DAY, 7), RUN_DATE)
    return check_install_volume(Workspace.scratch(spark, data_dir), RUN_DATE, days)
