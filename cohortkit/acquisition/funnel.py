"""Install classification, the install-to-payer conversion funnel, and retention by network."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.acquisition.attribution import current_attribution
from cohortkit.activity.events import device_users, get_events_near_time
from cohortkit.activity.logins import app_registrations
from cohortkit.functions.clock import day_of, days_between
from cohortkit.functions.columns import holds, alias_columns
from cohortkit.functions.numbers import money_total, total
from cohortkit.operators.cohorts import with_age
from cohortkit.operators.joins import salted_join, union_by_name
from cohortkit.operators.ranking import first_per_key
from cohortkit.period import RUN_DATE
from cohortkit.quality.probes import enforce_checks, check_day_present
from cohortkit.revenue.ledger import (
    fees,
    is_deposit,
    is_entry,
    ledger_day,
    compute_margins,
)
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

FIRST_DEPOSIT_HORIZONS = (0, 7, 30)
FEE_HORIZON = 30
RETENTION_HORIZONS = (1, 2, 3, 7, 14, 30, 60, 90, 180)
VALUE_HORIZONS = (0, 1, 3, 7, 14, 30, 60, 90, 180, 360, 720, 1080)

_COHORT_KEY = ["network", "install_day"]


def get_first_devices(device_user_pairs: DataFrame) -> DataFrame:
    """Return each user's first-seen ``idfv``, given the output of :func:`device_users`."""
    logged_in = device_user_pairs.dropna(subset=["user_id"])
    return first_per_key(logged_in, ["user_id"], ["first_seen", "idfv"]).select(
        "user_id", "idfv"
    )


def classify_installs(inputs: Inputs, device_user_pairs: DataFrame) -> DataFrame:
    """Classify each device as 'Legacy' if its first user registered outside an app, else 'New'."""
    registrations = app_registrations(inputs.users, inputs.logins)
    confirmed_users = (
        get_events_near_time(inputs.events, registrations, "activity_date")
        .select("user_id")
        .distinct()
    )
    legacy_users = inputs.users.join(confirmed_users, "user_id", "left_anti")
    users = (
        get_first_devices(device_user_pairs)
        .withColumnRenamed("idfv", "first_device")
        .join(
            legacy_users.select("user_id", F.lit("Legacy").alias("install_type")),
            "user_id",
            "left",
        )
    )
    is_anonymous = F.col("user_id").isNull()
    first_users = first_per_key(
        device_user_pairs, ["idfv"], [is_anonymous, "first_seen", "user_id"]
    )
    return salted_join(first_users, users, ["user_id"], "left").select(
        "idfv",
        *alias_columns(
            first_user_id=F.col("user_id"),
            first_login=F.when(~is_anonymous, F.col("first_seen")),
            install_type=F.coalesce("install_type", F.lit("New")),
            is_first_device=holds(F.col("first_device") == F.col("idfv")),
        ),
    )


def installs_and_registrants(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return attributed devices with ``is_legacy``, and users first seen on a new install."""
    device_user_pairs = materialize(device_users(ws.inputs.events))
    devices = materialize(
        current_attribution(ws)
        .join(classify_installs(ws.inputs, device_user_pairs), "idfv", "left")
        .select(
            "idfv",
            *_COHORT_KEY,
            holds(F.col("install_type") == "Legacy").alias("is_legacy"),
        )
    )
    registrants = (
        salted_join(
            get_first_devices(device_user_pairs),
            devices.filter("NOT is_legacy"),
            ["idfv"],
        )
        .join(ws.inputs.users, "user_id")
        .select("user_id", *_COHORT_KEY, day_of("real_money_date").alias("deposit_day"))
    )
    return devices, registrants


def funnel(
    devices: DataFrame, registrants: DataFrame, games: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Aggregate the metrics for each funnel stage by network and install day."""
    daily_totals = (
        ledger.filter(is_entry() | is_deposit())
        .groupBy("user_id", ledger_day())
        .agg(
            *alias_columns(
                entries=F.count_if(is_entry()),
                cef=fees(),
                deposits=F.count_if(is_deposit()),
            )
        )
    )
    finished_games = games.groupBy("user_id").agg(F.count("finish_time").alias("games"))
    in_horizon = F.col("age").between(0, FEE_HORIZON)
    user_totals = (
        with_age(registrants, daily_totals, "user_id", "install_day", "event_day")
        .groupBy(*registrants.columns)
        .agg(
            *alias_columns(
                entries=total("entries", in_horizon),
                cef=total("cef", in_horizon),
                deposits=total("deposits"),
            )
        )
        .join(finished_games, "user_id", "left")
    )
    days_to_deposit = days_between("install_day", "deposit_day")
    stage_aggs = {
        "installs": F.count("idfv"),
        "installs_legacy": F.count_if("is_legacy"),
        "installs_new": F.count_if(~F.col("is_legacy")),
        "registrations": F.count("user_id"),
        "p1_players": F.count_if(F.col("games") >= 1),
        "p2_players": F.count_if(F.col("games") >= 2),
        "ftds": F.count("deposit_day"),
        **{
            f"ftds_d{n}": F.count_if(days_to_deposit.between(0, n))
            for n in FIRST_DEPOSIT_HORIZONS
        },
        "second_depositors": F.count_if(F.col("deposits") >= 2),
        f"umps_d{FEE_HORIZON}": F.count_if(F.col("entries") > 0),
        f"cef_d{FEE_HORIZON}": money_total("cef"),
    }
    return (
        union_by_name([devices, user_totals])
        .groupBy(*_COHORT_KEY)
        .agg(*alias_columns(**stage_aggs))
    )


def retention_by_network(
    registrants: DataFrame,
    games: DataFrame,
    ledger: DataFrame,
    run_date: date,
    horizons: Sequence[int] = RETENTION_HORIZONS,
) -> DataFrame:
    """Compute day-N player and payer retention counts per network and horizon.

    Players are retained if they played N days after install, and payers if they made an entry
    N days after their first deposit. Only users who reached day N by the run date are counted.
    """
    horizon = F.col("horizon")

    def flag_eligible(df: DataFrame, start_col: str, flag_name: str) -> DataFrame:
        is_eligible = days_between(start_col, F.lit(run_date)) >= horizon
        return df.select("network", "horizon", is_eligible.alias(flag_name))

    def get_retained_users(
        activity: DataFrame, time_col: str, start_col: str
    ) -> DataFrame:
        active_days = activity.select(
            "user_id", day_of(time_col).alias("day")
        ).distinct()
        activity_by_age = with_age(
            registrants, active_days, "user_id", start_col, "day"
        )
        return activity_by_age.withColumnRenamed("age", "horizon").filter(
            horizon.isin(*horizons)
        )

    user_horizons = registrants.withColumn("horizon", F.explode(F.lit(list(horizons))))
    entries = ledger.filter(is_entry())
    flags = union_by_name(
        [
            flag_eligible(user_horizons, "install_day", "players_eligible"),
            flag_eligible(
                get_retained_users(games, "start_time", "install_day"),
                "install_day",
                "players_retained",
            ),
            flag_eligible(user_horizons, "deposit_day", "payers_eligible"),
            flag_eligible(
                get_retained_users(entries, "trans_date", "deposit_day"),
                "deposit_day",
                "payers_retained",
            ),
        ]
    )
    counts = (
        F.count_if(name).alias(name)
        for name in flags.drop("network", "horizon").columns
    )
    return flags.groupBy("network", "horizon").agg(*counts)


def value_by_network(
    registrants: DataFrame,
    ledger: DataFrame,
    run_date: date,
    horizons: Sequence[int] = VALUE_HORIZONS,
) -> DataFrame:
    """Compute money players, fees and net revenue per network through day N after install.

    Only registrants who reached day N by the run date are counted. Net revenue is each
    day's fees multiplied by that day's overall margin.
    """
    daily_fees = (
        ledger.filter(is_entry())
        .groupBy("user_id", ledger_day())
        .agg(fees().alias("cef"))
        # Safe to broadcast: one row per calendar day, regardless of ledger size.
        .join(F.broadcast(compute_margins(ledger, [ledger_day()])), "event_day")
    )
    in_horizon = F.col("age").between(0, F.col("horizon"))
    user_totals = (
        with_age(registrants, daily_fees, "user_id", "install_day", "event_day")
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .filter(days_between("install_day", F.lit(run_date)) >= F.col("horizon"))
        .groupBy("user_id", "network", "horizon")
        .agg(
            *alias_columns(
                entered=F.max(in_horizon),
                cef=money_total("cef", in_horizon),
                nar=total(F.col("cef") * F.col("margin"), in_horizon),
            )
        )
    )
    return user_totals.groupBy("network", "horizon").agg(
        *alias_columns(
            registrants=F.count("*"),
            umps=F.count_if("entered"),
            cef=money_total("cef"),
            nar=F.sum("nar"),
        )
    )


def update_funnel(ws: Workspace, run_date: date) -> DataFrame:
    """Rebuild the acquisition funnel and check that it has rows for the run date."""
    funnel_metrics = funnel(
        *installs_and_registrants(ws), ws.inputs.games, ws.inputs.ledger
    )
    stored = ws.table("acquisition_funnel").overwrite(funnel_metrics).read()
    enforce_checks(ws, check_day_present("funnel", stored, "install_day", run_date))
    return stored


def update_value_curve(ws: Workspace, run_date: date) -> DataFrame:
    """Rebuild the table of cumulative registrant value per network and horizon."""
    _, registrants = installs_and_registrants(ws)
    value_curve = value_by_network(registrants, ws.inputs.ledger, run_date)
    return ws.table("acquisition_value_curve").overwrite(value_curve).read()


def install_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first user and install type ('New' or 'Legacy')."""
    inputs = Inputs(spark, data_dir)
    return classify_installs(inputs, materialize(device_users(inputs.events)))


def acquisition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return install, registration, game, deposit and fee metrics per network and install day."""
    return update_funnel(Workspace.scratch(spark, data_dir), RUN_DATE)


def acquisition_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return player and payer retention per network and horizon."""
    ws = Workspace.scratch(spark, data_dir)
    _, registrants = installs_and_registrants(ws)
    return retention_by_network(
        materialize(registrants), ws.inputs.games, ws.inputs.ledger, run_date
    )


def acquisition_value_curve(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return cumulative fees and net revenue from registrants per network and horizon."""
    return update_value_curve(Workspace.scratch(spark, data_dir), run_date)
