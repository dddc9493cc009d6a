"""Device attribution and net revenue for tournament entries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.events import filter_events_with_device
from cohortkit.functions.clock import (
    HOUR,
    day_of,
    time_bucket,
    to_app_time,
    timestamp_literal,
)
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import FINE_MONEY, money
from cohortkit.operators.asof import asof_join
from cohortkit.operators.joins import salted_join, union_by_name
from cohortkit.operators.key_filters import prefilter_by_keys
from cohortkit.operators.merge import KEY_SHARD, merge_latest, with_key_shard
from cohortkit.operators.ranking import latest_per_key
from cohortkit.period import ALL_TIME, RUN_DATE, Period, add_days
from cohortkit.revenue.ledger import is_entry, is_winnings, winnings, with_channel
from cohortkit.sources.arrivals import read_events_since
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

ENTRIES_TABLE = "entry_device_asof"
REVENUE_TABLE = "entry_net_revenue"
SIGHTINGS_TABLE = "last_sightings"
SIGHTING_SHARDS = 16
# Lookback windows for daily runs, to pick up late-arriving ledger rows and events.
ENTRY_LOOK_BACK_DAYS = 3
REVENUE_LOOK_BACK_DAYS = 7

_DEVICE_COLUMNS = ["idfv", "platform", "country"]
_ORDER_COLUMNS = ["event_time", "event_id"]


def _extract_sightings(events: DataFrame) -> DataFrame:
    return (
        filter_events_with_device(events)
        .dropna(subset="user_id")
        .select("user_id", *_ORDER_COLUMNS, *_DEVICE_COLUMNS)
    )


def compact_sightings(sightings: DataFrame) -> DataFrame:
    """Drop redundant sightings without changing which device an as-of join matches.

    For a user-hour with one device, only the earliest timestamp is needed. User-hours with
    multiple devices keep all their rows, which win ties against the aggregated rows because
    those have a null ``event_id``.
    """
    hour = time_bucket("event_time", HOUR)
    by_hour = sightings.groupBy("user_id", hour.alias("hour"), *_DEVICE_COLUMNS)
    first_sightings = materialize(by_hour.agg(F.min("event_time").alias("event_time")))
    multi_device_hours = (
        first_sightings.groupBy(F.xxhash64("user_id", "hour").alias("stay"))
        .count()
        .filter("count > 1")
    )
    keyed_sightings = sightings.withColumn("stay", F.xxhash64("user_id", hour))
    return union_by_name(
        [
            prefilter_by_keys(keyed_sightings, materialize(multi_device_hours), "stay"),
            first_sightings,
        ]
    ).select(*sightings.columns)


def load_sightings_since(ws: Workspace, start_date: date) -> DataFrame:
    """Load device sightings from ``start_date`` on, plus each active user's latest prior one.

    The prior sightings are stored in ``last_sightings``. Each run advances that table to its
    start date and upserts late-arriving events, so only the first run and runs for an earlier
    date need a full scan of the events.
    """
    table = ws.table(SIGHTINGS_TABLE, KEY_SHARD)
    is_before_start = F.col("event_time") < timestamp_literal(start_date)
    state = table.progress() or {}
    arrival_cutoff = ws.inputs.arrived_before or date.max
    if state.get("before", "") > str(start_date) or (state.get("reached") or "") >= str(
        arrival_cutoff
    ):
        return _extract_sightings(ws.inputs.events)

    new_events = read_events_since(ws, "received_at", state.get("reached"))
    watermark = new_events.agg(F.max("received_at").cast("string")).first()[
        0
    ] or state.get("reached")
    if state:
        new_events = new_events.union(
            read_events_since(ws, "event_time", state["before"])
        )
    updates = latest_per_key(
        _extract_sightings(new_events).filter(is_before_start),
        ["user_id"],
        _ORDER_COLUMNS,
    )
    updates = materialize(with_key_shard(updates, ["user_id"], SIGHTING_SHARDS))
    affected_partitions = table.partitions_of(updates)
    merged = merge_latest(
        table.read_like(updates, affected_partitions),
        updates,
        ["user_id"],
        _ORDER_COLUMNS,
    )
    table.replace(
        merged, affected_partitions, {"before": str(start_date), "reached": watermark}
    )

    recent_transactions = ws.inputs.ledger.filter(
        Period(add_days(start_date, -1)).covers("trans_date")
    )
    prior_sightings = prefilter_by_keys(
        table.read(),
        materialize(recent_transactions.select("user_id").distinct()),
        "user_id",
    )
    return _extract_sightings(read_events_since(ws, "event_time", start_date)).union(
        prior_sightings.drop(KEY_SHARD)
    )


def entries_with_device(
    inputs: Inputs, days: Period = ALL_TIME, sightings: DataFrame | None = None
) -> DataFrame:
    """Attribute each entry in the period to its user's latest device as of the entry time.

    Ledger timestamps are converted to app time before the join. Entries from users with no
    prior app activity are dropped. If given, ``sightings`` is used instead of reading all events.
    """
    entry_transactions = inputs.ledger.filter(
        is_entry() & days.widen(1, 1).covers("trans_date")
    )
    entries = with_channel(entry_transactions, inputs.clients).select(
        "int_trans_id",
        "user_id",
        *alias_columns(
            tournament_id=F.col("product_id"),
            entry_time=to_app_time("trans_date"),
            cef=money(-F.col("amount")),
        ),
        "channel",
    )
    period_entries = entries.filter(days.covers("entry_time"))
    all_sightings = (
        _extract_sightings(inputs.events) if sightings is None else sightings
    )
    candidate_sightings = all_sightings.filter(days.covers("event_time"))
    if days.first:
        prior_sightings = all_sightings.filter(
            F.col("event_time") < timestamp_literal(days.first)
        )
        candidate_sightings = candidate_sightings.union(
            latest_per_key(prior_sightings, ["user_id"], _ORDER_COLUMNS)
        )
    matched = asof_join(
        period_entries,
        compact_sightings(candidate_sightings),
        ["user_id"],
        "entry_time",
        "event_time",
    )
    return filter_events_with_device(matched).drop("event_time", "event_id")


def compute_net_revenue(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute net revenue (fee minus average prize) for each entry in a paid-out tournament."""
    tournaments = (
        ledger.filter(is_entry() | is_winnings())
        .groupBy(F.col("product_id").alias("tournament_id"))
        .agg(
            *alias_columns(
                total_entries=F.count_if(is_entry()),
                total_winnings=winnings(),
                close_time=to_app_time(
                    F.max(F.when(is_winnings(), F.col("trans_date")))
                ),
            )
        )
        .dropna(subset=["tournament_id", "close_time"])
        .withColumn("average_prize", F.try_divide("total_winnings", "total_entries"))
    )
    entry_counts = tournaments.withColumnRenamed("total_entries", "count")
    return salted_join(
        entries, tournaments, ["tournament_id"], sizes=entry_counts
    ).select(
        "int_trans_id",
        "user_id",
        "tournament_id",
        "idfv",
        "channel",
        "cef",
        "total_entries",
        "total_winnings",
        "close_time",
        (F.col("cef") - F.col("average_prize")).cast(FINE_MONEY).alias("entry_nar"),
    )


def current_entries(ws: Workspace, days: Period = ALL_TIME) -> DataFrame:
    entries = ws.table(ENTRIES_TABLE).read_or(
        lambda: entries_with_device(ws.inputs, days)
    )
    return entries.filter(days.covers("entry_time"))


def current_net_revenue(ws: Workspace) -> DataFrame:
    return ws.table(REVENUE_TABLE).read_or(
        lambda: compute_net_revenue(current_entries(ws), ws.inputs.ledger)
    )


def update_entries(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute device attribution, by default starting three days before the run date."""
    days = days or Period(add_days(run_date, -ENTRY_LOOK_BACK_DAYS))
    sightings = load_sightings_since(ws, days.first) if days.first else None
    entries = entries_with_device(ws.inputs, days, sightings)
    entries = entries.withColumn("entry_day", day_of("entry_time"))
    return (
        ws.table(ENTRIES_TABLE, "entry_day")
        .replace_days(entries, "entry_day", days)
        .read()
    )


def update_net_revenue(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute net revenue by close date, by default starting a week before the run date."""
    days = days or Period(add_days(run_date, -REVENUE_LOOK_BACK_DAYS))
    entries = current_entries(ws)
    ledger = ws.inputs.ledger
    if days != ALL_TIME:
        # Materialize the few recently paid-out IDs so Spark knows the size and can broadcast them.
        payouts = ledger.filter(is_winnings() & days.widen(1, 1).covers("trans_date"))
        paid_out_ids = materialize(payouts.select("product_id").distinct())
        ledger = ledger.join(paid_out_ids, "product_id", "left_semi")
        entries = entries.join(
            paid_out_ids.toDF("tournament_id"), "tournament_id", "left_semi"
        )
    revenue = compute_net_revenue(entries, ledger).withColumn(
        "close_day", day_of("close_time")
    )
    return (
        ws.table(REVENUE_TABLE, "close_day")
        .replace_days(revenue, "close_day", days)
        .read()
    )


def entry_device_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its user's latest device as of the entry time."""
    return update_entries(Workspace.scratch(spark, data_dir), RUN_DATE, ALL_TIME).drop(
        "entry_day"
    )


def entry_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue for each device-attributed entry in a paid-out tournament."""
    ws = Workspace.scratch(spark, data_dir)
    return update_net_revenue(ws, RUN_DATE, ALL_TIME).drop("close_day")
