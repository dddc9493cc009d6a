"""Exact daily, monthly and retained device counts from bitmaps, without rescanning old events.

``device_numbers`` assigns each device of an app a dense integer ID. ``daily_bitmaps`` stores an
active bit and a payer bit per ID, in buckets of 32,768 IDs, and ``monthly_bitmaps`` stores the
monthly union of the active bits. Bits are only ever set, so late, duplicate and out-of-order
events are safe.

No first-seen date is stored, since a late event could invalidate it. A device is new on a day if
no earlier bitmap contains it. Monthly bitmaps are used in place of daily ones for older history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.activity.events import PAYMENT_EVENTS
from cohortkit.functions.columns import alias_columns, null_to_zero
from cohortkit.operators.calendar import day_window, fill_missing_days
from cohortkit.operators.joins import union_by_name
from cohortkit.operators.key_filters import prefilter_by_keys
from cohortkit.operators.order_statistics import with_running_totals
from cohortkit.period import Period, add_days
from cohortkit.session import get_shuffle_parallelism, run_concurrently
from cohortkit.sources.arrivals import read_events_since
from cohortkit.sources.scratch import materialize
from cohortkit.sources.tables import Progress, Table, month_partition_filter
from cohortkit.sources.workspace import Workspace

NUMBERS_TABLE = "device_numbers"
_DEVICE_KEY = ["app_name", "idfv"]
_BUCKET_KEY = ["app_name", "bucket"]


def daily_bitmaps(ws: Workspace) -> Table:
    """Return the daily bitmap table. Its progress is a high watermark on event arrival time."""
    return ws.table("daily_bitmaps", month_of="event_day")


def monthly_bitmaps(ws: Workspace) -> Table:
    return ws.table("monthly_bitmaps", month_of="event_day")


def update_activity_bitmaps(ws: Workspace) -> None:
    """Update the bitmaps with all events received since the last run, regardless of event time."""
    watermark = daily_bitmaps(ws).progress()
    is_payment = F.col("event_name").isin(*PAYMENT_EVENTS)
    max_received_at = F.max("received_at")
    device_days = materialize(
        read_events_since(ws, "received_at", watermark)
        .groupBy(*_DEVICE_KEY, "event_day")
        .agg(*alias_columns(paid=F.max(is_payment), received_at=max_received_at))
    )
    device_numbers, (new_watermark,) = run_concurrently(
        ws.spark,
        lambda: _assign_device_numbers(ws, device_days),
        device_days.agg(max_received_at.cast("string")).first,
    )
    # Events without a device set no bit, but still produce a row for their app.
    bit_position = F.bitmap_bit_position("number")
    new_bitmaps = materialize(
        device_days.join(device_numbers, _DEVICE_KEY, "left")
        .groupBy(
            "app_name",
            null_to_zero(F.bitmap_bucket_number("number")).alias("bucket"),
            "event_day",
        )
        .agg(
            F.bitmap_construct_agg(bit_position).alias("active"),
            F.bitmap_construct_agg(F.when(F.col("paid"), bit_position)).alias("payers"),
        )
    )
    by_month = new_bitmaps.drop("payers").withColumn(
        "event_day", F.trunc("event_day", "month")
    )
    _merge_bitmaps(monthly_bitmaps(ws), by_month)
    _merge_bitmaps(daily_bitmaps(ws), new_bitmaps, progress=new_watermark or watermark)


def _assign_device_numbers(ws: Workspace, device_days: DataFrame) -> DataFrame:
    """Return device numbers, assigning new ones in app and first-day order for bitmap locality."""
    table = ws.table(NUMBERS_TABLE)
    new_devices = (
        device_days.dropna(subset="idfv")
        .groupBy(*_DEVICE_KEY)
        .agg(F.min("event_day").alias("day"))
    )
    if table_existed := table.exists():
        new_devices = new_devices.join(
            prefilter_by_keys(table.read(), device_days, "idfv"),
            _DEVICE_KEY,
            "left_anti",
        )
    offset = table.progress() or 0
    ranked = with_running_totals(
        new_devices, [], ["app_name", "day", "idfv"], n=F.lit(1)
    )
    table.append(
        ranked.select(*_DEVICE_KEY, (F.col("n") + offset).alias("number")),
        offset + new_devices.count(),
    )
    return (
        prefilter_by_keys(table.read(), device_days, "idfv")
        if table_existed
        else table.read()
    )


def _merge_bitmaps(table: Table, bitmaps: DataFrame, progress: Progress = None) -> None:
    merge_keys = [*_BUCKET_KEY, "event_day"]
    affected_partitions = table.partitions_of(bitmaps)
    or_aggs = (
        F.bitmap_or_agg(name).alias(name) for name in bitmaps.drop(*merge_keys).columns
    )
    merged = (
        table.read_like(bitmaps, affected_partitions)
        .unionByName(bitmaps)
        .groupBy(*merge_keys)
        .agg(*or_aggs)
    )
    table.replace(merged, affected_partitions, progress)


def activity_counts(
    ws: Workspace, days: Period, trailing_days: int, retention_days: Sequence[int]
) -> DataFrame:
    """Count ``active``, ``trailing_active`` and paying devices, and ``installs``, per app and day.

    ``dayN_retained`` counts the active devices that were new N days earlier. Each bucket of 32,768
    devices is counted independently, so large apps are distributed across tasks.
    """
    ages = sorted({1, *retention_days, *(n + 1 for n in retention_days)})
    daily_period = Period(
        add_days(days.first, -max(trailing_days, *ages)).replace(day=1), days.last
    )
    prior_months = monthly_bitmaps(ws).read(
        month_partition_filter(Period(last=add_days(daily_period.first, -1)))
    )
    history = prior_months.groupBy(*_BUCKET_KEY).agg(
        *alias_columns(
            event_day=F.lit(add_days(daily_period.first, -1)),
            active=F.bitmap_or_agg("active"),
        )
    )
    # Include zero-count rows for apps first seen after the requested period.
    placeholders = (
        monthly_bitmaps(ws)
        .read(month_partition_filter(Period(days.last)))
        .select("app_name")
        .distinct()
    )
    placeholders = placeholders.withColumns(
        {"bucket": F.lit(-1), "event_day": F.lit(days.last)}
    )
    recent = (
        daily_bitmaps(ws)
        .read(month_partition_filter(daily_period))
        .filter(daily_period.covers("event_day"))
    )
    bitmaps = union_by_name([history, recent, placeholders]).repartition(
        get_shuffle_parallelism(ws.spark), *_BUCKET_KEY
    )

    def union_over_window(start: int, end: int) -> Column:
        return F.bitmap_or_agg("active").over(
            day_window(_BUCKET_KEY, "event_day", start, end)
        )

    # Bitmap OR is only available as an aggregate, so explode each day into two rows: one for its
    # active devices and one for those seen at least ``age`` days earlier. The cardinality of their
    # union minus that of the second is the number of active devices less than ``age`` days old.
    seen_bitmaps = {
        f"known_{age}": union_over_window(Window.unboundedPreceding, -age)
        for age in ages
    }
    exploded = (
        fill_missing_days(bitmaps, _BUCKET_KEY, "event_day", days)
        .withColumns(
            {**seen_bitmaps, "trailing_active": union_over_window(1 - trailing_days, 0)}
        )
        .filter(days.covers("event_day"))
        .withColumn("is_own", F.explode(F.lit([True, False])))
    )

    def count_bits(name: str) -> Column:
        return null_to_zero(F.max(F.bitmap_count(name)))

    def count_newer_than(age: int) -> Column:
        bitmap = F.when(F.col("is_own"), F.col("active")).otherwise(
            F.col(f"known_{age}")
        )
        return F.bitmap_count(F.bitmap_or_agg(bitmap)) - count_bits(f"known_{age}")

    counts = {
        **{name: count_bits(name) for name in ("active", "trailing_active", "payers")},
        "installs": count_newer_than(1),
        **{
            f"day{n}_retained": count_newer_than(n + 1) - count_newer_than(n)
            for n in retention_days
        },
    }
    return (
        exploded.groupBy(*_BUCKET_KEY, "event_day")
        .agg(*alias_columns(**counts))
        .groupBy("app_name", "event_day")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
