"""Approximate active device counts over any date range, using one sketch per app and day.

HyperLogLog sketches merge losslessly, and adding a device is idempotent. New and late-arriving
events can therefore be merged into the stored daily sketches without rereading historical events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.activity.events import filter_events_with_device
from cohortkit.functions.clock import day_of
from cohortkit.period import ALL_TIME, Period
from cohortkit.sources.arrivals import read_events_received
from cohortkit.sources.tables import Table
from cohortkit.sources.workspace import Workspace

# 2**14 registers: at most 16 KB per sketch, and a standard error below one percent.
SKETCH_PRECISION = 14
SPANS = {"daily_active": 1, "weekly_active": 7, "monthly_active": 30}


def add_to_sketches(
    table: Table, events: DataFrame, date_col: str = "event_day"
) -> Table:
    """Merge device IDs from the events into the stored sketch for each app and day."""
    sketches = (
        filter_events_with_device(events)
        .select(
            "app_name",
            day_of(date_col).alias("event_day"),
            F.xxhash64("idfv").alias("device"),
        )
        # Deduplicate first because Spark has no fast path for sketch aggregation.
        .distinct()
        .groupBy("app_name", "event_day")
        .agg(F.hll_sketch_agg("device", SKETCH_PRECISION).alias("sketch"))
    )
    if table.exists():
        sketches = (
            sketches.unionByName(table.read())
            .groupBy("app_name", "event_day")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
        )
    return table.overwrite(sketches)


def trailing_estimates(sketches: DataFrame, **spans: int) -> DataFrame:
    """Estimate distinct devices over trailing windows ending on ``last_day``.

    ``spans`` maps output column names to window lengths in days. Returns one row for each app and
    day whose longest window contains a sketch.
    """
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(max(spans.values()) - 1)))
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("_later") < days, F.col("sketch")))
        )
        for days in spans.values()
    )
    return (
        sketches.withColumn("_later", day_offset)
        .groupBy("app_name", F.date_add("event_day", "_later").alias("last_day"))
        .agg(*(estimate.alias(name) for name, estimate in zip(spans, estimates)))
    )


def update_active_devices(ws: Workspace, received: Period) -> DataFrame:
    """Add events received in a period to the sketches and estimate active devices for all days."""
    sketches = add_to_sketches(
        ws.table("device_sketches"), read_events_received(ws, received)
    ).read()
    estimates = trailing_estimates(sketches, **SPANS).withColumnRenamed(
        "last_day", "event_day"
    )
    return estimates.filter(F.col("daily_active") > 0)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active devices for each app and day with activity."""
    return update_active_devices(Workspace.scratch(spark, data_dir), ALL_TIME)
