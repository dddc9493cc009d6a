"""Sessionize events per key using an inactivity gap."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.clock import add_seconds, seconds_between, time_bucket
from cohortkit.functions.columns import flag

# An aggregate function that can be reapplied to its partial results: F.min, F.max or F.sum.
Reducer = Callable[[str], Column]
# Maps each column name to its aggregate function.
Measures = Mapping[str, Reducer]


def build_aggregations(measures: Measures) -> list[Column]:
    return [reducer(name).alias(name) for name, reducer in measures.items()]


def sessionize(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    gap_seconds: int,
    measures: Measures,
) -> DataFrame:
    """Return one row per session, with ``start_ts``, ``end_ts``, ``duration_s`` and the measures.

    A gap longer than ``gap_seconds`` ends a session; a gap of exactly that length does not.

    Spark would sort all events to compute the min or max of a string. To avoid this, such columns
    are first used as extra grouping keys, giving one span per time bucket and distinct value, and
    are aggregated when the spans are merged.
    """
    dtypes = dict(events.dtypes)
    string_cols = [
        c for c in measures if dtypes[c] == "string" and measures[c] in (F.min, F.max)
    ]
    span_measures = {
        name: reducer for name, reducer in measures.items() if name not in string_cols
    }
    spans = aggregate_event_spans(
        events, [*keys, *string_cols], time_col, gap_seconds, span_measures
    )
    return merge_spans(spans, keys, gap_seconds, measures)


def aggregate_event_spans(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    gap_seconds: int,
    measures: Measures,
) -> DataFrame:
    """Pre-aggregate events into one span per key and time bucket of ``gap_seconds``.

    Events in a bucket always belong to the same session, so this is lossless. Rows are combined
    map-side before the shuffle, and even the hottest key yields at most one row per bucket.
    """
    return (
        events.groupBy(*keys, time_bucket(time_col, gap_seconds).alias("_slot"))
        .agg(
            F.min(time_col).alias("start_ts"),
            F.max(time_col).alias("end_ts"),
            *build_aggregations(measures)
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, keys: list[str], gap_seconds: int, measures: Measures
) -> DataFrame:
    """Merge each key's spans into sessions if they overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", flag(F.col("start_ts") > add_seconds(prev_max_end, gap_seconds))
        )
        .withColumn("_session", F.sum("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(*build_aggregations({"start_ts": F.min, "end_ts": F.max, **measures}))
        .withColumn("duration_s", seconds_between("start_ts", "end_ts"))
        .select(*keys, "start_ts", "end_ts", "duration_s", *measures)
    )
