"""As-of joins and point-in-time aggregates of facts for each probe row's key and timestamp."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortkit.functions.clock import HOUR, time_bucket
from cohortkit.functions.numbers import total
from cohortkit.operators.joins import HOT_KEY_ROWS, salted_join, union_by_name
from cohortkit.operators.sessions import Measures, build_aggregations
from cohortkit.sources.scratch import materialize


def join_running_aggregates(
    probes: DataFrame,
    facts: DataFrame,
    keys: list[str],
    probe_time: str,
    fact_time: str,
    measures: Measures,
    strict: bool = False,
    forward: bool = False,
    bucket_seconds: int = HOUR,
    crowded_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add each measure to every probe row, aggregated over its key's facts up to its timestamp.

    A measure is null if no facts match. ``strict`` excludes facts at the exact probe timestamp,
    and ``forward`` aggregates facts from that timestamp onward instead.

    To avoid a range join, probes and facts are unioned and sorted within short time buckets.
    Each bucket is seeded with a carry-in row that aggregates all preceding buckets. This spreads
    a hot key across buckets; only its one-row-per-bucket summary is processed in a single task.

    A bucket with more than ``crowded_rows`` rows is pre-aggregated to one fact and one probe per
    timestamp and split into one-second buckets. There is at most one such hot bucket per
    ``crowded_rows`` rows, and usually none.
    """
    bucket_keys = [*keys, "_slot"]
    time_keys = [*keys, "_time"]
    output_cols = [*probes.columns, *measures]

    def bucket_expr(seconds: int) -> Column:
        return time_bucket("_time", seconds) * (-seconds if forward else seconds)

    def to_timeline(df: DataFrame, time_col: str, is_probe: bool) -> DataFrame:
        tagged = df.withColumns({"_time": F.col(time_col), "_probe": F.lit(is_probe)})
        return tagged.withColumn("_slot", bucket_expr(bucket_seconds))

    def summarize_buckets(timeline: DataFrame) -> DataFrame:
        stats = [F.count("*").alias("_rows"), F.max("_probe").alias("_probed")]
        return materialize(
            timeline.groupBy(*bucket_keys).agg(*stats, *build_aggregations(measures))
        )

    def evaluate_probes(timeline: DataFrame, buckets: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy("_slot")
        preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_in = (
            _apply_window_measures(buckets, measures, preceding)
            .filter("_probed")
            .select(*bucket_keys, *measures)
        )
        carry_in_first = F.col("_probe").isNotNull()
        time_order = F.desc("_time") if forward else F.asc("_time")
        tie_breaker = F.desc("_probe") if strict else F.asc("_probe")
        running_window = (
            Window.partitionBy(*bucket_keys)
            .orderBy(carry_in_first, time_order, tie_breaker)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return _apply_window_measures(
            union_by_name([timeline, carry_in]), measures, running_window
        ).filter("_probe")

    fact_rows = to_timeline(facts.dropna(subset=[*keys, fact_time]), fact_time, False)
    probe_rows = to_timeline(probes, probe_time, True)
    timeline = union_by_name(
        [fact_rows.select(*time_keys, "_slot", "_probe", *measures), probe_rows]
    )
    buckets = summarize_buckets(timeline)
    hot_buckets = F.broadcast(
        buckets.filter(F.col("_rows") > crowded_rows).select(*bucket_keys).dropna()
    )
    if hot_buckets.isEmpty():
        return evaluate_probes(timeline, buckets).select(*output_cols)

    # Materialize to keep row IDs stable; they let the salted join distribute identical probes.
    timeline = materialize(
        timeline.withColumn("_number", F.monotonically_increasing_id())
    )
    regular, skewed = (
        timeline.join(hot_buckets, bucket_keys, how)
        for how in ("left_anti", "left_semi")
    )
    per_timestamp = skewed.groupBy(*time_keys, "_probe").agg(
        *build_aggregations(measures)
    )
    reduced = materialize(
        union_by_name([regular, per_timestamp.withColumn("_slot", bucket_expr(1))])
    )
    results = materialize(evaluate_probes(reduced, summarize_buckets(reduced)))
    is_preaggregated = F.col("_number").isNull()
    lookup = results.filter(is_preaggregated).select(*time_keys, *measures)
    skewed_results = salted_join(
        skewed.filter("_probe").drop(*measures), lookup, time_keys
    )
    return union_by_name([results.filter(~is_preaggregated), skewed_results]).select(
        *output_cols
    )


def _apply_window_measures(
    df: DataFrame, measures: Measures, window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {name: reducer(name).over(window) for name, reducer in measures.items()}
    )


def with_interval_totals(
    spans: DataFrame,
    facts: DataFrame,
    keys: list[str],
    time_col: str,
    sum_cols: list[str],
) -> DataFrame:
    """Add to each span the sums of its key's facts between ``begin`` and ``end``, inclusive.

    Spans must be distinct. Each sum is the running total at ``end`` minus the total just before
    ``begin``, so overlapping spans cause no join fan-out. Spans with no facts get 0.
    """
    before_begin = F.col("begin") - F.expr("INTERVAL 1 MICROSECOND")
    probes = spans.withColumn("_sign", F.explode(F.lit([-1, 1])))
    probes = probes.withColumn(
        "_at", F.when(F.col("_sign") > 0, F.col("end")).otherwise(before_begin)
    )
    running_totals = join_running_aggregates(
        probes, facts, keys, "_at", time_col, dict.fromkeys(sum_cols, F.sum)
    )
    differences = (total(F.col("_sign") * F.col(name)).alias(name) for name in sum_cols)
    return running_totals.groupBy(*spans.columns).agg(*differences)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The right columns all come from one row, or are all null if there is no match. Timestamp ties
    go to the greatest row, comparing the remaining columns in order, so put the tie-breaker first.
    """
    value_cols = [name for name in right.columns if name not in (*keys, right_time)]
    facts = right.withColumn("_match", F.struct(right_time, *value_cols))
    matched = join_running_aggregates(
        left, facts, keys, left_time, right_time, {"_match": F.max}, strict
    )
    return matched.select(*left.columns, "_match.*")
