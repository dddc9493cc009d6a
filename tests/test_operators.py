"""Compare generic operators with brute-force results on small random data with ties and nulls."""

import random
import statistics
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.asof import asof_join, join_running_aggregates
from cohortkit.operators.calendar import count_active_members, fill_missing_days
from cohortkit.operators.components import connected_components
from cohortkit.operators.joins import salted_join, span_join, with_group_totals
from cohortkit.operators.merge import merge_latest, upsert
from cohortkit.operators.order_statistics import (
    with_row_number,
    quantiles,
    with_running_totals,
)
from cohortkit.operators.sessions import sessionize
from cohortkit.operators.statistics import (
    bootstrap_mean,
    histograms,
    summary_statistics,
)
from cohortkit.period import Period, add_days
from cohortkit.session import default_setting
from tests.support import at, on, collect_sorted_rows

# The night of the Pacific DST transition, when clocks skip from 02:00 to 03:00.
START = at("2024-03-09 22:00")


def minutes_after_start(minutes: float):
    return START + timedelta(minutes=minutes)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles are not merged into one task."""
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.mark.parametrize("gap_seconds", [900, 1234, 7200])
def test_sessionize_splits_only_when_gap_exceeds_threshold(spark, gap_seconds):
    rng = random.Random(gap_seconds)
    gap = timedelta(seconds=gap_seconds)
    epsilon = timedelta(microseconds=1)
    events, expected = [], []
    for key in "ab":
        sessions = [[START]]
        for step in rng.choices(
            [timedelta(), gap / 3, gap - epsilon, gap, gap + epsilon], k=150
        ):
            ts = sessions[-1][-1] + step
            sessions += [[]] if step > gap else []
            sessions[-1].append(ts)
        events += [(key, ts, 1) for session in sessions for ts in session]
        expected += [
            (key, session[0], session[-1], len(session)) for session in sessions
        ]
    rng.shuffle(events)
    df = spark.createDataFrame(events, "key string, time timestamp_ntz, n int")
    result_df = sessionize(df, ["key"], "time", gap_seconds, {"n": F.sum})
    assert collect_sorted_rows(result_df, "key", "start_ts", "end_ts", "n") == expected


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
def test_running_aggregates_sum_preceding_or_following_facts(spark, strict, forward):
    rng = random.Random(1)

    def make_random_rows(values):
        return [
            (
                rng.choice([1, 1, 2, None]),
                minutes_after_start(rng.randrange(30) * 20),
                n,
            )
            for n in values
        ]

    def is_in_window(fact_ts, probe_ts):
        return not strict if fact_ts == probe_ts else (fact_ts > probe_ts) == forward

    probes = [*make_random_rows(range(60)), (3, START, 60), (1, None, 61)]
    facts = make_random_rows(range(1, 50))
    expected = [
        (
            n,
            sum(
                v
                for k, t, v in facts
                if key and ts and k == key and is_in_window(t, ts)
            )
            or None,
        )
        for key, ts, n in probes
    ]
    result_df = join_running_aggregates(
        spark.createDataFrame(probes, "key int, asked timestamp_ntz, n int"),
        spark.createDataFrame(facts, "key int, time timestamp_ntz, value int"),
        ["key"],
        "asked",
        "time",
        {"value": F.sum},
        strict,
        forward,
        crowded_rows=5,
    )
    assert collect_sorted_rows(result_df, "n", "value") == expected


@pytest.mark.parametrize("forward", [False, True])
def test_running_aggregates_bucket_skewed_hour_by_second(spark, forward):
    timestamps = [
        minutes_after_start(-90),
        *(minutes_after_start(n / 150) for n in range(300)),
        minutes_after_start(90),
    ]
    df = spark.createDataFrame(
        [(1, ts, 1) for ts in timestamps], "key int, time timestamp_ntz, n int"
    )
    result_df = join_running_aggregates(
        df.drop("n").union(df.drop("n")),
        df,
        ["key"],
        "time",
        "time",
        {"n": F.sum},
        forward=forward,
        crowded_rows=10,
    )
    running_counts = enumerate(timestamps[::-1] if forward else timestamps, start=1)
    assert collect_sorted_rows(result_df, "time", "n") == sorted(
        [(ts, n) for n, ts in running_counts] * 2
    )


def test_row_numbers_are_consistent_for_small_and_skewed_groups(spark):
    group_sizes = {1: 40, 2: 3, None: 20}
    rows = [(key, n) for key, size in group_sizes.items() for n in range(1, size + 1)]
    df = spark.createDataFrame(rows[::-1], "key int, n int")
    actual = with_row_number(df, ["key"], ["n"], "number", hot_key_rows=10).collect()
    assert len(actual) == len(rows) and all(row.n == row.number for row in actual)


def test_bootstrap_bounds_depend_on_seed_not_partitioning(spark):
    values_df = spark.range(300).selectExpr("1 AS group", "id", "sqrt(id) AS value")

    def compute_bounds(df, seed):
        result_df = bootstrap_mean(
            df, ["group"], "id", "value", resamples=100, seed=seed
        )
        return collect_sorted_rows(result_df, "lower_bound", "upper_bound")

    assert (
        compute_bounds(values_df.coalesce(1), 0)
        == compute_bounds(values_df.repartition(7), 0)
        != compute_bounds(values_df, 1)
    )


def test_asof_join_takes_all_columns_from_one_row(spark):
    left = [
        (1, minutes_after_start(-1)),
        (1, minutes_after_start(0)),
        (1, minutes_after_start(99_999)),
    ]
    right = [
        (1, minutes_after_start(0), 1, "first"),
        (1, minutes_after_start(9), 3, None),
        (1, minutes_after_start(9), 2, "tied"),
    ]
    result_df = asof_join(
        spark.createDataFrame(left, "key int, asked timestamp_ntz"),
        spark.createDataFrame(
            right, "key int, time timestamp_ntz, id int, label string"
        ),
        ["key"],
        "asked",
        "time",
    )
    assert collect_sorted_rows(result_df, "id", "label") == [
        (None, None),
        (1, "first"),
        (3, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 50 + [2] * 12 + [3, 3, 4, None, None]
    fact_df = spark.createDataFrame(
        [(key, n % 20) for n, key in enumerate(keys)], "key int, n int"
    )
    labels = [(1, "a"), (1, "b"), (3, "c"), (5, "d"), (None, "e")]
    dim_df = spark.createDataFrame(labels, "key int, label string")
    result_df = salted_join(fact_df, dim_df, ["key"], how, hot_key_rows=10)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_hot_key_across_partitions(spark, many_tasks, hot_key):
    fact_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") >= 0, hot_key).cast("bigint")
    )
    dim_df = spark.range(10).toDF("key").hint("merge")
    joined_df = salted_join(fact_df, dim_df, ["key"], "left", hot_key_rows=100)
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert partition_sizes[-1][0] < 1500


def test_group_totals_are_added_to_every_row(spark):
    df = spark.createDataFrame(
        [(1, 2), (1, 2), (1, 5), (2, None)], "key int, value int"
    )
    result_df = with_group_totals(df, ["key"], most=F.max("value"))
    assert collect_sorted_rows(result_df) == [
        (1, 2, 5),
        (1, 2, 5),
        (1, 5, 5),
        (2, None, None),
    ]


def test_span_join_bounds_are_inclusive_across_days(spark):
    timestamps = [minutes_after_start(n) for n in (-1, 0, 1500, 3000, 3001)]
    fact_df = spark.createDataFrame(
        [(1, ts) for ts in timestamps], "key int, time timestamp_ntz"
    )
    spans_df = spark.createDataFrame(
        [(1, timestamps[1], timestamps[3])],
        "key int, start timestamp_ntz, end timestamp_ntz",
    )
    result_df = span_join(fact_df, spans_df, ["key"], "time", "start", "end")
    assert collect_sorted_rows(result_df, "time") == [(ts,) for ts in timestamps[1:4]]


def test_merges_are_null_safe_and_idempotent(spark):
    schema = "key int, version int"
    target_df = spark.createDataFrame([(1, 5), (2, 1), (None, 1)], schema)
    updates_df = spark.createDataFrame([(1, 3), (3, 1), (None, 2)], schema)
    upserted_df = upsert(upsert(target_df, updates_df, ["key"]), updates_df, ["key"])
    assert collect_sorted_rows(upserted_df) == [(None, 2), (1, 3), (2, 1), (3, 1)]
    merged_df = merge_latest(
        target_df, updates_df.union(updates_df), ["key"], ["version"]
    )
    assert collect_sorted_rows(merged_df) == [(None, 2), (1, 5), (2, 1), (3, 1)]


def test_fill_missing_days_fills_gaps_and_extends_to_period_bounds(spark):
    day = on("2024-02-28")
    rows = [("a", add_days(day, 1), 5), ("b", add_days(day, -2), 6), ("b", day, 7)]
    df = spark.createDataFrame(rows, "series string, day date, value int")
    result_df = fill_missing_days(df, ["series"], "day", Period.starting(day, 3))
    values = [value for *_, value in collect_sorted_rows(result_df)]
    assert values == [None, 5, None, *(6, None, 7, None, None)]


def test_trailing_counts_are_exact(spark):
    rng = random.Random(2)
    start_date = on("2024-01-01")
    activity = {
        ("a", rng.randrange(12), add_days(start_date, rng.randrange(-9, 40)))
        for _ in range(70)
    }
    df = spark.createDataFrame(
        [*activity, ("a", None, start_date)], "app string, user int, day date"
    )
    period = Period.starting(start_date, 50)
    result_df = count_active_members(df, ["app"], "user", "day", period, 7).filter(
        period.covers("day")
    )

    def count_active_users(end_date, window_days):
        return len(
            {
                user
                for _, user, day in activity
                if day in Period.ending(end_date, window_days)
            }
        )

    days = [add_days(start_date, n) for n in range(50)]
    expected = [
        (day, count_active_users(day, 1), count_active_users(day, 7)) for day in days
    ]
    assert (
        collect_sorted_rows(result_df, "day", "active", "trailing_active") == expected
    )


def test_running_totals_accumulate_across_partitions(spark, many_tasks):
    rows = [(None if n % 9 == 0 else "hot", n) for n in range(300)]
    df = spark.createDataFrame(rows, "key string, n int")
    result_df = with_running_totals(df, ["key"], [F.desc("n")], upto=F.col("n"))
    expected = [
        (
            n,
            sum(m for k, m in rows if k == key and m >= n),
            sum(m for k, m in rows if k == key),
        )
        for key, n in rows
    ]
    assert collect_sorted_rows(result_df, "n", "upto", "upto_total") == expected


def test_quantiles_interpolate_like_numpy(spark, many_tasks):
    rng = random.Random(3)
    groups = {
        "hot": [float(rng.choice([0, rng.randrange(90)])) for _ in range(400)],
        "one": [2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"low": 0.0, "p3": 0.333, "p9": 0.975, "high": 1.0}
    result_df = quantiles(
        spark.createDataFrame(rows, "key string, x double"),
        ["key"],
        "x",
        **probabilities,
    )
    for key, *values in collect_sorted_rows(result_df):
        assert values == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


def test_quartiles_are_medians_of_lower_and_upper_halves(spark):
    samples = [[1, 3, -1000, 6, -9, 7, 7, 8][:size] for size in range(1, 9)]
    rows = [(len(sample), value) for sample in samples for value in sample]
    result_df = summary_statistics(
        spark.createDataFrame(rows, "size int, x int"), ["size"], "x"
    )
    for sample, row in zip(samples, result_df.orderBy("size").collect(), strict=True):
        sorted_sample = sorted(sample)
        half_size = len(sample) // 2
        assert row["median"] == statistics.median(sample)
        assert row["p25"] == (
            statistics.median(sorted_sample[:half_size]) if half_size > 1 else 0
        )
        assert row["p75"] == (
            statistics.median(sorted_sample[-half_size:]) if half_size > 1 else 0
        )
        assert row["stddev"] == pytest.approx(
            statistics.stdev(sample) if len(sample) > 2 else 0
        )
    assert collect_sorted_rows(
        result_df.filter("size = 5"), "p25", "median", "p75"
    ) == [(-504.5, 1, 4.5)]


def test_equal_values_fall_into_one_bin(spark):
    result_df = histograms(spark.createDataFrame([(2.5,)] * 3, "x double"), "x")
    assert collect_sorted_rows(result_df) == [
        ("freedman", 0, 1, 2.5, 3),
        ("scott", 0, 1, 2.5, 3),
    ]


def test_bootstrap_matches_row_level_resampling(spark):
    rng = np.random.default_rng(4)
    groups = {
        "few": rng.lognormal(size=150),
        "many": rng.lognormal(size=20_000),
        "one": [0.1],
    }
    rows = [
        (key, n, float(x))
        for key, values in groups.items()
        for n, x in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "key string, unit int, x double")
    result_df = bootstrap_mean(df, ["key"], "unit", "x")
    bounds = collect_sorted_rows(result_df, "key", "lower_bound", "upper_bound")
    for key, *interval in bounds:
        values = np.asarray(groups[key])
        means = [rng.choice(values, len(values)).mean() for _ in range(4000)]
        std_error = values.std() / len(values) ** 0.5
        assert interval == pytest.approx(
            np.quantile(means, [0.05, 0.95]), abs=0.3 * std_error
        )
    repartitioned_result_df = bootstrap_mean(df.repartition(3), ["key"], "unit", "x")
    assert (
        collect_sorted_rows(
            repartitioned_result_df, "key", "lower_bound", "upper_bound"
        )
        == bounds
    )


@pytest.mark.parametrize("edges_at_once", [3, 10_000])
def test_connected_components_handles_long_chains_and_high_degree_nodes(
    spark, edges_at_once
):
    chain = random.Random(5).sample(range(-5, 60), 65)
    edges = [
        *pairwise(chain),
        *((199, n) for n in range(100, 130)),
        (300, 300),
        (199, 100),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b", edges_at_once
    )
    assert collect_sorted_rows(result_df) == [
        *((node, -5) for node in range(-4, 60)),
        *((node, 100) for node in [*range(101, 130), 199]),
    ]
