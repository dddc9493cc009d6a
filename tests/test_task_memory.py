"""Tasks do not buffer all their input events or hold a broadcast that grows with device count."""

import random
from datetime import timedelta

from cohortkit.activity.events import first_events
from cohortkit.operators.joins import span_join
from cohortkit.revenue.entries import compact_sightings
from cohortkit.sources.scratch import materialize
from tests.support import at, event, get_physical_plan, collect_sorted_rows


def test_range_join_does_not_broadcast_intervals_that_explode_to_many_days(spark):
    bound_exprs = (
        "timestamp_ntz'2024-01-01' AS start",
        "timestamp_ntz'2024-12-31' AS end",
    )
    intervals_df = materialize(spark.range(1000).selectExpr("id", *bound_exprs))
    facts_df = spark.range(10**9).selectExpr(
        "id", "timestamp_seconds(id)::timestamp_ntz AS time"
    )

    def get_join_plan(intervals_df):
        return get_physical_plan(
            span_join(facts_df, intervals_df, ["id"], "time", "start", "end")
        )

    assert "Broadcast" not in get_join_plan(
        intervals_df
    ) and "Broadcast" in get_join_plan(intervals_df.limit(10))


def test_first_events_are_aggregated_before_sorting(workspace):
    event_time = "2024-06-01 10:00:00.000001"
    rows = [
        event(-(2**63), event_time, app_name="later"),
        event(2**63 - 1, "2024-06-01 10:00", app_name="earlier"),
        event(2**62 + 1, event_time, "B", app_name="loses the tie"),
        event(2**62, event_time, "B", app_name="wins the tie"),
        event(5, "1969-12-31 23:00", "C", app_name=None),
        event(6, "9999-01-01 00:00", "C"),
        event(7, event_time, None),
    ]
    first_events_df = first_events(
        workspace(events_client=rows * 2).inputs.events, "app_name"
    )
    assert "HashAggregate" in get_physical_plan(first_events_df).rpartition("Sort")[2]
    assert collect_sorted_rows(first_events_df) == [
        ("A", at("2024-06-01 10:00"), "earlier"),
        ("B", at(event_time), "wins the tie"),
        ("C", at("1969-12-31 23:00"), None),
    ]


def test_compaction_preserves_as_of_device_lookups(workspace):
    rng = random.Random(2)
    timestamps = [at("2024-06-01") + timedelta(minutes=n) for n in range(600)]

    def choose_device(ts):
        return rng.choice("AB") if ts.hour == 3 else "AB"[ts.hour % 2]

    event_times = rng.choices(timestamps, k=1000)
    rows = [
        event(n, str(ts), choose_device(ts), user_id=1)
        for n, ts in enumerate(event_times)
    ]
    columns = ["event_time", "event_id", "idfv", "user_id", "platform", "country"]
    events_df = workspace(events_client=rows).inputs.events.select(*columns)
    original = collect_sorted_rows(events_df)
    compacted = collect_sorted_rows(compact_sightings(events_df))

    def get_as_of_devices(sorted_rows):
        return [
            [row[2] for row in sorted_rows if row[0] <= ts][-1:] for ts in timestamps
        ]

    assert len(compacted) < len(original) / 5 and get_as_of_devices(
        compacted
    ) == get_as_of_devices(original)
