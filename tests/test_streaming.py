"""Tests for streaming across micro-batches, restarts and failures, and for estimate accuracy."""

import hashlib
import random
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from cohortkit.activity.sketches import approx_active_devices, update_active_devices
from cohortkit.definitions import build_query
from cohortkit.ingest.export_feeds import POINT_ACCOUNT
from cohortkit.period import ALL_TIME
from cohortkit.streaming import events
from cohortkit.streaming.events import store_session_changes
from cohortkit.streaming.exports import follow_exports
from cohortkit.streaming.runner import replay_events
from tests.support import (
    Stopped,
    at,
    event,
    list_data_files,
    land_file,
    collect_sorted_rows,
    run_sql,
    stopped_before_publishing,
    unreadable,
    write_table,
)


@pytest.fixture
def deliver(inbox):
    def land_events(*rows: dict) -> None:
        write_table(
            inbox / f"{len(list(inbox.glob('*')))}.parquet", "events_client", list(rows)
        )

    return land_events


def test_late_event_merges_sessions_and_batch_replay_is_idempotent(
    workspace, landing, deliver
):
    ws = workspace()
    initial_events = [
        event(n, f"2024-06-01 10:{minute}")
        for n, minute in enumerate(("00", "05", "35"))
    ]
    deliver(
        *initial_events,
        event(3, "2024-06-09 10:00", "B", received_at="2024-06-08 10:00"),
    )
    events.follow_sessions(ws, landing).awaitTermination()

    def store_then_fail(*args, **kwargs):
        store_session_changes(*args, **kwargs)
        raise Stopped

    event_at_cutoff = event(4, "2024-06-01 10:20", received_at="2024-06-08 10:20")
    deliver(
        initial_events[2],
        event_at_cutoff,
        event(5, "2024-06-01 10:40", received_at="2024-06-08 10:41"),
    )
    with patch.object(events, "store_session_changes", store_then_fail):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            events.follow_sessions(ws, landing).awaitTermination()
    events.follow_sessions(ws, landing).awaitTermination()
    deliver(event_at_cutoff)
    events.follow_sessions(ws, landing).awaitTermination()
    sessions = collect_sorted_rows(
        ws.table("live_sessions").read(), "idfv", "duration_s", "events"
    )
    assert sessions == [("A", 35 * 60, 4), ("B", 0, 1)]


def count_state_keys(query) -> int:
    query.awaitTermination()
    (state_op,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName != "dedupe"
    )
    return state_op.numRowsTotal


def test_micro_batch_skips_stored_history_and_evicts_inactive_device_state(
    workspace, landing, deliver
):
    ws = workspace()
    history = [event(n, f"2024-05-{n:02d} 10:00", f"quiet {n}") for n in range(1, 11)]
    deliver(*history, event(20, "2024-05-05 11:00"), event(21, "2024-06-01 10:00"))
    assert count_state_keys(events.follow_sessions(ws, landing)) == 11
    deliver(event(22, "2024-06-01 10:15"), event(23, "2024-06-01 10:30:00.000001"))
    with unreadable(list_data_files(ws.table("live_sessions"), "2024-05")):
        assert count_state_keys(events.follow_sessions(ws, landing)) == 1
    sessions_df = ws.table("live_sessions").read()
    assert collect_sorted_rows(
        sessions_df.filter("idfv = 'A'"), "start_ts", "duration_s", "events"
    ) == [
        (at("2024-05-05 11:00"), 0, 1),
        (at("2024-06-01 10:00"), 900, 2),
        (at("2024-06-01 10:30:00.000001"), 0, 1),
    ]
    assert sessions_df.count() == 13


def test_devices_in_same_shard_have_independent_sessions(workspace, landing, deliver):
    ws = workspace()
    devices = [f"device {n:03d}" for n in range(200)]
    deliver(
        *(
            event(n, f"2024-0{5 + n % 2}-01 10:00", idfv)
            for n, idfv in enumerate(devices)
        )
    )
    assert count_state_keys(events.follow_sessions(ws, landing, shards=4)) == 4
    deliver(event(200, "2024-06-01 10:10", devices[1]))
    assert count_state_keys(events.follow_sessions(ws, landing, shards=4)) == 4
    actual = collect_sorted_rows(
        ws.table(events.SESSIONS_TABLE).read(), "idfv", "duration_s", "events"
    )
    assert actual == [
        (idfv, 600, 2) if idfv == devices[1] else (idfv, 0, 1) for idfv in devices
    ]

    checkpoint = (ws.output / "checkpoints" / events.SESSIONS_TABLE).path
    state_dfs = (
        ws.spark.read.load(checkpoint, "statestore", operatorId=n) for n in (0, 1)
    )
    state_dump = str([state_df.collect() for state_df in state_dfs])
    devices_in_state = [
        idfv
        for idfv in devices
        if hashlib.sha256(idfv.encode()).hexdigest() in state_dump
    ]
    assert devices_in_state == devices[1::2]
    with pytest.raises(ValueError, match="has 4 shards"):
        events.follow_sessions(ws, landing, shards=8)


def test_session_state_contains_no_raw_device_id(workspace, landing, deliver):
    ws, device = workspace(), "a made-up device"
    deliver(event(1, "2024-06-01 10:00", device))
    events.follow_sessions(ws, landing).awaitTermination()
    checkpoint = (ws.output / "checkpoints" / events.SESSIONS_TABLE).path
    state_dfs = (
        ws.spark.read.load(checkpoint, "statestore", operatorId=n) for n in (0, 1)
    )
    state_dump = str([state_df.collect() for state_df in state_dfs])
    assert (
        hashlib.sha256(device.encode()).hexdigest() in state_dump
        and device not in state_dump
    )


def test_sessionization_is_independent_of_arrival_order(workspace):
    rng, rows, expected = random.Random(5), [], []
    for device in "ABC":
        # Span a DST transition, with gaps on both sides of the session timeout.
        event_time = at("2024-03-09 22:00")
        for event_idx in range(60):
            gap = rng.choice([0, 1, 899, 900, 900, 901, 5000])
            event_time += timedelta(seconds=gap)
            received_at = event_time + timedelta(
                hours=rng.choice([-24, 0, 30, 100, 168])
            )
            rows.append(
                event(len(rows), str(event_time), device, received_at=str(received_at))
            )
            if gap > 900 or not event_idx:
                expected.append((device, event_time, event_time, 0))
            expected[-1] = (*expected[-1][:2], event_time, expected[-1][3] + 1)
    ws = workspace(events_client=rows)
    replay_events(ws, events.follow_sessions, list(rows[0]), deliveries=4)
    sessions_df = ws.table("live_sessions").read()
    assert (
        collect_sorted_rows(sessions_df, "idfv", "start_ts", "end_ts", "events")
        == expected
    )


def test_id_combinations_are_upserted_only_when_new_or_seen_earlier(
    workspace, landing, deliver
):
    ws = workspace()
    table = ws.table(events.COMBINATIONS_TABLE)
    deliver(
        event(1, "2024-01-05", "steady device"),
        event(2, "2024-05-05", "moved", user_id=7),
    )
    assert count_state_keys(events.follow_id_combinations(ws, landing)) == 2
    repeat_events = [
        event(n, f"2024-0{n}-05", "steady device", idfa="N/A") for n in (1, 3)
    ]
    deliver(
        *repeat_events,
        event(4, "2019-03-10 02:30", "moved", user_id=7),
        event(5, "2024-01-09", None),
    )
    with unreadable(list_data_files(table, "2024-01")):
        with stopped_before_publishing(events.COMBINATIONS_TABLE):
            events.follow_id_combinations(ws, landing).awaitTermination()
        assert count_state_keys(events.follow_id_combinations(ws, landing)) == 3
    assert collect_sorted_rows(table.read(), "idfv", "user_key", "first_seen") == [
        ("N/A", "N/A", at("2024-01-09")),
        ("moved", "7", at("2019-03-10 02:30")),
        ("steady device", "N/A", at("2024-01-05")),
    ]
    changelogs = [
        path.read_bytes() for path in Path(ws.output.path).rglob("*.changelog")
    ]
    assert changelogs and not any(b"steady device" in content for content in changelogs)


def test_id_combinations_in_same_shard_have_independent_first_seen(
    workspace, landing, deliver
):
    ws = workspace()
    devices = [f"device {n:03d}" for n in range(200)]
    deliver(*(event(n, "2024-03-05", idfv) for n, idfv in enumerate(devices[:150])))
    assert count_state_keys(events.follow_id_combinations(ws, landing, shards=4)) == 4
    for day in (9, 7):
        event_times = (f"2024-0{2 + n % 2}-0{day}" for n in range(200))
        deliver(*map(event, range(200 * day, 200 * day + 200), event_times, devices))
    assert count_state_keys(events.follow_id_combinations(ws, landing, shards=4)) == 4
    expected_first_seen = ["2024-02-07", "2024-03-05"] * 75 + [
        "2024-02-07",
        "2024-03-07",
    ] * 25
    actual = collect_sorted_rows(
        ws.table(events.COMBINATIONS_TABLE).read(), "idfv", "first_seen"
    )
    assert actual == list(zip(devices, map(at, expected_first_seen)))


def test_hourly_counts_recover_from_failure_and_respect_allowed_lateness(
    workspace, landing, deliver
):
    ws = workspace()
    deliver(event(1, "2024-06-01 10:00"))
    events.follow_hourly_counts(ws, landing, late_days=1).awaitTermination()
    deliver(
        *(
            event(n, "2024-06-01 10:30", received_at=f"2024-06-0{n} 10:00")
            for n in (2, 3)
        )
    )
    with stopped_before_publishing("live_hourly_counts"):
        events.follow_hourly_counts(ws, landing, late_days=1).awaitTermination()
    events.follow_hourly_counts(ws, landing, late_days=1).awaitTermination()
    assert collect_sorted_rows(
        ws.table("live_hourly_counts").read(), "row_count", "late_rows"
    ) == [(2, 1)]


def test_running_stream_deduplicates_cash_events(workspace, landing, deliver):
    ws = workspace()
    deposit = event(1, "2024-06-01", event_name="cashDeposit")
    deliver(deposit, deposit)
    query = events.follow_cash_events(ws, landing, every_seconds=1)
    try:
        query.processAllAvailable()
        deliver(
            deposit,
            event(
                2, "2020-01-01", event_name="cashWithdrawal", received_at="2024-06-02"
            ),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(ws.table("cash_events").read(), "event_id") == [
        (1,),
        (2,),
    ]


def test_older_export_does_not_overwrite_newer_records(workspace, inbox, landing):
    ws = workspace()
    land_file(inbox, "exports/2024-06-28/05/point_account/0.ld", "1~50~")
    follow_exports(ws, landing, POINT_ACCOUNT).awaitTermination()
    land_file(
        inbox, "exports/2024-06-28/04/point_account/0.ld", "1~40~", "2~40~", "broken"
    )
    follow_exports(ws, landing, POINT_ACCOUNT).awaitTermination()
    assert collect_sorted_rows(
        ws.table("point_account").read(), "account_id", "points"
    ) == [(1, 50), (2, 40)]
    assert collect_sorted_rows(ws.table("point_account_rejects").read(), "line") == [
        ("broken",)
    ]


def test_interrupted_backfill_ingests_each_batch_exactly_once(workspace):
    ws = workspace(events_client=[event(n, f"2024-06-0{n}") for n in (1, 5, 9)])
    columns = ["app_name", "event_time", "received_at"]
    with stopped_before_publishing("live_hourly_counts"):
        replay_events(ws, events.follow_hourly_counts, columns, deliveries=2)
    replay_events(ws, events.follow_hourly_counts, columns, deliveries=2)
    assert (
        collect_sorted_rows(ws.table("live_hourly_counts").read(), "row_count")
        == [(1,)] * 3
    )


def count_exact_trailing_active(
    source: str, date_expr: str, window_days: int, data_dir: str
) -> dict[tuple, int]:
    _, rows = run_sql(
        f"""SELECT app_name, {date_expr} + later::INT, count(DISTINCT idfv)
            FROM ({build_query(source)}), range({window_days}) AS span(later)
            WHERE idfv IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    return {(app, window_end): device_count for app, window_end, device_count in rows}


def test_streamed_estimates_are_close_to_exact_counts(spark, data_dir):
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(events.stream_trailing_active(spark, data_dir))
    }
    exact = count_exact_trailing_active(
        "timely_events", "event_time::DATE", 30, data_dir
    )
    assert actual == pytest.approx(exact, rel=0.05, abs=2)


def test_stored_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = [
        count_exact_trailing_active("distinct_events", "event_day", days, data_dir)
        for days in (1, 7, 30)
    ]
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_active_devices(spark, data_dir))
    }
    assert actual.keys() == exact[0].keys()
    for key, estimates in actual.items():
        assert estimates == pytest.approx(
            [counts[key] for counts in exact], rel=0.05, abs=2
        )


def test_sketches_have_bounded_size_and_do_not_require_historical_events(workspace):
    for day, devices in (
        ("2024-06-01", range(40_000)),
        ("2024-06-02", range(30_000, 50_000)),
    ):
        ws = workspace(events_client=[event(n, day, f"device-{n}") for n in devices])
        estimates_df = update_active_devices(ws, ALL_TIME)
    second_day = collect_sorted_rows(
        estimates_df, "event_day", "daily_active", "weekly_active"
    )[-1]
    assert second_day[1:] == pytest.approx((20_000, 50_000), rel=0.03)
    assert all(
        len(row.sketch) < 17_000 for row in ws.table("device_sketches").read().collect()
    )
