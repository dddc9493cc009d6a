"""Incremental runs match a full recompute even when historical event files are unreadable."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortkit.acquisition.attribution import attribute_devices, fresh_attribution
from cohortkit.acquisition.refresh import rebuild_device_totals, refresh_device_totals
from cohortkit.activity.bitmaps import update_activity_bitmaps
from cohortkit.activity.cash_events import extract_cash_events
from cohortkit.activity.first_events import first_events_table, update_first_events
from cohortkit.functions.ids import ZERO_UUID
from cohortkit.identity.id_map import id_combinations, id_map, update_id_map
from cohortkit.kpi.apps import (
    compute_app_metrics,
    compute_metrics_from_bitmaps,
    update_app_metrics,
)
from cohortkit.operators import key_filters
from cohortkit.operators.key_filters import prefilter_by_keys
from cohortkit.period import Period, add_days
from cohortkit.plans.kpi_run import run_kpi_report
from cohortkit.privacy.erasure import erase_requested
from cohortkit.privacy.stages import ADS, EVENTS
from cohortkit.privacy.targets import ErasureTargets
from cohortkit.revenue.entries import entries_with_device, update_entries
from cohortkit.session import default_setting
from cohortkit.sources.arrivals import read_event_files_with_ids, count_events_per_day
from cohortkit.sources.workspace import Workspace
from tests.support import (
    make_transaction,
    event,
    list_data_files,
    on,
    collect_sorted_rows,
    count_scanned_rows,
    stopped_before_publishing,
    unreadable,
    write_table,
)
from tests.test_plans import explain_plan

RUN_DATE = on("2024-06-01")
# Each incremental job, paired with a full recompute of the same days from all events.
JOBS = {
    "app metrics": (
        lambda ws, day: update_app_metrics(ws, day, days_back=2).filter(
            "event_day >= '2024-05-30'"
        ),
        lambda inputs: compute_app_metrics(inputs.events, Period.ending(RUN_DATE, 3)),
    ),
    "identity map": (
        lambda ws, day: update_id_map(ws),
        lambda inputs: id_map(id_combinations(inputs.events)),
    ),
    "entries": (
        lambda ws, day: update_entries(ws, day).drop("entry_day"),
        entries_with_device,
    ),
    "cash events": (
        lambda ws, day: extract_cash_events(ws, Period.day(day)).select("event_id"),
        lambda inputs: inputs.events.filter("event_name = 'cashDeposit'").select(
            "event_id"
        ),
    ),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends day-partitioned events and returns (workspace, new files)."""
    input_dir = tmp_path / "raw data"
    entries = [
        make_transaction(user, "2024-06-01 20:00", "SIGNUP", -1, user)
        for user in range(12)
    ]
    write_table(
        input_dir / "internal_transactions.parquet", "internal_transactions", entries
    )
    for name in ("client_combos", "ad_partner_installs"):
        write_table(input_dir / f"{name}.parquet", name, [])

    def append_events(
        rows: list[dict], **other_tables: list[dict]
    ) -> tuple[Workspace, set[Path]]:
        for name, records in other_tables.items():
            write_table(input_dir / f"{name}.parquet", name, records)
        events_path = input_dir / "events_client.parquet"
        batch_path = tmp_path / "delivery.parquet"
        existing_files = set(events_path.rglob("part-*"))
        write_table(batch_path, "events_client", rows)
        spark.read.parquet(str(batch_path)).write.parquet(
            str(events_path), "append", "event_day"
        )
        ws = Workspace.open(
            spark, str(input_dir), str(tmp_path / "output"), strict=False
        )
        return ws, set(events_path.rglob("part-*")) - existing_files

    return append_events


@pytest.mark.parametrize("name", JOBS)
def test_daily_run_skips_old_files_and_includes_late_events(deliver, name):
    incremental_job, full_recompute = JOBS[name]
    days = ["2023-11-20", "2024-04-30", "2024-05-02", "2024-05-03", "2024-05-25"]
    history = [event(n, days[n % 5], f"d{n % 9}", user_id=n % 11) for n in range(20)]
    ws, old_files = deliver(history)
    ws, _ = deliver([event(20, "2024-05-30", "d1", user_id=1)])
    for day in (add_days(RUN_DATE, -2), add_days(RUN_DATE, -1)):
        incremental_job(ws, day)

    late = {"received_at": "2024-06-01 09:00", "event_name": "cashDeposit"}
    batch = [event(30 + n, "2024-06-01 08:00", f"d{n}") for n in range(12)]
    batch += [
        event(50, days[0], "d10", user_id=11, **late),
        event(51, days[2], "d11", **late),
    ]
    ws, _ = deliver([*batch, event(52, "2024-05-26", "d9", user_id=2, **late)])
    with unreadable(old_files):
        actual = collect_sorted_rows(incremental_job(ws, RUN_DATE))
    assert actual and actual == collect_sorted_rows(full_recompute(ws.inputs))


def test_kpi_run_skips_old_files_and_backdates_installs_from_late_events(deliver):
    paid_install = {"app_name": "ARENA", "platform": "ios", "network_name": "Net"}
    installs = [
        {
            **paid_install,
            "load_id": n,
            "idfv": device,
            "install_date": "2024-06-01 07:00",
        }
        for n, device in enumerate(("old", "backfilled", "new", "never opened"))
    ]
    campaign = {"app": "ARENA", "platform": "ios", "source": "Net", "adn_cost": "12"}
    spend = [{**campaign, "start_date": "2024-06-01", "updated_at": "2024-06-02"}]
    _, old_files = deliver([event(1, "2023-11-20", "old")], campaign_stats=spend)
    ws, _ = deliver([event(2, "2024-05-31", "other")], ad_partner_installs=installs)
    # Run twice because file contents are only indexed on the second run.
    for _ in range(2):
        update_first_events(ws)
    update_activity_bitmaps(ws)

    batch = [
        event(n, "2024-06-01 08:00", d)
        for n, d in enumerate(("old", "backfilled", "new"), 3)
    ]
    ws, _ = deliver(
        [*batch, event(6, "2024-01-05", "backfilled", received_at="2024-06-01 09:00")]
    )
    with unreadable(old_files):
        assert collect_sorted_rows(run_kpi_report(ws, RUN_DATE), "installs", "cpi") == [
            (1, 6.0)
        ]


def test_first_events_stay_current_and_rewrite_only_affected_months(workspace):
    events = [
        event(5, "2024-03-02", "A"),
        event(6, "2024-04-02", "B"),
        event(7, "2024-05-02", "C"),
    ]
    table = first_events_table(ws := workspace(events_client=events))
    update_first_events(ws)
    march_files = list_data_files(table, "2024-03")
    late = {"received_at": "2024-06-01"}
    events += [event(8, "2024-03-02", "A", **late), event(4, "2024-04-02", "B", **late)]
    events += [event(9, "2024-01-01", "C", **late), event(1, "2024-06-01", None)]
    ws = workspace(events_client=[*events, *[event(10, "2024-06-01", "D")] * 2])

    def is_attribution_current(snapshot: Workspace) -> bool:
        expected_df = attribute_devices(
            snapshot.inputs.installs, snapshot.inputs.events
        )
        return collect_sorted_rows(fresh_attribution(snapshot)) == collect_sorted_rows(
            expected_df
        )

    with stopped_before_publishing("device_first_events"):
        update_first_events(ws)
    assert is_attribution_current(ws)
    first_events = collect_sorted_rows(update_first_events(ws), "idfv", "event_id")
    assert first_events == [("A", 5), ("B", 4), ("C", 9), ("D", 10)]
    assert march_files and list_data_files(table, "2024-03") == march_files
    assert is_attribution_current(ws) and is_attribution_current(ws.as_of(RUN_DATE))


def test_erased_device_does_not_reappear_as_new_install(workspace):
    events = [event(1, "2024-03-02", "A"), event(2, "2024-04-02", "B")]
    update_first_events(ws := workspace(events_client=events))
    erasure_targets = ErasureTargets.of(ws.spark.sql("SELECT 'A' AS idfv"))
    ws.erased.add({ADS.field: erasure_targets})
    ADS.erase(ws, erasure_targets)
    ws = workspace(events_client=[*events, event(3, "2024-06-01", "A")])
    for job in (fresh_attribution, update_first_events):
        assert collect_sorted_rows(job(ws), "idfv") == [("B",)]


def test_incremental_erasure_reads_only_new_files_and_requester_files(deliver):
    def make_users(*requesters: int) -> list[dict]:
        request = {"ticket_no": "made up", "status": "initiated"}
        return [
            {"user_id": n, "erasure": request if n in requesters else None}
            for n in (1, 2, 3)
        ]

    other_events = [
        event(1, "2024-03-01", "A", user_id=1),
        event(2, "2024-03-02", "C", user_id=3),
    ]
    _, other_user_files = deliver(other_events)
    logged_out = [event(n, f"2024-03-04 10:0{n}", "B") for n in (4, 5)]
    ws, _ = deliver(
        [event(3, "2024-03-03", "B", user_id=2), *logged_out], dim_users=make_users(1)
    )
    erase_requested(ws, stages=[EVENTS])

    # This file is new even though its rows have old arrival timestamps.
    ws, _ = deliver(
        [event(6, "2024-02-01", None, user_id=2)], dim_users=make_users(1, 2)
    )
    with unreadable(other_user_files):
        result_df = erase_requested(ws, stages=[EVENTS])
    counts = collect_sorted_rows(
        result_df, "user_id", "events_masked", "device_days_deleted"
    )
    assert counts == [(1, 1, 0), (2, 2, 1)]
    idfv_by_event = dict(
        collect_sorted_rows(ws.table("events_client").read(), "event_id", "idfv")
    )
    assert idfv_by_event == {
        2: "C",
        4: "B",
        5: "B",
        **dict.fromkeys((1, 3, 6), ZERO_UUID),
    }


def test_large_id_lookup_prunes_files_and_counts_exclude_expired_files(deliver):
    def make_phone_events(day: str, ids: range) -> list[dict]:
        return [event(n, day, str(n + 300), synthetic_id=str(n)) for n in ids]

    _, expiring_files = deliver(make_phone_events("2024-03-01", range(300)))
    ws, _ = deliver(
        [
            *make_phone_events("2024-03-02", range(300, 700)),
            event(700, "2024-03-03", None),
        ]
    )
    ids_df = ws.spark.range(299, 600).selectExpr(
        "string(nullif(id, 299)) AS synthetic_id"
    )
    events_df = read_event_files_with_ids(ws, ids_df, "synthetic_id")
    assert collect_sorted_rows(events_df, "event_id") == [(n,) for n in range(300, 700)]

    daily_counts = [
        (on("2024-03-01"), 300),
        (on("2024-03-02"), 400),
        (on("2024-03-03"), 1),
    ]
    assert collect_sorted_rows(count_events_per_day(ws)) == daily_counts
    for file in expiring_files:
        file.unlink()
    assert collect_sorted_rows(count_events_per_day(ws.as_of(None))) == daily_counts[1:]


def test_bitmap_counts_are_exact_across_buckets_interruptions_and_late_events(
    workspace,
):
    rng = random.Random(4)
    start_date = on("2024-03-20")

    def make_random_event(event_id: int) -> dict:
        day = start_date + timedelta(rng.randrange(74))
        fields = {"event_name": rng.choice(["appOpen", "iapPurchase"])}
        fields["app_name"] = rng.choice("AAAB")
        arrival = day + timedelta(rng.choice([0, 0, 0, 9, 70]))
        return event(
            event_id,
            str(day),
            str(rng.randrange(50_000)),
            received_at=str(arrival),
            **fields,
        )

    null_device_event = event(-1, "2024-08-01", None, app_name="later app")
    ws = workspace(
        events_client=[*map(make_random_event, range(90_000)), null_device_event]
    )
    period = Period.ending(RUN_DATE, 4)
    earlier_snapshot = ws.as_of(on("2024-05-15"))
    compute_metrics_from_bitmaps(earlier_snapshot, period)
    with stopped_before_publishing("daily_bitmaps"):
        compute_metrics_from_bitmaps(ws.as_of(RUN_DATE), period)
    for snapshot in (ws, earlier_snapshot):
        expected = collect_sorted_rows(
            compute_app_metrics(snapshot.inputs.events, period)
        )
        assert (
            collect_sorted_rows(compute_metrics_from_bitmaps(snapshot, period))
            == expected
        )
    numbers_df = ws.table("device_numbers").read()
    assert (
        numbers_df.agg(F.max("number")).first()[0]
        == numbers_df.distinct().count()
        > 32_768
    )


@pytest.mark.parametrize("words, most_strays", [(1 << 20, 2_000), (500, 50_000)])
def test_key_set_too_large_to_broadcast_still_filters_before_shuffle(
    spark, monkeypatch, words, most_strays
):
    monkeypatch.setattr(key_filters, "BLOOM_WORDS", words)
    df = spark.range(-1, 100_000).selectExpr("id", "string(nullif(id, -1)) AS idfv")
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        filtered_df = prefilter_by_keys(df, df.filter("id % 20 <= 0"), "idfv")
        ids = {row.id for row in filtered_df.collect()}
        plan = explain_plan(filtered_df)
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan
    expected_ids = set(range(0, 100_000, 20))
    assert (
        expected_ids <= ids and len(ids - expected_ids) < most_strays and -1 not in ids
    )


def test_small_key_set_prunes_row_groups(workspace):
    ws = workspace()
    df = ws.spark.range(80_000, numPartitions=8).selectExpr("xxhash64(id) AS user_id")
    stored_df = ws.table("t").overwrite(df).read()
    assert (
        count_scanned_rows(prefilter_by_keys(stored_df, df.limit(30), "user_id"))
        == 10_000
    )
    assert prefilter_by_keys(stored_df, df.limit(0), "user_id").isEmpty()


def test_bloom_filter_false_positives_are_not_refreshed(workspace, monkeypatch):
    monkeypatch.setattr(key_filters, "BLOOM_WORDS", 1)
    events = [
        event(n, "2024-06-01" if n % 2 else "2024-01-01", str(n)) for n in range(600)
    ]
    ws = workspace(events_client=events)
    rebuild_device_totals(ws)
    actual = collect_sorted_rows(
        refresh_device_totals(ws, RUN_DATE), "idfv", "refreshed"
    )
    assert actual == sorted((str(n), n % 2 == 1) for n in range(600))
