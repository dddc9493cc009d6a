"""Test that successive runs in one output folder apply late-arriving data incrementally."""

import pytest

from cohortkit.acquisition.attribution import update_attribution
from cohortkit.acquisition.returns import update_return_report
from cohortkit.acquisition.rollups import update_payer_retention
from cohortkit.acquisition.spend import update_spend_rollup
from cohortkit.activity.session_merge import merge_device_sessions
from cohortkit.identity.id_map import update_id_map
from cohortkit.identity.resolution import build_phone_lookup
from cohortkit.ingest.spend import import_spend
from cohortkit.kpi.annotations import add_note, get_display_notes, update_notes
from cohortkit.kpi.apps import load_current_app_metrics, update_app_metrics
from cohortkit.period import ALL_TIME, Period
from cohortkit.plans.kpi_run import run_kpi_report
from cohortkit.quality.probes import CheckFailed
from cohortkit.revenue.fraud import fraud_daily_alerts, update_fraud_alerts
from tests.support import (
    assert_matches_definition,
    make_transaction,
    event,
    list_data_files,
    on,
    collect_sorted_rows,
    stopped_before_publishing,
)

RUN_DATE = on("2024-06-01")


def test_late_attribution_reassigns_device_without_double_counting(workspace):
    ledger = [("SIGNUP", -10), ("WINNINGS", 4)]
    install = {
        "app_name": "ARENA",
        "platform": "ios",
        "network_name": "Net",
        "idfv": "A",
    }
    spend = {"app": "ARENA", "platform": "ios", "source": "Net", "adn_cost": "3"}
    ws = workspace(
        events_client=[event(1, "2024-06-01 08:00", user_id=1, platform="ios")],
        internal_transactions=[
            make_transaction(n, "2024-06-01 15:00", *row, product_id=7)
            for n, row in enumerate(ledger)
        ],
        ad_partner_installs=[
            {**install, "install_date": str(RUN_DATE), "inserted_on": "2024-06-09"}
        ],
        campaign_stats=[
            {**spend, "start_date": str(RUN_DATE), "updated_at": "2024-06-09"}
        ],
    )
    columns = ("report_key", "installs", "payers", "cpi", "day7_roas")
    organic_key, paid_key = (
        f"ARENA||{network}||IPHONE||1717200000" for network in ("UNATTRIBUTED", "NET")
    )
    initial_df = update_return_report(ws.as_of(on("2024-06-02")), RUN_DATE)
    assert collect_sorted_rows(initial_df, *columns) == [
        (organic_key, 1, 1, None, None)
    ]
    assert collect_sorted_rows(
        update_payer_retention(ws, on("2024-06-09")), "report_key"
    ) == [(paid_key,)]
    assert collect_sorted_rows(update_return_report(ws, RUN_DATE), *columns) == [
        (paid_key, 1, 1, 3.0, 2.0)
    ]


def test_spend_rollup_drops_source_missing_from_redelivery(workspace):
    def make_spend_row(spend_date: str, delivery_date: str, source: str) -> dict:
        return {
            "start_date": spend_date,
            "updated_at": delivery_date,
            "source": source,
            "adn_cost": "10",
        }

    initial_rows = [
        make_spend_row(day, day, source)
        for day in ("2024-04-01", "2024-05-30")
        for source in "AB"
    ]
    update_spend_rollup(workspace(campaign_stats=initial_rows), RUN_DATE, ALL_TIME)
    ws = workspace(
        campaign_stats=[*initial_rows, make_spend_row("2024-05-30", "2024-06-01", "A")]
    )
    april_files = list_data_files(ws.table("spend_rollup"), "2024-04")
    assert collect_sorted_rows(update_spend_rollup(ws, RUN_DATE), "network") == [
        ("A",),
        ("A",),
        ("B",),
    ]
    assert april_files and april_files < list_data_files(ws.table("spend_rollup"))


def test_year_old_event_does_not_rewrite_intervening_partitions(workspace):
    events = [event(n, f"2024-0{n}-15", f"device {n}", idfa="ad") for n in (1, 5)]
    late_event = event(9, "2023-06-15", "device 5", idfa="ad", received_at="2024-06-09")
    ws = workspace(events_client=[*events, late_event])
    tables = [
        ws.table(name)
        for name in ("merged_sessions", "device_id_map", "id_combinations")
    ]
    january_files = []
    for snapshot_ws in (ws.as_of(RUN_DATE), ws):
        merge_device_sessions(snapshot_ws, Period(RUN_DATE if january_files else None))
        id_map_df = update_id_map(snapshot_ws)
        january_files.append([list_data_files(table, "2024-01") for table in tables])
    assert all(january_files[0]) and january_files[0] == january_files[1]
    assert [row.first_seen.year for row in id_map_df.orderBy("idfv").collect()] == [
        2024,
        2023,
    ]


def test_device_with_backfilled_event_is_not_counted_as_new(workspace):
    events = [event(1, "2024-05-31", "A"), event(2, "2024-06-01", "B")]
    events += [
        event(3, "2023-06-15", device, received_at="2024-06-01") for device in "AB"
    ]
    ws = workspace(events_client=events)
    update_app_metrics(ws.as_of(RUN_DATE), on("2024-05-31"), days_back=0)
    columns = ("daily_active_users", "installs", "day1_installs")
    assert collect_sorted_rows(
        load_current_app_metrics(ws, Period.day(RUN_DATE)), *columns
    ) == [(1, 0, 0)]
    assert (
        collect_sorted_rows(update_app_metrics(ws, RUN_DATE, days_back=1), *columns)
        == [(1, 0, 0)] * 2
    )
    assert collect_sorted_rows(
        load_current_app_metrics(ws, Period.day(on("2023-06-15"))), *columns
    ) == [(2, 2, 0)]


def test_phone_lookup_includes_phones_seen_since_last_identity_run(workspace):
    ws = workspace(
        events_client=[event(n, f"2024-0{n}-15", synthetic_id=str(n)) for n in (5, 6)]
    )
    update_id_map(ws.as_of(RUN_DATE))
    assert {row.synthetic_id for row in build_phone_lookup(ws).collect()} == {"5", "6"}


def make_device_events(day: int, num_devices: int, **columns) -> list[dict]:
    return [
        event(n, f"2024-06-0{day}", str(n), synthetic_id=str(n), **columns)
        for n in range(num_devices)
    ]


def test_incomplete_day_is_flagged_until_late_data_arrives(workspace):
    late_events = make_device_events(3, 9, received_at="2024-06-09")
    ws = workspace(
        events_client=make_device_events(1, 10)
        + make_device_events(2, 9)
        + make_device_events(3, 8)
        + make_device_events(4, 2)
        + late_events
    )
    period = Period(on("2024-06-02"), on("2024-06-03"))
    initial_notes_df = update_notes(ws.as_of(on("2024-06-05")), period.last, period)
    assert collect_sorted_rows(initial_notes_df, "report_date", "name", "kind") == [
        (period.last, "ARENA", "incomplete")
    ]
    assert get_display_notes(ws, manual_only=True).isEmpty()
    display_notes_df = add_note(ws, period.last, "Outage", app="ARENA")
    assert collect_sorted_rows(display_notes_df, "annotation", "notes") == [
        ("Outage", 2)
    ]
    assert collect_sorted_rows(
        update_notes(ws, period.last, period), "kind", "notes"
    ) == [("manual", 1)]


def test_kpi_run_requires_only_events_and_resumes_after_interruption(workspace, caplog):
    ws = workspace(
        strict=True, events_client=make_device_events(1, 3) + make_device_events(2, 3)
    )
    with pytest.raises(CheckFailed, match="events"):
        run_kpi_report(ws, on("2024-06-03"))
    with stopped_before_publishing("report_notes"):
        run_kpi_report(ws, on("2024-06-02"), RUN_DATE)
    report_df = run_kpi_report(ws, on("2024-06-02"), RUN_DATE)
    assert collect_sorted_rows(
        report_df, "report_date", "installs", "cpi", "note_kind", "quality_passed"
    ) == [
        (RUN_DATE, 3, 0.0, None, True),
        (on("2024-06-02"), 0, 0.0, "incomplete", False),
    ]
    assert ws.table("app_daily_metrics_history").version() == 1
    assert "ad revenue on 2024-06-02: failed" in caplog.text
    assert "quality of the report on 2024-06-02: failed" in caplog.text


def test_kpi_run_does_not_use_stale_spend_or_attribution(workspace):
    install_dates = {"install_date": "2024-06-01", "inserted_on": "2024-06-01 09:00"}
    install = {
        "app_name": "ARENA",
        "platform": "ios",
        "network_name": "Net",
        **install_dates,
    }
    spend = {"app": "ARENA", "platform": "ios", "source": "Net", "adn_cost": "6"}
    ws = workspace(
        strict=True,
        events_client=[
            event(1, "2024-05-31", "old"),
            event(2, "2024-06-01 08:00", "A"),
        ],
        ad_partner_installs=[{**install, "idfv": device} for device in "AB"],
        campaign_stats=[
            {**spend, "start_date": str(RUN_DATE), "updated_at": "2024-06-01 23:00"}
        ],
    )
    previous_day_ws = ws.as_of(RUN_DATE)
    import_spend(previous_day_ws)
    update_spend_rollup(previous_day_ws, on("2024-05-31"), ALL_TIME)
    update_attribution(previous_day_ws)
    assert collect_sorted_rows(run_kpi_report(ws, RUN_DATE), "cpi") == [(3.0,)]


def test_fraud_job_rerun_clears_only_its_run_date(workspace):
    tournament = {"tournament_id": 1, "type_name": "Progressive", "prize_percent": 100}
    entries = [make_transaction(1, "2024-05-31", "SIGNUP", -1000, product_id=1)]
    ws = workspace(
        tournaments=[{**tournament, "reg_close": "2024-05-31"}],
        internal_transactions=entries,
    )
    for (message,) in collect_sorted_rows(
        update_fraud_alerts(ws, RUN_DATE, ALL_TIME), "message"
    ):
        assert all(
            part in message
            for part in ("progressive_prize", "tournament 1 ", "1000.0000")
        )
    assert collect_sorted_rows(
        update_fraud_alerts(workspace(), RUN_DATE), "alert_date"
    ) == [(on("2024-06-02"),)]


def test_backfill_and_daily_runs_together_produce_all_alerts(spark, data_dir):
    alerts_df = fraud_daily_alerts(spark, data_dir)
    assert alerts_df.filter("message IS NULL").isEmpty()
    assert_matches_definition(
        alerts_df.drop("message"), "fraud_alert_subjects", data_dir
    )
