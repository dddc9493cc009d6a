"""Scheduled runs update only the intended rows, are idempotent, and can resume after a failure."""

import json

import pytest
from pyspark.sql import functions as F

from cohortkit.acquisition.clicks import retry_clicks, stamp_last_clicks
from cohortkit.acquisition.installs import update_installs
from cohortkit.acquisition.networks import update_network_aliases
from cohortkit.acquisition.refresh import rebuild_device_totals, refresh_device_totals
from cohortkit.acquisition.rollups import payer_retention
from cohortkit.acquisition.spend import update_daily_cpi, update_spend_rollup
from cohortkit.acquisition.summary import update_device_summary
from cohortkit.activity.cash_events import extract_cash_events
from cohortkit.activity.daily import update_device_day, update_user_activity
from cohortkit.activity.session_merge import merge_device_sessions
from cohortkit.activity.sessions import update_device_sessions
from cohortkit.definitions import build_query
from cohortkit.features.observation import update_observation_features
from cohortkit.features.retention import update_registration_features
from cohortkit.identity.id_map import update_id_map
from cohortkit.identity.resolution import build_phone_lookup
from cohortkit.ingest.partner_reports import import_clicks
from cohortkit.kpi.annotations import add_note, annotate_drops, get_display_notes
from cohortkit.kpi.apps import update_app_metrics
from cohortkit.kpi.cash import update_kpi_by_channel, update_kpi_daily
from cohortkit.kpi.report import update_weekday_report
from cohortkit.period import ALL_TIME, Period
from cohortkit.plans.acquisition_run import STAGES, run_acquisition
from cohortkit.quality.probes import CheckFailed
from cohortkit.revenue.entries import update_entries, update_net_revenue
from cohortkit.revenue.game_stats import update_game_stats
from cohortkit.revenue.user_days import update_user_day, update_user_day_game
from cohortkit.sources.workspace import Workspace
from tests.support import (
    assert_matches_definition,
    assert_matches_sql,
    at,
    make_transaction,
    event,
    list_data_files,
    land_file,
    on,
    collect_sorted_rows,
    stopped_before_publishing,
)

RUN_DATE = on("2024-06-01")
# Maps each result to its daily job and a SQL predicate for the days recomputed on RUN_DATE.
DAILY_JOBS = {
    "device_sessions": (update_device_sessions, "event_day >= '2024-05-31'"),
    "device_day": (update_device_day, "event_day IN ('2024-05-31', '2024-06-01')"),
    "user_activity_day": (update_user_activity, "event_day = '2024-06-01'"),
    "entry_device_asof": (update_entries, "entry_time >= '2024-05-29'"),
    "entry_net_revenue": (update_net_revenue, "close_time >= '2024-05-25'"),
    "user_day": (update_user_day, "event_day = '2024-06-01'"),
    "user_day_game": (update_user_day_game, "event_day = '2024-06-01'"),
    "cash_game_stats": (update_game_stats, "event_day >= '2024-06-01'"),
    "kpi_daily": (update_kpi_daily, "event_day BETWEEN '2024-04-28' AND '2024-06-01'"),
    "kpi_daily_by_channel": (
        update_kpi_by_channel,
        "DATE '2024-06-01' - event_day IN range(35)",
    ),
    "daily_cpi": (update_daily_cpi, "event_day = '2024-06-01'"),
    "app_daily_metrics": (
        update_app_metrics,
        "event_day BETWEEN '2024-05-25' AND '2024-06-01'",
    ),
    "kpi_weekday_report": (update_weekday_report, "report_date = '2024-06-01'"),
}


@pytest.mark.parametrize("name", DAILY_JOBS)
def test_daily_run_matches_full_result_for_its_date_range(
    spark, awkward_dir, tmp_path, name
):
    job, date_filter = DAILY_JOBS[name]
    result_df = job(
        Workspace.open(spark, awkward_dir, str(tmp_path), strict=False), RUN_DATE
    )
    expected_sql = f"FROM ({build_query(name)}) WHERE {date_filter}"
    assert_matches_sql(
        result_df.drop("entry_day", "close_day"), expected_sql, awkward_dir
    )


def test_daily_run_preserves_other_days_and_fails_on_missing_input(workspace):
    def make_ledger(fee):
        return [
            make_transaction(day, f"2024-06-0{day}", "SIGNUP", -fee) for day in (1, 2)
        ]

    update_user_day(workspace(internal_transactions=make_ledger(1)), RUN_DATE, ALL_TIME)
    ws = workspace(strict=True, internal_transactions=make_ledger(5))
    assert collect_sorted_rows(update_user_day(ws, RUN_DATE), "event_day", "cef") == [
        (RUN_DATE, 5),
        (on("2024-06-02"), 1),
    ]
    with pytest.raises(CheckFailed, match="ledger on 2024-06-03"):
        update_user_day(ws, on("2024-06-03"))


def test_late_events_extend_and_merge_stored_sessions(workspace):
    times = {"A": ["05-31 23:40", "05-31 23:50", "06-01 00:20", "06-01 00:25"]}
    times |= {"B": ["06-01 10:00"], "C": ["01-01 10:00", "01-01 10:01"]}
    on_time = [
        event(0, f"2024-{time}", device) for device in times for time in times[device]
    ]
    late = [
        event(0, f"2024-06-01 {time}", device, received_at="2024-06-09")
        for device, time in (("A", "00:05"), ("B", "10:15"))
    ]
    ws = workspace(events_client=on_time + late)
    merge_device_sessions(ws, Period(last=RUN_DATE))
    january_files = list_data_files(ws.table("merged_sessions"), "2024-01")
    with stopped_before_publishing("merged_sessions"):
        merge_device_sessions(ws, Period(on("2024-06-02")))

    merged_df = merge_device_sessions(ws, Period(on("2024-06-02")))
    assert collect_sorted_rows(
        merged_df, "idfv", "duration_s", "absorbed", "change_type"
    ) == [
        ("A", 45 * 60, 2, "extended"),
        ("B", 15 * 60, 0, "inserted"),
        ("C", 60, 1, "kept"),
    ]
    assert (
        january_files
        and list_data_files(ws.table("merged_sessions"), "2024-01") == january_files
    )
    rerun_df = merge_device_sessions(ws, ALL_TIME)
    assert collect_sorted_rows(rerun_df, "start_ts", "end_ts") == collect_sorted_rows(
        merged_df, "start_ts", "end_ts"
    )


def test_late_event_backdates_first_seen_after_interrupted_run(workspace):
    ws = workspace(
        strict=True,
        events_client=[
            event(1, "2024-01-05", idfa="old"),
            event(2, "2024-06-01", user_id=7),
            event(3, "2024-05-30", user_id=7, idfa="old", received_at="2024-06-03"),
        ],
    )
    with pytest.raises(CheckFailed):
        update_id_map(ws, at("2024-01-01"))
    update_id_map(ws, at("2024-06-02"))
    with stopped_before_publishing("device_id_map"):
        update_id_map(ws)
    expected = [("7", at("2024-05-30")), ("old", at("2024-01-05"))]
    assert collect_sorted_rows(update_id_map(ws), "id", "first_seen") == expected
    assert ws.table("id_combinations").read().count() == 3


def test_phone_lookup_uses_identity_tables_without_events(workspace):
    update_id_map(
        workspace(events_client=[event(1, "2024-06-01", synthetic_id="phone")])
    )
    assert collect_sorted_rows(build_phone_lookup(workspace())) == [
        ("phone", "idfv", "A")
    ]


def test_cash_events_are_appended_without_duplicates(workspace):
    events = [event(n, f"2024-06-0{n}", event_name="cashDeposit") for n in (1, 1, 2)]
    ws = workspace(events_client=events)
    for received_period in (Period.day(RUN_DATE), ALL_TIME, ALL_TIME):
        stored_df = extract_cash_events(ws, received_period)
    assert collect_sorted_rows(stored_df, "event_id", "load_run") == [(1, 1), (2, 2)]


def install(load_id: int, device_id: str, network: str, day: int) -> dict:
    dates = {"inserted_on": f"2024-06-0{day}", "install_date": f"2024-06-0{day}"}
    dimensions = {"app_name": "ARENA", "platform": "ios", "network_name": network}
    return {"load_id": load_id, "ad_partner_id": device_id, **dates, **dimensions}


def test_new_install_reports_supersede_stored_reports(workspace):
    initial_installs = [
        install(1, "a", "unattributed", 1),
        install(2, "b", "Net", 1),
        install(3, "c", "Net", 1),
    ]
    update_installs(workspace(ad_partner_installs=initial_installs))
    new_installs = [
        install(4, "a", "Net", 2),
        install(5, "b", "Rival", 2),
        install(6, "c", "Unattributed", 2),
    ]
    ws = workspace(ad_partner_installs=new_installs)
    assert collect_sorted_rows(update_installs(ws, on("2024-06-02")), "load_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert ws.table("attributed_installs").read().count() == 3
    assert ws.table("unattributed_installs").read().isEmpty()


def test_existing_network_aliases_are_not_overwritten(workspace):
    update_network_aliases(workspace(ad_partner_installs=[install(1, "a", "Gull", 5)]))
    new_installs = [install(1, "a", "Gull", 1), install(2, "a", "A-b - iOS", 2)]
    assert collect_sorted_rows(
        update_network_aliases(workspace(ad_partner_installs=new_installs))
    ) == [
        ("A-b - iOS", "AB", at("2024-06-02")),
        ("Gull", "GULLWING", at("2024-06-05")),
    ]


def click(click_id: str, day: str, device_id: str = "d") -> str:
    ids = {"android_id": device_id}
    return json.dumps(
        {
            "click_id": click_id,
            "click_date_adjusted": f"{day} 00:00:00",
            "click_identifiers": ids,
        }
    )


def test_retry_resolves_recent_clicks_and_leaves_others_unchanged(
    workspace, inbox, landing
):
    recent = click("recent", "2024-05-20")
    unknown = click("unknown", "2024-05-20", "x")
    land_file(
        inbox, "click/ARENA/android/2024-05/1.json", recent, recent, unknown, unknown
    )
    land_file(inbox, "click/ARENA/android/2024-04/1.json", click("old", "2024-04-20"))
    import_clicks(workspace(), landing)
    ws = workspace(
        events_client=[event(1, "2024-05-21", android_id="d", synthetic_id="phone")]
    )
    assert collect_sorted_rows(
        retry_clicks(ws, RUN_DATE), "click_id", "match_pass"
    ) == [("recent", 2)]
    stored_rows = collect_sorted_rows(
        ws.table("ad_clicks").read(), "click_id", "synthetic_id"
    )
    assert stored_rows == [
        ("old", None),
        ("recent", "phone"),
        ("unknown", None),
        ("unknown", None),
    ]


def test_assigned_last_click_is_not_overwritten(workspace, inbox, landing):
    ws = workspace(
        events_client=[event(1, "2024-05-21", idfv, android_id=idfv) for idfv in "de"]
    )
    lines = [click("first", "2024-05-01")]
    for new_lines in (
        [],
        [click("second", "2024-05-02"), click("third", "2024-05-02", "e")],
    ):
        land_file(inbox, "click/ARENA/android/2024-05/1.json", *lines, *new_lines)
        import_clicks(ws, landing)
        last_clicks_df = stamp_last_clicks(ws)
    assert collect_sorted_rows(last_clicks_df, "idfv", "last_click_id") == [
        ("d", "first"),
        ("e", "third"),
    ]


def test_refresh_recomputes_only_devices_within_lookback_windows(workspace):
    initial_events = [
        event(1, "2024-01-01", idfv) for idfv in ("active", "paying", "quiet")
    ]
    rebuild_device_totals(workspace(events_client=initial_events))
    new_events = [event(2, "2024-05-31", "active"), event(3, "2024-05-27", "quiet")]
    new_events += [
        event(4, "2024-05-27", "paying", event_name="iapPurchase"),
        event(5, "2024-05-27", "new"),
    ]
    ws = workspace(events_client=initial_events + new_events)
    for _ in range(2):
        totals_df = refresh_device_totals(ws, RUN_DATE, install_days=9, activity_days=1)
        expected = [("active", True), ("new", True), ("paying", True), ("quiet", False)]
        assert collect_sorted_rows(totals_df, "idfv", "refreshed") == expected


def test_summary_overwrites_only_apps_in_current_run(workspace):
    for app, device in (("LANTERN", "L"), ("ARENA", "A1"), ("ARENA", "A2")):
        ws = workspace(events_client=[event(1, "2024-06-01", device, app_name=app)])
        summary_df = update_device_summary(ws, RUN_DATE, horizons=[2])
    assert (
        "day2_bookings" in summary_df.columns
        and "day1_bookings" not in summary_df.columns
    )
    assert collect_sorted_rows(ws.table("all_app_summary").read(), "idfv") == [
        ("A2",),
        ("L",),
    ]


def test_spend_is_merged_only_for_recently_updated_reports(workspace):
    def make_reports(cost):
        updates = {"2024-05-01": "2024-05-29", "2024-05-02": "2024-05-30"}
        return [
            {"start_date": d, "updated_at": t, "adn_cost": cost}
            for d, t in updates.items()
        ]

    update_spend_rollup(workspace(campaign_stats=make_reports("1")), RUN_DATE, ALL_TIME)
    merged_df = update_spend_rollup(
        workspace(campaign_stats=make_reports("5") * 2), RUN_DATE
    )
    assert collect_sorted_rows(merged_df, "cost") == [(1,), (10,)]


def test_rollup_key_with_one_active_payer_is_fully_recomputed(spark):
    rows = [("A", RUN_DATE, 1), ("A", on("2024-01-02"), 1), ("B", on("2024-01-02"), 1)]
    constants = {
        "app_name": "ARENA",
        "platform": "ios",
        "install_day": RUN_DATE,
        "todate_payer": 1,
    }
    summary_df = spark.createDataFrame(
        rows, "network string, last_active_day date, day1_retained int"
    )
    summary_df = summary_df.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    assert collect_sorted_rows(payer_retention(summary_df, Period(RUN_DATE), [1])) == [
        ("ARENA||A||IPHONE||1717200000", 2, 2)
    ]


def test_each_metrics_run_is_versioned_in_history(workspace):
    update_app_metrics(
        workspace(events_client=[event(1, "2024-05-31")]), RUN_DATE, days_back=1
    )
    ws = workspace(events_client=[event(1, "2024-06-01", idfv) for idfv in "AB"])
    assert collect_sorted_rows(
        update_app_metrics(ws, RUN_DATE, days_back=0), "daily_active_users"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        ws.table("app_daily_metrics_history").read(), "version"
    ) == [(1,), (1,), (2,)]


def test_manual_notes_survive_reruns_and_override_automatic_notes(workspace):
    sales = {"2024-05-18": 10, "2024-05-25": 90, "2024-06-01": 10}
    ws = workspace(
        events_client=[
            event(n, day, event_name="iapPurchase", num_attr1=amount)
            for n, (day, amount) in enumerate(sales.items())
        ]
    )
    annotate_drops(ws, RUN_DATE)
    assert "2024-05-25 ($90.00)" in get_display_notes(ws).first().annotation
    for text in ("Outage", "Holiday"):
        add_note(ws, RUN_DATE, text)
    annotate_drops(ws, RUN_DATE)
    assert collect_sorted_rows(get_display_notes(ws), "annotation") == [("Holiday",)]
    assert ws.table("report_notes").read().count() == 3


def test_features_are_overwritten_by_cohort_day(workspace):
    users = [{"user_id": day, "createdate": f"2024-06-0{day}"} for day in (1, 2)]
    update_registration_features(workspace(dim_users=users), ALL_TIME, observed_days=3)
    fees = [
        make_transaction(n, f"2024-06-0{n}", "SIGNUP", -1, user)
        for user in (1, 2)
        for n in (3, 4)
    ]
    ws = workspace(dim_users=users, internal_transactions=fees)
    features_df = update_registration_features(
        ws, Period.day(RUN_DATE), observed_days=3
    )
    assert collect_sorted_rows(features_df, "user_id", "cef") == [(1, 1), (2, 0)]


def test_rerun_overwrites_only_requested_observation_windows(workspace):
    for device, window_lengths in (("A", [1, 2]), ("B", [2])):
        ws = workspace(events_client=[event(1, "2024-05-01", device)])
        update_observation_features(ws, RUN_DATE, lengths=window_lengths)
    actual = [
        collect_sorted_rows(ws.table(f"observation_features_{n}").read(), "idfv")
        for n in (1, 2)
    ]
    assert actual == [[("A",)], [("B",)]]


def test_acquisition_run_resumes_from_interrupted_stage(spark, awkward_dir, tmp_path):
    ws = Workspace.open(spark, awkward_dir, str(tmp_path))
    with stopped_before_publishing("device_summary"):
        run_acquisition(ws, RUN_DATE)
    run_log = collect_sorted_rows(
        run_acquisition(ws, RUN_DATE), "stage_no", "stage", "attempt", "row_count"
    )
    assert [row[1:3] for row in run_log] == list(zip(STAGES, [1, 1, 1, 1, 2, 2, 2, 2]))
    for _, stage, _, row_count in run_log:
        table = ws.table(f"acquisition/{RUN_DATE}/{stage}")
        assert (table.version(), table.read().count()) == (1, row_count)
        assert_matches_definition(table.read(), stage, awkward_dir)
