"""Data quality checks pass on valid data, fail on invalid data, and respect their configuration."""

import pytest

from cohortkit.acquisition.attribution import update_attribution
from cohortkit.acquisition.summary import update_device_summary
from cohortkit.activity.sessions import update_device_sessions
from cohortkit.identity.id_map import update_id_map
from cohortkit.period import ALL_TIME
from cohortkit.quality.arrival import (
    check_gates,
    check_hourly_coverage,
    check_install_volume,
    check_sources,
)
from cohortkit.quality.probes import CheckFailed
from cohortkit.quality.publishing import check_metric_drops
from tests.support import at, make_transaction, event, on, collect_sorted_rows

RUN_DATE = on("2024-03-10")


def test_source_is_ready_once_next_day_data_arrives(workspace):
    def make_logins(*days: str) -> list[dict]:
        return [
            {"user_id": n, "activity_date": f"2024-03-{day}"}
            for day in days
            for n in (1, 2)
        ]

    sources = {"login_activity": "activity_date"}
    with pytest.raises(CheckFailed, match="source readiness"):
        check_sources(
            workspace(strict=True, login_activity=make_logins("09", "10 12:00")),
            RUN_DATE,
            sources=sources,
        )
    ready_ws = workspace(
        strict=True, login_activity=make_logins("09", "10 12:00", "11")
    )
    assert collect_sorted_rows(
        check_sources(ready_ws, RUN_DATE, sources=sources), "ready"
    ) == [(True,)]


def test_hourly_coverage_excludes_hour_skipped_by_dst(workspace):
    hours = [hour for hour in range(24) if hour != 2]
    ws = workspace(
        strict=True,
        events_client=[
            event(h, f"{RUN_DATE} {h:02d}:30", synthetic_id="s") for h in hours
        ],
    )
    assert collect_sorted_rows(
        check_hourly_coverage(ws, RUN_DATE), "expected_hours", "valid"
    ) == [(23, True)]
    with pytest.raises(CheckFailed, match="hourly coverage"):
        check_hourly_coverage(ws, RUN_DATE, zone="UTC")
    check_hourly_coverage(ws, RUN_DATE, zone="UTC", hours=range(6, 12))
    check_hourly_coverage(ws, RUN_DATE, metric="idfa", ignored=[RUN_DATE])


def test_install_volume_tolerates_drop_in_one_app_but_not_two(workspace):
    def make_installs(**run_date_counts: int) -> list[dict]:
        counts = [(app, "2024-03-09", 10) for app in run_date_counts] + [
            (app, str(RUN_DATE), count) for app, count in run_date_counts.items()
        ]
        return [
            {"app_name": app, "install_date": day, "network_name": "Net"}
            for app, day, count in counts
            for _ in range(count)
        ]

    thresholds = {"installs_above": 5, "min_apps": 2, "collapse_from": 9}
    result_df = check_install_volume(
        workspace(strict=True, ad_partner_installs=make_installs(A=3, B=4)),
        RUN_DATE,
        **thresholds,
    )
    assert collect_sorted_rows(result_df, "apps_collapsed", "valid") == [(1, True)]
    with pytest.raises(CheckFailed, match="install volume"):
        check_install_volume(
            workspace(strict=True, ad_partner_installs=make_installs(A=3, B=3)),
            RUN_DATE,
            **thresholds,
        )


def test_metric_drop_to_zero_fails_unless_app_is_exempt(workspace):
    ws = workspace(strict=True, events_client=[event(1, "2024-03-09")])
    with pytest.raises(CheckFailed, match="offending=2"):
        check_metric_drops(ws, RUN_DATE)
    assert check_metric_drops(ws, RUN_DATE, exempt_apps=["ARENA"]).count() == 2


def test_quality_gates_report_status_per_check(workspace):
    days = ["2024-03-09", "2024-03-10 13:00", "2024-03-11"]
    ws = workspace(events_client=[event(n, day) for n, day in enumerate(days)])
    passed = collect_sorted_rows(
        check_gates(ws, RUN_DATE, min_apps=1, min_hours=1).filter("valid"), "check"
    )
    assert [check for (check,) in passed] == [
        "afternoon events_client on 2024-03-10",
        "apps with events all day",
        "events_client on 2024-03-11",
        "volume of devices on 2024-03-10",
    ]


def test_inactive_app_fails_hourly_coverage_unless_excluded(workspace):
    events = [
        event(1, f"{RUN_DATE} 09:30", synthetic_id="s"),
        event(2, "2023-01-01", app_name="OLD"),
    ]
    ws = workspace(strict=True, events_client=events)
    assert (
        check_hourly_coverage(ws, RUN_DATE, expected=["ARENA"], hours=[9]).count() == 1
    )
    for expected_apps in (None, ["ARENA", "NEVER SEEN"]):
        with pytest.raises(CheckFailed, match="offending=1"):
            check_hourly_coverage(ws, RUN_DATE, expected=expected_apps, hours=[9])


def test_device_summary_rejects_stale_upstream_tables(workspace):
    early_events = [event(n, f"2024-03-06 10:0{n}") for n in (1, 2)]
    initial_ws = workspace(events_client=early_events)
    update_attribution(initial_ws)
    update_device_sessions(initial_ws, RUN_DATE, ALL_TIME)
    ws = workspace(
        strict=True,
        events_client=early_events
        + [event(n, f"{RUN_DATE} 10:0{n}", "new") for n in (3, 4)],
        ad_partner_installs=[{"load_id": 1, "install_date": str(RUN_DATE)}],
        internal_transactions=[make_transaction(1, f"{RUN_DATE} 12:00", "WINNINGS", 1)],
    )
    with pytest.raises(
        CheckFailed, match="stored device_attribution.*stored device_sessions"
    ):
        update_device_summary(ws, RUN_DATE)
    update_attribution(ws)
    update_device_sessions(ws, RUN_DATE)
    assert ("new", RUN_DATE) in collect_sorted_rows(
        update_device_summary(ws, RUN_DATE, [1]), "idfv", "last_active_day"
    )


def test_id_map_update_is_idempotent_and_fails_on_stalled_feed(workspace):
    ws = workspace(
        strict=True, events_client=[event(1, f"{RUN_DATE} 09:30", idfa="ad")]
    )
    for _ in range(2):
        assert update_id_map(ws, at(f"{RUN_DATE} 10:00")).count() == 1
    for later_run_time in (at(f"{RUN_DATE} 11:00"), None):
        with pytest.raises(CheckFailed, match="new events"):
            update_id_map(ws, later_run_time)
