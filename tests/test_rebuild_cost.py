"""Rebuilding event-derived tables does not sort or materialize the full events table."""

from unittest.mock import patch

from cohortkit.acquisition.sources import CohortSources
from cohortkit.activity import sessions
from cohortkit.period import ALL_TIME, RUN_DATE
from tests.support import at, event, get_physical_plan, collect_sorted_rows

EVENTS = [
    event(n, f"2024-06-01 10:{minute:02d}", device_model=model)
    for n, (minute, model) in enumerate(
        [(0, "a"), (0, "c"), (0, None), (9, "b"), (20, "a"), (50, None), (51, "a")]
    )
]


def test_events_are_aggregated_into_intervals_before_sorting(workspace):
    sessions_df = sessions.build_device_sessions(
        workspace(events_client=EVENTS).inputs.events
    )
    assert "HashAggregate" in get_physical_plan(sessions_df).rpartition("Sort")[2]
    assert collect_sorted_rows(sessions_df, "duration_s", "device_model") == [
        (60, "a"),
        (1200, "c"),
    ]


def test_install_time_lookup_reuses_stored_sessions(workspace):
    ws = workspace(events_client=EVENTS)
    sessions.update_device_sessions(ws, RUN_DATE, ALL_TIME)
    with patch.object(sessions, "outline_of", side_effect=AssertionError):
        devices_df = CohortSources(ws).devices
    assert collect_sorted_rows(devices_df, "idfv", "install_time") == [
        ("A", at("2024-06-01 10:00"))
    ]
