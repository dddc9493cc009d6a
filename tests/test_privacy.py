"""Test that erasure covers every table, is resumable and preserves other users (synthetic data)."""

from pathlib import Path

import pytest

from cohortkit.acquisition.installs import update_installs
from cohortkit.activity.daily import update_device_day
from cohortkit.activity.sessions import update_device_sessions
from cohortkit.audiences.feeds import CONTACTS, FEEDS, publish_audience
from cohortkit.functions.ids import ZERO_UUID
from cohortkit.identity.id_map import update_id_map
from cohortkit.ingest.export_feeds import USER_AUX
from cohortkit.ingest.exports import import_exports
from cohortkit.period import ALL_TIME, RUN_DATE
from cohortkit.plans.acquisition_run import run_acquisition
from cohortkit.plans.housekeeping import list_scratch_folders
from cohortkit.privacy import rules, targets
from cohortkit.privacy.erasure import (
    erase_requested,
    erase_requested_phones,
    mask_requested_events,
)
from cohortkit.privacy.stages import ACCOUNT, ADS, DEVICES
from cohortkit.sources.scratch import materialize
from tests.support import (
    event,
    list_data_files,
    land_file,
    collect_sorted_rows,
    stopped_before_publishing,
)


def tables(*requester_ids: int) -> dict[str, list[dict]]:
    """Build inputs for two users, each with a device, client, install and session on a separate day."""
    devices_by_user = {1: "A", 2: "B"}
    request = {"ticket_no": "T-1", "status": "initiated"}
    return {
        "dim_users": [
            {"user_id": n, "erasure": request if n in requester_ids else None}
            for n in devices_by_user
        ],
        "events_client": [
            event(
                10 * n + minute,
                f"2024-06-0{n} 10:0{minute}",
                device,
                user_id=n,
                user_name="name",
            )
            for n, device in devices_by_user.items()
            for minute in (0, 1)
        ],
        "client_combos": [{"client_id": n, "user_id": n} for n in devices_by_user],
        "ad_partner_installs": [
            {"load_id": n, "platform": "ios", "idfv": device, "idfa": "ad"}
            for n, device in devices_by_user.items()
        ],
    }


def test_erasure_resumes_after_interruption_and_covers_every_table(workspace):
    ws = workspace(**tables(1))
    original_contents = {
        path: path.read_bytes() for path in Path(ws.inputs.folder).iterdir()
    }
    update_id_map(ws)
    with stopped_before_publishing("ad_partner_installs"):
        erase_requested(ws)
    statuses = collect_sorted_rows(
        ws.table("erasure_requests").read(), "status", "account_stage", "ads_stage"
    )
    assert statuses == [("initiated", "completed", None)]
    assert ws.table("device_id_map").read().count() == 2

    for _ in range(2):
        assert collect_sorted_rows(erase_requested(ws)) == [
            (1, "success", 2, 1, 1, 1, 1)
        ]
    assert ws.table("events_client").version() == 1
    events_df = ws.table("events_client").read()
    assert (
        collect_sorted_rows(events_df, "idfv", "user_name")
        == [(ZERO_UUID, None)] * 2 + [("B", "name")] * 2
    )
    for name in ("device_day", "device_id_map", "id_combinations"):
        assert collect_sorted_rows(ws.table(name).read(), "idfv") == [("B",)]
    assert collect_sorted_rows(ws.table("client_combos").read(), "user_id") == [(2,)]
    installs_df = ws.table("ad_partner_installs").read()
    assert collect_sorted_rows(installs_df, "idfv", "idfa") == [
        (None, None),
        ("B", "ad"),
    ]
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )


def test_masking_rewrites_only_partitions_with_requester_events(workspace):
    mask_requested_events(workspace(**tables()))
    ws = workspace(**tables(1))
    unaffected_files = list_data_files(ws.table("events_client"), "2024-06-02")
    first_run_rows = collect_sorted_rows(mask_requested_events(ws), "event_id", "idfv")
    assert first_run_rows == [(10, ZERO_UUID), (11, ZERO_UUID), (20, "B"), (21, "B")]
    assert (
        collect_sorted_rows(mask_requested_events(ws), "event_id", "idfv")
        == first_run_rows
    )
    assert (
        unaffected_files
        and list_data_files(ws.table("events_client"), "2024-06-02") == unaffected_files
    )


@pytest.mark.parametrize("pushed, broadcast", [(0, 0), (0, 10), (10, 10)])
def test_masking_is_consistent_across_pushdown_and_broadcast_thresholds(
    workspace, monkeypatch, pushed, broadcast
):
    monkeypatch.setattr(targets, "PUSHED_KEYS", pushed)
    monkeypatch.setattr(targets, "BROADCAST_KEYS", broadcast)
    inputs = workspace(**tables()).inputs
    duplicate_users_df = inputs.users.filter("user_id = 2").union(
        inputs.users.filter("user_id = 2")
    )
    requesters = targets.ErasureTargets(duplicate_users_df.select("user_id"), size=2)
    masked_df = rules.rules_of("events_stage")["events_client"].apply(
        inputs.events, requesters
    )
    assert (
        collect_sorted_rows(masked_df, "user_id", "idfa")
        == [(1, None)] * 2 + [(2, ZERO_UUID)] * 2
    )


def test_later_request_counts_and_erases_newly_arrived_data(workspace):
    erase_requested(
        workspace(**{name: rows[: len(rows) // 2] for name, rows in tables(1).items()})
    )
    ws = workspace(**tables(1, 2))
    assert collect_sorted_rows(erase_requested(ws)) == [
        (n, "success", 2, 1, 1, 1, 1) for n in (1, 2)
    ]
    assert (
        collect_sorted_rows(ws.table("events_client").read(), "idfv")
        == [(ZERO_UUID,)] * 4
    )
    assert (
        collect_sorted_rows(ws.table("ad_partner_installs").read(), "idfv")
        == [(None,)] * 2
    )
    assert (
        update_id_map(ws).isEmpty()
        and update_device_day(ws, RUN_DATE, ALL_TIME).isEmpty()
    )


def test_erasure_updates_derived_tables_in_place_and_persists_across_reloads(
    workspace, inbox, landing
):
    input_tables = tables(1)
    for n, install in enumerate(input_tables["ad_partner_installs"]):
        install |= {
            "ad_partner_id": str(n),
            "app_name": "ARENA",
            "network_name": "unattributed",
        }
        install |= {"install_date": "2024-06-01", "inserted_on": "2024-06-01"}
    ws = workspace(**input_tables)
    land_file(inbox, "exports/2024-06-01/00/user_aux/0.ld", "1~Ann~~", "2~Bob~~")
    import_exports(ws, landing, USER_AUX)
    update_installs(ws)
    update_device_sessions(ws, RUN_DATE, ALL_TIME)
    run_acquisition(ws, RUN_DATE, last_stage=1)
    unaffected_files = list_data_files(ws.table("device_sessions"), "2024-06-02")

    requests_df = erase_requested(ws, stages=(DEVICES, ACCOUNT, ADS))
    assert collect_sorted_rows(requests_df, "status") == [("initiated",)]
    assert list_data_files(ws.table("device_sessions")) == unaffected_files
    assert collect_sorted_rows(
        ws.table(f"acquisition/{RUN_DATE}/device_day").read(), "idfv"
    ) == [("B",)]
    assert collect_sorted_rows(ws.table("unattributed_installs").read(), "idfa") == [
        (None,),
        ("ad",),
    ]

    land_file(inbox, "exports/2024-06-01/01/user_aux/0.ld", "1~Ann again~~")
    assert collect_sorted_rows(
        import_exports(ws, landing, USER_AUX), "display_name"
    ) == [(None,), ("Bob",)]
    history_df = ws.table("user_aux_history").read()
    assert collect_sorted_rows(history_df, "display_name") == [(None,)] * 2 + [("Bob",)]
    assert collect_sorted_rows(
        update_device_sessions(ws, RUN_DATE, ALL_TIME), "idfv"
    ) == [("B",)]


def test_erased_email_address_is_not_exported_again(workspace):
    input_tables = tables(1)
    for user in input_tables["dim_users"]:
        user |= {"username": "player", "email": f"player{user['user_id']}@example.test"}
        user |= {
            "createdate": "2024-06-01",
            "last_login": "2024-06-20",
            "guest_play_account": 0,
        }
    ws = workspace(**input_tables)
    assert collect_sorted_rows(publish_audience(ws, CONTACTS, RUN_DATE), "user_id") == [
        (1,),
        (2,),
    ]

    erase_requested(ws, stages=(ACCOUNT,))
    assert collect_sorted_rows(CONTACTS.table(ws).read(), "user_id") == [(2,)]
    publish_audience(ws, CONTACTS, RUN_DATE)
    export_dir = ws.output / f"exports/audience_contacts/{RUN_DATE}/0002"
    assert collect_sorted_rows(
        ws.spark.read.csv(export_dir.path, header=True), "user_id"
    ) == [("2",)]
    assert {f"audience_{name}" for name in FEEDS} <= rules.rules_of(
        "account_stage"
    ).keys()

    input_tables["dim_users"][0]["email"] = "player@deleted.invalid"
    contacts_df = publish_audience(
        workspace(**input_tables), CONTACTS, RUN_DATE
    ).filter("user_id = 1")
    assert collect_sorted_rows(contacts_df, "email_address") == [
        ("1@donotreply.example",)
    ]


def test_erasure_removes_device_from_ad_records_and_features(workspace):
    ws = workspace(**tables(1))
    impressions_df = ws.spark.createDataFrame(
        [("ios", device, "phone", "192.0.2.1", "2024-06") for device in "AB"],
        ["platform", "idfv", "synthetic_id", "origination_ip", "report_month"],
    ).selectExpr("*", "string(NULL) AS android_id")
    impressions_table = ws.table("ad_impressions", "report_month").overwrite(
        impressions_df
    )
    features_table = ws.table("install_value_features_7_90").overwrite(
        impressions_df.select("idfv")
    )

    erase_requested(ws, stages=(ADS,))
    for df in (
        impressions_table.read(),
        impressions_table.overwrite(impressions_df).read(),
    ):
        actual = collect_sorted_rows(df, "idfv", "synthetic_id", "origination_ip")
        assert actual == [(None, None, None), ("B", "phone", "192.0.2.1")]
    assert collect_sorted_rows(features_table.read()) == [("B",)]
    assert collect_sorted_rows(
        features_table.overwrite(impressions_df.select("idfv")).read()
    ) == [("B",)]


def test_phone_erasure_traverses_exactly_two_hops(workspace):
    id_links = [
        ("direct", 1, "phone"),
        ("linked", 2, "phone"),
        ("linked", 2, "next phone"),
        ("third hop", None, "next phone"),
        (ZERO_UUID, 1, "phone"),
    ]
    events = [
        event(n, "2024-06-01", device, user_id=user, synthetic_id=phone)
        for n, (device, user, phone) in enumerate(id_links)
    ]
    ws = workspace(dim_users=tables(1)["dim_users"], events_client=events)
    expected = [(ZERO_UUID, "phone"), ("third hop", "next phone")]
    assert collect_sorted_rows(erase_requested_phones(ws), "idfv", "id") == expected


def test_intermediate_results_are_listed_for_retention(workspace):
    ws = workspace(**tables())
    (materialized_file,) = materialize(ws.inputs.users).inputFiles()
    assert any(
        folder in materialized_file for folder, _ in list_scratch_folders(ws).collect()
    )
