"""Erasure removes a requester's name, device and phone IDs from all tables. Users are fictional."""

import hashlib
import json
from functools import partial

import pytest

from cohortkit.acquisition.attribution import update_attribution
from cohortkit.acquisition.casual import update_casual_cohorts
from cohortkit.acquisition.installs import update_first_sources, update_installs
from cohortkit.activity.bitmaps import update_activity_bitmaps
from cohortkit.activity.cash_events import extract_cash_events
from cohortkit.activity.sessions import update_device_sessions
from cohortkit.audiences.feeds import CONTACTS, publish_audience
from cohortkit.features.training_sets import GROUPS, update_feature_groups
from cohortkit.identity.id_map import update_id_map
from cohortkit.ingest import mail
from cohortkit.ingest.export_feeds import USER_AUX
from cohortkit.ingest.exports import import_exports
from cohortkit.ingest.partner_reports import (
    import_clicks,
    import_impressions,
    import_installs,
)
from cohortkit.period import ALL_TIME, RUN_DATE
from cohortkit.privacy.audit import audit_erasure, audit_identifiers, audit_phones
from cohortkit.privacy.erasure import erase_requested
from cohortkit.privacy.rules import STAGE_FIELDS, get_erasure_rule
from cohortkit.privacy.stages import ACCOUNT, DEVICES, PHONES, STAGES, copy_events
from cohortkit.privacy.targets import ErasureTargets
from cohortkit.quality.probes import CheckFailed
from cohortkit.revenue.entries import update_entries
from cohortkit.scoring.imported import import_scores
from cohortkit.session import run_concurrently
from cohortkit.sources.tables import Table
from tests.support import (
    make_transaction,
    event,
    land_file,
    on,
    collect_sorted_rows,
    count_scanned_rows,
    unreadable,
)

REQUEST = {"ticket_no": "T-1", "status": "initiated"}


def make_user_identifiers(user_id: int) -> dict[str, str]:
    """Return identifiers unique to this user, so a text search can locate every copy."""
    return {
        "name": f"Name{user_id}marker",
        "email": f"mail{user_id}marker@example.test",
        "idfv": f"{user_id}EF1CE00-0000-0000-0000-00000000DE71",
        "idfa": f"{user_id}AD1D000-0000-0000-0000-0000000000AD",
        "android_id": f"android{user_id}marker",
        "second_idfv": hashlib.md5(f"android{user_id}marker".encode()).hexdigest(),
        "phone": f"phone{user_id}marker",
        "partner_id": f"partner{user_id}marker",
        "address": f"192.0.2.{user_id}",
    }


def make_user_inputs(user_id: int, inbox) -> dict[str, list[dict]]:
    """Write one user's feed files to the inbox and return their rows for each input table."""
    ids = make_user_identifiers(user_id)
    iphone = {"idfv": ids["idfv"], "idfa": ids["idfa"]}
    tablet = {"idfv": ids["second_idfv"], "android_id": ids["android_id"]}
    account = {
        "user_id": user_id,
        "user_name": ids["name"],
        "synthetic_id": ids["phone"],
    }
    deposit = {**iphone, "event_name": "cashDeposit"}
    registration = {**iphone, "event_name": "registerBegin", "str_attr1": ids["name"]}
    records = {
        "install": {
            "install_device_id": ids["partner_id"],
            "install_devices_ids": iphone,
        },
        "click": {"click_identifiers": f"idfa={ids['idfa'].lower()}"},
        "impression": {
            "impression_identifiers": iphone,
            "impression_original_request": {"ip_address": ids["address"]},
        },
    }
    for feed, record in records.items():
        lines = [json.dumps(record), json.dumps(record)[:-1]]
        land_file(
            inbox, f"{feed}/ARENA/ios/2024-06/{user_id}.json", *lines, modified=100
        )
    lines = [f"{user_id}~{ids['name']}~~", f"{user_id}|{ids['name']}||"]
    land_file(inbox, f"exports/2024-06-01/00/user_aux/{user_id}.ld", *lines)
    land_file(
        inbox,
        f"mail/1_SENT_20240601_{user_id}.txt",
        "riid,email",
        f"1,{ids['email'].upper()}",
    )
    profile = {"username": ids["name"], "email": ids["email"], "guest_play_account": 0}
    dates = {"createdate": "2024-06-01", "last_login": "2024-06-20"}
    install = {"app_name": "ARENA", "platform": "ios", "network_name": "Net", **iphone}
    install |= {"install_date": "2024-06-01", "inserted_on": "2024-06-01"}
    return {
        "dim_users": [{"user_id": user_id, **profile, **dates}],
        "events_client": [
            event(
                10 * user_id + minute, f"2024-06-01 10:0{minute}", **account, **columns
            )
            for minute, columns in enumerate((deposit, registration, tablet, tablet))
        ],
        "internal_transactions": [
            make_transaction(user_id, "2024-06-28 12:00", "SIGNUP", -1, user_id)
        ],
        "ad_partner_installs": [
            {"load_id": user_id, "ad_partner_id": ids["partner_id"], **install}
        ],
        "model_scores": [
            {"score_id": user_id, "idfv": ids["idfv"], "predict_date": "2024-06-08"}
        ],
    }


def run_jobs(ws, landing) -> None:
    def run_acquisition_jobs() -> None:
        update_installs(ws)
        update_first_sources(ws)

    workspace_jobs = (update_attribution, update_activity_bitmaps, import_scores)
    import_jobs = (import_installs, import_clicks, import_impressions, mail.import_mail)
    update_id_map(ws)
    run_concurrently(
        ws.spark,
        run_acquisition_jobs,
        *(partial(job, ws) for job in workspace_jobs),
        *(partial(job, ws, landing) for job in import_jobs),
        partial(import_exports, ws, landing, USER_AUX),
        partial(extract_cash_events, ws, ALL_TIME),
        partial(update_device_sessions, ws, RUN_DATE, ALL_TIME),
        partial(update_entries, ws, RUN_DATE),
        partial(
            update_feature_groups, ws, RUN_DATE, ALL_TIME, buckets=2, groups=GROUPS[:1]
        ),
        partial(publish_audience, ws, CONTACTS, RUN_DATE),
    )
    audit_identifiers(ws)


def find_tables_with_user_data(ws) -> dict[int, set[str]]:
    """Map each test user to the tables containing any of their identifiers (case-insensitive)."""
    table_names = ws.table_names()
    table_rows = run_concurrently(
        ws.spark, *(ws.table(name).read().collect for name in table_names)
    )
    return {
        user_id: {
            name
            for name, rows in zip(table_names, table_rows)
            if any(
                value.lower() in str(rows).lower()
                for value in make_user_identifiers(user_id).values()
            )
        }
        for user_id in (1, 2)
    }


def test_erased_identifiers_stay_absent_from_all_tables_after_rerun(
    workspace, inbox, landing
):
    requester_inputs = make_user_inputs(1, inbox)
    other_inputs = make_user_inputs(2, inbox)
    requester_inputs["dim_users"][0]["erasure"] = REQUEST
    ws = workspace(
        **{
            name: requester_inputs[name] + other_inputs[name]
            for name in requester_inputs
        }
    )
    run_jobs(ws, landing)
    tables_before = find_tables_with_user_data(ws)
    assert tables_before[1] == tables_before[2] and len(tables_before[1]) >= 25

    assert collect_sorted_rows(erase_requested(ws), "status") == [("success",)]
    tables_after = find_tables_with_user_data(ws)
    assert tables_after[1] == set() and tables_after[2] > tables_before[2]
    land_file(
        inbox,
        "exports/2024-06-01/01/user_aux/0.ld",
        f"1~{make_user_identifiers(1)['name']}~~",
    )
    run_jobs(ws, landing)
    assert find_tables_with_user_data(ws) == tables_after
    assert audit_erasure(ws).filter("rows_left > 0").isEmpty()


def test_erasure_rule_is_inferred_from_columns_when_not_defined(workspace):
    ws = workspace(
        strict=True,
        dim_users=[{"user_id": 1, "erasure": REQUEST}],
        events_client=[event(1, "2024-06-01", user_id=1, synthetic_id="A")],
    )
    dfs_by_column = {
        column: ws.spark.createDataFrame(
            [(1, "A"), (2, "B")], f"user_id bigint, {column} string"
        )
        for column in ("idfv", "synthetic_id", "email")
    }
    tables = [
        ws.table(f"new_{column}").overwrite(df) for column, df in dfs_by_column.items()
    ]
    erase_requested(ws, stages=(DEVICES, ACCOUNT, PHONES))
    assert [collect_sorted_rows(table.read()) for table in tables] == [
        [(2, "B")]
    ] * 2 + [[(1, None), (2, "B")]]
    with unreadable(ws.inputs.events.inputFiles()):
        erase_requested(ws, stages=(DEVICES, ACCOUNT, PHONES))

    Table(tables[0].location).overwrite(dfs_by_column["idfv"])
    with pytest.raises(CheckFailed, match="offending=1"):
        audit_erasure(ws)
    assert [stage.field for stage in STAGES] == list(STAGE_FIELDS)
    assert all(
        get_erasure_rule(ACCOUNT.field, f"mail_{kind}", []) for kind in mail.KINDS
    )


def test_phone_erasure_covers_all_apps_but_is_not_transitive(workspace, inbox, landing):
    identities = [
        ("ARENA", "own", 1, "phone"),
        ("LANTERN", "casual", None, "phone"),
        ("LANTERN", "casual", None, "second hop"),
        ("LANTERN", "other", None, "PHONE"),
    ]
    install = {"app_name": "LANTERN", "platform": "ios", "network_name": "Net"}
    install |= {"install_date": "2024-06-01", "inserted_on": "2024-06-01"}
    ws = workspace(
        dim_users=[{"user_id": 1, "erasure": REQUEST}],
        events_client=[
            event(
                n,
                "2024-06-01",
                idfv,
                app_name=app,
                user_id=user_id,
                synthetic_id=phone_id,
            )
            | {"android_id": idfv}
            for n, (app, idfv, user_id, phone_id) in enumerate(identities)
        ],
        ad_partner_installs=[
            {**install, "load_id": n, "ad_partner_id": idfv, "idfv": idfv}
            for n, idfv in enumerate(("casual", "other"))
        ],
    )
    for feed, job in (("click", import_clicks), ("impression", import_impressions)):
        records = (
            {f"{feed}_identifiers": {"android_id": idfv}}
            for idfv in ("casual", "other")
        )
        land_file(
            inbox, f"{feed}/LANTERN/android/2024-06/1.json", *map(json.dumps, records)
        )
        job(ws, landing)
    for job in (update_installs, update_first_sources, copy_events):
        job(ws)
    update_casual_cohorts(ws, RUN_DATE)

    erase_requested(ws, stages=(PHONES,))
    # A later run with no new input must keep the install report whose device no longer resolves.
    update_installs(ws, on("2024-06-02"))
    assert collect_sorted_rows(audit_phones(ws)) == [
        ("casual_purchase_cohorts", "PHONE", 1, 0),
        ("casual_purchase_cohorts", "second hop", 1, 0),
        ("click_report_import", None, 1, 0),
        ("click_report_import", "PHONE", 1, 1),
        ("device_first_source", "PHONE", 1, 0),
        ("events_client", None, 1, 0),
        *(
            ("events_client", phone_id, 1, 1)
            for phone_id in ("PHONE", "phone", "second hop")
        ),
        ("impression_report_import", None, 1, 0),
        ("impression_report_import", "PHONE", 1, 0),
        ("resolve_installs", None, 1, 0),
        ("resolve_installs", "PHONE", 1, 1),
    ]


def test_single_requester_lookup_prunes_unrelated_row_groups(workspace):
    ws = workspace()
    sessions_df = ws.spark.range(200_000, numPartitions=20).selectExpr(
        "md5(string(id)) AS idfv"
    )
    stored_df = ws.table("device_sessions").overwrite(sessions_df).read()
    erasure_targets = ErasureTargets.of(ws.spark.sql("SELECT md5('123456') AS idfv"))
    affected_df = get_erasure_rule(DEVICES.field, "device_sessions", ["idfv"]).affected(
        stored_df, erasure_targets
    )
    assert (affected_df.count(), count_scanned_rows(affected_df)) == (1, 10_000)
