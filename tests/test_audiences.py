"""Tests for audience snapshots and outbound exports. All email addresses are synthetic."""

import csv
import gzip
from hashlib import sha3_256
from pathlib import Path

import pytest

from cohortkit.audiences import profiles
from cohortkit.audiences.feeds import (
    CONTACTS,
    SUMMARY,
    UNSUBSCRIBE,
    audience_unsub_export,
    publish_audience,
)
from cohortkit.definitions import build_query
from cohortkit.plans.housekeeping import list_retired_folders
from cohortkit.quality.probes import CheckFailed
from cohortkit.revenue.partners import export_statements
from tests.support import make_transaction, on, collect_sorted_rows, run_sql


def user(user_id: int, email: str, **columns) -> dict:
    times = {"createdate": "2024-06-01 09:00", "last_login": "2024-06-01"}
    return {"user_id": user_id, "email": email, "user_banned": 0, **times, **columns}


def read_latest_export(ws, name: str) -> list[dict]:
    """Return the records from an export's latest delivery, sorted by user ID."""
    records = []
    for part_file in max(Path(ws.output.path, "exports", name).iterdir()).glob(
        "*.csv.gz"
    ):
        with gzip.open(part_file, "rt", encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return sorted(records, key=lambda record: record["user_id"])


def test_only_changes_are_exported_and_old_snapshots_expire(workspace):
    initial_users = [
        user(1, "same@a.example"),
        user(2, "old@a.example"),
        user(3, "gone@a.example"),
    ]
    for day in ("2024-06-01", "2024-06-02"):
        publish_audience(workspace(dim_users=initial_users), CONTACTS, on(day))
    ws = workspace(
        dim_users=[
            initial_users[0],
            user(2, ' "x",y@a.example'),
            user(4, "new@a.example"),
        ]
    )
    for _ in range(2):
        snapshot = publish_audience(ws, CONTACTS, on("2024-06-08"))
        exported_emails = [
            record["email_address"]
            for record in read_latest_export(ws, "audience_contacts/2024-06-08")
        ]
        assert exported_emails == [' "x",y@a.example', "new@a.example"]
    assert snapshot.count() == 3
    assert read_latest_export(ws, "audience_contacts/2024-06-02") == []
    retained_dates = [
        partition["run_date"] for partition in CONTACTS.table(ws).partitions()
    ]
    assert retained_dates == ["2024-06-02", "2024-06-08"]
    assert (
        collect_sorted_rows(list_retired_folders(ws), "table")
        == [("audience_contacts",)] * 2
    )


def test_snapshot_is_not_published_without_afternoon_accounts(workspace):
    ws = workspace(strict=True, dim_users=[user(1, "a@a.example")])
    with pytest.raises(CheckFailed, match="afternoon accounts"):
        publish_audience(ws, SUMMARY, on("2024-06-01"))
    assert not SUMMARY.table(ws).exists()


def test_unsubscribe_keys_are_email_hashes(spark, data_dir):
    contacts_sql = (
        f"SELECT user_id, email_address FROM ({build_query('mail_contacts')})"
    )
    _, members = run_sql(
        f"{contacts_sql} WHERE user_banned = 0 AND last_login >= '2023-07-01'", data_dir
    )
    assert collect_sorted_rows(audience_unsub_export(spark, data_dir)) == [
        (user_id, f"o{900_000_000 - user_id}", sha3_256(email.encode()).hexdigest())
        for user_id, email in sorted(members)
    ]


def test_unsubscribe_export_excludes_plaintext_emails(workspace):
    ws = workspace(dim_users=[user(900_000_001, "secret@a.example")])
    publish_audience(ws, UNSUBSCRIBE, on("2024-06-01"))
    (record,) = read_latest_export(ws, "audience_unsubscribe/2024-06-01")
    assert record["obfuscated_user_id"] == "o-1"
    assert "secret" not in str(record)


def test_loyalty_lookback_crosses_year_boundary(workspace):
    months = [(2023, 11, 1000), (2023, 12, 2499), (2023, 12, 1), (2024, 12, 9999)]
    club_months = [
        dict(zip(("year", "month", "games_played"), month)) for month in months
    ]
    ws = workspace(dim_users=[user(1, "a@a.example", club_months=club_months)])
    actual = collect_sorted_rows(profiles.loyalty(ws.inputs, on("2024-01-31")))
    assert actual == [(1, 100_000, 250_000, None, "SILVER", "GOLD", None)]


def test_exports_separate_daily_statement_per_partner(workspace):
    ws = workspace(
        dim_users=[user(n, "a@a.example", advertiser_id=f"pa10{n}") for n in (1, 3)],
        internal_transactions=[
            make_transaction(1, f"2024-06-0{day}", "SIGNUP", -10, n)
            for n in (1, 3)
            for day in (1, 2)
        ],
    )
    export_statements(ws, on("2024-06-01"))
    actual = {
        partner: [
            (r["user_id"], r["reward_points"])
            for r in read_latest_export(ws, f"{partner}/2024-06-01")
        ]
        for partner in ("mailbox", "rewards", "points")
    }
    assert actual == {"mailbox": [("1", "")], "rewards": [], "points": [("3", "40.00")]}
