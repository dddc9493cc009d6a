"""Test the importers against files on disk. All data is synthetic, some deliberately malformed."""

import gzip
import json
import zipfile
from dataclasses import replace
from decimal import Decimal

import pytest

from cohortkit.ingest.export_feeds import (
    EMAIL_PREFERENCES,
    PLATFORM_TAGS,
    POINT_ACCOUNT,
    PURGE_LIST,
    USER_AUX,
)
from cohortkit.ingest.exports import import_exports, purge_users
from cohortkit.ingest.mail import import_mail
from cohortkit.ingest.partner_reports import (
    import_clicks,
    import_impressions,
    import_installs,
)
from cohortkit.ingest.spend import import_spend
from cohortkit.plans.export_run import run_export_import
from cohortkit.quality.probes import CheckFailed
from cohortkit.session import default_setting
from tests.support import (
    at,
    event,
    list_data_files,
    land_file,
    on,
    collect_sorted_rows,
    stopped_before_publishing,
    unreadable,
)


def test_hourly_import_applies_lookback_and_skips_processed_files(
    workspace, inbox, landing
):
    ws = workspace()
    land_file(
        inbox, "exports/2024-06-27/21/user_aux/0.ld", "1~too old~~", "3~caught up~~"
    )
    land_file(
        inbox, "exports/2024-06-27/23/user_aux/0.ld", "1~old~~1.00", "2~b~~", "x~bad~~"
    )
    land_file(inbox, "exports/2024-06-28/01/user_aux/0.ld", "1~~~")
    for _ in range(2):
        result_df = import_exports(
            ws, landing, USER_AUX, at("2024-06-28 01:00"), look_back_hours=3
        )
        assert collect_sorted_rows(result_df, "user_id", "display_name") == [
            (1, None),
            (2, "b"),
        ]

    result_df = import_exports(ws, landing, USER_AUX)
    assert collect_sorted_rows(result_df, "user_id", "display_name") == [
        (1, None),
        (2, "b"),
        (3, "caught up"),
    ]
    assert ws.table("user_aux_history").read().dropna(subset=["loaded_at"]).count() == 5
    rejects_df = ws.table("user_aux_rejects").read()
    assert collect_sorted_rows(rejects_df) == [
        ("exports/2024-06-27/23/user_aux/0.ld", "x~bad~~", 1)
    ]
    file_log_df = ws.table("user_aux_files").read()
    assert collect_sorted_rows(file_log_df, "load_run", "accepted", "rejected") == [
        (1, 1, 0),
        (1, 2, 1),
        (2, 2, 0),
    ]
    assert (
        ws.table("user_aux").version() == 2
    ), "a run without new files rewrites nothing"


@pytest.mark.parametrize(
    "stop", ["platform_tags", "platform_tags_history", "platform_tags_files"]
)
def test_interrupted_import_resumes_without_data_loss_or_duplicates(
    workspace, inbox, landing, stop
):
    ws = workspace()
    land_file(inbox, "exports/2024-06-27/00/platform_tags/0.ld", "1~a", "1~", "bad")
    with stopped_before_publishing(stop):
        import_exports(ws, landing, PLATFORM_TAGS)
    land_file(inbox, "exports/2024-06-27/01/platform_tags/0.ld", "1~", "2~b")
    result_df = import_exports(ws, landing, PLATFORM_TAGS)
    assert collect_sorted_rows(result_df, "user_id", "tag") == [
        (1, None),
        (1, "a"),
        (2, "b"),
    ]
    row_counts = [
        ws.table(f"platform_tags_{suffix}").read().count()
        for suffix in ("history", "rejects", "files")
    ]
    assert row_counts == [4, 1, 2]


def test_recent_upsert_preserves_old_partitions_and_resumes_after_interruption(
    workspace, inbox, landing
):
    ws = workspace()
    old_ts = "2023-01-01 00:00:00"
    recent_ts = "2024-06-01 00:00:00"
    land_file(
        inbox,
        "exports/2024-06-28/00/point_account/0.ld",
        f"1~10~{old_ts}",
        f"2~20~{recent_ts}",
    )
    import_exports(ws, landing, POINT_ACCOUNT)
    old_files = list_data_files(ws.table("point_account"), "2023-01")

    land_file(
        inbox, "exports/2024-06-29/00/point_account/0.ld", f"1~11~{recent_ts}", "2~21~"
    )
    with stopped_before_publishing("point_account_files"):
        import_exports(ws, landing, POINT_ACCOUNT, at("2024-06-29"), recent_days=90)
    result_df = import_exports(
        ws, landing, POINT_ACCOUNT, at("2024-06-29"), recent_days=90
    )
    assert collect_sorted_rows(result_df, "account_id", "points") == [
        (1, 10),
        (1, 11),
        (2, 21),
    ]
    assert old_files and old_files <= list_data_files(ws.table("point_account"))


def test_purge_removes_users_from_table_and_history(workspace, inbox, landing):
    ws = workspace()
    land_file(
        inbox, "exports/2024-06-28/00/email_preferences/0.ld", "1~1~1", "1~2~0", "2~1~"
    )
    land_file(inbox, "exports/2024-06-27/00/user_ids_to_purge/0.ld", "1", "two")
    for feed in (EMAIL_PREFERENCES, PURGE_LIST):
        import_exports(ws, landing, feed)
    assert collect_sorted_rows(
        purge_users(ws, EMAIL_PREFERENCES), "user_id", "value"
    ) == [(2, None)]
    assert collect_sorted_rows(
        ws.table("email_preferences_history").read(), "user_id"
    ) == [(2,)]


def land_compressed_file(folder, name: str, *lines: str):
    """Write a gzip file and return its path. Unlike plain text, it is unreadable once corrupted."""
    land_file(folder, name)
    (folder / name).write_bytes(gzip.compress("\n".join(lines).encode()))
    return folder / name


def test_catch_up_import_does_not_open_processed_files(workspace, inbox, landing):
    ws = workspace()
    processed_file = land_compressed_file(
        inbox, "exports/2024-06-27/00/user_aux/0.ld.gz", "1~a~~"
    )
    import_exports(ws, landing, USER_AUX)
    land_file(inbox, "exports/2024-06-27/00/user_aux/[1] {x}*.ld", "2~b~~")
    with unreadable([processed_file]):
        assert collect_sorted_rows(
            import_exports(ws, landing, USER_AUX), "display_name"
        ) == [("a",), ("b",)]


def test_single_key_batch_rewrites_one_shard(workspace, inbox, landing):
    ws = workspace()
    land_file(
        inbox,
        "exports/2024-06-27/01/user_aux/0.ld",
        *(f"{n}~old~~" for n in range(100)),
    )
    import_exports(ws, landing, USER_AUX)
    files_before = list_data_files(ws.table("user_aux"))
    land_file(inbox, "exports/2024-06-27/02/user_aux/0.ld", "7~new~~")
    import_exports(ws, landing, USER_AUX)
    assert (
        len(files_before),
        len(files_before - list_data_files(ws.table("user_aux"))),
    ) == (USER_AUX.shards, 1)

    land_file(inbox, "exports/2024-06-27/00/user_aux/0.ld", "7~oldest~~")
    land_file(inbox, "exports/2024-06-27/03/user_aux/0.ld", "8~new~~")
    result_df = import_exports(ws, landing, replace(USER_AUX, shards=3))
    assert len(ws.table("user_aux").partitions()) == 3
    expected = [(n, "new" if n in (7, 8) else "old") for n in range(100)]
    assert collect_sorted_rows(result_df, "user_id", "display_name") == expected


def test_hourly_run_continues_after_feed_failure_and_purges_last(
    workspace, inbox, landing
):
    ws, run_hour = workspace(), at("2024-06-27 06:00")
    corrupt_file = land_compressed_file(
        inbox, "exports/2024-06-27/05/user_aux/0.ld.gz", "1~a~~", "bad"
    )
    land_file(inbox, "exports/2024-06-27/01/email_preferences/0.ld", "1~1~1", "2~1~1")
    land_file(inbox, "exports/2024-06-27/05/user_ids_to_purge/0.ld", "1", "01")
    out_of_window_files = [
        land_compressed_file(
            inbox,
            f"exports/2024-06-27/{hour}/email_preferences/0.ld.gz",
            "1~2~1",
            "3~1~",
        )
        for hour in ("00", "06")
    ]
    columns = ("run_no", "feed", "accepted", "rejected", "stored_rows")
    with unreadable(out_of_window_files):
        with unreadable([corrupt_file]), pytest.raises(
            ExceptionGroup, match=r": user_aux\b[^,]*$"
        ):
            run_export_import(ws, landing, run_hour)
        assert collect_sorted_rows(ws.table("email_preferences").read(), "user_id") == [
            (2,)
        ]
        run_export_import(ws, landing, run_hour)
        versions = {name: ws.table(name).version() for name in ws.table_names()}
        run_export_import(ws, landing, run_hour)
        assert versions == {name: ws.table(name).version() for name in ws.table_names()}
    assert collect_sorted_rows(run_export_import(ws, landing), *columns) == [
        (1, "email_preferences", 2, 0, 1),
        (1, "user_ids_to_purge", 2, 0, 1),
        (2, "user_aux", 1, 1, 1),
        *[(3, "email_preferences", 2, 0, 2)] * 2,
    ]


def test_mail_import_loads_plain_and_zipped_files_and_replaces_rows_on_reload(
    workspace, inbox, landing
):
    ws = workspace()
    land_file(inbox, "mail/1_SENT_20240628_0.txt", "riid,message_size", "1,10", "2,20")
    land_file(inbox, "mail/1_FAIL_20240628_0.txt", "riid,reason", "1,a,b")
    land_file(inbox, "mail/1_OPT_OUT_20240628_0.txt", "riid", "1")
    with zipfile.ZipFile(inbox / "mail/1_SENT_20240629_0.zip", "w") as archive:
        archive.writestr("1_SENT_20240629_0.txt", 'email,riid\n"a,""b""",3\n')
    assert collect_sorted_rows(
        import_mail(ws, landing), "kind", "status", "records"
    ) == [
        ("fail", "failed", 1),
        ("opt_out", "skipped", 1),
        ("sent", "loaded", 1),
        ("sent", "loaded", 2),
    ]
    sent_rows = collect_sorted_rows(
        ws.table("mail_sent").read(), "riid", "email", "message_size"
    )
    assert sent_rows == [(1, None, 10), (2, None, 20), (3, 'a,"b"', None)]

    land_file(inbox, "mail/1_SENT_20240628_0.txt", "riid")
    import_mail(ws, landing, "*_SENT_20240628_*")
    assert collect_sorted_rows(ws.table("mail_sent").read(), "riid") == [(3,)]
    assert ws.table("mail_files").read().count() == 4


def test_header_is_detected_when_file_is_split_across_partitions(
    spark, workspace, inbox, landing
):
    ws = workspace()
    land_file(inbox, "mail/1_OPEN_1.txt", "riid,email", *(f"{n},x" for n in range(300)))
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", 200):
        import_mail(ws, landing)
    assert collect_sorted_rows(ws.table("mail_open").read(), "riid") == [
        (n,) for n in range(300)
    ]


def click(click_id: str, **ids: str) -> str:
    return json.dumps({"click_id": click_id, "click_identifiers": ids})


def test_delivery_overwrites_only_its_app_platform_and_month(workspace, inbox, landing):
    ws = workspace(
        events_client=[event(1, "2024-01-01", android_id="d", synthetic_id="phone")]
    )
    land_file(inbox, "click/ARENA/ios/2024-01/1.json", click("replaced"), modified=100)
    land_file(
        inbox,
        "click/ARENA/android/2024-01/1.json",
        click("other", android_id="d"),
        modified=100,
    )
    land_file(inbox, "click/ARENA/ios/2024-02/1.json", click("later"), modified=100)
    import_clicks(ws, landing)
    february_files = list_data_files(ws.table("ad_clicks"), "2024-02")

    land_file(
        inbox, "click/ARENA/ios/2024-01/2.json", click("new"), "{cut", modified=200
    )
    clicks_df = import_clicks(ws, landing, "ARENA/ios/2024-01")
    expected = [("later", None), ("new", None), ("other", "phone")]
    assert collect_sorted_rows(clicks_df, "click_id", "synthetic_id") == expected
    assert list_data_files(ws.table("ad_clicks"), "2024-02") == february_files
    assert collect_sorted_rows(ws.table("click_rejects").read(), "line") == [("{cut",)]
    assert collect_sorted_rows(
        ws.table("click_audit").read(), "rejected", "passed"
    ) == [(0, True), (1, False)]


def test_delivery_can_span_multiple_files(workspace, inbox, landing):
    ws = workspace()
    for name, mtime in {"old": 100, "part-1": 900, "part-2": 901}.items():
        land_file(
            inbox, f"click/ARENA/ios/2024-01/{name}.json", click(name), modified=mtime
        )
    for name, mtime in {"listed": 100, "slow": 9000, "stray": 9001}.items():
        land_file(
            inbox, f"click/ARENA/ios/2024-02/{name}.json", click(name), modified=mtime
        )
    land_file(inbox, "click/ARENA/ios/2024-02/manifest.txt", "listed.json", "slow.json")
    loaded_rows = collect_sorted_rows(import_clicks(ws, landing), "click_id")
    assert loaded_rows == [("listed",), ("part-1",), ("part-2",), ("slow",)]
    assert collect_sorted_rows(
        ws.table("click_files").read().filter("superseded"), "file_path"
    ) == [
        ("click/ARENA/ios/2024-01/old.json",),
        ("click/ARENA/ios/2024-02/stray.json",),
    ]


def test_exceeding_reject_threshold_leaves_staged_installs_unchanged(
    workspace, inbox, landing
):
    ws = workspace(strict=True)
    query_string = "keyword=100%+sure&adgroup=a&adgroup=b&adgroup="
    land_file(
        inbox,
        "install/ARENA/ios/2024-01/1.json",
        json.dumps({"install_original_request": query_string}),
    )
    import_installs(ws, landing)
    land_file(inbox, "install/ARENA/ios/2024-02/1.json", "{}", "[]")
    with pytest.raises(CheckFailed, match="rejected=1"):
        import_installs(ws, landing)
    staged_df = ws.table("staged_installs").read()
    assert collect_sorted_rows(staged_df, "request_keyword", "request_adgroup") == [
        ("100% sure", "b")
    ]


def test_impression_timestamps_are_converted_from_utc_to_pacific(
    workspace, inbox, landing
):
    timestamps = ["2024-03-10 09:59:59", "2024-03-10 10:00:00"]
    lines = (json.dumps({"impression_date_adjusted": ts}) for ts in timestamps)
    land_file(inbox, "impression/ARENA/ios/2024-03/1.json", *lines)
    actual = collect_sorted_rows(
        import_impressions(workspace(), landing), "impression_date"
    )
    assert actual == [(at("2024-03-10 01:59:59"),), (at("2024-03-10 03:00"),)]


def test_spend_delivery_overwrites_only_its_date_partition(workspace):
    def make_spend_row(spend_day: int, delivery_day: int, cost: str) -> dict:
        dates = {
            "start_date": f"2024-06-0{spend_day}",
            "updated_at": f"2024-06-0{delivery_day}",
        }
        return {**dates, "adn_cost": cost}

    initial_rows = [
        make_spend_row(1, 4, "1.005"),
        make_spend_row(2, 4, "2"),
        make_spend_row(2, 4, "3"),
        make_spend_row(3, 4, "4"),
    ]
    import_spend(workspace(campaign_stats=initial_rows))
    ws = workspace(
        strict=True,
        campaign_stats=[
            *initial_rows,
            make_spend_row(2, 5, "N/A (late)"),
            make_spend_row(3, 5, "1,2"),
        ],
    )
    files_before = list_data_files(ws.table("ad_spend"), "2024-06-01")
    with pytest.raises(CheckFailed, match="offending=1"):
        import_spend(ws, delivered_since=on("2024-06-05"))
    assert collect_sorted_rows(ws.table("ad_spend").read(), "adn_cost") == [
        (0,),
        (Decimal("1.01"),),
    ]
    assert list_data_files(ws.table("ad_spend"), "2024-06-01") == files_before
    assert collect_sorted_rows(ws.table("ad_spend_rejects").read(), "adn_cost") == [
        ("1,2",)
    ]
