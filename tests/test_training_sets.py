"""Feature groups match hand-computed values and join into a training set without a shuffle."""

from dataclasses import replace

import pytest

from cohortkit.features.training_sets import (
    GROUPS,
    assemble_training_set,
    build_device_set,
    update_feature_groups,
)
from cohortkit.period import ALL_TIME, Period
from cohortkit.privacy.erasure import erase_requested
from cohortkit.privacy.stages import DEVICES
from cohortkit.sources.workspace import Workspace
from tests.support import make_transaction, event, on, collect_sorted_rows
from tests.test_plans import explain_plan

RUN_DATE = on("2024-06-20")
TWO_DAY_LOOKBACK_GROUPS = [replace(group, look_back_days=2) for group in GROUPS]
WINNINGS = ["total_winnings", "total_signups", "net_winnings"]
GAME_COLUMNS = ["no_payout_games", "free_games", "paid_games"]
FEE_COLUMNS = ["max_fee", "avg_fee", "median_fee", "var_fee"]


def test_feature_groups_aggregate_users_per_device_and_join_without_shuffle(workspace):
    # Device A's observation window is noon June 10 to noon June 17; the lookback starts on June 8.
    start = "2024-06-08 12:00"
    end = "2024-06-17 12:00"
    before_start = "2024-06-08 11:59:59.999999"
    after_end = "2024-06-17 12:00:00.000001"
    fees_and_purses = [(0, 0), (5, 0), (0, 9), (1, 9), (2, 9), (7, 9), (None, 9)]
    games = [(1, n, start) for n in (0, 1, 2, 3, 3, 6, 99)] + [(2, 4, end), (2, 5, end)]
    games += [(1, 5, before_start), (2, 5, after_end), (3, 5, end)]
    transactions = [
        (1, start, "WINNINGS", 10),
        (2, end, "SIGNUP", -4),
        (2, end, "SIGNUP", None),
    ]
    transactions += [
        (1, before_start, "WINNINGS", 100),
        (2, after_end, "SIGNUP", -100),
        (1, end, "DEPOSIT", 100),
    ]
    logins = [("A", 1, "2024-06-10 12:00"), ("A", 2, end), ("A", 3, after_end)]
    logins += [("single game", 3, "2024-06-13"), ("nobody", None, "2024-01-05")]
    logins += [("not over yet", 1, "2024-06-14")]
    ws = workspace(
        dim_users=[{"user_id": 2, "erasure": {"status": "initiated"}}],
        events_client=[
            event(n, time, idfv, user_id=u) for n, (idfv, u, time) in enumerate(logins)
        ],
        tournaments=[
            {"tournament_id": n, "fee": f, "purse": p}
            for n, (f, p) in enumerate(fees_and_purses)
        ],
        played_games=[
            {"user_id": u, "tournament_id": n, "start_time": t} for u, n, t in games
        ],
        internal_transactions=[
            make_transaction(n, *row, user_id)
            for n, (user_id, *row) in enumerate(transactions)
        ],
    )
    since_february = Period(on("2024-02-01"))
    for install_period in (ALL_TIME, since_february):
        update_feature_groups(
            ws, RUN_DATE, install_period, buckets=3, groups=TWO_DAY_LOOKBACK_GROUPS
        )

    with_fees_df = build_device_set(ws, since_february, since_february.first)
    assert collect_sorted_rows(
        with_fees_df, "idfv", *WINNINGS, *GAME_COLUMNS, *FEE_COLUMNS
    ) == [
        ("A", 10, -4, 6, 2, 1, 4, 7, 2.75, 1.5, pytest.approx(8.25)),
        ("single game", 0, 0, 0, 0, 0, 1, 7, 7.0, 7.0, None),
    ]
    early_start = on("2024-01-31")
    train_df = build_device_set(ws, Period(last=early_start), early_start)
    assert collect_sorted_rows(train_df) == [
        ("nobody", on("2024-01-05"), 0, 0, 0, 0, 0, 0)
    ]
    test_df = build_device_set(ws, since_february, early_start, name="test_set")
    assert (
        test_df.columns
        == train_df.columns
        == ["idfv", "install_day", *WINNINGS, *GAME_COLUMNS]
    )

    erase_requested(ws, stages=(DEVICES,))
    reopened_ws = Workspace.open(
        ws.spark.newSession(), ws.inputs.folder, ws.output.path
    )
    assembled_df = assemble_training_set(reopened_ws, ALL_TIME, since_february.first)
    assert explain_plan(assembled_df).count(
        ") SortMergeJoin"
    ) == 3 and "Exchange" not in explain_plan(assembled_df)
    assert collect_sorted_rows(assembled_df, "idfv", "paid_games") == [
        ("nobody", 0),
        ("single game", 1),
    ]
