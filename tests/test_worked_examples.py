"""Boundary tests for business rules, with manually calculated expected results."""

import hashlib
from decimal import Decimal

from cohortkit.period import add_days
from tests.support import at, make_transaction, event, on, collect_sorted_rows

START = on("2024-03-01")


def day(offset: int, time_of_day: str = "12:00") -> str:
    return f"{add_days(START, offset)} {time_of_day}"


def add_sequential_ids(rows: list[dict], id_column: str) -> list[dict]:
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, 1)]


def ledger(*rows: tuple, **columns) -> list[dict]:
    """Build transactions from (user ID, day offset, type, amount[, extra columns]) tuples."""
    return [
        make_transaction(
            n, day(offset), txn_type, amount, user, **columns, **dict(*extra)
        )
        for n, (user, offset, txn_type, amount, *extra) in enumerate(rows, 1)
    ]


def games(*rows: tuple) -> list[dict]:
    """Build played_games rows from (user ID, day offset[, extra columns]) tuples."""
    game_rows = [
        {"user_id": user, "start_time": day(offset), **dict(*extra)}
        for user, offset, *extra in rows
    ]
    return add_sequential_ids(game_rows, "game_id")


def install(network: str, idfv: str = "A", **columns) -> dict:
    base_row = {
        "app_name": "ARENA",
        "platform": "ios",
        "network_name": network,
        "idfv": idfv,
    }
    return {**base_row, "install_date": day(0), "inserted_on": day(0), **columns}


def test_deposit_spikes(report):
    # User ID -> (account age in days, days since first deposit, {days before START: deposit}).
    cases = {
        1: (30, 10, {1: 100, 0: 600.01}),
        2: (30, 10, {1: 100, 0: 600}),
        3: (29, 10, {1: 100, 0: 700}),
        4: (30, 10, {2: 500, 1: 700, 0: 1200}),
        5: (30, 10, {2: 500, 1: 700, 0: 1200.5}),
        6: (30, 10, {3: 1, 0: 900}),
        7: (400, 180, {99: 14_200, 1: 100, 0: 700}),
        8: (400, 180, {99: 14_200.01, 1: 100, 0: 700}),
        9: (400, 179, {99: 14_200.01, 1: 100, 0: 700}),
    }
    result_df = report(
        "fraud_deposit_spike",
        dim_users=[
            {
                "user_id": user,
                "createdate": day(-account_age),
                "real_money_date": day(-payer_days),
            }
            for user, (account_age, payer_days, _) in cases.items()
        ],
        internal_transactions=ledger(
            *(
                (u, -days_ago, "Wallet-Deposit", n)
                for u, c in cases.items()
                for days_ago, n in c[2].items()
            )
        ),
    )
    expected = [(1, 100, 500.01), (5, 600, 600.5), (7, 100, 600), (9, 100, 600)]
    assert collect_sorted_rows(result_df, "user_id", "baseline", "increase") == expected


def test_idle_depositors(report):
    deposit_days = {1: 0, 2: 0, 3: 0, 4: 110, 5: 111}
    result_df = report(
        "fraud_idle_depositors",
        dim_users=[
            {"user_id": u, "real_money_date": day(n)} for u, n in deposit_days.items()
        ],
        played_games=games((1, -1), (1, 11), (2, 10)),
        internal_transactions=ledger(
            (1, 0, "DEPOSIT", 20),
            (1, 0, "DEPOSIT", None),
            (1, 1, "DEPOSIT", 5),
            (2, 0, "DEPOSIT", 20),
            (3, 1, "DEPOSIT", 20),
            (4, 110, "REFUND", 1),
            (5, 111, "DEPOSIT", 20),
        ),
    )
    assert collect_sorted_rows(
        result_df, "user_id", "alert_day", "deposits", "deposit_amount"
    ) == [
        (1, on("2024-03-12"), 1, 20),
        (4, on("2024-06-30"), 0, 0),
    ]


def test_large_prizes(report):
    purses = [(1, 2100), (1, 2099.99), (0, 9999)]
    fixed = [
        {"type_name": "Open Entry", "fee": fee, "purse": purse} for fee, purse in purses
    ]
    progressive = [{"type_name": "Progressive", "prize_percent": 80}] * 2
    result_df = report(
        "fraud_large_prize",
        tournaments=add_sequential_ids(
            [{**row, "reg_close": day(0)} for row in fixed + progressive],
            "tournament_id",
        ),
        internal_transactions=ledger(
            (1, 0, "SIGNUP", -1000, {"product_id": 4, "play_money_amount": -250}),
            (1, 0, "SIGNUP", -1249.99, {"product_id": 5, "deposit_credits_amount": -9}),
        ),
    )
    assert collect_sorted_rows(result_df, "tournament_id", "prize") == [
        (1, 2100),
        (4, 1000),
    ]


KPI_TABLES = {
    "dim_users": add_sequential_ids(
        [
            {"createdate": day(0), "real_money_date": day(0)},
            {"createdate": day(0), "guest_play_account": 0, "real_money_date": day(1)},
            {
                "createdate": day(-9),
                "guest_play_account": 1,
                "guest_convert_date": day(0),
            },
        ],
        "user_id",
    ),
    "played_games": games(
        (1, 0, {"finish_time": day(0)}), (2, 0), (3, 0, {"finish_time": day(1)}), (9, 0)
    ),
    "login_activity": [
        {"user_id": user, "activity_date": day(0), "platform_id": platform}
        for user, platform in [(1, 3), (1, 2), (1, None), (3, 4)]
    ],
    "client_combos": [{"client_id": 1, "device": "phone", "platform": "skill-sprint"}],
    "internal_transactions": ledger(
        (1, 0, "SIGNUP", -8, {"client_id": 1}),
        (1, 0, "SIGNUP", None),
        (1, 0, "WINNINGS", 6),
        (1, 0, "DEPOSIT", 60, {"client_id": 1}),
        (1, 0, "Wallet-Deposit", 40),
        (2, 0, "DEPOSIT", 99.99),
        (1, 0, "BONUS-CR", 1, {"description": "a CHUM gift"}),
        (2, 0, "BONUS-CR", 1, {"description": "chum"}),
    ),
}


def test_daily_kpis(report):
    result_row = (
        report("kpi_daily", **KPI_TABLES).filter(f"event_day = '{START}'").first()
    )
    assert result_row.asDict() == {
        "event_day": START,
        "registrations": 2,
        "guest_accounts": 1,
        "ftds": 1,
        "new_players": 1,
        "daus": 2,
        "daps": 4,
        "cash_free_players": 1,
        "practice_players": 2,
        "umps": 1,
        "cef": 8,
        "nar": 2,
        "margin": 0.25,
        "deposits": Decimal("199.99"),
        "depositors": 2,
        "depositors_100_plus": 1,
        "promo_users": 1,
    }


def test_daily_kpis_by_channel(report):
    result_df = report("kpi_daily_by_channel", **KPI_TABLES).filter(
        f"event_day = '{START}'"
    )
    assert collect_sorted_rows(
        result_df, "channel", "daus", "registrations", "cef", "depositors", "ftds"
    ) == [
        ("app", 2, 1, 8, 1, 1),
        ("desktop", 0, 0, 0, 2, 1),
        ("moweb", 1, 1, 0, 0, 0),
    ]


def test_game_stats_use_same_margin_across_platforms(report):
    result_df = report(
        "cash_game_stats",
        dim_users=add_sequential_ids(
            [{"createdate": day(0)}, {"createdate": day(-1)}], "user_id"
        ),
        tournaments=[{"tournament_id": 1, "gametype_id": 5}],
        client_combos=[
            {
                "client_id": 1,
                "device": "x",
                "platform": "skill-app",
                "operating_system": "iOS 17",
            }
        ],
        internal_transactions=ledger(
            (1, 0, "SIGNUP", -2),
            (2, 0, "SIGNUP", -6, {"client_id": 1}),
            (9, 0, "SIGNUP", -8),
            (9, 0, "WINNINGS", 12),
            product_id=1,
        ),
    )
    assert collect_sorted_rows(
        result_df, "platform", "margin", "nar", "new_players", "legacy_players"
    ) == [
        ("DESKTOP", 0.25, 0.5, 1, 0),
        ("IOS", 0.25, 1.5, 0, 1),
    ]


def test_net_revenue_counts_entries_without_a_device(report):
    result_df = report(
        "entry_net_revenue",
        # 12:00 in the ledger time zone is 09:00 in the app time zone.
        events_client=[
            event(1, day(0, "09:00"), "tied", user_id=1),
            event(2, day(0, "09:00"), "A", user_id=1),
            event(3, day(0, "09:01"), "late", user_id=2),
        ],
        internal_transactions=ledger(
            *((user, 0, "SIGNUP", -3) for user in (1, 2, 3)),
            (2, 1, "WINNINGS", 10),
            (3, 2, "WINNINGS", None),
            product_id=1,
        ),
    )
    assert collect_sorted_rows(
        result_df, "idfv", "total_entries", "close_time", "entry_nar"
    ) == [("A", 3, at(day(2, "09:00")), Decimal("-0.3333"))]


def test_depositor_cohorts(report):
    result_df = report(
        "depositor_cohorts",
        dim_users=add_sequential_ids(
            [{"real_money_date": day(n)} for n in (0, 0, 106, 107)], "user_id"
        ),
        internal_transactions=ledger(
            (1, 0, "DEPOSIT", 10),
            (1, 7, "DEPOSIT", 5),
            (1, 30, "Withdraw-Check", -4),
            (2, 0, "DEPOSIT", 1),
            (2, 8, "DEPOSIT", 2),
            (2, 31, "DEPOSIT", 99),
            (1, 7, "SIGNUP", -1),
            (2, 14, "SIGNUP", -1),
            (3, 114, "SIGNUP", -1),
            (4, 115, "SIGNUP", -1),
        ),
    )
    assert [row[1:9] for row in collect_sorted_rows(result_df)] == [
        (2, 1, 2, 16, 14, 2, 1, 2),
        (1, 0, 0, 0, 0, 1, 1, 0),
        (1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_install_is_attributed_to_last_click(report):
    partner_installs = [
        install("Early", click_date=day(-2)),
        install("Zed", click_date=day(-1)),
        install("Beta - iOS", click_date=day(-1)),
        install("Alpha"),
        install("UnAttributed", "B", click_date=day(0)),
        install("Undated", "B", install_date=None),
        install("Gull", platform="android", android_id="never opened"),
    ]
    result_df = report(
        "device_attribution",
        ad_partner_installs=add_sequential_ids(partner_installs, "load_id"),
        events_client=[event(1, day(3)), event(2, day(4), "B")],
    )
    assert set(collect_sorted_rows(result_df, "idfv", "network", "install_time")) == {
        ("A", "BETA", at(day(3))),
        ("B", "UNATTRIBUTED", at(day(4))),
        (hashlib.md5(b"never opened").hexdigest(), "GULLWING", at(day(0))),
    }


COHORT_TABLES = {
    "events_client": [
        event(1, day(0, "08:00"), user_id=1),
        *[event(2, day(1), event_name="cashDeposit", num_attr1=20)] * 2,
        event(3, day(3, "10:00")),
        event(4, day(3, "10:15"), event_name="cashWithdrawal", num_attr1=5),
        event(5, day(7, "10:00")),
        event(6, day(7, "10:15:01")),
    ],
    "internal_transactions": ledger(
        (1, 1, "SIGNUP", -4, {"product_id": 1}),
        (2, 4, "WINNINGS", 1, {"product_id": 1}),
        (1, 30, "SIGNUP", -2),
        (1, 31, "SIGNUP", -1),
    ),
}


def test_device_summary_by_horizon(report):
    actual = report("device_summary", **COHORT_TABLES).first().asDict()
    expected = {
        "last_active_day": add_days(START, 3),
        "day1_retained": 0,
        "day3_retained": 1,
        "day7_retained": 0,
        "day3_payer": 0,
        "day7_payer": 1,
        "day3_bookings": 0,
        "day7_bookings": 3,
        "day1_cef": 4,
        "day30_cef": 6,
        "day30_cef_desktop": 6,
        "todate_cef": 7,
        "day1_deposits": 20,
        "day1_withdrawals": 0,
        "day3_withdrawals": 5,
    }
    assert {name: actual[name] for name in expected} == expected


def test_channel_cohorts_by_horizon(report):
    result_df = report("device_channel_cohorts", **COHORT_TABLES).filter(
        "horizon IN (2, 3, 30, 60)"
    )
    metric_columns = (
        "bookings_desktop",
        "cef_desktop",
        "entrant_app",
        "deposit_count",
        "withdrawer",
    )
    assert collect_sorted_rows(result_df, "horizon", *metric_columns) == [
        (2, 0, 4, 0, 1, 0),
        (3, 0, 4, 0, 1, 1),
        (30, 3, 6, 0, 1, 1),
        (60, 3, 7, 0, 1, 1),
    ]


def test_hardware_match_drops_at_most_two_trailing_characters(report):
    models = {"A": "Brand sm-a1", "B": "SMA1xy", "C": "SMA1xyz", "D": "xy"}
    catalog = [
        ("SM-A1", "soon", "1x1"),
        ("SMA1", "2021 Mar", "10x20"),
        ("SMA1", "2021 Apr", "2x2"),
        ("-", None, None),
    ]
    result_df = report(
        "device_hardware_match",
        events_client=[
            event(1, day(0), idfv, device_model=m) for idfv, m in models.items()
        ],
        device_catalog=add_sequential_ids(
            [
                dict(zip(("model_code", "released", "display_resolution"), row))
                for row in catalog
            ],
            "catalog_id",
        ),
    )
    assert collect_sorted_rows(
        result_df, "idfv", "chars_dropped", "catalog_id", "num_pixels"
    ) == [
        ("A", 0, 2, 200),
        ("B", 2, 2, 200),
        ("C", None, None, None),
        ("D", None, None, None),
    ]


# Users 1-3 register at 12:00 (09:00 app time). User 1's first event is within the new-install
# window, user 2's is one second past it, and user 3 registers on the web.
FUNNEL_TABLES = {
    "dim_users": add_sequential_ids(
        [{"createdate": day(0), "real_money_date": day(7)}] * 3, "user_id"
    ),
    "login_activity": add_sequential_ids(
        [{"activity_date": day(0), "platform_id": platform} for platform in (3, 3, 2)],
        "user_id",
    ),
    "events_client": [
        event(1, day(0, "10:00:00"), "A", user_id=1),
        event(2, day(0, "10:00:01"), "B", user_id=2),
        event(3, day(0, "09:00"), "C", user_id=3),
        event(4, day(0, "11:00"), "D", user_id=1),
    ],
    "played_games": games((1, 1, {"finish_time": day(1)}), (1, 3), (2, 2)),
    "internal_transactions": ledger(
        (1, 7, "DEPOSIT", 5),
        (1, 14, "SIGNUP", -2),
        (1, 30, "SIGNUP", -1),
        (1, 31, "SIGNUP", -9),
        (2, 14, "SIGNUP", -6),
        (2, 14, "WINNINGS", 6),
    ),
}


def test_install_types(report):
    assert collect_sorted_rows(
        report("install_type", **FUNNEL_TABLES),
        "idfv",
        "install_type",
        "is_first_device",
    ) == [
        ("A", "New", True),
        ("B", "Legacy", True),
        ("C", "Legacy", True),
        ("D", "New", False),
    ]


def test_funnel(report):
    assert report("acquisition_funnel", **FUNNEL_TABLES).first().asDict() == {
        "network": "UNATTRIBUTED",
        "install_day": START,
        "installs": 4,
        "installs_new": 2,
        "installs_legacy": 2,
        "registrations": 1,
        "p1_players": 1,
        "p2_players": 0,
        "ftds": 1,
        "ftds_d0": 0,
        "ftds_d7": 1,
        "ftds_d30": 1,
        "second_depositors": 0,
        "umps_d30": 1,
        "cef_d30": 3,
    }


def test_retention_counts_exact_days(report):
    result_df = report("acquisition_retention", **FUNNEL_TABLES).filter(
        "horizon IN (1, 2, 7, 180)"
    )
    assert collect_sorted_rows(
        result_df, "horizon", "players_eligible", "players_retained", "payers_retained"
    ) == [(1, 1, 1, 0), (2, 1, 0, 0), (7, 1, 0, 1), (180, 0, 0, 0)]


def test_ltv_by_age_uses_daily_margin(report):
    result_df = report("ltv_by_age", **FUNNEL_TABLES).filter("days_since_reg = 14")
    assert collect_sorted_rows(
        result_df, "user_id", "days_since_ftd", "nar", "reg_platform", "ua_source"
    ) == [
        (1, 7, 0.5, "APP", "Unattributed"),
        (2, 7, 1.5, "APP", None),
    ]


def test_spend_is_not_double_counted_across_routes(report):
    spend = [
        ("Clipwave", "g1", "1"),
        ("Clipwave", None, "2"),
        ("Other", "g1", "4"),
        ("Other", None, "8"),
    ]
    partner_installs = [
        install("Clipwave", "A", request_adgroup="g1"),
        install("Clipwave", "B"),
        install("Other", "C"),
    ]
    result_df = report(
        "acquisition_spend",
        ad_partner_installs=add_sequential_ids(partner_installs, "load_id"),
        campaign_stats=[
            {
                "start_date": str(START),
                "updated_at": day(1),
                "app": "Arena",
                "platform": "iPhone",
            }
            | dict(zip(("source", "adn_sub_campaign_id", "adn_cost"), row))
            for row in spend
        ],
    )
    assert collect_sorted_rows(result_df, "route", "cost") == [
        ("ad_group", None),
        ("ad_group", 1),
        ("report_key", 12),
    ]


def test_prior_registrants_are_identified_by_date_in_app_time_zone(report):
    result_df = report(
        "install_rollup",
        dim_users=add_sequential_ids(
            [{"createdate": day(0, time_of_day)} for time_of_day in ("02:59", "03:00")],
            "user_id",
        ),
        events_client=[event(n, day(0), f"device {n}", user_id=n) for n in (1, 2, 3)],
        ad_partner_installs=[install("unattributed", load_id=1, ad_partner_id="p")],
    )
    assert collect_sorted_rows(result_df, "source", "existing_user", "installs") == [
        ("device", "new_unattributed", 2),
        ("device", "prior_registrant", 1),
        ("partner", "new_unattributed", 1),
    ]


def test_source_rules_combine_columns_and_apply_first_match(report):
    partner_installs = [
        install("Clipwave", "A", install_date=day(-1)),
        install("Clipwave", "B", campaign_id="CMP30"),
        install("Clipwave", "C", app_name="Orchard"),
        install("Adlumen", "D", site_id=" site-2"),
        install("Dunemark Search", "E"),
    ]
    result_df = report(
        "install_source_rules",
        ad_partner_installs=add_sequential_ids(partner_installs, "load_id"),
        events_client=[
            event(1, day(0), "E", device_model="iPad7"),
            event(2, day(0), "F", platform="Kindle"),
        ],
    )
    assert collect_sorted_rows(
        result_df, "idfv", "network_clean", "platform_clean"
    ) == [
        ("A", "CLIPWAVE", "IPHONE"),
        ("B", "CLIPWAVEAGENCY", "IPAD"),
        ("C", "ADLUMEN", "IPHONE"),
        ("D", "ADLUMEN", "IPHONE"),
        ("E", "DUNEMARKSEARCH", "IPHONE"),
        ("F", "STOREPRELOAD", "AMAZON"),
    ]


FIRST_WEEK_TABLES = {
    "dim_users": add_sequential_ids([{"createdate": day(0)}] * 2, "user_id"),
    "tournaments": [
        {
            "tournament_id": 1,
            "gametype_id": 1,
            "fee": 1,
            "category": "Card",
            "game_name": "Tile & Tide",
        },
        {
            "tournament_id": 2,
            "gametype_id": 2,
            "fee": 4,
            "category": "card",
            "game_name": "New",
        },
    ],
    "played_games": games(
        *(
            (1, offset, {"tournament_id": n, "gametype_id": n})
            for offset, n in [(0, 2), (6, 1)]
        ),
        *((user, offset, {"gametype_id": 3}) for user, offset in [(1, 44), (2, 45)]),
    ),
}


def test_first_week_features(report):
    result_df = report("registration_features", **FIRST_WEEK_TABLES)
    assert collect_sorted_rows(
        result_df, "user_id", "last_played", "median_fee", "var_fee", "retained"
    ) == [
        (1, 7, 2.5, 4.5, 1),
        (2, 0, 0, 0, 0),
    ]


def test_first_week_title_features(report):
    result_df = report("registration_title_features", **FIRST_WEEK_TABLES)
    counts = collect_sorted_rows(
        result_df,
        "user_id",
        "games",
        "card_games",
        "tile_and_tide_games",
        "other_games",
    )
    assert counts == [(1, 2, 1, 1, 1), (2, 0, 0, 0, 0)]


def test_favorite_game_breaks_ties_by_lowest_id(report):
    result_df = report("game_mix_features", **FIRST_WEEK_TABLES)
    game_mix = collect_sorted_rows(
        result_df, "user_id", "share_card", "share_other", "favorite_gametype_id"
    )
    assert game_mix == [(1, 1 / 3, 2 / 3, 1), (2, 0, 1, 3)]


def test_extracts_features_from_profile_text(report):
    # The usernames and addresses are synthetic.
    profiles = [
        (1, "ann1910.x.y", "ann1910@uni.edu.test", "p-12a3", "0 42"),
        (2, "20é19", "a.b.c@host", "9" * 19, "9" * 18),
        (3,),
    ]
    columns = ("user_id", "username", "email", "partnertag", "zip")
    users = [dict(zip(columns, profile)) for profile in profiles]
    assert collect_sorted_rows(report("profile_text_features", dim_users=users)) == [
        (1, "x", 7, 4, 1, 0, "test", 1, 1, 123, 42),
        (2, "", 5, 4, 0, 2, "host", 0, 0, -999, 10**18 - 1),
        (3, "", 0, 0, 0, 0, "", 0, 0, -999, -999),
    ]


def test_play_preferences_require_at_least_fifty_games(report):
    tournaments = [
        {"fee": 0},
        {"fee": 1, "max_players": 2},
        {"fee": 1, "max_players": 4},
        {},
    ]
    night_games = [(1, 0, {"tournament_id": 1, "start_time": day(0, "23:59:59")})] * 10
    noon_games = [
        (1, 0, {"tournament_id": tournament_id}) for tournament_id in (2, 3, 4, 5)
    ] * 10
    result_df = report(
        "play_preference_features",
        played_games=games(*night_games, *noon_games, *[(2, 0)] * 49),
        tournaments=add_sequential_ids(tournaments, "tournament_id"),
    )
    hourly_shares = collect_sorted_rows(
        result_df, "user_id", "games", "hour_0", "hour_12", "hour_23"
    )
    assert hourly_shares == [(1, 50, 0, 0.8, 0.2)]
    shares = collect_sorted_rows(
        result_df, "free_share", "paid_2", "paid_3", "paid_other", "unknown_share"
    )
    assert shares == [(0.2, 0.2, 0, 0.2, 0.4)]


def test_shared_session_attributes_full_duration_to_each_user(report):
    clients = [("phone", "skill-app"), ("phone", "browser"), (None, "skill-app")]
    entries = [(1, 0, "SIGNUP", -1, {"client_id": client}) for client in (1, 2, 3, 4)]
    result_df = report(
        "platform_preference_features",
        dim_users=add_sequential_ids([{}] * 3, "user_id"),
        events_client=[
            event(event_id, day(0, time_of_day), user_id=user)
            for event_id, (time_of_day, user) in enumerate(
                [("10:00", 1), ("10:00:30", 1), ("10:01", 2)]
            )
        ],
        client_combos=add_sequential_ids(
            [{"device": d, "platform": p} for d, p in clients], "client_id"
        ),
        internal_transactions=ledger(*entries),
    )
    share_columns = ("cef_share_desktop", "cef_share_moweb", "cef_share_app")
    assert collect_sorted_rows(
        result_df, "user_id", "app_seconds", "web_seconds", *share_columns
    ) == [(1, 60, 0, 0.5, 0.25, 0.25), (2, 60, 0, 0, 0, 0), (3, 0, 0, 0, 0, 0)]


def test_first_deposit_features_use_seven_day_window(report):
    actions = [
        (1, 6, "awardRedeemEvent", None),
        (1, 6, "awardRedeemEvent", None),
        (2, 7, "awardRedeemEvent", None),
        (3, 0, "cashDeposit", "wallet"),
        (4, 0, "tutorialClickEvent", "intro_p1_a"),
        (5, 0, "tutorialClickEvent", "Intro_p2_a"),
        (6, 0, "tutorialClickEvent", "intro_p2xa"),
    ]
    result_df = report(
        "first_deposit_features",
        dim_users=add_sequential_ids(
            [{"real_money_date": day(0, "18:00")}] * 2 + [{}], "user_id"
        ),
        internal_transactions=ledger(
            (1, -1, "SIGNUP", -8),
            (1, 0, "SIGNUP", -1),
            (1, 0, "SIGNUP", -1),
            (1, 6, "SIGNUP", -2),
            (1, 44, "SIGNUP", -4),
            (2, 45, "SIGNUP", -1),
            (1, 0, "Card Deposit", 10),
            (1, 7, "DEPOSIT", 20),
        ),
        events_client=[
            event(event_id, day(offset), user_id=1, event_name=name, str_attr1=text)
            for event_id, offset, name, text in actions
        ],
    )
    friday_march_1_features = (6, 61, 9, 1, 5904)
    assert collect_sorted_rows(result_df) == [
        (1, *friday_march_1_features, 2, 4, 1, 10, 1, 1, 0, 1, 1),
        (2, *friday_march_1_features, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_install_observation_window_end_is_inclusive(report):
    event_times = [
        (1, 0, "06:00"),
        (2, 7, "06:00"),
        (2, 7, "06:00"),
        (3, 7, "06:00:01"),
    ]
    events = [
        event(event_id, day(*time), platform="android")
        for event_id, *time in event_times
    ]
    result_df = report("install_value_features", events_client=events)
    assert collect_sorted_rows(result_df) == [
        ("A", *[0] * 8, 6, 2, 7 * 86400, 6, 1, 0, 1, 1)
    ]
