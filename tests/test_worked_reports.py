"""Boundary tests for revenue tables, reports, audiences and features, with hand-computed results."""

from decimal import Decimal

import pytest

from cohortkit.period import add_days
from tests.support import at, make_transaction, event, on, collect_sorted_rows
from tests.test_worked_examples import (
    FUNNEL_TABLES,
    START,
    day,
    games,
    install,
    ledger,
    add_sequential_ids,
)

APP, MOWEB, DESKTOP = ({"client_id": number} for number in (1, 2, 3))
CLIENTS = [
    {**APP, "device": "phone", "platform": "skill-sprint"},
    {**MOWEB, "device": "phone", "platform": "web"},
    {**DESKTOP, "device": None, "platform": "skill-app"},
]


def make_purchase(number: int, offset: int, amount, idfv: str = "A", **columns) -> dict:
    return event(
        number, day(offset), idfv, event_name="iapPurchase", num_attr1=amount, **columns
    )


def ad(
    number: int, offset: int, source: str, ad_format: str, price: str, **columns
) -> dict:
    attrs = {
        "str_attr1": f"{source}|unit|place|{ad_format}",
        "str_attr2": f"USD|exact|{price}",
    }
    return event(number, day(offset), event_name="adImpression", **attrs, **columns)


def test_user_daily_aggregates(report):
    result_df = report(
        "user_day",
        client_combos=CLIENTS,
        internal_transactions=ledger(
            (1, 0, "SIGNUP", -6, APP),
            (1, 0, "SIGNUP", -3, MOWEB),
            (1, 0, "SIGNUP", -1, DESKTOP),
            (1, 0, "SIGNUP", None, {"play_money_amount": -7}),
            (1, 0, "WINNINGS", 5),
            (1, 1, "Wallet-Deposit", 20),
            (1, 1, "DEPOSIT", 10),
            (1, 1, "Withdraw-Check", -4),
            (1, 2, "REFUND", 9),
            (1, 3, "SIGNUP", 0),
        ),
    )
    deposit_history = (add_days(START, 1), 20, add_days(START, 1), 10)
    no_shares = [0, 0, 0, *[None] * 3]
    assert collect_sorted_rows(result_df.drop("user_id")) == [
        (
            START,
            10,
            7,
            3,
            1,
            5,
            0,
            0,
            5,
            1,
            3,
            6,
            0.5,
            1.5,
            3.0,
            None,
            None,
            None,
            None,
        ),
        (add_days(START, 1), 0, 0, 0, 0, 0, 30, 4, 0, *no_shares, *deposit_history),
        (add_days(START, 3), 0, 0, 0, 0, 0, 0, 0, 0, *no_shares, *deposit_history),
    ]


def test_ladder_game_name_is_parsed_from_description(report):
    def make_ladder_entry(text: str) -> tuple:
        return (
            1,
            0,
            "SIGNUP",
            0,
            {"play_money_amount": -3, "product_id": 9, "description": text},
        )

    result_df = report(
        "user_day_game",
        client_combos=CLIENTS,
        tournaments=[{"tournament_id": 7, "game_name": "Chess"}],
        internal_transactions=ledger(
            (1, 0, "SIGNUP", -2, {**APP, "product_id": 7}),
            (1, 0, "WINNINGS", 5, {"product_id": 7}),
            make_ladder_entry("Ladder Joining Fee: Snakes Ladder Cup Ladder #4"),
            make_ladder_entry("ladder joining fee: Darts Ladder"),
            make_ladder_entry("Ladder Joining Fee: Darts\n Ladder"),
        ),
    )
    assert collect_sorted_rows(result_df.drop("user_id", "event_day")) == [
        ("Chess", 2, 0, 1, 0, 5, -3, 0, 0, 2),
        ("Snakes Ladder Cup", 0, 3, 0, 1, 0, 0, 0, 0, 0),
    ]


def test_casual_cohorts(report):
    lantern = {"app_name": "LANTERN", "synthetic_id": "buyer"}
    partner_installs = [
        install(
            "Self-claimed", ad_partner_id="a", matched_on="claim", country_code="FR"
        ),
        install("Matched", ad_partner_id="b", install_date=day(1)),
        install(
            "Never opened",
            "C",
            ad_partner_id="c",
            install_date=day(5),
            country_code="DE",
        ),
    ]
    result_df = report(
        "casual_purchase_cohorts",
        ad_partner_installs=add_sequential_ids(
            [{**row, "app_name": "LANTERN"} for row in partner_installs], "load_id"
        ),
        events_client=[
            event(1, day(0, "23:59"), country="NULL", **lantern),
            *[make_purchase(2, 2, 2, country="CA", **lantern)] * 2,
            make_purchase(3, 3, None, country="AU", **lantern),
            make_purchase(4, 4, 5, **lantern),
            event(5, day(0), "B", app_name="ORCHARD", synthetic_id="organic"),
            event(6, day(0), "C", synthetic_id="cash player"),
        ],
    )
    assert collect_sorted_rows(
        result_df, "synthetic_id", "network_name", "country", "install_time"
    ) == [
        ("buyer", "Matched", "CA", at(day(0, "23:59"))),
        ("cash player", "Never opened", "DE", at(day(5))),
        ("organic", "unattributed", None, at(day(0))),
    ]
    metric_columns = [
        f"day{n}_{name}"
        for name in ("bookings", "payer", "retained")
        for n in (1, 2, 3, 7)
    ]
    assert collect_sorted_rows(result_df, *metric_columns) == [(0,) * 12] * 2 + [
        (0, 2, 2, 7, 0, 1, 1, 1, 0, 1, 1, 0)
    ]


def test_placement_metrics_sum_to_campaign_totals(report):
    devices = list(
        zip("ABCDE", (1, 2, 9, 3, 4), ("site", "site", "site", "Site", None))
    )
    product_1 = {"product_id": 1}
    product_2 = {"product_id": 2}
    tables = dict(
        dim_users=add_sequential_ids([{"createdate": day(0)}] * 4, "user_id"),
        ad_partner_installs=add_sequential_ids(
            [install("Net", idfv, site_id=site) for idfv, _, site in devices if site],
            "load_id",
        ),
        events_client=[
            *(
                event(user, day(0, "08:00"), idfv, user_id=user)
                for idfv, user, _ in devices
            ),
            *(event(20 + minute, day(3, f"08:0{minute}"), "B") for minute in (0, 1)),
        ],
        internal_transactions=ledger(
            (1, 1, "SIGNUP", -10, product_1),
            (1, 1, "WINNINGS", 4, product_1),
            (2, 1, "SIGNUP", -5, product_2),
            (2, 2, "WINNINGS", 2, product_2),
        ),
    )
    metric_columns = [
        "installs",
        "day1_bookings",
        "day3_bookings",
        "day1_payers",
        "day3_retained",
    ]
    assert collect_sorted_rows(
        report("campaign_roas", **tables), "network", "campaign_id", *metric_columns
    ) == [("NET", None, 4, 6, 9, 1, 1), ("UNATTRIBUTED", None, 1, 0, 0, 0, 0)]
    result_df = report("placement_roas", **tables)
    assert collect_sorted_rows(
        result_df, "network", "site_id", "registered", *metric_columns
    ) == [
        ("NET", "Site", True, 1, 0, 0, 0, 0),
        ("NET", "site", False, 1, 0, 0, 0, 0),
        ("NET", "site", True, 2, 6, 9, 1, 1),
        ("UNATTRIBUTED", None, True, 1, 0, 0, 0, 0),
    ]


def test_value_curve_ends_at_last_elapsed_horizon(report):
    result_df = report("acquisition_value_curve", **FUNNEL_TABLES).filter(
        "horizon >= 7"
    )
    assert collect_sorted_rows(
        result_df, "horizon", "registrants", "umps", "cef", "nar"
    ) == [
        (7, 1, 0, 0, 0),
        (14, 1, 1, 2, 0.5),
        (30, 1, 1, 3, 1.5),
        (60, 1, 1, 12, 10.5),
        (90, 1, 1, 12, 10.5),
    ]


def test_web_and_app_use_same_daily_margin(report):
    result_df = report(
        "allocated_daily_metrics",
        client_combos=CLIENTS,
        internal_transactions=ledger(
            (1, 0, "SIGNUP", -6, APP),
            (1, 0, "SIGNUP", -2, DESKTOP),
            (2, 0, "SIGNUP", None),
            (1, 0, "WINNINGS", 2, APP),
            (1, 29, "WINNINGS", 9),
        ),
        login_activity=add_sequential_ids(
            [{"activity_date": day(0), "platform_id": n} for n in (3, 2, 1, 0, None)],
            "user_id",
        ),
    )
    days = [add_days(START, n) for n in (0, 29, 30)]
    assert [row[2:] for row in collect_sorted_rows(result_df) if row[1] in days] == [
        (6, 1, 4.5, 1, 1),
        (0, 0, 0, 0, 1),
        (0, 0, 0, 0, 0),
        (2, 2, 1.5, 2, 2),
        (0, 0, 0, 0, 2),
        (0, 0, 0, 0, 0),
    ]


def test_ad_revenue_excludes_invalid_prices(report):
    impressions = [
        ("limit", "Fullscreen", "2"),
        ("limit", "Rewarded Video", "2.0001"),
        ("banner", "Banner", "2.0001"),
        ("banner", "banner", "1"),
        *(("unreadable", "Banner", price) for price in ("0.00001", "-1", " 1", "")),
    ]
    events = [ad(event_id, 0, *row) for event_id, row in enumerate(impressions)]
    events += [events[0], ad(99, 0, "no device", "Banner", "1", idfv=None)]
    result_df = report("ad_revenue_daily", events_client=events)
    assert collect_sorted_rows(result_df.drop("app_name", "event_day")) == [
        ("banner", 1, Decimal("2.0001")),
        ("limit", 2, 2),
        ("unreadable", 4, 0),
    ]


def test_missing_ad_source_requires_share_above_one_percent_and_absence_from_all_apps(
    report,
):
    feb_revenue = {
        "tallgrass": "90",
        "unlisted": "7.99",
        "quillad": "1",
        "moonbeacon": "1.01",
    }
    events = [
        ad(n, -29, source, "Banner", feb_revenue[source])
        for n, source in enumerate(feb_revenue)
    ]
    events += [ad(8, -30, "quillad", "Banner", "50")]
    events += [ad(9, 0, "tallgrass", "Banner", "0", app_name="ORCHARD")]
    result_df = report("missing_ad_sources", events_client=events).filter(
        f"report_date = '{START}'"
    )
    assert collect_sorted_rows(result_df.drop("report_date")) == [
        ("moonbeacon", "ARENA", pytest.approx(0.0101))
    ]


# Device A has purchases on START and one, four and five weeks earlier. B installs one day before
# START, and C eight days before.
MULTI_WEEK_EVENTS = [
    *(
        make_purchase(n, -n, amount)
        for n, amount in ((0, 30), (7, 10), (28, 30), (35, 99))
    ),
    *(event(50 + n, day(-n), idfv) for n, idfv in ((0, "B"), (1, "B"), (8, "C"))),
    make_purchase(60, 0, 5, "L", app_name="LANTERN"),
]


def test_weekday_report(report):
    result_df = report("kpi_weekday_report", events_client=MULTI_WEEK_EVENTS).filter(
        f"report_date = '{START}'"
    )
    filtered_df = result_df.filter("name = 'ARENA' OR metric = 'bookings'")
    assert collect_sorted_rows(filtered_df.drop("report_date", "level")) == [
        ("ARENA", "bookings", 30, 10, 2),
        ("ARENA", "daily_active_users", 2, 0.5, 3),
        ("ARENA", "installs", 0, 0, 0),
        ("ARENA", "payers", 1, 0.5, 1),
        ("ARENA", "rolling_arpdau", 10, 5, 1),
        ("LANTERN", "bookings", 5, 0, 0),
        ("all", "bookings", 35, 10, 2.5),
        ("cash", "bookings", 30, 10, 2),
        ("casual", "bookings", 5, 0, 0),
    ]


def test_rate_report(report):
    result_df = report("kpi_rate_report", events_client=MULTI_WEEK_EVENTS)
    arena_df = result_df.filter(f"report_date = '{START}' AND name = 'ARENA'")
    assert collect_sorted_rows(
        arena_df, "metric", "current_value", "baseline", "delta"
    ) == [
        ("day1_retention", 1, 0, 0),
        ("day30_retention", 0, 0, 0),
        ("day7_retention", 0, 1, -1),
        ("payer_rate", 0.5, 1, -0.5),
    ]


def test_weekly_history(report):
    result_df = report("kpi_weekly_history", events_client=MULTI_WEEK_EVENTS).filter(
        f"report_date = '{START}'"
    )
    assert collect_sorted_rows(result_df.drop("report_date")) == [
        ("ARENA", 30, 10, 0, 0, 30),
        ("LANTERN", 5, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "name, to_budget",
    [("kpi_month_to_date", (4, -0.25)), ("ad_revenue_month_to_date", (2, 0.5))],
)
def test_month_to_date_reports(report, name, to_budget):
    # April 30, May 1 and June 1 each have a purchase and an ad impression of the same amount.
    amounts = {60: 100, 61: 62, 92: 9}
    forecasts = [
        ("01", "4.00"),
        ("01", "4.00"),
        ("02", "7"),
        ("03", "4.00"),
        ("04", "9.00"),
    ]
    lines = [
        f"2024-06-{date},Lantern Mobile,{budget},1.50" for date, budget in forecasts
    ]
    result_df = report(
        name,
        events_client=[
            {**row, "app_name": "LANTERN"}
            for n, amount in amounts.items()
            for row in (
                make_purchase(n, n, amount),
                ad(-n, n, "quillad", "Banner", str(amount)),
            )
        ],
        landed_lines=[
            {"feed": "budget", "line": line} for line in [*lines, f"{lines[0]},fifth"]
        ],
    )
    assert collect_sorted_rows(result_df)[2] == (
        "LANTERN",
        on("2024-06-03"),
        3,
        2,
        0.5,
        *to_budget,
    )


def members(**first_user_overrides) -> list[dict]:
    """Build synthetic users: 1 and 2 are eligible for email; the rest each fail one condition."""
    ineligible_cases = [
        {"last_login": "2023-06-30 23:59"},
        {"user_banned": 1},
        {"email_suppressed": True},
        {"email": "a@DELETED.invalid"},
        {"email": "a@donotreply.example"},
        {"email": None},
    ]
    defaults = {"createdate": day(0), "last_login": "2023-07-01", "user_banned": 0}
    defaults["email"] = "a@example.test"
    return add_sequential_ids(
        [defaults | row for row in (first_user_overrides, {}, *ineligible_cases)],
        "user_id",
    )


def test_audience_summary(report):
    result_df = report(
        "audience_summary",
        dim_users=members(
            balance=1, play_money=2, deposit_credits=3, real_money_date=day(1)
        ),
        played_games=games(
            (1, 0, {"gametype_id": 9}), (1, 0, {"gametype_id": 4}), (1, 120), (1, 121)
        ),
        internal_transactions=ledger(
            (1, 0, "SIGNUP", -50),
            (1, 1, "SIGNUP", None, {"play_money_amount": -2}),
            (1, 120, "SIGNUP", -1, {"deposit_credits_amount": -4}),
            (1, 121, "SIGNUP", -50),
            (1, 2, "Wallet-Deposit", None),
            (2, 2, "DEPOSIT", 5),
        ),
    )
    assert collect_sorted_rows(result_df) == [
        (1, 6, at(day(0)), at(day(120)), 9, 2, at(day(120)), 7, 1, at(day(2))),
        (2, None, None, None, None, 0, None, 0, 0, None),
    ]


def test_audience_affinity_breaks_ties_by_lowest_value(report):
    game_rows = [
        (0, 1, 1),
        (0, 1, 1),
        (0, 1, 1),
        (1, 8, 1),
        (121, 8, 2),
        (5, 3, None),
        (5, 2, None),
    ]
    result_df = report(
        "audience_affinity",
        dim_users=members(),
        client_combos=CLIENTS,
        events_client=[event(1, day(-300), user_id=1)],
        tournaments=add_sequential_ids(
            [{"type_name": "Warm-up"}, {"type_name": "Open Entry"}], "tournament_id"
        ),
        played_games=games(
            *((1, n, {"gametype_id": g, "tournament_id": t}) for n, g, t in game_rows)
        ),
        internal_transactions=ledger(
            (1, 1, "SIGNUP", -2, MOWEB),
            (1, 121, "SIGNUP", -2),
            (1, 122, "SIGNUP", -9, APP),
            (2, 5, "SIGNUP", None, APP),
        ),
    )
    assert collect_sorted_rows(result_df) == [
        (1, 8, 2, "Open Entry", *"YNNY"),
        (2, None, None, None, *"NNYN"),
        *((user, None, None, None, *"NNNN") for user in (5, 6)),
    ]


def test_audience_matches_exact_tags_and_decodes_bitmask_flags(report):
    tags = ["LAPSED", None, "LAPSED", "no_promo"]
    bitmask = -(1 << 30) | 1 << 3 | 1 << 2 | 1
    result_df = report(
        "audience_tags_and_flags", dim_users=members(tags=tags, universe=bitmask)
    )
    flags_by_user = {
        row.user_id: {n for n in result_df.columns if row[n] == "Y"}
        for row in result_df.collect()
    }
    assert flags_by_user == {
        1: {"tag_lapsed", "universe_guest", "universe_qa", "universe_cash"},
        2: set(),
    }


def test_registration_session_features_cover_first_seven_calendar_days(report):
    event_times = [
        (0, "07:00"),
        (0, "07:05"),
        (6, "23:59"),
        (7, "00:01"),
        (7, "08:00"),
        (7, "08:09"),
    ]
    result_df = report(
        "registration_session_features",
        dim_users=[{"user_id": 1, "createdate": day(0, "06:00")}],
        events_client=[
            event(n, day(*time), user_id=1) for n, time in enumerate(event_times)
        ],
        played_games=games(*((1, n, {"finish_time": day(n)}) for n in (-1, 2, 7))),
    )
    assert collect_sorted_rows(result_df) == [
        (1, START, 6, 1, 0, 2, 420, 2, 1, 7, 1, 0, 1, 3, 3)
    ]


def test_install_profile_compares_timestamps_in_app_time_zone(report):
    result_df = report(
        "install_profile_features",
        dim_users=[{"user_id": 1, "createdate": day(2, "02:59")}],
        client_combos=CLIENTS,
        device_catalog=[
            {"catalog_id": 1, "model_code": "ZX100"}
            | {"released": "2024 Feb", "display_resolution": "2x3"}
        ],
        events_client=[
            event(1, day(0, "09:00"), user_id=1, device_model="ZX100"),
            event(2, day(0), "B"),
        ],
        internal_transactions=[
            make_transaction(second, day(7, f"12:00:0{second}"), "SIGNUP", -2, **APP)
            for second in (0, 1)
        ],
    )
    feature_columns = (
        "days_since_release",
        "num_pixels",
        "days_to_registration",
        "cef_app",
        "cef_desktop",
    )
    assert collect_sorted_rows(result_df, "idfv", *feature_columns) == [
        ("A", 29, 6, 1, 2, 0),
        ("B", 0, 0, 7, 0, 0),
    ]


def test_install_history_aggregates_linked_user_and_cross_app_spend(report):
    phone = {"synthetic_id": "phone"}
    other_app_purchases = [(-731, 100), (-730, 1), (7, 2), (8, 100)]
    result_df = report(
        "install_history_features",
        events_client=[
            event(1, day(0), user_id=3, **phone),
            make_purchase(2, 1, 100, **phone),
            *(event(2 + user, day(7), user_id=user) for user in (1, 2)),
            event(5, day(7, "12:00:01"), user_id=4),
            *(
                make_purchase(n, n, amount, "L", app_name="LANTERN", **phone)
                for n, amount in other_app_purchases * 2
            ),
        ],
        internal_transactions=ledger(
            (1, 6, "SIGNUP", -1),
            (1, 7, "SIGNUP", -100),
            (2, 6, "SIGNUP", -2),
            (3, -900, "SIGNUP", -4),
            (4, 0, "SIGNUP", -100),
        ),
    )
    assert collect_sorted_rows(result_df.filter("idfv = 'A'")) == [
        ("A", 3, 7, 1, 1, 2, 3)
    ]


def test_shared_device_features_use_max_across_users(report):
    result_df = report(
        "fixed_observation_features",
        events_client=[
            event(1, day(0), user_id=1),
            event(2, day(3), user_id=2),
            event(3, day(3, "12:05"), user_id=3),
            event(4, day(117, "23:59"), "just over"),
            event(5, day(118, "00:00"), "not over"),
        ],
        played_games=games((1, -1), (1, 0), (1, 3), (2, 1), (3, 1), (3, 1), (3, 1)),
        internal_transactions=ledger(
            (1, 1, "DEPOSIT", None),
            (1, 3, "deposit", 1),
            (2, 2, "DEPOSIT", 8),
            (2, 4, "DEPOSIT", 9),
        ),
    )
    assert collect_sorted_rows(result_df.filter("n_days <= 7")) == [
        ("A", 3, 1, 300, 300, 2, 2, 2, 8, 24),
        ("A", 7, 1, 300, 300, 3, 3, 2, 17, 24),
        ("just over", 3, 0, 0, 0, 0, 0, 0, 0, None),
    ]


def value_scores(*rows: tuple) -> list[dict]:
    """Build LTV model_scores rows from (idfv, score[, extra columns]) tuples."""
    model = {
        "kind": "ltv",
        "model_version": 2,
        "days_observation": 7,
        "days_horizon": 90,
    }
    defaults = {**model, "install_date": str(START), "updated_at": day(8)}
    scores = [
        defaults | dict(*extra, idfv=idfv, score=score) for idfv, score, *extra in rows
    ]
    return add_sequential_ids(scores, "score_id")


def test_residual_scores_are_added_to_observed_value(report):
    result_df = report(
        "ltv_residual_adjust",
        model_scores=value_scores(
            ("A", 50.0), ("A", 3.0), ("B", -9.0), ("C", 1.0, {"model_version": 1})
        ),
        events_client=[make_purchase(n, n, 2) for n in (-1, 0, 6, 6, 7)],
    )
    assert collect_sorted_rows(result_df) == [
        ("A", 4, 10, pytest.approx(9.99)),
        ("B", 0, 0, pytest.approx(-0.01)),
    ]


def test_concentration_curve_cumulative_share_can_exceed_one(report):
    short_horizon = {"days_horizon": 30}
    scores = value_scores(
        ("B", 3.0),
        ("A", 3.0),
        ("A", 99.0, {"updated_at": day(7)}),
        ("A", float("inf")),
        ("C", -2.0),
        ("D", None),
        ("A", 1.0, short_horizon),
        ("B", -1.0, short_horizon),
    )
    result_df = report("ltv_concentration_curve", model_scores=scores)
    assert collect_sorted_rows(
        result_df, "days_horizon", "value_rank", "idfv", "cumulative_share"
    ) == [
        (30, 1, "A", None),
        (30, 2, "B", None),
        (90, 1, "A", 0.75),
        (90, 2, "B", 1.5),
        (90, 3, "C", 1),
    ]
