"""Synthetic input tables covering the edge cases that their schemas allow.

Values are drawn from small pools to produce duplicate keys and sort ties. Timestamps cluster around
DST transitions, reporting period boundaries and exact gap and span thresholds. Nullable columns
are often null, and many foreign keys have no matching row.
"""

import json
import random
from datetime import timedelta
from hashlib import md5
from pathlib import Path
from urllib.parse import urlencode

from cohortkit.functions.ids import ZERO_UUID
from tests.support import at, write_tables

DAYS = [
    "2023-09-29",
    "2023-10-01",
    "2023-10-02",
    "2023-10-08",
    "2023-10-31",
    "2023-11-05",
    "2024-01-31",
    "2024-02-02",
    "2024-03-02",
    "2024-03-03",
    "2024-03-09",
    "2024-03-10",
    "2024-05-02",
    "2024-05-30",
    "2024-05-31",
    "2024-06-01",
    "2024-06-14",
    "2024-06-15",
    "2024-06-22",
    "2024-06-26",
    "2024-06-28",
    "2024-06-29",
    "2024-06-30",
    "2024-07-01",
]
MINUTES = [0, 15, 30, 50, 70, 90, 120, 150, 180, 210, 240, 720, 1425, 1439]
APPS = ["ARENA", "SPRINT", "LANTERN", "Orchard 2"]
PLATFORMS = ["ios", "android", "amazon", "iPad"]
UUIDS = [f"{n:08X}-AAAA-BBBB-CCCC-{n:012X}" for n in range(1, 40)]
ANDROID_IDS = [f"droid{n}" for n in range(40)]
DEVICES = [*UUIDS[:25], *(md5(name.encode()).hexdigest() for name in ANDROID_IDS[:25])]
PLACEHOLDERS = ["N/A", "NULL", ZERO_UUID, ""]
NETWORKS = [
    "Gull fern path",
    "Fern Path - iOS",
    "clipwave x",
    "Dunemark Search \N{EN DASH} Android",
    "Emberlink-amazon ",
    "unattributed",
    "UnAttributed",
    "Unattributed - iOS",
    "Néb",
    "--",
]
AMOUNTS = [0, 0.01, 1, 2.5, 3.33, 100, 700, 9000]
USERS = range(1, 61)


class RandomValueGenerator(random.Random):
    def maybe(self, pool, null_rate=0.15):
        return None if self.random() < null_rate else self.choice(pool)

    def skewed(self, pool):
        """Pick the first item a third of the time; otherwise sample with decreasing probability."""
        return (
            pool[0]
            if self.random() < 1 / 3
            else pool[int(len(pool) * self.random() ** 2)]
        )

    def time(self):
        micros = self.choice([0, 0, 0, 0, 1, 999_999, 1_000_000])
        return at(self.choice(DAYS)) + timedelta(
            minutes=self.choice(MINUTES), microseconds=micros
        )

    def maybe_time(self, null_rate=0.15):
        return self.maybe([self.time()], null_rate)

    def several(self, make_item):
        return self.maybe(
            [[self.maybe([make_item()]) for _ in range(self.randrange(5))]]
        )


def _make_events(rng: RandomValueGenerator) -> list[dict]:
    names = ["appOpen", "cashDeposit", "cashWithdrawal", "iapPurchase", "adImpression"]
    names += ["registerBegin", "clientError", "tutorialClickEvent", "awardRedeemEvent"]
    details = [
        "wallet",
        "intro_p1_a",
        "intro_p2_b",
        "introXp1_",
        "quillad|u|p|Banner",
        "|||Banner",
    ]
    details += [
        "tallgrass|u|p|Fullscreen",
        "tallgrass|u|p|banner",
        "x|u|p|Rewarded Video|y",
    ]
    rows = []
    for i in range(2500):
        time = rng.time()
        delay_hours = rng.choice([0, 0, 0, 1, 1.01, 30, 168, 168.01, -24, -24.01])
        row = {
            "event_id": i * 7919 % 2503,
            "event_time": time,
            "event_day": time.date() + timedelta(days=rng.choice([0] * 18 + [-1, 1])),
            "received_at": time + timedelta(hours=delay_hours),
            "app_name": rng.skewed(APPS),
            "event_name": rng.choice(names),
            "idfv": rng.maybe(
                [rng.skewed([*DEVICES[::2], *PLACEHOLDERS, *DEVICES[1::2]])], 0.05
            ),
            "user_id": rng.maybe([rng.skewed(range(1, 70))], 0.3),
            "idfa": rng.maybe(
                [*UUIDS[20:34], *map(str.lower, UUIDS[30:]), *PLACEHOLDERS], 0.5
            ),
            "android_id": rng.maybe([*ANDROID_IDS[10:30], *PLACEHOLDERS], 0.5),
            "install_id": rng.maybe(["i1", "I1", "N/A"]),
            "synthetic_id": rng.maybe([*(f"s{n}" for n in range(200)), "N/A"], 0.8),
            "platform": rng.maybe(PLATFORMS),
            "device_model": rng.maybe(
                ["iPad7", "MacBook", "KFx", "Acme ab-12xy", "Acme Q", "z" * 90], 0.9
            ),
            "country": rng.maybe(["US", "CA"]),
            "user_name": rng.maybe(["someone"]),
            "num_attr1": rng.maybe([*AMOUNTS, -1]),
            "str_attr1": rng.maybe(details),
            "str_attr2": rng.maybe(
                ["a|b|2", "a|b|2.0001", "a|b|0.12345", "a|b|1e1", "a|b", "||.5"]
            ),
        }
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _make_ledger(rng: RandomValueGenerator) -> list[dict]:
    trans_types = [
        "SIGNUP",
        "SIGNUP",
        "WINNINGS",
        "DEPOSIT",
        "Wallet-Deposit",
        "WITHDRAWAL",
    ]
    trans_types += ["Withdraw-Deposit", "BONUS-CR", "signup"]
    descriptions = [
        "CHUM",
        "chum",
        "Ladder Joining Fee: Rope Ladder Run Ladder",
        "Ladder Joining Fee:  Ladder",
    ]
    descriptions += [
        "x\nLadder Joining Fee: A Ladder\nB Ladder",
        "Ladder Joining Fee: A\n Ladder",
    ]
    signed_amounts = [*AMOUNTS, *(-amount for amount in AMOUNTS)]
    return [
        {
            "int_trans_id": i * 7919 % 1511,
            "user_id": rng.skewed(range(1, 66)),
            "client_id": rng.maybe(range(25)),
            "product_id": rng.maybe([rng.skewed(range(90))]),
            "trans_date": rng.time(),
            "trans_type": rng.choice(trans_types) if i > 5 else f"RARE-{i**2 // 5}",
            "amount": rng.maybe(signed_amounts),
            "play_money_amount": rng.maybe(signed_amounts),
            "deposit_credits_amount": rng.maybe(signed_amounts),
            "balance": rng.maybe(AMOUNTS),
            "description": rng.maybe(descriptions),
        }
        for i in range(1500)
    ]


def _make_user(rng: RandomValueGenerator, user_id: int) -> dict:
    stages = (
        "events_stage",
        "devices_stage",
        "account_stage",
        "ads_stage",
        "id_map_stage",
    )
    erasure = {
        stage: rng.maybe(["completed", "completed", "failed"], 0.7) for stage in stages
    }
    erasure["status"] = rng.maybe(["initiated", "initiated", "success", "failed"])
    emails = [
        "ann@a.example",
        "a.b.c@x.edu.example",
        "b@DELETED.invalid",
        "c@donotreply.example",
    ]

    def make_club_month():
        counters = {
            "games_played": rng.maybe([0, 1000, 2500]),
            "adjust_points": rng.maybe([-1, 0]),
        }
        month = {
            "year": rng.maybe([2024, 2024, 2023]),
            "month": rng.maybe([4, 5, 6, 13]),
        }
        return {**month, **counters, "entry_fees_paid": rng.maybe([0, 1500])}

    return {
        "user_id": user_id,
        "username": rng.maybe(
            ["ann", "ann.x.y", "b19c84", "2019", ".", "\U0001f600٣ 1"]
        ),
        "email": rng.maybe([*emails, *emails[:2], "ann", "@@", " é@b "], 0.05),
        "createdate": rng.time() - timedelta(days=rng.choice([0, 0, 90, 400])),
        "real_money_date": rng.maybe_time(0.3),
        "guest_play_account": rng.maybe([0, 1], 0.7),
        "guest_convert_date": rng.maybe_time(0.5),
        "last_login": rng.maybe(
            [rng.time(), rng.time(), at("2023-07-01"), at("2023-06-30 23:00")]
        ),
        "advertiser_id": rng.maybe(["pa101", "pa102", "pa103", "pa104", "PA101"]),
        "partnertag": rng.maybe(["t-007", "none", "9" * 19]),
        "country": rng.maybe(["US", "AU", "us"]),
        "city": rng.maybe([b"Rome", b"\xff\xfe", "Köln".encode(), b""]),
        "zip": rng.maybe(["01234-5", "K1A", "9" * 18, ""]),
        "birthdate": rng.maybe(
            ["1980-01-02", "0000-01-02", "1980-00-02", "1980-01-00", "1900"]
        ),
        **{
            name: rng.maybe(AMOUNTS)
            for name in ("balance", "play_money", "deposit_credits")
        },
        "universe": rng.maybe([rng.getrandbits(40), -rng.getrandbits(31)]),
        "user_banned": rng.maybe([0, 0, 0, 0, 0, 1], 0.05),
        "user_banned_date": rng.maybe_time(0.7),
        "email_suppressed": rng.maybe([False, False, False, True]),
        "email_preferences": rng.several(
            lambda: {
                "category_id": rng.maybe(range(1, 8)),
                "value": rng.maybe([0, 1, 1, 2]),
            }
        ),
        "tags": rng.several(
            lambda: rng.choice(["LAPSED", "lapsed", "NO_PROMO", "DEPOSITOR"])
        ),
        "club_months": rng.several(make_club_month),
        "erasure": erasure if user_id > 54 else None,
    }


def _make_install(rng: RandomValueGenerator, load_id: int) -> dict:
    return {
        "load_id": load_id,
        "ad_partner_id": rng.maybe([f"p{rng.skewed(range(40))}"]),
        "app_name": rng.skewed(APPS),
        "platform": rng.choice(PLATFORMS),
        "inserted_on": rng.skewed(
            ["2024-06-27 23:00", "2024-01-01", "2024-01-02", "2024-06-28"]
        ),
        "install_date": rng.maybe([rng.time(), rng.time(), at("2023-09-29")]),
        "click_date": rng.maybe([rng.time(), at("2024-07-02")], 0.4),
        "network_name": rng.maybe(NETWORKS),
        "campaign_id": rng.maybe(["c1", "c2"]),
        "request_adgroup": rng.maybe(["g1", ""]),
        "matched_on": rng.maybe(["self_claim", "claim_id", "CLAIM"]),
        "idfa": rng.maybe([*UUIDS, ZERO_UUID]),
        "idfv": rng.maybe([*UUIDS[5:], ZERO_UUID]),
        "adid": rng.maybe([*map(str.lower, UUIDS[20:]), ZERO_UUID]),
        "android_id": rng.maybe(ANDROID_IDS),
    }


def _make_spend(rng: RandomValueGenerator) -> dict:
    numbers = [
        "7",
        "12",
        "18.9",
        "-3.5",
        "0.005",
        "-0.005",
        "N/A",
        "N/A (late)",
        "",
        "1N/A",
    ]
    return {
        "start_date": rng.choice(DAYS),
        "updated_at": rng.skewed(["2024-07-03", "2024-07-02"]),
        "app": rng.maybe(["Arena", "arena ", "Sprint", "orchard-2", "N/A"]),
        "source": rng.maybe([*NETWORKS, "n/a"]),
        "platform": rng.maybe(["iOS", "Android", "Kindle", "ipad ios", "Mixed"]),
        "country_field": rng.maybe(["US", "N/A(x)", "a N/A  (x)\ny"]),
        "adn_campaign_id": rng.maybe(["c1"]),
        "adn_sub_campaign_id": rng.maybe(["g1", ""]),
        **{
            f"adn_{name}": rng.maybe(numbers)
            for name in ("impressions", "clicks", "installs")
        },
        "adn_cost": rng.maybe([*numbers, "1,204", "5\n", "5."]),
    }


def _make_score(rng: RandomValueGenerator, score_id: int) -> dict:
    files = [
        "ltv_model_v2_7_90_2024-02-01.pkl",
        "ltv_model_v10_7_90_2024-02-01.pkl",
        "latest.pkl",
    ]
    files += [
        "ad_ltv_model_v1_07_90_2023-01-01.pkl",
        "ltv_model_v3_7_90_2024-02-30.pkl",
    ]
    files += ["churn_model_v1_30_30_2025-01-01.pkl", "ltv_model_v1_7_90_2024-03-01.pkl"]
    scores = [0.0, 0.3, 0.7, 1.0, -2.0, float("nan"), float("inf"), float("-inf")]
    return {
        "score_id": score_id,
        "kind": rng.choice(["ltv", "ltv", "ad_ltv", "churn"]),
        "user_id": rng.maybe(range(1, 66)),
        "idfv": rng.maybe([*DEVICES, "stranger"]),
        "install_date": rng.maybe(DAYS[:4]),
        "predict_date": rng.choice(["2024-06-29", "2024-06-30"]),
        "days_observation": rng.choice([7, 7, 7, 14]),
        "days_horizon": rng.choice([90, 90, 90, 180]),
        "model_version": rng.choice([1, 2, 2, 2]),
        "model_path": f"{rng.choice('ab')}/{rng.choice(files)}",
        "score": rng.maybe([*scores, *(rng.random() * 2 for _ in scores)]),
        "updated_at": rng.choice(["2024-06-01", "2024-06-02"]),
    }


def _make_export_line(rng: RandomValueGenerator, feed: str) -> str:
    time = rng.choice(
        ["", "2024-03-31 00:00:00", "2024-03-31 00:00:01", "2024-03-10 02:30:00"]
    )
    time = rng.skewed(
        [time, "2024-06-01 10:00:00", "2024-02-30 10:00:00", "2024-6-01 10:00:00"]
    )
    fields = {
        "user_aux": [
            rng.choice(["", " a ", '"b', "\\", "é"]),
            time,
            rng.skewed(["1.50", "", "1.5"]),
        ],
        "email_preferences": [
            rng.skewed(["1", "2", "", "1" * 10]),
            rng.choice(["0", "1", "", "x"]),
        ],
        "platform_tags": [rng.choice(["a", "A", "a ", ""])],
        "point_account": [rng.skewed(["5", "70", "", "-1"]), time],
        "user_ids_to_purge": [],
    }[feed]
    key = rng.choice([*map(str, range(1, 30)), "007", "", " 1", "9" * 19])
    line = "~".join([key, *fields])
    return (
        line
        if rng.random() < 0.9
        else rng.choice(["", line + "~", line.replace("~", ",")])
    )


def _make_report_line(rng: RandomValueGenerator, feed: str) -> str:
    def to_object_or_query_string(payload: dict):
        query_params = {
            name: value for name, value in payload.items() if isinstance(value, str)
        }
        return rng.maybe([payload, urlencode(query_params)], 0.05)

    ids = {
        "idfa": rng.maybe(
            [*UUIDS[15:], UUIDS[21].lower(), UUIDS[22] + "0", ZERO_UUID], 0.5
        ),
        "idfv": rng.maybe([*UUIDS, ""], 0.5),
        "android_id": rng.maybe([*ANDROID_IDS, "N/A", ZERO_UUID], 0.3),
        rng.choice(["adid", "device_id"]): rng.maybe(
            [uuid.lower() for uuid in UUIDS[25:]]
        ),
    }
    texts = ["a&b=c 100%", "two\nlines", "", "\n", "`x`, " * 30, "\U0001f600" * 81]
    fields = [
        "campaignid",
        "iad-campaign-id",
        "campaign_id",
        "adgroup_id",
        "adgroup",
        "keyword",
    ]
    request = {
        name: rng.maybe(texts, 0.4) for name in [*fields, "adgroup_name", "ip_address"]
    }
    request["meta_data"] = rng.maybe(
        [{"adgroup_name": "nested", "user_country": "U\nS"}]
    )
    time = rng.skewed(
        [str(rng.time())[:19], "2023-09-29 00:00:00", "2023-09-28 00:00:00", "soon"]
    )
    prefix = "attribution" if feed == "install" else feed
    record = {
        f"{feed}_device_id" if feed == "install" else f"{feed}_id": rng.maybe(
            ["k1", "k2", ""]
        ),
        f"{feed}_date_adjusted": time,
        f"{prefix}_network_name": rng.maybe(["ClipWave", "not clipwave", *texts]),
        f"{prefix}_campaign_name": rng.maybe(texts),
        f"{prefix}_site": rng.maybe(["s" * 600, {"site_id": "s1"}, {}, "{}"]),
        f"{feed}_original_request": to_object_or_query_string(request),
        f"{feed}_identifiers": to_object_or_query_string(ids),
        f"{feed}_devices_ids": rng.maybe([ids]),
    }
    line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    malformed_lines = [
        "",
        "null",
        "{}",
        f"[{line}]",
        line[:-9],
        line + line,
        line + " x",
    ]
    return line if rng.random() < 0.9 else rng.choice(malformed_lines)


def _make_mail_lines(rng: RandomValueGenerator) -> list[str]:
    values = {
        "riid": ["1", '"2"', "x", ""],
        "customer_id": [" c ", '""'],
        "campaign_id": ["3", "-3"],
        "event_captured_dt": ["2024-03-10 02:30:00", "2024-13-01 00:00:00"],
        "reason": ['"full, ""really"""', "back\\slash", 'half"quoted'],
        "other": ["o"],
    }
    header = rng.sample(list(values), rng.randint(2, len(values)))
    records = [",".join(rng.choice(values[name]) for name in header) for _ in range(6)]
    return [",".join(header), *records, *rng.choice([[], [], [",".join(header)], [""]])]


def _make_budget_lines(rng: RandomValueGenerator) -> list[str]:
    forecasts = ["0.00", "5.25", "10.00"] * 20 + ["", "5", "1.00,1.00"]
    days = [str((at("2024-05-30") + timedelta(days=n)).date()) for n in range(40)]
    return [
        "event_day,app_name,forecast_iap,forecast_ad",
        "2024-06-31,ARENA,1.00,1.00",
    ] + [
        f"{day},{app},{rng.choice(forecasts)},{rng.choice(forecasts)}"
        for day in days
        for app in ("ARENA", "ARENA", "SPRINT", "Lantern Mobile", "Orchard 2", "GONE")
    ]


def _make_landed_lines(rng: RandomValueGenerator) -> list[dict]:
    files = [("budget", "budget/b.csv", "2024-05-01", _make_budget_lines(rng))]
    hours = {
        "2024-06-26/00": "06-26",
        "2024-06-27/23": "06-28",
        "2024-06-29/07": "06-27",
    }
    hours |= {"2024-02-30/00": "06-29", "by hand+%20": "06-29"}
    for feed in (
        "user_aux",
        "email_preferences",
        "platform_tags",
        "point_account",
        "user_ids_to_purge",
    ):
        for hour, landed_at in hours.items():
            lines = [
                _make_export_line(rng, feed)
                for _ in range(1 if "purge" in feed else 25)
            ]
            files.append(
                (feed, f"exports/{hour}/{feed}/0.{feed}.ld", f"2024-{landed_at}", lines)
            )
    for feed in ("install", "click", "impression"):
        for folder in (
            "ARENA/ios/2024-05",
            "ARENA/android/2024-05",
            "SPRINT/amazon/2024-06",
        ):
            for name, landed_at in (("1", "07-02"), ("2", "07-01"), ("3", "07-02")):
                lines = [_make_report_line(rng, feed) for _ in range(30)]
                files.append(
                    (
                        feed,
                        f"{feed}/{folder}/{name}.json",
                        f"2024-{landed_at}",
                        lines + lines[:3],
                    )
                )
    for i, event_type in enumerate(["SENT", "Launch_State", "OPT_OUT", "BOUNCE"] * 2):
        files.append(
            (
                "mail",
                f"mail/7_{event_type}_20240628_{i}.txt",
                "2024-06-29",
                _make_mail_lines(rng),
            )
        )
    return [
        {
            "feed": feed,
            "file_path": path,
            "landed_at": landed_at,
            "line_no": line_no,
            "line": line,
        }
        for feed, path, landed_at, lines in files
        for line_no, line in enumerate(lines, 1)
    ]


def _make_tournament(rng: RandomValueGenerator, tournament_id: int) -> dict:
    return {
        "tournament_id": tournament_id,
        "ttemplate_id": rng.maybe(range(5)),
        "gametype_id": rng.maybe(range(3)),
        "game_name": rng.maybe(["Gems", "gems", "A"], 0.3),
        "category": rng.maybe(["Arcade", "Game Show", "Word", "word"]),
        "type_name": rng.maybe(["Open Entry", "Progressive", "Warm-up"]),
        "fee": rng.maybe([0, 0, 1, 2.5, 3.33, -1]),
        "purse": rng.maybe([0, 2099.99, 2100, -1]),
        "prize_percent": rng.maybe([0, 33, 100]),
        "max_players": rng.maybe([2, 3, 4, 25]),
        "reg_close": rng.maybe_time(),
    }


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = RandomValueGenerator(seed)
    users = [_make_user(rng, user_id) for user_id in USERS]
    logins = [(user["user_id"], user["createdate"]) for user in users for _ in range(2)]
    logins += [(rng.skewed(range(65, 20, -1)), rng.time()) for _ in range(300)]
    tables = {
        "events_client": _make_events(rng),
        "internal_transactions": _make_ledger(rng),
        "dim_users": users,
        "login_activity": [
            {
                "user_id": user_id,
                "activity_date": time,
                "platform_id": rng.maybe([0, 1, 2, 3, 3, 4, 9]),
            }
            for user_id, time in logins
        ],
        "played_games": [
            {
                "game_id": i * 7919 % 1201,
                "user_id": rng.skewed(range(1, 66)),
                "tournament_id": rng.maybe(range(90)),
                "gametype_id": rng.randrange(4),
                "start_time": rng.time(),
                "finish_time": rng.maybe_time(0.5),
            }
            for i in range(1200)
        ],
        "client_combos": [
            {
                "client_id": i,
                "user_id": rng.maybe(range(50, 62)),
                "device": rng.maybe(["phone", ""]),
                "platform": rng.maybe(
                    ["skill-app", "skill-app", "skill-sprint", "Skill-App"]
                ),
                "operating_system": rng.maybe(
                    ["IOS 1", "android", "android ios", "other"]
                ),
            }
            for i in range(20)
        ],
        "tournaments": [_make_tournament(rng, i) for i in range(80)],
        "ad_partner_installs": [_make_install(rng, i) for i in range(250)],
        "campaign_stats": [_make_spend(rng) for _ in range(1500)] * 2,
        "model_scores": [_make_score(rng, i) for i in range(1500)],
        "landed_lines": _make_landed_lines(rng),
        "device_catalog": [
            {
                "catalog_id": i,
                "brand": rng.maybe(["Acme", "Other"]),
                "model_code": rng.maybe(
                    ["AB12", "ab-12x", "IPAD7", "KF", "-", "", "Q"]
                ),
                "released": rng.maybe(
                    ["2021 Mar", "2020 Dec", "2019 March", "2018 mar", "2017"]
                ),
                "category": rng.maybe(["Tablet"]),
                "display_resolution": rng.maybe(
                    ["99999x99999", "1x2", "100000x1", "1X2", "1x2x3"]
                ),
            }
            for i in range(20)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, tables)
