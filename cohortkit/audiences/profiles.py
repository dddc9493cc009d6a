"""Account profile snapshots: contact data, tags, loyalty tier and churn risk."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.audiences.members import (
    is_active,
    is_not_banned,
    is_contact,
    is_deleted,
    is_mailable,
    mail_address,
)
from cohortkit.functions.columns import any_of, alias_columns, null_to_zero, yes_no
from cohortkit.functions.ids import sha3_256
from cohortkit.functions.rules import first_match
from cohortkit.functions.text import piece, utf8_or_null
from cohortkit.period import add_days
from cohortkit.scoring.imported import RISK_BANDS, latest_churn_scores
from cohortkit.sources.inputs import Inputs

# Email categories exported as opt-in columns, and categories that count as overall consent.
OPT_IN_CATEGORIES = {
    "tournament": 1,
    "win_notify": 2,
    "promo": 3,
    "challenge": 4,
    "survive": 5,
}
CONSENT_CATEGORIES = (1, 2, 3, 4, 5, 6)

TAGS = ("LAPSED", "HIGH_ROLLER", "NO_PROMO", "DEPOSITOR")
# Flag positions in an account's ``universe`` bitmask; 0 is the least significant bit.
UNIVERSE_BITS = {
    "guest": 0,
    "new_member": 1,
    "qa": 3,
    "international": 4,
    "domestic": 5,
    "employee": 6,
    "premier": 7,
    "club_member": 25,
    "club_silver": 26,
    "club_gold": 27,
    "club_platinum": 28,
    "practice": 29,
    "cash": 30,
}

# Minimum points for each loyalty tier, in descending order.
TIERS = {"PLATINUM": 500_000, "GOLD": 250_000, "SILVER": 100_000}
BASE_TIER = "MEMBER"
POINTS_PER_GAME_OR_DOLLAR = 100
# Each month's tier is based on the points earned in the previous month.
TIER_EARNED_MONTHS_AGO = {"previous": 2, "current": 1, "next": 0}

ID_OBFUSCATION_BASE = 900_000_000


def _opted_in(*categories: int) -> Column:
    return F.exists(
        "email_preferences",
        lambda preference: preference["category_id"].isin(*categories)
        & (preference["value"] == 1),
    )


def contacts(inputs: Inputs, run_date: date) -> DataFrame:
    """Return contact details, permission and opt-ins, clearing values the email service rejects."""
    has_permission = _opted_in(*CONSENT_CATEGORIES) & is_not_banned() & ~is_deleted()
    zero_parts = enumerate(("0000", "00", "00"), 1)
    is_partial_date = any_of(
        piece("birthdate", "-", index) == zero for index, zero in zero_parts
    )
    return inputs.users.filter(is_contact(run_date)).select(
        "user_id",
        mail_address().alias("email_address"),
        F.when(has_permission, "I").otherwise("O").alias("permission_status"),
        *(
            yes_no(_opted_in(code)).alias(f"opt_{name}")
            for name, code in OPT_IN_CATEGORIES.items()
        ),
        utf8_or_null("city").alias("city"),
        F.when(is_partial_date, "").otherwise(F.col("birthdate")).alias("birthdate"),
    )


def tags_and_flags(
    inputs: Inputs,
    run_date: date,
    tags: Sequence[str] = TAGS,
    bits: Mapping[str, int] = UNIVERSE_BITS,
) -> DataFrame:
    """Return one Y/N column per tag and per flag in the ``universe`` bitmask."""
    return inputs.users.filter(is_mailable(run_date)).select(
        "user_id",
        *(
            yes_no(F.array_contains("tags", tag)).alias(f"tag_{tag.lower()}")
            for tag in tags
        ),
        *(
            yes_no(F.getbit("universe", F.lit(bit)) == 1).alias(f"universe_{name}")
            for name, bit in bits.items()
        ),
    )


def churn_flags(inputs: Inputs, run_date: date) -> DataFrame:
    """Return one Y/N column per risk band, using predictions for the day after the run date."""
    scores = latest_churn_scores(inputs.scores).filter(
        F.col("predict_date") == add_days(run_date, 1)
    )
    never_banned = is_not_banned() & F.col("user_banned_date").isNull()
    users = inputs.users.filter(is_active(run_date) & never_banned)
    return scores.join(users, "user_id", "left_semi").select(
        "user_id",
        *(
            yes_no(F.col("category") == band).alias(f"{band}_risk")
            for band in RISK_BANDS
        ),
    )


def unsubscribe_keys(
    inputs: Inputs, run_date: date, id_base: int = ID_OBFUSCATION_BASE
) -> DataFrame:
    """Return obfuscated user IDs and hashed email addresses for unsubscribe links."""
    obfuscated_id = F.lit(id_base).cast("decimal(20,0)") - F.col("user_id")
    return inputs.users.filter(is_contact(run_date) & is_not_banned()).select(
        "user_id",
        *alias_columns(
            obfuscated_user_id=F.concat(F.lit("o"), obfuscated_id.cast("string")),
            obfuscated_email=sha3_256(mail_address()),
        ),
    )


def _club_points(month: Column) -> Column:
    def add_points(acc: Column, item: Column) -> Column:
        games_and_fees = null_to_zero(item["games_played"]) + null_to_zero(
            item["entry_fees_paid"]
        )
        points = games_and_fees * POINTS_PER_GAME_OR_DOLLAR + null_to_zero(
            item["adjust_points"]
        )
        is_target_month = (item["year"] == F.year(month)) & (
            item["month"] == F.month(month)
        )
        return F.when(
            is_target_month, null_to_zero(acc) + points.cast("bigint")
        ).otherwise(acc)

    return F.aggregate("club_months", F.lit(None).cast("bigint"), add_points)


def _tier(points: Column) -> Column:
    tier_rules = [(points >= threshold, tier) for tier, threshold in TIERS.items()]
    return first_match([*tier_rules, (points.isNotNull(), BASE_TIER)])


def loyalty(inputs: Inputs, run_date: date) -> DataFrame:
    """Return each club member's points and tier for the previous, current and next month."""
    points = (
        _club_points(F.add_months(F.lit(run_date), -months_ago)).alias(
            f"points_{label}"
        )
        for label, months_ago in TIER_EARNED_MONTHS_AGO.items()
    )
    tiers = {
        f"tier_{label}": _tier(F.col(f"points_{label}"))
        for label in TIER_EARNED_MONTHS_AGO
    }
    members = inputs.users.filter(F.size("club_months") > 0)
    return members.select("user_id", *points).withColumns(tiers)
