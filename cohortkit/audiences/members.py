"""Account predicates that determine audience membership."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import holds
from cohortkit.functions.text import contains_any
from cohortkit.period import Period, add_days

ACTIVE_DAYS = 365
DELETED_DOMAIN = "@deleted.invalid"
NO_REPLY_DOMAIN = "@donotreply.example"


def is_active(run_date: date) -> Column:
    """Match users whose last login is during or after the year ending on the run date."""
    return Period(add_days(run_date, 1 - ACTIVE_DAYS)).covers("last_login")


def is_not_banned() -> Column:
    return F.col("user_banned") == 0


def is_deleted() -> Column:
    return contains_any("email", DELETED_DOMAIN)


def is_contact(run_date: date) -> Column:
    """Match users synced to the email service. Includes deleted accounts to propagate deletions."""
    return is_active(run_date) & ~contains_any("email", NO_REPLY_DOMAIN)


def is_mailable(run_date: date) -> Column:
    """Match users who are eligible for email campaigns."""
    return (
        is_contact(run_date)
        & is_not_banned()
        & ~is_deleted()
        & ~holds(F.col("email_suppressed"))
    )


def mail_address() -> Column:
    """Return the user's email address, or an undeliverable placeholder for deleted accounts."""
    placeholder = F.concat(F.col("user_id").cast("string"), F.lit(NO_REPLY_DOMAIN))
    return F.when(is_deleted(), placeholder).otherwise(F.col("email"))
