"""Login helpers, including inferring a user's registration channel from their first login."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.clock import day_of
from cohortkit.functions.rules import first_match
from cohortkit.operators.ranking import first_per_key


def login_channel() -> Column:
    """Map a login's ``platform_id`` to its channel, or null for unknown codes."""
    platform_id = F.col("platform_id")
    return first_match(
        [
            (platform_id == 1, "desktop"),
            (platform_id == 2, "moweb"),
            (platform_id >= 3, "app"),
        ]
    )


def registration_time() -> Column:
    """Return the account creation time, or the conversion time for guests (null if unconverted)."""
    is_guest = F.col("guest_play_account").isNotNull()
    return F.when(is_guest, F.col("guest_convert_date")).otherwise(F.col("createdate"))


def first_logins(logins: DataFrame) -> DataFrame:
    return first_per_key(
        logins, ["user_id"], ["activity_date", F.asc_nulls_last("platform_id")]
    )


def app_registrations(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Return users whose first login was in an app on their creation day, with both timestamps."""
    return (
        first_logins(logins)
        .filter(login_channel() == "app")
        .join(users, "user_id")
        .filter(day_of("activity_date") == day_of("createdate"))
        .select("user_id", "createdate", "activity_date")
    )
