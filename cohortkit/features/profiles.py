"""Features extracted from free-text registration fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import flag, alias_columns
from cohortkit.functions.text import BIGINT, extract_digits, piece
from cohortkit.sources.inputs import Inputs

BIRTH_YEARS = (1910, 2018)
MISSING_NUMBER = -999


def _digits_as_number(col_name: str) -> Column:
    return F.coalesce(BIGINT.parse(extract_digits(col_name)), F.lit(MISSING_NUMBER))


def text_features(users: DataFrame) -> DataFrame:
    """Extract features from each user's username, email, referral tag and postal code."""
    prefix = piece("username", ".", 1)
    digits = extract_digits("username")
    local_part = piece("email", "@", 1)
    domain = piece("email", "@", 2)
    is_birth_year = (F.length(digits) == 4) & _digits_as_number("username").between(
        *BIRTH_YEARS
    )
    return users.fillna("", ["username", "email"]).select(
        "user_id",
        *alias_columns(
            username_suffix=piece("username", ".", 2),
            prefix_length=F.length(prefix),
            username_digits=F.length(digits),
            username_has_year=flag(is_birth_year),
            mailbox_dots=F.regexp_count(local_part, F.lit(r"\.")),
            domain_ending=piece(domain, ".", -1),
            is_student=flag(domain.contains(".edu")),
            name_equals_mailbox=flag((prefix == local_part) & (prefix != "")),
            partnertag_int=_digits_as_number("partnertag"),
            zip_int=_digits_as_number("zip"),
        ),
    )


def profile_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric and categorical features of username, email, referral tag and postal code."""
    return text_features(Inputs(spark, data_dir).users)
