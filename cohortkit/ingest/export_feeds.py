"""Schemas and line parsing for the game database's hourly table exports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import all_of
from cohortkit.functions.numbers import MONEY
from cohortkit.functions.text import BIGINT, DATE, INT, TEXT, TIMESTAMP, TextFormat

AMOUNT = TextFormat(r"\d{1,10}\.\d\d", MONEY)
SEPARATOR = "~"


@dataclass(frozen=True)
class Field:
    """A field in a feed's schema. Unless ``required``, it may be empty, which parses as null."""

    name: str
    format: TextFormat
    required: bool = False


@dataclass(frozen=True)
class ExportFeed:
    """A table exported as delimited text with no header, quoting or trimming.

    Without a ``key``, rows are deduplicated on all columns. ``updated`` names the last-modified
    column, for tables large enough that a load should rewrite only recent rows. A keyed table
    is sharded by its first key column; increase ``shards`` as it grows.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    updated: str | None = None
    shards: int = 8

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each line into typed columns and add an ``accepted`` validation flag."""
        raw_values = {
            field: F.get("_texts", index) for index, field in enumerate(self.fields)
        }
        field_checks = (
            F.col(field.name).isNotNull() | ((text == "") & (not field.required))
            for field, text in raw_values.items()
        )
        return (
            lines.withColumn("_texts", F.split("line", SEPARATOR))
            .withColumns(
                {
                    field.name: field.format.parse(text)
                    for field, text in raw_values.items()
                }
            )
            .withColumn(
                "accepted",
                (F.size("_texts") == len(self.fields)) & all_of(field_checks),
            )
            .drop("_texts")
        )


_USER_ID = Field("user_id", BIGINT, required=True)

USER_AUX = ExportFeed(
    "user_aux",
    (
        _USER_ID,
        Field("display_name", TEXT),
        Field("last_login", TIMESTAMP),
        Field("total_deposits", AMOUNT),
    ),
    key=("user_id",),
)
EMAIL_PREFERENCES = ExportFeed(
    "email_preferences",
    (_USER_ID, Field("category_id", INT, required=True), Field("value", INT)),
    key=("user_id", "category_id"),
)
PLATFORM_TAGS = ExportFeed("platform_tags", (_USER_ID, Field("tag", TEXT)))
POINT_ACCOUNT = ExportFeed(
    "point_account",
    (
        Field("account_id", BIGINT, required=True),
        Field("points", BIGINT, required=True),
        Field("updated_at", TIMESTAMP),
    ),
    key=("account_id",),
    updated="updated_at",
)
PURGE_LIST = ExportFeed("user_ids_to_purge", (_USER_ID,))

FEEDS = {
    feed.name: feed
    for feed in (USER_AUX, EMAIL_PREFERENCES, PLATFORM_TAGS, POINT_ACCOUNT, PURGE_LIST)
}


def export_hour(path_col: str = "file_path") -> tuple[Column, Column]:
    """Extract date and hour from a path under ``exports/<date>/<hour>/``; both null otherwise."""
    pattern = r"\Aexports/([^/]*)/([01]\d|2[0-3])/"
    day = DATE.parse(F.regexp_extract(path_col, pattern, 1))
    return day, F.when(
        day.isNotNull(), F.regexp_extract(path_col, pattern, 2).try_cast("int")
    )
