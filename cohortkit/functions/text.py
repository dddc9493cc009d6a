"""Strict parsing and cleaning of text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, any_of, as_column


@dataclass(frozen=True)
class TextFormat:
    """A regex-validated cast. A plain cast would also accept ' 7', '1e3' or '2024-1'."""

    pattern: str
    dtype: str

    def parse(self, text: ColumnOrName) -> Column:
        """Cast the text to ``dtype``, returning null unless it fully matches the pattern."""
        text = as_column(text)
        return F.when(text.rlike(rf"\A(?:{self.pattern})\z"), text.try_cast(self.dtype))


TEXT = TextFormat(r"(?s).+", "string")
INT = TextFormat(r"\d{1,9}", "int")
BIGINT = TextFormat(r"\d{1,18}", "bigint")
DATE = TextFormat(r"(?!0000)\d{4}-\d\d-\d\d", "date")
TIMESTAMP = TextFormat(DATE.pattern + r" \d\d:\d\d:[0-5]\d", "timestamp_ntz")


def contains_any(text: ColumnOrName, *substrings: str) -> Column:
    """Check whether the text contains any of the substrings, ignoring case."""
    lowered = F.lower(text)
    return any_of(lowered.contains(substring.lower()) for substring in substrings)


def starts_with_any(text: ColumnOrName, *prefixes: str) -> Column:
    """Check whether the text starts with any of the prefixes, ignoring case."""
    lowered = F.lower(text)
    return any_of(lowered.startswith(prefix.lower()) for prefix in prefixes)


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def truncate(text: ColumnOrName, length: int) -> Column:
    return F.substring(text, 1, length)


def without(text: ColumnOrName, substring: str) -> Column:
    return F.replace(text, F.lit(substring))


def piece(text: ColumnOrName, separator: str, position: int) -> Column:
    """Return the part at a 1-based position (from the end if negative), or '' if out of range."""
    return F.split_part(text, F.lit(separator), F.lit(position))


def extract_digits(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"\D", "")


def utf8_or_null(raw_bytes: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(raw_bytes).cast("string"))


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV record into fields, preserving quotes. Unlike ``from_csv``, needs no schema."""
    field = r',("(?:[^"]++|"")*+[^,]*|[^,]*)'
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(field), 1)


def csv_unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
