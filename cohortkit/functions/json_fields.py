"""Extract fields from JSON records whose values may be objects, query strings or plain text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName
from cohortkit.functions.text import empty_to_null, without


def parse_json_line(line: ColumnOrName, schema: str) -> Column:
    """Parse a JSON line into an array of ``schema`` structs, or null if it is malformed.

    The line is wrapped in brackets because ``from_json`` otherwise ignores anything after
    the first value, such as a second concatenated record.
    """
    json_array = F.concat(F.lit("["), line, F.lit("]"))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(json_array, f"array<struct<{schema}>>", strict_options)


def clean_text(text: ColumnOrName) -> Column:
    """Remove newlines, returning null if the result is empty."""
    return empty_to_null(without(text, "\n"))


def unpack_variant(value: ColumnOrName) -> Column:
    """Unpack a variant into a struct of ``members`` (null for non-objects) and ``text``.

    The accessors below take this struct, so the variant is decoded once for all fields.
    """
    return F.struct(
        F.try_variant_get(value, "$", "map<string,string>").alias("members"),
        F.try_variant_get(value, "$", "string").alias("text"),
    )


def get_variant_text(struct_col: str) -> Column:
    """Return the cleaned text of an unpacked variant, or null if it is an object."""
    return F.when(
        F.col(struct_col)["members"].isNull(), clean_text(F.col(struct_col)["text"])
    )


def get_variant_field(struct_col: str, path: str) -> Column:
    """Return the cleaned text at a dotted path, or null if the unpacked variant is not an object."""
    name, _, subpath = path.partition(".")
    value = F.try_element_at(F.col(struct_col)["members"], F.lit(name))
    return clean_text(F.get_json_object(value, f"$.{subpath}") if subpath else value)


def get_query_parameter(query: Column, name: str) -> Column:
    """Return the last non-empty value of a parameter in a URL-encoded query string."""
    encoded = F.regexp_extract(query, rf"(?s)\A(?:.*&)?{re.escape(name)}=([^&]+)", 1)
    percent_escaped = F.regexp_replace(encoded, r"%(?!\p{XDigit}{2})", "%25")
    return clean_text(F.try_url_decode(percent_escaped))


def get_field_or_parameter(struct_col: str, path: str) -> Column:
    """Extract a field from an unpacked object or query string; only objects support nested paths."""
    if "." in path:
        return get_variant_field(struct_col, path)
    parameter = get_query_parameter(F.col(struct_col)["text"], path)
    return F.when(F.col(struct_col)["members"].isNull(), parameter).otherwise(
        get_variant_field(struct_col, path)
    )
