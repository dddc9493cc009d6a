"""Build CASE WHEN expressions from ordered rules and static mappings."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the label of the first matching (condition, label) rule. Labels may be columns."""
    case_expr = None
    for condition, label in rules:
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def look_up(value: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    value = as_column(value)
    return first_match(
        ((value == key, label) for key, label in mapping.items()), default
    )


def ordinal_encode(
    value: ColumnOrName, categories: Sequence, start: int = 0, unknown: int = -1
) -> Column:
    """Encode a category as its index in a fixed list, so codes are stable across batches."""
    return look_up(
        value, {name: code for code, name in enumerate(categories, start)}, unknown
    )


def bucketize(value: ColumnOrName, upper_bounds: Mapping[str, float]) -> Column:
    """Return the label of the first bucket whose upper bound is at least ``value``."""
    value = as_column(value)
    return first_match((value <= bound, label) for label, bound in upper_bounds.items())
