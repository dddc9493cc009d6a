"""Helpers for converting between column names, conditions and column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for unpacking into ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def yes_no(condition: Column) -> Column:
    """Return 'Y' where the condition is true, otherwise 'N'."""
    return F.when(condition, "Y").otherwise("N")


def null_to_zero(value: ColumnOrName) -> Column:
    return F.coalesce(as_column(value), F.lit(0))
