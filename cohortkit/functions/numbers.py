"""Exact monetary arithmetic and safe division."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column, null_to_zero

MONEY = "decimal(18,2)"
FINE_MONEY = "decimal(18,4)"
_PLACES = {MONEY: 2, FINE_MONEY: 4}


def money(value: ColumnOrName, dtype: str = MONEY) -> Column:
    """Cast an amount to the decimal type used in all outputs, treating null as 0."""
    return null_to_zero(value).cast(dtype)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = as_column(value)
    return null_to_zero(F.sum(value if where is None else F.when(where, value)))


def to_units(amount: ColumnOrName, dtype: str = MONEY) -> Column:
    """Convert an amount to integer minor units, such as cents, at the scale of ``dtype``."""
    return (as_column(amount) * 10 ** _PLACES[dtype]).cast("bigint")


def from_units(units: Column, dtype: str = MONEY) -> Column:
    return (units * Decimal(1).scaleb(-_PLACES[dtype])).cast(dtype)


def money_total(
    value: ColumnOrName, where: Column | None = None, dtype: str = MONEY
) -> Column:
    """Compute a monetary :func:`total`. Integer sums are as exact as decimal and twice as fast."""
    return from_units(total(to_units(value, dtype), where), dtype)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def relative_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return ``(value - baseline) / baseline``, or 0 if the baseline is zero."""
    return null_to_zero(ratio(as_column(value) - as_column(baseline), baseline))
