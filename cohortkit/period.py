"""Date ranges and default dates for jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column


def add_days(day: date, days: int) -> date:
    return day + timedelta(days=days)


@dataclass(frozen=True)
class Period:
    """An inclusive date range. A bound of ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"The period {self} ends before it begins")

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def ending(cls, end_date: date, days: int) -> Period:
        """Return a period of ``days`` days ending on ``end_date``, inclusive."""
        return cls(add_days(end_date, 1 - days), end_date)

    @classmethod
    def starting(cls, start_date: date, days: int) -> Period:
        """Return a period of ``days`` days starting on ``start_date``, inclusive."""
        return cls(start_date, add_days(start_date, days - 1))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a single ISO date or a ``first..last`` range where either bound is optional."""
        start, separator, end = text.partition("..")
        bounds = (start, end if separator else start)
        return cls(*(date.fromisoformat(bound) if bound else None for bound in bounds))

    def widen(self, before: int = 0, after: int = 0) -> Period:
        return Period(
            self.first and add_days(self.first, -before),
            self.last and add_days(self.last, after),
        )

    def days(self) -> list[date]:
        if not (self.first and self.last):
            raise ValueError(f"The period {self} has no end")
        return [
            add_days(self.first, n) for n in range((self.last - self.first).days + 1)
        ]

    def covers(self, column: ColumnOrName) -> Column:
        """Return a predicate that checks whether a date or timestamp column is in the period."""
        date_col = as_column(column).cast("date")
        in_range = F.lit(True)
        if self.first:
            in_range &= date_col >= self.first
        if self.last:
            in_range &= date_col <= self.last
        return in_range

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)


ALL_TIME = Period()

# Defaults for standalone reports: the first reporting day and the last complete day.
# Scheduled runs pass their own dates; no job reads the wall clock to decide what to compute.
FIRST_DAY = date(2023, 10, 1)
RUN_DATE = date(2024, 6, 29)
REPORTED = Period(FIRST_DAY, RUN_DATE)
