"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Built-ins such as ``unix_timestamp``, ``date_trunc`` and ``timestampdiff`` interpret these values
in the session time zone, which shifts them around DST transitions. These helpers do not.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The game database writes Eastern time; the apps and the attribution partner write Pacific time.
DATABASE_ZONE = "America/New_York"
APP_ZONE = "America/Los_Angeles"
DATABASE_AHEAD_OF_APPS = 3 * HOUR


def timestamp_literal(value: date | datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return F.datediff(day_of(end), day_of(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(24,6)").cast(
        "double"
    ) / HOUR


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return as_column(timestamp) + F.expr("INTERVAL 1 SECOND") * seconds


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since 1970-01-01 to a ``timestamp_ntz``."""
    return timestamp_literal("1970-01-01") + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * as_column(micros)


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01."""
    since_epoch = as_column(timestamp) - timestamp_literal("1970-01-01")
    return F.call_function("div", since_epoch, F.expr("INTERVAL 1 MICROSECOND"))


def epoch_seconds(day: ColumnOrName) -> Column:
    """Return the seconds from 1970-01-01 to the start of a date, assuming 86400 per day."""
    return F.unix_date(day_of(day)).cast("bigint") * DAY


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return a timestamp's bucket index, for epoch-aligned buckets of width ``seconds``."""
    timestamp = as_column(timestamp)
    since_midnight = F.hour(timestamp) * HOUR
    if seconds % HOUR:
        since_midnight += F.minute(timestamp) * MINUTE
    if seconds % MINUTE:
        since_midnight += F.second(timestamp)
    return F.floor((epoch_seconds(timestamp) + since_midnight) / seconds)


def convert_zone(timestamp: ColumnOrName, source_tz: str, target_tz: str) -> Column:
    """Convert a timestamp between time zones.

    At DST transitions, ambiguous local times resolve to the earlier instant and nonexistent
    ones shift forward by an hour.
    """
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), as_column(timestamp))


def to_app_time(database_time: ColumnOrName) -> Column:
    return convert_zone(database_time, DATABASE_ZONE, APP_ZONE)
