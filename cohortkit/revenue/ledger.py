"""Shared predicates, aggregates and transformations for the transaction ledger.

A SIGNUP row is a tournament entry and has a negative amount. ``cef``, ``pef`` and ``bbef`` are the
entry fees paid in cash, play money and bonus credits, as positive amounts. ``nar`` is net
revenue: cash fees minus winnings. ``ump`` flags a real-money player and ``ftd`` a first deposit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import ColumnOrName
from cohortkit.functions.numbers import money_total, ratio
from cohortkit.functions.rules import first_match
from cohortkit.functions.text import contains_any
from cohortkit.operators.ranking import top_per_key

CHANNELS = ("desktop", "moweb", "app")
APP_PLATFORMS = ("skill-app", "skill-sprint")


def is_entry() -> Column:
    return F.col("trans_type") == "SIGNUP"


def is_winnings() -> Column:
    return F.col("trans_type") == "WINNINGS"


def is_deposit() -> Column:
    return contains_any("trans_type", "deposit")


def is_withdrawal() -> Column:
    return contains_any("trans_type", "withdraw")


def ledger_day() -> Column:
    return day_of("trans_date").alias("event_day")


def fees(amount_col: str = "amount", where: Column | None = None) -> Column:
    """Return an aggregate that sums the entry fees in ``amount_col`` as a positive amount."""
    return money_total(
        -F.col(amount_col), is_entry() if where is None else is_entry() & where
    )


def fees_by_channel() -> list[Column]:
    """Return a cash entry fee aggregate for each channel, aliased ``cef_<channel>``."""
    return [
        fees(where=F.col("channel") == channel).alias(f"cef_{channel}")
        for channel in CHANNELS
    ]


def count_paid_entries(amount_col: str = "amount") -> Column:
    """Return an aggregate that counts entries with a nonzero ``amount_col``."""
    return F.count_if(is_entry() & (F.col(amount_col) != 0))


def winnings() -> Column:
    """Return an aggregate that sums prize payouts."""
    return money_total("amount", is_winnings())


def compute_margins(ledger: DataFrame, group_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Compute ``margin`` per group: the share of cash fees not paid out, or null without fees."""
    transactions = ledger.filter(is_entry() | is_winnings())
    return transactions.groupBy(*group_cols).agg(
        ratio(fees() - winnings(), fees()).alias("margin")
    )


def with_channel(ledger: DataFrame, clients: DataFrame) -> DataFrame:
    """Add each transaction's ``channel``, defaulting to desktop for unknown clients."""
    channel = first_match([(F.col("platform").isin(*APP_PLATFORMS), "app")], "moweb")
    mobile_clients = clients.filter(F.col("device").isNotNull()).select(
        "client_id", channel.alias("channel")
    )
    return ledger.join(mobile_clients, "client_id", "left").fillna(
        "desktop", ["channel"]
    )


def get_first_deposits(ledger: DataFrame, n: int) -> DataFrame:
    """Return each user's first ``n`` deposits, with their rank in the ``place`` column."""
    return top_per_key(
        ledger.filter(is_deposit()), ["user_id"], ["trans_date", "int_trans_id"], n
    )
