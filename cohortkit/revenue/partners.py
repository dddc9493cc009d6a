"""Revenue-share statements for referral partners."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import MONEY, money
from cohortkit.functions.rules import look_up
from cohortkit.period import RUN_DATE
from cohortkit.revenue.ledger import fees, is_entry, ledger_day
from cohortkit.session import run_concurrently
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace


@dataclass(frozen=True)
class Partner:
    """A referral partner that earns a share (``rate``) of its users' cash fees.

    If ``points_per_dollar`` is set, statements include only days on which a user earned points.
    """

    name: str
    advertiser_ids: tuple[str, ...]
    rate: float
    points_per_dollar: int | None = None


PARTNERS = (
    Partner("mailbox", ("pa101",), 0.0542),
    Partner("rewards", ("pa102",), 0.0542),
    Partner("points", ("pa103", "pa104"), 0.35, points_per_dollar=4),
)


def build_partner_statements(
    users: DataFrame, ledger: DataFrame, partners: Sequence[Partner] = PARTNERS
) -> DataFrame:
    """Build statements with one row per referred user and day with a tournament entry."""
    partner_by_advertiser = {
        advertiser_id: partner.name
        for partner in partners
        for advertiser_id in partner.advertiser_ids
    }
    referred_users = users.filter(
        F.col("advertiser_id").isin(*partner_by_advertiser)
    ).select(
        "user_id",
        look_up("advertiser_id", partner_by_advertiser).alias("partner"),
        "partnertag",
    )
    cash_fees = F.col("entry_fee_real")
    rate = look_up("partner", {partner.name: partner.rate for partner in partners})
    points_per_dollar = look_up(
        "partner", {partner.name: partner.points_per_dollar for partner in partners}
    )
    return (
        ledger.filter(is_entry())
        .groupBy("user_id", ledger_day())
        .agg(
            *alias_columns(
                entry_fee_real=fees(), entry_fee_credit=fees("play_money_amount")
            )
        )
        .join(referred_users, "user_id")
        .filter(points_per_dollar.isNull() | (cash_fees > 0))
        .select(
            "user_id",
            "event_day",
            "partner",
            "partnertag",
            "entry_fee_real",
            "entry_fee_credit",
            *alias_columns(
                entry_fee_total=money(cash_fees + F.col("entry_fee_credit")),
                revenue=cash_fees * rate,
                reward_points=(cash_fees * points_per_dollar).cast(MONEY),
            ),
        )
    )


def export_statements(
    ws: Workspace, run_date: date, partners: Sequence[Partner] = PARTNERS
) -> DataFrame:
    """Write each partner's statement for the run date as a separate compressed CSV export."""
    statements = build_partner_statements(ws.inputs.users, ws.inputs.ledger, partners)
    statements = materialize(statements.filter(F.col("event_day") == run_date))

    def export_statement(partner_name: str) -> str:
        rebalanced_df = statements.filter(F.col("partner") == partner_name).hint(
            "rebalance"
        )
        return ws.export_csv(rebalanced_df, f"{partner_name}/{run_date}")

    run_concurrently(
        ws.spark, *(partial(export_statement, partner.name) for partner in partners)
    )
    return statements


def partner_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the run date's statements and return the statements for all dates."""
    ws = Workspace.scratch(spark, data_dir)
    export_statements(ws, RUN_DATE)
    return build_partner_statements(ws.inputs.users, ws.inputs.ledger)
