"""Compute in-app ad revenue and detect ad sources with missing data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.activity.events import deduplicate_events, filter_events_with_device
from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import FINE_MONEY, money_total, ratio
from cohortkit.functions.rules import look_up
from cohortkit.functions.text import TextFormat, piece
from cohortkit.period import REPORTED, Period
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

TABLE = "ad_revenue_daily"
# Revenue-generating ad formats and their maximum valid price per impression (None for no limit).
PRICE_LIMITS = {"Banner": None, "Fullscreen": 2, "Rewarded Video": 2}
EXPECTED_SOURCES = ("tallgrass", "quillad", "moonbeacon", "pebblecast", "tinwhistle")

_PRICE_FORMAT = TextFormat(r"\d{1,9}(\.\d{1,4})?", FINE_MONEY)


def ad_revenue(events: DataFrame) -> DataFrame:
    """Aggregate impressions and revenue by app, day and source.

    Impression events encode ``source|unit|placement|format`` in ``str_attr1`` and
    ``currency|precision|price`` in ``str_attr2``.
    """
    keys = ["app_name", "event_day"]
    ad_format = piece("str_attr1", "|", 4)
    price = _PRICE_FORMAT.parse(piece("str_attr2", "|", 3))
    max_price = look_up(ad_format, PRICE_LIMITS)
    revenue = money_total(price, max_price.isNull() | (price <= max_price), FINE_MONEY)
    return (
        deduplicate_events(
            filter_events_with_device(events),
            ["adImpression"],
            *keys,
            "str_attr1",
            "str_attr2"
        )
        .filter(ad_format.isin(*PRICE_LIMITS))
        .groupBy(*keys, piece("str_attr1", "|", 1).alias("source"))
        .agg(*alias_columns(impressions=F.count("*"), revenue=revenue))
    )


def find_missing_sources(
    revenue: DataFrame,
    days: Period,
    expected_sources: Sequence[str] = EXPECTED_SOURCES,
    min_percent: int = 1,
) -> DataFrame:
    """Find days on which an expected source has no data for any app, and the affected apps.

    An app is affected if the source exceeded ``min_percent`` of its prior month's ad revenue.
    """
    source = F.when(F.col("source").isin(*expected_sources), F.col("source")).alias(
        "source"
    )
    next_month = F.add_months(F.trunc("event_day", "month"), 1).alias("month")
    source_revenue = F.col("earned")
    app_total = F.col("app_total")
    observed_sources = revenue.select(F.col("event_day").alias("report_date"), "source")
    return (
        revenue.groupBy("app_name", next_month, source)
        .agg(F.sum("revenue").alias("earned"))
        .withColumn(
            "app_total",
            F.sum(source_revenue).over(Window.partitionBy("app_name", "month")),
        )
        .filter(
            F.col("source").isNotNull()
            & (source_revenue * 100 > app_total * min_percent)
        )
        .withColumn("report_date", F.explode(F.sequence("month", F.last_day("month"))))
        .filter(days.covers("report_date"))
        .join(observed_sources, ["report_date", "source"], "left_anti")
        .select(
            "report_date",
            "source",
            "app_name",
            ratio(source_revenue, app_total).alias("missing_share"),
        )
    )


def update_ad_revenue(
    ws: Workspace, run_date: date, days: Period | None = None
) -> DataFrame:
    """Recompute the stored ad revenue for ``days`` (default: the run date)."""
    table = ws.table(TABLE, month_of="event_day")
    days = days or Period.day(run_date)
    return table.replace_days(ad_revenue(ws.inputs.events), "event_day", days).read()


def ad_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-app advertising revenue per app, day and source."""
    return ad_revenue(Inputs(spark, data_dir).events)


def missing_ad_sources(
    spark: SparkSession, data_dir: str, days: Period = REPORTED
) -> DataFrame:
    """Find days with no data from ad sources that had significant revenue in the prior month.

    Results start in the second month of the period.
    """
    revenue = ad_revenue_daily(spark, data_dir).filter(days.covers("event_day"))
    return find_missing_sources(materialize(revenue), days)
