"""Parse the finance team's daily revenue budget CSV."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import MONEY
from cohortkit.functions.rules import look_up
from cohortkit.functions.text import DATE, TextFormat

# Maps app names in the budget to the app names used in events.
APP_ALIASES = {"Lantern Mobile": "LANTERN"}

_FORECAST = TextFormat(r"\d{1,12}\.\d\d", MONEY)


def parse_budget(
    lines: DataFrame, aliases: Mapping[str, str] = APP_ALIASES
) -> DataFrame:
    """Parse the lines that have four fields and a valid date; malformed forecasts become null."""
    fields = F.split("line", ",")
    day, app, iap_revenue, ad_revenue = (F.get(fields, index) for index in range(4))
    return lines.filter((F.size(fields) == 4) & DATE.parse(day).isNotNull()).select(
        *alias_columns(
            event_day=DATE.parse(day),
            app_name=look_up(app, aliases, app),
            forecast_iap=_FORECAST.parse(iap_revenue),
            forecast_ad=_FORECAST.parse(ad_revenue),
        )
    )
