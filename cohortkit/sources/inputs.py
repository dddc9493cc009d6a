"""Typed access to the raw input tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.clock import timestamp_literal
from cohortkit.sources.schemas import SCHEMAS

# The arrival timestamp column of each append-only table.
_ARRIVAL_TIME_COLUMNS = {
    "events_client": "received_at",
    "internal_transactions": "trans_date",
    "played_games": "start_time",
    "login_activity": "activity_date",
    "ad_partner_installs": "inserted_on",
    "campaign_stats": "updated_at",
    "landed_lines": "landed_at",
    "model_scores": "updated_at",
}


class SchemaMismatch(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def _input_property(name: str) -> cached_property:
    return cached_property(lambda inputs: inputs.read(name))


@dataclass(frozen=True)
class Inputs:
    """Reader for the raw tables, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str
    arrived_before: date | None = None

    events = _input_property("events_client")
    ledger = _input_property("internal_transactions")
    games = _input_property("played_games")
    logins = _input_property("login_activity")
    users = _input_property("dim_users")
    clients = _input_property("client_combos")
    tournaments = _input_property("tournaments")
    installs = _input_property("ad_partner_installs")
    spend_reports = _input_property("campaign_stats")
    landed_lines = _input_property("landed_lines")
    scores = _input_property("model_scores")
    hardware = _input_property("device_catalog")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if self.arrived_before and name in _ARRIVAL_TIME_COLUMNS:
            return df.filter(
                F.col(_ARRIVAL_TIME_COLUMNS[name])
                < timestamp_literal(self.arrived_before)
            )
        return df

    def feed(self, *names: str) -> DataFrame:
        """Return the archived lines for the given file feeds."""
        return self.landed_lines.filter(F.col("feed").isin(*names))

    def validate(self, names: Iterable[str]) -> None:
        """Raise :class:`SchemaMismatch` listing all schema errors. Extra columns are allowed."""
        errors = [error for name in names for error in self._problems(name)]
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        try:
            actual_dtypes = dict(self.spark.read.parquet(self.path(name)).dtypes)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        return [
            f"{name}.{column} should be {dtype} but is {actual_dtypes.get(column, 'missing')}"
            for column, dtype in self.read(name).dtypes
            if actual_dtypes.get(column) != dtype
        ]
