"""Source datasets for the device cohort tables, and their freshness checks."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from cohortkit.acquisition import attribution
from cohortkit.activity import daily, sessions
from cohortkit.quality.probes import check_day_present, check_stored_tables_have_day
from cohortkit.revenue.entries import (
    ENTRIES_TABLE,
    REVENUE_TABLE,
    entries_with_device,
    compute_net_revenue,
)
from cohortkit.revenue.ledger import is_winnings
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace


class CohortSources:
    """Lazily loads each source from its stored table, or derives it from raw inputs as a fallback."""

    def __init__(self, ws: Workspace) -> None:
        self.ws = ws

    @cached_property
    def _outline(self) -> DataFrame:
        return sessions.outline_of(self.ws.inputs.events)

    @cached_property
    def devices(self) -> DataFrame:
        def build_attribution() -> DataFrame:
            # Computing ``_outline`` is only worthwhile if ``device_days`` needs it as well.
            has_activity_table = any(
                self.ws.table(job.TABLE).is_complete() for job in (daily, sessions)
            )
            events = self.ws.inputs.events if has_activity_table else self._outline
            return attribution.attribute_devices(self.ws.inputs.installs, events)

        return self.ws.table(attribution.TABLE).read_or(build_attribution)

    @cached_property
    def device_days(self) -> DataFrame:
        def build_from_sessions() -> DataFrame:
            sessions_table = self.ws.table(sessions.TABLE)
            return daily.build_device_days(
                sessions_table.read_or(
                    lambda: sessions.build_device_sessions(self._outline)
                )
            )

        return self.ws.table(daily.TABLE).read_or(build_from_sessions)

    @cached_property
    def entries(self) -> DataFrame:
        inputs = self.ws.inputs
        return self.ws.table(ENTRIES_TABLE).read_or(
            lambda: materialize(entries_with_device(inputs))
        )

    @cached_property
    def revenue(self) -> DataFrame:
        ledger = self.ws.inputs.ledger
        return self.ws.table(REVENUE_TABLE).read_or(
            lambda: compute_net_revenue(self.entries, ledger)
        )

    def verdicts(self, run_date: date) -> list[DataFrame]:
        """Check that the install, activity and revenue sources in use have data for the run date."""

        def check_table(table: str, time_col: str) -> list[DataFrame]:
            return check_stored_tables_have_day(self.ws, {table: time_col}, run_date)

        inputs = self.ws.inputs
        activity_checks = (
            check_table(daily.TABLE, "event_day")
            or check_table(sessions.TABLE, "event_day")
            or [check_day_present("activity", self._outline, "event_day", run_date)]
        )
        payout_check = check_day_present(
            "revenue", inputs.ledger.filter(is_winnings()), "trans_date", run_date
        )
        return [
            check_day_present("installs", inputs.installs, "install_date", run_date),
            *check_table(attribution.TABLE, "install_day"),
            *activity_checks,
            *check_table(ENTRIES_TABLE, "entry_time"),
            *(check_table(REVENUE_TABLE, "close_time") or [payout_check]),
        ]
