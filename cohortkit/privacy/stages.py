"""The stages of an erasure request.

Once its targets are on the list of erased IDs, a stage rewrites the table partitions that still
contain data to erase. Raw inputs are never modified; most stages instead maintain a sanitized
copy of one table in the output directory and refresh it on every run.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.activity.daily import (
    current_device_days,
    build_device_days,
    device_day_table,
)
from cohortkit.activity.sessions import build_device_sessions
from cohortkit.functions.clock import day_of
from cohortkit.functions.ids import install_idfv
from cohortkit.identity import id_map
from cohortkit.operators.merge import KEY_SHARD, with_key_shard
from cohortkit.privacy.rules import ErasureRule, get_erasure_rule
from cohortkit.privacy.targets import ErasureTargets
from cohortkit.session import run_concurrently
from cohortkit.sources.arrivals import count_events_per_day
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.tables import Table
from cohortkit.sources.workspace import Workspace

CLIENT_SHARDS = 16


@dataclass(frozen=True)
class Stage:
    """An erasure stage, tracked in the request column named by ``field``.

    ``count`` names the column that records the number of affected rows in the stage's table copy.
    ``owners`` returns the ``user_id`` or ``idfv`` of those rows, given the raw inputs and the
    events of the requesters and their devices.
    """

    field: str
    count: str | None = None
    owners: Callable[[Inputs, DataFrame], DataFrame] | None = None
    update_copy: Callable[[Workspace], Table | None] = lambda ws: None

    def is_pending(self) -> Column:
        return (F.col("status") == "initiated") & F.col(self.field).isNull()

    def rules(self, ws: Workspace) -> dict[str, ErasureRule]:
        """Return this stage's rules for the published tables, keyed by table name."""
        rules_by_table = {
            n: get_erasure_rule(self.field, n, ws.table(n).columns())
            for n in ws.table_names()
        }
        return {name: rule for name, rule in rules_by_table.items() if rule}

    def erase(self, ws: Workspace, targets: ErasureTargets) -> Table | None:
        """Erase the targets from this stage's tables and return its sanitized copy, if any.

        The targets must already be on the list of erased IDs.
        """
        needs_repartition = ws.erased.screen_shuffles()
        rewrite_tasks = (
            partial(
                ws.table(name).rewrite,
                partial(rule.affected, targets=targets),
                needs_repartition,
            )
            for name, rule in self.rules(ws).items()
        )
        run_concurrently(ws.spark, *rewrite_tasks)
        return self.update_copy(ws)


def _sync_changed_partitions(
    table: Table,
    source_df: DataFrame,
    changing: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> Table:
    """Overwrite partitions whose row count or checksum over ``changing`` differs from the source.

    For append-only sources, ``sizes`` can supply the per-partition row counts to avoid a scan.
    """
    if not table.exists():
        return table.overwrite(source_df)
    (partition_col,) = table.partition_by
    checksums = [F.bit_xor(F.xxhash64(*changing))] if changing else []

    def compute_partition_stats(df: DataFrame) -> DataFrame:
        return df.groupBy(partition_col).agg(F.count("*"), *checksums)

    source_stats_df = (
        compute_partition_stats(table.screen(source_df)) if sizes is None else sizes
    )
    stale_df = materialize(
        source_stats_df.subtract(compute_partition_stats(table.read())).select(
            partition_col
        )
    )
    # Safe to collect: at most one row per partition, regardless of table size.
    if not (stale_values := {value for (value,) in stale_df.collect()}):
        return table
    is_stale = F.col(partition_col).isin(sorted(stale_values - {None})) | (
        F.isnull(partition_col) & (None in stale_values)
    )
    return table.replace(source_df.filter(is_stale), table.partitions_of(stale_df))


def copy_events(ws: Workspace) -> Table:
    table = ws.table("events_client", "event_day")
    return _sync_changed_partitions(
        table, ws.inputs.events, sizes=count_events_per_day(ws)
    )


def _copy_clients(ws: Workspace) -> Table:
    clients_df = with_key_shard(ws.inputs.clients, ["user_id"], CLIENT_SHARDS)
    return _sync_changed_partitions(
        ws.table("client_combos", KEY_SHARD), clients_df, changing=clients_df.columns
    )


def _copy_installs(ws: Workspace) -> Table:
    month = F.trunc(day_of("inserted_on"), "month")
    table = ws.table("ad_partner_installs", "inserted_month")
    return _sync_changed_partitions(
        table, ws.inputs.installs.withColumn("inserted_month", month)
    )


def _ensure_table_built(table: Table, build: Callable[[], DataFrame]) -> Table:
    """Build a derived table only if it is missing or incomplete; its own job keeps it current."""
    return table if table.is_complete() else table.overwrite(build())


EVENTS = Stage(
    "events_stage",
    "events_masked",
    lambda _, events_df: events_df.select("user_id"),
    copy_events,
)
DEVICES = Stage(
    "devices_stage",
    "device_days_deleted",
    lambda _, events_df: build_device_days(build_device_sessions(events_df)).select(
        "idfv"
    ),
    lambda ws: _ensure_table_built(
        device_day_table(ws), partial(current_device_days, ws)
    ),
)
ACCOUNT = Stage(
    "account_stage",
    "clients_deleted",
    lambda inputs, _: inputs.clients.select("user_id"),
    _copy_clients,
)
# The part of ad data erasure that resolves devices to phones, which extends it to other apps.
PHONES = Stage("phones_stage")
ADS = Stage(
    "ads_stage",
    "installs_masked",
    lambda inputs, _: inputs.installs.select(install_idfv().alias("idfv")),
    _copy_installs,
)
ID_MAP = Stage(
    "id_map_stage",
    "id_rows_deleted",
    lambda _, events_df: id_map.id_map(id_map.id_combinations(events_df)).select(
        "idfv"
    ),
    lambda ws: _ensure_table_built(
        id_map.first_seen_table(ws, id_map.TABLE), partial(id_map.current_id_map, ws)
    ),
)
STAGES = (EVENTS, DEVICES, ACCOUNT, PHONES, ADS, ID_MAP)
