"""Apply erasure requests to the workspace's tables, stage by stage.

``erasure_requests`` checkpoints each completed stage so it is skipped on restart. Superseded files
remain in storage until retention cleanup deletes them; ``list_retired_folders`` lists them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import all_of, any_of, alias_columns
from cohortkit.functions.ids import NOT_AVAILABLE, clean_uuid, is_valid_id
from cohortkit.identity.id_map import ID_TYPES
from cohortkit.operators.joins import left_join_all, salted_join, union_by_name
from cohortkit.operators.merge import upsert, anti_join
from cohortkit.privacy.stages import ADS, EVENTS, ID_MAP, PHONES, STAGES, Stage
from cohortkit.privacy.targets import IdentifierKey, ErasureTargets
from cohortkit.session import run_concurrently
from cohortkit.sources.arrivals import read_event_files_with_ids
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize
from cohortkit.sources.workspace import Workspace

REQUESTS_TABLE = "erasure_requests"
_COUNTED_STAGES = [stage for stage in STAGES if stage.count]
_TRACED_COLUMNS = ["idfv", *ID_TYPES, "event_time", "event_day", "device_model"]


def build_erasure_requests(users_df: DataFrame) -> DataFrame:
    """Return one row per requesting account with its ticket, overall status and stage statuses."""
    requests_df = users_df.filter(F.col("erasure").isNotNull()).select(
        "user_id", "erasure.*"
    )
    return requests_df.withColumn(PHONES.field, F.col(ADS.field))


def _get_pending_users(stage: Stage, requests_df: DataFrame) -> DataFrame:
    return requests_df.filter(stage.is_pending()).select("user_id")


def _read_target_events(
    ws: Workspace, targets: ErasureTargets, id_col: str
) -> DataFrame:
    """Read raw events matching the targets on ``id_col``, skipping files with no matching IDs."""
    return targets.find(
        read_event_files_with_ids(ws, targets.rows, id_col),
        [IdentifierKey.column(id_col)],
    )


@dataclass(frozen=True)
class Traces:
    """The devices and events linked to a set of users in the raw inputs.

    Erasure never modifies the raw inputs, so these links remain available to later runs.
    """

    inputs: Inputs
    users: ErasureTargets
    devices: ErasureTargets
    events: DataFrame

    @classmethod
    def of(cls, ws: Workspace, users: ErasureTargets) -> "Traces":
        user_events_df = _read_target_events(ws, users, "user_id")
        has_device_id = is_valid_id("idfv")
        devices = ErasureTargets.of(
            user_events_df.filter(has_device_id).select("user_id", "idfv")
        )
        all_targets = ErasureTargets(
            union_by_name([users.rows, devices.rows]), users.size + devices.size
        )
        keys = [
            IdentifierKey.column("idfv"),
            IdentifierKey("user_id", F.col("user_id"), where=~has_device_id),
        ]
        events_df = all_targets.find(
            read_event_files_with_ids(ws, all_targets.rows, "idfv", "user_id"), keys
        )
        return cls(
            ws.inputs, users, devices, materialize(events_df.select(*_TRACED_COLUMNS))
        )

    def targets(self, user_ids_df: DataFrame) -> ErasureTargets:
        """Return targets for the given users: their IDs, emails, devices and linked phones."""
        accounts_df = self.users.find(
            self.inputs.users, [IdentifierKey.column("user_id")]
        )
        email = F.when(F.col("email").contains("@"), F.lower("email")).alias("email")
        user_emails_df = user_ids_df.join(
            accounts_df.select("user_id", email), "user_id", "left"
        )
        user_devices_df = self.devices.rows.join(user_ids_df, "user_id", "left_semi")
        phone_id = F.nullif("synthetic_id", F.lit(NOT_AVAILABLE))
        id_cols = alias_columns(idfa=clean_uuid(F.col("idfa")), synthetic_id=phone_id)
        device_ids_df = self.events.select("idfv", *id_cols).distinct()
        return ErasureTargets.of(
            union_by_name(
                [
                    user_emails_df,
                    device_ids_df.join(user_devices_df, "idfv", "left_semi"),
                ]
            )
        )

    def affected_rows(self, stage: Stage, requests_df: DataFrame) -> DataFrame:
        """Count the rows the stage will affect for each requester with that stage pending."""
        owners_df = stage.owners(self.inputs, self.events)
        (id_col,) = owners_df.columns
        matched_df = (self.devices if id_col == "idfv" else self.users).find(
            owners_df, [IdentifierKey.column(id_col)]
        )
        counts_df = matched_df.groupBy(id_col).count()
        if id_col == "idfv":
            counts_df = salted_join(self.devices.rows, counts_df, ["idfv"])
        pending_df = counts_df.join(
            _get_pending_users(stage, requests_df), "user_id", "left_semi"
        )
        return pending_df.groupBy("user_id").agg(F.sum("count").alias(stage.count))


def erase_requested(
    ws: Workspace, accounts: Column | None = None, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Run the pending stages of all open requests and return each request's status.

    New requests are first recorded with affected row counts computed from the unmodified inputs.
    The ``accounts`` predicate and ``stages`` optionally limit the run. A request is closed once it
    has no pending stages. No events are read if there are no new or pending requests.
    """
    table = ws.table(REQUESTS_TABLE)
    users_df = ws.inputs.users
    requests_df = build_erasure_requests(
        users_df if accounts is None else users_df.filter(accounts)
    )
    existing_df = table.read_like(requests_df).select(*requests_df.columns)
    new_df = materialize(anti_join(requests_df, existing_df, ["user_id", "ticket_no"]))
    pending_user_dfs = [_get_pending_users(stage, existing_df) for stage in stages]
    new_requesters_df = new_df.filter(
        any_of(stage.is_pending() for stage in STAGES)
    ).select("user_id")
    requesters = ErasureTargets.of(
        union_by_name([new_requesters_df, *pending_user_dfs])
    )

    if requesters.size or not (table.exists() and new_df.isEmpty()):
        traces = Traces.of(ws, requesters)
        with_counts_df = left_join_all(
            new_df,
            (traces.affected_rows(s, new_df) for s in _COUNTED_STAGES),
            ["user_id"],
        )
        state_table = table.overwrite(
            upsert(
                table.read_like(with_counts_df),
                _close_completed_requests(with_counts_df),
                ["user_id"],
            )
        )
        _run_stages(ws, stages, traces, state_table.read())
    return table.read().select(
        "user_id", "status", *(stage.count for stage in _COUNTED_STAGES)
    )


def _run_stages(
    ws: Workspace, stages: Sequence[Stage], traces: Traces, state_df: DataFrame
) -> None:
    """Run the pending erasure stages, checkpointing request state after each one.

    All targets are added to the suppression list first, so a table affected by several stages is
    rewritten only once.
    """
    lookup_tasks = (
        partial(traces.targets, _get_pending_users(stage, state_df)) for stage in stages
    )
    stage_targets = zip(stages, run_concurrently(ws.spark, *lookup_tasks))
    if not (
        pending_targets := {
            stage: targets for stage, targets in stage_targets if targets.size
        }
    ):
        return
    ws.erased.add({stage.field: targets for stage, targets in pending_targets.items()})
    for stage, targets in pending_targets.items():
        stage.erase(ws, targets)
        stage_status = F.when(stage.is_pending(), "completed").otherwise(
            F.col(stage.field)
        )
        state_df = _close_completed_requests(
            state_df.withColumn(stage.field, stage_status)
        )
        state_df = ws.table(REQUESTS_TABLE).overwrite(state_df).read()


def _close_completed_requests(requests_df: DataFrame) -> DataFrame:
    """Mark open requests with no pending stages as ``success`` or ``failed``."""
    all_completed = all_of(F.col(stage.field) == "completed" for stage in STAGES)
    should_close = (F.col("status") == "initiated") & ~any_of(
        stage.is_pending() for stage in STAGES
    )
    status = F.when(should_close, F.when(all_completed, "success").otherwise("failed"))
    return requests_df.withColumn("status", status.otherwise(F.col("status")))


def _run_erasure_stage(ws: Workspace, stage: Stage, ids: DataFrame) -> DataFrame:
    targets = ErasureTargets.of(ids)
    ws.erased.add({stage.field: targets})
    return stage.erase(ws, targets).read()


def mask_requested_events(ws: Workspace) -> DataFrame:
    """Mask the stored events of users whose event masking stage is pending."""
    return _run_erasure_stage(
        ws, EVENTS, _get_pending_users(EVENTS, build_erasure_requests(ws.inputs.users))
    )


def erase_requested_phones(ws: Workspace) -> DataFrame:
    """Erase pending requesters and all devices linked to their phones from the identity map.

    Devices are resolved from raw events, since the stored map may be missing the latest logins.
    """

    def find_linked_devices(ids: DataFrame, id_col: str) -> ErasureTargets:
        events_df = _read_target_events(
            ws, ErasureTargets.of(ids.select(id_col)), id_col
        )
        return ErasureTargets.of(events_df.filter(is_valid_id("idfv")).select("idfv"))

    users_df = _get_pending_users(ID_MAP, build_erasure_requests(ws.inputs.users))
    user_devices = find_linked_devices(users_df, "user_id")
    phone_events_df = _read_target_events(ws, user_devices, "idfv").filter(
        F.col("synthetic_id") != NOT_AVAILABLE
    )
    phone_devices = find_linked_devices(phone_events_df, "synthetic_id")
    return _run_erasure_stage(
        ws, ID_MAP, union_by_name([users_df, user_devices.rows, phone_devices.rows])
    )


def privacy_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all erasure requests and return their statuses and affected row counts per stage."""
    return erase_requested(Workspace.scratch(spark, data_dir))


def privacy_mask_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask events for open requests and return the PII columns of all events."""
    return mask_requested_events(Workspace.scratch(spark, data_dir)).select(
        "event_id",
        "event_day",
        "event_name",
        "user_id",
        "idfv",
        "idfa",
        "user_name",
        "str_attr1",
        "str_attr2",
    )


def privacy_erase_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity map after erasing pending requesters and devices within two hops."""
    return erase_requested_phones(Workspace.scratch(spark, data_dir))
