"""First event per device, stored so that finding install times needs no full event scan.

``device_first_events`` keeps only the earliest event, so late, duplicate and out-of-order events
are safe. Readers union it with events received since its last update, so results are correct even
when the table is stale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.activity.events import filter_events_with_device
from cohortkit.functions.columns import alias_columns
from cohortkit.operators.key_filters import prefilter_by_keys
from cohortkit.sources.arrivals import read_events_since
from cohortkit.sources.scratch import materialize
from cohortkit.sources.tables import Table
from cohortkit.sources.workspace import Workspace

TABLE = "device_first_events"
_ORDER_COLUMNS = ["event_time", "event_id"]
_EVENT_COLUMNS = [*_ORDER_COLUMNS, "app_name", "platform"]


def first_events_table(ws: Workspace) -> Table:
    """Return the first events table. Its progress is a high watermark on event arrival time."""
    return ws.table(TABLE, month_of="event_time")


def update_first_events(ws: Workspace) -> DataFrame:
    """Upsert first events from those received since the last run, regardless of event time.

    New devices are appended. A month partition is rewritten only if a late event precedes a
    device's first event stored in it.
    """
    table = first_events_table(ws)
    max_received_at = F.max("received_at")
    batch = materialize(
        filter_events_with_device(
            read_events_since(ws, "received_at", table.progress())
        )
        .groupBy("idfv")
        .agg(
            *alias_columns(
                first=F.min(F.struct(*_EVENT_COLUMNS)), received_at=max_received_at
            )
        )
    )
    (new_watermark,) = batch.agg(max_received_at.cast("string")).first()
    candidates = batch.select("idfv", "first.*")
    if not table.exists():
        return table.overwrite(candidates, new_watermark).read()

    sort_key = F.struct(*_ORDER_COLUMNS)
    existing_sort_key = F.col("replaced")
    existing = prefilter_by_keys(table.read(), candidates, "idfv").select(
        "idfv", sort_key.alias("replaced")
    )
    is_new_or_earlier = existing_sort_key.isNull() | (sort_key < existing_sort_key)
    upserts = materialize(
        candidates.join(existing, "idfv", "left").filter(is_new_or_earlier)
    )
    superseded = upserts.filter(existing_sort_key.isNotNull()).select(
        "idfv", "replaced.event_time"
    )
    affected_partitions = table.partitions_of(superseded)
    unchanged = table.read(affected_partitions).join(superseded, "idfv", "left_anti")
    return table.replace(
        upserts.drop("replaced").unionByName(unchanged),
        affected_partitions,
        new_watermark,
    ).read()


def earliest_events(ws: Workspace) -> DataFrame:
    """Return a superset of the first events of all devices that have not been erased."""
    table = first_events_table(ws)
    arrival_cutoff = ws.inputs.arrived_before
    watermark = table.progress()
    # When rerunning a past run, the table may contain events received after that run's cutoff.
    if not watermark or (arrival_cutoff and watermark >= str(arrival_cutoff)):
        return ws.inputs.events.select("idfv", *_EVENT_COLUMNS)
    new_events = read_events_since(ws, "received_at", watermark)
    return table.read().unionByName(new_events.select("idfv", *_EVENT_COLUMNS))
