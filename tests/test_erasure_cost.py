"""Erasure and related imports avoid unnecessary shuffles and scans of event data."""

import json

import pytest

from cohortkit.identity.resolution import build_phone_lookup
from cohortkit.ingest.partner_reports import import_clicks
from cohortkit.privacy import targets
from cohortkit.privacy.stages import PHONES, copy_events
from cohortkit.sources import tables
from cohortkit.sources.parquet import indexed_writer
from cohortkit.sources.scratch import materialize
from tests.support import (
    event,
    land_file,
    get_physical_plan,
    collect_sorted_rows,
    unreadable,
)


@pytest.mark.parametrize("broadcast_keys, regrouped", [(10, False), (0, True)])
def test_stored_events_are_rebalanced_only_if_erasure_shuffles_them(
    workspace, monkeypatch, broadcast_keys, regrouped
):
    events = [
        event(n, f"2024-06-0{1 + n % 3}", user_id=n % 2, synthetic_id="p")
        for n in range(6)
    ]
    ws, plans = workspace(events_client=events), []
    table = copy_events(ws)
    erasure_targets = targets.ErasureTargets.of(ws.spark.range(1).toDF("user_id"))
    ws.erased.add({PHONES.field: erasure_targets})

    def writer_spy(df):
        plans.append(get_physical_plan(df))
        return indexed_writer(df)

    monkeypatch.setattr(tables, "indexed_writer", writer_spy)
    monkeypatch.setattr(targets, "BROADCAST_KEYS", broadcast_keys)
    PHONES.erase(ws, erasure_targets)
    assert ["REBALANCE" in plan for plan in plans] == [regrouped]
    assert (
        collect_sorted_rows(table.read(), "user_id", "synthetic_id")
        == [(0, None)] * 3 + [(1, "p")] * 3
    )
    assert len(table.read().inputFiles()) == len(table.partitions()) == 3


def test_import_with_shared_phone_lookup_does_not_read_events(
    workspace, inbox, landing
):
    # All IDs are fictitious.
    ws = workspace(
        events_client=[event(1, "2024-06-01", android_id="a1", synthetic_id="phone")]
    )
    click = {"click_id": "1", "click_identifiers": {"android_id": "a1"}}
    land_file(inbox, "click/ARENA/android/2024-06/0.json", json.dumps(click))
    phone_lookup_df = materialize(build_phone_lookup(ws))
    with unreadable(ws.inputs.events.inputFiles()):
        clicks_df = import_clicks(ws, landing, directory=phone_lookup_df)
    assert collect_sorted_rows(clicks_df, "synthetic_id") == [("phone",)]
