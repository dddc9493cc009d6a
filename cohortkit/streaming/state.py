"""Stateful streaming operators that keep small per-key state and emit only each batch's changes.

Spark shuffles all rows for a key to one task and has no partial aggregation for custom state. Each
operator therefore pre-aggregates on the map side, reducing a high-volume device to a few rows
before the shuffle. Timestamps are handled as epoch microseconds to be independent of time zones.

Each Python call adds milliseconds of overhead per group, regardless of its size. Keys are therefore
hashed into *shards*, each with one group and one state row. Any change rewrites the whole shard,
so streams with small batches and high key cardinality need more shards. The shard count must stay
fixed for the lifetime of a checkpoint.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from cohortkit.functions.clock import from_micros, seconds_between
from cohortkit.sources.scratch import ship_library

# (start, end, event count), with times in epoch microseconds.
Span = tuple[int, int, int]

STATE_SHARDS = 1024

_SPAN_COLUMNS = ["start_ts", "end_ts", "events"]
_OPEN_SESSIONS_SCHEMA = "digests array<string>, starts array<bigint>, ends array<bigint>, events array<bigint>"
_SESSION_CHANGES_SCHEMA = (
    "idfv string, start_ts bigint, end_ts bigint, events bigint, retracted boolean"
)


def _group_by_shard(df: DataFrame, key: str, shards: int) -> GroupedData:
    return df.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(shards))).groupBy(
        "shard"
    )


def track_session_changes(
    events_df: DataFrame, gap_seconds: int, watermarked: str, shards: int = STATE_SHARDS
) -> DataFrame:
    """Emit each batch's new sessions, plus the sessions they replace flagged as ``retracted``.

    ``events_df`` needs ``idfv``, ``event_time`` and a watermarked column that is never later than
    ``event_time``. State holds each device's sessions that late events could still update, and
    evicts them as the watermark passes. Sessions are emitted immediately, including open ones.
    Device ids are hashed in state, so it holds no raw ids to delete on an erasure request.
    """
    ship_library(events_df.sparkSession)
    gap = gap_seconds * 1_000_000
    keys = ["idfv", watermarked]
    fields = [
        *(events_df.schema[name] for name in keys),
        *StructType.fromDDL(_SESSION_CHANGES_SCHEMA)[1:4],
    ]
    spans_df = events_df.select(*keys, "event_time").mapInArrow(
        partial(_aggregate_spans, keys=keys, gap=gap), StructType(fields)
    )
    changes_df = _group_by_shard(spans_df, "idfv", shards).applyInPandasWithState(
        lambda _, pdfs, state: _update_session_state(pdfs, state, gap),
        _SESSION_CHANGES_SCHEMA,
        _OPEN_SESSIONS_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    sessions_df = changes_df.withColumns(
        {name: from_micros(name) for name in _SPAN_COLUMNS[:2]}
    )
    return sessions_df.withColumn("duration_s", seconds_between(*_SPAN_COLUMNS[:2]))


def _event_time_micros(batch: pa.RecordBatch) -> np.ndarray:
    return batch["event_time"].cast(pa.int64()).to_numpy()


def _aggregate_spans(
    batches: Iterator[pa.RecordBatch], keys: list[str], gap: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate spans by key and ``gap``-sized time bucket; no bucket crosses two sessions."""
    for batch in batches:
        times = _event_time_micros(batch)
        table = pa.table(
            {**{name: batch[name] for name in keys}, "slot": times // gap, "at": times}
        )
        aggregations = [("at", func) for func in ("min", "max", "count")]
        spans = table.group_by([*keys, "slot"], use_threads=False).aggregate(
            aggregations
        )
        spans = spans.select([*keys, "at_min", "at_max", "at_count"])
        yield from spans.rename_columns([*keys, *_SPAN_COLUMNS]).to_batches()


def merge_spans(spans: Iterable[Span], gap: int) -> list[Span]:
    """Sort the spans and merge those separated by at most ``gap``."""
    sessions: list[Span] = []
    for start, end, event_count in sorted(spans):
        if sessions and start - sessions[-1][1] <= gap:
            prev_start, prev_end, prev_count = sessions.pop()
            start = prev_start
            end = max(prev_end, end)
            event_count = prev_count + event_count
        sessions.append((start, end, event_count))
    return sessions


def _group_spans_by_device(
    devices: Iterable[str], *columns: Iterable[int]
) -> dict[str, list[Span]]:
    spans = defaultdict(list)
    for device, span in zip(devices, zip(*columns)):
        spans[device].append(span)
    return spans


def _update_session_state(
    pdfs: Iterable[pd.DataFrame], state: GroupState, gap: int
) -> Iterator[pd.DataFrame]:
    """Merge a shard's new spans into its open sessions. On timeout, ``pdfs`` has no rows."""
    stored_sessions = _group_spans_by_device(*state.get) if state.exists else {}
    sessions = dict(stored_sessions)
    digest_by_idfv = {}
    for pdf in pdfs:
        for idfv, spans in _group_spans_by_device(
            *(pdf[n].tolist() for n in ("idfv", *_SPAN_COLUMNS))
        ).items():
            digest = digest_by_idfv[idfv] = hashlib.sha256(idfv.encode()).hexdigest()
            sessions[digest] = merge_spans([*sessions.get(digest, ()), *spans], gap)

    cutoff = 1000 * state.getCurrentWatermarkMs() - gap
    if open_sessions := [
        (key, *s) for key, group in sessions.items() for s in group if s[1] >= cutoff
    ]:
        digests, starts, ends, event_counts = map(list, zip(*open_sessions))
        state.update((digests, starts, ends, event_counts))
        state.setTimeoutTimestamp((min(ends) + gap) // 1000 + 1)
    elif state.exists:
        state.remove()

    changes = []
    for idfv, digest in digest_by_idfv.items():
        before, after = set(stored_sessions.get(digest, ())), set(sessions[digest])
        changes += [(idfv, *session, session in before) for session in before ^ after]
    if changes:
        yield pd.DataFrame(changes, columns=["idfv", *_SPAN_COLUMNS, "retracted"])


def track_first_seen(
    events_df: DataFrame, ids: list[str], shards: int = STATE_SHARDS
) -> DataFrame:
    """Emit ``first_seen`` for each combination of string ids that is new or has an earlier event.

    ``seen_before`` is the previous first-seen time, or null for a new combination. State holds one
    timestamp per combination and never expires, so late events are never dropped. Combinations
    are hashed in state, so it holds no raw ids to delete on an erasure request.
    """
    ship_library(events_df.sparkSession)
    schema = ", ".join([*(f"{name} string" for name in ids), "first_seen bigint"])
    earliest_df = events_df.select(*ids, "event_time").mapInArrow(
        partial(_aggregate_first_seen, ids=ids), schema
    )
    keyed_df = earliest_df.withColumn("digest", F.sha2(F.to_json(F.array(*ids)), 256))
    changes_df = _group_by_shard(keyed_df, "digest", shards).applyInPandasWithState(
        lambda _, pdfs, state: _update_first_seen_state(pdfs, state, ids),
        f"{schema}, seen_before bigint",
        "digests array<string>, first_seen array<bigint>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    prev_first_seen = F.nullif("seen_before", "first_seen")
    return changes_df.withColumns(
        {
            "first_seen": from_micros("first_seen"),
            "seen_before": from_micros(prev_first_seen),
        }
    )


def _aggregate_first_seen(
    batches: Iterator[pa.RecordBatch], ids: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table(batch.select(ids)).append_column(
            "at", pa.array(_event_time_micros(batch))
        )
        earliest = table.group_by(ids, use_threads=False).aggregate([("at", "min")])
        yield from earliest.select([*ids, "at_min"]).rename_columns(
            [*ids, "first_seen"]
        ).to_batches()


def _update_first_seen_state(
    pdfs: Iterable[pd.DataFrame], state: GroupState, ids: list[str]
) -> Iterator[pd.DataFrame]:
    """Update a shard's state and emit its changes. New keys have ``seen_before == first_seen``."""
    stored_times = dict(zip(*state.get)) if state.exists else {}
    earliest_times, changes = dict(stored_times), {}
    for pdf in pdfs:
        columns = (pdf[name].tolist() for name in ("digest", "first_seen", *ids))
        for digest, seen_at, *id_values in zip(*columns):
            if digest not in earliest_times or seen_at < earliest_times[digest]:
                earliest_times[digest] = seen_at
                changes[digest] = (
                    *id_values,
                    seen_at,
                    stored_times.get(digest, seen_at),
                )
    if changes:
        state.update((list(earliest_times), list(earliest_times.values())))
        yield pd.DataFrame(
            list(changes.values()), columns=[*ids, "first_seen", "seen_before"]
        )
