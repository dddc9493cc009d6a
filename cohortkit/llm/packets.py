"""Shuffle many small entries between numbered tasks, batched to avoid Spark's per-row overhead.

If every task sent a packet to every other, the packet count would grow quadratically with the
input. Each task's fan-out is therefore limited to ``MOST_PACKETS``. With more tasks than that,
entries are routed over multiple hops, each resolving one more digit of the target task id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cohortkit.llm.arrays import TextBuffer, run_start_mask, runs

MOST_PACKETS = 1024
PACKET_SCHEMA = "block bigint, labels binary, entries binary, memo binary"

# Consecutive entries with the same target and sender share a label.
_LABEL_DTYPE = np.dtype([("target", "<u4"), ("sender", "<u4"), ("size", "<u4")])


@dataclass(frozen=True)
class PacketExchange:
    """Routing plan in which each hop moves an entry into its target's range of ``spans[hop]`` tasks."""

    spans: tuple[int, ...]

    @classmethod
    def among(cls, num_tasks: int) -> PacketExchange:
        num_hops = next(n for n in count(1) if MOST_PACKETS**n >= num_tasks)
        fan_out = next(n for n in count(1) if n**num_hops >= num_tasks)
        return cls(tuple(fan_out**n for n in reversed(range(num_hops))))

    def send(self, sender: int, targets: np.ndarray, entries: np.ndarray) -> pa.Table:
        """Build the first-hop packets for a task's entries, which must be sorted by target."""
        return _pack_entries(
            entries, targets, np.full(len(targets), sender), sender, self.spans[0]
        )

    def delivered(self, packets_df: DataFrame, entry_dtype: np.dtype) -> DataFrame:
        """Run the remaining hops so that each packet's ``block`` is the target of all its entries."""
        for span in self.spans[1:]:
            packets_df = _relay_packets(packets_df, entry_dtype, span)
        return packets_df


def unpack_entries(
    packets: pa.Table, entry_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into entries and their senders, preserving each sender's entry order."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.zeros((0, entry_dtype.itemsize), np.uint8)]
    for payload in packets["entries"].drop_null():
        byte_planes = np.frombuffer(
            decompressor.decompress(payload.as_buffer()), np.uint8
        )
        chunks.append(byte_planes.reshape(entry_dtype.itemsize, -1).T.copy())
        deltas = chunks[-1].view(entry_dtype)[entry_dtype.names[0]]
        deltas[:] = np.cumsum(deltas, axis=0)
    return np.concatenate(chunks).reshape(-1).view(entry_dtype), _expand_label_field(
        packets, "sender"
    )


def count_entries(packets_df: DataFrame) -> int:
    """Count entries from the packet labels, without decompressing the payloads."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = TextBuffer.of(batch["labels"]).data.view(_LABEL_DTYPE)["size"]
            yield pa.record_batch({"entries": [int(sizes.sum())]})

    counts_df = packets_df.select("labels").mapInArrow(
        count_per_batch, "entries bigint"
    )
    return counts_df.groupBy().sum().first()[0] or 0


def memo(sender: int, content: bytes) -> pa.Table:
    """Build a memo packet, which passes state to the task with the same id in a later stage."""
    nulls = pa.nulls(1, pa.binary())
    return pa.table(
        {"block": [sender], "labels": nulls, "entries": nulls, "memo": [content]}
    )


def with_memos(sent: pa.Table, received: pa.Table) -> pa.Table:
    """Append the memo packets a task received to its outgoing packets."""
    return pa.concat_tables(
        [sent, received.filter(received["memo"].is_valid()).cast(sent.schema)]
    )


def _expand_label_field(packets: pa.Table, field: str) -> np.ndarray:
    labels = TextBuffer.of(packets["labels"]).data.view(_LABEL_DTYPE)
    return np.repeat(labels[field].astype(np.int64), labels["size"])


def _relay_packets(
    packets_df: DataFrame, entry_dtype: np.dtype, span: int
) -> DataFrame:
    def relay(received: pa.Table) -> pa.Table:
        (entries, senders), targets = unpack_entries(
            received, entry_dtype
        ), _expand_label_field(received, "target")
        order = np.argsort(targets, kind="stable")
        task_id = received["block"][0].as_py()
        return with_memos(
            _pack_entries(
                entries[order], targets[order], senders[order], task_id, span
            ),
            received,
        )

    return packets_df.groupBy("block").applyInArrow(relay, PACKET_SCHEMA)


def _pack_entries(
    entries: np.ndarray,
    targets: np.ndarray,
    senders: np.ndarray,
    task_id: int,
    span: int,
) -> pa.Table:
    """Group entries into one packet per next-hop task."""
    run_starts, run_lengths = runs(run_start_mask(targets, senders))
    labels = np.rec.fromarrays(
        [targets[run_starts], senders[run_starts], run_lengths], dtype=_LABEL_DTYPE
    )
    next_hops = targets[run_starts].astype(np.int64) // span * span + task_id % span
    packet_starts, _ = runs(run_start_mask(next_hops))
    chunks = np.split(np.asarray(entries), run_starts[packet_starts])[1:]
    compressor = zstandard.ZstdCompressor(level=1)
    label_bounds = _LABEL_DTYPE.itemsize * np.append(packet_starts, len(labels))
    return pa.table(
        {
            "block": next_hops[packet_starts],
            "labels": TextBuffer(
                np.asarray(labels).view(np.uint8), label_bounds
            ).to_arrow(),
            "entries": pa.array(
                [_compress_entries(chunk, compressor) for chunk in chunks], pa.binary()
            ),
            "memo": pa.nulls(len(chunks), pa.binary()),
        }
    )


def _compress_entries(
    entries: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Delta-encode the mostly ascending first field, then compress one byte plane at a time."""
    raw_bytes = np.frombuffer(bytearray(np.ascontiguousarray(entries)), np.uint8)
    deltas = raw_bytes.view(entries.dtype)[entries.dtype.names[0]]
    deltas[1:] = np.diff(deltas)
    stream = compressor.compressobj(len(raw_bytes))
    blocks = []
    for byte_plane in raw_bytes.reshape(-1, entries.itemsize).T:
        blocks.append(stream.compress(byte_plane.tobytes()))
        blocks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*blocks, stream.flush()])
