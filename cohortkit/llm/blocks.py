"""Hash-partition documents into blocks of a few megabytes and find the keys they share.

The passage operators make several passes over each text. All passes group the same rows by the same
key, so Spark shuffles the texts once and reuses that exchange. Blocks are assigned by document id
and their rows are sorted, so byte offsets are deterministic across task retries.

Texts produce a key roughly every dozen bytes, too many for one Spark row per key. Each block
deduplicates its keys and packs them by hash bucket. A bucket therefore receives at most one entry
per key from each block, no matter how many documents contain that key.

Work that would shuffle more than the total text size can run in *waves*: sequential jobs that each
process a subset of the keys over a materialized copy of the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.llm.arrays import (
    TextBuffer,
    run_start_mask,
    find_sorted,
    mix64,
    runs,
    rebatch_by_bytes,
    compress_texts,
    decompress_texts,
)
from cohortkit.llm.corpus import (
    ship_package,
    eager_shuffle_cleanup,
    identified,
    quoted_col,
    with_text,
)
from cohortkit.llm.packets import PACKET_SCHEMA, PacketExchange, unpack_entries
from cohortkit.session import get_shuffle_parallelism
from cohortkit.sources.parquet import BucketSpec
from cohortkit.sources.scratch import scratch_folder

BLOCK_BYTES = 4 << 20
MIN_WAVE_BYTES = 64 << 20
_MIN_BLOCK_BYTES = 256 << 10
_BLOCKS_PER_FILE, _MOST_FILES = 8, 100_000
_ENTRY_DTYPE = np.dtype(
    [("key", "<u4"), ("doc_id", "<i8"), ("place", "<i4"), ("shared", "?")]
)


@dataclass(frozen=True)
class Block:
    """The documents of one block, sorted by id."""

    number: int
    rows: pa.Table
    ids: np.ndarray
    texts: TextBuffer

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = rows["doc_id"].to_numpy()
        return cls(
            rows["block"][0].as_py(),
            rows,
            ids,
            TextBuffer.of(decompress_texts(rows["text"])),
        )

    def edited(self, starts: np.ndarray, ends: np.ndarray, **extra_columns) -> pa.Table:
        """Return rows for :meth:`BlockedCorpus.edit`, with spans removed and extra columns added."""
        kept_texts = self.texts.without(starts, ends).to_arrow()
        return pa.table(
            {
                "doc_id": self.ids,
                "rest": self.rows["rest"],
                "kept": kept_texts,
                **extra_columns,
            }
        )


# Returns a block's 64-bit keys in text order, with each key's document id and position within it.
KeyExtractor = Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class FirstOccurrences:
    """The first document and position of each key in a block that occurs in multiple documents."""

    buckets: int
    keys: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, packets: pa.Table, buckets: int) -> FirstOccurrences:
        entries, bucket_ids = unpack_entries(packets, _ENTRY_DTYPE)
        keys = bucket_ids.astype(np.uint64) << 32 | entries["key"]
        order = np.argsort(keys)
        return cls(buckets, keys[order], entries[order])

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of shared keys, and the document id and position where each first occurs.

        Keys are truncated for the shuffle, so about one in ten thousand collides with another.
        There are no false negatives, and equal keys always get the same result.
        """
        found, indices = find_sorted(self.keys, to_bucketed_keys(keys, self.buckets))
        return (
            found,
            self.entries["doc_id"][indices],
            self.entries["place"][indices].astype(np.int64),
        )


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus as rows of ``block``, ``doc_id``, binary ``text``, and other columns in ``rest``.

    ``size`` is the total text size in bytes. ``copy`` holds the rows materialized by :meth:`stored`.
    """

    dealt: DataFrame
    count: int
    columns: list[str]
    size: int
    copy: DataFrame | None = None

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockedCorpus:
        text = F.col("text").cast("string").cast("binary")
        total_bytes = (
            docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 32)).first()[0]
            or 1
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            min(2 * parallelism, total_bytes // _MIN_BLOCK_BYTES),
        )
        passthrough = [
            text.isNotNull() if name == "text" else quoted_col(name)
            for name in docs.columns
        ]
        blocked_df = identified(docs).select(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).alias("block"),
            F.col("doc_id").cast("bigint").alias("doc_id"),
            text.alias("text"),
            F.struct(
                *(column.alias(f"c{idx}") for idx, column in enumerate(passthrough))
            ).alias("rest"),
        )
        return cls(ship_package(blocked_df), num_blocks, docs.columns, total_bytes)

    @cached_property
    def rows(self) -> DataFrame:
        """The rows with their texts compressed for the shuffle."""
        if self.copy is not None:
            return self.copy
        return self.dealt.mapInArrow(_compress_batches, self.dealt.schema)

    def stored(self) -> BlockedCorpus:
        """Materialize the blocks without passthrough columns, bucketed to avoid further shuffles."""
        spark = self.dealt.sparkSession
        df = self.rows.withColumn("rest", F.lit(False))
        num_files = max(get_shuffle_parallelism(spark), self.count // _BLOCKS_PER_FILE)
        bucket_spec = BucketSpec("block", min(num_files, self.count, _MOST_FILES))
        with eager_shuffle_cleanup(spark):
            bucket_spec.write(df, path := scratch_folder(spark).uri())
        return replace(self, columns=[], copy=bucket_spec.read(spark, path, df.schema))

    def waves(self, shuffled_bytes: int) -> int:
        """Return the number of waves needed to keep each shuffle within the total text size."""
        return max(math.ceil(shuffled_bytes / max(self.size, MIN_WAVE_BYTES)), 1)

    def in_waves(
        self, df: DataFrame, key: Column, row_bytes: Column
    ) -> list[DataFrame]:
        """Split ``df`` into waves by key hash. ``row_bytes`` is the shuffle volume of each row."""
        num_waves = self.waves(df.agg(F.sum(row_bytes)).first()[0] or 0)
        return [
            df.filter(F.pmod(F.xxhash64(key), F.lit(num_waves)) == n)
            for n in range(num_waves)
        ]

    @property
    def post(self) -> PacketExchange:
        """The packet exchange between the blocks and an equal number of key buckets."""
        return PacketExchange.among(self.count)

    def beside(
        self, side_df: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema
    ) -> DataFrame:
        """Cogroup each block with its rows in ``side_df`` and apply ``func``."""
        cogrouped = self.rows.groupBy("block").cogroup(side_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(Block.of(rows), side_rows), schema
        )

    def with_shared_keys(
        self,
        extract_keys: KeyExtractor,
        func: Callable[[Block, FirstOccurrences], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Find the first occurrence of every shared key, then apply ``func`` to each block."""
        buckets, exchange = self.count, self.post
        key_packets = self.rows.groupBy("block").applyInArrow(
            lambda rows: _emit_block_keys(
                Block.of(rows), extract_keys, buckets, exchange
            ),
            PACKET_SCHEMA,
        )
        by_bucket = exchange.delivered(key_packets, _ENTRY_DTYPE).groupBy("block")
        resolved = by_bucket.applyInArrow(
            lambda packets: _resolve_first_occurrences(packets, exchange), PACKET_SCHEMA
        )
        responses = exchange.delivered(resolved, _ENTRY_DTYPE)
        return self.beside(
            responses,
            lambda block, packets: func(block, FirstOccurrences.of(packets, buckets)),
            schema,
        )

    def edit(
        self,
        side_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        extra_schema: str,
    ) -> DataFrame:
        """Cogroup with ``side_df`` and apply ``func``, which must return :meth:`Block.edited` rows."""
        fields = [self.rows.schema["doc_id"], self.rows.schema["rest"]]
        schema = StructType(
            [*fields, *StructType.fromDDL(f"kept binary, {extra_schema}")]
        )
        return self.beside(side_df, func, schema)

    def documents(self, edited_df: DataFrame, changed: Column) -> DataFrame:
        """Restore the input columns of edited rows, dropping documents that the edit left blank."""
        is_emptied = changed & ~F.col("kept").cast("string").rlike(r"\S")
        columns = {
            name: F.col("rest")[f"c{idx}"] for idx, name in enumerate(self.columns)
        }
        columns["text"] = F.when(columns["text"], F.col("kept").cast("string"))
        docs = edited_df.filter(~is_emptied).select(
            *(col.alias(name) for name, col in columns.items())
        )
        return with_text(docs, F.col("text"))


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, BLOCK_BYTES):
        texts = batch["text"].fill_null(b"").to_numpy(zero_copy_only=False)
        yield batch.set_column(
            batch.schema.get_field_index("text"), "text", compress_texts(texts)
        )


def to_bucketed_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Encode each key as its bucket id (high 32 bits) and an in-bucket fingerprint (low 32 bits)."""
    keys = mix64(keys)
    return ((keys >> 32) * np.uint64(buckets)) >> 32 << 32 | keys & np.uint64(
        0xFFFFFFFF
    )


def _emit_block_keys(
    block: Block, extract_keys: KeyExtractor, buckets: int, exchange: PacketExchange
) -> pa.Table:
    """Emit a block's distinct keys, each with its first occurrence in the block."""
    keys, doc_ids, positions = extract_keys(block)
    keys = to_bucketed_keys(keys, buckets)
    order = np.argsort(keys)
    group_starts, _ = runs(run_start_mask(keys[order]))
    first = np.minimum.reduceat(order, group_starts)
    last = np.maximum.reduceat(order, group_starts)
    columns = [
        keys[first],
        doc_ids[first],
        positions[first],
        doc_ids[first] != doc_ids[last],
    ]
    return exchange.send(
        block.number, keys[first] >> 32, np.rec.fromarrays(columns, dtype=_ENTRY_DTYPE)
    )


def _resolve_first_occurrences(packets: pa.Table, exchange: PacketExchange) -> pa.Table:
    """Send each block the first occurrences of its keys that appear in multiple documents."""
    entries, senders = unpack_entries(packets, _ENTRY_DTYPE)
    order = np.argsort(entries["key"])
    group_starts, sizes = runs(run_start_mask(entries["key"][order]))
    order = order[
        np.repeat((sizes > 1) | entries["shared"][order[group_starts]], sizes)
    ]
    order = order[np.lexsort((entries["doc_id"][order], entries["key"][order]))]
    group_starts, sizes = runs(run_start_mask(entries["key"][order]))
    first_indices = np.repeat(order[group_starts], sizes)
    senders = senders[order]
    by_sender = np.argsort(senders)
    return exchange.send(
        packets["block"][0].as_py(),
        senders[by_sender],
        entries[first_indices[by_sender]],
    )
