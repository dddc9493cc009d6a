"""Pack tokenized documents into as few sequences as possible, splitting only oversized documents.

Executors tokenize and split the documents and count the pieces of each length. That histogram has
at most ``capacity`` rows regardless of corpus size, and is all that bin completion needs to plan
a global packing. Executors then rank the pieces within each length, and each piece's rank
determines its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.arrays import concat_ranges, rebatch_by_bytes
from cohortkit.llm.bin_completion import (
    MAX_SEARCH_STEPS,
    Packing,
    pack_by_bin_completion,
)
from cohortkit.llm.corpus import small_arrow_batches, select_texts
from cohortkit.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TokenizerFile,
    encode_documents,
    pack_token_ids,
)
from cohortkit.sources.scratch import materialize

CAPACITY = 2048
# Rank pieces in about this many evenly sized groups, salting common lengths to avoid skew.
_GROUPS = 50_000
_MIN_GROUP_SIZE = 64

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` ids.

    The last piece may be shorter. Returns ``doc_id``, ``piece`` (from 0), ``start`` within the
    document, ``length`` and ``token_ids`` as little-endian unsigned 32-bit integers. A null or
    empty text yields one piece containing only the end id. Input rows are not deduplicated.
    """
    file = TokenizerFile.ship(docs_df.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ENCODE_BATCH_BYTES):
            token_ids, doc_bounds = encode_documents(file.load(), batch["text"], end_id)
            piece_counts = -(-np.diff(doc_bounds) // capacity)
            piece_idx = concat_ranges(0, piece_counts)
            piece_bounds = np.append(
                np.repeat(doc_bounds[:-1], piece_counts) + capacity * piece_idx,
                len(token_ids),
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
                    "piece": piece_idx.astype(np.int32),
                    "start": capacity * piece_idx,
                    "length": np.diff(piece_bounds),
                    "token_ids": pack_token_ids(token_ids, piece_bounds),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return select_texts(docs_df).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = CAPACITY,
    max_search_steps: int | None = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Pieces must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns
    are passed through. Every piece is assigned, using no more sequences than best-fit decreasing.
    The result is deterministic regardless of input partitioning.
    """
    spark = pieces_df.sparkSession
    rank = F.col("rank")
    length = F.col("length")
    with small_arrow_batches(spark):
        materialized_df = materialize(
            pieces_df.select("length", F.struct("*").alias("row"))
        )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(length.between(1, capacity), length)
    for piece_length, count in materialized_df.groupBy(valid_length).count().collect():
        if piece_length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[piece_length] = count

    slots_df = spark.createDataFrame(
        _build_slot_table(pack_by_bin_completion(histogram, max_search_steps))
    )
    group_size = max(histogram.sum() // _GROUPS, _MIN_GROUP_SIZE)
    ranked_df = _rank_within_length(materialized_df, -(-histogram // group_size))
    rank_in_slot = rank - F.col("first_rank")
    return (
        ranked_df.join(F.broadcast(slots_df), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select(
            *(
                F.col("row")[name].alias(name)
                for name in pieces_df.drop("sequence_id", "offset").columns
            ),
            F.expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            (F.col("first_offset") + rank_in_slot % F.col("copies") * length).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``token_ids`` and collect its pieces' ``doc_ids`` and ``offsets``."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_slot_table(packing: Packing) -> pa.Table:
    """Map each bin pattern and piece length to a rank range, with ``copies`` pieces per sequence."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in packing:
        offset = 0
        for length, copies in Counter(pattern).items():
            end_rank = next_rank[length] + copies * num_sequences
            slots.append(
                (length, next_rank[length], end_rank, copies, sequence_id, offset)
            )
            next_rank[length], offset = end_rank, offset + copies * length
        sequence_id += num_sequences
    return pa.table(
        dict(
            zip(
                _SLOT_FIELDS, np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
            )
        )
    )


def _rank_within_length(pieces_df: DataFrame, groups: np.ndarray) -> DataFrame:
    """Rank the pieces of each length from 0, salted across ``groups[length]`` window partitions."""
    group_counts = pa.table({"length": np.arange(len(groups)), "groups": groups})
    key_cols = [F.col("row.doc_id"), F.col("row.piece")]
    salted_df = pieces_df.join(
        F.broadcast(pieces_df.sparkSession.createDataFrame(group_counts)), "length"
    ).select(
        "length", "row", F.pmod(F.xxhash64(*key_cols), F.col("groups")).alias("group")
    )
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    group_sizes_df = salted_df.groupBy("length", "group").count()
    offsets_df = group_sizes_df.select("length", "group", group_offset.alias("shift"))
    rank_in_group = (
        F.row_number().over(Window.partitionBy("length", "group").orderBy(*key_cols))
        - 1
    )
    return salted_df.join(offsets_df, ["length", "group"]).withColumn(
        "rank", F.col("shift") + rank_in_group
    )
