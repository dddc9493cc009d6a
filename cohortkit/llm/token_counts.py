"""Count tokens exactly, distributing very large documents across tasks as overlapping chunks.

A long text is split at fixed byte offsets (``seam``) into overlapping chunks, and each chunk is
encoded with offsets. Tokens near a chunk's edges may be wrong, because the text was cut there. So
each split point is advanced to the first *safe* token boundary: one where the tokenizer cannot
merge the two adjacent characters, regardless of context. Both neighbouring chunks find that same
boundary, and each counts only its own side. A chunk whose overlap contains no safe boundary is
retried with a larger overlap, at worst up to the end of the text.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.arrays import TextBuffer, split_by_size, rebatch_by_bytes
from cohortkit.llm.corpus import MAX_BROADCAST_IDS, text_version, select_texts
from cohortkit.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    JsonTokenizer,
    PieceTokenizer,
    TokenizerFile,
)
from cohortkit.sources.scratch import materialize

CHUNK_BYTES = 32 << 10
OVERLAP_BYTES = 128
_OVERLAP_GROWTH_FACTOR = 16

_DOCUMENT_KEY = ["doc_id", "version", "n_bytes"]
_BOUNDARY_SCHEMA = "doc_id bigint, version bigint, n_bytes bigint, seam bigint"
_CHUNK_SCHEMA = f"{_BOUNDARY_SCHEMA}, origin bigint, text binary"
_COUNT_SCHEMA = f"{_BOUNDARY_SCHEMA}, covered bigint, tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, as if each text were encoded in one piece.

    No special tokens are added. A null text is treated as empty and has no tokens. Duplicate rows
    give one result; different texts with the same id give one each. Chunk and overlap sizes never
    affect the counts.
    """
    if min(chunk_bytes, overlap_bytes) < 8:
        raise ValueError("Chunks and overlaps must hold at least 8 bytes")
    file = TokenizerFile.ship(docs.sparkSession, tokenizer_path)
    texts = select_texts(docs, version=text_version())
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    is_long = F.col("n_bytes") > chunk_bytes
    counts = [
        texts.filter(~is_long).mapInArrow(
            partial(_count_document_tokens, file=file), _COUNT_SCHEMA
        )
    ]

    long_texts = texts.filter(is_long).withColumn("text", F.col("text").cast("binary"))
    split_points = F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(chunk_bytes))
    pending = long_texts.withColumn("seams", split_points)
    lookahead_bytes = overlap_bytes
    while True:
        split_texts = partial(
            _split_into_chunks,
            behind=overlap_bytes,
            ahead=chunk_bytes + lookahead_bytes,
        )
        chunks = pending.mapInArrow(split_texts, _CHUNK_SCHEMA).repartition(
            "doc_id", "seam"
        )
        count_per_chunk = partial(
            _count_chunk_tokens, file=file, chunk_bytes=chunk_bytes
        )
        chunk_counts = materialize(chunks.mapInArrow(count_per_chunk, _COUNT_SCHEMA))
        counts.append(chunk_counts.filter(F.col("tokens").isNotNull()))
        failed_chunks = chunk_counts.filter(F.col("tokens").isNull())
        if not (num_failed := failed_chunks.count()):
            break
        retries = failed_chunks.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_set("seam").alias("seams")
        )
        pending = long_texts.join(
            F.broadcast(retries) if num_failed <= MAX_BROADCAST_IDS else retries,
            _DOCUMENT_KEY,
        )
        lookahead_bytes *= _OVERLAP_GROWTH_FACTOR

    coverage_error = F.raise_error(
        F.format_string("The chunks of document %d do not meet", "doc_id")
    )
    total_tokens = F.when(
        F.sum("covered") == F.col("n_bytes"), F.sum("tokens")
    ).otherwise(coverage_error)
    return (
        reduce(DataFrame.union, counts)
        .repartition("doc_id")
        .distinct()
        .groupBy(*_DOCUMENT_KEY)
        .agg(total_tokens.alias("n_tokens"))
        .drop("version")
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], behind: int, ahead: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per split point, with the surrounding bytes and their offset (``origin``)."""
    for batch in batches:
        texts = TextBuffer.of(batch["text"])
        split_points = batch["seams"].flatten().to_numpy()
        rows = batch["seams"].value_parent_indices().to_numpy()
        chunk_offsets = (split_points - behind).clip(min=0)
        starts = texts.bounds[rows] + chunk_offsets
        ends = np.minimum(
            texts.bounds[rows] + split_points + ahead, texts.bounds[rows + 1]
        )
        for batch_slice in (
            slice(*bounds)
            for bounds in split_by_size(ends - starts, ENCODE_BATCH_BYTES)
        ):
            text = texts.excerpts(starts[batch_slice], ends[batch_slice]).to_arrow()
            chunks = {
                "seam": split_points[batch_slice],
                "origin": chunk_offsets[batch_slice],
                "text": text,
            }
            yield pa.record_batch(
                {name: batch[name].take(rows[batch_slice]) for name in _DOCUMENT_KEY}
                | chunks
            )


def _count_document_tokens(
    batches: Iterator[pa.RecordBatch], file: TokenizerFile
) -> Iterator[pa.RecordBatch]:
    tokenizer = file.load()
    for batch in rebatch_by_bytes(batches, ENCODE_BATCH_BYTES):
        token_counts = np.diff(tokenizer.encode(batch["text"])[1])
        counts = {
            "seam": np.zeros_like(token_counts),
            "covered": batch["n_bytes"],
            "tokens": token_counts,
        }
        yield pa.record_batch({name: batch[name] for name in _DOCUMENT_KEY} | counts)


def _count_chunk_tokens(
    batches: Iterator[pa.RecordBatch], file: TokenizerFile, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = file.load()
    for batch in rebatch_by_bytes(batches, ENCODE_BATCH_BYTES):
        byte_counts, token_counts = zip(
            *(
                _count_excluding_overlap(tokenizer, c, chunk_bytes)
                for c in batch.to_pylist()
            )
        )
        counts = {
            "covered": pa.array(byte_counts, pa.int64()),
            "tokens": pa.array(token_counts, pa.int64()),
        }
        yield pa.record_batch(
            {name: batch[name] for name in [*_DOCUMENT_KEY, "seam"]} | counts
        )


def _count_excluding_overlap(
    tokenizer: JsonTokenizer | PieceTokenizer, chunk: dict, chunk_bytes: int
) -> tuple[int, int] | tuple[None, None]:
    """Count bytes and tokens between a chunk's safe boundaries; both None if the overlap is too small."""
    data, split_point = chunk["text"], chunk["seam"]
    text = data.decode(errors="ignore")
    char_offsets = chunk["origin"] + np.flatnonzero(
        np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    )
    token_ends = tokenizer.token_ends(text)

    def find_safe_boundary(position: int) -> tuple[int, int] | None:
        """Return the first safe boundary at or after ``position`` and the chunk's token count up to it."""
        if position == 0:
            return 0, 0
        for i in range(np.searchsorted(char_offsets, position), len(text)):
            if tokenizer.never_joins(text[i - 1 : i + 1]):
                return int(char_offsets[i]), int(
                    np.searchsorted(token_ends, i, side="right")
                )
        if chunk["origin"] + len(data) == chunk["n_bytes"]:
            return chunk["n_bytes"], len(token_ends)
        return None

    start = find_safe_boundary(split_point)
    if start is None or start[0] >= split_point + chunk_bytes:
        # An earlier chunk covers this one, since it extends to the next safe boundary.
        return 0, 0
    end = find_safe_boundary(split_point + chunk_bytes)
    return (None, None) if end is None else (end[0] - start[0], end[1] - start[1])
