"""Suffix-array deduplication: remove long substrings that also occur in an earlier document.

A *window* is a substring of ``min_bytes`` bytes. A corpus-wide index would shuffle all suffixes on
every refinement pass, so equal windows are first co-located in the same task:

1. A window's *anchor* (minimizer) is the smallest hash of its half-length substrings. Equal windows
   have equal anchors, so a window whose anchor is in no other document is safely filtered out.
2. The remaining windows are partitioned by ``home``, a key for the text segment where their anchor
   first occurs. Adjacent windows with the same key form one passage, and passages are deduplicated.
3. Each task builds Burrows-Wheeler transforms of small shards of its passages and merges them by
   interleave refinement. Rows sharing a prefix of ``min_bytes`` form the intervals of equal windows.

Hashes are used only for routing. Removal is always decided by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import burrows_wheeler
from cohortkit.llm.arrays import (
    TextBuffer,
    run_start_mask,
    split_by_size,
    find_sorted,
    ngram_hashes,
    build_list_array,
    mix64,
    concat_ranges,
    runs,
    rebatch_by_bytes,
    window_minima,
)
from cohortkit.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, FirstOccurrences

MIN_BYTES = 50
# An anchor in about this many documents would skew its partition with many distinct passages.
HOT_ANCHOR_DOCUMENTS = 1024
_HOT_ANCHOR_SAMPLE_COUNT = 8
_MAX_HOT_ANCHORS = 2_000_000

# Sizes in bytes, chosen so that the working arrays fit in the CPU cache.
_HASH_BATCH_SIZE = 32 << 10
_ROUTING_WINDOW_BYTES = 512
_MAX_PASSAGE_BYTES = 2048
_SHARD_BYTES = 28 << 10
_MERGE_BATCH_SIZE = 128 << 10

_PASSAGE_SCHEMA = (
    "home bigint, block bigint, doc_id bigint, start bigint, end bigint, passage binary"
)
_SPAN_SCHEMA = "block bigint, start bigint, end bigint"


def find_exact_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    crowded_documents: int = HOT_ANCHOR_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` bytes that
    also occurs in a document with a smaller id. Spans are maximal byte ranges ``[start, end)``.
    Null text is treated as empty. Rows with the same id each get a result and are not deduplicated
    against each other. ``block_bytes`` and ``crowded_documents`` only affect load balancing.
    """
    corpus = BlockedCorpus.deal(docs, block_bytes)
    edited_df = _remove_repeats(
        corpus, min_bytes, crowded_documents, whole_characters=False
    )
    return edited_df.select("doc_id", "n_bytes", "removed", "kept")


def remove_exact_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_exact_repeats`, preserving the input columns.

    Spans are extended to character boundaries, so texts remain valid UTF-8. Documents reduced to
    whitespace are dropped; texts that were already null or empty are left unchanged.
    """
    corpus = BlockedCorpus.deal(docs)
    edited_df = _remove_repeats(
        corpus, min_bytes, HOT_ANCHOR_DOCUMENTS, whole_characters=True
    )
    return corpus.documents(edited_df, changed=F.size("removed") > 0)


def _remove_repeats(
    corpus: BlockedCorpus, length: int, crowded_documents: int, whole_characters: bool
) -> DataFrame:
    if not 2 <= length <= burrows_wheeler.MAX_SHARD_SIZE // 2:
        raise ValueError(f"min_bytes is out of range: {length}")
    sc = corpus.rows.sparkSession.sparkContext
    hot_anchors = sc.broadcast(
        _estimate_hot_anchors(corpus.dealt, length, crowded_documents)
    )

    def extract_anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, starts, _ = _find_anchor_runs(block.texts, length, hot_anchors.value)
        rows = block.texts.rows_at(starts)
        return (
            keys,
            block.ids[rows],
            (starts - block.texts.bounds[rows]) // _ROUTING_WINDOW_BYTES,
        )

    def extract_passages(block: Block, first_occurrences: FirstOccurrences) -> pa.Table:
        return _extract_candidate_passages(
            block, first_occurrences, length, hot_anchors.value
        )

    spans = (
        corpus.with_shared_keys(extract_anchors, extract_passages, _PASSAGE_SCHEMA)
        .repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(partial(_search_passage_groups, length=length), _SPAN_SCHEMA)
    )
    return corpus.edit(
        spans,
        partial(_remove_block_spans, whole_characters=whole_characters),
        "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>",
    )


def _find_anchor_runs(
    texts: TextBuffer, length: int, hot_anchors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start offset and window count of each run of windows sharing an anchor.

    A window with a hot anchor uses the hash of all its bytes as its anchor instead.
    """
    ngram_size = (length + 1) // 2
    is_full_window = np.ones(len(texts.data), bool)
    tail_sizes = np.diff(texts.bounds).clip(max=length - 1)
    is_full_window[concat_ranges(texts.bounds[1:] - tail_sizes, tail_sizes)] = False

    anchor_runs = [
        (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    ]
    for offset in range(0, len(texts.data) - length + 1, _HASH_BATCH_SIZE):
        hashes = ngram_hashes(
            texts.data[offset : offset + _HASH_BATCH_SIZE + length - 1], ngram_size
        )
        anchors = window_minima(hashes, length - ngram_size + 1)
        is_valid = is_full_window[offset : offset + len(anchors)]
        run_starts, sizes = runs(run_start_mask(anchors, is_valid))
        is_hot, _ = find_sorted(hot_anchors, anchors[run_starts])
        if is_hot.any():
            windows = concat_ranges(run_starts[is_hot], sizes[is_hot])
            anchors[windows] = (
                mix64(hashes[windows]) + hashes[windows + length - ngram_size]
            )
            run_starts, sizes = runs(run_start_mask(anchors, is_valid))
        run_starts, sizes = (
            run_starts[is_valid[run_starts]],
            sizes[is_valid[run_starts]],
        )
        anchor_runs.append((anchors[run_starts], run_starts + offset, sizes))
    return tuple(np.concatenate(column) for column in zip(*anchor_runs))


def _estimate_hot_anchors(
    df: DataFrame, length: int, crowded_documents: int
) -> np.ndarray:
    """Return the most frequent anchors, sorted. Sampling suffices, as they only mitigate skew."""

    def emit_document_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BLOCK_BYTES):
            texts = TextBuffer.of(batch["text"])
            keys, starts, _ = _find_anchor_runs(texts, length, np.zeros(0, np.uint64))
            _, unique_idx = np.unique(
                keys + mix64(texts.rows_at(starts)), return_index=True
            )
            yield pa.record_batch({"anchor": keys[unique_idx].view(np.int64)})

    sample_df = df.select("text").sample(
        min(1.0, _HOT_ANCHOR_SAMPLE_COUNT / crowded_documents), seed=0
    )
    hot_anchors = (
        sample_df.mapInArrow(emit_document_anchors, "anchor bigint")
        .groupBy("anchor")
        .count()
        .filter(F.col("count") >= min(_HOT_ANCHOR_SAMPLE_COUNT, crowded_documents))
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(
        hot_anchors.select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64)
    )


def _extract_candidate_passages(
    block: Block,
    first_occurrences: FirstOccurrences,
    length: int,
    hot_anchors: np.ndarray,
) -> pa.Table:
    """Return the block's passages that may contain repeats, each with its ``home`` partition key."""
    keys, starts, sizes = _find_anchor_runs(block.texts, length, hot_anchors)
    is_shared, first_ids, positions = first_occurrences.look_up(keys)
    starts = starts[is_shared]
    sizes = sizes[is_shared]
    partition_keys = mix64(first_ids).view(np.int64) + positions
    is_run_start = run_start_mask(partition_keys)
    is_run_start[1:] |= starts[1:] != (starts + sizes)[:-1]
    run_starts = np.flatnonzero(is_run_start)
    partition_keys = partition_keys[run_starts]
    starts = starts[run_starts]
    sizes = np.add.reduceat(sizes, run_starts)

    chunk_counts = -(-sizes // _MAX_PASSAGE_BYTES)
    limits = np.repeat(starts + sizes, chunk_counts)
    starts = np.repeat(starts, chunk_counts) + _MAX_PASSAGE_BYTES * concat_ranges(
        0, chunk_counts
    )
    ends = np.minimum(starts + _MAX_PASSAGE_BYTES, limits) + length - 1
    doc_ids = block.ids[block.texts.rows_at(starts)]
    passages = block.texts.excerpts(starts, ends).to_arrow()
    # Resolve duplicates locally. Only their spans are shuffled, keyed by document id to avoid skew.
    is_duplicate = _duplicate_passage_mask(passages, doc_ids)
    return pa.table(
        {
            "home": np.where(
                is_duplicate, doc_ids, np.repeat(partition_keys, chunk_counts)
            ),
            "block": np.full(len(starts), block.number),
            "doc_id": doc_ids,
            "start": starts,
            "end": ends,
            "passage": pc.if_else(is_duplicate, pa.scalar(None, pa.binary()), passages),
        }
    )


def _duplicate_passage_mask(passages: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of passages that are byte-identical to a passage from an earlier document."""
    codes = passages.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _search_passage_groups(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans from passages sorted by ``home``, a few complete groups at a time."""
    span_columns = ["block", "start", "end"]
    pending = []
    for batch in rebatch_by_bytes(batches, _MERGE_BATCH_SIZE, "passage"):
        yield batch.filter(batch["passage"].is_null()).select(span_columns)
        rows = pa.concat_batches([*pending, batch.filter(batch["passage"].is_valid())])
        is_duplicate = _duplicate_passage_mask(
            rows["passage"], rows["doc_id"].to_numpy()
        )
        yield rows.filter(is_duplicate).select(span_columns)
        in_last_group = rows["home"].to_numpy() == batch["home"][-1].as_py()
        yield from _find_repeated_spans(
            rows.filter(~is_duplicate & ~in_last_group), length
        )
        pending = [rows.filter(~is_duplicate & in_last_group)]
    for rows in pending:
        yield from _find_repeated_spans(rows, length)


def _find_repeated_spans(rows: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by windows that also occur in a passage from an earlier document."""
    if not len(rows):
        return
    passages = TextBuffer.of(rows["passage"])
    sizes = np.diff(passages.bounds) + 1
    bounds = passages.bounds + np.arange(len(rows) + 1)
    symbols = np.insert(
        passages.data + np.uint16(1), passages.bounds[1:], burrows_wheeler.END
    )
    shards = [
        burrows_wheeler.transform(symbols[bounds[start] : bounds[end]])
        for start, end in split_by_size(sizes, _SHARD_BYTES)
    ]
    merged, lcp = burrows_wheeler.merge(shards, length)

    doc_ids = np.repeat(rows["doc_id"].to_numpy(), sizes)[merged.positions]
    interval_starts, interval_sizes = runs(lcp < length)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, interval_starts), interval_sizes
    )
    windows = np.sort(merged.positions[doc_ids > min_doc_ids])

    run_starts, counts = runs(run_start_mask(windows - np.arange(len(windows))))
    passage_idx = np.searchsorted(bounds, windows[run_starts], side="right") - 1
    starts = (
        rows["start"].to_numpy()[passage_idx]
        + windows[run_starts]
        - bounds[passage_idx]
    )
    ends = starts + counts + length - 1
    yield pa.record_batch(
        {"block": rows["block"].take(passage_idx), "start": starts, "end": ends}
    )


def _remove_block_spans(
    block: Block, spans: pa.Table, whole_characters: bool
) -> pa.Table:
    texts = block.texts
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    if whole_characters:
        is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
        is_continuation_byte[texts.bounds] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    starts, ends = texts.union(starts, ends)
    rows = texts.rows_at(starts)
    doc_offsets = texts.bounds[rows]
    removed = build_list_array(
        rows, len(texts), start=starts - doc_offsets, end=ends - doc_offsets
    )
    return block.edited(starts, ends, n_bytes=np.diff(texts.bounds), removed=removed)
