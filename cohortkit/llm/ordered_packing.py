"""Pack documents into sequences in their original order, choosing the lowest-cost cuts.

The documents' token ids form one stream ordered by ``doc_id``. Ending a sequence is free at a
document boundary, incurs a penalty at a sentence boundary, and incurs a higher one inside a long
sentence. Dynamic programming picks the cuts that minimize padding plus penalties. Each cut's best
predecessor is a sliding window minimum, found in amortized constant time with a monotonic queue.

The stream is partitioned at document boundaries into runs of about a thousand sequences, and each
run is solved exactly in one task. Planning shuffles only about a byte per sentence; token ids are
joined to their pieces afterwards. Each run boundary adds less than one sequence of padding.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.arrays import (
    TextBuffer,
    sizes_to_bounds,
    build_list_array,
    concat_ranges,
    rebatch_by_bytes,
)
from cohortkit.llm.corpus import small_arrow_batches, select_texts
from cohortkit.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TokenizerFile,
    encode_documents,
    pack_token_ids,
)
from cohortkit.operators.order_statistics import with_running_totals
from cohortkit.session import get_shuffle_parallelism
from cohortkit.sources.scratch import materialize

RUN_SEQUENCES = 1024

# A token ends a sentence if it ends in a sentence terminator of any script or a line break.
_SENTENCE_END = regex.compile(r"(\p{Sentence_Terminal}[\p{Pe}\p{Pf}\"']*|\n)[ \t]*\Z")
_MAX_LENGTH_PER_BYTE = 255
_PIECE_FIELDS = ("start", "length", "window", "offset", "padding")


@dataclass(frozen=True)
class CutCosts:
    """Cut penalties, measured in padding tokens. Long sentences may be cut every ``grain`` tokens."""

    capacity: int = 4096
    between_sentences: int = 16
    within_sentence: int = 64
    grain: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.grain <= self.capacity:
            raise ValueError(f"grain must lie from 1 to the capacity, not {self.grain}")


def pack_in_order(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    costs: CutCosts = CutCosts(),
    run_sequences: int = RUN_SEQUENCES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the ids into ordered sequences numbered from 0.

    Returns one row per piece with ``doc_id``, ``start`` within the document's ``doc_tokens`` ids,
    ``length``, ``sequence_id``, ``offset`` within the sequence, and ``token_ids`` as little-endian
    unsigned 32-bit integers. ``padding`` is the number of tokens needed to fill the sequence to
    capacity, or 0 if the sequence length is a power of two.

    A null or empty text yields only the end id. Rows with duplicate ids are all packed, ordered by
    text hash. The result is deterministic regardless of input partitioning.
    """
    file = TokenizerFile.ship(docs_df.sparkSession, tokenizer_path)
    # Store ids in the smallest dtype that fits the vocabulary until the final step.
    id_type = np.min_scalar_type(max(file.load().id_count - 1, end_id))
    encoded_df = _encode(docs_df, file, end_id, id_type)
    metadata_df = encoded_df.drop("token_ids")
    totals_df = with_running_totals(
        metadata_df, [], ["doc_id", "version", "row"], upto=F.col("doc_tokens")
    )
    run_id = F.expr(f"(upto - doc_tokens) div {run_sequences * costs.capacity}")
    fields = ", ".join(f"{name}: bigint" for name in _PIECE_FIELDS)
    plan_df = materialize(
        totals_df.select(run_id.alias("run"), "row", "upto", "doc_tokens", "sentences")
        .repartition(get_shuffle_parallelism(docs_df.sparkSession), "run")
        .groupBy("run")
        .applyInArrow(
            lambda rows: _plan_run(rows, costs),
            f"run bigint, windows bigint, row bigint, pieces array<struct<{fields}>>",
        )
    )

    run_sizes_df = plan_df.select("run", "windows").distinct()
    run_offsets_df = with_running_totals(
        run_sizes_df, [], ["run"], upto=F.col("windows")
    ).select("run", (F.col("upto") - F.col("windows")).alias("first_sequence"))
    joined_df = encoded_df.join(
        plan_df.join(run_offsets_df, "run").hint("merge"), "row"
    )
    id_bytes = id_type.itemsize
    pieces_df = joined_df.select("*", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (F.col("first_sequence") + F.col("window")).alias("sequence_id"),
        "offset",
        "padding",
        F.expr(
            f"substring(token_ids, {id_bytes} * start + 1, {id_bytes} * length)"
        ).alias("token_ids"),
    )
    return pieces_df.mapInArrow(
        partial(_widen_token_ids, id_type=id_type), pieces_df.schema
    )


def _widen_token_ids(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, ENCODE_BATCH_BYTES, "token_ids"):
        compact_ids = TextBuffer.of(batch["token_ids"])
        token_ids = pack_token_ids(
            compact_ids.data.view(id_type), compact_ids.bounds // id_type.itemsize
        )
        yield batch.drop_columns("token_ids").append_column("token_ids", token_ids)


def _encode(
    docs_df: DataFrame, file: TokenizerFile, end_id: int, id_type: np.dtype
) -> DataFrame:
    """Materialize each document's token ids and sentence lengths with a unique ``row`` key."""
    terminator_ids = np.flatnonzero(
        [bool(_SENTENCE_END.search(t)) for t in file.load().token_texts()]
    )
    texts_df = select_texts(docs_df).withColumn("version", F.xxhash64("text"))
    schema = "doc_id bigint, version bigint, doc_tokens bigint, sentences binary, token_ids binary"
    encode = partial(
        _encode_batches,
        file=file,
        end_id=end_id,
        closing=terminator_ids,
        id_type=id_type,
    )
    with small_arrow_batches(docs_df.sparkSession):
        encoded_df = texts_df.mapInArrow(encode, schema)
        return materialize(
            encoded_df.withColumn("row", F.monotonically_increasing_id())
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    file: TokenizerFile,
    end_id: int,
    closing: np.ndarray,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    terminator_lookup = np.zeros(max(file.load().id_count, end_id + 1), bool)
    terminator_lookup[closing] = terminator_lookup[end_id] = True
    for batch in rebatch_by_bytes(batches, ENCODE_BATCH_BYTES):
        token_ids, doc_bounds = encode_documents(file.load(), batch["text"], end_id)
        is_terminator = terminator_lookup[token_ids]
        # Only the last of consecutive terminators counts, so the end id stays with its sentence.
        is_sentence_end = is_terminator & ~np.roll(is_terminator, -1)
        is_sentence_end[doc_bounds[1:] - 1] = True
        compact_ids = TextBuffer(
            token_ids.astype(id_type).view(np.uint8), id_type.itemsize * doc_bounds
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "doc_tokens": np.diff(doc_bounds),
                "sentences": _encode_sentence_lengths(
                    np.flatnonzero(is_sentence_end) + 1, doc_bounds
                ),
                "token_ids": compact_ids.to_arrow(),
            }
        )


def _encode_sentence_lengths(
    sentence_ends: np.ndarray, doc_bounds: np.ndarray
) -> pa.BinaryArray:
    """Encode sentence lengths per document: a byte each, prefixed by a zero per 255 extra tokens."""
    prefix_sizes, remainders = np.divmod(
        np.diff(sentence_ends, prepend=0) - 1, _MAX_LENGTH_PER_BYTE
    )
    byte_bounds = sizes_to_bounds(prefix_sizes + 1)
    encoded = np.zeros(byte_bounds[-1], np.uint8)
    encoded[byte_bounds[1:] - 1] = remainders + 1
    return TextBuffer(
        encoded, byte_bounds[np.searchsorted(sentence_ends, doc_bounds, side="right")]
    ).to_arrow()


def _plan_run(rows: pa.Table, costs: CutCosts) -> pa.Table:
    """Split one run's documents into pieces; ``window`` is the sequence index within the run."""
    rows = rows.sort_by("upto")
    doc_bounds = sizes_to_bounds(rows["doc_tokens"].to_numpy())
    deltas = TextBuffer.of(rows["sentences"]).data
    sentence_ends = np.cumsum(
        np.where(deltas, deltas, _MAX_LENGTH_PER_BYTE), dtype=np.int64
    )[deltas > 0]
    sentence_bounds = np.delete(
        sentence_ends, np.searchsorted(sentence_ends, doc_bounds[1:])
    )
    positions, penalties = find_candidate_cuts(doc_bounds, sentence_bounds, costs)
    cuts = positions[
        find_optimal_cuts(positions.tolist(), penalties.tolist(), costs.capacity)
    ]

    piece_bounds = np.union1d(doc_bounds, cuts)
    seq_lengths = np.diff(cuts)
    doc_idx, seq_idx = (
        np.searchsorted(bounds, piece_bounds[:-1], side="right") - 1
        for bounds in (doc_bounds, cuts)
    )
    pieces = build_list_array(
        doc_idx,
        len(rows),
        start=piece_bounds[:-1] - doc_bounds[doc_idx],
        length=np.diff(piece_bounds),
        window=seq_idx,
        offset=piece_bounds[:-1] - cuts[seq_idx],
        padding=np.where(
            seq_lengths & (seq_lengths - 1), costs.capacity - seq_lengths, 0
        )[seq_idx],
    )
    seq_counts = np.full(len(rows), len(seq_lengths))
    return pa.table(
        {
            "run": rows["run"],
            "windows": seq_counts,
            "row": rows["row"],
            "pieces": pieces,
        }
    )


def find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_bounds: np.ndarray, costs: CutCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions where a sequence may end, and the penalty for each."""
    natural_cuts = np.sort(np.concatenate([doc_bounds, sentence_bounds]))
    forced_counts = (np.diff(natural_cuts) - 1) // costs.grain
    forced_cuts = np.repeat(
        natural_cuts[:-1], forced_counts
    ) + costs.grain * concat_ranges(1, forced_counts)
    cuts_by_type = (doc_bounds, sentence_bounds, forced_cuts)
    positions = np.concatenate(cuts_by_type)
    penalties = np.repeat(
        [0, costs.between_sentences, costs.within_sentence], [*map(len, cuts_by_type)]
    )
    order = np.argsort(positions, kind="stable")
    return positions[order], penalties[order]


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the indices of the minimum-cost cuts among the ascending ``positions``.

    The first and last positions are always included, and ties go to the later position. The total
    token count is fixed, so each additional sequence adds ``capacity`` tokens of padding. A cut
    therefore costs ``capacity`` plus its penalty, regardless of where the previous cut is.
    """
    predecessors = [0] * len(positions)
    # Candidate sequence starts as (cost, last reachable position, index), in ascending cost order.
    queue = deque([(0, positions[0] + capacity, 0)])
    for i in range(1, len(positions)):
        position = positions[i]
        while queue[0][1] < position:
            queue.popleft()
        cost, _, predecessors[i] = queue[0]
        cost += capacity + penalties[i]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position + capacity, i))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return cut_indices[::-1]
