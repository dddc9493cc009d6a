"""Build Burrows-Wheeler transforms (BWTs) of small shards and merge them without re-sorting.

The merge uses the interleave refinement of Holt and McMillan, "Merging of multi-string BWTs with
applications" (2014). As in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm" (2017), the pass that first separates two rows gives their longest common prefix (LCP),
and resolved rows are skipped. Strings consist of positive symbols and are terminated by ``END``.
"""

from dataclasses import dataclass

import numpy as np

from cohortkit.llm.arrays import sizes_to_bounds, run_start_mask

END = 0
# A suffix's position and two ranks must fit into one 64-bit sort key.
MAX_SHARD_SIZE = 1 << 20


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The preceding symbol and start position of each suffix, in sorted suffix order."""

    symbols: np.ndarray
    positions: np.ndarray


def transform(symbols: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard by prefix doubling. ``END`` symbols are ordered by position."""
    size = len(symbols)
    if size > MAX_SHARD_SIZE:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SIZE} symbols, not {size}")
    ends = np.flatnonzero(symbols == END)
    ranks = symbols.astype(np.uint64) + np.uint64(len(ends))
    ranks[ends] = np.arange(len(ends))
    position_bits, depth = size.bit_length(), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * depth :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        keys = np.sort(keys << position_bits | np.arange(size, dtype=np.uint64))
        positions = (keys & np.uint64(2**position_bits - 1)).astype(np.int64)
        is_new_rank = run_start_mask(keys >> position_bits)
        if is_new_rank.all():
            return BurrowsWheelerTransform(symbols[positions - 1], positions)
        ranks[positions] = np.cumsum(is_new_rank) - 1
        depth *= ranks_per_key


def merge(
    shards: list[BurrowsWheelerTransform], max_depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Return the BWT of the concatenated shards and each row's LCP with the previous row.

    Rows are ordered by their first ``max_depth`` symbols, and LCP values are capped at that depth.
    Each pass reads the shards' symbols in the current interleave order and buckets their LF-mapped
    rows by symbol, which refines the interleave by one more symbol.
    """
    offsets = sizes_to_bounds([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    positions = np.concatenate(
        [shard.positions + offset for shard, offset in zip(shards, offsets)]
    )
    # LF mapping: within a shard, the k-th row in symbol order maps to row k, a suffix one longer.
    inverse_lf = np.concatenate(
        [
            _argsort_symbols(shard.symbols) + offset
            for shard, offset in zip(shards, offsets)
        ]
    )
    size = len(symbols)
    skip_symbol = int(symbols.max()) + 1
    lf_mapping, interleave, lcp = np.empty((3, size), np.int64)
    lf_mapping[inverse_lf] = np.arange(size)

    # Rows that no pass has separated form a block. A row in a singleton block is resolved: it is
    # read once more, and the row that maps to it is skipped in later passes.
    active_symbols = symbols.astype(np.min_scalar_type(skip_symbol))
    rows = pending_slots = np.arange(size)
    is_block_start = np.zeros(size, bool)
    pending_lcp = np.zeros(size, np.min_scalar_type(max_depth))
    for depth in range(1, max_depth + 1):
        row_symbols = active_symbols.take(rows)
        order = _argsort_symbols(row_symbols)[: len(pending_slots)]
        row_symbols = row_symbols.take(order)
        rows = lf_mapping.take(rows.take(order))
        is_block_start = run_start_mask(
            row_symbols, np.cumsum(is_block_start, dtype=np.int32).take(order)
        ) | (row_symbols == END)
        pending_lcp += ~is_block_start

        is_resolved = (is_block_start & np.append(is_block_start[1:], True)) | (
            depth == max_depth
        )
        resolved_idx = np.flatnonzero(is_resolved)
        resolved_rows = rows.take(resolved_idx)
        slots = pending_slots.take(resolved_idx)
        (
            interleave[slots],
            lcp[slots],
            active_symbols[inverse_lf.take(resolved_rows)],
        ) = (resolved_rows, pending_lcp[resolved_idx], skip_symbol)
        pending_slots = pending_slots[~is_resolved]
        pending_lcp = pending_lcp[~is_resolved]
        if not len(pending_slots):
            break
    return BurrowsWheelerTransform(symbols[interleave], positions[interleave]), lcp


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return the stable sort order, which NumPy computes by counting sort for small integers."""
    return np.argsort(symbols, kind="stable")
