"""Vectorised helpers for processing a batch of texts within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_SCRAMBLE = 0xBF58476D1CE4E5B9
_HASH_BATCH_SIZE = 12_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 32)) * np.uint64(_GOLDEN)
    values = (values ^ (values >> 29)) * np.uint64(_SCRAMBLE)
    return values ^ (values >> 32)


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` values in O(log width) steps."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""
    hashes = values.astype(np.uint64)
    for level, step in enumerate(_doubling_shifts(width)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_GOLDEN, 2**level, 2**64)) + hashes[step:]
        )
    return hashes * np.uint64(_SCRAMBLE)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_shifts(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in ``sorted_values``, and their indices in that array."""
    if not len(sorted_values):
        return np.zeros(len(queries), bool), np.zeros(0, np.int64)
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    found = sorted_values[indices] == queries
    return found, indices[found]


def merge_spans(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge overlapping or adjacent ones within each segment of ``bounds``."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_run_start = run_start_mask(np.searchsorted(bounds, starts, side="right"))
    is_run_start[1:] |= starts[1:] > ends[:-1]
    run_starts, sizes = runs(is_run_start)
    return starts[run_starts], ends[run_starts + sizes - 1]


def build_list_array(
    rows: np.ndarray, row_count: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build one list of structs per row. Field values must be sorted by row index."""
    bounds = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds, values)


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into index ranges, each totalling less than ``limit`` excluding its last item."""
    group_starts, _ = runs(run_start_mask(sizes_to_bounds(sizes)[:-1] // limit))
    return list(pairwise([*group_starts.tolist(), len(sizes)]))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``column`` to bound memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_size(sizes, target_bytes):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def compress_texts(texts: Iterable[bytes | np.ndarray]) -> pa.BinaryArray:
    """Compress each text with Zstandard, which shrinks prose far more than the shuffle codec."""
    return pa.array(
        list(map(zstandard.ZstdCompressor(level=1).compress, texts)), pa.binary()
    )


def decompress_texts(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        list(map(decompress, texts.to_numpy(zero_copy_only=False))), pa.large_binary()
    )


@dataclass(frozen=True)
class TextBuffer:
    """Texts in one contiguous byte array; text ``i`` is ``data[bounds[i] : bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        return TextBuffer(
            self.data[concat_ranges(starts, ends - starts)],
            sizes_to_bounds(ends - starts),
        )

    def union(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return merge_spans(self.bounds, starts, ends)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Return a copy with the given spans removed. Spans must be sorted and non-overlapping."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = sizes_to_bounds(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return TextBuffer(self.data[keep_mask], self.bounds - removed_before)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words split on ASCII whitespace; ``bounds`` gives each text's word range."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> WordSpans:
        is_word_byte = (texts.data != 0x20) & (
            (texts.data < 0x09) | (texts.data > 0x0D)
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, texts.bounds), texts.data)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in chunks that fit the CPU cache."""
        hashes = np.empty(len(self.starts), np.uint64)
        for offset in range(0, len(hashes), _HASH_BATCH_SIZE):
            starts, ends = (
                edges[offset : offset + _HASH_BATCH_SIZE]
                for edges in (self.starts, self.ends)
            )
            chunk = (
                self.data[starts[0] : ends[-1]],
                starts - starts[0],
                ends - starts[0],
            )
            hashes[offset : offset + len(starts)] = _span_hashes(*chunk)
        return hashes

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * (8 - remaining_bytes).clip(min=0)).astype(np.uint64)
        return mix64(
            (blocks[positions] << excess_bits)
            + remaining_bytes.astype(np.uint64) * np.uint64(_GOLDEN)
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    tail_block_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], tail_block_counts) + 8 * concat_ranges(
        1, tail_block_counts
    )
    tail_hashes = hash_blocks(
        positions, np.repeat(ends[long_spans], tail_block_counts) - positions
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_bounds(tail_block_counts)[:-1]
    )
    return hashes
