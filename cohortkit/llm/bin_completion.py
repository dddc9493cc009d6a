"""Bin completion over a size histogram, based on Korf, "A new algorithm for optimal bin packing".

Items of the same size are interchangeable, so a packing is a short list of bin patterns, each with
the number of bins that use it. The cost depends on the capacity, not on the number of items.
Throughout, ``counts[size]`` is the number of items of a size, and the last index is the capacity.
"""

import logging
import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

log = logging.getLogger(__name__)

BinPattern = tuple[int, ...]
Packing = list[tuple[BinPattern, int]]

MAX_SEARCH_STEPS = 20_000
# Only this many ancestors of the current node keep their branch iterators in memory.
_MAX_OPEN_NODES = 64


def count_bins(packing: Packing) -> int:
    return sum(num_bins for _, num_bins in packing)


def best_fit_decreasing(counts: np.ndarray) -> Packing:
    """Pack items in decreasing size order, placing each in the fullest bin that can hold it."""
    capacity, bins = len(counts) - 1, []
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            idx = bisect_left(bins, (size,))
            free_space, pattern, num_bins = (
                bins.pop(idx) if idx < len(bins) else (capacity, (), remaining)
            )
            per_bin = min(free_space // size, remaining)
            bins_used = min(num_bins, remaining // per_bin)
            insort(
                bins,
                (free_space - per_bin * size, pattern + (size,) * per_bin, bins_used),
            )
            if pattern and bins_used < num_bins:
                insort(bins, (free_space, pattern, num_bins - bins_used))
            remaining -= per_bin * bins_used
    return [(pattern, num_bins) for _, pattern, num_bins in bins]


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on bins, allowing for gaps large items leave that small ones cannot fill."""
    capacity = len(counts) - 1
    small_sizes = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    ).max()
    return -(-(_total_size(counts) + int(waste)) // capacity)


def _total_size(counts: np.ndarray) -> int:
    return int(counts @ np.arange(len(counts)))


def pack_by_bin_completion(
    counts: np.ndarray, search_steps: int | None = MAX_SEARCH_STEPS
) -> Packing:
    """Pack all items, using no more bins than :func:`best_fit_decreasing`.

    The result is optimal if the search completes. It stops at the lower bound, or after evaluating
    ``search_steps`` patterns; None disables the step limit. The gap to the lower bound is logged.
    """
    search = _BranchAndBoundSearch(
        counts, math.inf if search_steps is None else search_steps
    )
    packing = search.run()
    lower_bound = bin_count_lower_bound(counts)
    gap = count_bins(packing) - lower_bound
    outcome = "the search ran out of steps" if gap and search.steps <= 0 else "optimal"
    log.info(
        "Packed into %d bins, %d above the lower bound: %s",
        lower_bound + gap,
        gap,
        outcome,
    )
    return packing


@dataclass
class _SearchNode:
    tried: int = 0
    branches: Iterator[tuple[BinPattern, int]] | None = None


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Each level completes the bin of the largest remaining item."""

    def __init__(self, counts: np.ndarray, max_steps: float):
        self.left = counts.astype(np.int64)
        self.capacity = len(counts) - 1
        self.steps = max_steps
        self.path: Packing = []
        self.used = 0
        self.best = best_fit_decreasing(counts)
        self.best_bins = count_bins(self.best)

    def run(self) -> Packing:
        lower_bound = bin_count_lower_bound(self.left)
        stack = [_SearchNode()]
        best_fit_threshold = lower_bound // 2
        while stack and self.steps > 0 and self.best_bins > lower_bound:
            node = stack[-1]
            node.branches = node.branches or islice(self._branches(), node.tried, None)
            node.tried += 1
            if (branch := next(node.branches, None)) is None:
                stack.pop()
                if self.path:
                    self._undo()
                continue
            self._apply(*branch)
            bins_needed = bin_count_lower_bound(self.left)
            if (
                bins_needed <= best_fit_threshold
                and self.used + bins_needed < self.best_bins
            ):
                self._finish_by_best_fit()
                best_fit_threshold = bins_needed // 2
            if self.used + bins_needed >= self.best_bins:
                self._undo()
                continue
            stack.append(_SearchNode())
            if len(stack) > _MAX_OPEN_NODES:
                stack[-_MAX_OPEN_NODES].branches = None
        self._finish_by_best_fit()
        return self.best

    def _apply(self, pattern: BinPattern, num_bins: int) -> None:
        np.subtract.at(self.left, list(pattern), num_bins)
        self.path.append((pattern, num_bins))
        self.used += num_bins

    def _undo(self) -> None:
        pattern, num_bins = self.path.pop()
        np.add.at(self.left, list(pattern), num_bins)
        self.used -= num_bins

    def _finish_by_best_fit(self) -> None:
        remainder = best_fit_decreasing(self.left)
        if self.used + count_bins(remainder) < self.best_bins:
            self.best, self.best_bins = self.path + remainder, self.used + count_bins(
                remainder
            )

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield undominated patterns, fullest first, each with its maximum bin count and then 1."""
        largest = int(np.flatnonzero(self.left)[-1])
        free_space = self.capacity - largest
        max_waste = (self.best_bins - 1 - self.used) * self.capacity - _total_size(
            self.left
        )
        other_counts = self.left[: free_space + 1] - (
            np.arange(free_space + 1) == largest
        )
        # A single item that exactly fills the free space dominates every other completion.
        for completion in (
            [(free_space,)]
            if other_counts[free_space]
            else _iter_completions(other_counts, max_waste)
        ):
            self.steps -= 1
            if self.steps < 0:
                return
            if not _is_dominated(completion, other_counts):
                pattern = (largest, *completion)
                max_bins = min(
                    int(self.left[size]) // n for size, n in Counter(pattern).items()
                )
                yield from (
                    (pattern, num_bins)
                    for num_bins in sorted({max_bins, 1}, reverse=True)
                )


def _iter_completions(counts: np.ndarray, max_waste: int) -> Iterator[BinPattern]:
    """Yield completions that waste at most ``max_waste``, least waste and largest items first."""
    capacity, sizes = len(counts) - 1, np.flatnonzero(counts)
    max_copies, sizes = (
        np.minimum(counts[sizes], capacity // sizes).tolist(),
        sizes.tolist(),
    )
    # Bit t of subset_sums[k] is set if items of the k smallest sizes can sum to t.
    subset_sums = [1]
    capacity_mask = (2 << capacity) - 1
    for size, available in zip(sizes, max_copies):
        reachable = subset_sums[-1]
        while (
            available
            and (expanded := reachable | (reachable << size) & capacity_mask)
            != reachable
        ):
            reachable, available = expanded, available - 1
        subset_sums.append(reachable)

    def iter_extensions(
        chosen: BinPattern, target: int, end_idx: int
    ) -> Iterator[tuple[BinPattern, int, int]]:
        for idx in reversed(range(min(end_idx, bisect_right(sizes, target)))):
            if not subset_sums[idx + 1] >> target & 1:
                return
            for copies in range(min(max_copies[idx], target // sizes[idx]), 0, -1):
                if subset_sums[idx] >> (remainder := target - copies * sizes[idx]) & 1:
                    yield chosen + (sizes[idx],) * copies, remainder, idx

    for total in range(capacity, max(capacity - max_waste, 0) - 1, -1):
        stack = (
            [iter([((), total, len(sizes))])] if subset_sums[-1] >> total & 1 else []
        )
        while stack:
            if (state := next(stack[-1], None)) is None:
                stack.pop()
            elif state[1]:
                stack.append(iter_extensions(*state))
            else:
                yield state[0]


def _is_dominated(completion: BinPattern, counts: np.ndarray) -> bool:
    """Return whether adding or swapping in one unused item gives a dominating completion.

    The item must fit, and may replace one smaller item or several whose total size is no larger.
    """
    waste = len(counts) - 1 - sum(completion)
    has_unused = counts > np.bincount(
        np.array(completion, np.int64), minlength=len(counts)
    )
    single_item_sums = multi_item_sums = 0
    for size in completion:
        multi_item_sums |= (single_item_sums | multi_item_sums) << size
        single_item_sums |= 1 << size
    replacement_sizes = multi_item_sums
    for gain in range(1, waste + 1):
        replacement_sizes |= (1 | single_item_sums | multi_item_sums) << gain
    return bool(
        replacement_sizes
        & int.from_bytes(np.packbits(has_unused, bitorder="little"), "little")
    )
