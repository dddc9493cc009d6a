"""Collinear chaining and word alignment for pairs of documents."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np

from cohortkit.llm.arrays import merge_spans

# An extension stops after roughly this many consecutive edits.
MAX_CONSECUTIVE_EDITS = 4

# Extension of one side of a passage: (length in the text, length in the source, edit count).
Extension = tuple[int, int, int]


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and scoring parameters for near-duplicate passages.

    A passage has at least ``min_words`` words and at most ``1 - min_similarity`` edits per word.
    Its first and last words must match exactly, as must one shingle of ``seed_words`` words.
    A chain scores one point per matched word, with a penalty of ``gap_cost`` per skipped word.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    gap_cost: float = 1 / 32

    def most_edits(self, word_count: int) -> int:
        return int((1 - self.min_similarity) * word_count + 1e-9)

    def allows(self, word_count: int, edits: int) -> bool:
        return edits <= self.most_edits(word_count)

    @property
    def reach(self) -> int:
        """Number of words compared on each side of a seed; longer passages can be split in two."""
        return 2 * self.min_words - self.seed_words

    @property
    def sure_words(self) -> int:
        """Largest n <= ``seed_words`` such that every passage keeps a fixed fraction of n-grams."""
        valid_sizes = (
            n
            for n in range(self.seed_words, 1, -1)
            if n * (1 - self.min_similarity) < 0.99
        )
        return next(valid_sizes, 1)

    @property
    def width(self) -> int:
        return 2 * self.reach + self.seed_words


class Match(NamedTuple):
    """A run of seeds shared by two texts, with the first and last seed's start offset in each."""

    first: int
    last: int
    source_first: int
    source_last: int
    weight: int


class Passage(NamedTuple):
    """The word range ``[start, stop)``, its aligned source range and their edit count."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int

    @property
    def length(self) -> int:
        return self.stop - self.start


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    def __init__(self, size: int):
        self._tree = [(float("-inf"), -1)] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        rank += 1
        while rank < len(self._tree):
            self._tree[rank] = max(self._tree[rank], entry)
            rank += rank & -rank

    def best_below(self, rank: int) -> tuple[float, int]:
        best = self._tree[0]
        while rank:
            best = max(best, self._tree[rank])
            rank -= rank & -rank
        return best


def chain_matches(matches: Sequence[Match], gap_cost: float) -> list[list[int]]:
    """Group match indices into collinear chains, highest score first.

    Matches must be sorted and non-overlapping in the first text. A chain's score is its total
    weight minus ``gap_cost`` per position skipped in either text. The gap penalty decomposes into
    one term per match, so the best predecessor is a prefix maximum over source positions.
    """
    endpoints = sorted(
        {pos for match in matches for pos in (match.source_first, match.source_last)}
    )
    rank = {pos: idx for idx, pos in enumerate(endpoints)}
    tree = _MaxFenwickTree(len(endpoints))
    scores = []
    predecessors = []
    for idx, match in enumerate(matches):
        gain, predecessor = tree.best_below(rank[match.source_first])
        gain -= gap_cost * (match.first + match.source_first)
        scores.append(match.weight + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
        adjusted_score = scores[-1] + gap_cost * (match.last + match.source_last)
        tree.offer(rank[match.source_last], (adjusted_score, idx))

    chains, visited = [], {-1}
    for idx in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while idx not in visited:
            chain.append(idx)
            visited.add(idx)
            idx = predecessors[idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def split_chains_at_gaps(
    matches: Sequence[Match], rules: PassageRules
) -> Iterator[list[Match]]:
    """Yield match chains, highest score first, split at gaps too long for a passage."""
    for chain in chain_matches(matches, rules.gap_cost):
        segment = [matches[chain[0]]]
        for previous, current in pairwise(matches[idx] for idx in chain):
            gaps = (
                current.first - previous.last,
                current.source_first - previous.source_last,
            )
            if min(gaps) <= 0 or max(gaps) > rules.reach:
                yield segment
                segment = []
            segment.append(current)
        yield segment


def align_chain(
    words: list[int],
    source_words: list[int],
    chain: list[Match],
    rules: PassageRules,
    min_span: int,
) -> Iterator[Passage]:
    """Align a chain into passages, splitting at the highest-cost gap if too many words differ.

    Segments whose seeds span fewer than ``min_span`` words are skipped without being aligned.
    """
    anchors = [
        pos
        for m in chain
        for pos in ((m.first, m.source_first), (m.last, m.source_last))
    ]
    costs = [
        edit_distance(words[a:b], source_words[c:d])
        for (a, c), (b, d) in pairwise(anchors)
    ]
    prefix_costs = [0, *accumulate(costs)]
    pending = [(0, len(costs))]
    while pending:
        low, high = pending.pop()
        (start, source_start), (stop, source_stop) = anchors[low], anchors[high]
        core = Passage(
            start,
            stop,
            source_start,
            source_stop,
            prefix_costs[high] - prefix_costs[low],
        )
        if core.length + rules.seed_words < min_span:
            continue
        if passage := _extend_chain(words, source_words, core, rules):
            yield passage
        elif high - low > 1:
            split_idx = max(range(low + 1, high, 2), key=costs.__getitem__)
            pending += [(low, split_idx), (split_idx + 1, high)]


def _extend_chain(
    words: list[int], source_words: list[int], core: Passage, rules: PassageRules
) -> Passage | None:
    """Extend a chain in both directions and return the best valid passage, if any.

    Tries X-drop extension first, then falls back to searching all candidate extensions.
    """
    left_context = words[: core.start][::-1], source_words[: core.source_start][::-1]
    right_context = words[core.stop :], source_words[core.source_stop :]

    def select_best_passage(
        left_exts: list[Extension], right_exts: list[Extension]
    ) -> Passage | None:
        candidates = (
            Passage(
                core.start - left,
                core.stop + right,
                core.source_start - source_left,
                core.source_stop + source_right,
                core.edits + left_edits + right_edits,
            )
            for (left, source_left, left_edits), (
                right,
                source_right,
                right_edits,
            ) in product(left_exts, right_exts)
        )
        long_enough = (
            passage for passage in candidates if passage.length >= rules.min_words
        )
        valid = (
            passage
            for passage in long_enough
            if rules.allows(passage.length, passage.edits)
        )
        return max(valid, key=lambda p: p.length - edit_cost * p.edits, default=None)

    edit_cost = 1 / max(1 - rules.min_similarity, 1e-6)
    xdrop_exts = (
        [extend(*side, edit_cost, MAX_CONSECUTIVE_EDITS * edit_cost)]
        for side in (left_context, right_context)
    )
    return select_best_passage(*xdrop_exts) or select_best_passage(
        find_candidate_extensions(*left_context, rules),
        find_candidate_extensions(*right_context, rules),
    )


def find_candidate_extensions(
    words: list[int], source_words: list[int], rules: PassageRules
) -> list[Extension]:
    """Return the longest prefix alignment for each edit count.

    An alignment must end on a matching word and must not end in a burst of edits.
    """
    max_length = 2 * rules.min_words
    best_by_length = {0: (0, 0)}
    for column, (match_mask, v_pos, v_neg) in enumerate(
        _iter_myers_columns(words[:max_length], source_words[:max_length])
    ):
        while match_mask:
            prefix_mask = (match_mask & -match_mask) - 1
            edits = (
                column
                + (v_pos & prefix_mask).bit_count()
                - (v_neg & prefix_mask).bit_count()
            )
            length = prefix_mask.bit_length() + 1
            match_mask = match_mask & match_mask - 1
            best_by_length[length] = min(
                best_by_length.get(length, (max_length + 1, 0)), (edits, column + 1)
            )
    extensions, best_score = {}, 0
    for length, (edits, source_length) in sorted(best_by_length.items()):
        if edits <= rules.most_edits(max_length):
            best_score = max(best_score, length - 2 * edits)
            if length - 2 * edits >= best_score - MAX_CONSECUTIVE_EDITS:
                extensions[edits] = (length, source_length, edits)
    return list(extensions.values())


def edit_distance(words: Sequence[int], source_words: Sequence[int]) -> int:
    """Return the Levenshtein distance between two word sequences."""
    if words == source_words:
        return 0
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(words, source_words)) if a != b), 0
    )
    words, source_words = words[prefix_length:], source_words[prefix_length:]
    if set(words).isdisjoint(source_words):
        return max(len(words), len(source_words))
    *_, (_, v_pos, v_neg) = _iter_myers_columns(words, source_words)
    return len(source_words) + v_pos.bit_count() - v_neg.bit_count()


def _iter_myers_columns(
    words: Sequence[int], source_words: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the edit distance matrix by column, using Myers' bit-parallel algorithm (1999).

    Each column is three bitmasks. Bit i indicates, respectively, whether word i matches the next
    source word, and whether the vertical delta at row i + 1 is positive or negative.
    """
    word_masks: dict[int, int] = {}
    for i, word in enumerate(words):
        word_masks[word] = word_masks.get(word, 0) | 1 << i
    v_pos = full_mask = (1 << len(words)) - 1
    v_neg = 0
    for source_word in source_words:
        yield (match_mask := word_masks.get(source_word, 0)), v_pos, v_neg
        match_mask |= v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = diag_zero & h_pos & full_mask
    yield 0, v_pos, v_neg


def extend(
    words: Sequence[int], source_words: Sequence[int], edit_cost: float, drop: float
) -> tuple[int, int, int]:
    """Return the best-scoring prefix alignment as (length, source length, edit count).

    The score is the word count minus ``edit_cost`` per edit. Each iteration allows one more edit
    and advances along every diagonal, pruning those more than ``drop`` below the best (X-drop).
    """
    best, best_score = (0, 0, 0), 0.0
    frontier, edits = {0: 0}, 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, pos in frontier.items():
            limit = min(len(words), len(source_words) - diagonal)
            while pos < limit and words[pos] == source_words[pos + diagonal]:
                pos += 1
            score = pos + diagonal / 2 - edit_cost * edits
            if pos > limit or score < best_score - drop:
                continue
            if score > best_score:
                best = (pos, pos + diagonal, edits)
                best_score = score
            for next_diagonal, start in (
                (diagonal - 1, pos + 1),
                (diagonal, pos + 1),
                (diagonal + 1, pos),
            ):
                if next_frontier.get(next_diagonal, -1) < start:
                    next_frontier[next_diagonal] = start
        frontier, edits = next_frontier, edits + 1
    return best


def find_candidate_spans(
    shared_starts: np.ndarray, width: int, bounds: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return disjoint word spans that cover every possible passage and passage source.

    ``shared_starts`` holds the offsets of n-grams of ``width`` words that occur more than once, and
    ``bounds`` holds the text boundaries. Any other n-gram in a passage must contain an edit, and
    each edit affects at most ``width`` n-grams. This gives a lower bound on a passage's shared
    n-grams and an upper bound on its unique ones.
    """
    lengths = range(rules.min_words, 2 * rules.min_words)
    min_shared = max(
        min(n - width + 1 - width * rules.most_edits(n) for n in lengths), 1
    )
    max_unique_rate = width * (1 - rules.min_similarity) + 1e-6
    unique_per_shared = max_unique_rate / (1 - max_unique_rate)
    rows = np.searchsorted(bounds, shared_starts, "right") - 1
    # The score difference between two shared n-grams is the remaining budget of unique n-grams.
    # The score drops at each text boundary by more than either text can recover.
    scores = (unique_per_shared + 1) * (
        np.arange(len(shared_starts)) - 2 * width * rows - bounds[rows + 1]
    )
    scores -= shared_starts + (unique_per_shared + 1) * bounds[rows]
    prefix_min = np.minimum.accumulate(scores)
    thresholds = scores + unique_per_shared * width
    first_idx = np.searchsorted(-prefix_min, -thresholds)
    last_idx = np.flatnonzero(
        np.arange(len(shared_starts)) - first_idx >= min_shared - 1
    )
    first_idx = first_idx[last_idx]
    rows = rows[last_idx]
    thresholds = thresholds[last_idx]
    starts = (
        shared_starts[first_idx] - (thresholds - prefix_min[first_idx]).astype(np.int64)
    ).clip(min=bounds[rows])
    ends = (
        shared_starts[last_idx]
        + width
        + (thresholds - prefix_min[last_idx - min_shared + 1]).astype(np.int64)
    )
    return merge_spans(bounds, starts, ends.clip(max=bounds[rows + 1]))


def passages_through(
    words: np.ndarray, source_words: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check whether each pair of rows shares a passage containing their central seed.

    Returns a boolean mask and the best passage's word counts before and after the seed. Word codes
    start at 2, and 0 is padding. A passage must not end in a burst of edits; otherwise a single
    chance match could extend a short duplicate.
    """
    edit_rate = 1 - rules.min_similarity
    max_edits = rules.most_edits(2 * rules.min_words)
    lengths, slack = np.arange(rules.reach + 1), []
    for side in (slice(rules.reach - 1, None, -1), slice(-rules.reach, None)):
        edits = _prefix_edit_distances(
            words[:, side].T, np.maximum(source_words[:, side], 1).T, max_edits
        ).T
        edits = np.where(edits <= max_edits, edits, np.inf)
        scores = lengths - 2 * edits
        can_end = (
            scores >= np.maximum.accumulate(scores, axis=1) - MAX_CONSECUTIVE_EDITS
        )
        slack.append(np.where(can_end, edit_rate * lengths - edits, -np.inf))
    left_slack, right_slack = slack
    min_right_length = (rules.min_words - rules.seed_words - lengths).clip(min=0)
    total_slack = (
        left_slack
        + np.maximum.accumulate(right_slack[:, ::-1], axis=1)[
            :, rules.reach - min_right_length
        ]
    )
    left_length = total_slack.argmax(axis=1)
    right_length = np.where(
        lengths >= min_right_length[left_length, None], right_slack, -np.inf
    ).argmax(axis=1)
    return (
        total_slack.max(axis=1) + edit_rate * rules.seed_words >= -1e-9,
        left_length,
        right_length,
    )


def _prefix_edit_distances(
    words: np.ndarray, source_words: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return each prefix's minimum edit distance to a source prefix ending in the same word.

    The result is indexed by prefix length and column, and is exact up to ``max_edits``. The
    distance matrices of all columns are filled together, one antidiagonal at a time.
    """
    words = np.ascontiguousarray(words)
    source_words = np.ascontiguousarray(source_words[::-1])
    size = len(words)
    sentinel = np.min_scalar_type(2 * (size + max_edits + 2)).type(max_edits + 1)
    best, prev2, prev, current = np.full((4, size + 2, words.shape[1]), sentinel)
    best[0], prev2[0], prev[:2] = 0, 0, 1
    for antidiag in range(2, 2 * size + 1):
        low = max(1, antidiag - size, (antidiag - max_edits + 1) // 2)
        high = min(antidiag - 1, size, (antidiag + max_edits) // 2) + 1
        prev_rows = slice(low - 1, high - 1)
        mismatch = (
            words[prev_rows]
            != source_words[size - antidiag + low : size - antidiag + high]
        ).view("u1")
        diagonal = prev2[prev_rows]
        gap = np.minimum(prev[prev_rows], prev[low:high])
        np.minimum(best[low:high], diagonal + mismatch * sentinel, out=best[low:high])
        np.minimum(diagonal + mismatch, gap + 1, out=current[low:high])
        current[low - 1] = current[high] = min(antidiag, max_edits + 1)
        if (
            antidiag % 8 == 0
            and min(band[low - 1 : high + 1].min() for band in (prev, current))
            > max_edits
        ):
            break
        prev2, prev, current = prev, current, prev2
    return best[:-1]
