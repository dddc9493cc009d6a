"""Find passages shared by the excerpts in one task: match seeds, chain matches, align chains.

1. Match each seed to its first occurrence. Excerpt pairs whose matches span the minimum passage
   length are chained and aligned, which handles any number of duplicates in linear time.
2. Retry words not yet covered by a passage, using seeds of the minimum passage length.
3. Match each seed that is still uncovered to all its other earlier occurrences, pruning those that
   provably share no passage through it. The remaining matches are chained and aligned as before.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from cohortkit.llm.alignment import (
    Match,
    Passage,
    PassageRules,
    align_chain,
    passages_through,
    find_candidate_spans,
    split_chains_at_gaps,
)
from cohortkit.llm.arrays import (
    TextBuffer,
    WordSpans,
    sizes_to_bounds,
    run_start_mask,
    split_by_size,
    ngram_hashes,
    mix64,
    concat_ranges,
    runs,
    decompress_texts,
    window_minima,
)
from cohortkit.llm.rivals import CandidateIndex, SeedRuns

PASSAGE_COLUMNS = (
    "start",
    "end",
    "words",
    "edits",
    "source_id",
    "source_start",
    "source_end",
)

# Seeds with more earlier occurrences than this use an index to look up candidates.
_SMALL_GROUP_THRESHOLD = 16
_MATCHES_LISTED, _MATCHES_TESTED = 1 << 19, 2048


def find_passages(
    excerpts: pa.Table, is_query: np.ndarray, rules: PassageRules
) -> tuple[pa.Table, np.ndarray]:
    """Return the query excerpts' passages with ``block``, and a mask of excerpts with uncovered seeds.

    Excerpts must be sorted by ``meeting`` and ``doc_id``. Sources are earlier documents in the same
    ``meeting`` group. Passage byte offsets are relative to the block; source byte offsets are
    relative to the source document.
    """
    search = _PassageSearch(excerpts, is_query, rules)
    shingles = search.without_stutter(search.places(rules.seed_words, only_seeds=False))
    search.join_first_holders(shingles, rules.seed_words)
    search.join_first_holders(search.places(rules.min_words), rules.min_words)
    seeds = search.places(rules.seed_words)
    search.join_other_holders(search.without_stutter(seeds))
    passages = np.array(search.found, np.int64).reshape(-1, 1 + len(PASSAGE_COLUMNS))
    uncovered_rows = search.rows[seeds[search.is_open(seeds, rules.seed_words)]]
    return pa.table([*passages.T], ["block", *PASSAGE_COLUMNS]), np.isin(
        np.arange(len(is_query)), uncovered_rows
    )


def _find_diagonal_runs(query: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Merge consecutive position pairs into matches: rows of query start, source start, seed count."""
    keys = np.sort((query - source) << 32 | query)
    run_starts, run_lengths = runs(run_start_mask(keys - np.arange(len(keys))))
    query_starts = keys[run_starts] & 0xFFFFFFFF
    return np.array(
        [query_starts, query_starts - (keys[run_starts] >> 32), run_lengths]
    )


class _PassageSearch:
    """Search state for one task. Positions are word offsets into the concatenated excerpts."""

    def __init__(self, excerpts: pa.Table, is_query: np.ndarray, rules: PassageRules):
        self.rules = rules
        self.texts = TextBuffer.of(decompress_texts(excerpts["text"]))
        self.words = WordSpans.of(self.texts)
        self.about = {
            name: excerpts[name].to_numpy()
            for name in excerpts.column_names
            if name != "text"
        }
        self.ids, self.rows = self.about["doc_id"], self.words.rows().astype(np.int32)
        self.covered = ~is_query[self.rows]
        self.found: list[tuple] = []

        # Chance matches are rare within a ``meeting`` group, so this prunes most stock phrases.
        self.possible = np.ones(len(self.rows), bool)
        width = max(rules.sure_words - 1, 1)
        positions = self.places(width, only_seeds=False)
        first_seen = self._first_holders(positions, width)
        shared_positions = positions[np.bincount(first_seen)[first_seen] > 1]
        starts, ends = find_candidate_spans(
            shared_positions, width, self.words.bounds, rules
        )
        self.possible[:] = False
        self.possible[concat_ranges(starts, ends - starts)] = True

    def places(self, width: int, only_seeds: bool = True) -> np.ndarray:
        """Return starts of ``width``-grams in candidate spans, optionally only the group's seeds."""
        first = 0
        last = np.diff(self.words.bounds) - width
        if only_seeds:
            first = self.about["first_seed"]
            last = last.clip(max=self.about["last_seed"])
        positions = concat_ranges(
            self.words.bounds[:-1] + first, (last - first + 1).clip(min=0)
        )
        return positions[window_minima(self.possible, width)[positions]]

    def without_stutter(self, seeds: np.ndarray) -> np.ndarray:
        """Drop seeds inside repeated-word runs ("la la la") so that runs match only at their ends."""
        is_repeat = np.append(~run_start_mask(self.words.hashes, self.rows), False)
        return seeds[~window_minima(is_repeat, self.rules.seed_words + 1)[seeds]]

    def is_open(self, positions: np.ndarray, width: int) -> np.ndarray:
        return ~window_minima(self.covered, width)[positions]

    def _first_holders(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return the first occurrence of each position's n-gram within its ``meeting`` group."""
        keys = ngram_hashes(self.words.hashes, width)[positions]
        keys += mix64(self.about["meeting"])[self.rows[positions]]
        order = np.argsort(keys)
        run_starts, run_lengths = runs(run_start_mask(keys[order]))
        first_seen = np.empty_like(positions)
        first_seen[order] = np.repeat(
            positions[np.minimum.reduceat(order, run_starts)], run_lengths
        )
        return first_seen

    def _is_later(self, query: np.ndarray, source: np.ndarray) -> np.ndarray:
        return self.ids[self.rows[query]] > self.ids[self.rows[source]]

    def join_first_holders(self, positions: np.ndarray, width: int) -> None:
        first_seen = self._first_holders(positions, width)
        is_query = self.is_open(positions, width) & self._is_later(
            positions, first_seen
        )
        query = positions[is_query]
        source = first_seen[is_query]
        run_starts, run_lengths = runs(
            run_start_mask(
                query - np.arange(len(query)), query - source, self.rows[query]
            )
        )
        self._chain(
            np.array([query[run_starts], source[run_starts], run_lengths]),
            width,
            self.rules.min_words,
        )

    def join_other_holders(self, seeds: np.ndarray) -> None:
        width = self.rules.seed_words
        first_seen = self._first_holders(seeds, width)
        is_query = self.is_open(seeds, width) & self._is_later(seeds, first_seen)
        selected = np.flatnonzero(
            np.isin(first_seen, first_seen[is_query], kind="table")
        )
        selected = selected[np.argsort(first_seen[selected], kind="stable")]
        seeds = seeds[selected]
        first_seen = first_seen[selected]
        is_query = is_query[selected]
        num_earlier = concat_ranges(0, runs(run_start_mask(first_seen))[1])

        num_candidates = np.where(num_earlier <= _SMALL_GROUP_THRESHOLD, num_earlier, 1)
        query_idx = np.flatnonzero(is_query)[np.argsort(seeds[is_query])]
        for start, end in split_by_size(num_candidates[query_idx], _MATCHES_LISTED):
            batch = query_idx[start:end]
            sources = seeds[
                concat_ranges(batch - num_earlier[batch], num_candidates[batch])
            ]
            self._try(
                _find_diagonal_runs(
                    np.repeat(seeds[batch], num_candidates[batch]), sources
                )
            )

        is_query &= (num_earlier > _SMALL_GROUP_THRESHOLD) & self.is_open(seeds, width)
        frequent_idx = np.flatnonzero(
            np.isin(first_seen, first_seen[is_query], kind="table")
        )
        frequent_idx = frequent_idx[np.argsort(seeds[frequent_idx])]
        self._join_crowd(
            seeds[frequent_idx], first_seen[frequent_idx], is_query[frequent_idx]
        )

    def _join_crowd(
        self, seeds: np.ndarray, first_seen: np.ndarray, is_query: np.ndarray
    ) -> None:
        rows, bounds = self.rows[seeds], self.words.bounds
        run_starts, run_lengths = runs(
            run_start_mask(seeds - np.arange(len(seeds)), seeds - first_seen, rows)
        )
        first_seed = seeds[run_starts]
        rows = rows[run_starts]
        shift = (seeds - first_seen)[run_starts]
        seed_runs = SeedRuns(
            first_seed,
            first_seed + run_lengths - 1,
            bounds[rows],
            bounds[rows + 1],
            shift,
        )
        index = CandidateIndex(self.words.hashes, seed_runs, self.rules)
        doc_ids = self.ids[rows]

        def match_overlaps(query: np.ndarray, source: np.ndarray) -> None:
            start = np.maximum(
                (first_seed - shift)[query], (first_seed - shift)[source]
            )
            end = np.minimum(
                (first_seed - shift + run_lengths)[query],
                (first_seed - shift + run_lengths)[source],
            )
            overlaps = np.array(
                [start + shift[query], start + shift[source], end - start]
            )
            self._try(overlaps[:, start < end])

        pending_pairs, num_pairs = [], 0
        for run_idx in np.flatnonzero(np.logical_or.reduceat(is_query, run_starts)):
            candidates = index.rivals(run_idx)
            if len(candidates := candidates[doc_ids[candidates] < doc_ids[run_idx]]):
                pending_pairs.append([np.full(len(candidates), run_idx), candidates])
            if (num_pairs := num_pairs + len(candidates)) >= _MATCHES_LISTED:
                match_overlaps(*np.concatenate(pending_pairs, axis=1))
                pending_pairs, num_pairs = [], 0
        if pending_pairs:
            match_overlaps(*np.concatenate(pending_pairs, axis=1))

    def _try(self, matches: np.ndarray) -> None:
        """Chain matches that could be in a passage, testing more per uncovered seed each round."""
        matches = matches[:, np.argsort(matches[0] << 32 | matches[1])]
        matches = matches[:, self._is_later(*matches[:2])]
        (query, _, seed_counts), min_rank = matches, 0
        ranks = concat_ranges(0, runs(run_start_mask(query))[1])
        while min_rank <= ranks.max(initial=-1):
            cum_uncovered = sizes_to_bounds(~self.covered)
            active = matches[:, (ranks >= min_rank) & (ranks <= 4 * min_rank)]
            active = active[
                :,
                cum_uncovered[active[0] + active[2] - 1 + self.rules.seed_words]
                > cum_uncovered[active[0]],
            ]
            for start in range(0, active.shape[1], _MATCHES_TESTED):
                batch = active[:, start : start + _MATCHES_TESTED]
                is_feasible, *_ = passages_through(
                    *map(self._around, batch[:2]), self.rules
                )
                self._chain(batch[:, is_feasible], self.rules.seed_words, 0)
            min_rank = 4 * min_rank + 1

    def _around(self, seeds: np.ndarray) -> np.ndarray:
        """Return a context window of word hashes centered on each seed, zero-padded past the excerpt."""
        positions = seeds[:, None] + np.arange(self.rules.width) - self.rules.reach
        starts, ends = (self.words.bounds[self.rows[seeds] + n, None] for n in (0, 1))
        hashes = (
            (self.words.hashes.take(positions, mode="clip") >> 32)
            .astype(np.uint32)
            .clip(min=2)
        )
        return hashes * ((positions >= starts) & (positions < ends))

    def _chain(self, matches: np.ndarray, width: int, min_span: int) -> None:
        """Chain and align each pair of excerpts whose matches span at least ``min_span`` words."""
        matches = matches[
            :, np.lexsort((matches[0], self.rows[matches[1]], self.rows[matches[0]]))
        ]
        query, source, seed_counts = matches
        pair_starts, _ = runs(run_start_mask(self.rows[query], self.rows[source]))
        span_ends = np.maximum.reduceat(query + seed_counts - 1 + width, pair_starts)
        for (start, end), span_end in zip(
            pairwise([*pair_starts.tolist(), len(query)]), span_ends.tolist()
        ):
            if (
                span_end - query[start] >= min_span
                and not self.covered[query[start] : span_end].all()
            ):
                self._align(matches[:, start:end].T.tolist(), width, min_span)

    def _align(self, matches: list[list[int]], width: int, min_span: int) -> None:
        rules = self.rules
        rows = self.rows[matches[0][:2]]
        query, source = (
            slice(*self.words.bounds[row : row + 2].tolist()) for row in rows
        )
        size_delta = width - rules.seed_words - 1
        local_matches = (
            (q - query.start, s - source.start, size + size_delta)
            for q, s, size in matches
        )
        seeds = [
            Match(q, q + n, s, s + n, n + rules.seed_words) for q, s, n in local_matches
        ]
        word_hashes = [
            self.words.hashes[excerpt].tolist() for excerpt in (query, source)
        ]
        covered = self.covered[query]
        for chain in split_chains_at_gaps(seeds, rules):
            span_covered = covered[chain[0].first : chain[-1].last + rules.seed_words]
            if len(span_covered) >= min_span and not span_covered.all():
                for passage in align_chain(*word_hashes, chain, rules, min_span):
                    covered[passage.start : passage.stop] = True
                    self._keep(passage, *rows)

    def _keep(self, passage: Passage, row: int, source_row: int) -> None:
        def get_byte_range(
            row: int, start: int, stop: int, offset_col: str
        ) -> tuple[int, int]:
            first_word = self.words.bounds[row]
            byte_shift = self.about[offset_col][row] - self.texts.bounds[row]
            starts = self.words.starts[first_word:]
            ends = self.words.ends[first_word:]
            return starts[start] + byte_shift, ends[stop - 1] + byte_shift

        query_range = get_byte_range(row, passage.start, passage.stop, "start")
        source_range = get_byte_range(
            source_row, passage.source_start, passage.source_stop, "offset"
        )
        stats = (passage.length, passage.edits)
        self.found.append(
            (
                self.about["block"][row],
                *query_range,
                *stats,
                self.ids[source_row],
                *source_range,
            )
        )
