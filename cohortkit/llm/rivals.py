"""Candidate filtering for passage alignment among the many texts that contain a common line.

Word positions are normalized by the seeds the texts share. An edit destroys at most one unigram or
two bigrams of a passage, and shifts the rest by at most one position. If every possible passage
has more *rare* n-grams than its edits can destroy, a source must contain some of them at about the
same position. Only those texts are aligned; common words are assumed to match. The filter has no
false negatives, and its cost scales with the number of shared rare words, not the number of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cohortkit.llm.alignment import PassageRules
from cohortkit.llm.arrays import run_start_mask, ngram_hashes, concat_ranges, runs

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SeedRuns:
    """Runs of seeds from word ``first`` to ``last``, in texts from word ``begin`` to ``end``.

    A word's position minus its run's ``shift`` is the same in all texts that contain a seed.
    """

    first: np.ndarray
    last: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    shift: np.ndarray


class CandidateIndex:
    """Lazily built inverted indexes of the unigrams and bigrams around a set of seed runs."""

    def __init__(self, words: np.ndarray, seed_runs: SeedRuns, rules: PassageRules):
        self._words = words
        self._stretches = seed_runs
        self._rules = rules
        self._indexes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def rivals(self, run_id: int) -> np.ndarray:
        """Return the sorted ids of all seed runs that may share a passage with the given run.

        The result may include false positives. Bigrams are more selective, so unigrams are used
        only for passages too short to guarantee a surviving rare bigram.
        """
        matches, min_length = [], self._rules.min_words
        while (
            bigram_matches := self._sharing(run_id, 2, min_length, self._rules.width)
        ) is None:
            max_length = min_length + min_length // 6
            if (
                unigram_matches := self._sharing(run_id, 1, min_length, max_length)
            ) is None:
                return np.arange(len(self._stretches.first))
            matches.append(unigram_matches)
            min_length = max_length + 1
        candidates = np.sort(np.concatenate([*matches, bigram_matches]))
        return candidates[run_start_mask(candidates)]

    def _around(
        self, run_id: int | slice, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word range of passages up to ``max_length`` that contain a seed of the run."""
        seed_runs = self._stretches
        begin = np.maximum(
            seed_runs.begin[run_id],
            seed_runs.first[run_id] + self._rules.seed_words - max_length,
        )
        return begin, np.minimum(
            seed_runs.end[run_id], seed_runs.last[run_id] + max_length
        )

    def _index(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-word (hash, position) keys, the sorted shifted keys, and their run ids."""
        if ngram_size not in self._indexes:
            rules = self._rules
            hashes = ngram_hashes(self._words, ngram_size).view(np.int64)
            keys = (hashes >> 32 << 32) + np.arange(len(hashes)) + 2 * rules.width
            begins, ends = self._around(slice(None), rules.reach + rules.seed_words)
            ngram_counts = ends - begins - ngram_size + 1
            run_ids = np.repeat(
                np.arange(len(ngram_counts), dtype=np.int32), ngram_counts
            )
            shifted_keys = (
                keys[concat_ranges(begins, ngram_counts)]
                - self._stretches.shift[run_ids]
            )
            order = np.argsort(shifted_keys)
            self._indexes[ngram_size] = keys, shifted_keys[order], run_ids[order]
        return self._indexes[ngram_size]

    def _sharing(
        self, run_id: int, ngram_size: int, min_length: int, max_length: int
    ) -> np.ndarray | None:
        """Return the runs that share enough rare n-grams for passages in the given length range.

        Return None if such a passage could match without sharing any rare n-gram.
        """
        rules, seed_runs = self._rules, self._stretches
        begin, end = self._around(
            run_id, min(max_length, rules.reach + rules.seed_words)
        )
        if min(end - begin, max_length) < min_length:
            return np.zeros(0, np.int64)
        keys, index, run_ids = self._index(ngram_size)
        probes = keys[begin : end - ngram_size + 1] - seed_runs.shift[run_id]
        max_edits = rules.most_edits(max_length)
        lows, highs = np.searchsorted(
            index, probes[:, None] + [-max_edits, max_edits + 1]
        ).T
        freqs = highs - lows

        cutoff = 4
        max_cutoff = freqs[min(seed_runs.first[run_id] - begin, len(freqs) - 1)] // 2
        edit_rate = 1 - rules.min_similarity
        while (
            _min_shared_rare_ngrams(
                freqs <= min(cutoff, max_cutoff), ngram_size, min_length, edit_rate
            )
            is None
        ):
            if cutoff >= max_cutoff:
                return None
            cutoff *= 4
        # Include more n-grams than strictly needed so that a single chance match is not enough.
        is_rare = freqs <= min(4 * cutoff, max_cutoff)
        min_shared = _min_shared_rare_ngrams(is_rare, ngram_size, min_length, edit_rate)
        hit_run_ids = run_ids[concat_ranges(lows[is_rare], freqs[is_rare])].astype(
            np.int64
        )
        hits = np.sort(
            hit_run_ids << 32 | np.repeat(min_shared[is_rare], freqs[is_rare])
        )
        # A passage that requires k shared n-grams has k hits, each with a threshold of at most k.
        hit_ranks = concat_ranges(1, runs(run_start_mask(hits >> 32))[1])
        return hits[hit_ranks >= hits & 0xFFFFFFFF] >> 32


def _min_shared_rare_ngrams(
    is_rare: np.ndarray, ngram_size: int, min_length: int, edit_rate: float
) -> np.ndarray | None:
    """For each n-gram, return the minimum number of rare n-grams a passage covering it retains.

    Return None if some passage could lose all of its rare n-grams.
    """
    span = max(min_length - ngram_size + 1, 1)
    slack = ngram_size * edit_rate * (ngram_size - 1) + _ROUNDING_TOLERANCE
    cumulative_surplus = np.append(0, np.cumsum(is_rare - ngram_size * edit_rate))
    starts = cumulative_surplus[:-span]
    ends = cumulative_surplus[span:] - slack
    # A passage's first and last words are never edited, so a rare word there must always match.
    unconstrained = ~is_rare | (ngram_size > 1)
    unconstrained_starts = np.maximum.accumulate(
        np.where(unconstrained[: len(starts)], starts, -np.inf)
    )
    if ((ends <= unconstrained_starts) & unconstrained[span - 1 :]).any():
        return None
    min_by_end = np.minimum.accumulate((ends - np.maximum.accumulate(starts))[::-1])[
        ::-1
    ]
    min_by_start = np.minimum.accumulate(
        np.minimum.accumulate(ends[::-1])[::-1] - starts
    )
    positions = np.arange(len(is_rare))
    min_shared = np.maximum(
        min_by_end.take(positions + 1 - span, mode="clip"),
        min_by_start.take(positions, mode="clip"),
    )
    return np.ceil(min_shared).astype(np.int64).clip(min=1)
