from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import reports
from cohortkit.llm.bin_completion import (
    best_fit_decreasing,
    count_bins,
    pack_by_bin_completion,
    bin_count_lower_bound,
)
from cohortkit.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm import samples
from tests.llm.test_tokens import WORDS, checksum, library


def count_optimal_bins(sizes, capacity):
    @cache
    def count_min_bins(i, loads):
        if i == len(sizes):
            return len(loads)
        options = [
            (*loads[:n], load + sizes[i], *loads[n + 1 :])
            for n, load in enumerate(loads)
        ]
        options = [(*loads, sizes[i]), *(o for o in options if max(o) <= capacity)]
        return min(count_min_bins(i + 1, tuple(sorted(option))) for option in options)

    return count_min_bins(0, ())


def count_best_fit_bins(sizes, capacity):
    free_space = []
    for size in sorted(sizes, reverse=True):
        best_fit = min((space for space in free_space if space >= size), default=None)
        free_space.append(
            capacity - size
            if best_fit is None
            else free_space.pop(free_space.index(best_fit)) - size
        )
    return len(free_space)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=10))
def test_small_packings_are_optimal(sizes):
    counts = np.bincount(np.array(sizes, int), minlength=31)
    packing = pack_by_bin_completion(counts)
    assert Counter(size for pattern, n in packing for size in pattern * n) == Counter(
        sizes
    )
    assert all(sum(pattern) <= 30 for pattern, _ in packing)
    assert (
        bin_count_lower_bound(counts)
        <= count_bins(packing)
        == count_optimal_bins(sizes, 30)
    )
    assert count_bins(best_fit_decreasing(counts)) == count_best_fit_bins(sizes, 30)


def test_search_beats_best_fit_on_billions_of_items(caplog):
    caplog.set_level("INFO", "cohortkit")
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert count_bins(best_fit_decreasing(counts)) == 11 * 10**9
    assert count_bins(pack_by_bin_completion(counts)) == 9 * 10**9
    assert count_bins(pack_by_bin_completion(counts, search_steps=0)) == 11 * 10**9
    assert "2000000000 above the lower bound: the search ran out" in caplog.messages[-1]
    assert count_bins(pack_by_bin_completion(counts, search_steps=None)) == 9 * 10**9
    assert caplog.messages[-1].endswith(" 0 above the lower bound: optimal")


def count_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_report_assigns_every_piece_to_a_sequence(spark, tmp_path):
    sample_rows = samples.read_sample_rows(
        "documents", "doc_id", "text", scale="sf0.001"
    )
    rows = samples.make_edge_case_rows() + [(1000 + i, text) for i, text in sample_rows]
    rows += [(-10, "a " * 2047), (-11, "a " * 2048)]
    expected = []
    for doc_id, text in samples.normalize_rows(rows):
        token_ids = [*library(WORDS)(text), 0]
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), checksum(piece_tokens))
            )
    packed_rows = reports.packed_sequences(
        spark, samples.write_dataset(tmp_path, rows)
    ).collect()
    assert sorted(piece[:5] for piece in packed_rows) == sorted(expected)
    assert count_sequences(packed_rows, 2048) <= count_best_fit_bins(
        [piece[3] for piece in expected], 2048
    )


def test_packs_skewed_lengths_and_assembles_sequences(spark):
    rows = [(i, "a " * (4 if i % 3 else i % 40)) for i in range(600)]
    pieces_df = split_into_pieces(samples.documents(spark, rows), WORDS, 0, capacity=16)
    packed_df = pack_pieces(pieces_df, capacity=16)
    packed_rows = packed_df.collect()
    assert count_sequences(packed_rows, 16) <= count_best_fit_bins(
        [piece.length for piece in packed_rows], 16
    )
    assert sorted(packed_rows) == sorted(
        pack_pieces(pieces_df.coalesce(1), 16).collect()
    )
    tokens = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        tokens[p.sequence_id][4 * p.offset :].startswith(p.token_ids)
        for p in packed_rows
    )


def test_preserves_input_columns_that_collide_with_internal_names(spark):
    colliding_cols = ["rank", "group", "groups", "row", "copies", "shift"]
    base_exprs = ["id AS doc_id", "0 AS piece", "id + 1 AS length", "'stale' AS offset"]
    pieces_df = spark.range(4).selectExpr(
        *base_exprs, *(f"'{name}' AS `{name}`" for name in colliding_cols)
    )
    packed_rows = pack_pieces(pieces_df, capacity=5).collect()
    assert count_sequences(packed_rows, 5) == 2
    assert all(piece[name] == name for piece in packed_rows for name in colliding_cols)


def test_rejects_piece_exceeding_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 17)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df, capacity=16)
