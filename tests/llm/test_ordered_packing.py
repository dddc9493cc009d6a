import os
import random
import zlib
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import reports
from cohortkit.llm.ordered_packing import (
    CutCosts,
    find_optimal_cuts,
    find_candidate_cuts,
    pack_in_order,
)
from cohortkit.llm.packing import assemble_sequences
from tests.llm import samples

TOKENIZER, END = "word_bpe_49k.json", 2


@pytest.fixture(scope="module")
def encode():
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, END]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 20)), min_size=1, max_size=10)
)
def test_optimal_cuts_have_minimum_cost(segments):
    positions = [0, *np.cumsum([gap for gap, _ in segments])]
    penalties = [0, *(p for _, p in segments)]

    def compute_cost(cuts):
        sizes = [positions[b] - positions[a] for a, b in pairwise(cuts)]
        fits = max(sizes) <= 8
        return (
            sum(8 - size for size in sizes) + sum(penalties[i] for i in cuts)
            if fits
            else 1e9
        )

    interior = range(1, len(segments))
    last = len(segments)
    candidates = (
        [0, *subset, last]
        for size in range(last)
        for subset in combinations(interior, size)
    )
    cuts = find_optimal_cuts(positions, penalties, 8)
    assert (cuts[0], cuts[-1], compute_cost(cuts)) == (
        0,
        last,
        min(map(compute_cost, candidates)),
    )


def test_splits_only_sentences_longer_than_cut_granularity():
    positions, penalties = find_candidate_cuts(
        np.array([0, 13, 14]), np.array([4]), CutCosts(8, 1, 5, grain=4)
    )
    assert list(zip(positions, penalties)) == [
        (0, 0),
        (4, 1),
        (8, 5),
        (12, 5),
        (13, 0),
        (14, 0),
    ]
    with pytest.raises(ValueError, match="grain"):
        CutCosts(capacity=32)


@pytest.mark.parametrize(
    "penalty, expected",
    [
        # Two sequences with one padding token require a cut after the first sentence of document 2.
        (
            11,
            [
                (0, 0, 1, 0, 7, 1),
                (0, 7, 2, 0, 4, 1),
                (1, 0, 2, 4, 4, 0),
                (1, 4, 3, 0, 8, 0),
            ],
        ),
        # Here that cut costs more than a third sequence. Eight-token sequences are not padded.
        (13, [(0, 0, 1, 0, 7, 5), (1, 0, 2, 0, 8, 0), (2, 0, 3, 0, 8, 0)]),
    ],
)
def test_trades_off_padding_against_cut_penalty(spark, penalty, expected):
    rows = [(1, "a b c d e."), (2, "a b c! a b?"), (3, "a b c d e f.")]
    costs = CutCosts(12, between_sentences=penalty, within_sentence=99, grain=12)
    pieces_df = pack_in_order(samples.documents(spark, rows), TOKENIZER, END, costs)
    placements_df = pieces_df.select(
        "sequence_id", "offset", "doc_id", "start", "length", "padding"
    )
    assert samples.collect_sorted_rows(placements_df) == expected


def assert_gapless(pieces, capacity):
    """Assert that sequences are contiguous and within capacity, and return their lengths."""
    lengths = []
    for expected_id, (sequence_id, group) in enumerate(
        groupby(pieces, lambda piece: piece.sequence_id)
    ):
        group = list(group)
        ends = np.cumsum([piece.length for piece in group]).tolist()
        assert sequence_id == expected_id and [piece.offset for piece in group] == [
            0,
            *ends[:-1],
        ]
        lengths.append(ends[-1])
    assert max(lengths) <= capacity
    return lengths


def test_edge_case_rows_round_trip_in_order(spark, encode):
    long_text = samples.make_random_text(random.Random(2), 450_000)
    rows = [
        *samples.make_edge_case_rows(),
        (3, "Another text under a used id."),
        (50, long_text),
    ]
    docs_df = samples.documents(spark, rows)
    costs = CutCosts(capacity=500)
    packed_df = pack_in_order(docs_df, TOKENIZER, END, costs, run_sequences=4)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert_gapless(pieces, 500)

    actual = []
    for piece in pieces:
        if not piece.start:
            actual.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (actual[-1][0], len(actual[-1][2]))
        actual[-1][2].extend(np.frombuffer(piece.token_ids, "<u4").tolist())
    expected = sorted(
        (i, len(ids := encode(text)), ids) for i, text in samples.normalize_rows(rows)
    )
    assert [row[0] for row in actual] == [row[0] for row in expected] and sorted(
        actual
    ) == expected

    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(row.token_ids for row in sequences) == b"".join(
        p.token_ids for p in pieces
    )
    repacked_df = pack_in_order(
        docs_df.coalesce(1), TOKENIZER, END, costs, run_sequences=4
    )
    assert repacked_df.orderBy("sequence_id", "offset").collect() == pieces


def test_empty_input_returns_no_pieces(spark):
    assert pack_in_order(
        samples.documents(spark, []), "piece_bpe_32k.model", END
    ).isEmpty()


def test_packs_sample_with_low_padding_at_sentence_boundaries(spark, encode):
    tokens_by_doc = {
        i: encode(text)
        for i, text in samples.read_sample_rows("documents", "doc_id", "text")
    }
    report_df = reports.ordered_sequences(spark, samples.get_sample_dir())
    pieces = report_df.orderBy("sequence_id", "offset").collect()
    lengths = assert_gapless(pieces, 4096)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 4096 * len(lengths)
    )
    for piece in pieces:
        piece_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(tokens_by_doc[piece.doc_id]),
        )
    tokens_before_cuts = [
        tokens_by_doc[piece.doc_id][piece.start - 1] for piece in pieces if piece.start
    ]
    assert np.isin(tokens_before_cuts, encode(". ! ?")).mean() > 0.95
