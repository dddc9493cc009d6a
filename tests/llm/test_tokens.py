import os
import random
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import reports
from cohortkit.llm.token_counts import count_tokens
from cohortkit.llm.token_files import Shard, read_token_files, write_token_files
from cohortkit.llm.tokenizing import JsonTokenizer
from tests.llm import samples

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


@cache
def library(name):
    """Return a reference encoder that passes the full text to the tokenizer library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@cache
def word_by_word():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORDS), "rb") as file:
        return JsonTokenizer(file.read())


FRAGMENTS = [*"aAsJIΣé1.,'<| \n\t\x0b\x1c\x85 ̸̌̇", "'ll", "The", "<|endoftext|>"]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference(texts):
    ids, offsets = word_by_word().encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        *map(library(WORDS), texts)
    ]


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = random.Random(2)
    # Long runs have no provable token boundary near a chunk edge, so overlaps must grow repeatedly.
    edge_cases = [
        "a" * 1500 + " b",
        "x" + " " * 900 + "y",
        "=" * 700 + " end",
        "😀é語" * 200,
        "the" * 400,
    ]
    edge_cases += ["".join(rng.choices(FRAGMENTS, k=600)) for _ in range(10)]
    rows = (
        samples.make_edge_case_rows()
        + list(enumerate(edge_cases, start=100))
        + [(100, "ab " * 99)]
    )
    counts = count_tokens(
        samples.documents(spark, rows), name, chunk_bytes=101, overlap_bytes=8
    )
    distinct_rows = set(samples.normalize_rows(rows))
    expected = [
        (i, len(text.encode()), len(library(name)(text))) for i, text in distinct_rows
    ]
    assert samples.collect_sorted_rows(counts) == sorted(expected)


def test_count_report_flags_only_texts_over_token_limit(spark, tmp_path):
    rows = samples.read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    rows += [
        (-1, "1" * 4095),
        (-2, "1" * 4096),
        (-3, samples.make_random_text(random.Random(0), 30_000)),
    ]
    counts = [(i, len(text.encode()), len(library(PIECES)(text))) for i, text in rows]
    assert {4096, 4097} <= {n for *_, n in counts}
    actual = reports.token_counts(spark, samples.write_dataset(tmp_path, rows))
    assert samples.collect_sorted_rows(actual) == sorted(
        (*row, row[2] > 4096) for row in counts
    )


def encode_with_reference(rows, name):
    return [
        (i, [*library(name)(text), 2])
        for i, text in sorted(samples.normalize_rows(rows))
    ]


def test_file_report_round_trip(spark, tmp_path):
    # The last text contains the EOS token ID as an ordinary token.
    rows = [*samples.make_edge_case_rows(), (77, "a #~ b")]
    documents = encode_with_reference(rows, WORDS)
    assert documents[-1][1].count(2) == 2
    starts = accumulate((len(ids) for _, ids in documents), initial=0)
    actual = reports.token_file_contents(spark, samples.write_dataset(tmp_path, rows))
    assert samples.collect_sorted_rows(actual) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(documents, starts)
    ]


def test_shards_return_fixed_length_zero_copy_sequences(spark, tmp_path):
    rows = samples.make_edge_case_rows()
    folder = str(tmp_path / "token files")
    manifest = write_token_files(
        samples.documents(spark, rows), folder, PIECES, 2, 64, 3
    )
    ids, doc_starts, doc_ids = [], [], []
    for entry in manifest.orderBy("first_sequence").collect():
        shard, allocated_bytes = (
            Shard(f"{folder}/{entry.file}"),
            pa.total_allocated_bytes(),
        )
        sequences = [shard[idx] for idx in reversed(range(entry.sequences))][::-1]
        assert (
            pa.total_allocated_bytes() <= allocated_bytes
            and len(shard) == entry.sequences
        )
        assert {len(part) for sequence in sequences for part in sequence[:3]} == {64}
        assert entry.first_token == len(ids)
        for sequence in sequences:
            doc_starts += (
                len(ids) + np.flatnonzero(sequence.document_mask.tolist())
            ).tolist()
            ids += sequence.input_ids[sequence.attention_mask.tolist()].tolist()
            doc_ids += sequence.doc_ids.tolist()
        with open(f"{folder}/{entry.file}", "rb") as file:
            assert (
                len(pa.ipc.open_stream(file.read()[8:]).read_all()) == entry.sequences
            )
    doc_tokens = [part.tolist() for part in np.split(ids, doc_starts[1:])]
    assert list(zip(doc_ids, doc_tokens)) == encode_with_reference(rows, PIECES)


def test_ignores_orphan_file_from_failed_task(spark, tmp_path):
    write_token_files(
        samples.documents(spark, [(1, "one"), (2, None)]), str(tmp_path), WORDS, 70_000
    )
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "shards" / "1-lost.arrow").write_bytes(b"ARROW1")
    eos_bytes = np.array([70_000], "<u4").tobytes()
    token_bytes = np.array(library(WORDS)("one"), "<u4").tobytes()
    assert samples.collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, token_bytes + eos_bytes),
        (2, 2, eos_bytes),
    ]
