import hashlib
import os.path
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import burrows_wheeler, packets, reports
from cohortkit.llm.exact_repeats import find_exact_repeats, remove_exact_repeats
from tests.llm import samples


def brute_force(rows, length):
    """Return the expected (doc_id, byte count, removed spans, remaining bytes) for each row."""
    rows, first_seen, result = (
        sorted((i, text.encode()) for i, text in samples.normalize_rows(rows)),
        {},
        [],
    )
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if first_seen.setdefault(data[pos : pos + length], doc_id) < doc_id:
                mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        result.append(
            (doc_id, len(data), spans, bytes(b for b, m in zip(data, mask) if not m))
        )
    return sorted(result)


def digests(rows):
    return [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force(rows, 50)
    ]


strings = st.lists(
    st.lists(st.sampled_from([1, 2, 256]), max_size=12), min_size=1, max_size=5
)


@settings(deadline=None)
@given(st.lists(strings, min_size=1, max_size=4), st.integers(1, 14))
def test_merged_bwt_matches_full_suffix_sort(shards, depth):
    parts = [
        np.array([s for string in shard for s in (*string, 0)], np.uint16)
        for shard in shards
    ]
    merged, lcp = burrows_wheeler.merge(
        [burrows_wheeler.transform(p) for p in parts], depth
    )

    text = np.concatenate(parts).tolist()
    suffixes = [text[pos : text.index(0, pos)][:depth] for pos in merged.positions]
    assert sorted(merged.positions) == list(range(len(text)))
    assert suffixes == sorted(suffixes)
    assert merged.symbols.tolist() == [text[pos - 1] for pos in merged.positions]
    assert lcp.tolist() == [
        len(os.path.commonprefix(p)) for p in zip([[], *suffixes], suffixes)
    ]


@pytest.mark.parametrize(("length", "crowded"), [(2, 1024), (9, 2), (14, 1024)])
def test_dense_repeats_across_many_blocks(spark, length, crowded):
    rng = random.Random(length)
    rows = [
        (rng.randrange(60), "".join(rng.choices("abé", k=rng.randrange(200))))
        for _ in range(80)
    ]
    result_df = find_exact_repeats(
        samples.documents(spark, rows), length, 1000, crowded
    )
    assert samples.collect_sorted_rows(result_df) == brute_force(rows, length)


def test_multi_hop_key_exchange_finds_same_repeats(spark, monkeypatch):
    monkeypatch.setattr(packets, "MOST_PACKETS", 3)
    rng = random.Random(2)
    lines = [samples.make_random_text(rng, 12) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(lines, k=3))) for i in range(50)]
    result_df = find_exact_repeats(samples.documents(spark, rows), block_bytes=1000)
    assert samples.collect_sorted_rows(result_df) == brute_force(rows, 50)


def test_handles_boilerplate_line_and_long_character_runs(spark):
    rng = random.Random(1)
    line = samples.make_random_text(rng, 14)
    rows = [
        (
            i,
            f"{samples.make_random_text(rng, 9)} {line} {samples.make_random_text(rng, 9)}",
        )
        for i in range(1500)
    ]
    rows += [
        (2000, "a" * 70_000),
        (2001, "a" * 49),
        (2002, "b" + "a" * 9000),
        (2003, "ab" * 4000),
    ]
    result_df = find_exact_repeats(
        samples.documents(spark, rows), 50, 50_000, crowded_documents=64
    )
    assert samples.collect_sorted_rows(result_df) == brute_force(rows, 50)


def test_report_handles_edge_cases_and_min_length_boundary(spark, tmp_path):
    base = samples.make_random_text(
        random.Random(5), 40, samples.vocabulary(9, letters="qrstuv")
    )
    rows = samples.make_edge_case_rows() + [
        (100, base),
        (101, base[:49]),
        (102, base[3:53]),
    ]
    rows += [(103, base[60:85]), (104, base[85:110]), (105, base[:50] + base[100:150])]
    data_dir = samples.write_dataset(tmp_path, rows)
    assert samples.collect_sorted_rows(
        reports.exact_repeats(spark, data_dir)
    ) == digests(rows)


def test_report_matches_brute_force_on_sample(spark):
    report_df = reports.exact_repeats(spark, samples.get_sample_dir())
    assert samples.collect_sorted_rows(report_df) == digests(
        samples.read_sample_rows("documents", "doc_id", "text")
    )


def test_removal_preserves_schema_and_utf8_boundaries(spark):
    shared = "0123456789" * 5
    rows = [
        (1, shared + "é"),
        (2, f"own {shared}è too"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    docs_df = samples.documents(spark, rows)
    cleaned_df = remove_exact_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert samples.collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "n_chars", "kept")
    ) == [
        (1, shared + "é", 51, "kept"),
        (2, "own  too", 8, "kept"),
        (4, None, None, "kept"),
        (5, "", 0, "kept"),
    ]
