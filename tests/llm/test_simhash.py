import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cohortkit.llm import reports
from cohortkit.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import samples


def fingerprint(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in samples.normalize_rows(rows)
    }
    components = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )


def test_report_matches_brute_force_on_sample_and_edge_case_rows(spark, tmp_path):
    rows = samples.make_edge_case_rows() + [
        (50, "Two Words"),
        (51, "two\x0bwords"),
        (52, "TWO WORDS"),
    ]
    rows += [
        (100 + i, text)
        for i, text in samples.read_sample_rows("documents", "doc_id", "text")
    ]
    actual = reports.near_duplicates(spark, samples.write_dataset(tmp_path, rows))
    assert samples.collect_sorted_rows(actual) == brute_force(rows)


@pytest.mark.parametrize(
    ("distance", "limit"), [(1, 256), (2, 256), (2, 12), (3, 40), (4, 256)]
)
def test_finds_all_pairs_when_oversized_buckets_are_split(spark, distance, limit):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = set()
    for bits in [range(64), range(44, 64)] * 60:
        fingerprints.add(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3)))
        )
    rows = list(
        enumerate(np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist())
    )
    actual = find_close_pairs(
        spark.createDataFrame(rows, "id long, fingerprint long"), distance, limit
    )
    assert {tuple(sorted(pair)) for pair in actual.collect()} == {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sorted(fingerprints)), 2)
        if (left ^ right).bit_count() <= distance
    }


def test_keeps_one_document_from_large_duplicate_group(spark):
    rng = random.Random(0)
    text = samples.make_random_text(rng, 40)
    rows = [(i, text) for i in range(5, 3000)] + [
        (3000, samples.make_random_text(rng, 40)),
        (1, None),
        (2, ""),
    ]
    docs = samples.documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 5, 3000]


def test_texts_sharing_doc_id_merge_their_duplicate_groups(spark):
    text_a, text_b = (
        samples.make_random_text(random.Random(seed), 40) for seed in (1, 2)
    )
    docs = samples.documents(
        spark, [(1, text_a), (2, text_b), (3, text_a), (3, text_b)]
    )
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert samples.collect_sorted_rows(groups) == [(1, 1), (2, 1), (3, 1), (3, 1)]
