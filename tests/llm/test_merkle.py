import hashlib
import random
import shutil
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.merkle import Manifest, root_from_proof, write_manifest
from tests.llm import samples


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def build_full_tree(nodes):
    """Build every level of a Merkle tree and return the root and each leaf's sibling hashes."""
    siblings = [[] for _ in nodes]
    for level in range((len(nodes) - 1).bit_length()):
        for i, proof in enumerate(siblings):
            proof += nodes[i >> level ^ 1 :][:1]
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def nulls_first(value):
    return (value is not None, value.encode() if isinstance(value, str) else value)


def compute_reference_proofs(rows):
    """Return (row, leaf hash, shard root, root, sibling hashes) for each row."""
    rows = sorted(
        rows, key=lambda r: (*map(nulls_first, (r["lang"], r["doc_id"])), hash_leaf(r))
    )
    shards = [list(group) for _, group in groupby(rows, lambda row: row["lang"])]
    trees = [build_full_tree([hash_leaf(row) for row in shard]) for shard in shards]
    root, shard_proofs = build_full_tree([subroot for subroot, _ in trees])
    return [
        (row, hash_leaf(row), subroot, root, leaf_proof + shard_proof)
        for shard, (subroot, leaf_proofs), shard_proof in zip(
            shards, trees, shard_proofs
        )
        for row, leaf_proof in zip(shard, leaf_proofs)
    ]


def make_skewed_shard_rows():
    rng = random.Random(11)
    languages = ["en"] * 12 + ["de"] * 4 + [None, "", "é", "￿", "😀"]
    rows = [
        (*r, rng.choice(languages), rng.choice(["-", None]))
        for r in samples.make_edge_case_rows()
    ]
    rows += [
        (doc_id, samples.make_random_text(rng, 3), "en", "web")
        for doc_id in range(100, 145)
    ]
    return [
        *rows,
        rows[5],
        (7, "another text under a used id", "en"),
        (999, "alone", "fi"),
    ]


def collect_proofs(manifest, leaves_df):
    computed_root = root_from_proof(F.col("leaf"), F.col("proof")).alias("folded")
    proof_rows = manifest.with_proofs(leaves_df).select("*", computed_root).collect()
    assert all(row.folded == manifest.root for row in proof_rows)
    return sorted(
        (row.leaf, row.subroot, row.root, [a + b for a, b in row.proof if a + b])
        for row in proof_rows
    )


@pytest.mark.parametrize("stride", [2, 8])
def test_proofs_match_full_reference_tree(spark, tmp_path, stride):
    rows = make_skewed_shard_rows()
    write_manifest(samples.documents(spark, rows), str(tmp_path), stride=stride)
    manifest = Manifest.open(spark, str(tmp_path))
    expected = compute_reference_proofs(samples.make_documents_table(rows).to_pylist())
    assert collect_proofs(manifest, manifest.leaves()) == sorted(
        proof[1:] for proof in expected
    )
    subset_df = (
        manifest.leaves()
        .filter("doc_id IN (144, 999)")
        .withColumn("hash", F.lit("carried"))
    )
    expected_subset = sorted(
        proof[1:] for proof in expected if proof[0]["doc_id"] in (144, 999)
    )
    assert collect_proofs(manifest, subset_df) == expected_subset
    n_internal_nodes = sum(
        manifest.tier(n + 1).count() for n in range(manifest.root_tier)
    )
    assert n_internal_nodes < len(rows) * 1.5 / stride


def test_changed_and_added_rows_fail_verification(spark, tmp_path):
    rows = [
        (1, "one", "en"),
        (2, None, "en"),
        (2, None, "en"),
        (3, "x" * 5_000_000, None),
    ]
    manifest = write_manifest(samples.documents(spark, rows), str(tmp_path))
    modified_df = samples.documents(
        spark, [*rows[1:], (1, "One", "en"), (2, "", "en"), (4, "new", "en")]
    )
    expected = [(1, False), (2, False), (2, True), (2, True), (3, True), (4, False)]
    assert samples.collect_sorted_rows(manifest.verify(modified_df)) == expected


def test_differences_reports_missing_changed_and_extra_rows(spark, tmp_path):
    rows = [
        (1, "one", "en"),
        (2, None, "en"),
        (2, None, "en"),
        (3, "3", None),
        (None, "", "en"),
    ]
    manifest = write_manifest(samples.documents(spark, rows), str(tmp_path))
    assert manifest.differences(samples.documents(spark, rows[::-1])).isEmpty()
    modified_df = samples.documents(
        spark, [(1, "One", "en"), rows[1], rows[4], rows[4]]
    )
    differences = (
        manifest.differences(modified_df)
        .orderBy("doc_id", "listed")
        .drop("leaf")
        .collect()
    )
    assert differences == [(None, 1, 2), (1, 0, 1), (1, 1, 0), (2, 2, 1), (3, 1, 0)]


def test_detects_subtrees_with_corrupted_or_missing_nodes(spark, tmp_path):
    docs_df = samples.documents(
        spark, [(n, "text", "en" if n < 20 else "de") for n in range(23)]
    )
    manifest = write_manifest(docs_df, str(tmp_path / "sound"), stride=2)
    assert manifest.damage().isEmpty()
    assert replace(manifest, root=sha("another")).damage().collect() == [(3, "root", 0)]

    # Corrupt a copy of the manifest: alter one leaf and drop an entire four-leaf subtree.
    corrupted_dir = tmp_path / "damaged"
    shutil.copytree(
        tmp_path / "sound", corrupted_dir, ignore=shutil.ignore_patterns("tier-00")
    )
    altered_hash = F.when(F.col("doc_id") == 5, sha("altered")).otherwise(F.col("hash"))
    leaves_df = (
        manifest.tier(0)
        .withColumn("hash", altered_hash)
        .filter("doc_id NOT BETWEEN 12 AND 15")
    )
    leaves_df.write.parquet(str(corrupted_dir / "tier-00"))
    result_df = Manifest.open(spark, str(corrupted_dir)).damage()
    assert samples.collect_sorted_rows(result_df) == [(0, "=en", 1), (0, "=en", 3)]


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, tmp_path):
    single = write_manifest(
        samples.documents(spark, [(None, None)]), str(tmp_path / "one")
    )
    assert collect_proofs(single, single.leaves()) == [(sha("---1:0-"),) * 3 + ([],)]
    empty = write_manifest(samples.documents(spark, []), str(tmp_path / "empty"))
    assert empty.root is None and collect_proofs(empty, empty.leaves()) == []
    assert single.damage().isEmpty() and empty.damage().isEmpty()
    with pytest.raises(ValueError, match="stride"):
        write_manifest(samples.documents(spark, []), str(tmp_path / "unused"), stride=0)
