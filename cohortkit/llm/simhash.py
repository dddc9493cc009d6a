"""Group near-duplicates using SimHash fingerprints and deletion-variant signatures.

Fingerprints within Hamming distance ``d`` differ by at most one bit in one of ``d // 2 + 1``
segments. Each fingerprint is therefore indexed under every segment with one bit masked out, the
index is self-joined on these signatures, and each candidate pair's distance is verified. Compared
with the plain pigeonhole scheme, there are half as many segments and each is twice as long, which
makes chance collisions far rarer.

Fingerprints are deduplicated before indexing. Instead of being joined, an oversized signature
bucket is split by the same scheme on its unused bits, so no matching pair is lost.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.corpus import (
    lower_ascii,
    text_version,
    select_texts,
    exclude_documents,
)
from cohortkit.operators.components import connected_components
from cohortkit.operators.joins import salted_join
from cohortkit.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# A signature bucket with more fingerprints than this is split further.
BUCKET_LIMIT = 256

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SIGNATURE_KEY = ["compared", "value"]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for each distinct id and text.

    A-Z are lower-cased, and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 (seed 42) of over half the shingles, duplicates included. A text shorter than a shingle
    counts as one shingle. A text that is null or has no words gets the fingerprint zero.
    """
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(_WORD_PATTERN), 0)
    tokenized = select_texts(docs, version=text_version()).select(
        "doc_id", "version", words.alias("words")
    )
    num_shingles = F.greatest(F.size("words") - (shingle_words - 1), F.lit(1))
    word_cols = [f"word{i}" for i in range(shingle_words)]
    shifted = (
        F.slice("words", i + 1, num_shingles).alias(name)
        for i, name in enumerate(word_cols)
    )
    shingles = tokenized.select(
        "doc_id", "version", F.inline_outer(F.arrays_zip(*shifted))
    )
    shingle_hash = F.when(F.col(word_cols[0]).isNull(), 0).otherwise(
        F.xxhash64(F.concat_ws(" ", *word_cols))
    )

    # Each sum packs two counters: bit b in its lower half, and bit b + 32 in its upper half.
    sums = [
        f"sum(shiftrightunsigned(hash, {b}) & {2**32 + 1}) AS votes{b}"
        for b in range(32)
    ]
    votes = [f"(votes{b} & {2**32 - 1})" for b in range(32)]
    votes += [f"shiftright(votes{b}, 32)" for b in range(32)]
    bits = [
        f"if(2 * {v} > shingles, shiftleft(1L, {b}), 0L)" for b, v in enumerate(votes)
    ]
    return (
        shingles.withColumn("hash", shingle_hash)
        .groupBy("doc_id", "version")
        .agg(F.count("*").alias("shingles"), *map(F.expr, sums))
        .select("doc_id", F.expr(" | ".join(bits)).alias("fingerprint"))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return :func:`compute_fingerprints` rows with ``component_id``, their component's minimum id.

    Fingerprints within Hamming distance ``max_distance`` are connected, including the zero
    fingerprint. Different texts with the same id are also treated as connected.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("count")
        )
    )
    exact_matches = salted_join(
        fingerprints,
        distinct_fingerprints.drop("count"),
        ["fingerprint"],
        sizes=distinct_fingerprints,
    )
    edges = find_close_pairs(distinct_fingerprints, max_distance).union(
        exact_matches.select("doc_id", "id")
    )
    components = connected_components(edges, "id", "other_id").withColumnRenamed(
        "node", "doc_id"
    )
    return fingerprints.join(components, "doc_id", "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep all rows of the lowest-id document in each group, preserving the input columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def find_close_pairs(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``id`` and ``other_id`` of fingerprints within ``max_distance``; pairs may repeat."""
    num_segments = max_distance // 2 + 1
    empty_mask = F.lit(0).cast("bigint")
    pending = distinct_fingerprints.select(
        "fingerprint",
        empty_mask.alias("compared"),
        empty_mask.alias("spent"),
        empty_mask.alias("differing"),
    )
    used_masks, pairs = {0}, []
    while True:
        variants = {
            used_mask: _wildcard_masks(used_mask, num_segments)
            for used_mask in used_masks
        }
        used_masks = {
            used_mask
            for mask_tuples in variants.values()
            for _, used_mask, _ in mask_tuples
        }
        index = _index(pending, variants)
        # With fewer unused bits than segments, buckets cannot be split further.
        if min(64 - used_mask.bit_count() for used_mask in used_masks) < num_segments:
            break
        bucket_sizes = index.groupBy(*_SIGNATURE_KEY).count()
        hot_buckets = materialize(bucket_sizes.filter(F.col("count") > bucket_limit))
        if hot_buckets.isEmpty():
            break
        hot_keys = hot_buckets.drop("count")
        unskewed_index = salted_join(
            index, hot_keys, _SIGNATURE_KEY, "left_anti", hot_buckets
        )
        pairs.append(_verify_candidate_pairs(unskewed_index, max_distance))
        pending = materialize(
            salted_join(index, hot_keys, _SIGNATURE_KEY, "left_semi", hot_buckets)
        )

    others = distinct_fingerprints.select(
        F.col("fingerprint").alias("other"), F.col("id").alias("other_id")
    )
    return (
        reduce(DataFrame.union, pairs, _verify_candidate_pairs(index, max_distance))
        .join(distinct_fingerprints, "fingerprint")
        .join(others, "other")
        .select("id", "other_id")
    )


def _wildcard_masks(used_mask: int, num_segments: int) -> list[tuple[int, int, int]]:
    """Return ``(compared, spent, differing)`` masks for each one-wildcard variant of the unused bits.

    Identical segments would match under every wildcard. To accept them only under the first,
    every other variant requires its wildcard bit to differ.
    """
    unused_bits = [1 << bit for bit in range(64) if not used_mask >> bit & 1]
    variants = []
    for i in range(num_segments):
        bits = unused_bits[
            i
            * len(unused_bits)
            // num_segments : (i + 1)
            * len(unused_bits)
            // num_segments
        ]
        segment_mask = sum(bits)
        variants += [
            (segment_mask ^ bit, used_mask | segment_mask, bit * (bit != bits[0]))
            for bit in bits
        ]
    return variants


def _index(df: DataFrame, variants: dict[int, list[tuple[int, int, int]]]) -> DataFrame:
    """Explode each row by the variants of its unused bits, adding the compared bits as ``value``."""

    def format_literal(mask: int) -> str:
        return f"{mask - (mask >> 63 << 64)}L"

    def format_structs(mask_tuples: list[tuple[int, int, int]]) -> str:
        return ", ".join(
            f"struct({', '.join(map(format_literal, masks))})" for masks in mask_tuples
        )

    cases = (
        f"WHEN {format_literal(used_mask)} THEN array({format_structs(v)})"
        for used_mask, v in variants.items()
    )
    exploded_masks = F.inline(F.expr(f"CASE spent {' '.join(cases)} END"))
    return df.select(
        "*", exploded_masks.alias("more", "now_spent", "wildcard")
    ).selectExpr(
        "fingerprint",
        "compared | more AS compared",
        "fingerprint & (compared | more) AS value",
        "now_spent AS spent",
        "differing | wildcard AS differing",
    )


def _verify_candidate_pairs(index: DataFrame, max_distance: int) -> DataFrame:
    """Return the fingerprint pairs that share a signature and are within ``max_distance``."""
    index = index.select(*_SIGNATURE_KEY, "fingerprint", "differing")
    left = F.col("own.fingerprint")
    right = F.col("twin.fingerprint")
    differing_bits = left.bitwiseXOR(right)
    # Both sides use the same columns, so they share one shuffle. The index is never small.
    return (
        index.alias("own")
        .join(index.alias("twin").hint("merge"), _SIGNATURE_KEY)
        .filter(
            differing_bits.bitwiseAND(F.col("own.differing")) == F.col("twin.differing")
        )
        .filter((left < right) & (F.bit_count(differing_bits) <= max_distance))
        .select(left, right.alias("other"))
    )
