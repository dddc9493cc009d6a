"""A Merkle manifest: one root hash for a corpus, and a short inclusion proof for every document.

Each shard (by default a language) has a binary tree over its documents, ordered by id. A top-level
tree combines the shards' *subroots* into the root. A parent is the SHA-256 of its children's hex
digests, even when a level ends in a single child.

Only every ``stride``-th level is stored, as a *tier*. Consecutive tiers are linked by aligned
subtrees of at most ``2 ** stride`` stored nodes. Proofs recompute the inner levels of those subtrees
and keep only the siblings. No aggregation group exceeds one subtree, regardless of shard size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.llm.corpus import quoted_col
from cohortkit.operators.joins import salted_join, union_by_name
from cohortkit.operators.order_statistics import with_running_totals
from cohortkit.operators.ranking import first_per_key
from cohortkit.sources.location import Location
from cohortkit.sources.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STRIDE = 8
_MAX_STRIDE = 14
_SUBTREE_KEY = ["tree", "subtree"]


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields with SHA-256, encoding each as ``<bytes>:<value>``, or ``-`` if null."""

    def encode_field(value: Column) -> Column:
        size = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(size, F.lit(":"), value), F.lit("-"))

    return F.sha2(
        F.concat(*(encode_field(quoted_col(name).cast("string")) for name in fields)),
        256,
    )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and the sibling hashes in its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. Tier 0 holds the leaves, and tier ``subroot_tier`` the subroots."""

    folder: Location
    fields: Sequence[str]
    stride: int
    subroot_tier: int
    root_tier: int
    root: str | None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        location = Location(spark, folder)
        return cls(location, **json.loads((location / "manifest.json").read_text()))

    def tier(self, tier_index: int) -> DataFrame:
        """Read a tier's nodes: ``hash``, and ``index`` among the ``width`` nodes of a ``tree``."""
        return self.folder.spark.read.parquet(_tier_path(self.folder, tier_index))

    def leaves(self) -> DataFrame:
        """Return each document's ``doc_id``, ``leaf`` hash and ``address`` in the manifest."""
        address = F.struct("tree", "index")
        return self.tier(0).select(
            "doc_id", *alias_columns(leaf=F.col("hash"), address=address)
        )

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to rows of :meth:`leaves`, keeping other columns.

        A proof has one step per level, with the sibling hash ``before`` or ``after`` the node and an
        empty string where there is none. Only subtrees above the given leaves are recomputed.
        """
        requested = leaves.select("address.*", F.struct("*").alias("row"))
        nodes_by_tier = [requested]
        for tier_index in range(1, self.root_tier + 1):
            subtree_keys = (
                self._by_subtree(nodes_by_tier[-1])
                .select(F.struct(*_SUBTREE_KEY).alias("row"))
                .distinct()
            )
            nodes = self.tier(tier_index).withColumnRenamed("below", "row")
            nodes_by_tier.append(
                materialize(nodes.join(subtree_keys, "row", "left_semi"))
            )

        empty_proof = F.array().cast("array<struct<before: string, after: string>>")
        proofs = nodes_by_tier.pop().select(
            "row", *alias_columns(subroot=F.col("hash"), proof=empty_proof)
        )
        for tier_index, nodes in reversed(list(enumerate(nodes_by_tier))):
            subroot_column = "hash" if tier_index == self.subroot_tier else "subroot"
            parent_proofs = proofs.select("row.*", "subroot", "proof")
            proofs = self._with_siblings(tier_index, nodes, parent_proofs).select(
                "row", F.col(subroot_column).alias("subroot"), "proof"
            )
        passthrough_columns = leaves.drop("subroot", "root", "proof").columns
        root = F.lit(self.root).cast("string").alias("root")
        return proofs.select(
            *(F.col("row")[name].alias(name) for name in passthrough_columns),
            "subroot",
            root,
            "proof",
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Check each row's inclusion proof against the root; return ``doc_id`` and ``verified``.

        Modified or added rows fail, as do rows whose stored sibling hashes were altered.
        """
        input_leaves = materialize(
            docs.select("doc_id", leaf_hash(self.fields).alias("leaf"))
        )
        stored_leaves = first_per_key(self.leaves(), ["leaf"], ["address"])
        proofs = self.with_proofs(
            stored_leaves.join(
                input_leaves.select("leaf").distinct(), "leaf", "left_semi"
            )
        )
        matches_root = root_from_proof(F.col("leaf"), F.col("proof")) == F.col("root")
        numbered = input_leaves.withColumn("number", F.monotonically_increasing_id())
        leaf_results = proofs.select("leaf", matches_root.alias("folds"))
        joined = salted_join(numbered, leaf_results, ["leaf"], "left")
        return joined.select(
            "doc_id", F.coalesce("folds", F.lit(False)).alias("verified")
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Diff a corpus against the manifest; the result is empty if they match exactly.

        Inclusion proofs cannot detect missing or duplicated rows. This returns ``doc_id`` and
        ``leaf`` wherever the ``listed`` and ``found`` counts differ, so a modified document appears
        twice. It trusts the stored leaves; use :meth:`damage` to check their integrity.
        """
        sides = {
            "listed": self.leaves().drop("address"),
            "found": docs.select("doc_id", leaf_hash(self.fields).alias("leaf")),
        }
        combined = union_by_name(
            df.withColumn(side, F.lit(True)) for side, df in sides.items()
        )
        counts = combined.groupBy("doc_id", "leaf").agg(
            *(F.count(side).alias(side) for side in sides)
        )
        return counts.filter(F.col("listed") != F.col("found"))

    def damage(self) -> DataFrame:
        """Return ``tier``, ``tree`` and ``subtree`` for each corrupt subtree.

        Every subtree's root is recomputed once and compared with the hash stored in the next tier,
        so an empty result means all stored leaves are consistent with the root.
        """

        def find_mismatches(tier_index: int) -> DataFrame:
            recomputed = _build_next_tier(self.tier(tier_index), self.stride).select(
                "below", "hash"
            )
            stored = self.tier(tier_index + 1).select(
                "below", F.col("hash").alias("stored")
            )
            if tier_index + 1 == self.root_tier:
                stored = stored.withColumn("stored", F.lit(self.root))
            joined = recomputed.join(stored, "below", "full")
            mismatches = joined.filter(~F.col("hash").eqNullSafe(F.col("stored")))
            return mismatches.select(F.lit(tier_index).alias("tier"), "below.*")

        return union_by_name(map(find_mismatches, range(self.root_tier)))

    def _by_subtree(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("subtree", F.shiftright("index", self.stride))

    def _with_siblings(
        self, tier_index: int, nodes: DataFrame, parent_proofs: DataFrame
    ) -> DataFrame:
        """Prepend each node's sibling path within its subtree to the subtree root's proof."""
        subtrees = _group_subtrees(self.tier(tier_index), self.stride).join(
            parent_proofs, _SUBTREE_KEY
        )
        recomputed = subtrees.withColumn("levels", _subtree_levels(self.stride)).drop(
            "nodes"
        )

        def build_proof_step(level: int) -> Column:
            position = F.shiftright(F.col("index") % (1 << self.stride), level).cast(
                "int"
            )
            sibling = F.get(F.get("levels", level), position.bitwiseXOR(1))
            sides = {"before": position % 2 == 1, "after": position % 2 == 0}
            return F.struct(
                *(
                    F.coalesce(F.when(condition, sibling), F.lit("")).alias(side)
                    for side, condition in sides.items()
                )
            )

        steps = F.slice(
            F.array(*map(build_proof_step, range(self.stride))), 1, F.size("levels") - 1
        )
        # Avoid a broadcast join: recomputed subtrees are larger than their stored size suggests.
        joined = self._by_subtree(nodes).join(recomputed.hint("merge"), _SUBTREE_KEY)
        return joined.withColumn("proof", F.concat(steps, "proof"))


def write_manifest(
    docs: DataFrame,
    folder: str,
    shard_column: str = "lang",
    fields: Sequence[str] = LEAF_FIELDS,
    stride: int = STRIDE,
) -> Manifest:
    """Write the documents' manifest to a new folder accessible to all executors.

    Every row becomes a leaf, including duplicates and rows with a null id. Null ids and shards sort
    first, and rows sharing an id are ordered by leaf hash. A shard's only leaf is its subroot, and a
    sole subroot is the root. An empty table has no root. Hashes are independent of ``stride`` and
    partitioning. The folder is only a valid manifest once the write completes.
    """
    if not 1 <= stride <= _MAX_STRIDE:
        raise ValueError(f"stride must lie from 1 to {_MAX_STRIDE}, not {stride}")
    location = Location(docs.sparkSession, folder)
    tiers = []

    def write_tier(nodes: DataFrame) -> None:
        path = _tier_path(location, len(tiers))
        nodes.write.parquet(path)
        tiers.append(docs.sparkSession.read.schema(nodes.schema).parquet(path))

    def build_trees(base_nodes: DataFrame, order_by: list[str]) -> DataFrame:
        """Write tiers until each tree's top tier fits in one subtree, then return the roots."""
        ranked = with_running_totals(base_nodes, ["tree"], order_by, index=F.lit(1))
        ranked = ranked.withColumnRenamed("index_total", "width")
        write_tier(ranked.withColumn("index", F.col("index") - 1))
        max_width = tiers[-1].agg(F.max("width")).first()[0] or 1
        for _ in range(((max_width - 1).bit_length() - 1) // stride):
            write_tier(_build_next_tier(tiers[-1], stride))
        return _build_next_tier(tiers[-1], stride)

    # The prefix preserves shard order and distinguishes a null shard from an empty string.
    tree = F.coalesce(
        F.concat(F.lit("="), quoted_col(shard_column).cast("string")), F.lit("")
    )
    leaves = materialize(
        docs.select("doc_id", *alias_columns(tree=tree, hash=leaf_hash(fields)))
    )
    subroots = build_trees(leaves, ["doc_id", "hash"]).select("hash", "below")
    subroot_tier = len(tiers)
    write_tier(build_trees(subroots.withColumn("tree", F.lit("root")), ["below.tree"]))

    root_row = tiers[-1].first()
    metadata = {
        "fields": list(fields),
        "stride": stride,
        "subroot_tier": subroot_tier,
        "root_tier": len(tiers) - 1,
        "root": root_row and root_row.hash,
    }
    (location / "manifest.json").create_text(json.dumps(metadata))
    return Manifest(location, **metadata)


def _tier_path(folder: Location, tier_index: int) -> str:
    return (folder / f"tier-{tier_index:02d}").path


def _group_subtrees(nodes: DataFrame, stride: int) -> DataFrame:
    """Return one row per aligned subtree, with its stored ``nodes`` in index order."""
    ordered_hashes = F.sort_array(F.collect_list(F.struct("index", "hash")))["hash"]
    subtree = F.shiftright("index", stride).alias("subtree")
    return nodes.groupBy("tree", subtree).agg(
        *alias_columns(nodes=ordered_hashes, tree_width=F.max("width"))
    )


def _subtree_levels(stride: int) -> Column:
    """Compute a subtree's levels from its stored nodes up, stopping early at the tree's root."""

    def compute_parents(nodes: Column) -> Column:
        pair_starts = F.sequence(F.lit(1), F.size(nodes), F.lit(2))
        return F.transform(
            pair_starts,
            lambda start: F.sha2(F.array_join(F.slice(nodes, start, 2), ""), 256),
        )

    height = sum(
        (F.col("tree_width") > 1 << level).cast("int") for level in range(stride)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), height),
        F.array("nodes").cast("array<array<string>>"),
        lambda levels, _: F.array_append(
            levels, compute_parents(F.element_at(levels, -1))
        ),
    )


def _build_next_tier(nodes: DataFrame, stride: int) -> DataFrame:
    """Build the next tier from the subtree roots, storing each subtree's key in ``below``."""
    return _group_subtrees(nodes, stride).select(
        "tree",
        *alias_columns(
            index=F.col("subtree"),
            width=F.shiftright(F.col("tree_width") - 1, stride) + 1,
            hash=F.element_at(_subtree_levels(stride), -1)[0],
            below=F.struct(*_SUBTREE_KEY),
        ),
    )
