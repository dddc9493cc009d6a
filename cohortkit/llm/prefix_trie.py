"""Index shared conversation prefixes in a z-fast trie (Belazzougui, Boldi and Vigna, 2010).

A *prefix* represents a conversation's first turns by their count, size in bytes and a 128-bit
signature. The trie stores one row per compacted node, whose ``path`` lists the prefixes from its
parent down to itself. A node's *handle* is its prefix at the two-fattest depth of that edge, the
depth with the most trailing zeros. A fat binary search finds where a conversation exits the trie
with a logarithmic number of handle lookups, each of which is one join for the whole batch.

Texts are hashed map-side and never shuffled. Paths are deduplicated before insertion, hot prefixes
are salted, and long conversations are split into segments of ``leg_turns`` turns that are searched
in parallel. As a result, row and group sizes do not grow with corpus size or conversation length.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import flag, alias_columns, null_to_zero
from cohortkit.operators.joins import HOT_KEY_ROWS, salted_join, union_by_name
from cohortkit.operators.order_statistics import with_row_number
from cohortkit.operators.sessions import Measures, build_aggregations
from cohortkit.sources.location import Location
from cohortkit.sources.scratch import materialize

BATCHES = 3
SEGMENT_TURNS = 63

_LANES = ("high", "low")
_STORED_TABLES = ("edges", "ends")
_SUBTREE_TOTALS = {
    "conv_id": F.min,
    "n_convs": F.sum,
    "n_leaves": F.sum,
    "member_bytes": F.sum,
    "trie_bytes": F.sum,
}


def two_fattest(low: Column, high: Column) -> Column:
    """Return the integer in ``(low, high]`` with the most trailing zeros, or null if none."""
    trailing_zeros = F.length(F.bin(low.bitwiseXOR(high))) - 1
    leading_bits = F.call_function("shiftright", high, trailing_zeros)
    return F.when(
        low < high, F.call_function("shiftleft", leading_bits, trailing_zeros)
    )


def _top(path: str = "path") -> Column:
    return F.col(path)[0]


def _last_prefix(path: str = "path") -> Column:
    return F.element_at(path, -1)


def _prefix_at(depth: Column) -> Column:
    """Return the path's prefix at ``depth``, or null if the depth is out of range."""
    return F.get("path", (depth - _top().depth).cast("int"))


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of compacted nodes (``edges``) and each ``conv_id``'s terminal ``node`` (``ends``)."""

    edges: DataFrame | None = None
    ends: DataFrame | None = None
    leg_turns: int = SEGMENT_TURNS
    hot_key_rows: int = HOT_KEY_ROWS

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PrefixTrie:
        """Load a trie written by :meth:`save` for further searches and inserts."""
        location = Location(spark, folder)
        settings = json.loads((location / "trie.json").read_text())
        return cls(
            *(spark.read.parquet((location / name).path) for name in _STORED_TABLES),
            **settings,
        )

    def save(self, folder: str) -> PrefixTrie:
        """Write the trie to a new folder, which can only be opened once the write completes."""
        if self.edges is None:
            raise ValueError("Nothing has been inserted into the trie yet")
        location = Location(self.edges.sparkSession, folder)
        for name, df in zip(_STORED_TABLES, (self.edges, self.ends)):
            df.write.parquet((location / name).path)
        # Edges end at segment boundaries, so later searches must use the same segment length.
        settings = {"leg_turns": self.leg_turns, "hot_key_rows": self.hot_key_rows}
        (location / "trie.json").create_text(json.dumps(settings))
        return self.open(location.spark, folder)

    def insert(
        self,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        batches: int = BATCHES,
    ) -> PrefixTrie:
        """Return a trie with the conversations added. Skips known ids, so retries are idempotent.

        ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``. Null turn numbers sort
        first, ties are broken by hash, and duplicate rows count as separate turns. A null role or
        text is treated as empty, and rows with a null id are dropped. ``conv_ids`` may include
        conversations that have no turns. The result does not depend on the number of ``batches``.
        """
        segments = self._legs(turns, conv_ids)
        if self.ends is not None:
            segments = materialize(segments.join(self.ends, "conv_id", "left_anti"))
        paths = materialize(
            segments.select("path").filter(F.size("path") > 1).distinct()
        )
        search = _FatBinarySearch.among(paths, self.hot_key_rows)
        edges = self.edges
        for batch_index in range(batches):
            batch = paths.filter(
                F.pmod(_last_prefix().low, F.lit(batches)) == batch_index
            )
            if edges is None:
                edges = _build_compacted_edges(batch)
            else:
                edges = _extend_edges(edges, search.exits(edges, batch))
            edges = materialize(edges)
        ends = segments.filter("is_last").select(
            "conv_id", _last_prefix().alias("node")
        )
        return replace(
            self, edges=edges, ends=ends if self.ends is None else self.ends.union(ends)
        )

    def shared_prefixes(self, turns: DataFrame) -> DataFrame:
        """Return each conversation's longest prefix match as ``shared_turns``, ``shared_bytes``."""
        segments = self._legs(turns, None)
        edges = segments.select("path").limit(0) if self.edges is None else self.edges
        exits = _FatBinarySearch.among(segments, self.hot_key_rows).exits(
            edges, segments
        )
        shared_prefix = F.when(F.col("exit").isNotNull(), _prefix_at(F.col("matched")))
        return exits.groupBy("conv_id").agg(
            null_to_zero(F.max(shared_prefix.depth)).alias("shared_turns"),
            null_to_zero(F.max(shared_prefix.bytes)).alias("shared_bytes"),
        )

    def nodes(self) -> DataFrame:
        """Expand the edges into one row per prefix, including the root. An empty trie has no rows.

        ``conv_id`` is the smallest id with this prefix; its turn at ``depth`` is the node's text.
        Each row also has conversation, child and leaf counts, plus ``saved_bytes``, the bytes saved
        by storing this node and its descendants once rather than per conversation.
        """
        compacted = self._compact_nodes()
        parent_ids = compacted.select(
            F.col("node").alias("parent"), F.col("conv_id").alias("above")
        )
        compacted = salted_join(
            compacted, parent_ids, ["parent"], "left", hot_key_rows=self.hot_key_rows
        )
        # The root has no incoming edge; a self-loop gives it one row with zero bytes.
        path = F.coalesce("path", F.array("node", "node"))
        expanded = compacted.join(
            self.edges.withColumn("node", _last_prefix()), "node", "left"
        ).select(
            *compacted.drop("node", "parent").columns,
            path[0].alias("top"),
            F.col("node").alias("bottom"),
            F.inline(_parent_child_pairs(path)),
        )
        node = F.col("node")
        parent = F.col("parent")
        n_convs = F.col("n_convs")
        total_bytes = F.col("member_bytes") - n_convs * parent.bytes
        deduplicated_bytes = F.col("trie_bytes") - (parent.bytes - F.col("top.bytes"))
        return expanded.select(
            "conv_id",
            *alias_columns(
                depth=node.depth,
                parent_conv_id=F.when(parent == F.col("top"), F.col("above")).otherwise(
                    F.col("conv_id")
                ),
                n_convs=n_convs,
                n_children=F.when(
                    node == F.col("bottom"), F.col("n_children")
                ).otherwise(1),
                n_leaves=F.col("n_leaves"),
                saved_bytes=total_bytes - deduplicated_bytes,
                n_bytes=node.bytes - parent.bytes,
            ),
            "node",
        )

    def _compact_nodes(self) -> DataFrame:
        """Return the root and each compacted node with parent, child count and subtree totals."""
        node, one = F.col("node"), F.lit(1)
        node_records = union_by_name(
            [
                self.edges.select(*alias_columns(node=_last_prefix(), parent=_top())),
                self.edges.select(*alias_columns(node=_top(), child=one)),
                self.ends,
            ]
        )
        node_stats = node_records.groupBy("node").agg(
            *alias_columns(
                parent=F.max("parent"),
                n_children=F.count("child"),
                conv_id=F.min("conv_id"),
                n_convs=F.count("conv_id"),
            )
        )
        measures = {
            "n_leaves": flag(F.col("n_children") == 0).cast("bigint"),
            "member_bytes": F.col("n_convs") * node.bytes,
            "trie_bytes": null_to_zero(node.bytes - F.col("parent.bytes")),
        }
        return _compute_subtree_totals(
            node_stats.withColumns(measures), _SUBTREE_TOTALS, self.hot_key_rows
        )

    def _legs(self, turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
        """Return ``path`` and ``is_last`` per segment; each path starts where the previous ends."""
        role, text = (
            F.coalesce(F.col(n).cast("string"), F.lit("")) for n in ("role", "text")
        )
        conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
        zero = F.lit(0).cast("bigint")
        digest = F.unhex(
            F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
        )
        hashed = turns.select(
            conv_id, "turn", *alias_columns(digest=digest, bytes=F.octet_length(text))
        )
        hashed = materialize(hashed.dropna(subset="conv_id"))
        ordered = with_row_number(
            hashed, ["conv_id"], ["turn", "digest"], "depth", self.hot_key_rows
        )

        # A signature XORs one hash per (turn, depth), so segments can be aggregated independently.
        lane_hashes = {
            lane: F.xxhash64(F.lit(lane), "depth", "digest") for lane in _LANES
        }
        agg_fns = {"depth": F.max, "bytes": F.sum, **dict.fromkeys(_LANES, F.bit_xor)}
        segments = (
            ordered.withColumns(lane_hashes)
            .groupBy(
                "conv_id", F.expr(f"(depth - 1) div {self.leg_turns}").alias("leg")
            )
            .agg(
                F.sort_array(F.collect_list(F.struct(*agg_fns))).alias("turns"),
                *build_aggregations(agg_fns),
            )
        )

        def extend_path(path: Column, turn: Column) -> Column:
            last = F.element_at(path, -1)
            signature = {lane: last[lane].bitwiseXOR(turn[lane]) for lane in _LANES}
            prefix = alias_columns(
                depth=turn.depth, bytes=last.bytes + turn.bytes, **signature
            )
            return F.array_append(path, F.struct(*prefix))

        conv_window = Window.partitionBy("conv_id").orderBy("leg")
        preceding = conv_window.rowsBetween(Window.unboundedPreceding, -1)
        start = F.struct(
            *(
                null_to_zero(agg_fn(name).over(preceding))
                for name, agg_fn in agg_fns.items()
            )
        )
        path_type = f"array<struct<{', '.join(f'{name}: bigint' for name in agg_fns)}>>"
        paths = segments.withColumn("start", F.array(start).cast(path_type)).select(
            "conv_id",
            F.aggregate("turns", "start", extend_path).alias("path"),
            F.lead("leg").over(conv_window).isNull().alias("is_last"),
        )
        if conv_ids is None:
            return materialize(paths)
        empty_convs = (
            conv_ids.select(conv_id)
            .dropna()
            .subtract(hashed.select("conv_id").distinct())
        )
        root = F.array(F.struct(*[zero] * len(agg_fns))).cast(path_type)
        return materialize(
            paths.union(empty_convs.select("conv_id", root, F.lit(True)))
        )


@dataclass(frozen=True)
class _FatBinarySearch:
    """Fat binary search for paths of up to ``longest`` turns, with hot prefixes in ``common``."""

    longest: int
    common: DataFrame
    hot_key_rows: int

    @classmethod
    def among(cls, paths: DataFrame, hot_key_rows: int) -> _FatBinarySearch:
        counts = paths.select(F.explode("path").alias("key")).groupBy("key").count()
        max_turns = paths.agg(F.max(F.size("path") - 1)).first()[0] or 0
        return cls(
            max_turns,
            materialize(counts.filter(F.col("count") > hot_key_rows)),
            hot_key_rows,
        )

    def exits(self, edges: DataFrame, paths: DataFrame) -> DataFrame:
        """Add ``exit``, the node on whose edge a path leaves the trie, and the ``matched`` depth.

        ``exit`` is null if the path's first turn is not in the trie.
        """
        start_depth = _top().depth
        end_depth = _last_prefix().depth
        handle = _prefix_at(two_fattest(start_depth, end_depth))
        handles = edges.select(
            *alias_columns(key=handle, _top=start_depth, _to=end_depth)
        )
        state = paths.withColumns(
            {"_above": start_depth, "_low": start_depth, "_high": end_depth}
        )
        for _ in range(self.longest.bit_length()):
            probes = state.withColumn(
                "_probe", two_fattest(F.col("_low"), F.col("_high"))
            )
            joined = self._look_up(probes, _prefix_at(F.col("_probe")), handles)
            state = joined.select(
                *paths.columns,
                *alias_columns(
                    _above=F.coalesce("_top", "_above"),
                    _low=F.coalesce("_to", "_low"),
                    _high=F.coalesce(
                        F.when(F.isnull("_to"), F.col("_probe") - 1), "_high"
                    ),
                ),
            )

        # The last matched handle is the exit node's or its parent's; disambiguate by first turn.
        by_first_turn = edges.select(
            F.col("path")[1].alias("key"), F.col("path").alias("_edge")
        )
        with_child = self._look_up(state, _prefix_at(F.col("_low") + 1), by_first_turn)
        with_child = with_child.withColumnRenamed("_edge", "_child")
        fallback_key = F.when(F.isnull("_child"), _prefix_at(F.col("_above") + 1))
        with_exit_edge = self._look_up(with_child, fallback_key, by_first_turn)
        with_exit_edge = with_exit_edge.withColumn(
            "_edge", F.coalesce("_child", "_edge")
        )
        matched_depth = F.array_max(F.array_intersect("_edge", "path")["depth"])
        return with_exit_edge.select(
            *paths.columns,
            *alias_columns(
                exit=_last_prefix("_edge"),
                matched=F.coalesce(matched_depth, start_depth),
            ),
        )

    def _look_up(
        self, df: DataFrame, join_key: Column, lookup_df: DataFrame
    ) -> DataFrame:
        keyed = df.withColumn("key", join_key)
        joined = salted_join(
            keyed, lookup_df, ["key"], "left", self.common, self.hot_key_rows
        )
        return joined.drop("key")


def _parent_child_pairs(path: Column) -> Column:
    """Return consecutive elements of a path as an array of (``parent``, ``node``) structs."""
    slices = (F.slice(path, start, F.size(path) - 1) for start in (1, 2))
    return F.zip_with(
        *slices, lambda parent, node: F.struct(*alias_columns(parent=parent, node=node))
    )


def _split_paths(df: DataFrame) -> DataFrame:
    """Split each ``path`` into edges at the depths listed in ``stops``."""
    endpoints = F.array(_top().depth, _last_prefix().depth)
    with_endpoints = df.withColumn(
        "stops", F.sort_array(F.array_union("stops", endpoints))
    )
    spans = with_endpoints.select("path", F.inline(_parent_child_pairs(F.col("stops"))))
    first, last = (
        (F.col(name) - _top().depth).cast("int") for name in ("parent", "node")
    )
    return spans.select(F.slice("path", first + 1, last - first + 1).alias("path"))


def _build_compacted_edges(suffixes: DataFrame) -> DataFrame:
    """Build edges for paths that are new to the trie but may share prefixes with each other.

    Each parent-child pair is assigned to one path containing it. Edges end where paths fork or end.
    """
    next_prefix = _prefix_at(F.col("node.depth") + 1)
    is_boundary = (F.count(next_prefix) < F.count("*")) | (
        F.min(next_prefix) != F.max(next_prefix)
    )
    pairs = (
        suffixes.select("path", F.inline(_parent_child_pairs(F.col("path"))))
        .groupBy("parent", "node")
        .agg(*alias_columns(owner=F.min(_last_prefix()), is_stop=is_boundary))
    )
    path = F.array_prepend(F.sort_array(F.collect_list("node")), F.min("parent"))
    split_depths = F.collect_list(F.when(F.col("is_stop"), F.col("node.depth")))
    return _split_paths(
        pairs.groupBy("owner").agg(*alias_columns(path=path, stops=split_depths))
    )


def _extend_edges(edges: DataFrame, exits: DataFrame) -> DataFrame:
    """Split the edges at a batch's exit points and attach its unmatched suffixes."""
    exits = materialize(exits)
    matched_depth = F.col("matched")
    splits = (
        exits.dropna(subset="exit")
        .groupBy("exit")
        .agg(F.collect_set(matched_depth).alias("stops"))
    )
    with_splits = edges.withColumn("exit", _last_prefix()).join(splits, "exit", "left")
    suffix = F.filter("path", lambda prefix: prefix.depth >= matched_depth)
    suffixes = exits.filter(matched_depth < _last_prefix().depth).select(
        suffix.alias("path")
    )
    no_splits = F.array().cast("array<bigint>")
    return _split_paths(
        with_splits.withColumn("stops", F.coalesce("stops", no_splits))
    ).union(_build_compacted_edges(suffixes))


def _compute_subtree_totals(
    nodes: DataFrame, measures: Measures, hot_key_rows: int
) -> DataFrame:
    """Aggregate the measures over each node's subtree using pointer doubling.

    After k passes, a node covers descendants under 2^k levels down and points 2^k levels up.
    """
    passthrough = dict.fromkeys(nodes.drop("node", *measures).columns + ["up"], F.max)
    state = materialize(nodes.withColumn("up", F.col("parent")))
    while not (active := state.dropna(subset="up")).isEmpty():
        pointers = state.select(F.col("node").alias("up"), F.col("up").alias("beyond"))
        joined = salted_join(state, pointers, ["up"], "left", hot_key_rows=hot_key_rows)
        contributions = active.select(F.col("up").alias("node"), *measures)
        combined = union_by_name(
            [joined.withColumn("up", F.col("beyond")), contributions]
        )
        state = materialize(
            combined.groupBy("node").agg(
                *build_aggregations({**passthrough, **measures})
            )
        )
    return state.drop("up")
