"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations is logarithmic in path length, the edge count never grows, and no step
collects a node's adjacency list. Between iterations each task also contracts the paths within
its own partition, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import with_group_totals
from cohortkit.sources.scratch import materialize

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    Node IDs must be integers. Internally, each edge points from a ``node`` to a smaller ``peer``.
    """
    endpoints = [F.col(name).cast("bigint") for name in (src_col, dst_col)]
    current = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("peer")
    )
    current = current.filter(F.col("node") != F.col("peer"))
    while True:
        current = materialize(_contract_edge_chunks(current.distinct(), chunk_size))
        if _is_star_forest(current):
            return current.distinct().withColumnRenamed("peer", "root")
        current = _small_star(materialize(_large_star(current).distinct()))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_totals(_symmetrize_edges(edges), ["node"], smallest=F.min("peer"))
        .filter(F.col("peer") > F.col("node"))
        .select(F.col("peer").alias("node"), F.least("node", "smallest").alias("peer"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_src = F.when(F.col("peer") == F.col("smallest"), F.col("node")).otherwise(
        F.col("peer")
    )
    with_min_peer = with_group_totals(edges, ["node"], smallest=F.min("peer"))
    return with_min_peer.select(new_src.alias("node"), F.col("smallest").alias("peer"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other neighbour."""
    not_converged = (F.min("peer") < F.col("node")) & (F.max("peer") > F.min("peer"))
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(not_converged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def _contract_edge_chunks(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk of edges with a star forest that has the same connectivity."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, indices = np.unique(endpoints.ravel(), return_inverse=True)
        indices = indices.reshape(endpoints.shape)
        parent = np.arange(len(nodes))
        while np.ptp(roots := parent[indices], axis=0).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        is_child = nodes != nodes[parent]
        return pa.record_batch(
            {"node": nodes[is_child], "peer": nodes[parent][is_child]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                if sum(map(len, chunk)) >= chunk_size:
                    yield contract_chunk(chunk)
                    chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, "node bigint, peer bigint")
