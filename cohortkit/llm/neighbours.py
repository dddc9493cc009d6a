"""Nearest-neighbour search by inner product, as a block matrix join over int8 codes.

Queries and candidates are hash-partitioned into blocks, quantised once and materialized. Query
blocks are then broadcast one at a time, so the join shuffles no vectors. Within each tile, products
of the codes estimate all scores, and the quantisation error norms bound each estimate's error. Only
pairs whose upper bound reaches the query's current k-th best score are rescored from the original
vectors and pushed onto its heap. The per-task heaps are merged at the end. Because the bounds
always hold, the result is identical to a brute-force search.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.arrays import (
    TextBuffer,
    sizes_to_bounds,
    run_start_mask,
    concat_ranges,
    runs,
    rebatch_by_bytes,
)
from cohortkit.llm.corpus import ship_package
from cohortkit.sources.scratch import materialize, scratch_folder

# Target size of a block in vector components, and its limit in rows.
BLOCK_COMPONENTS = 4 << 20
BLOCK_ROWS = 8192
_TILE_QUERIES = 64
_RESCORE_BATCH_COMPONENTS = 1 << 20
_RESULT_BATCH_ROWS = 1024
# Pads the error norms to cover floating-point rounding in the bounds themselves.
_ROUNDING_TOLERANCE = 1e-9

_QUANTISED_SCHEMA = "block bigint, id bigint, vector binary, codes binary, scale double, norm double, error double"
_TOP_K_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"

# Neighbours as (score, negated id), so the worst one is at the top of the min-heap.
Heap = list[tuple[float, int]]


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Scores are exact double-precision inner products,
    and ties go to the smaller id. A query never matches its own id or a vector of another dimension.
    Rows are skipped if the id is null or the vector is null, zero, or has a null or non-finite
    component. If several vectors share an id, only the first in byte order is used.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, num_query_blocks = _build_quantised_blocks(
        queries, block_rows, most_copies=None
    )
    # Ties go to smaller ids, so no query needs more than k + 1 copies of the same vector.
    candidates, _ = _build_quantised_blocks(candidates, block_rows, most_copies=k + 1)

    spark = queries.sparkSession
    folder = scratch_folder(spark)
    for block in range(num_query_blocks):
        broadcast_queries = spark.sparkContext.broadcast(
            queries.filter(F.col("block") == block).toArrow()
        )
        by_task = candidates.mapInArrow(
            partial(_search_candidates, queries=broadcast_queries, k=k), _TOP_K_SCHEMA
        )
        by_query = by_task.repartition("query_id").sortWithinPartitions("query_id")
        merged = by_query.mapInArrow(partial(_merge_top_k, k=k), _TOP_K_SCHEMA)
        merged.write.parquet((folder / str(block)).path)
        broadcast_queries.destroy()

    top_k = spark.read.schema(_TOP_K_SCHEMA).parquet(
        folder.path, recursiveFileLookup=True
    )
    ranked = top_k.select("query_id", F.posexplode(F.arrays_zip("ids", "scores")))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
    )


def _build_quantised_blocks(
    df: DataFrame, block_rows: int, most_copies: int | None
) -> tuple[DataFrame, int]:
    """Partition valid vectors into quantised blocks; return them with the block count."""
    vector = F.col("embedding").cast("array<double>")
    valid_df = (
        df.select(F.col("vec_id").cast("bigint").alias("id"), vector.alias("vector"))
        .filter(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
        .filter(F.forall("vector", lambda x: F.abs(x) < math.inf))
    )
    num_rows, num_components = valid_df.agg(
        F.count("*"), F.sum(F.size("vector"))
    ).first()
    num_blocks = max(
        math.ceil(num_rows / block_rows),
        math.ceil((num_components or 1) / BLOCK_COMPONENTS),
    )
    blocked_df = ship_package(valid_df).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
    )
    quantised_df = blocked_df.groupBy("block").applyInArrow(
        lambda rows: _deduplicate_and_quantise(rows, most_copies), _QUANTISED_SCHEMA
    )
    return materialize(quantised_df), num_blocks


def _deduplicate_and_quantise(rows: pa.Table, most_copies: int | None) -> pa.Table:
    """Quantise a block, keeping one vector per id and the lowest ``most_copies`` ids per vector."""
    ids = rows["id"].to_numpy()
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    vector_bytes = TextBuffer(
        pc.list_flatten(rows["vector"]).to_numpy().view(np.uint8),
        8 * sizes_to_bounds(dims),
    )
    vector_ranks = pc.rank(vector_bytes.to_arrow(), tiebreaker="dense").to_numpy()
    indices = np.lexsort((vector_ranks, ids))
    indices = indices[run_start_mask(ids[indices])]
    if most_copies is not None:
        indices = indices[np.argsort(vector_ranks[indices], kind="stable")]
        indices = indices[
            concat_ranges(0, runs(run_start_mask(vector_ranks[indices]))[1])
            < most_copies
        ]
    dim_groups = (indices[dims[indices] == dim] for dim in np.unique(dims[indices]))
    return pa.concat_tables(_quantise(rows.take(group)) for group in dim_groups)


def _quantise(rows: pa.Table) -> pa.Table:
    vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * 127
    codes, scales = np.rint(scaled), max_abs / 127
    norms = np.linalg.norm(scaled, axis=1) * scales
    return pa.table(
        {
            "block": rows["block"],
            "id": rows["id"],
            "vector": _to_binary_array(vectors),
            "codes": _to_binary_array(codes.astype(np.int8)),
            "scale": scales,
            "norm": norms,
            "error": np.linalg.norm(scaled - codes, axis=1) * scales
            + _ROUNDING_TOLERANCE * norms,
        }
    )


def _to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    bounds = np.arange(len(matrix) + 1) * matrix[0].nbytes
    return TextBuffer(matrix.ravel().view(np.uint8), bounds).to_arrow()


@dataclass(frozen=True)
class _QuantisedMatrix:
    """Quantised vectors of the same dimension, one per row."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _QuantisedMatrix:
        vectors = (
            TextBuffer.of(rows["vector"]).data.view(np.float64).reshape(len(rows), -1)
        )
        codes = TextBuffer.of(rows["codes"]).data.view(np.int8).reshape(len(rows), -1)
        # BLAS only multiplies floats, so pick a type that holds the int8 dot products exactly.
        dtype = np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64
        stats = (rows[name].to_numpy() for name in ("scale", "norm", "error"))
        return cls(rows["id"].to_numpy(), vectors, codes.astype(dtype), *stats)


def _group_by_dimension(rows: pa.Table) -> dict[int, pa.Table]:
    dims = pc.binary_length(rows["codes"]).to_numpy()
    return {dim: rows.filter(dims == dim) for dim in np.unique(dims).tolist()}


def _search_candidates(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    tiles_by_dim = {
        dim: [
            _QuantisedMatrix.of(tile)
            for tile in group.combine_chunks().to_batches(_TILE_QUERIES)
        ]
        for dim, group in _group_by_dimension(queries.value).items()
    }
    heaps: dict[int, Heap] = defaultdict(list)
    for batch in rebatch_by_bytes(batches, BLOCK_COMPONENTS, "codes"):
        for dim, rows in _group_by_dimension(pa.table(batch)).items():
            candidates = _QuantisedMatrix.of(rows)
            for query_tile in tiles_by_dim.get(dim, ()):
                _search_tile(
                    query_tile,
                    candidates,
                    [heaps[query_id] for query_id in query_tile.ids.tolist()],
                    k,
                )
    yield from _to_top_k_batches(
        (query_id, sorted(heap, reverse=True)) for query_id, heap in heaps.items()
    )


def _search_tile(
    queries: _QuantisedMatrix, candidates: _QuantisedMatrix, heaps: list[Heap], k: int
) -> None:
    estimates = (queries.codes @ candidates.codes.T) * np.outer(
        queries.scales, candidates.scales
    )
    # By Cauchy-Schwarz, |q.x - q'.x'| <= |q - q'| |x| + |q'| |x - x'| for the quantised q', x'.
    margins = np.column_stack(
        [queries.errors, queries.norms + queries.errors]
    ) @ np.stack([candidates.norms, candidates.errors])
    is_self_match = queries.ids[:, None] == candidates.ids
    lower_bounds = np.where(is_self_match, -np.inf, estimates - margins)
    kth = max(len(candidates.ids) - k, 0)
    kth_best_scores = [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
    thresholds = np.maximum(
        np.partition(lower_bounds, kth, axis=1)[:, kth], kth_best_scores
    )[:, None]
    rows, columns = np.nonzero(~(is_self_match | (estimates + margins < thresholds)))

    scores = np.empty(len(rows))
    chunk_size = max(_RESCORE_BATCH_COMPONENTS // queries.vectors.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ):
        # Sum left to right so a pair's score does not depend on which tile it is in.
        products = queries.vectors[rows[chunk]] * candidates.vectors[columns[chunk]]
        scores[chunk] = products.cumsum(axis=1)[:, -1]

    for row, score, vec_id in zip(
        rows.tolist(), scores.tolist(), candidates.ids[columns].tolist()
    ):
        push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
        push(heaps[row], (score, -vec_id))


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    def merge_results(task_results: Iterable[dict]) -> Heap:
        top_k: Heap = []
        for row in task_results:
            neighbours = zip(row["scores"], (-vec_id for vec_id in row["ids"]))
            top_k = list(islice(heapq.merge(top_k, neighbours, reverse=True), k))
        return top_k

    rows = (row for batch in batches for row in batch.to_pylist())
    by_query = groupby(rows, itemgetter("query_id"))
    yield from _to_top_k_batches(
        (query_id, merge_results(task_results)) for query_id, task_results in by_query
    )


def _to_top_k_batches(results: Iterator[tuple[int, Heap]]) -> Iterator[pa.RecordBatch]:
    while chunk := dict(islice(results, _RESULT_BATCH_ROWS)):
        ids = [[-negated_id for _, negated_id in top_k] for top_k in chunk.values()]
        scores = [[score for score, _ in top_k] for top_k in chunk.values()]
        yield pa.record_batch(
            {
                "query_id": pa.array(list(chunk), pa.int64()),
                "ids": pa.array(ids, pa.list_(pa.int64())),
                "scores": pa.array(scores, pa.list_(pa.float64())),
            }
        )
