"""Exact top-k inner product search, with coarse-to-fine pruning on segment means and standard deviations.

Split two vectors into segments of ``n`` components. Their squared distance is at least the sum over the segments of
``n * ((mean_a - mean_b)**2 + (std_a - std_b)**2)``, and the bound tightens as the segments shrink (Hwang, Han and
Ahn, 2012). An inner product equals ``(|a|**2 + |b|**2 - |a - b|**2) / 2``, and the statistics preserve a vector's
norm. The inner product of the statistics is therefore an upper bound on that of the vectors.

Standard deviations are unsigned, so segments with opposite slopes look alike. Adding the same alternating (zigzag)
offset to all vectors preserves distances but gives most segments the same slope direction, so their standard
deviations can distinguish them.

Queries and candidates are partitioned into blocks, and each pair of blocks is one task. Nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from namesake.operators.relational import repartition_for_compute, top_n_per_key
from namesake.workspace import materialize

SEGMENT_LENGTHS = (16, 4, 2)

# Zigzag amplitude, in RMS standard deviations of the shortest segments. Affects performance only, never the result.
_ZIGZAG_DEVIATIONS = 2

_QUERIES_PER_TILE = 128
_CANDIDATES_PER_TILE = 512
_INT64_MIN = np.iinfo(np.int64).min

# Bounds are computed in doubles. This tolerance, relative to the product of the norms, far exceeds their rounding error.
_TOLERANCE = 1e-9


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    query_block: int = 4096,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return the ``vec_id``, ``score`` and one-based ``rank`` of the top ``k`` candidates for each ``query_id``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query is not compared with candidates that have the
    same id. Ties go to the smaller id. Rows with a null id, vector or component are ignored. Exact duplicate rows
    count once, and different queries with the same id share one ranking. Shorter vectors are zero-padded. An error is
    raised if a pair's norms are so large that its score could overflow 64 bits.
    """
    queries, num_query_blocks = _assign_blocks(queries, "query_block", query_block)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidate_block
    )
    block_keys = ["query_block", "candidate_block"]
    queries = queries.withColumn(
        "candidate_block", explode(sequence(lit(0), lit(num_candidate_blocks - 1)))
    )
    candidates = candidates.withColumn(
        "query_block", explode(sequence(lit(0), lit(num_query_blocks - 1)))
    )
    block_pairs = (
        repartition_for_compute(queries, *block_keys)
        .groupBy(*block_keys)
        .cogroup(repartition_for_compute(candidates, *block_keys).groupBy(*block_keys))
    )
    result_schema = "query_id bigint, vec_id bigint, score bigint"
    local_top_k = block_pairs.applyInArrow(
        lambda left, right: _search_block_pair(left, right, k), result_schema
    )
    return top_n_per_key(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return the mean and standard deviation of each segment, scaled by the square root of the segment length."""
    segments = vectors.reshape(len(vectors), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


def build_zigzag_vector(vectors: np.ndarray) -> np.ndarray:
    """Build an alternating-sign offset whose steps exceed most differences between adjacent components of ``vectors``."""
    rms_std = math.sqrt(vectors.reshape(-1, SEGMENT_LENGTHS[-1]).var(axis=1).mean())
    return np.resize([1.0, -1.0], vectors.shape[1]) * _ZIGZAG_DEVIATIONS * rms_std


def _assign_blocks(
    rows: DataFrame, block_column: str, block_size: int
) -> tuple[DataFrame, int]:
    valid_rows = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    valid_rows = materialize(valid_rows.filter(forall("vector", isnotnull)).distinct())
    num_blocks = max(1, math.ceil(valid_rows.count() / block_size))
    return (
        valid_rows.withColumn(
            block_column, pmod(F.hash("vec_id", "vector"), lit(num_blocks))
        ),
        num_blocks,
    )


def _search_block_pair(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        max_dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        )
        padded_dim = (
            max(1, math.ceil(max_dim / SEGMENT_LENGTHS[0])) * SEGMENT_LENGTHS[0]
        )
        candidate_block = _VectorBlock(candidates.sort_by("vec_id"), padded_dim)
        for start in range(0, queries.num_rows, _QUERIES_PER_TILE):
            results.append(
                _search_top_k(
                    _VectorBlock(
                        queries.slice(start, _QUERIES_PER_TILE),
                        padded_dim,
                        candidate_block.zigzag,
                    ),
                    candidate_block,
                    k,
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


class _VectorBlock:
    """A block of vectors with their segment statistics, computed after adding the zigzag offset.

    The offset increases the inner product of two vectors by the sum of their ``surplus`` values.
    """

    def __init__(
        self, rows: pa.Table, padded_dim: int, zigzag: np.ndarray | None = None
    ):
        self.ids = rows["vec_id"].to_numpy()
        self.values = np.zeros((rows.num_rows, padded_dim), np.int64)
        dims = pc.list_value_length(rows["vector"]).to_numpy()
        self.values[np.arange(padded_dim) < dims[:, None]] = pc.list_flatten(
            rows["vector"]
        ).to_numpy()
        self.lengths = np.linalg.norm(self.values, axis=1)
        self.zigzag = build_zigzag_vector(self.values) if zigzag is None else zigzag
        self.surplus = (self.values + self.zigzag / 2) @ self.zigzag
        self.statistics = [
            segment_statistics(self.values + self.zigzag, length)
            for length in SEGMENT_LENGTHS
        ]


def _search_top_k(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Scan the candidates in ascending id order. Tiles start small so each query gets a pruning threshold early."""
    kth_scores = np.full(len(queries.ids), _INT64_MIN)
    zigzag_norm = np.linalg.norm(candidates.zigzag)
    error_margin = (
        _TOLERANCE
        * (queries.lengths + zigzag_norm)
        * (candidates.lengths.max() + zigzag_norm)
    )
    top_k, start = np.empty((3, 0), np.int64), 0
    while start < len(candidates.ids):
        tile = np.arange(
            start,
            min(start + min(start + 2 * k, _CANDIDATES_PER_TILE), len(candidates.ids)),
        )
        start += len(tile)
        # Later candidates lose ties, so they must exceed the query's k-th score by at least 1.
        rows, columns = _prune_by_upper_bound(
            queries,
            candidates,
            tile,
            np.where(kth_scores > _INT64_MIN, kth_scores + 1 - error_margin, -np.inf),
        )
        if (
            queries.lengths[rows] * candidates.lengths[columns]
            >= 2.0**63 * (1 - _TOLERANCE)
        ).any():
            raise OverflowError(
                "two vectors are so long that their score may not fit into 64 bits"
            )
        scores = np.einsum("ij,ij->i", queries.values[rows], candidates.values[columns])
        top_k = np.hstack(
            [top_k, np.stack([rows, columns, scores])[:, scores > kth_scores[rows]]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        kth_scores[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    return np.stack([queries.ids[top_k[0]], candidates.ids[top_k[1]], top_k[2]])


def _prune_by_upper_bound(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    columns: np.ndarray,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs whose upper bounds reach ``min_scores``.

    Each resolution only processes the vectors that still belong to an unpruned pair.
    """
    rows = np.arange(len(queries.ids))
    min_scores = min_scores + queries.surplus
    pair_mask = queries.ids[:, None] != candidates.ids[columns]
    for query_stats, candidate_stats in zip(
        queries.statistics, candidates.statistics, strict=True
    ):
        pair_mask &= (
            query_stats[rows] @ candidate_stats[columns].T - candidates.surplus[columns]
            >= min_scores[rows, None]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        pair_mask = pair_mask[row_mask][:, column_mask]
    row_indices, column_indices = np.nonzero(pair_mask)
    return rows[row_indices], columns[column_indices]
