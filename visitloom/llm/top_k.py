"""Exact top-k inner product search, using branch and bound over blocks of dimensions.

Queries and candidates are both partitioned into blocks, and each pair of blocks (a tile) is cogrouped into one task, so
neither side is broadcast. The task stores candidates in dimension-major order. After each block of dimensions, the
norms of the remaining components give an upper bound on a pair's score (Cauchy-Schwarz), and pairs that cannot reach
the top k are pruned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from visitloom.llm.arrays import segment_ids, concat_ranges, runs
from visitloom.llm.batches import flatten_values, value_lengths, schemas
from visitloom.llm.documents import deduplicate_by_id
from visitloom.storage import checkpoint

_NUM_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 32

# While more than this fraction of pairs is active, a dense matrix product is cheaper than gathering the active pairs.
_DENSE_THRESHOLD = 0.05

# Squared norms below these limits ensure that inner products fit a bigint or are exact as doubles, respectively.
_BIGINT_SQUARED_NORM_LIMIT = 2.0**62
_DOUBLE_SQUARED_NORM_LIMIT = 2.0**52


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null, non-finite or out of range."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(
        scaled, lambda x: when(F.abs(x) < _BIGINT_SQUARED_NORM_LIMIT, floor(x))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    query_block: int = 4096,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `vector`, an integer array; other columns are ignored. Self-matches are excluded, ties
    are broken by ascending `vec_id`, and shorter vectors are zero-padded. A vector is dropped if it is null, contains a
    null, or has a norm of at least 2**31, as its scores could overflow a bigint. See `deduplicate_by_id` for how null
    and duplicate ids are handled.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_query_blocks = max(1, math.ceil(queries.count() / query_block))
    num_candidate_blocks = max(1, math.ceil(candidates.count() / candidate_block))
    spark_schema, arrow_schema = schemas("query_id bigint, vec_id bigint, score bigint")

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(F.hash("vec_id"), num_blocks)

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_tile(df: DataFrame, tile_row: Column, tile_column: Column):
        return df.select(
            "*", tile_row.alias("row"), tile_column.alias("column")
        ).groupBy("row", "column")

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        if not tile_queries.num_rows or not tile_candidates.num_rows:
            return arrow_schema.empty_table()
        return pa.Table.from_arrays(
            _search_tile(tile_queries, tile_candidates, k), schema=arrow_schema
        )

    matches = (
        group_by_tile(
            queries,
            hash_to_block(num_query_blocks),
            explode_blocks(num_candidate_blocks),
        )
        .cogroup(
            group_by_tile(
                candidates,
                explode_blocks(num_query_blocks),
                hash_to_block(num_candidate_blocks),
            )
        )
        .applyInArrow(search, spark_schema)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return checkpoint(
        deduplicate_by_id(df, "vec_id", "vector").filter(
            squared_norm < _BIGINT_SQUARED_NORM_LIMIT
        )
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> list[np.ndarray]:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    max_dims = max(
        1,
        value_lengths(queries["vector"]).max(),
        value_lengths(candidates["vector"]).max(),
    )
    block_size = -(-max_dims // _NUM_DIMENSION_BLOCKS)
    matrices = [
        _to_dimension_major(table["vector"], block_size * _NUM_DIMENSION_BLOCKS)
        for table in (queries, candidates)
    ]
    squares = [np.square(matrix, dtype=np.float64) for matrix in matrices]

    # Process the highest-magnitude dimensions first so that the bounds tighten early.
    dim_order = np.argsort(-squares[0].sum(axis=1) * squares[1].sum(axis=1)).reshape(
        -1, block_size
    )
    dtype = (
        np.float64
        if max(matrix.sum(axis=0).max() for matrix in squares)
        < _DOUBLE_SQUARED_NORM_LIMIT
        else np.int64
    )
    left, right = (matrix[dim_order].astype(dtype) for matrix in matrices)
    left_suffix_norms, right_suffix_norms = (
        _compute_suffix_norms(matrix[dim_order].sum(axis=1)) for matrix in squares
    )

    results = []
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        # Fetch k + 1 candidates because a query may match itself.
        query, candidate, score = _find_top_k_candidates(
            left[..., batch],
            right,
            left_suffix_norms[:, batch],
            right_suffix_norms,
            k + 1,
        )
        query = query_ids[batch][query]
        candidate = candidate_ids[candidate]
        top_idx = np.lexsort((-score, query))
        top_idx = top_idx[query[top_idx] != candidate[top_idx]]
        top_idx = top_idx[concat_ranges(0, runs(query[top_idx])[1]) < k]
        results.append(
            (query[top_idx], candidate[top_idx], score[top_idx].astype(np.int64))
        )
    return [np.concatenate(column) for column in zip(*results)]


def _to_dimension_major(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    lengths = value_lengths(vectors)
    matrix = np.zeros((num_dims, len(lengths)), np.int64)
    matrix[concat_ranges(0, lengths), segment_ids(lengths)] = flatten_values(vectors)
    return matrix


def _compute_suffix_norms(block_squared_norms: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm over every suffix of the dimension blocks."""
    return np.sqrt(np.cumsum(block_squared_norms[::-1], axis=0)[::-1])


def _find_top_k_candidates(
    left: np.ndarray,
    right: np.ndarray,
    left_suffix_norms: np.ndarray,
    right_suffix_norms: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, candidate index, exact score) for a superset of each query's top `k`, including ties.

    `left` holds the queries and `right` the candidates, both indexed by (block, dimension within block, vector).
    """
    k = min(k, right.shape[-1])
    num_blocks = len(right)
    tolerance = 1e-9 * left_suffix_norms[0] * right_suffix_norms[0].max()
    scores, threshold, next_block = 0, -np.inf, 0
    while True:
        scores = scores + left[next_block].T @ right[next_block]
        next_block += 1
        # The minimum of any k exact scores is a lower bound for the top k. Using the best partial scores tightens it.
        top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
        threshold = np.maximum(
            threshold,
            np.einsum("bdq,bdqk->qk", left, right[..., top_idx]).min(axis=1)
            - tolerance,
        )
        upper_bounds = (
            scores
            + np.outer(left_suffix_norms[next_block], right_suffix_norms[next_block])
            if next_block < num_blocks
            else scores
        )
        is_active = upper_bounds >= threshold[:, None]
        if (
            next_block == num_blocks
            or np.count_nonzero(is_active) <= _DENSE_THRESHOLD * is_active.size
        ):
            break

    (query, candidate), scores = np.nonzero(is_active), scores[is_active]
    for block in range(next_block, num_blocks):
        is_active = (
            scores
            + left_suffix_norms[block, query] * right_suffix_norms[block, candidate]
            >= threshold[query]
        )
        query = query[is_active]
        candidate = candidate[is_active]
        scores = scores[is_active] + np.einsum(
            "dp,dp->p", left[block][:, query], right[block][:, candidate]
        )
    return query, candidate, scores
