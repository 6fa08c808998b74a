"""Verify candidate groups by exact Jaccard similarity and count each set's edges without materializing the pairs.

Jaccard distance satisfies the triangle inequality, so the sets within half the maximum distance of a large group's
centre (its core) are all similar to each other and need no pairwise comparison. The remaining pairs are compared in
bounded-size blocks using matrix multiplication, with one task per pair of blocks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from visitloom.functions.numbers import total
from visitloom.llm.arrays import segment_ids, runs
from visitloom.llm.batches import flatten_values, value_lengths, map_groups
from visitloom.llm.components import local_roots
from visitloom.llm.documents import checkpoint_and_cleanup
from visitloom.operators.lookup import Lookup

_BLOCK_SHINGLES = 500_000
_SHINGLES_PER_BATCH = 2048
_NUM_SALTS = 4096


def find_exact_edges(
    sets: DataFrame, threshold: float, sets_per_block: int
) -> DataFrame:
    """Return edges (`doc_id`, `linked_id`, `links`) connecting similar sets; `links` sums to each set's match count.

    `sets` must be materialized and have `doc_id`, `group`, distinct `shingles` and `copies` (the set's multiplicity).
    """
    sets = _with_core_flag(
        sets.withColumn("salt", pmod(F.hash("doc_id"), _NUM_SALTS)),
        threshold,
        sets_per_block,
    )
    in_core = col("in_core")
    load = greatest(lit(1 / sets_per_block), size("shingles") / _BLOCK_SHINGLES)
    block_layouts = sets.groupBy("group").agg(
        ceil(total(when(~in_core, load))).alias("rim_blocks"),
        ceil(total(when(in_core, load))).alias("core_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("doc_id"))).alias("core_id"),
    )
    sets = Lookup(block_layouts, ["group"]).join(sets, "salt")
    core_edges = sets.filter(in_core).select(
        "doc_id", "core_id", col("core_copies") - col("copies")
    )

    # Non-core (rim) blocks are numbered first and pair with every block in the group; core blocks only with rim blocks.
    rim_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    id_hash = xxhash64("doc_id")
    paired_block = explode(
        sequence(
            lit(0), when(in_core, rim_blocks).otherwise(rim_blocks + core_blocks) - 1
        )
    )
    block = when(in_core, rim_blocks + pmod(id_hash, core_blocks)).otherwise(
        pmod(id_hash, rim_blocks)
    )
    tiles = (
        sets.filter(rim_blocks > 0)
        .select(
            "group",
            "doc_id",
            "copies",
            "shingles",
            block.alias("block"),
            paired_block.alias("met"),
        )
        .withColumns({"left": least("block", "met"), "right": greatest("block", "met")})
    )
    compare = partial(_compare_blocks, threshold=threshold)
    rim_edges = map_groups(
        tiles,
        ["group", "left", "right"],
        compare,
        "doc_id bigint, linked_id bigint, links bigint",
    )
    return rim_edges.union(core_edges).filter(col("links") > 0)


def _with_core_flag(
    sets: DataFrame, threshold: float, sets_per_block: int
) -> DataFrame:
    """Add `in_core`. A group's centre is the shingles in over half its sets, so at most twice the mean set size."""
    large_groups = Lookup(
        sets.groupBy("group").count().filter(col("count") > sets_per_block), ["group"]
    )
    shingles = large_groups.join(sets, "salt").select(
        "group", "count", explode("shingles").alias("shingle")
    )
    frequent = (
        shingles.groupBy("group", "count", "shingle")
        .agg(count("*").alias("uses"))
        .filter("2 * uses > count")
    )
    centres = Lookup(
        frequent.groupBy("group").agg(collect_list("shingle").alias("centre")),
        ["group"],
    )
    is_near_centre = _jaccard(col("shingles"), col("centre")) >= (1 + threshold) / 2
    flagged = centres.join(sets, "salt", "left").withColumn(
        "in_core", col("centre").isNotNull() & is_near_centre
    )
    return checkpoint_and_cleanup(flagged.drop("centre"))


def _jaccard(left: Column, right: Column) -> Column:
    return (size(left) + size(right)) / size(array_union(left, right)) - 1


def _compare_blocks(tile: pa.Table, threshold: float) -> tuple:
    doc_ids, copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    sizes = value_lengths(tile["shingles"])
    intersections = _intersection_sizes(flatten_values(tile["shingles"]), sizes)
    adjacency = (
        intersections >= threshold * (sizes[:, None] + sizes - intersections) - 1e-9
    )
    adjacency &= blocks[:, None] == tile["met"].to_numpy()
    np.fill_diagonal(adjacency, False)
    id_order = np.argsort(doc_ids)
    roots = local_roots(
        *np.nonzero(np.triu(adjacency[id_order][:, id_order])), len(doc_ids)
    )
    return doc_ids[id_order], doc_ids[id_order[roots]], (adjacency @ copies)[id_order]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    order = np.argsort(shingles)
    row_idx = segment_ids(sizes)[order]
    col_idx = segment_ids(runs(shingles[order])[1])
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, col_idx[-1] + 1, _SHINGLES_PER_BATCH):
        batch_slice = slice(
            *np.searchsorted(col_idx, [start, start + _SHINGLES_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sizes), col_idx[batch_slice][-1] + 1 - start), np.float32
        )
        incidence[row_idx[batch_slice], col_idx[batch_slice] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
