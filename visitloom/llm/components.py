"""Connected components of a document graph, each labelled by its minimum document ID."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from visitloom.llm.documents import checkpoint_and_cleanup
from visitloom.storage import make_unique_path


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `doc_id` and its component's `root` for every non-root document in the edges (`doc_id`, `linked_id`).

    Each iteration shortcuts a document's edge to its minimum neighbour so that it points to that neighbour's minimum,
    and rewires its other edges to the minimum neighbours of both endpoints (Liu and Tarjan, 2019). The edge count never
    grows, and long chains halve in length.
    """
    edges = _materialize_edges(input_edges, col("doc_id"), col("linked_id"))
    while True:
        parents = checkpoint_and_cleanup(
            edges.groupBy("doc_id").agg(F.min("root").alias("own"))
        )
        joined_df = checkpoint_and_cleanup(
            edges.join(parents, "doc_id").join(
                parents.toDF("root", "above"), "root", "left"
            )
        )
        if joined_df.filter(
            (col("root") != col("own")) | col("above").isNotNull()
        ).isEmpty():
            return edges
        src = when(col("root") == col("own"), col("doc_id")).otherwise(col("own"))
        edges = _materialize_edges(joined_df, src, coalesce("above", "root"))


def local_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node ID in each node's component, given task-local edges over nodes `[0, num_nodes)`."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Write the deduplicated edges, excluding self-loops, to Parquet and read them back.

    A checkpoint would inherit the join's size estimate, which is cubed on every iteration.
    """
    edges = df.filter(src != dst).select(
        greatest(src, dst).alias("doc_id"), least(src, dst).alias("root")
    )
    path = make_unique_path(df.sparkSession, "links")
    edges.distinct().write.parquet(path)
    return df.sparkSession.read.schema(edges.schema).parquet(path)
