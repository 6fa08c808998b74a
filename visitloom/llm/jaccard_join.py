"""Cluster near-duplicate documents using a Jaccard similarity join on word shingles.

Exact duplicates are collapsed first. `chosen_path` then generates candidate edges, and `exact_links` verifies each
connected component against the full shingle sets. There are no false positives, and a similar pair is missed only if
no path of candidate edges connects its two documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from visitloom.llm.arrays import runs
from visitloom.llm.batches import MEGABYTE, map_slices, to_binary_array, to_list_array
from visitloom.llm.chosen_path import PathSearchConfig, find_candidate_edges
from visitloom.llm.components import connected_components
from visitloom.llm.documents import (
    checkpoint_and_cleanup,
    fingerprint,
    deduplicate_by_id,
    sanitize_text,
)
from visitloom.llm.exact_links import find_exact_edges
from visitloom.llm.shingles import (
    SIGNATURE_SIZE,
    hash_shingles,
    compute_minhash_signatures,
)


def cluster_by_jaccard(
    docs: DataFrame,
    config: PathSearchConfig = PathSearchConfig(),
    shingle_words: int = 5,
    sets_per_block: int = 512,
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in its connected component) and `n_links` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `config.threshold`. A shingle
    is `shingle_words` consecutive words, lowercased and split on whitespace. `n_links` includes exact duplicates. A
    shorter text forms a single shingle, so null, empty and blank texts are duplicates of each other. Null and duplicate
    ids are handled by `deduplicate_by_id`. Other columns are ignored. `sets_per_block` controls task size and does not
    affect the result.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    )
    signatures = map_slices(
        texts.withColumn("print", fingerprint(col("text"))),
        partial(_compute_batch_signatures, width=shingle_words),
        "doc_id bigint, print binary, signature array<int>, sketch binary, bits bigint",
        "text",
        3 * MEGABYTE,
    )
    signatures = checkpoint_and_cleanup(signatures)
    canonical = checkpoint_and_cleanup(
        signatures.groupBy("print").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    canonical_signatures = checkpoint_and_cleanup(
        signatures.join(canonical, "doc_id", "semi").drop("print")
    )

    components = connected_components(
        find_candidate_edges(canonical_signatures, config)
    )
    members = components.union(components.select("root", "root").distinct()).join(
        canonical.drop("print"), "doc_id"
    )
    shingle_sets = map_slices(
        texts.join(members.hint("shuffle_hash"), "doc_id"),
        partial(_build_shingle_sets, width=shingle_words),
        "doc_id bigint, group bigint, copies bigint, shingles array<bigint>",
        "text",
    )
    edges = checkpoint_and_cleanup(
        find_exact_edges(
            checkpoint_and_cleanup(shingle_sets), config.threshold, sets_per_block
        )
    )

    clusters = (
        canonical.join(connected_components(edges), "doc_id", "left")
        .join(
            edges.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .select(
            "print",
            coalesce("root", "doc_id").alias("class_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    return signatures.join(clusters, "print").select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, config: PathSearchConfig = PathSearchConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `cluster_by_jaccard` cluster, with its columns unchanged."""
    docs = deduplicate_by_id(docs)
    duplicates = cluster_by_jaccard(docs, config).filter(
        col("class_id") != col("doc_id")
    )
    return docs.join(
        checkpoint_and_cleanup(duplicates.select("doc_id")).hint("shuffle_hash"),
        "doc_id",
        "anti",
    )


def _compute_batch_signatures(batch: pa.RecordBatch, width: int) -> tuple:
    signatures = compute_minhash_signatures(*hash_shingles(batch["text"], width))
    sizes = np.full(len(batch), SIGNATURE_SIZE)
    sketches = to_binary_array((signatures >> 24).astype(np.uint8).ravel(), sizes)
    sign_bits = np.packbits(signatures[:, :64] < 0, axis=1).view(np.int64).ravel()
    return (
        batch["doc_id"],
        batch["print"],
        to_list_array(signatures.ravel(), sizes),
        sketches,
        sign_bits,
    )


def _build_shingle_sets(batch: pa.RecordBatch, width: int) -> tuple:
    hashes, counts = hash_shingles(batch["text"], width)
    sorted_shingles = [
        np.sort(shingles)
        for shingles in np.split(hashes.view(np.int64), np.cumsum(counts)[:-1])
    ]
    return (
        batch["doc_id"],
        batch["root"],
        batch["copies"],
        [shingles[runs(shingles)[0]] for shingles in sorted_shingles],
    )
