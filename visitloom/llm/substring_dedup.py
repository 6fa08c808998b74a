"""Exact substring deduplication: use suffix sorting to remove byte spans that occur in an earlier document.

Column-wise BWT construction needs one round per byte of the longest string, and one machine per collection. Texts are
therefore split into short chunks such that identical windows land in the same bounded collection (`anchors`), and each
collection is sorted by one task (`collection_bwt`). Adjacent suffixes with a common prefix of at least one window are
duplicates, and the one with the smallest `doc_id` is the first occurrence. Hashes are used only to partition the
chunks; matches are determined by comparing bytes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
)

from visitloom.functions.numbers import total
from visitloom.llm.anchors import find_shared_chunks
from visitloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from visitloom.llm.batches import (
    MEGABYTE,
    flatten_bytes,
    flatten_values,
    value_lengths,
    map_buckets,
    map_slices,
    to_binary_array,
)
from visitloom.llm.collection_bwt import scratch_files, sort_suffixes
from visitloom.llm.documents import (
    checkpoint_and_cleanup,
    checkpoint_bucketed_by_id,
    fingerprint,
    deduplicate_by_id,
    sanitize_text,
)
from visitloom.operators.lookup import Lookup
from visitloom.storage import qualify_path, get_shared_folder

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start:int,stop:int>>, kept binary"

_BUCKET_BYTES = 8 * MEGABYTE
# Per-row overhead in a task, so that very short texts also count towards the bucket size.
_ROW_BYTES = 64


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, chunks_per_collection: int = 12_000
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs in a document with a smaller `doc_id`.

    Substrings are matched against the original input and never cross document boundaries; repeats within a document
    are ignored. Returns `doc_id`, `n_bytes`, `removed` (the maximal spans, as `start` and `stop` byte offsets) and
    `kept` (the remaining UTF-8 bytes, which may be cut mid-character). Null text is treated as empty, and texts shorter
    than the window are unchanged. Null and duplicate ids are handled by `deduplicate_by_id`. Other columns are ignored.

    `chunks_per_collection` is the target collection size. It does not affect the result.
    """
    if not 10 <= window <= 200:
        raise ValueError("The window must be 10 to 200 bytes.")
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    )
    texts = docs.select("doc_id", col("text").cast("binary").alias("data"))

    # An exact duplicate of an earlier text contains no first occurrences, so only the first copy is chunked.
    fingerprints = texts.select(
        "doc_id", fingerprint(col("data")).alias("print"), length("data").alias("size")
    )
    text_groups = fingerprints.groupBy("print", "size").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    copy_counts = checkpoint_and_cleanup(text_groups.drop("print"))
    originals = copy_counts.drop("copies")
    size = col("size")
    total_bytes, stored_bytes = copy_counts.agg(
        total(size), total(col("copies") * (size + _ROW_BYTES))
    ).first()

    # The texts are joined three times. Bucket them and the intermediate results alike to shuffle the texts only once.
    n_buckets = _choose_bucket_count(docs.sparkSession, stored_bytes)
    texts = checkpoint_bucketed_by_id(texts, n_buckets)
    shared_chunks = checkpoint_bucketed_by_id(
        find_shared_chunks(
            _shuffle_hash_join(texts, originals, "semi"), window, total_bytes
        ),
        n_buckets,
    )

    chunks = map_slices(
        _shuffle_hash_join(texts, shared_chunks, "inner"),
        partial(_extract_chunk_bytes, window=window),
        "doc_id bigint, start int, anchor int, piece binary",
        "data",
    )
    first_occurrence_aggs = F.min("doc_id").alias("doc_id"), min_by(
        "start", "doc_id"
    ).alias("start")
    distinct_chunks = checkpoint_and_cleanup(
        chunks.groupBy("anchor", "piece").agg(*first_occurrence_aggs)
    )
    masks_agg = collect_list(struct("start", "size", "mask")).alias("firsts")
    chunk_masks = _find_first_occurrences(
        distinct_chunks, window, chunks_per_collection
    ).repartition(n_buckets, "doc_id")
    first_occurrences = checkpoint_bucketed_by_id(
        chunk_masks.groupBy("doc_id").agg(masks_agg), n_buckets
    )

    match_info = _shuffle_hash_join(
        _shuffle_hash_join(originals, shared_chunks.drop("anchors"), "left"),
        first_occurrences,
        "left",
    )
    return map_slices(
        _shuffle_hash_join(texts, match_info, "left"),
        partial(_remove_repeated_spans, window=window),
        _RESULT_SCHEMA,
        "data",
    )


def _choose_bucket_count(spark: SparkSession, stored_bytes: int) -> int:
    target_buckets = max(
        stored_bytes // _BUCKET_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _shuffle_hash_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`, building the hash table from the narrow right side to avoid sorting the texts."""
    return left.join(right.hint("shuffle_hash"), "doc_id", how)


def _extract_chunk_bytes(batch: pa.RecordBatch, window: int) -> tuple:
    text_idx = segment_ids(value_lengths(batch["starts"]))
    starts = flatten_values(batch["starts"])
    sizes = flatten_values(batch["windows"]).astype(np.int64) + window - 1
    padded = np.concatenate(
        [flatten_bytes(batch["data"]), np.zeros(sizes.max(), np.uint8)]
    )
    sliding_view = np.lib.stride_tricks.sliding_window_view(padded, sizes.max())
    rows = sliding_view[
        lengths_to_offsets(value_lengths(batch["data"]))[text_idx] + starts
    ]
    chunks = to_binary_array(rows[np.arange(sizes.max()) < sizes[:, None]], sizes)
    return (
        batch["doc_id"].take(text_idx),
        starts,
        flatten_values(batch["anchors"]),
        chunks,
    )


def _find_first_occurrences(
    chunks: DataFrame, window: int, chunks_per_collection: int
) -> DataFrame:
    """Return `doc_id`, `start` and `size` of distinct chunks, with a `mask` of windows found in no earlier document."""
    spark = chunks.sparkSession
    n_collections = max(1, math.ceil(chunks.count() / chunks_per_collection))
    chunks = chunks.withColumns(
        {"collection": pmod("anchor", n_collections), "size": length("piece")}
    )
    counts = chunks.groupBy("collection").count()
    skewed_collections = Lookup(
        counts.filter(col("count") > 3 * chunks_per_collection), ["collection"]
    )
    mark_collection = partial(
        _mark_first_occurrences,
        window=window,
        shared_uri=qualify_path(spark, get_shared_folder(spark)),
    )
    schema = "doc_id bigint, start int, size int, mask bigint"
    chunk_masks = map_buckets(
        skewed_collections.join(chunks, "doc_id", "anti"),
        "collection",
        n_collections,
        mark_collection,
        schema,
    )

    # One anchor can appear in any number of distinct chunks, which skews its collection. Explode skewed collections
    # into individual windows and let Spark group them by their bytes.
    offset = explode(sequence(lit(0), col("size") - window)).alias("offset")
    windows = (
        skewed_collections.join(chunks, "doc_id", "semi")
        .select("*", offset)
        .select(
            "doc_id",
            "start",
            "size",
            "offset",
            substring("piece", col("offset") + 1, window).alias("bytes"),
        )
    )
    first_occurrences = windows.groupBy("bytes").agg(F.min("doc_id").alias("doc_id"))
    windows_by_chunk = windows.join(
        first_occurrences, ["bytes", "doc_id"], "semi"
    ).groupBy("doc_id", "start", "size")
    return chunk_masks.union(
        windows_by_chunk.agg(bit_or(expr("shiftleft(1L, offset)")))
    )


def _mark_first_occurrences(
    collection: pa.Table, window: int, shared_uri: str
) -> tuple:
    sizes = value_lengths(collection["piece"])
    with scratch_files(shared_uri) as files:
        suffixes, lcp = sort_suffixes(
            flatten_bytes(collection["piece"].combine_chunks()), sizes, files
        )
    is_window_start = np.zeros(len(suffixes), bool)
    is_window_start[
        concat_ranges(lengths_to_offsets(sizes)[:-1], sizes - window + 1)
    ] = True
    windows = np.flatnonzero(is_window_start[suffixes])
    chunk_idx = segment_ids(sizes)[suffixes[windows]]
    offset = suffixes[windows] - lengths_to_offsets(sizes)[chunk_idx]
    doc_ids = collection["doc_id"].to_numpy()[chunk_idx]

    interval_starts = np.flatnonzero(lcp[windows] < window)
    is_first = doc_ids == np.repeat(
        np.minimum.reduceat(doc_ids, interval_starts),
        np.diff(interval_starts, append=len(windows)),
    )
    masks = np.zeros(len(sizes), np.int64)
    np.add.at(masks, chunk_idx[is_first], 1 << offset[is_first])
    marked_idx = np.flatnonzero(masks)
    return (
        *(collection[name].take(marked_idx) for name in ("doc_id", "start", "size")),
        masks[marked_idx],
    )


def _remove_repeated_spans(batch: pa.RecordBatch, window: int) -> tuple:
    chunks = list(
        zip(
            flatten_values(batch["starts"]).tolist(),
            flatten_values(batch["windows"]).tolist(),
        )
    )
    first_occurrences = list(
        zip(
            *(
                field.to_numpy().tolist()
                for field in pc.list_flatten(batch["firsts"]).flatten()
            )
        )
    )
    chunk_offsets, first_offsets = (
        lengths_to_offsets(value_lengths(batch[name])) for name in ("starts", "firsts")
    )
    removed_spans, remaining_bytes = [], []
    for row, (data, is_duplicate) in enumerate(
        zip(batch["data"].to_pylist(), batch["size"].is_null().to_pylist())
    ):
        if is_duplicate:
            spans = [(0, len(data))] if len(data) >= window else []
        else:
            doc_chunks = chunks[chunk_offsets[row] : chunk_offsets[row + 1]]
            spans = _find_repeated_spans(
                data,
                doc_chunks,
                first_occurrences[first_offsets[row] : first_offsets[row + 1]],
                window,
            )
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        removed_spans.append(spans)
        remaining_bytes.append(
            b"".join(data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
        )
    return batch["doc_id"], value_lengths(batch["data"]), removed_spans, remaining_bytes


def _find_repeated_spans(
    data: bytes, chunks: list[tuple], first_occurrences: list[tuple], window: int
) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by a document's repeated windows.

    Every window of a shared chunk is a repeat unless it is marked as a first occurrence in a chunk with the same bytes.
    """
    masks: dict[bytes, int] = defaultdict(int)
    for start, size, mask in first_occurrences:
        masks[data[start : start + size]] |= mask
    spans: list[tuple[int, int]] = []
    for start, n_windows in chunks:
        if (
            repeat_mask := ~masks.get(data[start : start + n_windows + window - 1], 0)
            & (1 << n_windows) - 1
        ):
            # All windows in a chunk overlap, so its repeats form a single span.
            begin = start + (repeat_mask & -repeat_mask).bit_length() - 1
            stop = start + repeat_mask.bit_length() - 1 + window
            spans.append(
                (spans.pop()[0] if spans and begin <= spans[-1][1] else begin, stop)
            )
    return spans
