"""Split texts into short chunks so that identical byte windows always fall in chunks with the same anchor.

A window's anchor is its minimum n-gram hash (a minimizer), which depends only on its bytes. A chunk is a run of
consecutive windows with the same anchor. A chunk whose anchor is unique to its document shares no window with any
other document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from visitloom.llm.arrays import (
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)
from visitloom.llm.batches import (
    MEGABYTE,
    flatten_bytes,
    flatten_values,
    value_lengths,
    map_buckets,
    map_slices,
    to_list_array,
)

# Chunks are shuffled as parallel arrays, many per row, because there is roughly one chunk per 12 bytes of text.
_FIELDS = ("doc_ids", "anchors", "starts", "windows")
_ARRAYS_SCHEMA = "anchors array<int>, starts array<int>, windows array<tinyint>"
_BUCKETED_SCHEMA = f"bucket int, doc_ids array<bigint>, {_ARRAYS_SCHEMA}"

_TEXT_BYTES_PER_BUCKET = 8 * MEGABYTE
_HASH_BATCH_SIZE = 1 << 15


def find_shared_chunks(texts: DataFrame, window: int, total_bytes: int) -> DataFrame:
    """Find the chunks of `data` whose anchor may also occur under another `doc_id`.

    Returns one row per document with such chunks, holding their `anchors`, `starts` and window counts (`windows`) in
    text order.
    """
    buckets = max(
        total_bytes // _TEXT_BYTES_PER_BUCKET + 1,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    by_anchor = map_slices(
        texts,
        partial(_chunk_batch, window=window, buckets=buckets),
        _BUCKETED_SCHEMA,
        "data",
        4 * MEGABYTE,
    )
    by_document = map_buckets(
        by_anchor,
        "bucket",
        2 * buckets,
        partial(_filter_shared_anchors, buckets=buckets),
        _BUCKETED_SCHEMA,
    )
    return map_buckets(
        by_document,
        "bucket",
        buckets,
        _group_by_document,
        f"doc_id bigint, {_ARRAYS_SCHEMA}",
    )


def split_into_chunks(
    data: np.ndarray, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Split the texts concatenated in `data` and return each chunk's text index, anchor, start and window count."""
    num_grams = min(window // 2 - 2, 32)
    offsets = lengths_to_offsets(lengths)
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[stops] = True
    padded = np.concatenate([data, np.zeros(window, np.uint8)])
    anchors = [np.zeros(0, np.uint64)]
    for begin in range(0, len(data), _HASH_BATCH_SIZE):
        min_hashes = _window_min_hashes(
            padded[begin : begin + _HASH_BATCH_SIZE + window],
            window - num_grams + 1,
            num_grams,
        )
        is_start[begin + 1 : begin + len(min_hashes)] |= (
            min_hashes[1:] != min_hashes[:-1]
        )
        anchors.append(
            min_hashes[np.flatnonzero(is_start[begin : begin + len(min_hashes) - 1])]
        )

    bounds = np.flatnonzero(is_start)
    text_idx = segment_ids(np.diff(np.searchsorted(bounds, offsets)))
    # Skip windows that cross into the next text. Periodic text has long anchor runs, which produce multiple chunks.
    chunks_per_run = np.where(
        bounds[:-1] < stops[text_idx], -(-np.diff(bounds) // num_grams), 0
    )
    run_idx = segment_ids(chunks_per_run)
    starts = bounds[run_idx] + concat_ranges(0, chunks_per_run) * num_grams
    text_idx = text_idx[run_idx]
    return (
        text_idx,
        mix64(np.concatenate(anchors)[run_idx]),
        starts - offsets[text_idx],
        np.minimum(bounds[run_idx + 1] - starts, num_grams),
    )


def _window_min_hashes(data: np.ndarray, gram_size: int, num_grams: int) -> np.ndarray:
    """Return the minimum n-gram hash of each complete window, which holds `num_grams` n-grams of `gram_size` bytes."""
    word_hashes = mix64(sliding_uint64(data))
    num_hashes = len(data) - gram_size + 1
    hashes = word_hashes[gram_size - 8 : gram_size - 8 + num_hashes].copy()
    for offset in range(0, gram_size - 8, 8):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[offset : offset + num_hashes]
    span = 1
    while span < num_grams:
        step = min(span, num_grams - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _chunk_batch(batch: pa.RecordBatch, window: int, buckets: int) -> tuple:
    text_idx, anchors, starts, windows = split_into_chunks(
        flatten_bytes(batch["data"]), value_lengths(batch["data"]), window
    )
    doc_ids = batch["doc_id"].to_numpy()[text_idx]
    bucket_ids = (anchors >> np.uint64(32)).astype(np.uint32) % np.uint32(buckets)

    # If an anchor is shared within this batch, its bucket needs only the first and last chunk to detect that. Route
    # the rest by document to a second range of buckets, so that frequent passages do not cause skew.
    order = np.argsort(anchors)
    run_starts, run_lengths = runs(anchors[order])
    first_idx = np.minimum.reduceat(order, run_starts)
    last_idx = np.maximum.reduceat(order, run_starts)
    route_by_doc = np.empty(len(order), bool)
    route_by_doc[order] = np.repeat(
        text_idx[first_idx] != text_idx[last_idx], run_lengths
    )
    route_by_doc[first_idx] = route_by_doc[last_idx] = False
    bucket_ids[route_by_doc] = buckets + _hash_to_bucket(doc_ids[route_by_doc], buckets)
    return _group_by_bucket(
        bucket_ids,
        doc_ids,
        anchors.astype(np.int32),
        starts.astype(np.int32),
        windows.astype(np.int8),
    )


def _filter_shared_anchors(dealt: pa.Table, buckets: int) -> tuple:
    doc_ids, anchors, *rest = (flatten_values(dealt[name]) for name in _FIELDS)
    is_shared = np.ones(len(anchors), bool)
    if dealt["bucket"][0].as_py() < buckets:
        order = (
            np.sort(anchors.astype(np.int64) << 32 | np.arange(len(anchors)))
            & 0xFFFFFFFF
        )
        (run_starts, run_lengths), ordered_ids = runs(anchors[order]), doc_ids[order]
        is_shared[order] = np.repeat(
            np.minimum.reduceat(ordered_ids, run_starts)
            < np.maximum.reduceat(ordered_ids, run_starts),
            run_lengths,
        )
    return _group_by_bucket(
        _hash_to_bucket(doc_ids[is_shared], buckets),
        *(field[is_shared] for field in (doc_ids, anchors, *rest)),
    )


def _group_by_document(dealt: pa.Table) -> tuple:
    doc_ids, anchors, starts, windows = (
        flatten_values(dealt[name]) for name in _FIELDS
    )
    order = np.lexsort((starts, doc_ids))
    run_starts, run_lengths = runs(doc_ids[order])
    return doc_ids[order[run_starts]], *(
        to_list_array(field[order], run_lengths) for field in (anchors, starts, windows)
    )


def _hash_to_bucket(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64)).astype(np.uint32) % np.uint32(buckets)


def _group_by_bucket(bucket_ids: np.ndarray, *fields: np.ndarray) -> tuple:
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    run_starts, run_lengths = runs(bucket_ids[order])
    return bucket_ids[order[run_starts]], *(
        to_list_array(field[order], run_lengths) for field in fields
    )
