"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

`split_into_chunks` tokenizes, `pack_chunks` assigns chunks to sequences, and `assemble_sequences` builds the sequences.
Packing uses only chunk lengths, so tokens are not shuffled until their assignment is known.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from visitloom.llm import bin_search
from visitloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from visitloom.llm.batches import map_groups, map_slices, to_binary_array
from visitloom.llm.documents import deduplicate_by_id, sanitize_text
from visitloom.llm.tokens import SLICE_BYTES, ArrayTokenizer
from visitloom.storage import checkpoint

SEQUENCE_TOKENS = 4096


def split_into_chunks(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split it into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32 token ids). A null or empty text yields one chunk containing `eos_id`. Null and duplicate ids
    are handled by `deduplicate_by_id`; identical texts with different ids are all kept. Other columns are ignored.
    """
    tokenizer = ArrayTokenizer(vocabulary)

    def chunk_batch(batch: pa.RecordBatch) -> tuple:
        token_ids, counts = tokenizer.encode(batch["text"])
        token_ids = np.insert(token_ids.astype("<u4"), np.cumsum(counts), eos_id)
        counts = counts + 1
        chunks_per_doc = -(-counts // capacity)
        doc_idx = segment_ids(chunks_per_doc)
        chunk_idx = concat_ranges(0, chunks_per_doc)
        lengths = np.minimum(counts[doc_idx] - chunk_idx * capacity, capacity)
        return (
            batch["doc_id"].take(doc_idx),
            chunk_idx,
            chunk_idx * capacity,
            lengths,
            to_binary_array(token_ids, lengths),
        )

    texts = deduplicate_by_id(docs.select("doc_id", sanitize_text().alias("text")))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_slices(texts, chunk_batch, schema, "text", SLICE_BYTES)


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 25_000
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `split_into_chunks`. Each sequence is contiguous from offset 0.

    Chunks are hash-partitioned into shards of about `shard_pieces` rows, so each shard follows the corpus's length
    distribution, and are then packed with `bin_search`. Sharding costs at most one partially filled sequence per shard.
    Equal-length chunks are assigned in id order, so the result does not depend on the input partitioning.
    """
    checkpointed = checkpoint(chunks.drop("sequence_id", "offset"))
    num_chunks, max_length = checkpointed.agg(count("*"), F.max("length")).first()
    if num_chunks and max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit into {capacity}."
        )
    num_shards = max(1, math.ceil(num_chunks / shard_pieces))
    lengths = checkpointed.select(
        "doc_id",
        "piece",
        "length",
        pmod(xxhash64("doc_id", "piece"), num_shards).alias("shard"),
    )
    assignments = map_groups(
        lengths.repartition(num_shards, "shard"),
        ["shard"],
        partial(_pack_shard, capacity=capacity),
        "doc_id bigint, piece int, sequence_id bigint, offset bigint",
    )
    # Use a shuffle hash join with the narrow side as the build side to avoid sorting the tokens.
    return checkpointed.join(assignments.hint("shuffle_hash"), ["doc_id", "piece"])


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and its chunks' `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _pack_shard(shard: pa.Table, capacity: int) -> tuple:
    shard = shard.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    lengths = shard["length"].to_numpy()
    sizes = lengths.tolist()
    bins = bin_search.improve_packing(
        bin_search.best_fit_decreasing(sizes, capacity), sizes, capacity
    )
    order = np.concatenate(bins)
    chunks_per_bin = np.array([len(items) for items in bins])
    shard_offsets = lengths_to_offsets(lengths[order])
    bin_idx = segment_ids(chunks_per_bin)
    offsets = (
        shard_offsets[:-1] - shard_offsets[lengths_to_offsets(chunks_per_bin)[bin_idx]]
    )
    return (
        shard["doc_id"].take(order),
        shard["piece"].take(order),
        shard["shard"][0].as_py() << 32 | bin_idx,
        offsets,
    )
