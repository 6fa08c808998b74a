"""Test that packed sequences contain every token exactly once and that local search reduces the bin count."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    texts_by_id,
    documents,
    read_parquet_rows,
)
from tests.llm.test_tokens import reference_token_ids
from visitloom.llm.bin_search import best_fit_decreasing, improve_packing
from visitloom.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from visitloom.llm.queries import packed_pieces


def expected_pieces(texts, capacity):
    texts = texts_by_id(texts)
    for doc_id, ids in zip(texts, reference_token_ids(texts.values())):
        for chunk_index, start in enumerate(range(0, len(ids) + 1, capacity)):
            yield doc_id, chunk_index, start, np.array(
                [*ids, 1][start : start + capacity], "<u4"
            )


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    initial = best_fit_decreasing(sizes, 10)
    assert len(initial) == 3 and len(improve_packing(initial, sizes, 10)) == 2


def test_local_search_preserves_items_and_increases_sum_of_squared_loads():
    rng = random.Random(14)
    sizes = [rng.randint(200, 500) for _ in range(2000)]
    initial = best_fit_decreasing(sizes, 1000)
    improved = improve_packing(initial, sizes, 1000)
    before, after = (
        np.array([sum(sizes[item] for item in items) for items in bins])
        for bins in (initial, improved)
    )
    assert sorted(item for items in improved for item in items) == list(
        range(len(sizes))
    )
    assert after.max() <= 1000 and after @ after > before @ before
    assert len(improved) <= 1.04 * sum(sizes) / 1000 < len(initial)


def test_sequences_preserve_tokens_of_edge_case_rows(spark, large_scale):
    generator = TextGenerator(15)
    texts = [(i, generator.text(generator.randint(0, 40))) for i in range(200)]
    texts += [
        (300, generator.text(5000)),
        (301, "a " * 63),
        (302, "a " * 64),
        *EDGE_CASE_TEXTS,
    ]
    chunks = split_into_chunks(documents(spark, texts, clashing=True), capacity=64)

    actual = []
    for row in assemble_sequences(
        pack_chunks(chunks, capacity=64, shard_pieces=150)
    ).collect():
        assert len(row.ids) <= 4 * 64 and row.offsets[0] == 0
        actual += zip(
            row.doc_ids,
            map(bytes, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])),
        )

    assert sorted(actual) == sorted(
        (doc_id, bytes(ids)) for doc_id, _, _, ids in expected_pieces(texts, 64)
    )


def test_packed_pieces_uses_minimum_number_of_sequences(spark, shop_dir):
    rows = packed_pieces(spark, shop_dir).collect()
    chunks = expected_pieces(
        read_parquet_rows(shop_dir, "documents", "doc_id", "text"), 4096
    )
    actual = sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    )
    assert actual == [
        (doc_id, index, start, len(ids), zlib.crc32(ids))
        for doc_id, index, start, ids in chunks
    ]

    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= 4096 and len(seq_lengths) == math.ceil(
        sum(seq_lengths.values()) / 4096
    )
