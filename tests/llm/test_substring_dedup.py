"""Tests substring deduplication against a brute-force window set, and column-wise suffix sorting against sorted()."""

import hashlib
import os
import random
import re
from string import ascii_letters

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    texts_by_id,
    documents,
    read_parquet_rows,
)
from tests.support import frame, collect_rows, stages_run
from visitloom.llm.collection_bwt import scratch_files, sort_suffixes
from visitloom.llm.queries import deduplicated_substrings
from visitloom.llm.substring_dedup import remove_repeated_substrings


def brute_force_substring_dedup(texts, window):
    seen_windows = set()
    for doc_id, text in texts_by_id(texts).items():
        data = text.encode()
        windows, duplicate_mask = [
            data[i : i + window] for i in range(len(data) - window + 1)
        ], bytearray(len(data))
        for start, substring in enumerate(windows):
            if substring in seen_windows:
                duplicate_mask[start : start + window] = b"x" * window
        seen_windows.update(windows)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


@pytest.mark.parametrize("block", [7, 64, 100_000])
def test_suffix_and_lcp_arrays_match_naive_sort_at_any_block_size(tmp_path, block):
    rng = random.Random(block)
    strings = [
        bytes(rng.choices(b"aaab\x00\xfe", k=rng.randint(1, 20))) for _ in range(40)
    ] + [b"a" * 30] * 2
    suffixes = [string[i:] for string in strings for i in range(len(string))]
    data = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array([len(string) for string in strings])

    with scratch_files(tmp_path.as_uri()) as files:
        suffix_array, lcp = sort_suffixes(data, lengths, files, block)

    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    sorted_suffixes = sorted(suffixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(("window", "collection_pieces"), [(50, 40), (12, 12_000)])
def test_matches_brute_force_on_edge_cases_and_shared_passage(
    spark, large_scale, window, collection_pieces
):
    generator = TextGenerator(3)
    passage = generator.text(14)
    long_text = generator.text(40_000)
    texts = [
        (i, f"{generator.text(6)} {passage} {generator.text(6)}") for i in range(400)
    ]
    texts += [
        (500, long_text),
        (501, long_text[90_000:90_050]),
        (502, long_text[70_000:70_049]),
        (499, long_text[-80:]),
        (503, long_text),
    ]
    texts += [
        (600, "ab" * 200),
        (601, "ba" * 30),
        (602, "é" * 90),
        (603, "x" + "é" * 25),
        (604, generator.text(12) * 3),
    ]
    texts += [(605, long_text[100:150] + long_text[300:350]), *EDGE_CASE_TEXTS]

    result = remove_repeated_substrings(
        documents(spark, texts, clashing=True), window, collection_pieces
    )

    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    ]
    assert sorted(actual) == list(brute_force_substring_dedup(texts, window))


def test_texts_are_shuffled_once(spark, large_scale):
    # Synthetic texts of random characters, so they share no windows and do not compress.
    rng = random.Random(5)
    texts = [(i, "".join(rng.choices(ascii_letters, k=20_000))) for i in range(50)]
    docs_df = frame(spark, texts, "doc_id bigint, text string")

    with stages_run(spark) as stages:
        actual = collect_rows(
            remove_repeated_substrings(docs_df).select("doc_id", "kept")
        )

    assert sorted(actual) == [(i, text.encode()) for i, text in texts]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2 * 50 * 20_000
    assert not spark.catalog.listTables(pattern="visitloom_*")


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_nulls_duplicates_and_empty_input(spark, large_scale, copies):
    rows = [
        (None, "b" * 60),
        (1, None),
        (2, ""),
        (3, "a" * 60),
        (3, "b" * 60),
        (4, "b" * 60),
        (5, "c" + "b" * 50),
    ]

    result = remove_repeated_substrings(
        frame(spark, rows * copies, "doc_id bigint, text string")
    )

    expected = (
        [(1, 0, b""), (2, 0, b""), (3, 60, b"b" * 60), (4, 60, b""), (5, 51, b"c")]
        if copies
        else []
    )
    assert sorted(collect_rows(result.drop("removed"))) == expected


def test_query_matches_brute_force_on_stored_documents(spark, shop_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_substring_dedup(
            read_parquet_rows(shop_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert sorted(collect_rows(deduplicated_substrings(spark, shop_dir))) == expected
