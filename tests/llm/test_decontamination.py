"""Test that the q-gram filter and banded alignment find the same matches as a full alignment."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    read_parquet_rows,
)
from tests.support import frame, collect_rows
from visitloom.llm import qgram_index
from visitloom.llm.decontamination import drop_contaminated, with_benchmark_matches
from visitloom.llm.qgram_index import QGramIndex, normalize_texts
from visitloom.llm.queries import benchmark_overlap

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_edit_distance(pattern, text):
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.minimum(row + 1, np.append(row[0] + 1, row[:-1] + (text != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def add_typos(generator, text, n_edits):
    chars = list(text)
    edit_type = generator.choice([None, "", "zq"])
    for position in generator.sample(range(len(text)), n_edits):
        replacement = (
            generator.choice(["", "q", "zq"]) if edit_type is None else edit_type
        )
        chars[position] = replacement.replace("z", chars[position])
    return "".join(chars)


@pytest.mark.parametrize(
    ("q", "error_rate", "hits_at_a_time"), [(7, 0.1, 1 << 19), (4, 0.2, 300)]
)
def test_index_matches_full_alignment(monkeypatch, q, error_rate, hits_at_a_time):
    monkeypatch.setattr(qgram_index, "_HITS_AT_A_TIME", hits_at_a_time)
    generator = TextGenerator(6)
    items = [generator.text(size) for size in (7, 9, 14, 20)] + ["ha" * 20]
    patterns = [normalize_texts([item])[0][:-1] for item in items]
    texts = [
        f"{generator.text(generator.randint(0, 3))}{add_typos(generator, item, edits)}{generator.text(generator.randint(0, 3))}"
        for item in items
        for edits in range(0, len(item) // 4)
    ] + [items[3][:60], items[3][60:], ""]

    actual = {}
    for text, pattern, edits in QGramIndex(patterns, error_rate, q).search(texts):
        actual[text, pattern] = min(edits, actual.get((text, pattern), edits))

    normalized = [normalize_texts([text])[0][:-1] for text in texts]
    edits = {
        (t, p): min_edit_distance(patterns[p], normalized[t])
        for t in range(len(texts))
        for p in range(len(patterns))
    }
    assert actual == {
        (t, p): n for (t, p), n in edits.items() if n <= len(patterns[p]) * error_rate
    }


@pytest.mark.parametrize(
    ("q", "error_rate", "hits_at_a_time"), [(7, 0.1, 1 << 19), (4, 0.2, 300)]
)
def test_windowed_index_matches_full_alignment(
    monkeypatch, q, error_rate, hits_at_a_time
):
    monkeypatch.setattr(qgram_index, "_HITS_AT_A_TIME", hits_at_a_time)
    generator = TextGenerator(8)
    window_sizes = (40, 60)
    items = [generator.text(size) for size in (6, 9, 32)] + ["ha" * 25]
    patterns = [normalize_texts([item])[0][:-1] for item in items]
    excerpts = [
        item[start : start + generator.randint(36, 75)]
        for item in items
        for start in range(0, len(item) - 30, 9)
    ]
    texts = [
        f"{generator.text(1)}{add_typos(generator, excerpt, generator.randint(0, 10))}{generator.text(1)}"
        for excerpt in excerpts
    ]

    actual, expected = {}, {}
    for text, pattern, edits in QGramIndex(
        patterns, error_rate, q, window_sizes
    ).search(texts):
        actual[text, pattern] = min(edits, actual.get((text, pattern), edits))

    for t, p in np.ndindex(len(texts), len(patterns)):
        text, pattern = normalize_texts([texts[t]])[0][:-1], patterns[p]
        for window in (
            pattern[i : i + n]
            for n in window_sizes
            for i in range(max(len(pattern) - n, 0) + 1)
        ):
            if (edits := min_edit_distance(window, text)) <= len(window) * error_rate:
                expected[t, p] = min(edits, expected.get((t, p), edits))
    assert actual == expected and len(set(actual.values())) > 2


def test_detects_excerpt_at_any_offset(spark):
    generator = TextGenerator(9)
    item = generator.text(70)
    excerpts = [
        item[start : start + size]
        for size in (72, 100, 150)
        for start in range(len(item) - size + 1)
    ]
    texts = [
        (i, f"{generator.text(9)} {excerpt} {generator.text(9)}")
        for i, excerpt in enumerate(excerpts)
    ]
    docs = documents(spark, [*texts, (-1, generator.text(70))])
    benchmark = frame(spark, [(1, item)], BENCHMARK_SCHEMA)

    result = with_benchmark_matches(docs, benchmark).collect()

    actual = {row.doc_id: list(map(tuple, row.benchmark_matches)) for row in result}
    assert actual == {-1: []} | dict.fromkeys(range(len(excerpts)), [(0, 1)])
    assert collect_rows(drop_contaminated(docs, benchmark).select("doc_id")) == [(-1,)]


def test_detects_near_duplicate_with_contiguous_edits(spark):
    item = TextGenerator(10).text(40).replace(" ", "e")[:120]
    docs = documents(
        spark,
        [(edits, item[:54] + "q" * edits + item[54 + edits :]) for edits in (12, 13)],
    )
    assert collect_rows(
        drop_contaminated(docs, frame(spark, [(1, item)], BENCHMARK_SCHEMA)).select(
            "doc_id"
        )
    ) == [(13,)]


@pytest.mark.parametrize("index_chars", [2_000_000, 300])
def test_handles_full_partial_reformatted_and_absent_items(spark, index_chars):
    generator = TextGenerator(7)
    long = generator.text(90)
    short = generator.text(9)
    null_id_text = generator.text(12)
    items = [
        (1, long),
        (2, short),
        (2, short),
        (2, f"{short}s"),
        (None, null_id_text),
        (3, None),
        (4, ""),
        (5, "id"),
    ]
    texts = [
        (1, f"{generator.text(200_000)} {short}"),
        (2, long.upper().replace(" ", " ,\n")),
        (3, f"{generator.text(9)} {long[150:380]}"),
        (4, f"{null_id_text}. {short[:20]}q{short[20:]}"),
        (5, long[100:160]),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, clashing=True)
    benchmark = frame(spark, items, BENCHMARK_SCHEMA)

    result = (
        with_benchmark_matches(docs, benchmark, index_chars=index_chars)
        .drop("text")
        .collect()
    )

    actual = {
        row.doc_id: list(map(tuple, row.benchmark_matches))
        for row in result
        if row.benchmark_matches
    }
    assert actual == {1: [(0, 2)], 2: [(0, 1)], 3: [(0, 1)], 4: [(0, None), (1, 2)]}
    assert len(result) == len(texts)


def test_empty_benchmark_drops_no_rows(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, clashing=True)
    clean_docs = drop_contaminated(docs, frame(spark, [], BENCHMARK_SCHEMA))
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(
        EDGE_CASE_TEXTS
    )


def test_benchmark_overlap_flags_documents_containing_an_item(spark, shop_dir):
    items = [text for (text,) in read_parquet_rows(shop_dir, "benchmark", "text")]
    texts = read_parquet_rows(shop_dir, "documents", "doc_id", "text")
    flags = dict(
        collect_rows(
            benchmark_overlap(spark, shop_dir).select("doc_id", "contaminated")
        )
    )
    assert flags == {
        doc_id: any(item in text for item in items) for doc_id, text in texts
    }
