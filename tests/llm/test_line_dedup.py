"""Test line deduplication against a brute-force search of earlier lines, and its suffix array against a plain sort."""

import os
from collections import Counter, defaultdict
from itertools import takewhile

from corpus_pipeline import remove_line_repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, texts_by_id, documents
from tests.support import frame, collect_rows
from visitloom.llm.line_dedup import remove_repeated_lines
from visitloom.llm.queries import deduplicated_lines
from visitloom.llm.suffix_array import rank_suffixes


def brute_force_line_dedup(texts, min_lines, min_chars, passage_words=50):
    """Return each document's deduplicated text and the (first line, length) of each removed run."""
    seen, results = defaultdict(list), {}
    for doc_id, text in texts_by_id(texts).items():
        raw_lines = text.split("\n")
        line_numbers = [
            line_no for line_no, line in enumerate(raw_lines) if line.strip(" \t\r")
        ]
        lines = [raw_lines[line_no].strip(" \t\r") for line_no in line_numbers]
        runs, removed, max_end = [], set(), 0
        for position, line in enumerate(lines):
            length = max(
                (
                    len(os.path.commonprefix([lines[position:], suffix]))
                    for suffix in seen[line]
                ),
                default=0,
            )
            seen[line].append(lines[position:])
            is_maximal = position + length > max_end
            max_end = max(max_end, position + length)
            run = lines[position:max_end]
            is_passage = len(" ".join(run).split()) >= passage_words
            if is_maximal and (
                is_passage or (length >= min_lines and len("".join(run)) >= min_chars)
            ):
                runs.append((line_numbers[position], length))
                removed.update(
                    range(line_numbers[position], line_numbers[max_end - 1] + 1)
                )
        remaining_text = "\n".join(
            line for line_no, line in enumerate(raw_lines) if line_no not in removed
        )
        results[doc_id] = (
            "" if runs and not remaining_text.strip() else remaining_text
        ), runs
    return results


def test_removes_later_duplicates_of_maximal_runs(spark, large_scale):
    generator = TextGenerator(1)
    line_pool = [generator.text(size) for size in (1, 1, 2, 6, 9)] + ["", " "]
    line_pool += [f"\t{line_pool[3]}\r", generator.text(49), generator.text(50)]
    texts = [
        (
            i,
            "\n".join(
                generator.choices(
                    [*line_pool, generator.text(8)], k=generator.randint(1, 12)
                )
            ),
        )
        for i in range(150)
    ]
    texts += [(200 + i, texts[7][1]) for i in range(80)] + [
        (300, "\n".join(["again and again"] * 14)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        (
            301,
            "\n".join(
                [f"line {n} of a very long text" for n in range(20_000)]
                + line_pool[3:5]
            ),
        )
    ]

    result = remove_repeated_lines(
        documents(spark, texts, clashing=True), 2, 20, block_ranks=16
    ).collect()

    actual = {
        row.doc_id: (
            row.text or "",
            [(run.line, run.n_lines) for run in row.removed_runs],
        )
        for row in result
    }
    assert len(result) == len(actual) and actual == brute_force_line_dedup(texts, 2, 20)
    assert actual[300] == ("again and again", [(1, 13)])
    assert [row.text for row in result if row.doc_id == 9001] == [None]
    assert all(
        run.source_id <= row.doc_id for row in result for run in row.removed_runs
    )
    assert {row["rank"] for row in result} == {"extra"}


def test_suffix_rank_equals_count_of_smaller_suffixes(spark):
    generator = TextGenerator(2)
    sequences = [
        generator.choices([0, 0, 0, 1, 2, 100 + i], k=generator.randint(1, 8))
        for i in range(60)
    ]
    symbol_counts = Counter(symbol for sequence in sequences for symbol in sequence)
    rows = [
        (i, offset, symbol)
        for i, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    suffixes = {
        (i, offset): list(
            takewhile(lambda s: symbol_counts[s] > 1, sequences[i][offset:])
        )
        for i, offset, _ in rows
    }
    sorted_suffixes = sorted(filter(None, suffixes.values()))

    ranked = rank_suffixes(frame(spark, rows, "doc_id bigint, place int, symbol int"))

    actual = {
        (doc_id, offset): rank
        for doc_id, offset, rank in collect_rows(
            ranked.select("doc_id", "place", "rank")
        )
    }
    assert actual == {
        position: sorted_suffixes.index(suffix)
        for position, suffix in suffixes.items()
        if suffix
    }


def test_removes_duplicate_single_line_paragraph(spark):
    generator = TextGenerator(3)
    paragraph = generator.text(50)
    notice = generator.text(49)
    texts = [
        (1, f"{paragraph}\nfirst\n{notice}"),
        (2, f"{notice}\nsecond\n{paragraph}\nend"),
        (3, paragraph),
    ]

    result = remove_repeated_lines(documents(spark, texts))

    assert sorted(collect_rows(result.select("doc_id", "text"))) == [
        texts[0],
        (2, f"{notice}\nsecond\nend"),
        (3, ""),
    ]


def test_removes_single_duplicate_lines_when_configured(spark):
    docs = documents(spark, [(2, "menu\nsecond"), (1, "first\nmenu")])
    result = remove_repeated_lines(docs, min_lines=1, min_chars=1)
    assert sorted(collect_rows(result.select("doc_id", "text"))) == [
        (1, "first\nmenu"),
        (2, "second"),
    ]


def test_query_and_pipeline_stage_remove_short_single_line_duplicates(spark, tmp_path):
    boilerplate = ["Share this page\n", "*\n", ""]
    texts = [(i, f"top {i}\n{boilerplate[i % 3]}bottom {i}") for i in range(30)] + [
        (30, "brief"),
        (31, "brief"),
    ]
    expected = (
        texts[:2]
        + [(i, f"top {i}\nbottom {i}") for i in range(2, 30)]
        + [(30, "brief")]
    )
    docs = documents(spark, texts)
    data_dir = str(tmp_path)
    docs.write.parquet(f"{data_dir}/documents.parquet")

    assert sorted(
        collect_rows(deduplicated_lines(spark, data_dir).select("doc_id", "text"))
    ) == [*expected, (31, "")]
    assert (
        sorted(
            collect_rows(
                remove_line_repeats(spark, docs, data_dir).select("doc_id", "text")
            )
        )
        == expected
    )
