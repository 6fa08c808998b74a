"""Remove runs of lines that occur earlier in the corpus, using a suffix array over line hashes."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    md5,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from visitloom.llm.batches import schemas
from visitloom.llm.documents import (
    checkpoint_and_cleanup,
    deduplicate_by_id,
    sanitize_text,
)
from visitloom.llm.suffix_array import find_longest_previous_matches

_TRIM_CHARS = " \t\r"
_RUNS_TYPE = "array<struct<line:int,n_lines:int,source_id:bigint>>"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 2,
    min_chars: int = 40,
    passage_words: int = 50,
    block_ranks: int = 4096,
) -> DataFrame:
    """Remove from `text` each maximal run of lines that has an earlier occurrence, ordered by `doc_id`, then position.

    A run is removed if it has at least `min_lines` lines and `min_chars` characters, or at least `passage_words` words,
    since a copied paragraph is often a single line. `min_lines=1` also removes single boilerplate lines. Lines are
    compared after trimming spaces, tabs and CRs. Blank lines are not compared or counted, and are only dropped inside
    a removed run. Runs are detected on the original input, so the first occurrence of each line is always kept.

    Adds `removed_runs` with each run's first `line` (zero-based), `n_lines` and `source_id` (a document with an earlier
    occurrence); runs may overlap. Null and empty texts are unchanged, and a text with all lines removed becomes empty.
    Null and duplicate ids are handled by `deduplicate_by_id`. Other columns are preserved, except that an existing
    `removed_runs` is overwritten. `block_ranks` controls the task size of the suffix array scan and does not affect
    the result.
    """
    docs = deduplicate_by_id(docs.drop("removed_runs"))
    trimmed = transform(
        split(sanitize_text(), "\n"), lambda line: trim(line, lit(_TRIM_CHARS))
    )
    line_hashes = transform(array_remove(trimmed, ""), lambda line: unhex(md5(line)))
    lines = docs.select(
        col("doc_id").cast("bigint"), posexplode(line_hashes).alias("place", "symbol")
    )

    # Among runs that end on the same line, the one with the earliest start is maximal.
    runs = (
        find_longest_previous_matches(lines, block_ranks)
        .repartition("doc_id")
        .groupBy("doc_id", col("place") + col("run"))
        .agg(F.min(struct("place", "run", "source_id")).alias("maximal"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("maximal")).alias("removed_runs"))
    )
    spark_type, arrow_schema = schemas(f"text string, runs {_RUNS_TYPE}")

    def should_remove(num_lines: int, num_chars: int, num_words: int) -> bool:
        return (
            num_lines >= min_lines and num_chars >= min_chars
        ) or num_words >= passage_words

    @arrow_udf(spark_type)
    def remove_runs_udf(texts: pa.Array, batch_runs: pa.Array) -> pa.Array:
        results = (
            _remove_line_runs(text.as_py(), doc_runs.as_py() or [], should_remove)
            for text, doc_runs in zip(texts, batch_runs)
        )
        return pa.array(results, pa.struct(arrow_schema), size=len(texts))

    affected_text = when(isnotnull("removed_runs"), sanitize_text()).otherwise("")
    # Mark the UDF nondeterministic so a downstream filter on its result does not evaluate it a second time.
    result = remove_runs_udf.asNondeterministic()(affected_text, "removed_runs")
    # Use a shuffle hash join with the narrow side as the build side to avoid sorting the texts.
    joined = docs.join(
        checkpoint_and_cleanup(runs).hint("shuffle_hash"), "doc_id", "left"
    ).withColumn("removed_runs", result)
    updates = {
        "text": coalesce("removed_runs.text", "text"),
        "removed_runs": col("removed_runs.runs"),
    }
    return joined.withColumns(updates)


def _remove_line_runs(
    text: str, runs: list[dict], should_remove: Callable[[int, int, int], bool]
) -> tuple[str | None, list[tuple]]:
    """Remove runs that pass `should_remove(lines, chars, words)`; return the text (None if unchanged) and those runs."""
    lines = text.split("\n")
    sizes = [len(line.strip(_TRIM_CHARS)) for line in lines]
    nonblank_indices = [idx for idx, size in enumerate(sizes) if size]
    char_offsets = [0, *accumulate(sizes[idx] for idx in nonblank_indices)]
    word_offsets = [0, *accumulate(len(lines[idx].split()) for idx in nonblank_indices)]
    output_lines, removed_runs, position = [], [], 0
    for start, length, source_id in map(dict.values, runs):
        end = start + length
        if should_remove(
            length,
            char_offsets[end] - char_offsets[start],
            word_offsets[end] - word_offsets[start],
        ):
            removed_runs.append((nonblank_indices[start], length, source_id))
            output_lines += lines[position : nonblank_indices[start]]
            position = nonblank_indices[end - 1] + 1
    if not removed_runs:
        return None, []
    cleaned_text = "\n".join(output_lines + lines[position:])
    return cleaned_text if cleaned_text.strip(_TRIM_CHARS + "\n") else "", removed_runs
