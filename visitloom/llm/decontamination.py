"""Detect documents that contain benchmark passages, including reformatted or lightly edited copies.

The corpus is never shuffled: each task matches its own texts against a `QGramIndex` of the benchmark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    col,
    concat,
    get,
    length,
    size,
    struct,
    transform,
)

from visitloom.functions.numbers import floor_divide
from visitloom.llm.batches import MEGABYTE, batched_text_udf
from visitloom.llm.documents import sanitize_text
from visitloom.llm.qgram_index import QGramIndex, normalize_texts
from visitloom.operators.ordering import with_running_totals
from visitloom.storage import checkpoint

_MATCHES_TYPE = "array<struct<edits:int,item_id:bigint>>"


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a text to a benchmark item, ignoring case, punctuation and the amount of whitespace.

    A passage is any window of `quote_chars` (about a dozen words) or `passage_chars` characters in an item; a shorter
    item is a single passage. A text matches the item if any substring is within `error_rate` edits per character of a
    passage. Long passages catch copies whose edits are too tightly clustered for the short ones. Items shorter than
    `min_chars` characters would match by chance and are skipped. `q` only affects performance.
    """

    passage_chars: int = 128
    error_rate: float = 0.1
    min_chars: int = 30
    q: int = 7
    quote_chars: int = 70


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_chars: int = 2_000_000,
) -> DataFrame:
    """Add `benchmark_matches`: the `edits` and `item_id` of each item found anywhere in the text, fewest edits first.

    `benchmark` has `item_id` and `text` columns. Each index covers at most `index_chars` characters plus one item; a
    larger benchmark needs one pass over the documents per index and gives the same result. `edits` is the edit
    distance of the item's best-matching passage.

    Null or empty texts on either side never match, nor does an empty benchmark. Benchmark rows with the same id,
    including null, are treated as one item. All rows of `docs` are preserved, including duplicates and rows with a
    null id. All columns are preserved, except that an existing `benchmark_matches` is overwritten.
    """
    items = benchmark.select(
        struct(col("item_id").cast("bigint"), sanitize_text().alias("text")).alias(
            "item"
        )
    )
    items = with_running_totals(
        items.distinct(), [], "item", {"chars": length("item.text") + 1}
    )
    items = checkpoint(
        items.select(
            "item.*", floor_divide(col("chars_before"), index_chars).alias("part")
        )
    )
    shard_ids = sorted(row.part for row in items.select("part").distinct().collect())

    annotated = docs.withColumn("benchmark_matches", array().cast(_MATCHES_TYPE))
    for shard_id in shard_ids:
        if search_udf := _build_search_udf(
            items.filter(col("part") == shard_id).collect(), rule
        ):
            annotated = annotated.withColumn(
                "benchmark_matches",
                concat("benchmark_matches", search_udf(sanitize_text())),
            )
            if shard_id != shard_ids[-1]:
                annotated = checkpoint(annotated)
    matches = array_sort("benchmark_matches")
    item_ids = array_distinct(matches["item_id"])
    best_matches = transform(
        item_ids,
        lambda item_id: get(
            F.filter(matches, lambda m: m["item_id"].eqNullSafe(item_id)), 0
        ),
    )
    return annotated.withColumn("benchmark_matches", best_matches)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows of `docs` that match no benchmark item, with their columns unchanged."""
    annotated = with_benchmark_matches(
        docs.select("text", struct("*").alias("row")), benchmark, rule
    )
    return annotated.filter(size("benchmark_matches") == 0).select("row.*")


def _build_search_udf(
    items: list[Row], rule: MatchRule
) -> Callable[[Column], Column] | None:
    normalized = [
        (item[0], normalize_texts([f" {item.text} "])[0][:-2]) for item in items
    ]
    searchable = [
        (item_id, codes)
        for item_id, codes in normalized
        if len(codes) >= rule.min_chars
    ]
    if not searchable:
        return None
    item_ids, patterns = zip(*searchable)
    index = QGramIndex(
        patterns, rule.error_rate, rule.q, (rule.quote_chars, rule.passage_chars)
    )
    arrow_type = pa.list_(pa.struct([("edits", pa.int32()), ("item_id", pa.int64())]))

    def search_batch(texts: pa.Array) -> pa.Array:
        min_edits: list[dict] = [{} for _ in range(len(texts))]
        for text_idx, pattern_idx, edits in index.search(
            texts.to_numpy(zero_copy_only=False)
        ):
            item_id = item_ids[pattern_idx]
            min_edits[text_idx][item_id] = min(
                edits, min_edits[text_idx].get(item_id, edits)
            )
        return pa.array(
            [
                [(edits, item_id) for item_id, edits in matches.items()]
                for matches in min_edits
            ],
            arrow_type,
        )

    return batched_text_udf(search_batch, _MATCHES_TYPE, MEGABYTE)
