"""Build a distributed suffix array over the symbol sequences of documents and use it to find repeats.

A symbol that occurs only once cannot be part of a repeat, so it acts as a separator, like a document boundary. Only the
suffixes of the segments between separators are sorted. A suffix's `rank` is the number of suffixes that sort before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    lead,
    lit,
    row_number,
    struct,
    when,
    zip_with,
)

from visitloom.functions.numbers import floor_divide
from visitloom.llm.batches import map_groups
from visitloom.llm.documents import checkpoint_and_cleanup
from visitloom.operators.ordering import with_running_totals

# Each suffix array block leaves only a few entries unresolved, so this many blocks are merged at the next level.
_MERGE_FAN_IN = 64


def find_longest_previous_matches(
    symbols: DataFrame, ranks_per_block: int = 4096
) -> DataFrame:
    """For each position, find the longest sequence of symbols starting there that also starts at an earlier position.

    `symbols` has `doc_id`, `place` (zero-based, contiguous) and `symbol`; positions are ordered by the first two.
    Returns `doc_id`, `place`, `run` (the match length, at least 1) and `source_id` (a document with an earlier match).
    """
    suffixes = rank_suffixes(symbols)
    first_position = F.min(struct("doc_id", "place")).alias("first")
    entries = (
        suffixes.groupBy("rank")
        .agg(F.count("*").alias("copies"), first_position)
        .select("rank", "copies", "first.*")
    )
    entries = checkpoint_and_cleanup(entries)

    sources = (
        entries.filter(col("copies") > 1)
        .drop("copies")
        .toDF("rank", "source_id", "source_place")
    )
    duplicate_suffixes = suffixes.join(sources, "rank").filter(
        "doc_id != source_id OR place != source_place"
    )
    prefix_matches = _traverse_lcp_intervals(
        compute_lcp(entries, suffixes), ranks_per_block
    )
    return prefix_matches.union(
        duplicate_suffixes.select("doc_id", "place", "remaining", "source_id")
    )


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Sort the suffixes by prefix doubling.

    Returns `doc_id`, `place`, `rank`, `remaining` (the suffix length), `span` (the segment length) and `ranks` (the
    ranks by the first 1, 2, 4, ... symbols). Equal prefixes are aggregated before sorting, so a frequent prefix takes
    one row. A segment is excluded from further rounds once the prefix length exceeds its length.
    """
    symbols = checkpoint_and_cleanup(symbols)
    repeated_symbols = symbols.groupBy("symbol").count().filter(col("count") > 1)
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    segment_window = Window.partitionBy("doc_id", "stretch")
    suffixes = (
        symbols.join(_with_row_offsets(repeated_symbols, [], "symbol"), "symbol")
        .withColumn("stretch", col("place") - row_number().over(doc_window))
        .select(
            "doc_id",
            "place",
            col("rows_before").alias("rank"),
            (F.max("place").over(segment_window) - col("place") + 1).alias("remaining"),
            F.count("*").over(segment_window).alias("span"),
            array("rows_before").alias("ranks"),
        )
    )

    finished, max_span = [], None
    for width in (2**level for level in count()):
        next_rank = when(
            col("remaining") > width, lead("rank", width).over(doc_window)
        ).otherwise(-1)
        suffixes = checkpoint_and_cleanup(suffixes.withColumn("following", next_rank))
        max_span = max_span or suffixes.agg(F.max("span")).first()[0] or 1
        if width >= max_span:
            return reduce(DataFrame.unionByName, [*finished, suffixes]).drop(
                "following"
            )
        finished.append(suffixes.filter(col("span") < width))
        active = suffixes.filter(col("span") >= width)
        rank_offsets = _with_row_offsets(
            active.groupBy("rank", "following").count(), ["rank"], "following"
        )
        rank = col("rank") + col("rows_before")
        rank_columns = {"rank": rank, "ranks": array_append("ranks", rank)}
        suffixes = (
            active.join(rank_offsets, ["rank", "following"])
            .withColumns(rank_columns)
            .drop("rows_before")
        )


def compute_lcp(entries: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the longest common prefix (LCP) of each distinct suffix and its predecessor.

    Returns `rank`, `doc_id`, `place` and `common` (the LCP length). Each round advances both suffixes by the largest
    prefix width at which their ranks are equal, then compares the remainders.
    """
    previous = entries.select(col("rank") + col("copies"), "doc_id", "place").toDF(
        "rank", "other_id", "other_at"
    )
    pairs = entries.join(previous, "rank", "left").withColumns(
        {"at": col("place"), "common": lit(0)}
    )
    finished = []
    for min_span in (2**level for level in count()):
        prefix_ranks = suffixes.filter(col("span") >= min_span).select(
            "doc_id", "place", "ranks"
        )
        n_equal = array_size(
            F.filter(
                zip_with("own", "other", lambda a, b: a == b), lambda is_equal: is_equal
            )
        )
        step = when(n_equal > 0, F.pow(2, n_equal - 1).cast("int")).otherwise(0)
        pairs = checkpoint_and_cleanup(
            pairs.join(
                prefix_ranks.toDF("doc_id", "at", "own"), ["doc_id", "at"], "left"
            )
            .join(
                prefix_ranks.toDF("other_id", "other_at", "other"),
                ["other_id", "other_at"],
                "left",
            )
            .withColumn("step", step)
            .withColumns(
                {name: col(name) + col("step") for name in ("at", "other_at", "common")}
            )
            .drop("own", "other")
        )
        finished.append(pairs.filter(col("step") <= 1))
        pairs = pairs.filter(col("step") > 1)
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, finished).select(
                "rank", "doc_id", "place", "common"
            )


def _with_row_offsets(
    counts: DataFrame, partition_by: list[str], order_by: str
) -> DataFrame:
    """Compute each key's row offset, checkpointed so that Spark can split skewed keys when it is joined back."""
    totals = with_running_totals(counts, partition_by, order_by, {"rows": col("count")})
    return checkpoint_and_cleanup(totals.select(*partition_by, order_by, "rows_before"))


def _traverse_lcp_intervals(entries: DataFrame, ranks_per_block: int) -> DataFrame:
    """Traverse the LCP intervals bottom-up, first within blocks of ranks and then across blocks."""
    max_rank = entries.agg(F.max("rank")).first()[0] or 0
    schema = (
        "doc_id bigint, place int, rank bigint, common int, run int, source_id bigint"
    )
    resolved = []
    for block_size in (ranks_per_block * _MERGE_FAN_IN**level for level in count()):
        blocks = entries.withColumn("block", floor_divide(col("rank"), block_size))
        traversed = checkpoint_and_cleanup(
            map_groups(
                blocks,
                ["block"],
                partial(_traverse_block, is_whole=block_size > max_rank),
                schema,
            )
        )
        resolved.append(
            traversed.filter(col("run") > 0).select(
                "doc_id", "place", "run", "source_id"
            )
        )
        if block_size > max_rank:
            return reduce(DataFrame.union, resolved)
        entries = traversed.filter(col("run").isNull())


@dataclass
class _SuffixEntry:
    doc_id: int
    place: int
    rank: int
    common: int
    run: int | None = None
    source_id: int | None = None

    def precedes(self, other: _SuffixEntry) -> bool:
        return (self.doc_id, self.place) < (other.doc_id, other.place)


def _traverse_block(block: pa.Table, is_whole: bool) -> list[tuple]:
    """Resolve the longest previous matches within one block of the suffix array.

    An entry is resolved once its deepest LCP interval contains an earlier entry, which represents it from then on.
    """
    columns = (
        block.sort_by("rank")
        .select(["doc_id", "place", "rank", "common"])
        .to_pydict()
        .values()
    )
    entries = [_SuffixEntry(*values) for values in zip(*columns)]
    stack: list[_SuffixEntry] = []
    for entry in [*entries, _SuffixEntry(0, 0, 0, 0)] if is_whole else entries:
        while stack:
            top = stack[-1]
            if entry.common >= top.common and (entry.precedes(top) or not entry.common):
                top.run, top.source_id = entry.common, entry.doc_id
            elif (
                top.common >= entry.common
                and len(stack) > 1
                and stack[-2].precedes(top)
            ):
                top.run, top.source_id = top.common, stack[-2].doc_id
            else:
                break
            entry.common = min(entry.common, stack.pop().common)
        stack.append(entry)
    return list(zip(*(vars(entry).values() for entry in entries)))
