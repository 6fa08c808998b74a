"""Reassemble multi-line records without scanning a file sequentially in a single task.

A record ends at the first line break where its quote count is even. Lines with an odd quote count therefore
alternately open and close multi-line records, and a block only needs to know whether it starts inside one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    exists,
    get,
    isnotnull,
    lit,
    octet_length,
    size,
    struct,
    transform,
    when,
)

from visitloom.functions.arrays import collect_sorted
from visitloom.functions.binding import let
from visitloom.functions.csv_text import STANDARD, count_fields, split_record
from visitloom.operators.lookup import Lookup
from visitloom.sources.csv_layout import has_odd_quotes

RECORD_KEY = ["file_id", "record_start"]

# Above this many spans in a block, shuffling all its lines is cheaper than checking each line against every span.
_MAX_SPANS_SEARCHED = 256


def with_record_start(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add `record_start`, the first line of the record that each line belongs to, or null for single-line records.

    Single-line records are not shuffled. The first and last lines of a multi-line record are detected by quote parity,
    and the rare lines between them by the spans found in the first pass.
    """
    line_no = col("line_no")
    is_in_span = exists(
        "spans", lambda span: (line_no > span["opens"]) & (line_no <= span["closes"])
    )
    is_multi_line = has_odd_quotes(col("line_bytes")) | coalesce(is_in_span, lit(False))
    with_spans = Lookup(_find_long_spans(blocks), ["file_id", "block"]).join(
        lines, salt=None, how="left"
    )
    with_start = _with_start_by_quotes(
        with_spans.filter(is_multi_line).drop("spans"), blocks
    )
    return with_start.unionByName(
        with_spans.filter(~is_multi_line).drop("spans"), allowMissingColumns=True
    )


def _find_long_spans(blocks: DataFrame) -> DataFrame:
    """Return each block's `spans`, the line ranges that may hold a record's interior lines. Omit blocks with none."""
    boundaries = array_compact(concat(array("open_since"), "odd"))

    def build_span(start: Column, i: Column) -> Column:
        end = get("ends", i + 1)
        is_long = (i % 2 == 0) & ~start.eqNullSafe(end - 1)
        return when(
            is_long,
            struct(start.alias("opens"), coalesce(end, "block_end").alias("closes")),
        )

    covering_span = array(
        struct(get("ends", 0).alias("opens"), col("block_end").alias("closes"))
    )
    return (
        blocks.withColumn("ends", boundaries)
        .withColumn("spans", array_compact(transform("ends", build_span)))
        .filter(size("spans") > 0)
        .withColumn(
            "spans",
            when(size("spans") > _MAX_SPANS_SEARCHED, covering_span).otherwise(
                col("spans")
            ),
        )
        .select("file_id", "block", "spans")
    )


def _with_start_by_quotes(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    preceding = (
        Window.partitionBy("file_id", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_blocks = blocks.filter(isnotnull("open_since")).select(
        "file_id", "block", "open_since"
    )
    is_continuation = (col("odd_before") + isnotnull("open_since").cast("int")) % 2 == 1
    record_start = when(is_continuation, coalesce("last_odd", "open_since")).otherwise(
        col("odd")
    )
    return (
        lines.withColumn("odd", when(has_odd_quotes(col("line_bytes")), col("line_no")))
        .withColumns(
            {
                "odd_before": count("odd").over(preceding),
                "last_odd": F.max("odd").over(preceding),
            }
        )
        .join(open_blocks, ["file_id", "block"], "left")
        .select(*lines.columns, record_start.alias("record_start"))
    )


def concat_lines(
    df: DataFrame, keys: list[str], passthrough_cols: list[str]
) -> DataFrame:
    """Concatenate each group's `text` with LF in `line_no` order, and sum its `line_count`."""
    return df.groupBy(*keys).agg(
        F.min("line_no").alias("line_no"),
        F.sum("line_count").alias("line_count"),
        array_join(collect_sorted(col("text"), "line_no"), "\n").alias("text"),
        bool_and("decodes").alias("decodes"),
        *[any_value(name).alias(name) for name in passthrough_cols],
    )


def find_runaway_record_starts(blocks: DataFrame) -> DataFrame:
    """Find records that span more than two blocks. One unmatched quote can turn most of a file into such a record."""
    is_runaway = col("open_since") < col("previous_block_start")
    return blocks.filter(is_runaway).select(
        "file_id", col("open_since").alias("record_start")
    )


def count_fields_in_pieces(fragments: DataFrame) -> DataFrame:
    """Compute each record's `field_count` (null if malformed), `line_count` and `bytes` from its per-block fragments.

    At a line break, a record is inside either a quoted or an unquoted field. Each fragment is parsed from both
    start states, and only the resulting state transitions, not the text, are collected and folded.
    """
    text = col("text")
    is_first = col("line_no") == col("record_start")
    transitions = struct(
        _scan_field_state(concat(lit('"\n'), text)).alias("if_quoted"),
        _scan_field_state(
            when(is_first, text).otherwise(concat(lit("\n"), text))
        ).alias("if_unquoted"),
    )

    def apply_transition(acc: Column, fragment: Column) -> Column:
        state = acc["ends"]
        transition = when(state == "quoted", fragment["if_quoted"]).when(
            state == "unquoted", fragment["if_unquoted"]
        )
        return _state(transition["ends"], acc["commas"] + transition["commas"])

    initial_state = _state(lit("unquoted"), lit(0))
    final_state = aggregate(
        collect_sorted(transitions, "line_no"), initial_state, apply_transition
    )
    record_stats = fragments.groupBy(*RECORD_KEY).agg(
        final_state.alias("final"),
        F.sum("line_count").alias("line_count"),
        F.sum(octet_length(text)).alias("bytes"),
    )
    field_count = when(col("final.ends") != "quoted", col("final.commas") + 1)
    return record_stats.select(
        *RECORD_KEY, "line_count", "bytes", field_count.alias("field_count")
    )


def _state(end_state: Column, delimiter_count: Column) -> Column:
    return struct(end_state, delimiter_count).cast("struct<ends:string,commas:bigint>")


def _scan_field_state(text: Column) -> Column:
    """Return the text's delimiter count and end state: in an unquoted field, after a closing quote or inside quotes."""

    def try_parse(suffix: str, end_state: str) -> Column:
        runs = split_record(concat(text, lit(suffix)), STANDARD)
        return let(
            runs,
            lambda parsed: when(
                parsed.isNotNull(), _state(lit(end_state), count_fields(parsed) - 1)
            ),
        )

    return coalesce(
        try_parse("\n", "unquoted"), try_parse("", "closed"), try_parse('"', "quoted")
    )
