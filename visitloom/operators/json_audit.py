"""Audit nested cells: classify their notation, profile their contents and detect data loss from strict parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    split,
    struct,
    transform,
    when,
)

from visitloom.functions.arrays import tally
from visitloom.functions.binding import let, evaluate_once
from visitloom.functions.json_cells import (
    is_standard_json,
    list_length,
    detect_notation,
    parse,
    detect_shape,
)
from visitloom.functions.json_values import as_list, as_object, scalar_type
from visitloom.functions.strict_json import normalize_json, hits_to_strict_json
from visitloom.functions.wide_names import HITS, HITS_COUNT
from visitloom.operators.expansion import NESTED_COLUMNS, count_hits, nested_cells

_TRAVERSAL_STATE_TYPE = (
    "struct<pending:array<struct<path:string,value:variant>>,seen:array<string>>"
)

# `F.aggregate` cannot exit early and copies its state at every step, so the traversal runs in increasingly large
# stages and skips unneeded ones. Together they exceed the 1,000-level nesting limit of Spark's JSON parser.
_LEVELS_PER_STAGE = (5, 20, 100, 900)


def classify_cells(
    visits_df: DataFrame, nested_cols: Sequence[str] = NESTED_COLUMNS
) -> DataFrame:
    """Return one row per visit and nested column, with the `cell`, its `status` and its `shape`."""
    cell = col("cell")
    shape = when(col("status").isin("json", "literal"), detect_shape(cell)).otherwise(
        "none"
    )
    cells_df = visits_df.select(
        "record_id", inline(nested_cells(visits_df, nested_cols))
    )
    return cells_df.withColumn(
        "status", evaluate_once(detect_notation(cell))
    ).withColumn("shape", shape)


def summarize_cell_statuses(classified_df: DataFrame) -> DataFrame:
    """Aggregate classified cells to a `cell_count` and minimum `record_id` per column, status and shape.

    Each unreadable cell keeps its own row and `raw_text`, so the summary and quarantine outputs share a single parse.
    """
    unreadable = when(col("status") == "unreadable", struct("record_id", "cell")).alias(
        "unreadable"
    )
    counts_df = classified_df.groupBy("column_name", "status", "shape", unreadable).agg(
        count("*").alias("cell_count"), F.min("record_id").alias("record_id")
    )
    return counts_df.withColumn("raw_text", col("unreadable.cell")).drop("unreadable")


def normalize_cells(visits_df: DataFrame, nested_cols: Sequence[str]) -> DataFrame:
    """Apply `normalize_json` to each non-null cell, flagging whether it changed and whether it is now valid JSON."""
    cell = col("cell")
    json_text = col("json_text")
    return (
        visits_df.select("record_id", inline(nested_cells(visits_df, nested_cols)))
        .filter(cell.isNotNull())
        .withColumn("json_text", normalize_json(cell))
        .withColumns(
            {"changed": json_text != cell, "is_valid": is_standard_json(json_text)}
        )
        .drop("cell")
    )


def compare_strict_counts(visits_df: DataFrame) -> DataFrame:
    """Compare each visit's hit count under default and strict parsing, flagging counts lost in strict mode."""
    counts_df = count_hits(visits_df).withColumn(
        "strict_count", let(hits_to_strict_json(col(HITS)), list_length)
    )
    is_lost = isnotnull(HITS_COUNT) & isnull("strict_count")
    return counts_df.select(
        "record_id", HITS_COUNT, "strict_count", is_lost.alias("lost")
    )


def profile_json_paths(
    visits_df: DataFrame, nested_cols: Sequence[str] = NESTED_COLUMNS
) -> DataFrame:
    """Count values and visits by JSON path (such as hits[].products[].price) and value type.

    Each row is traversed breadth-first within one expression, so cells of any depth are profiled in a single pass.
    """
    roots = transform(
        nested_cells(visits_df, nested_cols),
        lambda pair: _make_node(pair["column_name"], parse(pair["cell"])),
    )
    initial_state = struct(
        F.filter(roots, lambda node: node["value"].isNotNull()), array()
    ).cast(_TRAVERSAL_STATE_TYPE)

    def traverse_stage(state: Column, levels: Column) -> Column:
        iterations = when(array_size(state["pending"]) > 0, levels).otherwise(0)
        return aggregate(
            array_repeat(lit(0), iterations), state, lambda acc, _: _traverse_level(acc)
        )

    seen = aggregate(lit(list(_LEVELS_PER_STAGE)), initial_state, traverse_stage)[
        "seen"
    ]
    parts = split("item", ":", 2)
    return (
        visits_df.select(inline(tally(seen)))
        .groupBy("item")
        .agg(F.sum("n").alias("value_count"), count("*").alias("record_count"))
        .select(
            parts[1].alias("json_path"),
            parts[0].alias("value_kind"),
            "value_count",
            "record_count",
        )
    )


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _traverse_level(state: Column) -> Column:
    """Record 'kind:path' for each pending node and queue its children for the next level."""

    def build_next_state(expanded_nodes: Column) -> Column:
        seen = concat(state["seen"], expanded_nodes["found"])
        return struct(
            flatten(expanded_nodes["children"]).alias("pending"), seen.alias("seen")
        )

    return let(transform(state["pending"], _expand_node), build_next_state)


def _expand_node(node: Column) -> Column:
    path, value = node["path"], node["value"]

    def make_result(kind: Column, children: Column) -> Column:
        return struct(
            concat(kind, lit(":"), path).alias("found"), children.alias("children")
        )

    def expand_container(kind: str, children: Column) -> Column:
        return let(
            children,
            lambda nodes: when(nodes.isNotNull(), make_result(lit(kind), nodes)),
        )

    entries = map_entries(as_object(value))
    members = transform(
        entries,
        lambda entry: _make_node(concat(path, lit("."), entry["key"]), entry["value"]),
    )
    elements = transform(
        as_list(value), lambda element: _make_node(concat(path, lit("[]")), element)
    )
    return coalesce(
        expand_container("object", members),
        expand_container("list", elements),
        make_result(scalar_type(value), array()),
    )
