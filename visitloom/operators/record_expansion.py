"""Expansion of CSV records, whose nested columns are detected per file rather than declared in a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    inline,
    map_concat,
    map_from_entries,
    min_by,
    try_divide,
    when,
    zip_with,
)

from visitloom.functions.csv_text import get_field_by_name
from visitloom.functions.json_cells import looks_like_json
from visitloom.functions.json_values import value_text
from visitloom.functions.text import null_if_missing
from visitloom.functions.wide_names import HITS, HITS_COUNT
from visitloom.operators.expansion import (
    DEFAULT_EXPANSION,
    ExpansionOptions,
    CellRenderer,
    count_hits,
    named_cell,
    with_cells,
)
from visitloom.operators.lookup import Lookup


def find_nested_columns(
    records: DataFrame, options: ExpansionOptions = DEFAULT_EXPANSION
) -> Lookup:
    """Return a lookup of the `nested` column names for each file with retained CSV records."""
    if options.nested_share is None:
        json_names = F.filter(
            _named_fields(), lambda field: looks_like_json(field["cell"])
        )["column_name"]
        candidates = records.select("file_id", "line_no", json_names.alias("names"))
        nested_names = min_by("names", "line_no")
    else:
        json_ratio = try_divide(count_if(looks_like_json(col("cell"))), count("cell"))
        fields = records.select("file_id", inline(_named_fields()))
        candidates = fields.groupBy("file_id", "column_name").agg(
            json_ratio.alias("share")
        )
        nested_names = collect_list(
            when(col("share") >= options.nested_share, col("column_name"))
        )
    return Lookup(
        candidates.groupBy("file_id").agg(nested_names.alias("nested")), ["file_id"]
    )


def expand_records(
    records: DataFrame,
    nested_lookup: Lookup,
    options: ExpansionOptions = DEFAULT_EXPANSION,
    render: CellRenderer = value_text,
) -> DataFrame:
    """Expand retained CSV records. Headers vary by file, so `cells` starts with `plain_count` non-nested columns."""

    def is_nested(field: Column) -> Column:
        return array_contains("nested", field["column_name"])

    joined_df = nested_lookup.join(records, salt="block").withColumn(
        "named", _named_fields()
    )
    flat_cells = map_from_entries(F.filter("named", lambda field: ~is_nested(field)))
    return with_cells(joined_df, F.filter("named", is_nested), options, render).select(
        "file_id",
        "line_no",
        HITS_COUNT,
        (array_size("columns") - array_size("nested")).alias("plain_count"),
        map_concat(flat_cells, "cells").alias("cells"),
        "route",
    )


def count_record_hits(records: DataFrame, nested_lookup: Lookup) -> DataFrame:
    """Add `hits_count` to retained CSV records. Hits are counted only if the file's hits column is nested."""
    hits_cell = when(
        array_contains("nested", HITS),
        get_field_by_name(col("fields"), col("columns"), HITS),
    )
    return count_hits(
        nested_lookup.join(records, salt="block").withColumn(HITS, hits_cell)
    )


def _named_fields() -> Column:
    """Return a record's fields as (`column_name`, `cell`) structs, with null for missing markers and absent fields."""
    return zip_with(
        "columns",
        "fields",
        lambda name, field: named_cell(name, null_if_missing(field)),
    )
