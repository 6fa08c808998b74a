"""Reconcile wide CSV files written by a legacy tool against their raw source visits.

differences/    value mismatches between a record's first occurrence and its source visit
quarantine/     malformed records, and records whose first field is not an integer id
summary/        record and duplicate counts per status, as JSON
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import TimestampNTZType

from visitloom.concurrency import run_concurrently
from visitloom.functions.binding import let
from visitloom.functions.csv_text import TOLERANT, non_empty_cells
from visitloom.functions.numbers import to_integer
from visitloom.functions.text import tidy
from visitloom.operators.columns import get_column_names_by_type
from visitloom.operators.expansion import OUTLIER, count_hits, expand, split_columns
from visitloom.operators.ordering import with_running_totals
from visitloom.sinks.tables import overwrite_table, write_json
from visitloom.sources.csv_files import CsvFiles
from visitloom.storage import checkpoint, child

_LOCATION_COLUMNS = ["record_id", "file_id", "line_no"]


def reconcile(lines: DataFrame, visits: DataFrame, output: str) -> DataFrame:
    """Return one row per `record_id` on either side, with its `status` and number of CSV occurrences (`copies`).

    The first occurrence's normalized, non-empty fields count as `right_values` if they match the visit's value for
    their column, else as `wrong_values`; the visit's unmatched values count as `absent_values`. A record in the CSV is
    'equal', 'different' or, without a source visit, 'unknown'. A record missing from the CSV is an 'outlier', which the
    tool routed separately, 'lost' if it falls within any file's id range, or else 'unwritten'.
    """
    records = checkpoint(_records(CsvFiles(lines, TOLERANT)))
    valid_records = records.filter(isnotnull("record_id"))
    deduplicated = valid_records.groupBy("record_id").agg(
        count("*").alias("copies"),
        F.min(struct("file_id", "line_no", "found")).alias("first"),
    )
    deduplicated = checkpoint(deduplicated.select("record_id", "copies", "first.*"))
    matched = expand(visits.join(deduplicated, "record_id"))
    comparison = checkpoint(
        matched.select(
            *_LOCATION_COLUMNS, "found", _source_values(visits).alias("expected")
        )
    )
    statuses = checkpoint(
        _compute_statuses(visits, deduplicated, comparison, valid_records)
    )

    duplicate_count = F.sum(greatest(col("copies") - 1, lit(0))).alias("surplus_copies")
    summary = statuses.groupBy("status").agg(
        count("*").alias("records"), duplicate_count
    )
    rejected = records.filter(isnull("record_id")).select(
        "file_id", "line_no", "reason", "raw_text"
    )
    run_concurrently(
        visits.sparkSession,
        lambda: overwrite_table(
            _find_differences(comparison), child(output, "differences")
        ),
        lambda: overwrite_table(rejected, child(output, "quarantine")),
        lambda: write_json(summary, child(output, "summary")),
    )
    return statuses


def _records(csv: CsvFiles) -> DataFrame:
    def attach_column_name(cell: Column) -> Column:
        return _named_value(get("columns", cell["ordinal"] - 1), cell["value"])

    first_run = get("runs", 0)
    records = csv.records().withColumn(
        "record_id", when(first_run["empty"] == 0, let(first_run["field"], to_integer))
    )
    return records.select(
        *_LOCATION_COLUMNS,
        _filter_non_empty(
            transform(non_empty_cells(col("runs")), attach_column_name)
        ).alias("found"),
        when(isnull("runs"), "broken").otherwise("no_record_id").alias("reason"),
        when(isnull("record_id"), col("text")).alias("raw_text"),
    )


def _source_values(visits: DataFrame) -> Column:
    """Return an expanded visit's non-nested values, with timestamps truncated to seconds, and its wide values."""
    timestamp_columns = get_column_names_by_type(visits, TimestampNTZType)

    def format_plain_column(name: str) -> Column:
        text = col(name).cast("string")
        return _named_value(
            lit(name),
            substring_index(text, ".", 1) if name in timestamp_columns else text,
        )

    wide_values = zip_with(map_keys("cells"), map_values("cells"), _named_value)
    return _filter_non_empty(
        concat(array(*map(format_plain_column, split_columns(visits)[0])), wide_values)
    )


def _named_value(name: Column, value: Column) -> Column:
    return struct(name.alias("column_name"), tidy(value).alias("value"))


def _filter_non_empty(cells: Column) -> Column:
    return F.filter(cells, lambda cell: cell["value"] != "")


def _compute_statuses(
    visits: DataFrame,
    deduplicated: DataFrame,
    comparison: DataFrame,
    records: DataFrame,
) -> DataFrame:
    def serialize_cells(column_name: str) -> Column:
        # Spark intersects strings by hashing but compares structs pairwise. Normalized values never contain a newline.
        return transform(
            column_name,
            lambda cell: concat(cell["column_name"], lit("\n"), cell["value"]),
        )

    match_count = array_size(
        array_intersect(serialize_cells("found"), serialize_cells("expected"))
    )
    counts = comparison.withColumn("right_values", match_count).select(
        "record_id",
        "right_values",
        (array_size("found") - col("right_values")).alias("wrong_values"),
        (array_size("expected") - col("right_values")).alias("absent_values"),
    )
    # Sweep line: +1 at a file's min id and -1 at its max, so the running total counts the files spanning any other id.
    id_ranges = records.groupBy("file_id").agg(
        array(F.min("record_id"), F.max("record_id")).alias("ends")
    )
    endpoints = id_ranges.select(posexplode("ends").alias("is_end", "record_id"))
    deltas = endpoints.groupBy("record_id").agg(
        F.sum(1 - 2 * col("is_end")).alias("step")
    )
    joined = (
        count_hits(visits)
        .select("record_id", "route")
        .join(
            deduplicated.select("record_id", "copies").join(
                counts, "record_id", "left"
            ),
            "record_id",
            "full",
        )
        .join(deltas, "record_id", "left")
    )
    status = (
        when(isnull("route"), "unknown")
        .when(col("wrong_values") + col("absent_values") == 0, "equal")
        .when(isnotnull("copies"), "different")
        .when(col("route") == OUTLIER, "outlier")
        .when(col("open_before") > 0, "lost")
        .otherwise("unwritten")
    )
    return with_running_totals(joined, [], "record_id", {"open": col("step")}).select(
        "record_id",
        status.alias("status"),
        coalesce("copies", lit(0)).alias("copies"),
        *counts.columns[1:],
    )


def _find_differences(comparison: DataFrame) -> DataFrame:
    """Return one row per mismatched value. Fields beyond the header have a null `column_name`."""
    expected, actual = (
        comparison.select(
            *_LOCATION_COLUMNS, inline(side).alias("column_name", f"{side}_value")
        )
        for side in ("expected", "found")
    )
    joined = expected.join(actual, [*_LOCATION_COLUMNS, "column_name"], "full")
    return joined.filter(~col("expected_value").eqNullSafe(col("found_value")))
