"""Expansion step for files: read raw CSV exports, and write the expanded visits and the hit report.

visits/route=main|outlier/             expanded visits as Parquet
files/                                 each input's encoding, columns and nested columns
csv/route=main|outlier/file_id=.../    expanded visits as wide CSV, in each input's encoding
escaped_cells/                         original values of cells written to Latin-1 output with \\uXXXX escapes
quarantine/                            malformed and overlong records
hit_report/                            per-file statistics, outlier listing, HTML page
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    flatten,
)

from visitloom.concurrency import run_concurrently
from visitloom.functions.csv_text import STANDARD
from visitloom.functions.encoding import LATIN_1, exceeds_latin_1
from visitloom.functions.wide_names import HITS_COUNT
from visitloom.operators.expansion import (
    DEFAULT_EXPANSION,
    MAIN,
    OUTLIER,
    ExpansionOptions,
)
from visitloom.operators.file_tables import apply_schema
from visitloom.operators.ordering import with_block
from visitloom.operators.record_expansion import expand_records, find_nested_columns
from visitloom.operators.wide_rows import indexed_headers
from visitloom.sinks.reports import write_hit_report
from visitloom.sinks.tables import overwrite_table
from visitloom.sinks.text_parts import write_wide_csv, written_bytes
from visitloom.sources.csv_files import CsvFiles, is_loadable, stage_records
from visitloom.sources.tables import EXPORT_RECORD_SCHEMA
from visitloom.storage import checkpoint, child

VISITS_FOLDER, FILES_FOLDER = "visits", "files"
_OUTPUT_KEYS = ["route", "file_id"]


@dataclass(frozen=True)
class StoredExpansion:
    """Tables written by the expansion step. `files` holds each input's `encoding`, `columns` and `nested` columns."""

    visits: DataFrame
    files: DataFrame
    quarantine: DataFrame


def expand_files(
    lines: DataFrame, output: str, options: ExpansionOptions = DEFAULT_EXPANSION
) -> DataFrame:
    """Run the expansion step on a DataFrame of raw lines and return one summary row per input file."""
    expansion = store_expanded(lines, output, options)
    csv_stats, *_ = run_concurrently(
        lines.sparkSession,
        lambda: _write_csv(expansion, child(output, "csv")),
        lambda: write_file_hit_report(expansion, output, options),
        lambda: overwrite_table(
            _find_escaped_cells(expansion), child(output, "escaped_cells")
        ),
    )
    return _build_summary(expansion, csv_stats)


def store_expanded(
    lines: DataFrame, output: str, options: ExpansionOptions = DEFAULT_EXPANSION
) -> StoredExpansion:
    """Expand each file's loadable records once and write them out for downstream steps to reuse."""
    csv = CsvFiles(lines, STANDARD)
    records = stage_records(csv.records())
    loadable = records.filter(is_loadable())
    nested_columns = find_nested_columns(loadable, options)
    files = csv.files.join(nested_columns.frame, "file_id", "left").select(
        "file_id", "encoding", "columns", "nested"
    )
    return StoredExpansion(
        *run_concurrently(
            lines.sparkSession,
            lambda: overwrite_table(
                expand_records(loadable, nested_columns, options),
                child(output, VISITS_FOLDER),
                ["route"],
            ),
            lambda: overwrite_table(files, child(output, FILES_FOLDER)),
            lambda: overwrite_table(
                csv.quarantine(records), child(output, "quarantine")
            ),
        )
    )


def write_file_hit_report(
    expansion: StoredExpansion,
    output: str,
    options: ExpansionOptions = DEFAULT_EXPANSION,
) -> DataFrame:
    """Write the hit report for a stored expansion. Row numbers count only a file's loadable records."""
    return write_hit_report(
        expansion.visits,
        child(output, "hit_report"),
        "line_no",
        ["file_id"],
        options.hit_limit,
    )


def load_records(
    lines: DataFrame, output: str, schema: str = EXPORT_RECORD_SCHEMA
) -> DataFrame:
    """Load unexpanded exports into the `records` table using `schema`, and write rejected records to `quarantine`."""
    csv = CsvFiles(lines, STANDARD)
    records = stage_records(csv.records())
    loaded, _ = run_concurrently(
        lines.sparkSession,
        lambda: overwrite_table(
            apply_schema(records.filter(is_loadable()), schema),
            child(output, "records"),
        ),
        lambda: overwrite_table(csv.quarantine(records), child(output, "quarantine")),
    )
    return loaded


def _write_csv(expansion: StoredExpansion, path: str) -> DataFrame:
    """Write each file's main and outlier visits as wide CSV, and return its `output_columns` and `output_bytes`."""
    visits = with_block(expansion.visits, "line_no")
    headers = checkpoint(
        indexed_headers(visits, _OUTPUT_KEYS).join(
            expansion.files.select("file_id", "encoding"), "file_id"
        )
    )
    write_wide_csv(visits, headers, path, _OUTPUT_KEYS, "line_no", col("cells"))
    return (
        headers.join(written_bytes(visits, path, _OUTPUT_KEYS), _OUTPUT_KEYS)
        .groupBy("file_id")
        .agg(
            array_size(array_distinct(flatten(collect_list("columns")))).alias(
                "output_columns"
            ),
            F.sum("output_bytes").alias("output_bytes"),
        )
    )


def _find_escaped_cells(expansion: StoredExpansion) -> DataFrame:
    cells = expansion.visits.select(
        "file_id", "line_no", explode("cells").alias("column_name", "true_value")
    )
    non_latin_1_cells = cells.filter(
        exceeds_latin_1(concat_ws("", "column_name", "true_value"))
    )
    return non_latin_1_cells.join(
        expansion.files.filter(col("encoding") == LATIN_1), "file_id", "semi"
    )


def _build_summary(expansion: StoredExpansion, csv_stats: DataFrame) -> DataFrame:
    visit_stats = expansion.visits.groupBy("file_id").agg(
        count_if(col("route") == MAIN).alias("main_rows"),
        count_if(col("route") == OUTLIER).alias("outlier_rows"),
        F.max(HITS_COUNT).alias("max_hits"),
    )
    quarantine_stats = expansion.quarantine.groupBy("file_id").agg(
        count_distinct("line_no").alias("rejected_rows")
    )
    summary = expansion.files
    for stats in (visit_stats, quarantine_stats, csv_stats):
        summary = summary.join(stats, "file_id", "left")
    return summary.select(
        "file_id",
        "encoding",
        "main_rows",
        "outlier_rows",
        "rejected_rows",
        array_size("nested").alias("nested_columns"),
        "output_columns",
        "max_hits",
        "output_bytes",
    ).fillna(0)
