"""Repair the encoding and column alignment of wide CSV files without cleaning their content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    map_from_arrays,
)

from visitloom.concurrency import run_concurrently
from visitloom.functions.arrays import collect_sorted, empty_if_null
from visitloom.functions.csv_text import TOLERANT
from visitloom.functions.wide_names import hit_index
from visitloom.operators.file_tables import repair_lines
from visitloom.operators.realignment import REALIGNED, realign
from visitloom.sinks.tables import overwrite_table
from visitloom.sinks.text_parts import write_lines, write_wide_csv
from visitloom.sources.csv_files import CsvFiles
from visitloom.storage import checkpoint, child


def repair_encoding(lines: DataFrame, output: str) -> DataFrame:
    """Write every file to text/ as valid UTF-8, line for line, and return the repaired lines."""
    repaired = repair_lines(lines)
    write_lines(
        repaired, child(output, "text"), ["file_id"], "line_no", col("line_text")
    )
    return repaired.drop("block")


def repair_alignment(lines: DataFrame, output: str) -> DataFrame:
    """Write every file to csv/ with its shifted rows realigned, and rows that cannot be aligned to quarantine/.

    A realigned value whose column is ambiguous is omitted from the CSV and listed in uncertain/ with the most likely
    column name. Columns that occur only in shifted rows are appended to the header. The result has one row per written
    or uncertain value, and one row with a null value per quarantined line.
    """
    csv = CsvFiles(lines, TOLERANT)
    rows = checkpoint(realign(csv))
    is_realigned = col("status") == REALIGNED
    writable_cells = F.filter("cells", lambda cell: cell["certain"] | ~is_realigned)
    loadable = rows.filter(isnotnull("cells")).withColumn("cells", writable_cells)
    headers = _extend_headers(csv.files, loadable.filter(is_realigned))
    output_rows = loadable.withColumn(
        "cells", map_from_arrays("cells.column_name", "cells.value")
    )

    values = rows.select("file_id", "line_no", "status", inline_outer("cells"))
    values = values.drop("ordinal").withColumnRenamed("value", "cell_value")
    rejected = rows.filter(isnull("cells")).selectExpr(
        "file_id", "line_no", "status AS reason", "text AS raw_text"
    )
    run_concurrently(
        lines.sparkSession,
        lambda: write_wide_csv(
            output_rows,
            headers,
            child(output, "csv"),
            ["file_id"],
            "line_no",
            col("cells"),
        ),
        lambda: overwrite_table(
            values.filter(is_realigned & ~col("certain")), child(output, "uncertain")
        ),
        lambda: overwrite_table(rejected, child(output, "quarantine")),
    )
    return values


def _extend_headers(files: DataFrame, realigned: DataFrame) -> DataFrame:
    name = col("column_name")
    ordinals = (
        realigned.select("file_id", inline("cells"))
        .groupBy("file_id", name)
        .agg(F.min("ordinal").alias("ordinal"))
    )
    used_columns = ordinals.groupBy("file_id").agg(
        collect_sorted(name, hit_index(name), "ordinal").alias("used")
    )
    columns = array_union("columns", empty_if_null(col("used")))
    return files.join(used_columns, "file_id", "left").select(
        "file_id", columns.alias("columns")
    )
