"""Audit, repair and clean wide CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.functions.csv_text import TOLERANT
from visitloom.operators import file_audit
from visitloom.operators.file_tables import unpivot_hits
from visitloom.plans.clean_files import Method, clean_files, line_outcomes
from visitloom.plans.reconcile import reconcile
from visitloom.plans.repair_files import repair_alignment, repair_encoding
from visitloom.sinks.tables import overwrite_table
from visitloom.sources.csv_files import CsvFiles
from visitloom.sources.tables import read_for_parsing
from visitloom.storage import child, make_unique_path


def clean_with_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each file with the standard method, or line by line if it is malformed; return a summary per file."""
    return clean_files(
        _lines(spark, data_dir),
        output or make_unique_path(spark, "clean_with_fallback"),
    ).summary


def clean_expanded_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean all files with the standard method, and return every populated value that was written."""
    output = output or make_unique_path(spark, "clean_expanded_files")
    return clean_files(_lines(spark, data_dir), output, Method.STANDARD).filled_values()


def rescue_expanded_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean all files line by line as text, and return the outcome of each data line."""
    output = output or make_unique_path(spark, "rescue_expanded_lines")
    return line_outcomes(
        clean_files(_lines(spark, data_dir), output, Method.LINE_BY_LINE).rows
    )


def read_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's columns, with duplicate names made unique and date columns flagged."""
    return file_audit.headers(_files(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its rows."""
    return file_audit.column_types(_files(spark, data_dir))


def profile_wide_file_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics and severe outliers for each file's numeric columns before cleaning."""
    return file_audit.numeric_column_profiles(_files(spark, data_dir))


def first_errors_digest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all invalid lines to an error table, and return each file's first ten with the number remaining."""
    path = child(output or make_unique_path(spark, "first_errors_digest"), "errors")
    return file_audit.first_errors(
        overwrite_table(file_audit.errors(_files(spark, data_dir).records()), path)
    )


def unpivot_hit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot files of any width into a table with one row per hit."""
    return unpivot_hits(_files(spark, data_dir))


def repair_invalid_bytes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the files as valid UTF-8, and return each line with its count of replaced byte sequences."""
    return repair_encoding(
        _lines(spark, data_dir),
        output or make_unique_path(spark, "repair_invalid_bytes"),
    )


def realign_shifted_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the files with shifted values realigned, and return each value's old and new column name."""
    return repair_alignment(
        _lines(spark, data_dir),
        output or make_unique_path(spark, "realign_shifted_rows"),
    )


def realign_appended_chunks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Realign files whose chunks were appended with different schemas, without using the source data."""
    lines = read_for_parsing(spark, data_dir, "appended_lines")
    return repair_alignment(
        lines, output or make_unique_path(spark, "realign_appended_chunks")
    )


def reconcile_wide_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile files appended by a legacy tool with the raw visits to find missing, duplicate or misaligned data."""
    visits, lines = (
        read_for_parsing(spark, data_dir, name) for name in ("visits", "appended_lines")
    )
    return reconcile(
        lines, visits, output or make_unique_path(spark, "reconcile_wide_files")
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "expanded_lines")


def _files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles(_lines(spark, data_dir), TOLERANT)
