"""Audit, load and expand raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.functions.csv_text import STANDARD
from visitloom.operators import file_audit
from visitloom.operators.hit_statistics import REPORT_METRICS, compute_hit_distribution
from visitloom.operators.record_expansion import count_record_hits, find_nested_columns
from visitloom.plans.end_to_end import expand_and_clean
from visitloom.plans.expand_files import expand_files, load_records
from visitloom.sources.csv_files import CsvFiles, is_loadable, stage_records
from visitloom.sources.tables import read_table
from visitloom.storage import make_unique_path


def expand_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand the exports, write the wide CSV, quarantine and hit report, and return counts per file."""
    return expand_files(
        _lines(spark, data_dir),
        output or make_unique_path(spark, "expand_export_files"),
    )


def expand_then_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand and clean the exports, and return every populated value of the cleaned main visits."""
    cleaned = expand_and_clean(
        _lines(spark, data_dir), output or make_unique_path(spark, "expand_then_clean")
    )
    return cleaned.filled_values()


def load_export_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load exports of any column order and encoding into one table, with rows numbered in file order."""
    return load_records(
        _lines(spark, data_dir),
        output or make_unique_path(spark, "load_export_records"),
    )


def detect_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's encoding, invalid lines and size."""
    return file_audit.encodings(_lines(spark, data_dir))


def field_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's short, complete, overlong and malformed records."""
    return file_audit.record_shapes(_files(spark, data_dir))


def missing_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing-value markers in each column. All of them are converted to null on load."""
    return file_audit.missing_markers(_files(spark, data_dir))


def detect_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect nested columns from each export's first record, and report how consistent the other records are."""
    return file_audit.json_columns(_files(spark, data_dir))


def schema_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that expansion adds, removes and retains for each export."""
    return file_audit.expansion_changes(_files(spark, data_dir))


def hits_per_export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit report metrics for each export with loadable records, without expanding or writing output."""
    records = stage_records(_files(spark, data_dir).records().filter(is_loadable()))
    hit_counts = count_record_hits(records, find_nested_columns(records))
    return compute_hit_distribution(hit_counts, ["file_id"]).select(
        "file_id", *REPORT_METRICS
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def _files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles(_lines(spark, data_dir), STANDARD)
