"""Clean a typed table batch by batch (step two of the pipeline).

csv/            the cleaned rows of all batches
report/json/    the source name, the rows processed, and the changes aggregated across batches
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitloom.concurrency import run_concurrently
from visitloom.operators.cleaning import (
    DEFAULT_CLEANING,
    CleaningOptions,
    clean_by_group,
    with_group_categories,
)
from visitloom.operators.cleaning_report import grouped_report
from visitloom.operators.outliers import list_severe
from visitloom.sinks.tables import write_csv, write_json
from visitloom.storage import child


def clean_batches(
    visits: DataFrame,
    source_name: str,
    output: str,
    options: CleaningOptions = DEFAULT_CLEANING,
) -> DataFrame:
    """Clean, write and return flat visits, determining categorical columns and quartiles per `batch_id`."""
    categorized_df = with_group_categories(visits, "row_id", "batch_id", options)
    cleaned_df = clean_by_group(categorized_df, options)

    def write_report() -> None:
        severe_outliers = list_severe(
            visits.drop("visit_id", "visitor_id"), "row_id", "batch_id"
        )
        write_json(
            grouped_report(categorized_df, severe_outliers, options, source_name),
            child(output, "report", "json"),
        )

    run_concurrently(
        visits.sparkSession,
        lambda: write_csv(cleaned_df, child(output, "csv")),
        write_report,
    )
    return cleaned_df
