"""Distribution and outlier queries for hits per visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from visitloom.operators import hit_statistics
from visitloom.operators.expansion import count_hits
from visitloom.operators.ordering import with_row_numbers
from visitloom.sinks.reports import write_hit_report
from visitloom.sources.tables import read_for_parsing, read_table
from visitloom.storage import checkpoint, make_unique_path


def hits_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the hit report with its outlier listing, and return the distribution metrics."""
    hit_counts = checkpoint(
        count_hits(read_for_parsing(spark, data_dir, "visits")).select(
            "record_id", "hits_count"
        )
    )
    return write_hit_report(
        hit_counts, output or make_unique_path(spark, "hits_report"), "record_id"
    )


def hits_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot metrics (quartiles, whiskers and fliers) for hits per visit."""
    hit_counts = count_hits(read_for_parsing(spark, data_dir, "visits"))
    return hit_statistics.compute_hit_distribution(hit_counts).select(
        *hit_statistics.BOX_PLOT_METRICS
    )


def number_and_route_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's row number in export order, hit count and route (main or outlier)."""
    visits = read_for_parsing(spark, data_dir, "visits")
    numbered_visits = with_row_numbers(count_hits(visits), "record_id", keys=visits)
    return numbered_visits.select("record_id", "row_no", "hits_count", "route")


def top_outlier_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten outliers by hit count, with the number of remaining outliers."""
    return hit_statistics.get_top_outliers(read_for_parsing(spark, data_dir, "visits"))


def max_hits_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum hit count in the first 5,000 rows of each of the raw and flat visit tables."""

    def summarize_sample(table_name: str, order_column: str) -> DataFrame:
        metrics = hit_statistics.sample_max_hits(
            read_table(spark, data_dir, table_name), order_column
        )
        return metrics.select(lit(table_name).alias("source_table"), "*")

    return summarize_sample("visits", "record_id").union(
        summarize_sample("flat_visits", "row_id")
    )
