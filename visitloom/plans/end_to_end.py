"""End-to-end pipeline from raw CSV exports to the cleaned wide CSV that the dashboard reads.

    expanded/    Parquet tables, quarantine and hit report from the expansion step
    cleaned/     CSV and report from the cleaning step

Intermediate data is stored as Parquet, which avoids writing wide CSV only to parse it again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, map_filter, struct
from pyspark.sql.types import StructType

from visitloom.concurrency import run_concurrently
from visitloom.functions.arrays import empty_if_null
from visitloom.functions.text import is_missing
from visitloom.operators.cleaning import DEFAULT_CLEANING, CleaningOptions
from visitloom.operators.expansion import (
    DEFAULT_EXPANSION,
    ExpansionOptions,
    filter_main_visits,
)
from visitloom.operators.lookup import Lookup
from visitloom.operators.ordering import with_block
from visitloom.operators.wide_rows import indexed_headers, placed_cells
from visitloom.plans.clean_files import CleanedFiles, write_cleaned
from visitloom.plans.expand_files import (
    FILES_FOLDER,
    VISITS_FOLDER,
    write_file_hit_report,
    store_expanded,
)
from visitloom.session import block_rows, temporary_setting
from visitloom.sinks.tables import read_table_or_empty
from visitloom.storage import checkpoint_bucketed, checkpoint, child, require_input

_VISIT_SCHEMA = (
    "line_no bigint, plain_count int, cells map<string,string>, route string"
)
_BLOCK_KEYS = ["file_id", "block"]


def expand_and_clean(
    lines: DataFrame,
    output: str,
    expansion_options: ExpansionOptions = DEFAULT_EXPANSION,
    cleaning_options: CleaningOptions = DEFAULT_CLEANING,
) -> CleanedFiles:
    """Run expansion and cleaning on a DataFrame of raw lines. Only the main visits are cleaned."""
    spark = lines.sparkSession
    expanded_path = child(output, "expanded")
    expansion = store_expanded(lines, expanded_path, expansion_options)
    cleaned, _ = run_concurrently(
        spark,
        lambda: clean_expansion(
            spark, expanded_path, child(output, "cleaned"), cleaning_options
        ),
        lambda: write_file_hit_report(expansion, expanded_path, expansion_options),
    )
    return cleaned


def clean_expansion(
    spark: SparkSession,
    expanded_path: str,
    output: str,
    options: CleaningOptions = DEFAULT_CLEANING,
) -> CleanedFiles:
    """Run only the cleaning step on the main visits that the expansion step wrote to `expanded_path`."""
    require_input(spark, child(expanded_path, VISITS_FOLDER))
    file_ids = spark.read.parquet(child(expanded_path, FILES_FOLDER)).select("file_id")
    schema = StructType([*file_ids.schema, *StructType.fromDDL(_VISIT_SCHEMA)])
    main_visits = filter_main_visits(
        read_table_or_empty(spark, child(expanded_path, VISITS_FOLDER), schema)
    )

    headers = Lookup(indexed_headers(main_visits, ["file_id"]), ["file_id"])
    columns = empty_if_null(col("columns"))
    files = (
        file_ids.join(headers.frame, "file_id", "left")
        .join(main_visits.groupBy("file_id").count(), "file_id", "left")
        .select(
            "file_id",
            columns.alias("columns"),
            columns.alias("original_columns"),
            lit(False).alias("all_text"),
            struct(coalesce("count", lit(0)).alias("rows_processed")).alias("summary"),
        )
    )
    rows, files = run_concurrently(
        spark,
        partial(_store_sparse_visits, main_visits, headers),
        partial(checkpoint, files),
    )
    summary = files.select(
        "file_id", "summary.*", array_size("columns").alias("column_count")
    )
    return CleanedFiles(summary, files, write_cleaned(rows, files, output, options))


def _store_sparse_visits(visits: DataFrame, headers: Lookup) -> DataFrame:
    """Checkpoint the visits as sparse cells aligned to their file's header.

    Headers too large to broadcast use a shuffle join salted by block. The result is then bucketed by the same keys, so
    that later joins with rules and column names avoid a second shuffle.
    """

    def align_to_header(rows: DataFrame) -> DataFrame:
        non_missing_cells = map_filter("cells", lambda _, value: ~is_missing(value))
        joined = headers.join(rows, salt="block", how="left")
        return joined.select(
            *_BLOCK_KEYS, "line_no", placed_cells(non_missing_cells).alias("cells")
        )

    spark = visits.sparkSession
    visits_with_block = with_block(visits, "line_no")
    if headers.is_small:
        return checkpoint(align_to_header(visits_with_block))
    target_buckets = max(
        visits.count() // block_rows(spark) + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # Each task writes one bucket, but Spark still sorts its rows by bucket unless concurrent file writers are enabled.
    with temporary_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        return checkpoint_bucketed(
            align_to_header(visits_with_block.repartition(num_buckets, *_BLOCK_KEYS)),
            _BLOCK_KEYS,
            num_buckets,
        )
