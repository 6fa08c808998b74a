"""Structured Streaming jobs. None sets a watermark, because late-arriving visits must always be counted."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    day,
    hour,
    isnotnull,
    isnull,
    lit,
    make_timestamp_ntz,
    month,
    size,
    struct,
    unix_date,
    xxhash64,
    year,
)

from visitloom.functions.json_cells import is_unreadable
from visitloom.functions.numbers import total
from visitloom.functions.wide_names import HITS, HITS_COUNT
from visitloom.operators import expansion
from visitloom.operators.cleaning import DEFAULT_CLEANING, CleaningOptions, clean_table
from visitloom.operators.expansion import (
    DEFAULT_EXPANSION,
    HIT_LIMIT,
    NESTED_COLUMNS,
    OUTLIER,
    ExpansionOptions,
)
from visitloom.operators.ordering import get_latest_per_key
from visitloom.sinks.ranged_tables import ROWS_PER_RANGE, RangePartitionedTables
from visitloom.storage import checkpoint, child
from visitloom.streaming.stored_streams import (
    PersistedStream,
    append_rows,
    merge_batches,
    upsert_rows,
)

# Rows per range partition. The whole partition is rewritten when any of its rows changes.
_HOURS_PER_RANGE = 7 * 24
_NAMES_PER_RANGE = 50_000


def expand_visit_stream(
    visits_df: DataFrame,
    output_path: str,
    options: ExpansionOptions = DEFAULT_EXPANSION,
) -> PersistedStream:
    """Append expanded visits to the main and outlier tables. New fields are stored as map keys, so they need no restart."""
    cells = expansion.nested_cells(visits_df)

    def is_unreadable_cell(entry: Column) -> Column:
        is_counted_hits_cell = (entry["column_name"] == HITS) & isnotnull(HITS_COUNT)
        return ~is_counted_hits_cell & is_unreadable(entry["cell"])

    expanded_df = expansion.with_cells(visits_df, cells, options).withColumns(
        {
            "cell_count": size("cells"),
            "unreadable_cells": array_size(F.filter(cells, is_unreadable_cell)),
        }
    )
    return append_rows(expanded_df.drop(*NESTED_COLUMNS), output_path, ["route"])


def clean_row_stream(
    df: DataFrame,
    output_path: str,
    categories: Collection[str],
    options: CleaningOptions = DEFAULT_CLEANING,
) -> PersistedStream:
    """Append cleaned rows to a table. Categories must be declared, since a stream's final cardinality is unknown."""
    return append_rows(clean_table(df, options, categories), output_path)


def aggregate_hourly_hits(
    visits_df: DataFrame, output_path: str, hit_limit: int = HIT_LIMIT
) -> PersistedStream:
    """Aggregate visits, hits and outliers by hour. The streaming state holds one row per hour."""
    start_time = col("start_time")
    hour_start = make_timestamp_ntz(
        year(start_time),
        month(start_time),
        day(start_time),
        hour(start_time),
        lit(0),
        lit(0),
    )
    hourly_df = (
        expansion.count_hits(visits_df.filter(start_time.isNotNull()), hit_limit)
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            count("*").alias("record_count"),
            count(HITS_COUNT).alias("counted_records"),
            total(HITS_COUNT).alias("hit_total"),
            F.max(HITS_COUNT).alias("max_hits"),
            count_if(col("route") == OUTLIER).alias("outlier_records"),
        )
    )
    return upsert_rows(
        hourly_df,
        output_path,
        "hour_start",
        unix_date(col("hour_start").cast("date")),
        _HOURS_PER_RANGE,
    )


def register_columns(
    visits_df: DataFrame,
    output_path: str,
    options: ExpansionOptions = DEFAULT_EXPANSION,
) -> PersistedStream:
    """Track the first and last export time and the record count for each wide-format column name."""
    expanded_df = expansion.expand(
        visits_df, options=options, render=expansion.no_value
    )
    column_stats_df = (
        expansion.to_long(expanded_df, "exported_at")
        .groupBy("column_name")
        .agg(
            F.min("exported_at").alias("first_exported"),
            F.max("exported_at").alias("last_exported"),
            count("*").alias("record_count"),
        )
    )
    return upsert_rows(
        column_stats_df,
        output_path,
        "column_name",
        xxhash64("column_name"),
        _NAMES_PER_RANGE,
    )


def upsert_latest_visits(
    reexports_df: DataFrame, output_path: str, rows_per_range: int = ROWS_PER_RANGE
) -> PersistedStream:
    """Upsert each visit's latest record and `versions` count. Records with a null `visit_id` go to quarantine/.

    Each visit's record ids are stored in the records/ table, so duplicates count once however far apart they arrive.
    The streaming query itself is stateless.
    """
    columns = [
        "visit_id",
        "record_id",
        "exported_at",
        "visitor_id",
        "campaign",
        HITS_COUNT,
    ]
    records_df = expansion.count_hits(
        reexports_df.filter(isnotnull("visit_id"))
    ).select(*columns)

    def merge_batch(batch_df: DataFrame) -> None:
        tables = RangePartitionedTables(
            batch_df.sparkSession,
            output_path,
            ["table", "records"],
            "visit_id",
            range_rows=rows_per_range,
        )

        def union_with_existing(table_name: str, incoming_df: DataFrame) -> DataFrame:
            if not tables.exist():
                return incoming_df
            return incoming_df.union(
                tables.rows_near(table_name, incoming_df)
                .join(incoming_df, "visit_id", "semi")
                .select(*incoming_df.columns)
            )

        record_ids_df = checkpoint(
            union_with_existing(
                "records", batch_df.select("visit_id", "record_id")
            ).distinct()
        )
        latest_df = get_latest_per_key(
            union_with_existing("table", batch_df),
            ["visit_id"],
            struct("exported_at", "record_id"),
        )
        version_counts_df = record_ids_df.groupBy("visit_id").agg(
            count("*").alias("versions")
        )
        tables.upsert(
            checkpoint(latest_df.join(version_counts_df, "visit_id")), record_ids_df
        )

    latest_stream = merge_batches(
        records_df,
        output_path,
        merge_batch,
        records_df.withColumn("versions", lit(0).cast("bigint")).schema,
    )
    quarantine_stream = append_rows(
        reexports_df.filter(isnull("visit_id")), child(output_path, "quarantine")
    )
    return PersistedStream(
        [*latest_stream.writers, *quarantine_stream.writers], latest_stream.read
    )
