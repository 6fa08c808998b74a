"""Streaming sinks that persist results to a table that stays consistent across stops and restarts.

table/       the output table, readable by any Parquet reader
progress/    the Spark checkpoint, which tracks processed files and aggregation state
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from visitloom.sinks.ranged_tables import RangePartitionedTables
from visitloom.sinks.tables import read_table_or_empty
from visitloom.storage import checkpoint, child


@dataclass(frozen=True)
class PersistedStream:
    """Streaming writers that are ready to start, and `read`, which returns the output written so far."""

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start long-running queries that poll for new files at the given trigger interval."""
        return [
            writer.trigger(processingTime=interval).start() for writer in self.writers
        ]

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run, stop, and return the stored result."""
        queries = []
        try:
            for writer in self.writers:
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()


def append_rows(
    df: DataFrame, output_path: str, partition_by: Sequence[str] = ()
) -> PersistedStream:
    """Append every row exactly once. Spark's file sink commits all partitions of a micro-batch atomically."""
    table_path = child(output_path, "table")
    writer = df.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=child(output_path, "progress")
    )
    return PersistedStream(
        [writer.partitionBy(*partition_by)],
        lambda: read_table_or_empty(df.sparkSession, table_path, df.schema),
    )


def upsert_rows(
    aggregated_df: DataFrame,
    output_path: str,
    key: str,
    range_expr: Column,
    rows_per_range: int,
) -> PersistedStream:
    """Upsert the groups updated by each micro-batch. See `RangePartitionedTables` for the last three arguments."""

    def upsert_batch(batch_df: DataFrame) -> None:
        RangePartitionedTables(
            batch_df.sparkSession,
            output_path,
            ["table"],
            key,
            range_expr,
            rows_per_range,
        ).upsert(batch_df)

    return merge_batches(aggregated_df, output_path, upsert_batch, aggregated_df.schema)


def merge_batches(
    df: DataFrame,
    output_path: str,
    merge_fn: Callable[[DataFrame], None],
    schema: StructType,
) -> PersistedStream:
    """Merge each micro-batch into a table with `schema`. `merge_fn` must be idempotent, as batches can be replayed."""
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", child(output_path, "progress")
    )
    writer = writer.foreachBatch(lambda batch_df, _: merge_fn(checkpoint(batch_df)))
    return PersistedStream(
        [writer],
        lambda: read_table_or_empty(
            df.sparkSession, child(output_path, "table"), schema
        ),
    )
