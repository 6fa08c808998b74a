"""Expand visits batch by batch, so that an interrupted run can be resumed.

    visits/route=main|outlier/batch_id=.../    the expanded visits
    finished/                                  the IDs of fully written batches

A batch is marked as finished only after its rows are committed, and readers see only finished batches. The
next run reprocesses all other batches, overwriting any partial output from an interrupted run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, size

from visitloom.functions.numbers import floor_divide, total
from visitloom.functions.wide_names import HITS_COUNT
from visitloom.operators.expansion import (
    DEFAULT_EXPANSION,
    MAIN,
    OUTLIER,
    ExpansionOptions,
    expand,
)
from visitloom.operators.lookup import Lookup
from visitloom.operators.ordering import with_row_numbers, with_block
from visitloom.sinks.tables import read_table_or_empty, overwrite_partitions
from visitloom.storage import checkpoint, child, make_unique_path

BATCHES_PER_COMMIT = 512


class BatchExpansion:
    """Resumable expansion of `visits` into the `output` directory. A batch must not change once it has been read."""

    def __init__(
        self,
        visits: DataFrame,
        output: str,
        options: ExpansionOptions = DEFAULT_EXPANSION,
    ) -> None:
        self._spark = visits.sparkSession
        self._visits = visits
        self._options = options
        self._deliveries = checkpoint(visits.select("batch_id").distinct())
        self._visits_path = child(output, "visits")
        self._finished_path = child(output, "finished")

    def pending(self) -> DataFrame:
        """Return the `batch_id` of each unfinished batch."""
        return self._deliveries.join(self._finished(), "batch_id", "anti")

    def run(self, deliveries_per_commit: int = BATCHES_PER_COMMIT) -> None:
        """Expand all pending batches. An interruption loses at most one commit's work.

        The source is scanned once. If multiple commits are needed, pending rows are first staged, partitioned by commit.
        """
        pending_batches = checkpoint(self.pending())
        num_commits = math.ceil(pending_batches.count() / deliveries_per_commit)
        if num_commits <= 1:
            self.run_next(deliveries_per_commit)
            return
        commit_col = floor_divide(col("row_no") - 1, deliveries_per_commit).alias(
            "commit"
        )
        commit_lookup = Lookup(
            with_row_numbers(pending_batches, "batch_id").select(
                "batch_id", commit_col
            ),
            ["batch_id"],
        )
        pending_visits = commit_lookup.join(
            with_block(self._visits, "record_id"), salt="block"
        ).drop("block")
        staging_path = make_unique_path(self._spark, "pending")
        pending_visits.hint("rebalance", "commit").write.partitionBy("commit").parquet(
            staging_path
        )
        for commit_id in range(num_commits):
            commit_visits = read_table_or_empty(
                self._spark,
                child(staging_path, f"commit={commit_id}"),
                self._visits.schema,
            )
            self._commit(
                commit_visits,
                commit_lookup.frame.filter(col("commit") == commit_id).select(
                    "batch_id"
                ),
            )

    def run_next(self, max_batches: int) -> int:
        """Expand and commit up to `max_batches` pending batches, and return the number processed."""
        batch_ids = [
            row.batch_id for row in self.pending().orderBy("batch_id").take(max_batches)
        ]
        if batch_ids:
            batch_filter = col("batch_id").isin(batch_ids)
            self._commit(
                self._visits.filter(batch_filter), self._deliveries.filter(batch_filter)
            )
        return len(batch_ids)

    def stored(self) -> DataFrame:
        """Read the expanded visits of all finished batches."""
        schema = self._expand(self._visits).schema
        stored_visits = with_block(
            read_table_or_empty(self._spark, self._visits_path, schema), "record_id"
        )
        return (
            Lookup(self._finished(), ["batch_id"])
            .join(stored_visits, salt="block")
            .select(*schema.names)
        )

    def totals(self) -> DataFrame:
        """Count the stored main rows, outlier rows, hits and expanded cells for each finished batch."""
        return (
            self.stored()
            .groupBy("batch_id")
            .agg(
                count_if(col("route") == MAIN).alias("main_rows"),
                count_if(col("route") == OUTLIER).alias("outlier_rows"),
                total(HITS_COUNT).alias("hit_total"),
                total("cell_count").alias("cell_count"),
            )
        )

    def _expand(self, visits: DataFrame) -> DataFrame:
        return expand(visits, options=self._options).withColumn(
            "cell_count", size("cells")
        )

    def _commit(self, visits: DataFrame, batches: DataFrame) -> None:
        overwrite_partitions(
            self._expand(visits), self._visits_path, ["route", "batch_id"]
        )
        batches.write.parquet(self._finished_path, mode="append")

    def _finished(self) -> DataFrame:
        return read_table_or_empty(
            self._spark, self._finished_path, self._deliveries.schema
        ).distinct()
