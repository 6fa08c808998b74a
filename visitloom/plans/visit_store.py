"""Tables of current visits and their hits, with upserts from re-exports.

    visits/range_start=.../    one row per visit
    hits/range_start=.../      the expanded hit cells of these visits
    quarantine/source=.../     records without a visit_id

Any Parquet reader can read both tables directly. A merge reads and rewrites only the affected visit id range
partitions, and is safe to rerun after an interruption; see `RangePartitionedTables`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, map_filter, struct, when

from visitloom.functions.wide_names import HITS, HITS_COUNT
from visitloom.operators.columns import column
from visitloom.operators.expansion import (
    DEFAULT_EXPANSION,
    ExpansionOptions,
    expand,
    to_long,
)
from visitloom.operators.lookup import Lookup
from visitloom.operators.ordering import get_latest_per_key
from visitloom.session import block_rows
from visitloom.sinks.ranged_tables import ROWS_PER_RANGE, RangePartitionedTables
from visitloom.sinks.tables import overwrite_partitions, overwrite_table
from visitloom.storage import checkpoint, child

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


class VisitStore:
    """Manages the visit and hit tables under `output`. Only one load or merge may run on them at a time."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        options: ExpansionOptions = DEFAULT_EXPANSION,
        range_rows: int = ROWS_PER_RANGE,
    ) -> None:
        self._tables = RangePartitionedTables(
            spark, output, ["visits", "hits"], "visit_id", range_rows=range_rows
        )
        self._quarantine = child(output, "quarantine")
        self._options = options

    def load(self, visits: DataFrame) -> None:
        """Overwrite the tables with the latest record for each visit."""
        latest = _get_latest_records(_range_partition_by_visit_id(visits)).withColumn(
            "outcome", lit(KEPT)
        )
        self._tables.start_anew(*self._expanded(latest), clustered=True)
        overwrite_table(
            _get_records_missing_visit_id(visits, "first_load"),
            self._quarantine,
            ["source"],
        )

    def merge(self, reexports: DataFrame, source: str = "reexports") -> None:
        """Upsert `reexports`: update visits that have a newer record and insert new visits.

        The latest `exported_at` takes precedence; ties go to a re-export, then to the highest `record_id`. `source`
        names this re-export's quarantine partition.
        """
        existing = self._tables.rows_near("visits", reexports)
        existing = existing.select(
            "visit_id",
            _merge_precedence().alias("stored"),
            col("outcome").alias("before"),
        )
        outcome = when(col("before").isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
        candidates = (
            _get_latest_records(reexports)
            .join(existing, "visit_id", "left")
            .withColumn("outcome", outcome)
        )
        upserts = candidates.filter(
            isnull("stored") | (_merge_precedence() > col("stored"))
        ).drop("stored", "before")
        self._tables.upsert(*self._expanded(upserts))
        overwrite_partitions(
            _get_records_missing_visit_id(reexports, source),
            self._quarantine,
            ["source"],
        )

    def visits(self) -> DataFrame:
        """Return one row per visit: non-nested columns, `cells` without hits, `hits_count`, `route` and `outcome`."""
        return self._tables.read("visits")

    def hits(self) -> DataFrame:
        """Return the hit cells of the current visits: `visit_id`, `column_name` and `cell_value`."""
        return self._tables.read("hits")

    def _expanded(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        def is_hit_cell(name: Column) -> Column:
            return name.startswith(f"{HITS}_") & (name != HITS_COUNT)

        expanded = checkpoint(expand(records, options=self._options))
        visits = expanded.withColumn(
            "cells", map_filter("cells", lambda name, _: ~is_hit_cell(name))
        )
        return visits, to_long(expanded, "visit_id").filter(
            is_hit_cell(col("column_name"))
        )


def _get_records_missing_visit_id(records: DataFrame, source: str) -> DataFrame:
    return records.filter(isnull("visit_id")).withColumn("source", lit(source))


def _range_partition_by_visit_id(records: DataFrame) -> DataFrame:
    """Range-partition the records by non-null `visit_id`, so that deduplication and the write share one shuffle.

    A visit with very many records would skew one task, so such visits are deduplicated beforehand.
    """
    candidates = records.filter(isnotnull("visit_id"))
    counts = candidates.groupBy("visit_id").count()
    hot_keys = Lookup(
        counts.filter(col("count") > block_rows(records.sparkSession)).drop("count"),
        ["visit_id"],
    )
    if not hot_keys.frame.isEmpty():
        deduplicated = _get_latest_records(
            hot_keys.join(candidates, "record_id", "semi")
        )
        candidates = (
            hot_keys.join(candidates, "record_id", "anti")
            .unionByName(deduplicated)
            .select(*map(column, candidates.columns))
        )
    return candidates.repartitionByRange("visit_id")


def _get_latest_records(records: DataFrame) -> DataFrame:
    return get_latest_per_key(
        records.filter(isnotnull("visit_id")),
        ["visit_id"],
        struct("exported_at", "record_id"),
    )


def _merge_precedence() -> Column:
    return struct(
        "exported_at", (col("outcome") != KEPT).alias("is_reexport"), "record_id"
    )
