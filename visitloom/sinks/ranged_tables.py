"""Range-partitioned Parquet tables that support upserts and need no merge on read.

    <name>/range_start=.../    the rows of one key range
    _staging/                  the latest changes, the rewritten ranges and the publish state

An upsert reads and rewrites only the affected ranges, and splits those that have grown too large. The rewritten ranges
are fully staged before any is published, so an interrupted publish is completed by the next upsert. Publishing is not
atomic: a reader may see a mix of old and new ranges. Concurrent writes are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    isnotnull,
    lit,
    percentile_approx,
)
from pyspark.sql.types import StructType

from visitloom.concurrency import run_concurrently
from visitloom.functions.arrays import search_floor
from visitloom.session import temporary_setting
from visitloom.sinks.tables import (
    read_table_or_empty,
    overwrite_partitions,
    overwrite_table,
)
from visitloom.storage import (
    child,
    exists,
    list_partition_values,
    read_document,
    write_document,
)

ROWS_PER_RANGE = 500_000

_RANGE_COLUMN = "range_start"
_MIN_LONG = -(2**63)
_PUBLISHED = "published"
_MAX_OPEN_FILES = 32
_MAX_CONCURRENT_RANGES = 4


class RangePartitionedTables:
    """Co-partitioned tables under `output`. The first in `names` has one row per `key`; the others have any number.

    Rows are range-partitioned by `position`, an integer derived from the key that defaults to the key itself. A range
    is split when it reaches twice `range_rows` keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        names: Sequence[str],
        key: str,
        position: Column | None = None,
        range_rows: int = ROWS_PER_RANGE,
    ) -> None:
        self._spark = spark
        self._output = output
        self._names = names
        self._key = key
        self._range_rows = range_rows
        self._position = col(key) if position is None else position
        self._staging = child(output, "_staging")
        self._state, self._changes = child(self._staging, "state"), child(
            self._staging, "_changes"
        )

    def exist(self) -> bool:
        """Return whether the tables have been created."""
        return bool(self._starts())

    def read(self, name: str) -> DataFrame:
        """Read a table, merging the schemas of all its ranges."""
        return self._spark.read.parquet(
            child(self._output, name), mergeSchema=True
        ).drop(_RANGE_COLUMN)

    def rows_near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read only the ranges of a table that `keys` fall into."""
        return self._read_ranges(name, self._touched(keys, self._starts()))

    def start_anew(self, *tables: DataFrame, clustered: bool = False) -> None:
        """Overwrite all tables. The inputs are evaluated more than once.

        Set `clustered` to skip the shuffle when each input partition already holds contiguous positions.
        """
        write_document(self._spark, self._state, _PUBLISHED)
        starts = self._split(tables[0], [_MIN_LONG])
        with self._unsorted_writes():
            self._write_all(self._output, tables, starts, clustered)
        for name, df in zip(self._names, tables):
            self._empty_other_ranges(name, self._output, starts, df.schema)

    def upsert(self, *changes: DataFrame) -> None:
        """Replace each table's rows for the keys in `changes[0]`. The inputs are evaluated more than once."""
        if not (starts := self._starts()):
            self.start_anew(*(df.limit(0) for df in changes))
        if changes[0].isEmpty():
            return
        keys = changes[0].select(self._key)
        affected = self._touched(keys, starts or [_MIN_LONG])
        tables = [
            self._merge(self._read_ranges(name, affected), keys, df)
            for name, df in zip(self._names, changes)
        ]
        # A split point that is rounded up to the start of an unaffected range must not overwrite that range.
        starts = sorted(
            {*affected, *set(self._split(tables[0], affected)) - set(starts)}
        )
        self._write_all(self._changes, changes, affected)
        schemas = {name: df.schema for name, df in zip(self._names, changes)}
        run_concurrently(
            self._spark,
            *(
                partial(self._stage, name, schemas, affected, starts)
                for name in schemas
            ),
        )
        manifest = {
            "starts": starts,
            "schemas": [df.schema.jsonValue() for df in tables],
        }
        write_document(self._spark, self._state, json.dumps(manifest))
        self._publish()

    def _starts(self) -> list[int]:
        """Publish any staged changes, then return the sorted range starts."""
        self._publish()
        return sorted(
            map(
                int,
                list_partition_values(
                    self._spark, child(self._output, self._names[-1]), _RANGE_COLUMN
                ),
            )
        )

    def _range_of(self, starts: list[int]) -> Column:
        return search_floor(
            from_json(lit(json.dumps(starts)), "array<bigint>"), self._position
        ).alias(_RANGE_COLUMN)

    def _touched(self, keys: DataFrame, starts: list[int]) -> list[int]:
        ranges = (
            keys.filter(isnotnull(self._key)).select(self._range_of(starts)).distinct()
        )
        return sorted(start for (start,) in ranges.collect()) or starts[:1]

    def _read_ranges(self, name: str, starts: list[int]) -> DataFrame:
        paths = [
            child(self._output, name, f"{_RANGE_COLUMN}={start}") for start in starts
        ]
        return self._spark.read.parquet(*paths, mergeSchema=True)

    def _split(self, df: DataFrame, starts: list[int]) -> list[int]:
        """Return `starts` plus split points for the ranges that are oversized in `df`."""
        positions = df.select(self._range_of(starts), self._position.alias("position"))
        oversized = dict(
            positions.groupBy(_RANGE_COLUMN)
            .count()
            .filter(col("count") >= 2 * self._range_rows)
            .collect()
        )
        if not oversized:
            return starts
        num_ranges = sum(oversized.values()) // self._range_rows
        bounds = percentile_approx(
            "position", [i / num_ranges for i in range(1, num_ranges)], 100 * num_ranges
        )
        return sorted(
            {
                *starts,
                *positions.filter(col(_RANGE_COLUMN).isin(list(oversized)))
                .agg(bounds)
                .first()[0],
            }
        )

    def _merge(
        self, existing: DataFrame, keys: DataFrame, updates: DataFrame
    ) -> DataFrame:
        return existing.join(keys, self._key, "anti").unionByName(
            updates, allowMissingColumns=True
        )

    def _stage(
        self,
        name: str,
        schemas: dict[str, StructType],
        affected: list[int],
        starts: list[int],
    ) -> None:
        """Stage a table's merged `affected` ranges, partitioned at `starts`. `schemas` describes the changes.

        Only ranges being split are shuffled. Every other range has fewer than twice `range_rows` keys, regardless of
        table or upsert size, so its changed keys are broadcast to avoid shuffling its existing rows.
        """

        def read_partitions(
            root: str, table: str, schema: StructType, ranges: list[int]
        ) -> DataFrame:
            paths = [child(root, table, f"{_RANGE_COLUMN}={start}") for start in ranges]
            return self._spark.read.schema(schema).parquet(
                *[path for path in paths if exists(self._spark, path)]
            )

        def read_merge_inputs(
            ranges: list[int],
        ) -> tuple[DataFrame, DataFrame, DataFrame]:
            keys = read_partitions(
                self._changes, self._names[0], schemas[self._names[0]], ranges
            ).select(self._key)
            existing = read_partitions(self._output, name, existing_schema, ranges)
            return (
                existing,
                keys,
                read_partitions(self._changes, name, schemas[name], ranges),
            )

        def rewrite_range(start: int) -> None:
            existing, keys, updates = read_merge_inputs([start])
            merged = self._merge(existing, broadcast(keys), updates)
            update_partitions = updates.rdd.getNumPartitions()
            if update_partitions or not merged.isEmpty():
                # Coalesce the updates with the existing rows so that small files do not accumulate with each upsert.
                num_files = max(existing.rdd.getNumPartitions(), update_partitions)
                overwrite_table(
                    merged.coalesce(num_files),
                    child(self._staging, name, f"{_RANGE_COLUMN}={start}"),
                )

        existing_schema = self._read_ranges(name, affected).schema
        split_ranges = {
            affected[bisect_right(affected, bound) - 1]
            for bound in set(starts) - set(affected)
        }
        self._write(
            child(self._staging, name),
            self._merge(*read_merge_inputs(sorted(split_ranges))),
            starts,
        )
        rewrites = [
            partial(rewrite_range, start)
            for start in affected
            if start not in split_ranges
        ]
        run_concurrently(self._spark, *rewrites, at_most=_MAX_CONCURRENT_RANGES)

    def _write(
        self, path: str, df: DataFrame, starts: list[int], clustered: bool = False
    ) -> None:
        with_range = df.select("*", self._range_of(starts))
        overwrite_table(
            with_range if clustered else with_range.hint("rebalance", _RANGE_COLUMN),
            path,
            [_RANGE_COLUMN],
        )

    def _write_all(
        self,
        root: str,
        tables: Sequence[DataFrame],
        starts: list[int],
        clustered: bool = False,
    ) -> None:
        write = partial(self._write, starts=starts, clustered=clustered)
        paths = [child(root, name) for name in self._names]
        run_concurrently(
            self._spark, *(partial(write, path, df) for path, df in zip(paths, tables))
        )

    def _unsorted_writes(self) -> AbstractContextManager[None]:
        """Enable concurrent output writers so that a task writing a few ranges need not sort its rows by range."""
        return temporary_setting(
            self._spark,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_MAX_OPEN_FILES),
        )

    def _publish(self) -> None:
        state = read_document(self._spark, self._state)
        if not state or state == _PUBLISHED:
            return
        manifest = json.loads(state)
        for name, schema in zip(
            self._names, map(StructType.fromJson, manifest["schemas"])
        ):
            df = read_table_or_empty(
                self._spark,
                child(self._staging, name),
                StructType([*schema]).add(_RANGE_COLUMN, "long"),
            )
            with self._unsorted_writes():
                overwrite_partitions(
                    df, child(self._output, name), [_RANGE_COLUMN], clustered=True
                )
            self._empty_other_ranges(name, self._staging, manifest["starts"], schema)
        write_document(self._spark, self._state, _PUBLISHED)

    def _empty_other_ranges(
        self, name: str, written_root: str, starts: list[int], schema: StructType
    ) -> None:
        """Clear the ranges that received no rows. Spark skips empty partitions, which would leave stale rows."""
        for start in set(starts) - set(
            map(
                int,
                list_partition_values(
                    self._spark, child(written_root, name), _RANGE_COLUMN
                ),
            )
        ):
            empty_df = self._spark.read.schema(schema).parquet()
            empty_df.write.parquet(
                child(self._output, name, f"{_RANGE_COLUMN}={start}"), mode="overwrite"
            )
