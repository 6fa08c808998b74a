"""The dashboard's star schema: a fact table and three dimensions that any Parquet reader can use directly.

    facts/batch_id=.../          one row per record, with foreign keys to the dimensions
    source/, device/, place/     one row per distinct combination of values, with a unique surrogate key

Dimensions are append-only: before writing any facts, a load appends new combinations with keys continuing from the
current maximum. It then overwrites the fact partitions of its batches, so loads are idempotent and safe to retry.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct
from pyspark.sql.types import StructType

from visitloom.concurrency import run_concurrently
from visitloom.functions.text import label
from visitloom.operators.expansion import count_hits
from visitloom.operators.lookup import Lookup
from visitloom.operators.ordering import with_running_totals
from visitloom.operators.typed_tables import with_visit_fields
from visitloom.sinks.tables import read_table_or_empty, overwrite_partitions
from visitloom.storage import checkpoint, child

# Maps each dimension's columns to their source column or visit field.
DIMENSIONS = {
    "source": {"channel": "channel", "traffic_src": "traffic_src"},
    "device": {
        "category": "device_category",
        "browser": "device_browser",
        "os": "device_os",
    },
    "place": {"region": "geo_region", "country": "geo_country", "city": "geo_city"},
}

_MEASURES_SCHEMA = "record_id bigint, visit_id bigint, visitor_id bigint, visit_day date, hits_count int, revenue_cents bigint"
_NUM_SALT_BUCKETS = 1024


class DashboardModel:
    """Fact and dimension tables stored in the `output` directory. Only one load may run on them at a time."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output
        self._measures = StructType.fromDDL(_MEASURES_SCHEMA).names
        keys_ddl = ", ".join(f"{name}_key bigint" for name in DIMENSIONS)
        self._fact_schema = StructType.fromDDL(
            f"{_MEASURES_SCHEMA}, {keys_ddl}, batch_id bigint"
        )

    def load(self, visits: DataFrame) -> None:
        """Load complete batches. Fails before writing facts unless each fact matches exactly one row per dimension."""
        source_df = checkpoint(_select_measures_and_dimensions(visits))
        run_concurrently(
            self._spark,
            *(partial(self._extend, name, source_df) for name in DIMENSIONS),
        )
        keyed_df = _with_salt(source_df)
        for name, columns in DIMENSIONS.items():
            keyed_df = Lookup(self.dimension(name), list(columns)).join(
                keyed_df, salt="salt", how="left"
            )
        facts = checkpoint(keyed_df.select(*self._fact_schema.names))
        self.validate(facts)
        overwrite_partitions(facts, child(self._output, "facts"), ["batch_id"])

    def facts(self) -> DataFrame:
        """Read the fact table."""
        return read_table_or_empty(
            self._spark, child(self._output, "facts"), self._fact_schema
        )

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table: `<name>_key` and its attributes."""
        columns_ddl = ", ".join(f"{column} string" for column in DIMENSIONS[name])
        return read_table_or_empty(
            self._spark,
            child(self._output, name),
            StructType.fromDDL(f"{name}_key bigint, {columns_ddl}"),
        )

    def joined(self) -> DataFrame:
        """Return the stored facts joined with the key and attributes of every dimension."""
        joined_df = _with_salt(self.facts())
        columns = list(self._measures)
        for name in DIMENSIONS:
            dimension = self.dimension(name)
            joined_df = Lookup(dimension, [f"{name}_key"]).join(joined_df, salt="salt")
            columns += dimension.columns
        return joined_df.select(*columns)

    def validate(self, facts: DataFrame) -> None:
        """Raise a ValueError unless every fact matches exactly one row in each dimension."""

        def validate_dimension(name: str) -> None:
            key = f"{name}_key"
            dimension = self.dimension(name)
            match_counts = (
                facts.select(key)
                .distinct()
                .join(dimension.groupBy(key).count(), key, "left")
            )
            natural_key_counts = (
                dimension.groupBy(*DIMENSIONS[name])
                .agg(F.min(key), count("*"))
                .drop(*DIMENSIONS[name])
            )
            if (
                violation := match_counts.union(natural_key_counts)
                .filter(~col("count").eqNullSafe(1))
                .first()
            ):
                raise ValueError(
                    f"The {name} dimension has {violation['count'] or 0} rows for key {violation[key]}."
                )

        run_concurrently(
            self._spark, *(partial(validate_dimension, name) for name in DIMENSIONS)
        )

    def _extend(self, name: str, source_df: DataFrame) -> None:
        key = f"{name}_key"
        columns = list(DIMENSIONS[name])
        existing_df = self.dimension(name)
        new_df = (
            source_df.select(*columns)
            .distinct()
            .join(existing_df, columns, "anti")
            .select(struct(*columns).alias("values"))
        )
        numbered_df = with_running_totals(new_df, [], "values", {"new": lit(1)})
        if not numbered_df.isEmpty():
            max_key = existing_df.agg(F.max(key)).first()[0] or 0
            inserts_df = numbered_df.select(
                (col("new_before") + max_key + 1).alias(key), "values.*"
            )
            inserts_df.write.parquet(child(self._output, name), mode="append")


def _select_measures_and_dimensions(visits: DataFrame) -> DataFrame:
    source_by_column = {
        column: source
        for columns in DIMENSIONS.values()
        for column, source in columns.items()
    }
    nested_fields = [
        source for source in source_by_column.values() if source not in visits.columns
    ]
    return with_visit_fields(
        count_hits(visits), "totals_revenue", *nested_fields
    ).select(
        "record_id",
        "visit_id",
        "visitor_id",
        "batch_id",
        "hits_count",
        col("start_time").cast("date").alias("visit_day"),
        col("totals_revenue").alias("revenue_cents"),
        *[
            label(col(source)).alias(column)
            for column, source in source_by_column.items()
        ],
    )


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("salt", pmod(F.hash("record_id"), _NUM_SALT_BUCKETS))
