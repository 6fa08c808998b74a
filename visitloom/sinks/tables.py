"""Parquet, CSV and JSON sinks that use Spark's built-in writers, for tables with a moderate number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from visitloom.functions.numbers import finite_or_null, plain_decimal
from visitloom.operators.columns import column
from visitloom.storage import exists

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
    return read_table_or_empty(df.sparkSession, path, df.schema)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], clustered: bool = False
) -> None:
    """Overwrite only the Parquet partitions present in `df`, rebalancing so that file counts follow partition size.

    Set `clustered` to skip the shuffle when the rows are already clustered by the partition columns.
    """
    writer = (
        df if clustered else df.hint("rebalance", *partition_by)
    ).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it does not exist yet."""
    paths = [path] if exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(*map(column, schema.names))


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header in every part file, overwriting existing output."""
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, overwriting existing output."""
    df.write.json(path, mode="overwrite")


def write_as_text(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with every column formatted as a string, and read it back with an all-string schema."""
    write_csv(
        df.select(*[_as_text(field).alias(field.name) for field in df.schema]), path
    )
    string_schema = StructType([StructField(name, StringType()) for name in df.columns])
    return df.sparkSession.read.options(**_CSV_OPTIONS).csv(
        path, string_schema, multiLine=True
    )


def _as_text(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(field.dataType, DoubleType | FloatType):
        return when(
            finite_or_null(value).isNotNull(), plain_decimal(value.cast("double"))
        )
    return nullif(value.cast("string"), lit(""))
