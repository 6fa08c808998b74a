"""Select columns by type and unpivot them so they can be processed in a single query plan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from visitloom.functions.numbers import finite_or_null


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains a dot, as deduplicated CSV headers do."""
    return col("`" + name.replace("`", "``") + "`")


def get_column_names_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def get_text_columns(df: DataFrame) -> dict[str, Column]:
    """Return the string columns, keyed by name."""
    return {name: column(name) for name in get_column_names_by_type(df, StringType)}


def get_numeric_columns(df: DataFrame, *, booleans: bool = False) -> dict[str, Column]:
    """Return the numeric columns as finite doubles, keyed by name. Optionally include booleans as 0 and 1."""
    types = (NumericType, BooleanType) if booleans else (NumericType,)
    return {
        name: finite_or_null(column(name).cast("double"))
        for name in get_column_names_by_type(df, *types)
    }


def column_names(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single `column_name` column and one row per name."""
    names_array = lit(list(names)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        explode(names_array).alias("column_name")
    )


def stack(
    df: DataFrame, exprs: Mapping[str, Column], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and named expression, with `id_cols`, `column_name` and `value`."""
    if not exprs:
        return df.select(
            *id_cols, lit("").alias("column_name"), lit(None).alias("value")
        ).limit(0)
    projected_df = df.select(
        *id_cols, *[expr.alias(name) for name, expr in exprs.items()]
    )
    return projected_df.unpivot(
        list(id_cols), [column(name) for name in exprs], "column_name", "value"
    )


def value_counts(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Count the occurrences of each value per named expression, returning `column_name`, `value` and `n`.

    Each column gets a row for null, with n = 0 if it has no nulls, so every column appears even for empty input.
    """
    placeholders_df = column_names(df.sparkSession, exprs).select(
        "column_name", lit(None), lit(0)
    )
    weighted_df = stack(df, exprs).withColumn("n", lit(1)).union(placeholders_df)
    return weighted_df.groupBy("column_name", "value").agg(F.sum("n").alias("n"))
