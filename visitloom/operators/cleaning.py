"""Step two for typed tables: normalize whitespace, standardize dates, then lowercase categories. No rows are dropped."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lower,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from visitloom.functions import dates
from visitloom.functions.binding import let
from visitloom.functions.numbers import finite_or_null, to_number
from visitloom.functions.text import is_missing, tidy
from visitloom.operators.columns import (
    column,
    get_column_names_by_type,
    stack,
    get_text_columns,
    value_counts,
)
from visitloom.operators.lookup import Lookup
from visitloom.operators.ordering import with_block

CATEGORY_LIMIT = 20
_PROBE_ROWS = 1000


@dataclass(frozen=True)
class CleaningOptions:
    """Options for the cleaning step.

    category_limit: a string column with fewer distinct values than this is treated as categorical and lowercased.
    date_formats: formats such as '%m/%d/%Y' to try before the default date formats.
    """

    category_limit: int = CATEGORY_LIMIT
    date_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        dates.resolve_date_formats(self.date_formats)

    def standard_date(self, normalized_text: Column) -> Column:
        """Format whitespace-normalized text as YYYY-MM-DD HH:MM:SS, or return null if it is not a date."""
        return dates.standard_date(
            normalized_text, dates.resolve_date_formats(self.date_formats)
        )


DEFAULT_CLEANING = CleaningOptions()


def clean_table(
    df: DataFrame,
    options: CleaningOptions = DEFAULT_CLEANING,
    categories: Collection[str] | None = None,
) -> DataFrame:
    """Clean a table, preserving its columns and types. NaN and infinite values become null.

    Category columns are inferred from the data unless `categories` is given. If it is, each row is cleaned
    independently, so `df` may be a streaming DataFrame.
    """
    exprs = build_text_cleaning_exprs(df, options)
    if categories is None:
        categories = find_category_columns(df, exprs, options.category_limit)
    elif unknown := set(categories) - set(exprs):
        raise ValueError(
            f"Category columns must be string columns of the table: {sorted(unknown)}"
        )
    return _apply_cleaning_exprs(
        df,
        {
            name: lower(expr) if name in categories else expr
            for name, expr in exprs.items()
        },
    )


def with_group_categories(
    df: DataFrame,
    key_col: str,
    group_col: str,
    options: CleaningOptions = DEFAULT_CLEANING,
) -> DataFrame:
    """Add `categories`, the names of the category columns for each row's group. `key_col` must be unique."""
    categories_df = find_category_columns_by_group(df, group_col, options).filter(
        "is_category"
    )
    lookup = Lookup(
        categories_df.groupBy(group_col).agg(
            collect_list("column_name").alias("categories")
        ),
        [group_col],
    )
    joined_df = lookup.join(with_block(df, key_col), salt="block", how="left")
    return joined_df.select(*map(column, df.columns), "categories")


def is_group_category(name: str) -> Column:
    """Check whether `name` is in the `categories` array added by `with_group_categories`."""
    return array_contains("categories", name)


def clean_by_group(
    df: DataFrame, options: CleaningOptions = DEFAULT_CLEANING
) -> DataFrame:
    """Clean the output of `with_group_categories`, as if `clean_table` were applied to each group separately."""
    exprs = build_text_cleaning_exprs(df, options)
    group_exprs = {
        name: when(is_group_category(name), lower(expr)).otherwise(expr)
        for name, expr in exprs.items()
    }
    return _apply_cleaning_exprs(df, group_exprs).drop("categories")


def build_text_cleaning_exprs(
    df: DataFrame, options: CleaningOptions = DEFAULT_CLEANING
) -> dict[str, Column]:
    """Build expressions that normalize whitespace in string columns and standardize dates in date-named ones."""

    def standardize_if_date(text: Column) -> Column:
        return coalesce(options.standard_date(text), text)

    return {
        name: (
            let(tidy(text), standardize_if_date)
            if dates.is_date_name(name)
            else tidy(text)
        )
        for name, text in get_text_columns(df).items()
    }


def find_category_columns(
    df: DataFrame, exprs: dict[str, Column], limit: int = CATEGORY_LIMIT
) -> list[str]:
    """Return the names of the `exprs` with fewer than `limit` distinct non-null values across the whole table.

    The result is exact. Columns that already reach the limit in a small sample are ruled out, and only the
    remaining candidates are counted over all rows. This avoids a full scan and shuffle of free-text columns.
    """
    hashes = [
        when(column(name).isNotNull(), xxhash64(expr)) for name, expr in exprs.items()
    ]
    sample = df.select(*hashes).take(_PROBE_ROWS)
    candidates = {
        name: expr
        for i, (name, expr) in enumerate(exprs.items())
        if len({row[i] for row in sample} - {None}) < limit
    }
    cardinality_df = (
        stack(df, candidates)
        .distinct()
        .groupBy("column_name")
        .agg(count("value").alias("n"))
    )
    high_cardinality_cols = {
        row.column_name for row in cardinality_df.filter(col("n") >= limit).collect()
    }
    return [name for name in candidates if name not in high_cardinality_cols]


def find_whitespace_changes(df: DataFrame, key_col: str) -> DataFrame:
    """Return the raw and cleaned values of every cell changed by whitespace normalization."""
    cells_df = stack(df, get_text_columns(df), [key_col]).withColumnRenamed(
        "value", "raw_value"
    )
    return cells_df.withColumn("clean_value", tidy(col("raw_value"))).filter(
        col("clean_value") != col("raw_value")
    )


def parse_date_cells(df: DataFrame, key_col: str) -> DataFrame:
    """Return the raw value, parsed timestamp, matched format number and status of every cell in the date columns."""
    cells_df = stack(
        df,
        {
            name: text
            for name, text in get_text_columns(df).items()
            if dates.is_date_name(name)
        },
        [key_col],
    )
    normalized_text = tidy(col("raw_value"))
    status = (
        when(isnull("raw_value"), "null")
        .when(isnull("parsed"), "unparsed")
        .otherwise("parsed")
    )
    return (
        cells_df.withColumnRenamed("value", "raw_value")
        .withColumns(
            {
                "parsed": dates.to_timestamp(normalized_text),
                "form_no": dates.form_number(normalized_text),
            }
        )
        .withColumn("status", status)
    )


def parse_dates_with_formats(
    df: DataFrame, key_col: str, date_col: str, formats: Sequence[str]
) -> DataFrame:
    """Parse a date column, trying custom formats first, and flag results that differ from default parsing.

    `format_no` is the number of the custom format that matched, or 0 if a default format matched.
    """
    resolved_formats = dates.resolve_date_formats(formats)
    normalized_text = tidy(column(date_col))
    parsed_df = df.select(
        key_col,
        dates.to_timestamp(normalized_text, resolved_formats).alias("parsed"),
        dates.form_number(normalized_text, resolved_formats).alias("form_no"),
        dates.to_timestamp(normalized_text).alias("usual"),
    )
    return parsed_df.select(
        key_col,
        "parsed",
        when(col("form_no") > len(formats), 0)
        .otherwise(col("form_no"))
        .alias("format_no"),
        (~col("parsed").eqNullSafe(col("usual"))).alias("differs"),
    )


def coerce_numbers(
    df: DataFrame, key_col: str, column_names: Sequence[str]
) -> DataFrame:
    """Parse the non-null cells of string columns as numbers, marking each as 'valid', 'missing' or 'invalid'."""
    raw = col("raw_value")
    status = (
        when(isnotnull("number_value"), "valid")
        .when(is_missing(tidy(raw)), "missing")
        .otherwise("invalid")
    )
    return (
        stack(df, {name: column(name) for name in column_names}, [key_col])
        .withColumnRenamed("value", "raw_value")
        .filter(raw.isNotNull())
        .withColumn("number_value", to_number(raw))
        .withColumn("status", status)
    )


def list_categories(df: DataFrame, limit: int = CATEGORY_LIMIT) -> DataFrame:
    """List the lowercased values of each category column, with their row count and number of case variants."""
    exprs = {name: tidy(text) for name, text in get_text_columns(df).items()}
    counts_df = value_counts(
        df, {name: exprs[name] for name in find_category_columns(df, exprs, limit)}
    )
    return (
        counts_df.filter(isnotnull("value"))
        .groupBy("column_name", lower("value").alias("category"))
        .agg(F.sum("n").alias("row_count"), count("*").cast("int").alias("spellings"))
        .withColumn(
            "column_spellings",
            F.sum("spellings").over(Window.partitionBy("column_name")).cast("int"),
        )
    )


def find_category_columns_by_group(
    df: DataFrame, group_col: str, options: CleaningOptions = DEFAULT_CLEANING
) -> DataFrame:
    """Count distinct cleaned values per group and string column, and flag each group's category columns."""
    values_df = stack(
        df, build_text_cleaning_exprs(df.drop(group_col), options), [group_col]
    )
    cardinality_df = values_df.groupBy(group_col, "column_name").agg(
        count_distinct("value").alias("distinct_count")
    )
    return cardinality_df.withColumn(
        "is_category", col("distinct_count") < options.category_limit
    )


def _apply_cleaning_exprs(df: DataFrame, text_exprs: dict[str, Column]) -> DataFrame:
    float_exprs = {
        name: finite_or_null(column(name))
        for name in get_column_names_by_type(df, DoubleType, FloatType)
    }
    return df.withColumns(text_exprs | float_exprs)
