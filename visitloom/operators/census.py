"""Profile the columns created by expansion: usage, schema growth and schema drift.

Each profile is a single pass that pre-aggregates to counts per column name before the shuffle. Unpartitioned windows
only process one row per batch or per distinct hit count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from visitloom.functions.binding import let
from visitloom.functions.numbers import total
from visitloom.functions.wide_names import HITS_COUNT, FieldPath, field_name
from visitloom.operators.columns import column_names
from visitloom.operators.expansion import (
    DEFAULT_EXPANSION,
    MAIN,
    OUTLIER,
    ExpansionOptions,
    entries,
    expand,
    is_filled,
    nested_cells,
    split_columns,
)


def output_columns(
    visits: DataFrame, options: ExpansionOptions = DEFAULT_EXPANSION
) -> DataFrame:
    """Return one row per visit and output column (plain or wide): the visit's columns, `column_name` and `filled`."""
    plain_cols, _ = split_columns(visits)
    plain_entries = map_entries(
        map_from_arrays(lit(plain_cols), array(*map(isnotnull, plain_cols)))
    )
    all_entries = concat(plain_entries, map_entries("cells"))
    expanded = expand(visits, options=options, render=is_filled)
    return expanded.select(
        *plain_cols,
        HITS_COUNT,
        "route",
        inline(all_entries).alias("column_name", "filled"),
    )


def summarize_column_usage(
    visits: DataFrame, options: ExpansionOptions = DEFAULT_EXPANSION
) -> DataFrame:
    """Return each output column's main, outlier and populated visit counts, and the lowest `record_id` producing it."""
    return (
        output_columns(visits, options)
        .groupBy("column_name")
        .agg(
            count_if(col("route") == MAIN).alias("main_records"),
            count_if(col("route") == OUTLIER).alias("outlier_records"),
            count_if("filled").alias("filled_records"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def summarize_load_progress(
    visits: DataFrame, options: ExpansionOptions = DEFAULT_EXPANSION
) -> DataFrame:
    """Return each batch's row count, running maximum hit count, and cumulative row, outlier and column counts."""
    running_window = Window.orderBy("batch_id")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_rows = F.sum("records").over(running_window)
    return _compute_schema_growth(visits, "batch_id", options).select(
        "batch_id",
        col("records").alias("batch_rows"),
        cumulative_rows.alias("rows_so_far"),
        (100 * cumulative_rows / F.sum("records").over(full_window)).alias(
            "percent_done"
        ),
        coalesce(F.max("max_hits").over(running_window), lit(0)).alias(
            "max_hits_so_far"
        ),
        F.sum("outliers").over(running_window).alias("outliers_so_far"),
        F.sum("new_columns").over(running_window).alias("columns_so_far"),
    )


def evaluate_hit_limits(visits: DataFrame) -> DataFrame:
    """Evaluate each observed hit count as the limit, counting outlier visits, outlier hits and main output columns."""
    running_window = Window.orderBy(asc_nulls_first(HITS_COUNT))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_above_limit(metric: Column) -> Column:
        return F.sum(metric).over(full_window) - F.sum(metric).over(running_window)

    limit_stats = _compute_schema_growth(visits, HITS_COUNT, DEFAULT_EXPANSION).select(
        col(HITS_COUNT).alias("hit_limit"),
        col("records").alias("records_at"),
        sum_above_limit(col("records")).alias("outlier_records"),
        sum_above_limit(col("records") * col(HITS_COUNT)).alias("outlier_hits"),
        F.sum("new_columns").over(running_window).alias("main_columns"),
    )
    return limit_stats.filter(isnotnull("hit_limit"))


def detect_schema_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each field as 'new', 'removed' or 'kept', ignoring hit position, and count its values on each side."""

    def count_field_values(visits: DataFrame, alias: str) -> DataFrame:
        counts = (
            output_columns(visits)
            .groupBy("column_name")
            .agg(count_if("filled").alias("n"))
        )
        counts = counts.union(
            column_names(visits.sparkSession, split_columns(visits)[0]).withColumn(
                "n", lit(0)
            )
        )
        return counts.groupBy(field_name(col("column_name")).alias("field_name")).agg(
            total("n").alias(alias)
        )

    joined = count_field_values(before, "values_before").join(
        count_field_values(after, "values_after"), "field_name", "full"
    )
    status = (
        when(isnull("values_before"), "new")
        .when(isnull("values_after"), "removed")
        .otherwise("kept")
    )
    return joined.select(
        "field_name", status.alias("status"), "values_before", "values_after"
    ).fillna(0)


def find_name_collisions(visits: DataFrame) -> DataFrame:
    """Find lowercased wide column names that more than one nested field path flattens to.

    `clash_records` counts the visits that contain two or more of the colliding paths.
    """

    def describe_path(path: FieldPath, _: Column) -> Column:
        lowercase_name = lower(path.name).alias("folded_name")
        return struct(
            lowercase_name, path.name.alias("name"), path.source.alias("source")
        )

    def flag_duplicates(sorted_entries: Column) -> Column:
        def flag_entry(entry: Column, i: Column) -> Column:
            matches_prev = [
                entry["folded_name"].eqNullSafe(
                    get(sorted_entries, i - lag)["folded_name"]
                )
                for lag in (1, 2)
            ]
            return entry.withField("first", ~matches_prev[0]).withField(
                "second", matches_prev[0] & ~matches_prev[1]
            )

        return transform(sorted_entries, flag_entry)

    source_stats = (
        visits.select(
            inline(
                let(
                    sort_array(entries(nested_cells(visits), describe_path)),
                    flag_duplicates,
                )
            )
        )
        .groupBy("folded_name", "name", "source")
        .agg(count_if("first").alias("records"), count_if("second").alias("clashes"))
    )
    name_stats = source_stats.groupBy("folded_name").agg(
        count("*").cast("int").alias("source_count"),
        count_distinct("name").cast("int").alias("spelling_count"),
        total("records").alias("record_count"),
        total("clashes").alias("clash_records"),
    )
    return name_stats.filter(col("source_count") > 1)


def _compute_schema_growth(
    visits: DataFrame, group_col: str, options: ExpansionOptions
) -> DataFrame:
    """Return visit statistics for each value of `group_col`, with the number of columns not seen at any lower value.

    Every visit produces the plain columns, so the maximum per-column count equals the visit count.
    """
    column_stats = (
        output_columns(visits, options)
        .groupBy(group_col, "column_name")
        .agg(
            count("*").alias("records"),
            F.max(HITS_COUNT).alias("max_hits"),
            count_if(col("route") == OUTLIER).alias("outliers"),
        )
    )
    is_new = (
        row_number().over(
            Window.partitionBy("column_name").orderBy(asc_nulls_first(group_col))
        )
        == 1
    )
    totals = [F.max(name).alias(name) for name in ("records", "max_hits", "outliers")]
    return (
        column_stats.withColumn("is_new", is_new)
        .groupBy(group_col)
        .agg(*totals, count_if("is_new").alias("new_columns"))
    )
