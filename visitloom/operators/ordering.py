"""Running totals, row numbers and first-N selection that avoid shuffling a whole group into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from visitloom.functions.numbers import floor_divide
from visitloom.session import block_rows
from visitloom.storage import checkpoint


def with_block(df: DataFrame, key: str) -> DataFrame:
    """Add `block`, the index of the fixed-width range containing the integer `key`.

    If keys are unique, the range width is an upper bound on the number of rows per block.
    """
    return df.withColumn("block", floor_divide(col(key), block_rows(df.sparkSession)))


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weights: Mapping[str, Column],
) -> DataFrame:
    """For each weight, add `<name>_before` (its sum over the group's preceding rows) and `<name>_total`.

    Group columns must not be null, and `order_col` must be unique within a group. Rows are range-partitioned evenly
    regardless of group size, with the partition ID stored in `slice`. Windows run within each partition, and only
    subtotals are combined across partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "slice", spark_partition_id()
        )
    )
    local_exprs = build_running_total_exprs([*group_cols, "slice"], order_col, weights)
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return partitioned_df.withColumns(local_exprs)

    subtotals = partitioned_df.groupBy(*group_cols, "slice").agg(
        *[F.sum(w).alias(name) for name, w in weights.items()]
    )
    offset_exprs = build_running_total_exprs(
        group_cols, "slice", {name: col(name) for name in weights}
    )
    offsets = subtotals.withColumns(offset_exprs).drop(*weights)
    return partitioned_df.join(offsets, [*group_cols, "slice"]).withColumns(
        {
            f"{name}_before": col(f"{name}_before") + local_exprs[f"{name}_before"]
            for name in weights
        }
    )


def build_running_total_exprs(
    group_cols: Sequence[str], order_col: str, weights: Mapping[str, Column]
) -> dict[str, Column]:
    """Build the `with_running_totals` columns using one window per group. Use only for groups known to be small."""
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{name}_{suffix}": coalesce(F.sum(weight).over(frame), lit(0))
        for name, weight in weights.items()
        for suffix, frame in frames.items()
    }


def with_row_numbers(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str] = (),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add `row_no`, a consecutive 1-based row number within each group, ordered by the unique integer `key`.

    The keys are read twice. If `df` is expensive to compute, pass a cheaper DataFrame with the same keys as `keys`.
    """
    offsets = _compute_block_offsets(
        with_block(df if keys is None else keys, key), group_cols
    )
    return _assign_row_numbers(with_block(df, key), offsets, key, group_cols).select(
        *df.columns, "row_no"
    )


def with_subset_row_numbers(
    subset_df: DataFrame, df: DataFrame, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `row_no` within `df` to a small `subset_df`, sorting only the blocks containing the subset."""
    keys = with_block(df.select(*group_cols, key), key)
    subset_blocks = with_block(subset_df, key).select(*group_cols, "block").distinct()
    offsets = _compute_block_offsets(keys, group_cols).join(
        subset_blocks, [*group_cols, "block"]
    )
    return subset_df.join(
        _assign_row_numbers(keys, offsets, key, group_cols).select(
            *group_cols, key, "row_no"
        ),
        [*group_cols, key],
    )


def get_first_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest values of the unique integer `key`.

    The cutoff key is computed from the key column alone, then pushed down to the scan as a filter, so the
    other columns are read for only a few rows.
    """
    keys = with_block(df.select(key), key)
    offsets = _compute_block_offsets(keys, ()).filter(col("rows_before") < limit)
    cutoff_key = (
        _assign_row_numbers(keys, offsets, key, ())
        .filter(col("row_no") <= limit)
        .agg(F.max(key))
        .first()[0]
    )
    return df.filter(col(key) <= lit(cutoff_key))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: Column
) -> DataFrame:
    """Return the row with the greatest `order_col` for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), order_col).alias("newest")
    )
    return latest_df.select(*keys, "newest.*")


def _compute_block_offsets(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    block_counts = df.groupBy(*group_cols, "block").count()
    return with_running_totals(
        block_counts, group_cols, "block", {"rows": col("count")}
    ).select(*group_cols, "block", "rows_before")


def _assign_row_numbers(
    df: DataFrame, offsets: DataFrame, key: str, group_cols: Sequence[str]
) -> DataFrame:
    block_row_number = row_number().over(
        Window.partitionBy(*group_cols, "block").orderBy(key)
    )
    return df.join(offsets, [*group_cols, "block"]).withColumn(
        "row_no", col("rows_before") + block_row_number
    )
