"""Run vectorized code inside Spark tasks on batches of rows with a bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitloom.llm.arrays import bounded_slices, lengths_to_offsets

MEGABYTE = 1 << 20

# Shuffle partitions are sized for Spark's built-in operators, and these UDFs do more work per byte.
_TASKS_PER_PARTITION = 4


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = MEGABYTE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on whole, non-null texts in batches of about `max_bytes`."""

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[rows])
                for rows in bounded_slices(value_lengths(texts), max_bytes)
            ]
        )

    return apply_to_slices


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size_col: str,
    max_size: int = MEGABYTE,
) -> DataFrame:
    """Map row slices to the columns of `schema`. The value lengths in `size_col` sum to about `max_size` per slice."""
    spark_schema, arrow_schema = schemas(schema)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(value_lengths(batch[size_col]), max_size):
                yield pa.RecordBatch.from_arrays(
                    list(func(batch[rows])), schema=arrow_schema
                )

    return df.mapInArrow(apply_to_slices, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Map each group of rows to the columns of `schema`. The caller must ensure that group sizes are bounded."""
    spark_schema, arrow_schema = schemas(schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_arrays(list(func(group)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply_to_group, spark_schema)


def map_buckets(
    df: DataFrame,
    bucket_col: str,
    buckets: int,
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Run `map_groups` on zero-based bucket IDs, assigned to tasks round-robin to avoid hash collisions."""
    num_tasks = min(
        buckets,
        _TASKS_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return map_groups(
        df.repartitionById(num_tasks, bucket_col), [bucket_col], func, schema
    )


def schemas(ddl: str) -> tuple[StructType, pa.Schema]:
    """Parse a DDL string into a Spark schema and the equivalent Arrow schema."""
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def value_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the element count of each list or the byte length of each string, with 0 for nulls."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten numeric lists into one NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def flatten_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate the bytes of all strings into one NumPy array."""
    contiguous = pa.concat_arrays([values])
    return np.frombuffer(
        contiguous.buffers()[2] or b"", np.uint8, value_lengths(contiguous).sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into byte strings. `lengths` is measured in elements, not bytes."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
