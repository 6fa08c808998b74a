"""Concurrency and partitioning helpers that improve cluster utilization for small jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run actions concurrently, up to `at_most` at a time if set, so small writes do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any. Actions inherit the caller's job group.
    """
    with ThreadPoolExecutor(at_most or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition input that has at most half as many partitions as cores. Larger inputs are not shuffled.

    Streaming DataFrames do not expose a partition count; pass a batch read of the same files as `like`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return df.repartition(parallelism) if 2 * num_partitions <= parallelism else df
