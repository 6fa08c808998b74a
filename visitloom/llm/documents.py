"""Shared operator helpers for text sanitization, document ids and checkpointing intermediate results."""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from visitloom.session import temporary_setting
from visitloom.storage import checkpoint_bucketed, checkpoint

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def fingerprint(value: Column) -> Column:
    """Return a SHA-256 digest to use as a grouping or join key in place of the full text."""
    return unhex(sha2(value, 256))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `order_by` value for each key.

    The duplicate check reads only the key column, so full rows are not shuffled if the keys are already unique.
    """
    non_null = df.filter(col(key).isNotNull())
    if (
        non_null.groupBy(key)
        .agg(count("*").alias("uses"))
        .filter(col("uses") > 1)
        .isEmpty()
    ):
        return non_null
    keyed_rows = non_null.select(key, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_by], to_json("row")))
    return keyed_rows.groupBy(key).agg(max_row.alias("row")).select("row.*")


def get_valid_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` (0 or 1) per `doc_id`. Other values and null ids are dropped; conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", col(column).try_cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and have Spark delete its shuffle files immediately, so they do not accumulate across phases."""
    conf = df.sparkSession.conf
    # A DataFrame captures this setting on creation, so it only needs to be enabled at that point.
    with _SETTING_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
    return checkpoint(df)


def checkpoint_bucketed_by_id(df: DataFrame, buckets: int) -> DataFrame:
    """Like `checkpoint_and_cleanup`, but bucketed by `doc_id`. Joins on it avoid a shuffle when `buckets` match."""
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return checkpoint_bucketed(df, ["doc_id"], buckets)
