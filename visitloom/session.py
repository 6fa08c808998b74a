"""Spark session setup, required Spark settings and library-specific settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Exports contain duplicate JSON keys, and two fields can flatten to the same column name. Keep the last value.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

BLOCK_ROWS_SETTING = "spark.visitloom.blockRows"
DEFAULT_BLOCK_ROWS = 8192

RECORD_BYTES_SETTING = "spark.visitloom.maxRecordBytes"
DEFAULT_RECORD_BYTES = 64 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session. Called by every reader in the library."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("visitloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # The jobs run many short plans with large expressions, which are expensive to print and recompile.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. The change is visible to other threads, so it must not affect results."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def block_rows(spark: SparkSession) -> int:
    """Return the number of consecutive lines or IDs per block, the largest unit one task must process in full."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def max_record_bytes(spark: SparkSession) -> int:
    """Return the byte limit above which a header or record spanning entire blocks is treated as an error."""
    return int(spark.conf.get(RECORD_BYTES_SETTING, str(DEFAULT_RECORD_BYTES)))
