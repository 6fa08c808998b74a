"""Streaming source for Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.session import configure_session
from visitloom.storage import is_file, require_input


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory. `path` may also be a single file."""
    path = str(path)
    require_input(spark, path)
    if is_file(spark, path):
        # The file source accepts only a directory or a glob pattern, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        configure_session(spark)
        .readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
