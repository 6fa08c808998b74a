"""Shared storage: checkpoints that survive executor loss, and path helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MARKER_FILE = "_VISITLOOM"
_RENAMING_THREADS = 16
_MIN_TASK_BYTES = 2 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes in the cluster.

    If none is configured, fall back to a temporary directory, but only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="visitloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return child(get_shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage, for results that are read more than once.

    A small result with many partitions is coalesced, much as Spark packs a table's small files into fewer tasks.
    """
    spark = frame.sparkSession
    get_shared_folder(spark)
    checkpointed = frame.checkpoint()
    jrdd = checkpointed._jdf.logicalPlan().rdd()
    parallelism = spark.sparkContext.defaultParallelism
    if jrdd.getNumPartitions() <= parallelism:
        return checkpointed
    fs, hadoop_path = _resolve_hadoop_path(spark, jrdd.getCheckpointFile().get())
    return checkpointed.coalesce(
        max(
            parallelism,
            fs.getContentSummary(hadoop_path).getLength() // _MIN_TASK_BYTES,
        )
    )


def checkpoint_bucketed(
    frame: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Materialize `frame` as a bucketed table, so joins on `keys` do not shuffle it again.

    The files are kept until the application exits. Bucketing requires a catalog entry, which is dropped on return.
    """
    spark = frame.sparkSession
    table_name = f"visitloom_{uuid.uuid4().hex}"
    table_dir = unquote(qualify_path(spark, make_unique_path(spark, "buckets")))
    frame.repartition(buckets, *keys).write.bucketBy(buckets, *keys).saveAsTable(
        table_name, "parquet", path=table_dir
    )
    try:
        fs, hadoop_path = _resolve_hadoop_path(spark, table_dir)
        fs.deleteOnExit(hadoop_path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def child(parent: str, *segments: str) -> str:
    """Join path segments; works for local paths and URIs alike."""
    return "/".join([str(parent).rstrip("/"), *segments])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, resolved with Spark's Hadoop configuration."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path, or any match of a glob pattern, exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_input(spark: SparkSession, path: str) -> None:
    """Fail fast if an input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input does not exist: {path}")


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Fail if one path contains the other, as a job would then overwrite its input or later read its own output."""
    outer, inner = sorted(
        child(qualify_path(spark, path), "") for path in (source, output)
    )
    if inner.startswith(outer):
        raise ValueError(
            f"Input and output must not lie inside one another: {source}, {output}"
        )


def claim_output_folder(spark: SparkSession, output: str) -> None:
    """Write a marker file to `output`. Reject an unclaimed, non-empty directory to avoid overwriting its files."""
    marker = child(output, _MARKER_FILE)
    is_claimed = exists(spark, marker) or exists(
        spark, child(output, "..", _MARKER_FILE)
    )
    if exists(spark, child(output, "*")) and not is_claimed:
        raise ValueError(
            f"The output folder holds files that no earlier run wrote: {output}"
        )
    write_document(spark, marker, "")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def write_document(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, such as a report page, at exactly `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def change_suffix(spark: SparkSession, pattern: str, suffix: str) -> None:
    """Change the extension of newly written files that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    path_class = spark._jvm.org.apache.hadoop.fs.Path

    def rename(status) -> None:
        old_path = status.getPath()
        if not fs.rename(
            old_path,
            path_class(
                old_path.getParent(), old_path.getName().rpartition(".")[0] + suffix
            ),
        ):
            raise OSError(f"Could not rename {old_path.toString()}")

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(rename, fs.globStatus(hadoop_path)))


def list_partition_values(spark: SparkSession, table: str, column: str) -> list[str]:
    """List the values of a partition column, parsed from the table's partition directory names."""
    fs, hadoop_path = _resolve_hadoop_path(spark, child(table, f"{column}=*"))
    return [
        status.getPath().getName().partition("=")[2]
        for status in fs.globStatus(hadoop_path) or []
    ]


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count the files at a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getFileCount()
        for status in fs.globStatus(hadoop_path)
    )


def find_skipped_files(spark: SparkSession, path: str) -> Iterator[tuple[str, str]]:
    """Yield `(path, reason)` for the hidden paths and empty files under `path`, which Spark's readers skip."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stack = list(fs.globStatus(hadoop_path))
    while stack:
        status = stack.pop()
        entry_path = status.getPath()
        if entry_path.getName().startswith(("_SUCCESS", _MARKER_FILE)):
            continue
        if entry_path.getName().startswith(("_", ".")):
            yield entry_path.toString(), "its name starts with _ or ., so Spark takes it for hidden"
        elif status.isDirectory():
            stack += fs.listStatus(entry_path)
        elif not status.getLen():
            yield entry_path.toString(), "it is empty"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
