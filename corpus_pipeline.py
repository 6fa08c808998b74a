"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. Every stage except the last preserves the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from visitloom.concurrency import ensure_parallelism
from visitloom.llm.decontamination import drop_contaminated
from visitloom.llm.jaccard_join import drop_near_duplicates
from visitloom.llm.line_dedup import remove_repeated_lines
from visitloom.llm.packing import split_into_chunks, pack_chunks
from visitloom.llm.queries import training_labels
from visitloom.llm.toxicity import train_toxicity_model
from visitloom.sources.tables import read_table
from visitloom.storage import child, make_unique_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Rows are scored on text only, regardless of id; null text counts as empty."""
    docs = ensure_parallelism(docs)
    return train_toxicity_model(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_line_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, update `n_chars`, and drop documents that become empty.

    Documents that were already null or empty are kept. Rows with a null id are dropped, and one row is kept per id.
    """
    texts_df = ensure_parallelism(docs).select(
        "doc_id", "text", struct("*").alias("row")
    )
    deduped_df = remove_repeated_lines(texts_df, min_lines=1, min_chars=1)
    is_changed = size("removed_runs") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduped_df.filter(~is_changed | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(ensure_parallelism(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(
        ensure_parallelism(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, `sequence_id` and `offset` within the sequence."""
    return pack_chunks(split_into_chunks(ensure_parallelism(docs)))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_line_repeats),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final result.

    Each stage's output is written as Parquet to `<output>/<stage>`, which must not already exist, and read back as the
    next stage's input. `output` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output = output or make_unique_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(child(output, name))
        docs = spark.read.parquet(child(output, name))
    return docs
