"""Queries that apply the operators to the tables in a data directory. Each is a function of (spark, data_dir).

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from visitloom.llm.decontamination import with_benchmark_matches
from visitloom.llm.documents import sanitize_text
from visitloom.llm.html_text import with_main_text
from visitloom.llm.jaccard_join import cluster_by_jaccard
from visitloom.llm.line_dedup import remove_repeated_lines
from visitloom.llm.packing import split_into_chunks, pack_chunks
from visitloom.llm.quality import score_quality
from visitloom.llm.substring_dedup import remove_repeated_substrings
from visitloom.llm.tokens import with_token_counts
from visitloom.llm.top_k import quantize, top_k
from visitloom.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from visitloom.sources.tables import read_for_parsing, read_table

CONTEXT_TOKENS = 2048
QUERY_ID_STRIDE = 50


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines from each document, and report the count and maximum length of the removed runs."""
    docs = read_for_parsing(spark, data_dir, "documents")
    return remove_repeated_lines(docs, min_lines=1, min_chars=1).select(
        "doc_id",
        "text",
        size("removed_runs").alias("n_runs"),
        coalesce(array_max("removed_runs.n_lines"), lit(0)).alias("longest_run"),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining bytes."""
    return remove_repeated_substrings(
        read_for_parsing(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by 8-bit quantized inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0), vectors)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = with_main_text(read_for_parsing(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count, the closest item and its edit distance."""
    docs = read_for_parsing(spark, data_dir, "documents")
    matches = col("benchmark_matches")
    return with_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (size(matches) > 0).alias("contaminated"),
        size(matches).alias("n_items"),
        get(matches, 0)["item_id"].alias("closest_item"),
        get(matches, 0)["edits"].alias("edits"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_for_parsing(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with its nearest examples as evidence. Training excludes the held-out labels."""
    docs = read_for_parsing(spark, data_dir, "documents")
    scored = train_toxicity_model(docs, training_labels(spark, data_dir)).with_scores(
        docs
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    return with_token_counts(read_for_parsing(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position and token id checksum."""
    chunks = split_into_chunks(read_for_parsing(spark, data_dir, "documents"))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, metadata and combined quality scores. Training excludes the held-out labels."""
    scores = score_quality(
        read_for_parsing(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return scores.withColumns({"keep": col("score") >= 0.5, "held_out": _is_held_out()})


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding a deterministic third that is held out for model evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
