"""Test co-training accuracy on held-out labels, and that each view learns unlabeled patterns from the other."""

import numpy as np
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    texts_by_id,
    documents,
    read_parquet_rows,
)
from tests.support import frame, collect_rows
from visitloom.llm.quality import CoTrainingOptions, score_quality
from visitloom.llm.queries import document_quality


def test_held_out_accuracy_on_stored_documents(spark, shop_dir):
    labels = dict(read_parquet_rows(shop_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in document_quality(spark, shop_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.keep == labels[row.doc_id] for row in rows]) >= 0.95


def test_pseudo_labels_propagate_between_views(spark):
    generator = TextGenerator(16)
    styles = {
        "prose": str,
        "shouting": str.upper,
        "numbers": lambda text: text.replace(" ", " 7 "),
    }
    # Only the first two groups are labeled. The third has an unseen style, the fourth an unseen source.
    groups = [
        ("prose", "library"),
        ("shouting", "spam"),
        ("numbers", "spam"),
        ("shouting", "newcomer"),
    ]
    texts = [(i, styles[groups[i % 4][0]](generator.text(120))) for i in range(1200)]
    source = lit([source for _, source in groups])[(col("doc_id") % 4).cast("int")]
    docs = documents(spark, texts).withColumn("source", source)
    labels = frame(
        spark, [(i, 1 - i % 4, 0) for i in range(800) if i % 4 < 2], LABELS_SCHEMA
    )

    def compute_mean_scores(rounds):
        scores = score_quality(
            docs, labels, CoTrainingOptions(rounds=rounds, metadata=["source"])
        )
        return {
            row[0]: row[1:]
            for row in collect_rows(
                scores.groupBy(col("doc_id") % 4).avg(*scores.columns[1:])
            )
        }

    baseline = compute_mean_scores(0)
    co_trained = compute_mean_scores(1)
    assert co_trained[2][0] < 0.1 < 0.3 < baseline[2][0]
    assert co_trained[3][1] < 0.1 < 0.3 < baseline[3][1]
    assert co_trained[0][2] > 0.9


def test_edge_case_rows_get_neutral_scores_without_valid_labels(spark):
    texts = [(1, TextGenerator(17).text(100_000)), *EDGE_CASE_TEXTS]
    labels = frame(
        spark, [(None, 1, 1), (1, None, 1), (9002, 7, 0), (555, 1, 1)], LABELS_SCHEMA
    )
    scores = score_quality(documents(spark, texts, clashing=True), labels)
    assert sorted(collect_rows(scores)) == [
        (doc_id, 0.5, 0.5, 0.5) for doc_id in texts_by_id(texts)
    ]
