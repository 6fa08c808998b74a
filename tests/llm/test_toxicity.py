"""Tests that the block-max index is exact and that nearest-neighbor voting is accurate on held-out documents."""

from itertools import islice, product
from string import ascii_lowercase

import numpy as np

from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    read_parquet_rows,
)
from tests.support import frame, collect_rows
from visitloom.llm.block_max import BlockMaxIndex
from visitloom.llm.queries import toxicity_scores
from visitloom.llm.toxicity import train_toxicity_model

# Synthetic insults.
INSULTS = ["blarg", "Blarghead!", "zworb", "(quibbix)", "pfuxx", "grackwick"]


def test_index_matches_brute_force_cosine_search():
    rng = np.random.default_rng(10)
    vectors = rng.integers(1, 4, (700, 30)) * (rng.random((700, 30)) < 0.08)
    vectors = vectors[vectors.any(axis=1)]
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    examples, queries = vectors[100:], vectors[:100]
    index = BlockMaxIndex(
        np.nonzero(examples)[1],
        examples[examples > 0],
        (examples > 0).sum(axis=1),
        30,
        block=8,
    )

    for query in queries:
        neighbors, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], 7
        )
        assert (
            neighbors.tolist()
            == np.argsort(-np.round(examples @ query, 9), kind="stable")[:7].tolist()
        )
        assert np.allclose(similarities, examples[neighbors] @ query)


def test_scores_unlabelled_and_edge_case_documents(spark):
    generator = TextGenerator(11)

    def make_text(doc_id):
        return " ".join(
            generator.words(80) + generator.choices(INSULTS, k=3 * (doc_id % 7 == 0))
        )

    texts = [(doc_id, make_text(doc_id)) for doc_id in range(600)] + [
        (601, generator.text(100_000)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [(i, None, int(i % 7 == 0)) for i in range(400)] + [
        (None, 1, 1),
        (0, 1, 0),
        (450, 1, None),
        (777, 1, 1),
    ]
    docs_df = documents(spark, texts, clashing=True)

    model = train_toxicity_model(
        docs_df, frame(spark, labels, LABELS_SCHEMA), max_examples=300
    )
    scored_rows = model.with_scores(docs_df).drop("text").collect()

    assert len(model.labels) == 300 and len(scored_rows) == len(texts)
    assert sorted(row.doc_id for row in scored_rows if row.score >= 0.7) == list(
        range(0, 600, 7)
    )
    assert all(
        0 <= row.score <= 1 and row.evidence[0].label == (row.score >= 0.7)
        for row in scored_rows
    )
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.dtypes == docs_df.dtypes and non_toxic_df.count() == len(
        texts
    ) - len(range(0, 600, 7))


def test_learns_every_toxic_term_in_large_vocabulary(spark):
    # Synthetic insults, plus a repeated long toxic text whose words all outrank the insults as candidate terms.
    words = list(map("".join, islice(product(ascii_lowercase, repeat=4), 35_100)))
    insults = words[:2100]
    long_text = " ".join(words[2100:])
    toxic_texts = [text + "!" * i for text in insults for i in range(3)] + [
        long_text + "!" * i for i in range(4)
    ]
    texts = list(enumerate(toxic_texts + [f"note {number}" for number in range(3000)]))
    labels_df = frame(
        spark,
        [(doc_id, None, int(doc_id < len(toxic_texts))) for doc_id, _ in texts],
        LABELS_SCHEMA,
    )

    model = train_toxicity_model(documents(spark, texts), labels_df)

    assert len(model.vectorizer.terms) == len(insults)
    assert sorted(model.vectorizer.terms.to_pylist()) == insults
    unseen_df = documents(
        spark, list(enumerate(["a new note", *(f"you {insult}" for insult in insults)]))
    )
    assert collect_rows(model.drop_toxic(unseen_df).select("doc_id")) == [(0,)]


def test_scores_are_zero_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    scored_df = train_toxicity_model(
        docs_df, frame(spark, [], LABELS_SCHEMA)
    ).with_scores(docs_df)
    assert collect_rows(scored_df.select("score", "evidence")) == [(0.0, [])] * len(
        EDGE_CASE_TEXTS
    )


def test_held_out_accuracy_on_stored_documents(spark, shop_dir):
    folder = f"{shop_dir}/../sf0.1"
    labels = dict(read_parquet_rows(folder, "labels", "doc_id", "toxic"))
    rows = [
        row
        for row in toxicity_scores(spark, folder).collect()
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred, y_score = np.array(
        [(labels[row.doc_id], row.predicted, row.score) for row in rows]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.9 and y_pred[y_true == 1].mean() >= 0.8
    assert np.mean((y_score - y_true) ** 2) <= 0.02
