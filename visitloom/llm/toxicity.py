"""Score texts for toxicity with a distance-weighted k-nearest-neighbours classifier.

The model is a `BlockMaxIndex` over the TF-IDF vectors of a bounded number of labelled examples. It is serialized with
the tasks, so the corpus is scanned twice (for document frequencies and for scoring) and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, struct, xxhash64

from visitloom.llm.arrays import lengths_to_offsets
from visitloom.llm.batches import (
    flatten_values,
    value_lengths,
    map_slices,
    schemas,
    batched_text_udf,
    to_list_array,
)
from visitloom.llm.block_max import BlockMaxIndex
from visitloom.llm.documents import (
    checkpoint_and_cleanup,
    fingerprint,
    get_valid_labels,
    deduplicate_by_id,
    sanitize_text,
)
from visitloom.llm.logistic import Calibration, sigmoid
from visitloom.llm.telling_terms import SLICE_BYTES, Vectorizer, select_terms, fit_idf

TOXICITY_THRESHOLD = 0.7

_NUM_EVIDENCE_EXAMPLES = 3
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<example_id:bigint,cosine:double,label:int>>"
)

# Added to each neighbour's cosine distance so that an exact match gets a large but finite weight.
_DISTANCE_FLOOR = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """k-NN classifier. `example_ids` and `labels` align with the examples in `index`, which is None if empty."""

    vectorizer: Vectorizer
    index: BlockMaxIndex | None
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: Calibration | None = None

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that each full text is toxic, and `evidence`, its three nearest examples.

        Evidence entries have `example_id`, `cosine` and `label`; ties are broken by ascending id. Null and empty texts
        are scored like any text with no vocabulary terms. If all examples share one label, the score is that label;
        with no examples it is 0. All rows are preserved, including duplicates and rows with a null id. Existing `score`
        and `evidence` columns are overwritten; other columns are unchanged.
        """
        arrow_type = pa.struct(schemas(_PREDICTION_SCHEMA)[1])
        prediction = batched_text_udf(
            lambda texts: pa.array(self._rate(texts), arrow_type),
            _PREDICTION_SCHEMA,
            SLICE_BYTES,
        )(sanitize_text())
        return docs.withColumns(
            {"score": prediction["score"], "evidence": prediction["evidence"]}
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, with their columns unchanged."""
        scored = self.with_scores(docs.select("text", struct("*").alias("row")))
        return scored.filter(col("score") < threshold).select("row.*")

    def _rate(self, texts: pa.Array) -> list[tuple]:
        if self.index is None:
            return [(0.0, [])] * len(texts)
        results, result_indices = self._search(
            *self.vectorizer.vectors(texts), self.neighbours
        )
        predictions = []
        for examples, cosines in results:
            vote = self._vote(examples, cosines)
            evidence = zip(
                self.example_ids[examples[:_NUM_EVIDENCE_EXAMPLES]],
                cosines,
                self.labels[examples],
            )
            predictions.append(
                (
                    (
                        sigmoid(self.calibration.log_odds(vote))
                        if self.calibration
                        else vote
                    ),
                    list(evidence),
                )
            )
        return [predictions[result_idx] for result_idx in result_indices]

    def votes_of_others(self, batch: pa.RecordBatch) -> tuple:
        """Return the leave-one-out neighbour vote and the label of each vectorized example."""
        vectors = (
            flatten_values(batch["terms"]),
            flatten_values(batch["weights"]),
            value_lengths(batch["terms"]),
        )
        (results, result_indices), votes = (
            self._search(*vectors, self.neighbours + 1),
            [],
        )
        for doc_id, result_idx in zip(batch["doc_id"].to_pylist(), result_indices):
            examples, cosines = results[result_idx]
            neighbour_idx = np.flatnonzero(self.example_ids[examples] != doc_id)[
                : self.neighbours
            ]
            votes.append(self._vote(examples[neighbour_idx], cosines[neighbour_idx]))
        return votes, batch["label"]

    def _search(
        self, terms: np.ndarray, weights: np.ndarray, counts: np.ndarray, k: int
    ) -> tuple[list, list[int]]:
        """Return the `k` nearest neighbours of each distinct vector, and each input vector's index into that list."""
        offsets = lengths_to_offsets(counts)
        vector_to_idx = {}
        results = []
        result_indices = []
        for span in map(slice, offsets[:-1], offsets[1:]):
            result_indices.append(
                vector_to_idx.setdefault(
                    (terms[span].tobytes(), weights[span].tobytes()), len(vector_to_idx)
                )
            )
            if len(vector_to_idx) > len(results):
                results.append(self.index.nearest(terms[span], weights[span], k))
        return results, result_indices

    def _vote(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        """Return the weighted fraction of toxic neighbours. Weights decay with cosine distance, to 0 at distance 1."""
        weights = cosines / (1 - cosines + _DISTANCE_FLOOR)
        return (
            float(weights @ self.labels[examples] / weights.sum())
            if len(examples)
            else 0.0
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, neighbours: int = 9
) -> ToxicityModel:
    """Train on the documents labelled in the `toxic` column of `labels`; see `get_valid_labels` for invalid labels.

    Up to `max_examples` documents are sampled by id hash. Identical texts with the same label are deduplicated, and for
    duplicate ids the lexicographically greatest text is kept. Calibration is fitted on leave-one-out votes.
    Document frequencies are computed over all of `docs`.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    examples = _sample_examples(texts, get_valid_labels(labels, "toxic"), max_examples)
    vectorizer = fit_idf(texts.select("text"), select_terms(examples))

    def vectorize(batch: pa.RecordBatch) -> tuple:
        terms, weights, counts = vectorizer.vectors(batch["text"])
        return (
            batch["doc_id"],
            batch["label"],
            to_list_array(terms, counts),
            to_list_array(weights, counts),
        )

    schema = "doc_id bigint, label int, terms array<bigint>, weights array<double>"
    vectors = checkpoint_and_cleanup(
        map_slices(examples, vectorize, schema, "text", SLICE_BYTES)
    )
    table = vectors.toArrow().sort_by("doc_id")
    columns = (
        flatten_values(table["terms"]),
        flatten_values(table["weights"]),
        value_lengths(table["terms"]),
    )
    index = BlockMaxIndex(*columns, len(vectorizer.weights)) if table.num_rows else None
    model = ToxicityModel(
        vectorizer,
        index,
        table["doc_id"].to_numpy(),
        table["label"].to_numpy(),
        neighbours,
    )
    votes = map_slices(vectors, model.votes_of_others, "raw double, label int", "terms")
    return replace(model, calibration=Calibration.fit(votes))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts by id hash and deduplicate them. Each broadcast holds at most `max_examples` ids."""
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    labelled = checkpoint_and_cleanup(labels.join(texts, "doc_id", "semi"))
    # Pre-filter to ids with a realistic chance of being sampled, since the final limit runs in a single task.
    is_candidate = sample_key * labelled.count() < 2 * max_examples + 100
    sampled = (
        labelled.filter(is_candidate).orderBy(sample_key, "doc_id").limit(max_examples)
    )
    examples = deduplicate_by_id(
        checkpoint_and_cleanup(
            texts.join(broadcast(checkpoint_and_cleanup(sampled)), "doc_id")
        )
    )
    canonical_ids = examples.groupBy(fingerprint(col("text")), "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return examples.join(
        broadcast(checkpoint_and_cleanup(canonical_ids.select("doc_id"))),
        "doc_id",
        "semi",
    )
