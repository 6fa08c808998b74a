"""Score document quality by co-training (Blum and Mitchell, 1998).

One classifier uses only the text, the other only the metadata. Both are first trained on the labelled documents. In
each round, each also trains on all unlabelled documents that the other predicts with high confidence. There is no
sampling: the feature views of all documents are checkpointed once, and every optimizer step is one pass in which Spark
sums gradients and Hessians.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, xxhash64

from visitloom.concurrency import run_concurrently
from visitloom.llm import quality_features as features
from visitloom.llm.batches import MEGABYTE, flatten_values, map_slices, to_list_array
from visitloom.llm.documents import (
    checkpoint_and_cleanup,
    get_valid_labels,
    deduplicate_by_id,
    sanitize_text,
)
from visitloom.llm.logistic import (
    Calibration,
    minimize,
    compute_loss_and_derivatives,
    sigmoid,
)

_UNLABELLED = -1

# One in this many labelled documents is held out from training to calibrate the classifiers.
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class CoTrainingOptions:
    """Co-training hyperparameters.

    A view assigns a pseudo-label if its calibrated probability is at least `confidence`. For the majority class, the
    threshold must be met even without the base rate, so an uninformative view produces no pseudo-labels.
    `pseudo_weight` is the sample weight of a pseudo-label relative to a true label.
    """

    rounds: int = 2
    confidence: float = 0.9
    pseudo_weight: float = 0.25
    metadata: Sequence[str] = ("source", "lang", "n_chars")


@dataclass(frozen=True)
class _Classifier:
    view: str
    ridge: float
    weights: np.ndarray
    calibration: Calibration | None = None

    def inputs(self, batch: pa.RecordBatch) -> np.ndarray:
        values = flatten_values(batch[self.view]).reshape(len(batch), -1)
        return (
            values.astype(np.float64)
            if self.view == "text"
            else features.encode_metadata_features(values)
        )

    def log_odds(self, batch: pa.RecordBatch) -> np.ndarray:
        logits = self.inputs(batch) @ self.weights
        return self.calibration.log_odds(logits) if self.calibration else logits


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    training: CoTrainingOptions = CoTrainingOptions(),
) -> DataFrame:
    """Return each document's `doc_id`, per-view `text_score` and `metadata_score`, and combined `score`.

    Scores are probabilities that `labels` would assign the document `quality` 1; see `get_valid_labels` for how invalid
    labels are handled. The views are combined as independent evidence. Null text is treated as empty, null metadata is
    a separate category, and identical rows get identical scores. Without any labels, all scores are 0.5. Null and
    duplicate ids are handled by `deduplicate_by_id`. Columns other than `text` and `training.metadata` are ignored.
    """
    views = _build_feature_views(docs, labels, training.metadata)
    n_positive, n_labelled = views.agg(
        count_if(col("label") == 1), count_if(col("label") != _UNLABELLED)
    ).first()
    base_rate = math.log((n_positive + 1) / (n_labelled - n_positive + 1))

    text_model = _Classifier("text", 0.05, np.zeros(features.NUM_TEXT_FEATURES))
    metadata_model = _Classifier(
        "metadata", 2.0, np.zeros(features.NUM_METADATA_FEATURES)
    )
    fit = partial(_fit_view, views, training, base_rate)
    for round_number in range(training.rounds + 1):
        teachers = (metadata_model, text_model) if round_number else (None, None)
        text_model, metadata_model = run_concurrently(
            docs.sparkSession,
            *map(partial, [fit, fit], (text_model, metadata_model), teachers),
        )

    def score_batch(batch: pa.RecordBatch) -> tuple:
        text_logits = text_model.log_odds(batch)
        metadata_logits = metadata_model.log_odds(batch)
        return batch["doc_id"], *map(
            sigmoid,
            (text_logits, metadata_logits, text_logits + metadata_logits - base_rate),
        )

    return map_slices(
        views,
        score_batch,
        "doc_id bigint, text_score double, metadata_score double, score double",
        "text",
    )


def _build_feature_views(
    docs: DataFrame, labels: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> tuple:
        text_features = features.extract_text_features(batch["text"])
        return (
            batch["doc_id"],
            to_list_array(
                text_features.ravel(), np.full(len(batch), features.NUM_TEXT_FEATURES)
            ),
            batch["metadata"],
        )

    metadata_buckets = features.hash_metadata(docs, metadata_columns).alias("metadata")
    unique_docs = deduplicate_by_id(
        docs.select("doc_id", sanitize_text().alias("text"), metadata_buckets)
    )
    views = map_slices(
        unique_docs,
        extract_features,
        "doc_id bigint, text array<float>, metadata array<int>",
        "text",
        2 * MEGABYTE,
    )
    is_calibration_row = col("label").isNotNull() & (
        pmod(xxhash64("doc_id"), _CALIBRATION_FOLDS) == 0
    )
    label_columns = {
        "calibrates": is_calibration_row,
        "label": coalesce("label", lit(_UNLABELLED)),
    }
    return checkpoint_and_cleanup(
        views.join(get_valid_labels(labels, "quality"), "doc_id", "left").withColumns(
            label_columns
        )
    )


def _fit_view(
    views: DataFrame,
    training: CoTrainingOptions,
    base_rate: float,
    pupil: _Classifier,
    teacher: _Classifier | None,
) -> _Classifier:
    """Fit one view's classifier on the labels and the teacher's pseudo-labels with a warm start, then calibrate it."""
    train_rows = views.filter(
        ~col("calibrates") & (lit(teacher is not None) | (col("label") != _UNLABELLED))
    )
    threshold = math.log(training.confidence / (1 - training.confidence))

    def compute_partial_sums(batch: pa.RecordBatch, weights: np.ndarray) -> tuple:
        targets = batch["label"].to_numpy()
        sample_weights = np.ones(len(batch))
        if teacher:
            logits = teacher.log_odds(batch)
            is_unlabelled = targets == _UNLABELLED
            is_confident = (logits >= threshold + max(base_rate, 0)) | (
                logits <= -threshold + min(base_rate, 0)
            )
            sample_weights[is_unlabelled] = (
                training.pseudo_weight * is_confident[is_unlabelled]
            )
            targets = np.where(is_unlabelled, logits > 0, targets)
        sums = compute_loss_and_derivatives(
            pupil.inputs(batch), targets, sample_weights, weights
        )
        return np.arange(len(sums)), sums

    def evaluate_objective(weights: np.ndarray) -> np.ndarray:
        partial_sums = map_slices(
            train_rows,
            partial(compute_partial_sums, weights=weights),
            "place int, part double",
            "text",
        )
        totals = partial_sums.groupBy("place").agg(F.sum("part").alias("sum")).toArrow()
        sums = np.zeros(1 + len(weights) + len(weights) ** 2)
        sums[totals["place"].to_numpy()] = totals["sum"].to_numpy()
        return sums

    fitted = replace(
        pupil,
        weights=minimize(evaluate_objective, pupil.weights, pupil.ridge),
        calibration=None,
    )
    scored = map_slices(
        views.filter("calibrates"),
        lambda batch: (fitted.log_odds(batch), batch["label"]),
        "raw double, label int",
        "text",
    )
    return replace(fitted, calibration=Calibration.fit(scored))
