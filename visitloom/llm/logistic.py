"""Logistic regression by Newton's method on sums that tasks can compute independently, plus score calibration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

_MAX_ITERATIONS = 40


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def compute_loss_and_derivatives(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Return the weighted log loss, gradient and Hessian as one flat array that can be summed across batches."""
    log_odds = features @ coefs
    probs = sigmoid(log_odds)
    loss = weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
    hessian = features.T * (weights * probs * (1 - probs)) @ features
    return np.concatenate(
        [[loss], weights * (probs - targets) @ features, hessian.ravel()]
    )


def minimize(
    objective: Callable[[np.ndarray], np.ndarray],
    initial_coefs: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Return the coefficients that minimize the L2-regularized loss, halving any Newton step that increases it.

    `objective` returns the output of `compute_loss_and_derivatives` summed over all rows.
    """
    size = len(initial_coefs)
    coefs = initial_coefs
    step = np.zeros(size)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = coefs - step
        sums = objective(candidate)
        loss = sums[0] + l2_penalty / 2 * candidate @ candidate
        if loss > best_loss:
            step = step / 2
            continue
        gradient = sums[1 : size + 1] + l2_penalty * candidate
        coefs, best_loss = candidate, loss
        step = np.linalg.solve(
            sums[size + 1 :].reshape(size, size) + l2_penalty * np.eye(size), gradient
        )
        if step @ gradient <= 0.01 * loss:
            return coefs - step
    return coefs


@dataclass(frozen=True)
class Calibration:
    """Linear mapping from raw scores to log odds (Platt scaling)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration | None:
        """Fit on held-out rows with a `raw` score and a `label`. Return None unless both classes are present.

        Spark aggregates the rows into counts for at most 6,001 score bins.
        """
        score_bin = F.round(least(greatest("raw", lit(-30.0)), lit(30.0)), 2)
        rows = scored.groupBy(score_bin).agg(F.sum("label"), count("*")).collect()
        raw_scores, pos_counts, counts = np.array(sorted(rows), float).reshape(-1, 3).T
        positives = pos_counts.sum()
        negatives = (counts - pos_counts).sum()
        if not positives or not negatives:
            return None
        # Smooth the targets away from 0 and 1, more so for small samples, to keep the fit finite on separable data.
        targets = (
            pos_counts * (positives + 1) / (positives + 2)
            + (counts - pos_counts) / (negatives + 2)
        ) / counts
        features = np.column_stack([raw_scores, np.ones(len(raw_scores))])
        return cls(
            *minimize(
                lambda coefs: compute_loss_and_derivatives(
                    features, targets, counts, coefs
                ),
                np.zeros(2),
                1e-6,
            ).tolist()
        )

    def log_odds(self, raw_scores: np.ndarray) -> np.ndarray:
        """Convert raw scores to calibrated log odds."""
        return self.slope * raw_scores + self.intercept
