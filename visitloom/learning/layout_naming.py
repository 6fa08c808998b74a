"""Infer column names for one run of rows from per-column Spark aggregates. The rows are never loaded into Python.

Three candidates are scored: the header as is; a subsequence of the header that omits the columns missing from the run;
and the order in which columns first appear in the run's rows (`first_seen`).
"""

from __future__ import annotations

import re

import numpy as np

from visitloom.learning.first_seen import (
    DAMAGED_LOG_PROB,
    HIT_FIELD,
    COMMON_FIELD_THRESHOLD,
    Layout,
    infer_first_seen_names,
)

# A run is rejected if its best candidate leaves at least this many columns, and at least 20% of all columns, unmatched.
DAMAGED_THRESHOLD = 3

_HIT_PREFIX = re.compile(r"^hits_([0-9]+)_")

InferredNames = list[tuple[str | None, bool]]


def infer_column_names(
    layout: Layout, header: list[str], width: int
) -> InferredNames | None:
    """Return a name and high-confidence flag per column, None if the header is correct, or an empty list if nothing fits.

    A shifted run rarely has the same `width` as the header, so when the widths match, an alternative must explain
    several more values than the header does.
    """
    baseline = [
        (header[col["ordinal"] - 1] if col["ordinal"] <= len(header) else None, True)
        for col in layout.columns
    ]
    alternatives = [
        None if layout.grew_row_by_row() else _align_to_header(layout, header),
        infer_first_seen_names(layout),
    ]
    candidates = [baseline, *filter(None, alternatives)]
    scores = [
        _score_names(layout, [name for name, _ in candidate])
        for candidate in candidates
    ]
    baseline_margin = -DAMAGED_LOG_PROB * (
        DAMAGED_THRESHOLD if width == len(header) else 0.5
    )
    best = (
        baseline
        if scores[0] + baseline_margin > max(scores)
        else candidates[np.argmax(scores)]
    )

    states, _ = _locate_fields(layout, [name for name, _ in best])
    is_unmatched = (
        layout.fit[np.arange(len(states)), states] <= 0.9 * DAMAGED_LOG_PROB
    ) | (states < 0)
    if is_unmatched.sum() >= max(DAMAGED_THRESHOLD, len(states) / 5):
        return []
    if best is baseline:
        return None
    top_candidates = [
        candidate
        for candidate, score in zip(candidates, scores)
        if score > max(scores) + DAMAGED_LOG_PROB
    ]
    return [
        (name, all(candidate[i] == (name, True) for candidate in top_candidates))
        for i, (name, _) in enumerate(best)
    ]


def to_field_name(name: str | None) -> str:
    """Replace the hit index in a column name with n."""
    return _HIT_PREFIX.sub(HIT_FIELD, name or "")


def _locate_fields(
    layout: Layout, names: list[str | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the field index (-1 if unknown) and hit index (-1 for non-hit columns) of each name."""
    states = [layout.states.get(to_field_name(name), -1) for name in names]
    return np.array(states), np.array(
        [int(m[1]) if (m := _HIT_PREFIX.match(name or "")) else -1 for name in names]
    )


def _score_names(layout: Layout, names: list[str | None]) -> float:
    """Score how well the names fit the field model. Each hit beyond the maximum hits_count is penalized as corruption."""
    states, hits = _locate_fields(layout, names)
    hit_states = states[np.argsort(hits, kind="stable")][np.sum(hits < 0) :]
    transition_scores = np.log(
        layout.transition[hit_states[:-1], hit_states[1:]] * len(layout.transition)
    )
    max_hits_count = (
        dict(zip(names, layout.columns)).get("hits_count", {}).get("greatest")
    )
    num_excess_hits = len(set(hits[hits > max_hits_count])) if max_hits_count else 0
    return (
        layout.fit[np.arange(len(states)), states].sum()
        + transition_scores.sum()
        + num_excess_hits * DAMAGED_LOG_PROB
    )


def _align_to_header(layout: Layout, header: list[str]) -> InferredNames | None:
    """Align columns to the best-scoring header subsequence. A name is high-confidence if tie-breaking does not affect it."""
    log_emissions = layout.fit
    if len(log_emissions) > len(header):
        return None
    states, hits = _locate_fields(layout, header)
    prior, is_common = (
        np.log(layout.presence[states]),
        layout.presence[states] > COMMON_FIELD_THRESHOLD,
    )
    lift = np.log(layout.transition[states[:-1], states[1:]]) - prior[1:]
    adjacency_bonus = np.where(hits[:-1] == hits[1:], np.maximum(lift, 1), 0)
    tie_breaker = 1e-7 * np.arange(len(header))

    # The first pass counts the hits. Hit indices are consecutive, so the second pass penalizes hits beyond that count.
    initial_path = _best_ascending_path(
        log_emissions, states, prior - tie_breaker, adjacency_bonus
    )
    _, group_ids = np.unique(hits, return_inverse=True)
    matched = np.bincount(
        group_ids[initial_path], is_common[initial_path], group_ids.max() + 1
    )
    expected = np.bincount(group_ids, is_common)
    prior = prior + DAMAGED_LOG_PROB * (group_ids >= np.sum(matched > expected / 2))
    left_path, right_path = (
        _best_ascending_path(
            log_emissions, states, prior + sign * tie_breaker, adjacency_bonus
        )
        for sign in (-1, 1)
    )
    return [
        (header[left], bool(left == right))
        for left, right in zip(left_path, right_path)
    ]


def _best_ascending_path(
    log_emissions: np.ndarray,
    states: np.ndarray,
    prior: np.ndarray,
    adjacency_bonus: np.ndarray,
) -> list[int]:
    """Find the highest-scoring strictly increasing sequence of header positions, one per column (Viterbi).

    `adjacency_bonus` rewards selecting consecutive positions.
    """
    positions = np.arange(len(states))
    scores = log_emissions[0, states] + prior
    backpointers = []
    for log_emission in log_emissions[1:]:
        prefix_max = np.maximum.accumulate(scores)
        prefix_argmax = np.maximum.accumulate(
            np.where(scores == prefix_max, positions, 0)
        )
        adjacent_scores = scores[:-1] + adjacency_bonus
        backpointers.append(
            np.r_[
                0,
                np.where(
                    adjacent_scores >= prefix_max[:-1],
                    positions[:-1],
                    prefix_argmax[:-1],
                ),
            ]
        )
        scores = (
            np.r_[-np.inf, np.maximum(adjacent_scores, prefix_max[:-1])]
            + log_emission[states]
            + prior
        )
    return _backtrack(scores, backpointers)


def _backtrack(scores: np.ndarray, backpointers: list[np.ndarray]) -> list[int]:
    path = [scores.argmax()]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    return path[::-1]
