"""Infer names for columns that are ordered by first appearance in a run of rows.

Each row appends its new columns in expansion order. The columns of a new hit are therefore contiguous, while an optional
field of an earlier hit is appended late and must be matched to its hit using the rows that populate it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

HIT_FIELD = "hits_n_"

# Log probability that a value is in the correct column but corrupted.
DAMAGED_LOG_PROB = float(np.log(1e-3))

# A field is common if it is populated in more than this fraction of visits or hits.
COMMON_FIELD_THRESHOLD = 0.5

_CONFIDENCE_THRESHOLD = 0.98
_IMPOSSIBLE_LOG_PROB = -1e6


class Layout:
    """A run's populated `columns` in order, with the `FieldModel` rows for their candidate `fields`.

    Each column has its `ordinal`, its `first_line`, the maximum (`greatest`) and mode (`commonest`) of its integers,
    its value weights `by_shape`, its `bonuses` by field, and `rows`. The latter maps each cue word to the count and
    MinHash sketch of the rows that populate the column, with the key None covering all of them.
    In arrays indexed by field, the last element represents any unknown field.
    """

    def __init__(self, columns: list[dict], fields: list[dict]) -> None:
        self.columns, self.fields = columns, fields
        self.states = {field["field"]: state for state, field in enumerate(fields)}
        self.presence = np.array(
            [max(field["presence"], 0.01) for field in fields] + [0.01]
        )
        counts = np.array(
            [
                self._by_field(field["followers"])
                for field in [*fields, {"followers": []}]
            ]
        )
        # Kneser-Ney smoothing: an unseen transition is more likely from a field with many distinct successors,
        # and to a field with many distinct predecessors.
        continuation_counts = np.outer(
            (counts > 0).sum(axis=1) + 1, (counts > 0).sum(axis=0) + 1
        )
        counts += continuation_counts / (np.count_nonzero(counts) + len(counts))
        self.transition = counts / counts.sum(axis=1, keepdims=True)

        weights = np.array([column["by_shape"] for column in columns])
        lifts = np.array(
            [*(field["shape_lifts"] for field in fields), np.zeros(weights.shape[1])]
        )
        evidence = weights @ lifts.T + [
            self._by_field(column["bonuses"]) for column in columns
        ]
        # Values in a column are highly correlated, so evidence grows only with the square root of their count.
        self.fit = evidence / np.sqrt(weights.sum(axis=1, keepdims=True))
        self.fit[:, -1] = DAMAGED_LOG_PROB

        # A column whose first value was null is populated later than the columns after it, so take the suffix minimum.
        self._first_filled = np.array([column["first_line"] for column in columns])
        self.brought_by = np.minimum.accumulate(self._first_filled[::-1])[::-1]

    def grew_row_by_row(self) -> bool:
        """Return whether the column order indicates that later rows appended their new columns."""
        return (
            self.brought_by[0] < self.brought_by[-1]
            and np.mean(self.brought_by == self._first_filled) > 0.9
        )

    def _by_field(self, entries: list[tuple[str, float]] | None) -> np.ndarray:
        values_by_field = dict(entries or [])
        return np.array(
            [values_by_field.get(field, 0.0) for field in [*self.states, None]]
        )


def infer_first_seen_names(layout: Layout) -> list[tuple[str | None, bool]]:
    """Return each column's most likely name (None if unknown) and a high-confidence flag."""
    field_names = [*layout.states, ""]
    is_hit_field = np.char.startswith(field_names, HIT_FIELD)
    within_row = 0.95 * layout.transition + 0.05 / len(field_names)
    uniform = np.ones_like(layout.transition)
    same_row = np.diff(layout.brought_by) == 0
    # Each visit-level field can be assigned to only one column.
    slots = np.tile(
        np.where(
            is_hit_field | (np.array(field_names) == ""),
            -1,
            np.arange(len(field_names)),
        ),
        (len(layout.fit), 1),
    )
    states, confidence = _assign_states(
        _state_marginals(layout.fit, lambda i: within_row if same_row[i] else uniform),
        slots,
    )
    confidence[layout.fit[np.arange(len(states)), states] < DAMAGED_LOG_PROB / 2] = 0

    column_names = [field_names[state] or None for state in states]
    for column, (hit, prob) in _assign_hits(
        layout, states, np.flatnonzero(is_hit_field[states])
    ).items():
        column_names[column] = column_names[column].replace("_n_", f"_{hit}_", 1)
        confidence[column] *= prob
    best_column_by_name = {
        column_names[column]: column for column in np.argsort(confidence)
    }
    column_names = [
        name if best_column_by_name[name] == column else None
        for column, name in enumerate(column_names)
    ]
    return [
        (name, bool(name and prob >= _CONFIDENCE_THRESHOLD))
        for name, prob in zip(column_names, confidence)
    ]


def _segment_hit_columns(
    layout: Layout, states: np.ndarray, columns: np.ndarray
) -> tuple[dict[int, list[int]], list[list[int]]]:
    """Split hit columns into new hits, keyed by hit number, and segments of related late columns.

    The first common field of the first hit marks the start of each new hit, which must contain most of the common fields.
    """
    is_common = layout.presence[states] > COMMON_FIELD_THRESHOLD
    start_state = next(
        (states[column] for column in columns if is_common[column]), None
    )
    segments: list[list[int]] = []
    for column in columns:
        current = segments[-1] if segments else [column]
        is_related = (
            states[current[0]] == start_state
            or layout.transition[states[current[-1]], states[column]]
            > COMMON_FIELD_THRESHOLD
        )
        is_contiguous = (
            layout.brought_by[column] == layout.brought_by[current[0]]
            and column == current[-1] + 1
        )
        if not (is_related and is_contiguous) or states[column] in (
            start_state,
            *states[current],
        ):
            segments.append([])
        segments[-1].append(column)

    columns_by_hit: dict[int, list[int]] = {}
    num_common_fields = len(set(states[columns[is_common[columns]]]))
    for segment in segments:
        if (
            states[segment[0]] == start_state
            and 2 * is_common[segment].sum() > num_common_fields
        ):
            hit_number = (
                layout.fields[start_state]["numbers_hits"]
                and layout.columns[segment[0]]["commonest"]
            )
            columns_by_hit.setdefault(
                hit_number or max(columns_by_hit, default=0) + 1, segment
            )
    return columns_by_hit, [
        segment for segment in segments if states[segment[0]] != start_state
    ]


def _assign_hits(
    layout: Layout, states: np.ndarray, columns: np.ndarray
) -> dict[int, tuple[int, float]]:
    """Map each given column to a hit number and the probability of that assignment."""
    columns_by_hit, late_segments = _segment_hit_columns(layout, states, columns)
    assignments = {
        column: (hit, 1.0)
        for hit, segment in columns_by_hit.items()
        for column in segment
    }
    if late_segments and columns_by_hit:
        hits = sorted(columns_by_hit)
        scores = np.array(
            [
                [
                    _late_columns_log_likelihood(
                        layout, states, segment, columns_by_hit[hit]
                    )
                    for hit in hits
                ]
                for segment in late_segments
            ]
        )
        ascending = np.triu(np.ones((len(hits), len(hits)))) + 1e-3
        uniform = np.ones((len(hits), len(hits)))
        segment_starts = [segment[0] for segment in late_segments]
        same_row = np.diff(layout.brought_by[segment_starts]) == 0
        slots = states[segment_starts][:, None] * len(hits) + np.arange(len(hits))
        choices, confidence = _assign_states(
            _state_marginals(scores, lambda i: ascending if same_row[i] else uniform),
            slots,
        )
        for segment, segment_scores, choice, prob in zip(
            late_segments, scores, choices, confidence
        ):
            assignments |= dict.fromkeys(
                segment,
                (hits[choice], prob * (segment_scores[choice] > _IMPOSSIBLE_LOG_PROB)),
            )
    return {column: assignments.get(column, (1, 0.0)) for column in columns}


def _late_columns_log_likelihood(
    layout: Layout, states: np.ndarray, late_columns: list[int], hit_columns: list[int]
) -> float:
    """Return the log-likelihood that exactly the observed rows populate the late columns, given that they belong to the hit."""
    if (
        hit_columns[0] > late_columns[0]
        or states[late_columns[0]] in states[hit_columns]
    ):
        return _IMPOSSIBLE_LOG_PROB
    field, (count, sketch) = (
        layout.fields[states[late_columns[0]]],
        layout.columns[late_columns[0]]["rows"][None],
    )
    eligible_stats = [
        layout.columns[column]["rows"].get(field["cue"]) for column in hit_columns
    ]
    eligible_count, eligible_sketch = max(
        filter(None, eligible_stats), default=(0, np.inf)
    )
    fill_rate = min(field["cue_presence"] or field["presence"], 0.97)
    # A subset's MinHash values cannot be lower than those of its superset, so lower values indicate ineligible rows.
    ineligible_count = max(
        count - eligible_count,
        np.mean(np.less(sketch, eligible_sketch)) * (eligible_count + 1),
        0,
    )
    return (
        max(eligible_count - count, 0) * np.log(1 - fill_rate)
        + np.ceil(ineligible_count) * DAMAGED_LOG_PROB
    )


def _assign_states(
    marginals: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily assign a state to each sequence position and return the states with their probabilities.

    Positions are processed in descending order of confidence. Each slot other than -1 can be assigned only once.
    """
    states = np.zeros(len(marginals), int)
    confidence = np.zeros(len(marginals))
    availability = np.ones(slots.max() + 2)
    for position in np.argsort(-marginals.max(axis=1), kind="stable"):
        weights = marginals[position] * availability[slots[position]]
        states[position] = state = np.argmax(
            weights * (availability[slots[position]] == 1)
        )
        confidence[position] = weights[state] / (weights.sum() + 1e-6)
        if slots[position, state] >= 0:
            availability[slots[position, state]] *= min(1 - confidence[position], 0.99)
    return states, confidence


def _state_marginals(
    log_emissions: np.ndarray, get_transition: Callable[[int], np.ndarray]
) -> np.ndarray:
    """Compute the marginal probability of each state at each position with the forward-backward algorithm.

    `get_transition(i)` returns the transition weights from position i to position i + 1.
    """
    emissions = (
        np.exp(log_emissions - log_emissions.max(axis=1, keepdims=True)) + 1e-200
    )
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for i in range(1, len(log_emissions)):
        forward[i] *= forward[i - 1] / forward[i - 1].sum() @ get_transition(i - 1)
        message = emissions[-i] * backward[-i]
        backward[-i - 1] = get_transition(len(log_emissions) - i - 1) @ (
            message / message.sum()
        )
    return forward * backward / (forward * backward).sum(axis=1, keepdims=True)
