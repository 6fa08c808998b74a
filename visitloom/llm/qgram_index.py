"""Find approximate occurrences of any window of a pattern: a q-gram filter over diagonal bands, then banded alignment.

A text that matches a window of n characters with at most k edits shares at least n + 1 - q(k + 1) of its q-grams
(the q-gram lemma), and these lie on k + 1 adjacent diagonals. The window slides along each band one character at a
time, so the filter has no false negatives, regardless of where in the pattern a match starts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from visitloom.llm.arrays import (
    bounded_slices,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)

_SPACE, _BORDER = 32, 0
_HITS_AT_A_TIME = 1 << 19
_ALIGNMENT_BATCH_SIZE = 1024
_WINDOWS_PER_SEGMENT = 128
_LOW_32_BITS_MASK = 0xFFFFFFFF

# In a local alignment, an edit costs as much as starting this many characters later. Affects performance only.
_LOCAL_EDIT_COST = 3


def normalize_texts(
    texts: Sequence[str], padding: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts as lowercase code points, collapsing each non-alphanumeric run into one space.

    Leading spaces are stripped, and each text is followed by `padding` zeros, which match nothing. Also returns the
    offset at which each text's padding starts.
    """
    code_points = np.frombuffer(
        "".join(text + " " * padding for text in texts).encode("utf-32-le"), "<u4"
    )
    char_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(char_map).tolist():
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalnum() else _SPACE
        )
    codes = char_map[code_points]
    ends = np.cumsum([len(text) + padding for text in texts], dtype=np.int64)
    codes[concat_ranges(ends - padding, np.full(len(texts), padding))] = _BORDER
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] > _SPACE
    codes = codes[keep_mask]
    return codes, np.flatnonzero(codes == _BORDER)[::padding]


class QGramIndex:
    """A q-gram index of normalized patterns, for matching any window with up to `error_rate` edits per character.

    `window_sizes` lists the allowed window lengths. A pattern is treated as a single window if it is shorter than the
    window size or if `window_sizes` is empty.
    """

    def __init__(
        self,
        patterns: Sequence[np.ndarray],
        error_rate: float,
        q: int,
        window_sizes: Sequence[int] = (),
    ) -> None:
        self.lengths = np.array([len(pattern) for pattern in patterns])
        # These arrays have one row per window size and one column per pattern.
        self.sizes = np.minimum.outer(
            sorted(window_sizes) or [self.lengths.max()], self.lengths
        )
        self.budgets = (self.sizes * error_rate + 1e-9).astype(np.int64)
        self.least_shared = self.sizes + 1 - q * (self.budgets + 1)
        if not 1 <= q <= 8 or not 0 <= error_rate <= 0.2 or self.least_shared.min() < 1:
            raise ValueError(
                "q must be 1 to 8, the error rate at most 0.2, and every match must keep a q-gram."
            )
        self.q, self.longest, self.step = (
            q,
            int(self.lengths.max()),
            int(self.budgets.max()) + 1,
        )

        codes = np.concatenate(patterns)
        pattern = segment_ids(self.lengths)
        position = concat_ranges(0, self.lengths)
        self.letters, self.offsets = codes, lengths_to_offsets(self.lengths)
        self.slot_bits = min(len(codes).bit_length() + 4, 22)
        qgram_starts = np.flatnonzero(position + q <= self.lengths[pattern])
        slots = self._slots(codes)[qgram_starts]
        self.slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(
            np.int32
        )
        self.slot_starts = lengths_to_offsets(self.slot_sizes).astype(np.int32)
        # Adding a text position to an entry gives the pattern in the high bits and the diagonal in the low bits.
        self.entries = ((pattern * self.step << 32) + self.longest - position)[
            qgram_starts[np.argsort(slots)]
        ]

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, pattern index, edit distance) for each match.

        A text-pattern pair may be yielded more than once; one of its results has the minimum edit distance.
        """
        codes, ends = normalize_texts(texts, self.step)
        for patterns, diagonals, qgrams in self._bands(codes):
            for kind in range(len(self.sizes)):
                for band, start in self._promising(
                    codes, kind, patterns, diagonals, qgrams
                ):
                    pattern = patterns[band]
                    edits, midpoints = self._align(
                        codes,
                        pattern,
                        diagonals[band],
                        start,
                        self.sizes[kind, pattern],
                    )
                    matches = np.array(
                        [np.searchsorted(ends, midpoints), pattern, edits]
                    )
                    matches = matches[:, edits <= self.budgets[kind, pattern]]
                    matches = matches[:, np.lexsort(matches[::-1])]
                    yield from zip(*matches[:, runs(*matches[:2])[0]].tolist())

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = sliding_uint64(codes.astype(np.uint8))
        hashes &= np.uint64((1 << 8 * self.q) - 1)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes >>= np.uint64(64 - self.slot_bits)
        return hashes.view(np.int64)

    def _bands(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the patterns, first diagonals and sorted q-grams of the bands with enough shared q-grams.

        A band is `2 * step` diagonals wide. Each q-gram is packed with its band in the high bits and its position in
        the pattern in the low bits.
        """
        slots = self._slots(codes)
        sizes = self.slot_sizes[slots]
        positions = np.flatnonzero(sizes > 0)
        starts = self.slot_starts[slots[positions]]
        sizes = sizes[positions]
        min_shared = self.least_shared.min(axis=0)
        overlap = self.sizes.max() + self.step
        for batch in bounded_slices(sizes, _HITS_AT_A_TIME):
            # Batches overlap by the maximum match length, so every match is fully contained in one batch.
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + overlap),
            )
            entries = self.entries[concat_ranges(starts[batch], sizes[batch])]
            hits = np.repeat(positions[batch], sizes[batch])
            hits += entries
            hits //= self.step
            bins = np.sort(hits)
            run_starts, hit_counts = runs(bins)
            bins = bins[run_starts]
            hit_counts[:-1] += hit_counts[1:] * (np.diff(bins) == 1)
            bins = bins[hit_counts >= min_shared[bins >> 32]]
            if not len(bins):
                continue
            # Prefilter with a hash table so that most hits skip the binary search for their bands.
            candidates = np.flatnonzero(
                _approx_isin(hits, np.concatenate([bins, bins + 1]))
            )
            hit_bins = hits[candidates] - np.arange(2)[:, None]
            band = np.searchsorted(bins[:-1], hit_bins)
            qgrams = np.sort(
                (band << 32 | self.longest - (entries[candidates] & _LOW_32_BITS_MASK))[
                    bins[band] == hit_bins
                ]
            )
            yield bins >> 32, (
                bins & _LOW_32_BITS_MASK
            ) * self.step - self.longest, qgrams[runs(qgrams)[0]]

    def _windows(
        self, kind: int, patterns: np.ndarray, qgrams: np.ndarray
    ) -> np.ndarray:
        """Return the sorted starts of all windows that contain enough of a band's q-grams, packed like `qgrams`."""
        pattern = patterns[qgrams >> 32]
        band_base = qgrams & ~_LOW_32_BITS_MASK
        size = self.sizes[kind, pattern]
        last_idx = np.arange(len(qgrams)) + self.least_shared[kind, pattern] - 1
        # Each q-gram generates the windows in which it is the first shared q-gram.
        lower_bound = np.maximum(np.append(0, qgrams[:-1] + 1), band_base)
        min_start = np.maximum(
            qgrams.take(last_idx, mode="clip") + self.q - size, lower_bound
        )
        max_start = np.minimum(qgrams, band_base + self.lengths[pattern] - size)
        is_new_size = size > self.sizes[kind - 1, pattern] if kind else True
        is_valid = is_new_size & (last_idx < len(qgrams)) & (min_start <= max_start)
        return concat_ranges(min_start[is_valid], (max_start - min_start + 1)[is_valid])

    def _promising(
        self,
        codes: np.ndarray,
        kind: int,
        patterns: np.ndarray,
        diagonals: np.ndarray,
        qgrams: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bands and starts of candidate windows, pruned by one local alignment per segment of windows.

        The alignment may start at any window's start, so its cost at the window's end is at most the window's offset
        in the segment plus the cost of the window's edits.
        """
        windows = self._windows(kind, patterns, qgrams)
        run_starts, counts = runs(
            windows - np.arange(len(windows)), windows // _WINDOWS_PER_SEGMENT
        )
        for batch in _iter_batch_slices(len(run_starts)):
            band, start = np.divmod(windows[run_starts[batch]], 1 << 32)
            pattern = patterns[band]
            segment = segment_ids(counts[batch])
            offset = concat_ranges(0, counts[batch])
            ends = offset + self.sizes[kind, pattern[segment]]
            rows = self._rows(
                codes, pattern, diagonals[band], start, ends.max(), is_local=True
            )
            costs = np.array([cost.min(axis=0) for cost in rows])[ends - 1, segment]
            candidates = np.flatnonzero(
                costs
                <= offset + _LOCAL_EDIT_COST * self.budgets[kind, pattern[segment]]
            )
            band, start = (
                band[segment[candidates]],
                start[segment[candidates]] + offset[candidates],
            )
            yield from (
                (band[sub_batch], start[sub_batch])
                for sub_batch in _iter_batch_slices(len(candidates))
            )

    def _align(
        self,
        codes: np.ndarray,
        patterns: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum edit distance within its band and the approximate midpoint of that match."""
        last_row = np.zeros((3 * self.step - 2, len(patterns)), np.int32)
        for row, cost in enumerate(
            self._rows(codes, patterns, diagonals, starts, sizes.max(), is_local=False)
        ):
            completed = np.flatnonzero(sizes == row + 1)
            last_row[:, completed] = cost[:, completed]
        return (
            last_row.min(axis=0),
            diagonals + starts - (self.step - 1) + last_row.argmin(axis=0) + sizes // 2,
        )

    def _rows(
        self,
        codes: np.ndarray,
        patterns: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        n: int,
        is_local: bool,
    ) -> Iterator[np.ndarray]:
        """Yield the dynamic programming costs after each of `n` pattern characters, beginning at `starts`.

        Costs are indexed by diagonal and alignment. The same array is reused across iterations.
        """
        # An alignment with a q-gram in the band's first `step` diagonals leaves them by at most one diagonal per edit.
        width = 3 * self.step - 2
        text_starts = diagonals + starts - (self.step - 1)
        text_chars = codes[
            np.clip(text_starts + np.arange(n + width)[:, None], -1, len(codes) - 1)
        ]
        pattern_chars = self.letters.take(
            self.offsets[patterns] + starts + np.arange(n)[:, None], mode="clip"
        )
        cost = np.zeros(
            (width, len(patterns)), np.min_scalar_type(n + _LOCAL_EDIT_COST * self.step)
        )
        edit_cost = cost.dtype.type(_LOCAL_EDIT_COST if is_local else 1)
        for row in range(n):
            deletion_cost = cost[1:] + edit_cost
            cost += (text_chars[row : row + width] != pattern_chars[row]) * edit_cost
            np.minimum(cost[:-1], deletion_cost, out=cost[:-1])
            # Power-of-two gaps combine to cover any number of insertions within the edit budget.
            for power in range((self.step - 1).bit_length()):
                gap = 1 << power
                np.minimum(cost[gap:], cost[:-gap] + gap * edit_cost, out=cost[gap:])
            if is_local:
                np.minimum(cost, np.full_like(cost, row + 1), out=cost)
            yield cost


def _iter_batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _ALIGNMENT_BATCH_SIZE)
        for start in range(0, count, _ALIGNMENT_BATCH_SIZE)
    )


def _approx_isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test `values` for membership in `test_values`, with a few false positives but no false negatives."""
    bits = len(test_values).bit_length() + 6

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
        ).view(np.int64)

    table = np.zeros(1 << bits, bool)
    table[hash_to_slots(test_values)] = True
    return table[hash_to_slots(values)]
