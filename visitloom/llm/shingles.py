"""Compute 64-bit word shingle hashes and MinHash signatures for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from visitloom.llm.arrays import (
    bounded_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from visitloom.llm.words import TokenizedTexts

SIGNATURE_SIZE = 128
_SHINGLE_BATCH_SIZE = 1 << 15


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `width` lowercased words, and the shingle count per text.

    A text with fewer than `width` words is padded to one shingle.
    """
    words = TokenizedTexts.of_texts(texts)
    lengths = np.maximum(words.counts, width)
    starts = lengths_to_offsets(lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.lower_case_hashes()[
        words.codes
    ]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[offset : offset + len(hashes)]
    return (
        mix64(hashes[concat_ranges(starts[:-1], lengths - width + 1)]),
        lengths - width + 1,
    )


def compute_minhash_signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each text's minimum shingle hash under each of `SIGNATURE_SIZE` permutations."""
    multipliers = mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    offsets = lengths_to_offsets(counts)
    min_hashes = np.empty((SIGNATURE_SIZE, len(counts)), np.uint64)
    for batch in bounded_slices(counts, _SHINGLE_BATCH_SIZE):
        batch_hashes = hashes[offsets[batch.start] : offsets[batch.stop]]
        starts = offsets[batch] - offsets[batch.start]
        for permutation, multiplier in enumerate(multipliers):
            min_hashes[permutation, batch] = np.minimum.reduceat(
                batch_hashes * multiplier, starts
            )
    return np.ascontiguousarray(min_hashes.T.astype(np.int32))
