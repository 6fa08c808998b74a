"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index (Ding and Suel, 2011).

Examples are partitioned into blocks, and the index stores each term's maximum weight per block. These maxima give an
upper bound on the cosine similarity between a query and any example in a block. Blocks are scored in descending order
of upper bound until none can improve the top k.
"""

from __future__ import annotations

import numpy as np

from visitloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

# Cosines that match to this many bits are ties, so floating-point summation order does not affect the ranking.
_COSINE_BITS = 36
_EXAMPLE_BITS = 26


class BlockMaxIndex:
    """Index of sparse vectors given as flat `terms` and `weights`, with `counts` entries (at least one) per example."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        counts: np.ndarray,
        size: int,
        block: int = 64,
    ) -> None:
        example_ids = segment_ids(counts)
        self.block = block
        # Group examples by their highest-weighted term, which keeps the upper bounds of the other blocks low.
        top_terms = terms[
            np.lexsort((-weights, example_ids))[lengths_to_offsets(counts)[:-1]]
        ]
        order = np.lexsort((counts, top_terms))
        num_blocks = -(-len(counts) // block)
        self.examples = np.pad(
            order, (0, num_blocks * block - len(order)), "edge"
        ).reshape(num_blocks, block)
        self.first_examples = self.examples.min(axis=1)

        positions = np.argsort(order)[example_ids]
        cells = terms * num_blocks + positions // block
        postings = np.argsort(cells, kind="stable")
        self.slots = (positions % block)[postings]
        self.weights = weights[postings]
        self.starts = lengths_to_offsets(
            np.bincount(cells, minlength=size * num_blocks)
        ).astype(np.int32)
        self.maxima = np.zeros((size, num_blocks))
        np.maximum.at(self.maxima.ravel(), cells, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `k` examples with the highest positive cosines, and those cosines. Ties go to the lower ID."""
        upper_bounds = _encode_rank_key(
            weights @ self.maxima[terms] * (1 + 1e-14), self.first_examples
        )
        pending, batch_size = np.argsort(-upper_bounds), 4
        top_k = np.zeros(k, np.int64)
        while len(pending := pending[upper_bounds[pending] > top_k[0]]):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            rank_keys = _encode_rank_key(
                self._cosines(terms, weights, blocks), self.examples[blocks].ravel()
            )
            top_k = np.sort(np.concatenate([top_k, rank_keys[rank_keys > top_k[0]]]))[
                -k:
            ]
        top_k = top_k[top_k > 0][::-1]
        example_ids = -top_k & (1 << _EXAMPLE_BITS) - 1
        return example_ids, (top_k + example_ids) / 2.0 ** (
            _COSINE_BITS + _EXAMPLE_BITS
        )

    def _cosines(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        cells = (terms[:, None] * len(self.examples) + blocks).ravel()
        posting_counts = self.starts[cells + 1] - self.starts[cells]
        postings = concat_ranges(self.starts[cells], posting_counts)
        term_idx, block_idx = np.divmod(segment_ids(posting_counts), len(blocks))
        products = weights[term_idx] * self.weights[postings]
        return np.bincount(
            block_idx * self.block + self.slots[postings],
            products,
            len(blocks) * self.block,
        )


def _encode_rank_key(cosines: np.ndarray, example_ids: np.ndarray) -> np.ndarray:
    """Encode an integer key that ranks by cosine, then by lower example ID. The key is positive when the cosine is."""
    return (
        np.rint(cosines * 2.0**_COSINE_BITS).astype(np.int64) << _EXAMPLE_BITS
    ) - example_ids
