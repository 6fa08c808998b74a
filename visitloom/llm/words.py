"""Dictionary-encode the words in a batch of texts so that each distinct word is processed once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from visitloom.llm.arrays import lengths_to_offsets, segment_sums
from visitloom.llm.batches import value_lengths


@dataclass(frozen=True)
class TokenizedTexts:
    """`codes` holds the words of all texts in order, as indices into `distinct`; `counts` holds the words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> TokenizedTexts:
        """Build from one list of words per text, dropping empty strings."""
        encoded = pc.list_flatten(word_lists).dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = value_lengths(encoded.dictionary) > 0
        if is_word.all():
            return cls(encoded.dictionary, codes, value_lengths(word_lists))
        valid_mask = is_word[codes]
        counts = segment_sums(valid_mask, lengths_to_offsets(value_lengths(word_lists)))
        return cls(
            encoded.dictionary.filter(is_word),
            lengths_to_offsets(is_word)[codes[valid_mask]],
            counts,
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts by splitting on whitespace."""
        return cls.of_lists(pc.utf8_split_whitespace(texts))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, one integer per distinct word, over the words of each text."""
        return segment_sums(word_values[self.codes], lengths_to_offsets(self.counts))

    def lower_case_hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each distinct word, stable across batches."""
        lowercase_words = (
            pc.utf8_lower(self.distinct)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_words),
            np.uint64,
            len(lowercase_words),
        )
