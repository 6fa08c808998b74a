"""Feature extraction for the two views used in document quality scoring: text statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2, pmod
from pyspark.sql.types import NumericType

from visitloom.llm.arrays import segment_ids, runs
from visitloom.llm.batches import flatten_bytes, value_lengths
from visitloom.llm.words import TokenizedTexts

# Character classes. All other bytes, including those of non-ASCII letters, fall into one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".,;:'\"()-",
    "!?",
)
_CHAR_CLASSES += (
    "".join(sorted(set(string.punctuation) - set("".join(_CHAR_CLASSES)))),
)

# Inclusive upper bounds of the word length bins, in bytes.
_WORD_LENGTH_BINS = (1, 3, 6, 10, 20)
_WORD_HASH_BUCKETS = 32
_METADATA_HASH_BUCKETS = 96

NUM_TEXT_FEATURES = (
    len(_CHAR_CLASSES) + 1 + len(_WORD_LENGTH_BINS) + 1 + _WORD_HASH_BUCKETS + 4
)
NUM_METADATA_FEATURES = _METADATA_HASH_BUCKETS + 1


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    Features are the relative frequencies of character classes, word lengths and hashed words, followed by word
    repetition rates and a bias term. All are square-root transformed.
    """
    byte_to_class = np.full(256, len(_CHAR_CLASSES), np.uint8)
    for class_id, characters in enumerate(_CHAR_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    words = TokenizedTexts.of_texts(texts)
    text_idx = segment_ids(words.counts)
    n_words = np.maximum(words.counts, 1)
    length_bins = np.searchsorted(_WORD_LENGTH_BINS, value_lengths(words.distinct))
    word_buckets = (words.lower_case_hashes() % np.uint64(_WORD_HASH_BUCKETS)).astype(
        np.uint8
    )

    text_word_keys = text_idx << 32 | words.codes
    n_runs = np.bincount(text_idx[runs(text_word_keys)[0]], minlength=len(texts))
    run_starts, counts = runs(np.sort(text_word_keys))
    repetition_rates = [
        (words.counts - n_runs) / n_words,
        (words.counts - np.bincount(text_idx[run_starts], minlength=len(texts)))
        / n_words,
        np.bincount(text_idx[run_starts], counts * (counts - 1), len(texts))
        / n_words**2,
    ]
    frequencies = [
        _compute_relative_frequencies(
            byte_to_class[flatten_bytes(texts)],
            value_lengths(texts),
            len(_CHAR_CLASSES) + 1,
        ),
        _compute_relative_frequencies(
            length_bins[words.codes], words.counts, len(_WORD_LENGTH_BINS) + 1
        ),
        _compute_relative_frequencies(
            word_buckets[words.codes], words.counts, _WORD_HASH_BUCKETS
        ),
    ]
    return np.sqrt(
        np.column_stack([*frequencies, *repetition_rates, np.ones(len(texts))])
    ).astype(np.float32)


def hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array with the hash bucket of each metadata column's value. Numbers are binned by log2 magnitude."""

    def bin_if_numeric(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return (
            floor(log2(F.abs(col(name).cast("double")) + 1))
            if is_numeric
            else col(name)
        )

    return array(
        *(
            pmod(F.hash(lit(name), bin_if_numeric(name)), _METADATA_HASH_BUCKETS)
            for name in columns
        )
    ).cast("array<int>")


def encode_metadata_features(buckets: np.ndarray) -> np.ndarray:
    """Multi-hot encode each row of hash buckets and append a bias term."""
    encoded = np.zeros((len(buckets), NUM_METADATA_FEATURES))
    np.put_along_axis(encoded, buckets, 1, axis=1)
    encoded[:, -1] = 1
    return encoded


def _compute_relative_frequencies(
    classes: np.ndarray, lengths: np.ndarray, n_classes: int
) -> np.ndarray:
    flat_idx = np.repeat(np.arange(len(lengths)) * n_classes, lengths)
    flat_idx += classes
    return (
        np.bincount(flat_idx, minlength=len(lengths) * n_classes).reshape(-1, n_classes)
        / np.maximum(lengths, 1)[:, None]
    )
