"""Vectorized byte-pair encoding (BPE) over ragged arrays.

Each task deduplicates the pre-tokens of its texts and stores their symbols in one flat array. Each iteration merges
the lowest-ranked pair of every pre-token at once. The symbols that remain when no merge applies are the tokens.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from visitloom.llm.arrays import lengths_to_offsets, concat_ranges, runs, segment_sums
from visitloom.llm.batches import (
    MEGABYTE,
    flatten_bytes,
    value_lengths,
    batched_text_udf,
)
from visitloom.llm.documents import sanitize_text
from visitloom.llm.words import TokenizedTexts

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Larger slices contain more repeated words, so deduplication saves more work.
SLICE_BYTES = 6 * MEGABYTE

# Tokenizer settings that lowercase text and drop whitespace, which allows each word to be tokenized independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin characters. They are already in NFC, and all Unicode versions agree on their category and case.
_LATIN_WORD = r"\A[\x21-\x7e\xa1-\x{24f}]+\z"

# This byte never occurs in valid UTF-8, so it can safely mark a pre-token as a special token.
_SPECIAL_TOKEN_MARKER = b"\xff"
_NO_RANK = np.iinfo(np.uint32).max


def with_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, matching `tokenizers` with no special tokens inserted.

    See `ArrayTokenizer` for `vocabulary`. Null and empty texts have 0 tokens, and a special token in the text counts
    as one token. All rows are preserved, including duplicates and rows with a null id. An existing `n_tokens` column
    is overwritten; other columns are unchanged.
    """
    tokenizer = ArrayTokenizer(vocabulary)
    count_udf = batched_text_udf(
        lambda texts: pa.array(tokenizer.count(texts)), "bigint", SLICE_BYTES
    )
    return docs.withColumn("n_tokens", count_udf(sanitize_text()))


class ArrayTokenizer:
    """Byte-level BPE tokenizer loaded from a `tokenizers` file, by default `$TOKENIZER_DIR/word_bpe_49k.json`.

    The file is read on the driver, and its lookup tables are serialized with the tasks.
    """

    def __init__(self, vocabulary: str | None = None) -> None:
        spec = json.loads(
            Path(
                vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        model = spec["model"]
        _validate_bpe_spec(spec)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        alphabet = _build_byte_alphabet()
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + suffix] for char in alphabet])
        self._ranked_pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        self._to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = Tokenizer.from_str(
            json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._by_words = (spec["normalizer"] or {}).get(
            "normalizers"
        ) == _WORD_NORMALIZERS and (
            spec["pre_tokenizer"].get("pretokenizers") == _WORD_SPLITTERS
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        words, _, word_lengths = self._encode_words(texts)
        return words.sums(word_lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each text."""
        return _expand(*self._encode_words(texts))

    def _encode_words(
        self, texts: pa.Array
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Split texts into words and encode each distinct word. If whitespace is significant, each text is one word."""
        if self._by_words:
            words = TokenizedTexts.of_lists(pc.ascii_split_whitespace(texts))
        else:
            words = TokenizedTexts(
                texts, np.arange(len(texts)), np.ones(len(texts), np.int64)
            )
        pre_tokens = TokenizedTexts.of_lists(self._pre_tokenize(words.distinct))
        return words, *_expand(pre_tokens, *self._merge(pre_tokens.distinct))

    def _pre_tokenize(self, words: pa.Array) -> pa.Array:
        fast_path_mask = pc.and_(
            pc.match_substring_regex(words, _LATIN_WORD), self._by_words
        )
        for special_token in self._specials:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(words, special_token)
            )
        split = regex.compile(_WORD_PATTERN).findall
        flagged_words = zip(
            words.to_numpy(zero_copy_only=False),
            fast_path_mask.to_numpy(zero_copy_only=False).tolist(),
        )
        parts = [
            split(word.lower()) if fast_path else self._pre_tokenize_any(word)
            for word, fast_path in flagged_words
        ]
        return pa.array(parts, pa.list_(pa.binary()))

    def _pre_tokenize_any(self, text: str) -> list[bytes]:
        """Normalize and pre-tokenize with `tokenizers`, using the file's settings and the library's Unicode tables."""
        normalizer = self._splitter.normalizer
        pre_tokens = []
        for part in filter(None, self._special_pattern.split(text)):
            if part in self._specials:
                pre_tokens.append(_SPECIAL_TOKEN_MARKER + part.encode())
                continue
            normalized = normalizer.normalize_str(part) if normalizer else part
            splits = self._splitter.pre_tokenizer.pre_tokenize_str(normalized)
            pre_tokens += [
                piece.translate(self._to_bytes).encode("latin-1") for piece, _ in splits
            ]
        return pre_tokens

    def _merge(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return a flat array of token ids and the token count of each pre-token."""
        data = flatten_bytes(pre_tokens)
        lengths = value_lengths(pre_tokens)
        byte_offsets = lengths_to_offsets(lengths)
        symbols = self._inner_ids[data]
        last_byte_idx = byte_offsets[1:] - 1
        symbols[last_byte_idx] = self._final_ids[data[last_byte_idx]]
        symbol_starts = np.arange(len(data))
        token_ids = np.full(len(data), -1, np.int32)

        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks = self._ranked_pairs.get_indexer(
                symbols << 32 | np.roll(symbols, -1)
            ).astype(np.uint32)
            ranks[offsets[1:] - 1] = _NO_RANK
            min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), lengths)
            is_active = min_ranks != _NO_RANK
            token_ids[symbol_starts[~is_active]] = symbols[~is_active]

            # Pairs overlap in a run such as "aaa", so merge every other pair, starting from the left.
            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            merge_idx = merge_idx[
                concat_ranges(0, runs(merge_idx - np.arange(len(merge_idx)))[1]) % 2
                == 0
            ]
            symbols[merge_idx] = self._merged_ids[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            lengths = segment_sums(is_active, offsets)
            symbols = symbols[is_active]
            symbol_starts = symbol_starts[is_active]
            lengths = lengths[lengths > 0]

        for special_idx in np.flatnonzero(
            data[byte_offsets[:-1]] == _SPECIAL_TOKEN_MARKER[0]
        ):
            token_ids[byte_offsets[special_idx] : byte_offsets[special_idx + 1]] = -1
            token_ids[byte_offsets[special_idx]] = self._specials[
                pre_tokens[special_idx].as_py()[1:].decode()
            ]
        return token_ids[token_ids >= 0], segment_sums(token_ids >= 0, byte_offsets)


def _expand(
    words: TokenizedTexts, token_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the token ids of each distinct word into the token ids and token count of each text."""
    return token_ids[
        concat_ranges(lengths_to_offsets(lengths)[words.codes], lengths[words.codes])
    ], words.sums(lengths)


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character table. Visible characters map to themselves, the rest to U+0100 and above."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _validate_bpe_spec(spec: dict) -> None:
    model = spec["model"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or any(unsupported_options)
    ):
        raise ValueError(
            "The vocabulary must be a byte-level BPE without dropout, prefixes or stripping tokens."
        )
