"""Tests that array-based BPE merging produces the same token IDs as the tokenizers library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_rows
from visitloom.llm.queries import token_counts
from visitloom.llm.tokens import DEFAULT_VOCABULARY, ArrayTokenizer, with_token_counts


def reference_token_ids(texts, vocabulary=DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], vocabulary)))
    return [
        enc.ids
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("vocabulary", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_on_random_text(vocabulary):
    rng = random.Random(12)
    edge_cases = [
        *"aaee  ''stΣςİ中́̈ 　\x85\U0001f600",
        "'ll",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
    ]
    fragments = [*map(chr, range(0x260)), *edge_cases * 15]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [f"a{chr(codepoint)}1{chr(codepoint)}" for codepoint in range(0x3000)] + [
        "a" * 999,
        "ha" * 500,
        "." * 77,
    ]

    ids, counts = ArrayTokenizer(Path(os.environ["TOKENIZER_DIR"], vocabulary)).encode(
        pa.array(texts)
    )

    expected = reference_token_ids(texts, vocabulary)
    assert counts.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]


def test_token_counts_match_reference_on_edge_cases(spark):
    texts = [(1, TextGenerator(13).text(100_000)), *EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(ids))
        for (doc_id, _), ids in zip(
            texts, reference_token_ids(text for _, text in texts)
        )
    ]
    counts_df = with_token_counts(documents(spark, texts, clashing=True))
    assert_same_rows(collect_rows(counts_df.select("doc_id", "n_tokens")), expected)


def test_query_matches_reference_on_stored_documents(spark, shop_dir):
    doc_ids, texts = zip(*read_parquet_rows(shop_dir, "documents", "doc_id", "text"))
    counts = map(len, reference_token_ids(texts))
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for doc_id, text, n in zip(doc_ids, texts, counts)
    ]
    assert_same_rows(collect_rows(token_counts(spark, shop_dir)), expected)
