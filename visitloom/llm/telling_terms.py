"""Select terms that are predictive of a label and vectorize texts with TF-IDF over that vocabulary.

Toxicity usually depends on a small fraction of a text's words, so nearest neighbours over the full vocabulary would
only match on topic. Only terms associated with the label get their own feature; all other words map to a single
out-of-vocabulary (OOV) term.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, min_by, struct, try_divide

from visitloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges, runs
from visitloom.llm.batches import MEGABYTE, map_slices
from visitloom.llm.documents import checkpoint_and_cleanup
from visitloom.llm.words import TokenizedTexts

SLICE_BYTES = 3 * MEGABYTE

# A term is either a whole word or a fixed-length prefix (stem), which groups inflected forms.
_STEM_LENGTHS = (4, 6)
_STEM_MARKER = "*"

# Candidate terms need a minimum number of positive examples and a minimum lift, defined as
# (positive rate - base rate) / (1 - base rate). Weak terms are harmless: negative examples containing them also vote.
_MIN_EXAMPLES = 3
_MIN_LIFT = 0.25

# Weight of the OOV term. It lets texts with no vocabulary terms match each other and has little effect otherwise.
_OOV_WEIGHT = 0.15


@dataclass(frozen=True)
class Vectorizer:
    """TF-IDF vectorizer over `terms`. `weights` holds one weight per term, followed by the OOV weight."""

    terms: pa.Array
    weights: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse L2-normalized vectors with sublinear TF as (term ids, weights, number of terms per text)."""
        text_ids, term_ids, term_freqs = count_terms(texts, self.terms)
        weights = (1 + np.log(term_freqs)) * self.weights[term_ids]
        return (
            term_ids,
            weights / np.sqrt(np.bincount(text_ids, weights**2))[text_ids],
            np.bincount(text_ids),
        )


def select_terms(examples: DataFrame) -> pa.Array:
    """Select the terms associated with `label` 1. `examples` must be materialized and unique on `doc_id`.

    Rare words in a positive text that is duplicated a few times look as predictive as real insults. To filter them out,
    each positive example splits one vote among its candidate terms in proportion to their strength, and a term needs at
    least one vote in total. The vocabulary size is therefore bounded by the number of positive examples.
    """
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    lift = try_divide(
        F.sum("positives") / F.sum("holders") - base_rate, lit(1 - base_rate)
    )
    candidates = checkpoint_and_cleanup(
        map_slices(
            examples,
            _count_candidates,
            "term string, positives bigint, holders bigint",
            "text",
            SLICE_BYTES,
        )
        .groupBy("term")
        .agg(F.sum("positives").alias("positives"), lift.alias("lift"))
        .filter((col("positives") >= _MIN_EXAMPLES) & (col("lift") >= _MIN_LIFT))
        .select("term", (col("positives") * col("lift") ** 2).alias("strength"))
    )
    positives = examples.filter(col("label") == 1)
    forms = map_slices(
        positives,
        _explode_word_forms,
        "doc_id bigint, word int, form int, term string",
        "text",
        SLICE_BYTES,
    )
    # Map each word to its shortest candidate form, consistent with `count_terms`.
    doc_terms = (
        forms.join(candidates, "term")
        .repartition("doc_id")
        .groupBy("doc_id", "word")
        .agg(min_by(struct("term", "strength"), "form").alias("shortest"))
        .select("doc_id", "shortest.*")
        .distinct()
    )
    votes = doc_terms.withColumn(
        "votes", col("strength") / F.sum("strength").over(Window.partitionBy("doc_id"))
    )
    selected = (
        votes.groupBy("term")
        .agg(F.round(F.sum("votes"), 6).alias("votes"))
        .filter(col("votes") >= 1)
    )
    return (
        selected.toArrow()
        .sort_by([("votes", "descending"), ("term", "ascending")])["term"]
        .combine_chunks()
    )


def fit_idf(texts: DataFrame, terms: pa.Array) -> Vectorizer:
    """Fit a vectorizer that weights each term by its inverse document frequency in `texts`."""

    def count_doc_freqs(batch: pa.RecordBatch) -> tuple:
        return np.unique(count_terms(batch["text"], terms)[1], return_counts=True)

    doc_freqs = np.zeros(len(terms) + 1)
    counts = (
        map_slices(
            texts, count_doc_freqs, "term int, texts bigint", "text", SLICE_BYTES
        )
        .groupBy("term")
        .sum("texts")
    )
    for term_id, doc_freq in counts.collect():
        doc_freqs[term_id] = doc_freq
    return Vectorizer(
        terms,
        np.append(1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])), _OOV_WEIGHT),
    )


def count_terms(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (text index, term id, frequency) arrays. Each word maps to its shortest form in `terms`.

    The OOV term has the last id and appears in every text, with a frequency of the text's OOV word count plus one.
    """
    words, oov_id = _tokenize_words(texts), len(terms)
    word_to_term = (
        pc.coalesce(
            *(pc.index_in(form, terms) for form in _get_stems_and_words(words.distinct))
        )
        .fill_null(oov_id)
        .to_numpy()
    )
    token_terms = word_to_term[words.codes]
    in_vocab = np.flatnonzero(token_terms != oov_id)
    text_ids = np.searchsorted(np.cumsum(words.counts), in_vocab, "right")
    pairs = np.sort(
        np.concatenate(
            [
                text_ids << 32 | token_terms[in_vocab],
                np.arange(len(texts)) << 32 | oov_id,
            ]
        )
    )
    run_starts, term_freqs = runs(pairs)
    term_ids = pairs[run_starts] & 0xFFFFFFFF
    term_freqs[term_ids == oov_id] += words.counts - np.bincount(
        text_ids, minlength=len(texts)
    )
    return pairs[run_starts] >> 32, term_ids, term_freqs


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    tokens = TokenizedTexts.of_texts(texts)
    parts = TokenizedTexts.of_lists(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+")
    )
    codes = parts.codes[
        concat_ranges(
            lengths_to_offsets(parts.counts)[tokens.codes], parts.counts[tokens.codes]
        )
    ]
    return TokenizedTexts(parts.distinct, codes, tokens.sums(parts.counts))


def _get_stems_and_words(words: pa.Array) -> list[pa.Array]:
    """Return the stem arrays, shortest first, then the words. A stem is null unless the word exceeds its length."""
    lengths = pc.utf8_length(words)
    stems = {
        n: pc.utf8_replace_slice(words, n, 1 << 30, _STEM_MARKER) for n in _STEM_LENGTHS
    }
    return [
        *(pc.if_else(pc.greater(lengths, n), stem, None) for n, stem in stems.items()),
        words,
    ]


def _explode_word_forms(batch: pa.RecordBatch) -> tuple:
    """Emit (`doc_id`, word id, form index, term) for every form of each distinct word in each text."""
    words = _tokenize_words(batch["text"])
    batches = []
    pairs = np.sort(segment_ids(words.counts) << 32 | words.codes)
    text_ids, word_ids = np.divmod(pairs[runs(pairs)[0]], 1 << 32)
    for form_idx, form in enumerate(_get_stems_and_words(words.distinct)):
        columns = [
            batch["doc_id"].take(text_ids),
            word_ids,
            np.full(len(word_ids), form_idx),
            form.take(word_ids),
        ]
        batches.append(
            pa.record_batch(columns, ["doc_id", "word", "form", "term"]).drop_null()
        )
    return pa.concat_batches(batches).columns


def _count_candidates(batch: pa.RecordBatch) -> tuple:
    words = _tokenize_words(batch["text"])
    labels = batch["label"].to_numpy()
    token_text_ids = segment_ids(words.counts)
    batches = []
    for form in _get_stems_and_words(words.distinct):
        encoded = form.dictionary_encode("encode")
        pairs = np.sort(token_text_ids << 32 | encoded.indices.to_numpy()[words.codes])
        text_ids, term_ids = np.divmod(pairs[runs(pairs)[0]], 1 << 32)
        counts = [
            np.bincount(ids, minlength=len(encoded.dictionary))
            for ids in (term_ids[labels[text_ids] == 1], term_ids)
        ]
        batches.append(
            pa.record_batch(
                [encoded.dictionary, *counts], ["term", "positives", "holders"]
            ).drop_null()
        )
    return pa.concat_batches(batches).columns
