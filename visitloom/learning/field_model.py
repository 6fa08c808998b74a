"""Statistical model of expanded visits: value distributions, field transitions and co-occurrence within a hit.

A field is a wide column name with its hit index normalized. The model consists of two DataFrames aggregated in Spark
from all well-formed rows, so there is no limit on the number of fields or the vocabulary size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    exp,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from visitloom.functions.binding import let
from visitloom.functions.numbers import total
from visitloom.functions.text import tidy
from visitloom.functions.wide_names import field_name, hit_index
from visitloom.learning.first_seen import (
    DAMAGED_LOG_PROB,
    HIT_FIELD,
    COMMON_FIELD_THRESHOLD,
)
from visitloom.storage import checkpoint

# Patterns that classify a whitespace-normalized value. The first full match determines its shape.
_SHAPE_PATTERNS = (
    r"[0-9]{1,2}(\.0)?",
    r"[0-9]{3,7}(\.0)?",
    r"[0-9]{8}|[0-9]{1,4}[-/][0-9]{1,2}[-/][0-9].*",
    r"[0-9]+",
    r"[-+]?[0-9]*+\.?[0-9]+",
    r"[0-9.]+",
    r"(?i)true|false",
    r"/.*",
    r"\{.*",
    r"\[.*",
    r"\p{L}+[0-9]+",
    r"[^ .]++\.\S+",
    r"\S+",
    r".*",
)

# A shape is anomalous for a field if it accounts for less than this fraction of the field's values.
_RARE_SHAPE_SHARE = 0.002

# Minimum probability of an unseen value. Later batches can add values even to a field that has been constant so far.
_MIN_NOVELTY = 0.05

# A word is a candidate cue if it accounts for at least _CUE_SHARE of a common hit field's values. It is a cue for another
# field if it occurs in at least _CUE_RELIABILITY of that field's hits, e.g. the hit type EVENT for the event name.
_CUE_SHARE = 0.05
_CUE_RELIABILITY = 0.95


@dataclass(frozen=True)
class FieldModel:
    """Fitted field statistics. Lift is the log ratio of a value's probability in one field to its overall probability.

    `fields` has one row per `field`: `shape_lifts` for unseen words, a bitmask of rare shapes (`odd_shapes`), transition
    counts (`followers`), whether it holds the hit index (`numbers_hits`), its fill rate across visits or hits
    (`presence`), and an optional `cue` word with the field's fill rate in hits containing that word (`cue_presence`).
    `words` holds the additional lift (`bonus`) of each `word` (hashed value) observed in a `field`.
    `cues` lists the candidate cue words: at most 20 for each field present in most hits.
    """

    fields: DataFrame
    words: DataFrame
    cues: list[int]


def add_cell_features(cells: Column) -> Column:
    """Add `shape` (pattern index) and `word` (hash of the normalized value) to each sparse cell."""

    def add_features(cell: Column, text: Column) -> Column:
        shape = coalesce(
            *[
                when(text.rlike(rf"\A(?:{pattern})\z"), i)
                for i, pattern in enumerate(_SHAPE_PATTERNS)
            ]
        )
        return cell.withField("shape", shape).withField("word", xxhash64(lower(text)))

    return transform(
        cells,
        lambda cell: let(tidy(cell["value"]), lambda text: add_features(cell, text)),
    )


def sum_by_shape(weight: Column) -> Column:
    """Aggregate `weight` into an array with one sum per `shape`."""
    return array(
        *[
            total(when(col("shape") == shape, weight))
            for shape in range(len(_SHAPE_PATTERNS))
        ]
    )


def fit_field_model(rows_df: DataFrame) -> FieldModel:
    """Fit the model on rows whose featurized `cells` are mostly aligned with their `columns`."""

    def add_field_and_hit(cell: Column) -> Column:
        name = element_at("columns", cell["ordinal"])
        return cell.withField("field", field_name(name)).withField(
            "hit", hit_index(name)
        )

    rows_df = checkpoint(
        rows_df.select(
            "file_id", "line_no", transform("cells", add_field_and_hit).alias("cells")
        )
    )
    cells_df = rows_df.select("file_id", "line_no", inline("cells"))
    n = col("n")
    hit_index_matches = count_if(col("value") == col("hit").cast("string")).alias(
        "numbering"
    )
    value_counts_df = checkpoint(
        cells_df.groupBy("field", "shape", "word").agg(
            F.count("*").alias("n"), hit_index_matches
        )
    )
    shape_counts = value_counts_df.agg(sum_by_shape(n)).first()[0]
    fields_df = checkpoint(
        _compute_field_stats(
            value_counts_df,
            [(count + 1) / (sum(shape_counts) + 1) for count in shape_counts],
        )
    )

    field_values_df = value_counts_df.join(fields_df, "field")
    is_cue = (
        col("field").startswith(HIT_FIELD)
        & (col("presence") > COMMON_FIELD_THRESHOLD)
        & (n >= _CUE_SHARE * col("uses"))
    )
    cues = [
        row.word
        for row in field_values_df.filter(is_cue).select("word").distinct().collect()
    ]
    word_shares_df = value_counts_df.groupBy("word").agg(
        (F.sum(n) / max(sum(shape_counts), 1)).alias("share")
    )
    bonus = log1p(
        n / col("uses") / col("share") / exp(col("shape_lifts")[col("shape")])
    )
    words_df = field_values_df.join(word_shares_df, "word").select(
        "word", "field", bonus.alias("bonus")
    )
    fields_df = fields_df.join(_compute_transitions(rows_df), "field", "left").join(
        _select_cues(cells_df, cues), "field", "left"
    )
    return FieldModel(checkpoint(fields_df), words_df, cues)


def _compute_field_stats(
    value_counts_df: DataFrame, shape_priors: list[float]
) -> DataFrame:
    n, field_count = col("n"), col("uses")
    fields_df = value_counts_df.groupBy(
        "field", col("field").startswith(HIT_FIELD).alias("in_hit")
    ).agg(
        F.sum(n).alias("uses"),
        sum_by_shape(n).alias("by_shape"),
        # Estimate the probability of an unseen value from the number of values seen once (Good-Turing).
        greatest((count_if(n == 1) + 0.5) / (F.sum(n) + 0.5), lit(_MIN_NOVELTY)).alias(
            "novelty"
        ),
        (F.sum("numbering") >= _CUE_RELIABILITY * F.sum(n)).alias("numbers_hits"),
    )

    def compute_lift(count: Column, prior: Column) -> Column:
        return log(
            col("novelty") * count / field_count / prior + math.exp(DAMAGED_LOG_PROB)
        )

    rare_bits = [
        (col("by_shape")[i] < _RARE_SHAPE_SHARE * field_count).cast("int") * 2**i
        for i in range(len(_SHAPE_PATTERNS))
    ]
    return fields_df.join(
        fields_df.groupBy("in_hit").agg(F.max(field_count).alias("most")), "in_hit"
    ).select(
        "field",
        "uses",
        "numbers_hits",
        (field_count / col("most")).alias("presence"),
        zip_with("by_shape", lit(shape_priors), compute_lift).alias("shape_lifts"),
        sum(rare_bits).alias("odd_shapes"),
    )


def _compute_transitions(rows_df: DataFrame) -> DataFrame:
    transitions = transform(
        "cells", lambda cell, i: struct(cell["field"], get("cells", i + 1)["field"])
    )
    counts_df = (
        rows_df.select(inline(transitions).alias("field", "next"))
        .dropna()
        .groupBy("field", "next")
        .count()
    )
    successor_counts = map_from_entries(collect_list(struct("next", "count")))
    return counts_df.groupBy("field").agg(successor_counts.alias("followers"))


def _select_cues(cells_df: DataFrame, cues: list[int]) -> DataFrame:
    """For each field, select the rarest cue word that occurs in nearly all of its hits."""
    cue_words = collect_set(when(col("word").isin(cues), col("word"))).alias("words")
    cells_by_hit = cells_df.filter(isnotnull("hit")).groupBy(
        "file_id", "line_no", "hit"
    )
    # Append null as a wildcard field and word to get the marginal counts.
    counts_df = checkpoint(
        cells_by_hit.agg(collect_set("field").alias("fields"), cue_words)
        .select(explode(array_append("fields", None)).alias("field"), "words")
        .select("field", explode(array_append("words", None)).alias("cue"))
        .groupBy("field", "cue")
        .count()
    )
    field_totals_df = counts_df.filter(isnull("cue")).select(
        "field", col("count").alias("of_field")
    )
    cue_totals_df = counts_df.filter(isnull("field")).select(
        "cue", col("count").alias("of_cue")
    )
    best_cue = F.max(
        struct((col("count") / col("of_cue")).alias("cue_presence"), "cue")
    ).alias("best")
    reliable_cues_df = counts_df.join(field_totals_df, "field").filter(
        col("count") >= _CUE_RELIABILITY * col("of_field")
    )
    return (
        reliable_cues_df.join(cue_totals_df, "cue")
        .groupBy("field")
        .agg(best_cue)
        .select("field", "best.*")
    )
