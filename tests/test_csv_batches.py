"""Tests that batch processing of wide CSV matches record-by-record parsing."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.brute_force import files
from tests.support import frame, create_lines_df, collect_rows
from visitloom.functions.csv_text import (
    OWN_OUTPUT,
    all_fields,
    split_record,
    split_records,
)
from visitloom.sources.csv_files import CsvFiles

# Synthetic values and records are random sequences of these fragments.
CSV_FRAGMENTS = [
    ",",
    ",",
    '"',
    ',"',
    '",',
    "\\",
    " ",
    "a",
    "\xe9",
    "\n",
    "\r",
    "\ufeff",
]


def random_text(rng):
    return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(8)))


def test_batch_split_matches_per_record_split(spark, capsys):
    rng, text_col = random.Random(1), col("text")
    df = frame(
        spark, [(None,), *[(random_text(rng),) for _ in range(10_000)]], "text string"
    )
    split_df = df.select(
        text_col,
        split_record(text_col, OWN_OUTPUT),
        split_records(text_col, OWN_OUTPUT).alias("runs"),
    )
    for record, per_record, batched, fields in collect_rows(
        split_df.withColumn("fields", all_fields(col("runs")))
    ):
        assert batched == per_record and fields == (
            None if record is None else files.split(record, False)
        ), record
    CsvFiles(create_lines_df(spark, b"a,b\n1,2"), OWN_OUTPUT).records().explain()
    assert "ArrowEvalPython" in capsys.readouterr().out
