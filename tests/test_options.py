"""Test operators with custom schemas and non-default options."""

import pytest

from tests.support import frame, create_lines_df
from visitloom.functions.csv_text import STANDARD
from visitloom.operators.cleaning import clean_table
from visitloom.operators.expansion import ExpansionOptions, expand, to_wide
from visitloom.operators.record_expansion import find_nested_columns
from visitloom.sources.csv_files import CsvFiles
from visitloom.sources.tables import read_table


def test_expands_custom_nested_columns_and_overwrites_existing_hit_count(spark):
    df = frame(
        spark,
        [(999, "{'a.b': 1}", "[{}, {}]")],
        "hits_count bigint, extra string, hits string",
    )
    wide_df = to_wide(
        expand(df, ["extra", "hits"], ExpansionOptions(hit_limit=1)),
        ["extra_a.b", "absent"],
    )
    assert wide_df.first().asDict() == {
        "hits_count": 2,
        "route": "outlier",
        "extra_a.b": "1",
        "absent": None,
    }


@pytest.mark.parametrize(
    ("share", "nested"),
    [(None, ["rarely"]), (0.5, ["mostly"]), (0.3, ["mostly", "rarely"])],
)
def test_detects_nested_columns_by_first_record_or_threshold(spark, share, nested):
    records_df = CsvFiles(
        create_lines_df(spark, b"mostly,rarely,never\n,[],\n{},x,\n[],y,"), STANDARD
    ).records()
    detected = find_nested_columns(records_df, ExpansionOptions(nested_share=share))
    assert sorted(detected.frame.first().nested) == nested


@pytest.mark.parametrize(
    "options", [{"hit_limit": -1}, {"index_base": 2}, {"nested_share": 0}]
)
def test_rejects_invalid_expansion_options(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        ExpansionOptions(**options)


def test_cardinality_threshold_counts_distinct_value_in_last_row(spark):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "'V' || id % 19 AS few", "if(id = 4999, 'W', few) AS many"
    )
    assert clean_table(df).first() == ("v0", "V0")


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned_df = clean_table(read_table(spark, odd_dir, "flat_visits"))
    assert clean_table(cleaned_df).exceptAll(cleaned_df).isEmpty()
