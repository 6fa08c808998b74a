"""Tests that every exact query matches its brute-force reference implementation."""

import pytest

from tests.catalog import BRUTE_FORCE, QUERIES
from tests.support import assert_same_rows, load_tables, collect_rows

# Output sizes depend on the part file count, and keys on load history. Both are checked against written files instead.
IMPLEMENTATION_DEFINED_COLUMNS = (
    "output_bytes",
    "source_key",
    "device_key",
    "place_key",
)


@pytest.mark.parametrize("name", sorted(BRUTE_FORCE))
def test_query_matches_brute_force(result, data_dir, name):
    result = result.select(
        [
            column
            for column in result.column_names
            if column not in IMPLEMENTATION_DEFINED_COLUMNS
        ]
    )
    assert_same_rows(collect_rows(result), BRUTE_FORCE[name](load_tables(data_dir)))


def test_only_estimates_and_models_lack_a_brute_force_version():
    without_brute_force = {
        name
        for name in QUERIES
        if name not in BRUTE_FORCE and not name.startswith("approx_")
    }
    repair_queries = {"realign_shifted_rows", "realign_appended_chunks"}
    assert without_brute_force == {
        "learn_purchase_propensity",
        "learn_visit_segments",
        *repair_queries,
    }
