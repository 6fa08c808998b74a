"""Registry of all public queries, with their brute-force and SQL implementations where available."""

from tests.brute_force import files, flat, visits
from visitloom.catalog import find_queries
from visitloom.queries import (
    cleaning_sql,
    dashboard_sql,
    expanding_sql,
    hits_sql,
    profiles_sql,
    streams_sql,
    structure_sql,
)


def _collect_by_query_name(*modules):
    return {
        name.lower(): item
        for module in modules
        for name, item in vars(module).items()
        if name.lower() in QUERIES
    }


QUERIES = find_queries()
BRUTE_FORCE = _collect_by_query_name(files, flat, visits)
SQL = _collect_by_query_name(
    cleaning_sql,
    dashboard_sql,
    expanding_sql,
    hits_sql,
    profiles_sql,
    streams_sql,
    structure_sql,
)
