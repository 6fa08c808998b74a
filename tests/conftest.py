"""Fixtures for the shared Spark session and the datasets that the queries are tested against."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from tests import odd_rows
from tests.catalog import QUERIES
from tests.support import LARGE_SCALE_SETTINGS, settings, write_tables
from visitloom.session import BLOCK_ROWS_SETTING, build_session


def get_tables_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="odd_rows,sf0.01",
        help="what to check the queries on: odd_rows, no_rows or folders in TEST_DATA_DIR, separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("--tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd_rows"), odd_rows.build_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no_rows"), {})


@pytest.fixture(scope="session")
def shop_dir():
    return get_tables_dir("sf0.01")


@pytest.fixture
def large_scale(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def small_blocks(spark):
    with settings(spark, {BLOCK_ROWS_SETTING: "16"}):
        yield 16


@pytest.fixture
def data_dir(request):
    if request.param == "odd_rows":
        request.getfixturevalue("large_scale")
        return request.getfixturevalue("odd_dir")
    if request.param == "no_rows":
        return request.getfixturevalue("empty_dir")
    return get_tables_dir(request.param)


@pytest.fixture(scope="session")
def results_on(request, spark):
    """Run the selected queries once per dataset, concurrently, since each is too small to use all cores."""
    names = sorted(
        {
            item.callspec.params["name"]
            for item in request.session.items
            if "result" in item.fixturenames
        }
    )

    def run_query(name, tables_dir):
        return QUERIES[name](spark, tables_dir).toArrow()

    @cache
    def run_queries(tables_dir):
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(run_query, name, tables_dir) for name in names}

    return run_queries


@pytest.fixture
def result(results_on, data_dir, name):
    """Return the named query's result as an Arrow table."""
    return results_on(data_dir)[name].result()
