"""Helpers for writing test tables, reading outputs and comparing rows."""

import csv
import math
from contextlib import contextmanager
from functools import cache
from itertools import takewhile
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.odd_rows import LINES_SCHEMA, SCHEMAS

# Force small tables through the large-scale code paths: many blocks and partitions, and no broadcast joins.
# The time zone has a DST gap, to verify that results do not depend on the session time zone.
LARGE_SCALE_SETTINGS = {
    "spark.visitloom.blockRows": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the context."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm

    def iter_stages():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages_newest_first = sc.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return iter(
            jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages_newest_first)
        )

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    new_stages = []
    yield new_stages
    new_stages += takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages()
    )


def to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def create_lines_df(spark, *files):
    rows = [
        (i, n, line)
        for i, content in enumerate(files)
        for n, line in enumerate(content.split(b"\n"), 1)
    ]
    return frame(spark, rows, LINES_SCHEMA)


def write_tables(folder, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


@cache
def load_tables(folder):
    """Load each table as a list of dicts. The `columns` attribute holds each table's column types."""
    tables = {name: pq.read_table(Path(folder, f"{name}.parquet")) for name in SCHEMAS}
    columns = {
        name: {field.name: str(field.type) for field in table.schema}
        for name, table in tables.items()
    }
    return SimpleNamespace(
        columns=columns, **{name: table.to_pylist() for name, table in tables.items()}
    )


def collect_rows(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets (ignoring order), with a tolerance for floats."""

    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return type(a) is type(b) and a == b

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"got {got!r:.600}, wanted {want!r:.600}"
    assert len(actual) == len(expected)


def parts(folder):
    """Recursively list the part files under a folder, sorted by path."""
    return sorted(filter(Path.is_file, Path(folder).rglob("part-*")))


def read_csv_parts(folder, encoding="utf-8"):
    """Read a folder's CSV part files with Python's strict CSV reader and return their shared header and all records."""
    csv.field_size_limit(2**30)
    headers, records = set(), []
    for path in parts(folder):
        with path.open(encoding=encoding, newline="") as stream:
            header, *rows = csv.reader(stream, strict=True)
        headers.add(tuple(header))
        records += [dict(zip(header, row, strict=True)) for row in rows]
    (header,) = headers
    return list(header), records


def read_text_parts(folder):
    return b"".join(path.read_bytes() for path in parts(folder)).decode()
