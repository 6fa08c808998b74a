"""The command line: expand, clean or do both to CSV files, or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from visitloom.catalog import find_queries
from visitloom.functions.csv_text import OWN_OUTPUT, STANDARD, TOLERANT
from visitloom.operators.cleaning import CATEGORY_LIMIT, CleaningOptions
from visitloom.operators.expansion import HIT_LIMIT, ExpansionOptions
from visitloom.plans.clean_files import Method, clean_csv
from visitloom.plans.end_to_end import clean_expansion, expand_and_clean
from visitloom.plans.expand_files import expand_files, load_records
from visitloom.session import build_session
from visitloom.sinks.tables import overwrite_table
from visitloom.sources.lines import read_lines
from visitloom.sources.tables import EXPORT_RECORD_SCHEMA, table_path
from visitloom.storage import (
    child,
    claim_output_folder,
    require_disjoint_paths,
    require_input,
)

_DIALECTS = {"tolerant": TOLERANT, "standard": STANDARD, "own": OWN_OUTPUT}
_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its summary, and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    try:
        require_input(spark, args.input)
        require_disjoint_paths(spark, args.input, args.output)
        claim_output_folder(spark, args.output)
        args.run(spark, args).show(_MAX_DISPLAY_ROWS, truncate=60)
    except (FileNotFoundError, ValueError) as error:
        print(f"visitloom: {error}", file=sys.stderr)
        return 1
    return 0


def _expand(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Step one: expand raw CSV exports into wide CSV, with outlier visits apart and a hit report."""
    return expand_files(
        read_lines(spark, args.input), args.output, _build_expansion_options(args)
    )


def _clean_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Step two: clean wide CSV files and report on them."""
    return clean_csv(
        spark,
        args.input,
        args.output,
        args.method,
        _build_cleaning_options(args),
        _DIALECTS.get(args.dialect),
    ).summary


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Both steps: from raw CSV exports to cleaned wide CSV."""
    return expand_and_clean(
        read_lines(spark, args.input),
        args.output,
        _build_expansion_options(args),
        _build_cleaning_options(args),
    ).summary


def _reclean_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Step two alone, on the output folder of step one."""
    return clean_expansion(
        spark, args.input, args.output, _build_cleaning_options(args)
    ).summary


def _load_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw CSV exports, unexpanded, into one Parquet table with a declared schema."""
    return (
        load_records(read_lines(spark, args.input), args.output, args.schema)
        .groupBy("file_id")
        .count()
    )


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store CSV files as a table of lines in a data folder, for the ready-made queries."""
    lines_df = overwrite_table(
        read_lines(spark, args.input), table_path(args.output, args.table)
    )
    return lines_df.groupBy("file_id").count()


def _query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables, and store its result."""
    query = find_queries()[args.name]
    output_kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return overwrite_table(
        query(spark, args.input, **output_kwargs), child(args.output, "result")
    )


def _build_expansion_options(args: argparse.Namespace) -> ExpansionOptions:
    return ExpansionOptions(
        args.hit_limit, args.index_base, args.strict, args.nested_share
    )


def _build_cleaning_options(args: argparse.Namespace) -> CleaningOptions:
    return CleaningOptions(args.category_limit, tuple(args.date_format))


def _build_parser() -> argparse.ArgumentParser:
    expansion_parser = argparse.ArgumentParser(add_help=False)
    expansion_parser.add_argument(
        "--hit-limit",
        type=int,
        default=HIT_LIMIT,
        help="visits with more hits are outliers",
    )
    expansion_parser.add_argument(
        "--index-base",
        type=int,
        choices=(0, 1),
        default=1,
        help="number of the first hit",
    )
    expansion_parser.add_argument(
        "--strict",
        action="store_true",
        help="read nested cells by the lossy strict rules",
    )
    expansion_parser.add_argument(
        "--nested-share",
        type=float,
        help="find nested columns by this share of all rows",
    )

    cleaning_parser = argparse.ArgumentParser(add_help=False)
    cleaning_parser.add_argument(
        "--category-limit",
        type=int,
        default=CATEGORY_LIMIT,
        help="fewer values make a category",
    )
    cleaning_parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="such as %%m/%%d/%%Y; may be repeated",
    )

    wide_csv_parser = argparse.ArgumentParser(add_help=False)
    wide_csv_parser.add_argument(
        "--method",
        type=Method,
        choices=list(Method),
        help="default: chosen for each file",
    )
    wide_csv_parser.add_argument(
        "--dialect",
        choices=_DIALECTS,
        help="default: own for what expand wrote, else tolerant",
    )

    schema_parser = argparse.ArgumentParser(add_help=False)
    schema_parser.add_argument(
        "--schema",
        default=EXPORT_RECORD_SCHEMA,
        help="such as 'visit_id bigint, hits string'",
    )

    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument(
        "table",
        choices=("export_lines", "expanded_lines"),
        help="raw exports or wide files",
    )

    query_parser = argparse.ArgumentParser(add_help=False)
    query_parser.add_argument(
        "name",
        choices=sorted(find_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )

    parser = argparse.ArgumentParser(prog="visitloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, handler, parents in (
        ("expand", _expand, [expansion_parser]),
        ("clean", _clean_command, [cleaning_parser, wide_csv_parser]),
        ("run", _run_command, [expansion_parser, cleaning_parser]),
        ("reclean", _reclean_command, [cleaning_parser]),
        ("load", _load_command, [schema_parser]),
        ("lines", _lines, [table_parser]),
        ("query", _query_command, [query_parser]),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument("input", help="file, folder or glob pattern to read")
        subparser.add_argument("output", help="folder to write into")
        subparser.set_defaults(run=handler)
    return parser
