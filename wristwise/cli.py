"""Command-line interface: one subcommand per query or job, with options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wristwise.catalog import discover_jobs
from wristwise.session import build_session
from wristwise.sources.store import FORMAT_OPTIONS, Table
from wristwise.sources.uploads import read_upload_folder

OPTION_TYPES = {"int": int, "float": float, "str": str}


def show_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table written by a job."""
    return Table(spark, table).read()


def pack_uploads(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the CSV and JSON files under <folder>/wearer_id=<id>/ into a new uploads table at <target>."""
    read_upload_folder(spark, folder).write.parquet(target)
    return spark.read.parquet(target).drop("content")


def _add_command(
    subparsers: argparse.Action, function: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(function).replace("``", "")
    subparser = subparsers.add_parser(
        function.__name__,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        arg_type = OPTION_TYPES.get(
            parameter.annotation.removesuffix(" | None"), json.loads
        )
        if parameter.default is parameter.empty:
            subparser.add_argument(name, type=arg_type)
        else:
            option = "--" + name.replace("_", "-")
            subparser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--save",
        metavar="TABLE",
        help="store the returned rows as a table at this path",
    )
    subparser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="the file format for --save",
    )
    subparser.set_defaults(function=function)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wristwise", description="Run a query or job and show its first rows."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in (*discover_jobs().values(), show_table, pack_uploads):
        _add_command(subparsers, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function, save_path, file_format = (
        options.pop(name) for name in ("function", "save", "format")
    )
    spark = SparkSession.getActiveSession() or build_session()
    df = function(spark, **options)
    if save_path:
        df = Table(spark, save_path, file_format=file_format).replace(df)
    df.show(truncate=40)
