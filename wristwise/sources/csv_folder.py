"""Recursive reader for CSV exports of any number and size, with per-file headers and per-record validation.

Headers are parsed into a lookup table of column indexes per file. A single query plan therefore reads all files
regardless of their layouts, without passing any lines through Python or the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    get,
    is_valid_utf8,
    isnull,
    lit,
    size,
    transform,
    when,
)

from wristwise.functions.headers import standard_name
from wristwise.functions.numbers import alias_columns
from wristwise.operators.joins import lookup
from wristwise.session import with_columns_evaluated_once
from wristwise.sources.bulk_csv import REQUIRED_COLUMNS, VALUE_PARSERS, validate_records
from wristwise.sources.csv_records import (
    unquote_cell,
    merge_multiline_records,
    read_numbered_lines,
    split_cells,
    strip_line_ending,
)
from wristwise.sources.files import MALFORMED

MAX_RECORD_LINES = 10_000
STANDARD_COLUMNS = (*REQUIRED_COLUMNS, *VALUE_PARSERS)


def read_csv_folder(
    spark: SparkSession, path: str, max_record_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Read all ``.csv`` files under ``path`` like ``read_csv_export``, adding each record's starting ``line_no``.

    Line breaks in quoted cells are preserved. A header with missing or duplicate columns does not fail the read:
    every record in that file, including the first line, gets the status ``bad_header``.
    """
    lines_df = read_numbered_lines(spark, path)
    text = col("text")
    cells = col("cells")
    records_df = lookup(
        merge_multiline_records(lines_df, max_record_lines).where(text != ""),
        _parse_headers(lines_df),
        ["path"],
        "left",
    )
    records_df = with_columns_evaluated_once(
        records_df.where(~text.eqNullSafe(col("header"))), cells=split_cells(text)
    )
    cell_values = {
        f"{name}_cell": unquote_cell(get(cells, col(f"{name}_at")))
        for name in STANDARD_COLUMNS
    }
    is_malformed = (
        (size(cells) > col("n_cells"))
        | (array_join(cells, ",") != text)
        | ~is_valid_utf8(text)
    )
    error_status = when(isnull("header"), "bad_header").when(is_malformed, MALFORMED)
    return validate_records(
        with_columns_evaluated_once(records_df, **cell_values),
        text,
        lambda name: col(f"{name}_cell"),
        error_status,
        ["line_no"],
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the ``header``, ``n_cells`` and column indexes (-1 if missing) for each file with a valid header."""
    non_empty_df = lines_df.where(~col("text").isin("", "\r"))
    header = strip_line_ending(col("text"))
    column_names = col("names")
    first_lines_df = lookup(
        non_empty_df,
        non_empty_df.groupBy("path").agg(F.min("line_no").alias("line_no")),
        ["path", "line_no"],
    )
    headers_df = with_columns_evaluated_once(
        first_lines_df,
        names=transform(
            split_cells(header), lambda cell: standard_name(unquote_cell(cell))
        ),
    )
    column_indexes = {
        f"{name}_at": array_position(column_names, name).cast("int") - 1
        for name in STANDARD_COLUMNS
    }
    layout = {"header": header, "n_cells": size(column_names)} | column_indexes
    return headers_df.where(_is_valid_header(column_names)).select(
        "path", *alias_columns(layout)
    )


def _is_valid_header(column_names: Column) -> Column:
    """Whether a header has the required columns and at least one value, and none of them twice."""
    known_columns = F.filter(column_names, lambda name: name.isin(*STANDARD_COLUMNS))
    has_required = size(array_except(lit(list(REQUIRED_COLUMNS)), known_columns)) == 0
    return (
        has_required
        & (size(known_columns) > len(REQUIRED_COLUMNS))
        & (array_distinct(known_columns) == known_columns)
    )
