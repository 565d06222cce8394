"""Parallel reader for a single large CSV export of many wearers' readings, with per-record validation.

Each record is one line, which makes the file splittable and stops an unclosed quote from corrupting subsequent
records. Spark's CSV parser is applied per line rather than to the file, so invalid records always retain their
raw text. Records are processed entirely in the JVM.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    replace,
    transform,
    when,
)

from wristwise.functions.headers import standard_name
from wristwise.functions.numbers import alias_columns, parse_number, parse_whole_number
from wristwise.functions.times import parse_timestamp
from wristwise.session import with_columns_evaluated_once
from wristwise.sources.files import LOADED, MALFORMED, source_file

REQUIRED_COLUMNS = ("reading_id", "wearer_id", "timestamp")

# The declared schema: a parser for each standard column. Extra columns in a file are ignored.
ID_PARSERS = {"reading_id": parse_whole_number, "wearer_id": parse_whole_number}
VALUE_PARSERS = {
    "heart_rate": parse_number,
    "step_count": parse_whole_number,
    "sleep_stage": lit,
    "duration_minutes": parse_number,
    "skin_temp": parse_number,
    "note": lit,
}

CORRUPT_RECORD_COLUMN = "_corrupt_record"
PARSER_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Matches an RFC 4180 cell, except that a quote inside an unquoted cell is treated as a literal.
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
CELL_PATTERN = f'(?:"{QUOTED_TEXT_PATTERN}"|[^",][^,]*+|)'

# The parser uses these characters as sentinels, so during parsing they are replaced by sequences no line can contain.
CHAR_PLACEHOLDERS = {"\0": "\r0", "\uffff": "\r1"}


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record with ``source_file``, IDs, ``status``, ``ts``, values and, if invalid, raw ``content``.

    The status is the first match among ``malformed`` (more cells than the header, invalid quoting or invalid
    UTF-8), ``bad_timestamp``, ``bad_id`` and ``loaded``. Only loaded records have a timestamp and values. Empty,
    missing and non-finite cells are null. Blank lines and repeated headers are skipped.
    """
    lines_df = spark.read.text(path)
    if len(lines_df.inputFiles()) != 1:
        raise ValueError(
            f"{path} must name exactly one file, since each file has a header of its own"
        )
    line = col("value")
    lines_df = lines_df.where(col("value") != "")
    first_row = lines_df.where(col("_metadata.file_block_start") == 0).first()
    header = first_row.value if first_row else ""
    column_names = _standardize_header(spark, header)

    schema = ", ".join(
        f"{field} string"
        for field in (
            *(f"cell_{i}" for i in range(len(column_names))),
            CORRUPT_RECORD_COLUMN,
        )
    )
    cells = from_csv(
        _replace_all(line, CHAR_PLACEHOLDERS.items()), schema, PARSER_OPTIONS
    )

    def get_cell(name: str) -> Column:
        text = (
            col("cells")[f"cell_{column_names.index(name)}"]
            if name in column_names
            else lit(None).cast("string")
        )
        return _replace_all(text, map(reversed, CHAR_PLACEHOLDERS.items()))

    # The parser flags any cell count mismatch, including too few cells, but is lenient about quoting.
    needs_validation = col("cells")[CORRUPT_RECORD_COLUMN].isNotNull() | line.contains(
        '"'
    )
    is_malformed = needs_validation & ~line.rlike(
        rf"^{CELL_PATTERN}(?:,{CELL_PATTERN}){{0,{len(column_names) - 1}}}+\z"
    ) | ~is_valid_utf8(line)
    records_df = with_columns_evaluated_once(
        lines_df.where(line != header).select(line, source_file().alias("source_file")),
        cells=cells,
    )
    return validate_records(records_df, line, get_cell, when(is_malformed, MALFORMED))


def validate_records(
    records_df: DataFrame,
    raw_text: Column,
    get_cell: Callable[[str], Column],
    error_status: Column,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse the standard columns and assign each record a status. A non-null ``error_status`` takes precedence."""
    is_missing_id = col("reading_id").isNull() | col("wearer_id").isNull()
    parse_status = (
        when(col("ts").isNull(), "bad_timestamp")
        .when(is_missing_id, "bad_id")
        .otherwise(LOADED)
    )
    status = coalesce(error_status, parse_status)
    ids = {name: parser(get_cell(name)) for name, parser in ID_PARSERS.items()}
    records_df = records_df.withColumns(
        ids | {"ts": parse_timestamp(get_cell("timestamp"))}
    ).withColumn("status", status)
    values = {"ts": col("ts")} | {
        name: parser(get_cell(name)) for name, parser in VALUE_PARSERS.items()
    }
    is_loaded = col("status") == LOADED
    loaded_values = alias_columns(
        {name: when(is_loaded, value) for name, value in values.items()}
    )
    content = when(~is_loaded, make_valid_utf8(raw_text)).alias("content")
    return records_df.select(
        "source_file", *passthrough_cols, *ids, "status", *loaded_values, content
    )


def _replace_all(text: Column, replacements: Iterable[Iterable[str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _standardize_header(spark: SparkSession, header: str) -> list[str]:
    """Return standardized column names. Raise on duplicate standard columns or missing required or value columns."""
    cells = lit(next(csv.reader([header]))).cast("array<string>")
    (column_names,) = (
        spark.range(1, numPartitions=1).select(transform(cells, standard_name)).first()
    )
    column_counts = Counter(
        name
        for name in column_names
        if name in REQUIRED_COLUMNS or name in VALUE_PARSERS
    )
    if duplicates := [name for name, count in column_counts.items() if count > 1]:
        raise ValueError(
            f"The header names these columns more than once: {', '.join(duplicates)}"
        )
    if missing := [name for name in REQUIRED_COLUMNS if name not in column_counts]:
        raise ValueError(f"The header lacks the required columns {', '.join(missing)}")
    if len(column_counts) == len(REQUIRED_COLUMNS):
        raise ValueError(f"The header needs at least one of {', '.join(VALUE_PARSERS)}")
    return column_names
