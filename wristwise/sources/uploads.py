"""Validate uploaded CSV and JSON files and convert their records to typed rows.

Each file is parsed once with Python's standard library into a header and string cells. Everything after that,
including routing, validation and parsing numbers and timestamps, uses Spark expressions.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    substring_index,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wristwise.functions.headers import (
    UNKNOWN_TYPE,
    data_type_of,
    required_columns,
    standard_name,
)
from wristwise.functions.health import DAILY_METRICS
from wristwise.functions.numbers import parse_number
from wristwise.functions.times import parse_timestamp
from wristwise.session import ensure_min_partitions
from wristwise.sources.tables import VALUE_COLUMNS

ACCEPTED = "accepted"
DAILY_COLUMNS = ("timestamp", *DAILY_METRICS)

# File layouts: CSV, a JSON array of records, or JSON that may also be an envelope or a single record.
CSV = "csv"
JSON_ARRAY = "json_array"
ANY_JSON = "any_json"

PARSED_FILE_SCHEMA = "struct<header: array<string>, n_records: int, _texts: array<array<string>>, _places: array<array<int>>>"
FILES_PER_BATCH = 64

ParsedFile = tuple[list[str], list]


def _parse_csv(text: str) -> ParsedFile:
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    header, *records = filter(
        None, csv.reader(io.StringIO(text, newline=""), strict=True)
    )
    if any(len(record) > len(header) for record in records):
        raise ValueError("A record is longer than the header")
    return header, records


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not valid JSON")


def _parse_json(text: str, layout: str) -> ParsedFile:
    """Parse JSON records. Trackers write bare NaN or Infinity for missing values; daily files must be strict JSON."""
    constant_handler = (lambda _: None) if layout == ANY_JSON else _reject_json_constant
    records = json.loads(
        text, parse_int=str, parse_float=str, parse_constant=constant_handler
    )
    if layout == ANY_JSON and isinstance(records, dict):
        records = records.get("data", [records])
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise ValueError("The file holds no list of records")
    return list(dict.fromkeys(name for record in records for name in record)), records


def _parse_file(content: str | None, layout: str | None) -> ParsedFile | None:
    """Return a file's header and records, or None if it cannot be parsed."""
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    if layout is None or not text.strip():
        return None
    try:
        return _parse_csv(text) if layout == CSV else _parse_json(text, layout)
    except (ValueError, csv.Error, RecursionError):
        return None


def _to_utf8_text(value: object) -> str | None:
    """Convert a JSON value to valid UTF-8 text, replacing any unpaired surrogates produced by escape sequences."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value)
    return text if text.isascii() else text.encode(errors="replace").decode()


def _split(content: str | None, layout: str | None, with_records: bool) -> tuple | None:
    """Return a file's header, record count, cell values per record and, for JSON, each cell's header index."""
    if (parsed := _parse_file(content, layout)) is None:
        return None
    header, records = parsed
    metadata = list(map(_to_utf8_text, header)), len(records)
    if not with_records or layout == CSV:
        return *metadata, records if with_records else None, None
    index_by_name = {name: index for index, name in enumerate(header)}
    cell_values = [list(map(_to_utf8_text, record.values())) for record in records]
    return (
        *metadata,
        cell_values,
        [list(map(index_by_name.get, record)) for record in records],
    )


def _with_parsed_cells(
    uploads: DataFrame, layout: Column, with_records: bool = True
) -> DataFrame:
    """Add ``layout`` and the ``PARSED_FILE_SCHEMA`` columns, which are null for files that cannot be parsed."""
    arrow_type = to_arrow_type(StructType.fromDDL(PARSED_FILE_SCHEMA))

    @arrow_udf(PARSED_FILE_SCHEMA)
    def split(contents: pa.Array, layouts: pa.Array) -> pa.Array:
        parsed_files = (
            _split(*file, with_records)
            for file in zip(contents.to_pylist(), layouts.to_pylist())
        )
        batches = iter(lambda: list(islice(parsed_files, FILES_PER_BATCH)), [])
        return pa.chunked_array(
            [pa.array(batch, arrow_type) for batch in batches], arrow_type
        ).combine_chunks()

    files_df = (
        ensure_min_partitions(uploads)
        .withColumn("layout", layout)
        .withColumn("_file", split("content", "layout"))
    )
    # Unpack with a generator to block filter pushdown, which would parse each file again.
    return files_df.select("*", inline(array("_file"))).drop("_file")


def _with_records(
    files_df: DataFrame, header_col: str, fields: Sequence[Column | str]
) -> DataFrame:
    """Replace the raw cells with ``records``: each record's values for ``fields``, looked up in ``header_col``."""

    def select_fields(cells: Column, record_index: Column) -> Column:
        header_indices = get("_places", record_index)
        field_indices = (col("_wanted")[i] for i in range(len(fields)))
        cell_indices = (
            coalesce(array_position(header_indices, index) - 1, index).cast("int")
            for index in field_indices
        )
        return array(*(get(cells, index) for index in cell_indices))

    field_indices = array(
        *((array_position(header_col, lit(name)) - 1).cast("int") for name in fields)
    )
    projected_df = files_df.withColumn(
        "_wanted", explode(array(field_indices))
    ).withColumn("records", transform("_texts", select_fields))
    return projected_df.drop("_texts", "_places", "_wanted")


def _with_validation_status(files_df: DataFrame, status: Column) -> DataFrame:
    """Add ``verdict``, keeping ``records`` only for accepted files and ``content`` only for rejected files."""
    payload_cols = {
        "records": when(is_accepted(), col("records")),
        "content": when(~is_accepted(), col("content")),
    }
    return files_df.withColumn("verdict", status).withColumns(payload_cols)


def _explode_records(accepted: DataFrame) -> DataFrame:
    exploded_df = accepted.select(
        "*", posexplode_outer("records").alias("_index", "cells")
    )
    return exploded_df.where(col("_index").isNotNull()).withColumn(
        "record_no", col("_index") + 1
    )


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED


def screen_tracker_files(
    uploads: DataFrame, with_records: bool = True, objection: Column | None = None
) -> DataFrame:
    """Validate tracker files, adding ``data_type``, ``verdict``, ``missing_names``, ``n_records`` and ``records``.

    ``objection`` is a custom rejection reason. Where not null, it becomes the ``verdict`` of an otherwise valid file.
    """
    file_name = col("file_name")
    column_names = col("names")
    missing_cols = array_except(required_columns(col("data_type")), column_names)
    status = (
        when(col("layout").isNull(), "bad_format")
        .when(col("header").isNull(), "unreadable")
        .when(col("data_type") == UNKNOWN_TYPE, "unknown_type")
        .when(
            size(array_distinct(column_names)) < size(column_names), "duplicate_columns"
        )
        .when(size(missing_cols) > 0, "missing_columns")
        .otherwise(coalesce(lit(objection), lit(ACCEPTED)))
    )
    layout = when(file_name.endswith(".csv"), CSV).when(
        file_name.endswith(".json"), ANY_JSON
    )
    files_df = _with_parsed_cells(uploads, layout, with_records)
    files_df = files_df.withColumns(
        {
            "data_type": data_type_of(file_name),
            "names": transform("header", standard_name),
        }
    )
    value_col_name = coalesce(
        *(
            when(col("data_type") == data_type, column)
            for data_type, column in VALUE_COLUMNS.items()
        )
    )
    files_df = _with_validation_status(
        _with_records(files_df, "names", ["timestamp", value_col_name, "sleep_stage"]),
        status,
    )
    return files_df.withColumn(
        "missing_names",
        when(col("verdict") == "missing_columns", array_join(missing_cols, ",")),
    )


def tracker_records(accepted: DataFrame, *carried: Column) -> DataFrame:
    """Return one typed row per record in the accepted tracker files, passing through the ``carried`` file columns."""
    data_type = col("data_type")
    cells = col("cells")
    return _explode_records(accepted).select(
        "upload_id",
        "record_no",
        "wearer_id",
        "data_type",
        parse_timestamp(cells[0]).alias("ts"),
        parse_number(cells[1]).alias("metric_value"),
        when((data_type == "sleep") & (cells[2] != ""), cells[2]).alias("sleep_stage"),
        *carried,
    )


def screen_daily_files(uploads: DataFrame) -> DataFrame:
    """Validate daily files, adding ``verdict``, ``n_records`` and ``n_columns``. One bad timestamp rejects the file."""
    header = col("header")
    has_invalid_timestamp = exists(
        "records", lambda cells: (cells[0] != "") & parse_timestamp(cells[0]).isNull()
    )
    status = (
        when(header.isNull(), "unreadable")
        .when(
            size(array_except(lit(list(DAILY_COLUMNS)), header)) > 0, "missing_columns"
        )
        .when(has_invalid_timestamp, "bad_timestamp")
        .otherwise(ACCEPTED)
    )
    files_df = _with_parsed_cells(
        uploads, when(col("file_name").endswith(".csv"), CSV).otherwise(JSON_ARRAY)
    )
    files_df = _with_validation_status(
        _with_records(files_df, "header", DAILY_COLUMNS), status
    )
    return files_df.withColumn("n_columns", array_size(header))


def daily_records(accepted: DataFrame) -> DataFrame:
    """Return one typed row per record in the accepted daily files."""
    cells = col("cells")
    return _explode_records(accepted).select(
        "wearer_id",
        "record_no",
        "upload_id",
        parse_timestamp(cells[0]).alias("ts"),
        *(
            parse_number(cells[i]).alias(metric)
            for i, metric in enumerate(DAILY_METRICS, start=1)
        ),
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the rejected files with their full content and ``verdict``, so that they can be repaired."""
    return validated_df.where(~is_accepted()).drop("layout", "names", "records")


def read_upload_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read files under ``<directory>/wearer_id=<id>/`` as an uploads table. A modified file counts as a new upload."""
    modified_utc = expr(
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros(modificationTime)"
    )
    files_df = spark.read.format("binaryFile").load(directory)
    return files_df.select(
        xxhash64("path", "modificationTime").alias("upload_id"),
        col("wearer_id").cast("long"),
        substring_index("path", "/", -1).alias("file_name"),
        modified_utc.alias("uploaded_at"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    )
