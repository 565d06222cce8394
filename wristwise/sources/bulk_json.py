"""Reader that parses JSON device sync logs into typed readings entirely in the JVM.

A *document* is an array of records, an object with such an array under ``data``, or a single record. In JSON Lines
each line is a document, so files of any size are splittable. Keys, numbers and timestamps are parsed as in uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    from_json,
    get,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    map_contains_key,
    map_entries,
    md5,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from wristwise.functions.headers import standard_name
from wristwise.functions.numbers import parse_number, parse_whole_number
from wristwise.functions.times import parse_timestamp
from wristwise.session import with_columns_evaluated_once
from wristwise.sources.files import LOADED, MALFORMED, source_file

LAYOUTS = ("lines", "documents")

# Read fields as strings so that a type mismatch nulls only that value instead of failing the whole document.
RECORD_SCHEMA = "map<string, string>"

CORRUPT_RECORD_COLUMN = "_corrupt_record"
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# The strings the parser produces for unquoted non-finite constants, which are treated as missing values.
NON_FINITE_LITERALS = ('"NaN"', '"Infinity"', '"-Infinity"')


def _parse_text(cell: Column) -> Column:
    return when(~cell.isin("", *NON_FINITE_LITERALS), cell)


# The declared schema: a parser for each value column, by data type.
VALUE_PARSERS = {
    "heart_rate": {"heart_rate": parse_number},
    "steps": {"step_count": parse_whole_number},
    "sleep": {"sleep_stage": _parse_text, "duration_minutes": parse_number},
}


def read_json_logs(
    spark: SparkSession,
    path: str,
    data_type: str,
    layout: str = "lines",
    record_no_type: str = "int",
) -> DataFrame:
    """Return one ``loaded`` row per record under ``path`` and one ``malformed`` row per invalid document.

    A document is malformed if it is not valid UTF-8 JSON or has an unsupported structure. Its text is kept in
    ``raw_line`` and none of its records are loaded. Blank lines are skipped. Missing and unparseable fields are null.
    ``record_no`` is the 1-based position within a document. ``record_key`` is the reading ID, falling back to a hash
    of the file path, document and position. ``record_no_type`` is either int (as for uploads) or long.
    """
    if layout not in LAYOUTS:
        raise ValueError(
            f"Unsupported layout {layout!r}; choose from {', '.join(LAYOUTS)}"
        )
    text = col("value")
    raw_df = spark.read.text(
        path, wholetext=layout == "documents", recursiveFileLookup=True
    )
    documents_df = raw_df.select(
        text,
        source_file().alias("source_file"),
        col("_metadata.file_path").alias("path"),
    )
    documents_df = parse_documents(documents_df.where(text.rlike(r"\S")), text)
    records_df = documents_df.where(isnull("records") | (size("records") > 0))
    records_df = records_df.select(
        "*", posexplode_outer("records").alias("index", "record")
    )
    return parse_readings(records_df, data_type, record_no_type)


def parse_readings(
    records_df: DataFrame, data_type: str, record_no_type: str
) -> DataFrame:
    """Parse each ``record`` with the declared schema. Rows with a null record are malformed and have a ``raw_line``."""
    record = col("record")

    def get_field(name: str) -> Column:
        matching_entries = F.filter(
            map_entries(record), lambda entry: standard_name(entry["key"]) == name
        )
        return when(map_contains_key(record, name), record[name]).otherwise(
            get(matching_entries, 0)["value"]
        )

    parsers = VALUE_PARSERS[data_type]
    records_df = with_columns_evaluated_once(
        records_df,
        **{
            name: get_field(name)
            for name in ("reading_id", "wearer_id", "timestamp", *parsers)
        },
    )
    reading_id = parse_whole_number(col("reading_id"))
    return records_df.select(
        "source_file",
        when(record.isNull(), MALFORMED).otherwise(LOADED).alias("status"),
        reading_id.alias("reading_id"),
        parse_whole_number(col("wearer_id")).alias("wearer_id"),
        parse_timestamp(col("timestamp")).alias("ts"),
        *(parser(col(name)).alias(name) for name, parser in parsers.items()),
        "raw_line",
        (col("index").cast("long") + 1).cast(record_no_type).alias("record_no"),
        coalesce(
            reading_id.cast("string"), md5(concat_ws(" ", "path", "document", "index"))
        ).alias("record_key"),
    )


def parse_documents(documents_df: DataFrame, text: Column) -> DataFrame:
    """Add a ``document`` hash and the parsed ``records``. Malformed documents get null records and a ``raw_line``."""
    body = regexp_replace(text, "^\N{BYTE ORDER MARK}?[ \t\r\n]*", "")
    root_object = col("single")
    records = col("parsed")
    parsed = (
        when(
            col("body").startswith("["),
            parse_json_strict(col("body"), f"array<{RECORD_SCHEMA}>"),
        )
        .when(
            map_contains_key(root_object, "data"),
            parse_json_strict(col("body"), f"struct<data: array<{RECORD_SCHEMA}>>")[
                "data"
            ],
        )
        .otherwise(array(root_object))
    )
    documents_df = with_columns_evaluated_once(documents_df, body=body)
    documents_df = with_columns_evaluated_once(
        documents_df,
        single=when(
            col("body").startswith("{"), parse_json_strict(col("body"), RECORD_SCHEMA)
        ),
    )
    is_valid = is_valid_utf8(text) & forall(records, lambda record: record.isNotNull())
    return with_columns_evaluated_once(
        with_columns_evaluated_once(documents_df, parsed=parsed),
        document=xxhash64(text),
        records=when(is_valid, records),
        raw_line=when(is_valid, None).otherwise(make_valid_utf8(text)),
    )


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON value matching ``schema``, or return null.

    Spark accepts partial results and ignores trailing content. Wrapping the text in an envelope object detects both.
    """
    wrapped = concat(lit('{"values":['), text, lit('],"closed":true}'))
    parsed = from_json(
        wrapped,
        f"values array<{schema}>, closed boolean, {CORRUPT_RECORD_COLUMN} string",
        PARSER_OPTIONS,
    )

    def unwrap_value(envelope: Column) -> Column:
        return when(
            envelope["closed"]
            & envelope[CORRUPT_RECORD_COLUMN].isNull()
            & (size(envelope["values"]) == 1),
            envelope["values"][0],
        )

    return transform(array(parsed), unwrap_value)[0]
