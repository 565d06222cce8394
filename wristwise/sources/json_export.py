"""Read single-document JSON exports of any size, validating each record entirely in the JVM.

Nearly all parts of a file are *array elements*: an object followed by a comma. These are parsed in place. The remaining
parts form the file's *envelope*, a small document with the same structure once each run of array elements is replaced
by a placeholder object holding its part range. Parsing the envelope both validates the structure and identifies the
range that contains the records, regardless of any other fields before or after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    format_string,
    get,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    map_contains_key,
    map_entries,
    max_by,
    min_by,
    octet_length,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from wristwise.functions.numbers import null_to_false, alias_columns
from wristwise.operators.joins import lookup
from wristwise.session import materialize
from wristwise.sources.bulk_json import (
    RECORD_SCHEMA,
    parse_json_strict,
    parse_readings,
    parse_documents,
)
from wristwise.sources.json_parts import BLANK_PATTERN, read_parts

MAX_RECORD_BYTES = 2**22

ARRAY_ELEMENT_END_PATTERN = r'\}[^\[\]{}"]*+\z'
TRAILING_COMMA_PATTERN = r"(?s)^(.*),[ \t\r\n]*+\z"

# Sentinel record that replaces a corrupt final part, and its only key.
FILLER, FILLER_KEY = r'{"\u0000":0}', "\0"


def read_json_export(
    spark: SparkSession,
    path: str,
    data_type: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    number_type: str = "int",
) -> DataFrame:
    """Read the ``.json`` files under ``path`` into the same schema as ``read_json_logs``. Blank files yield no rows.

    An individual record is ``malformed`` if it is not valid UTF-8 JSON, is missing its comma or exceeds
    ``max_record_bytes``. If a file is truncated or has unbalanced quotes or brackets, the records before that point
    are loaded and the rest is malformed. The entire file is malformed if its envelope has an unexpected structure or
    exceeds ``max_record_bytes``. Malformed text is preserved in full, across several rows if it is long.
    Set ``number_type`` to long for files with more than 2,147,483,647 records.
    """
    if max_record_bytes < 1:
        raise ValueError("A record has at least one byte")
    text = col("text")
    part_no = col("part_no")
    oversized = col("oversized")
    is_array_element = (
        (part_no > 0)
        & (part_no < col("last_no"))
        & (oversized | text.rlike(ARRAY_ELEMENT_END_PATTERN))
    )
    parts_df = read_parts(spark, path, max_record_bytes).where(
        (col("last_no") > 0) | ~text.rlike(BLANK_PATTERN)
    )
    envelopes_df = materialize(
        _validate_envelopes(parts_df.where(~is_array_element), max_record_bytes)
    )

    is_record = null_to_false(part_no.between(col("first"), col("last")))
    is_corrupt = isnull("ends_well") | (~col("ends_well") & (part_no == col("last_no")))
    record = when(
        is_record & ~oversized & is_valid_utf8(text),
        parse_json_strict(_extract_before_trailing_comma(text), RECORD_SCHEMA),
    )
    parsed_df = lookup(
        parts_df,
        envelopes_df.select("path", "first", "last", "ends_well"),
        ["path"],
        "left",
    )
    parsed_df = parsed_df.where(is_record | is_corrupt).select(
        "*", explode(array(record)).alias("record")
    )
    record_hash = xxhash64(map_entries("record"))
    part_cols = {
        "index": when(is_record, part_no - col("first")),
        "document": when(
            isnull("record"), xxhash64(part_no, when(~oversized, text))
        ).otherwise(record_hash),
        "raw_line": when(isnull("record"), make_valid_utf8(text)),
    }
    envelope_cols = {
        "index": coalesce(col("last") - col("first") + 1, lit(0)),
        "document": record_hash,
        "raw_line": lit(None),
    }
    common_cols = "path", "source_file", "record"
    records_df = parsed_df.select(*common_cols, *alias_columns(part_cols))
    records_df = records_df.union(
        envelopes_df.dropna(subset="record").select(
            *common_cols, *alias_columns(envelope_cols)
        )
    )
    return parse_readings(records_df, data_type, number_type)


def _extract_before_trailing_comma(text: Column) -> Column:
    return regexp_extract(text, TRAILING_COMMA_PATTERN, 1)


def _validate_envelopes(envelope_parts_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per file whose envelope parses, either as is (``ends_well``) or with its last part replaced.

    ``first`` and ``last`` bound the array element parts that contain records. The final record has no trailing comma,
    so it falls outside that range and is returned as ``record``.
    """
    part_no = col("part_no")
    text = when(col("oversized"), "?").otherwise(col("text")).alias("text")
    envelope_parts_df = materialize(
        envelope_parts_df.select("path", "source_file", part_no, text).distinct()
    )
    size = octet_length("text")
    sizes_df = envelope_parts_df.groupBy("path").agg(
        (F.sum(size) - max_by(size, part_no)).alias("before_last")
    )
    within_limit_df = lookup(
        envelope_parts_df, sizes_df.where(col("before_last") <= max_bytes), ["path"]
    )
    files = within_limit_df.groupBy("path", "source_file")
    files = files.agg(sort_array(collect_list(struct(part_no, "text"))).alias("parts"))

    def build_envelope(last_text: Column) -> Column:
        def prepend_range_placeholder(part: Column, index: Column) -> Column:
            first = get("parts", index - 1)["part_no"] + 1
            last = part["part_no"] - 1
            placeholder = when(
                first <= last, format_string('{"first":%d,"last":%d},', first, last)
            )
            return concat_ws(
                "",
                placeholder,
                when(index < F.size("parts") - 1, part["text"]).otherwise(last_text),
            )

        return array_join(transform("parts", prepend_range_placeholder), "")

    is_array = col("parts")[0]["text"].rlike(r"^\s*+\[")
    endings = element_at("parts", -1)["text"], when(is_array, FILLER + "]").otherwise(
        FILLER + "]}"
    )
    candidates_df = files.select(
        "path",
        "source_file",
        posexplode(array(*map(build_envelope, endings))).alias("mended", "frame"),
    )
    valid_by_file = (
        parse_documents(candidates_df, col("frame"))
        .dropna(subset="records")
        .groupBy("path", "source_file")
    )
    envelopes_df = valid_by_file.agg(
        min_by("records", "mended").alias("records"),
        (F.min("mended") == 0).alias("ends_well"),
    )
    part_range = try_element_at("records", lit(-2))
    last_record = try_element_at("records", lit(-1))
    record = when(
        col("ends_well") | ~map_contains_key(last_record, FILLER_KEY), last_record
    )
    bounds = {name: part_range[name].try_cast("long") for name in ("first", "last")}
    return envelopes_df.select(
        "path",
        "source_file",
        "ends_well",
        *alias_columns(bounds),
        record.alias("record"),
    )
