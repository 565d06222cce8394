"""Read the input tables from ``<source>/<name>.parquet`` with explicit schemas.

Every reader converts NaN and infinite measurements to null, so downstream steps handle only one kind of missing value.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from wristwise.functions.numbers import finite_or_null
from wristwise.functions.times import parse_timestamp

_READING_SCHEMA_TEMPLATE = "reading_id bigint, wearer_id bigint, ts timestamp_ntz, {}, received_at timestamp_ntz"
_DAY_SCHEMA = "wearer_id bigint, record_date date, heart_rate double, steps double, sleep_hours double"
_UPLOAD_SCHEMA = "upload_id bigint, wearer_id bigint, file_name string, uploaded_at timestamp_ntz, content string"

SCHEMAS = {
    "heart_rate_readings": _READING_SCHEMA_TEMPLATE.format("heart_rate double"),
    "step_readings": _READING_SCHEMA_TEMPLATE.format("step_count bigint"),
    "sleep_readings": _READING_SCHEMA_TEMPLATE.format(
        "sleep_stage string, duration_minutes double"
    ),
    "mixed_readings": (
        "reading_id bigint, wearer_id bigint, ts_text string, heart_rate double, step_count bigint, "
        "sleep_stage string, duration_minutes double, skin_temp double, note string"
    ),
    "daily_metrics": f"record_id bigint, {_DAY_SCHEMA}",
    "daily_revisions": f"revision_id bigint, {_DAY_SCHEMA}, received_at timestamp_ntz",
    "tracker_uploads": _UPLOAD_SCHEMA,
    "daily_uploads": _UPLOAD_SCHEMA,
    "wearer_settings": (
        "wearer_id bigint, hr_min int, hr_max int, sustained_rows int, "
        "target_frequency string, fill_method string"
    ),
    "metric_rules": (
        "data_type string, metric_name string, valid_min double, valid_max double, "
        "min_threshold double, max_threshold double, sustained_rows int"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}

_MEASUREMENT_COLUMNS = (
    "heart_rate",
    "duration_minutes",
    "skin_temp",
    "steps",
    "sleep_hours",
    "value",
)

# Device feed table and value column for each data type.
FEED_TABLES = {
    "heart_rate": "heart_rate_readings",
    "steps": "step_readings",
    "sleep": "sleep_readings",
}
VALUE_COLUMNS = {
    "heart_rate": "heart_rate",
    "steps": "step_count",
    "sleep": "duration_minutes",
}
DATA_TYPES = tuple(FEED_TABLES)

MIXED_VALUE_COLUMNS = (
    "heart_rate",
    "step_count",
    "sleep_stage",
    "duration_minutes",
    "skin_temp",
    "note",
)


def _nullify_non_finite_measurements(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name in df.columns
            if name in _MEASUREMENT_COLUMNS
        }
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return _nullify_non_finite_measurements(
        spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
    )


def require_columns(spark: SparkSession, source: str, name: str) -> None:
    """Raise ``ValueError`` if the table is missing a schema column, which would otherwise be read as all nulls."""
    actual_cols = spark.read.parquet(f"{source}/{name}.parquet").columns
    missing_cols = [
        column
        for column in StructType.fromDDL(SCHEMAS[name]).names
        if column not in actual_cols
    ]
    if missing_cols:
        raise ValueError(
            f"Table {name} lacks the required columns {', '.join(missing_cols)}"
        )


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob also matches a single-file table.
    return _nullify_non_finite_measurements(
        reader.parquet(f"{source}/{{{name}}}.parquet")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_feeds(
    spark: SparkSession, source: str, data_types: Iterable[str] = DATA_TYPES
) -> DataFrame:
    """Read the device feeds into one long-format table, adding ``data_type`` and ``value``. Duplicates are kept."""
    return union_by_name(
        _to_long_format(read_table(spark, source, FEED_TABLES[data_type]), data_type)
        for data_type in data_types
    )


def stream_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Stream the same rows as ``read_feeds``. Each micro-batch reads all new files, keeping the feeds in sync."""
    return union_by_name(
        _to_long_format(stream_table(spark, source, table), data_type)
        for data_type, table in FEED_TABLES.items()
    )


def _to_long_format(feed_df: DataFrame, data_type: str) -> DataFrame:
    return feed_df.withColumns(
        {
            "data_type": lit(data_type),
            "value": col(VALUE_COLUMNS[data_type]).cast("double"),
        }
    )


def deduplicate_readings(readings_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``reading_id``, ``wearer_id`` and the given columns, dropping duplicate deliveries."""
    return readings_df.select("reading_id", "wearer_id", *columns).distinct()


def read_mixed(spark: SparkSession, source: str) -> DataFrame:
    """Read the mixed-metric exports, parsing ``ts`` from ``ts_text``."""
    return read_table(spark, source, "mixed_readings").withColumn(
        "ts", parse_timestamp(col("ts_text"))
    )


def read_rules(spark: SparkSession, source: str) -> DataFrame:
    """Read the rules for known data types with a broadcast hint. The key is unique, so there are at most three rows."""
    return broadcast(
        read_table(spark, source, "metric_rules").where(
            col("data_type").isin(*DATA_TYPES)
        )
    )
