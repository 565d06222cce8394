"""Queries that validate and clean the feeds and the mixed-metric exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, trim, when

from wristwise.functions.numbers import null_to_false
from wristwise.operators.cleaning import clean, null_cells, validate, validation_counts
from wristwise.plans.inputs import (
    READING_COLUMNS,
    WEARER_KEY,
    read_heart_rate_series,
    build_time_series,
    wearer_series,
)
from wristwise.session import materialize
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import (
    MIXED_VALUE_COLUMNS,
    deduplicate_readings,
    read_mixed,
    union_by_name,
)

MIXED_OUTLIER_COLUMNS = (
    "heart_rate_outlier",
    "step_count_outlier",
    "duration_minutes_outlier",
    "skin_temp_outlier",
)


def _parse_status() -> Column:
    return (
        when(col("ts").isNotNull(), "parsed")
        .when(trim("ts_text") != "", "invalid")
        .otherwise("missing")
    )


def parse_timestamps(spark: SparkSession, source: str) -> DataFrame:
    """Parse each exported reading's timestamp as UTC and mark it as parsed, invalid or missing."""
    parsed = read_mixed(spark, source).withColumn("parse_status", _parse_status())
    return deduplicate_readings(parsed, "ts", "parse_status")


def clean_heart_rate(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing heart rates with a limited forward fill followed by interpolation, and flag outliers."""
    series = read_heart_rate_series(spark, source).with_columns(
        was_filled=col("heart_rate").isNull()
    )
    cleaned = clean(series, ["heart_rate"]).rows
    return cleaned.select(
        *READING_COLUMNS,
        "heart_rate",
        "was_filled",
        col("heart_rate_outlier").alias("is_outlier"),
    )


def clean_steps(spark: SparkSession, source: str) -> DataFrame:
    """Clip negative step counts, impute missing values as for heart rates, and flag outliers."""
    steps = col("step_count")
    series = wearer_series(spark, source, "steps")
    cleaned = clean(
        series.with_columns(
            was_clipped=null_to_false(steps < 0), was_filled=steps.isNull()
        ),
        ["step_count"],
    ).rows
    return cleaned.select(
        *READING_COLUMNS,
        steps,
        "was_clipped",
        "was_filled",
        col("step_count_outlier").alias("is_outlier"),
    )


def clean_sleep(spark: SparkSession, source: str) -> DataFrame:
    """Clip and median-impute sleep durations, forward-fill sleep stages, and flag outliers."""
    columns = ["sleep_stage", "duration_minutes"]
    cleaned = clean(wearer_series(spark, source, "sleep"), columns).rows
    return cleaned.select(
        *READING_COLUMNS, *columns, col("duration_minutes_outlier").alias("is_outlier")
    )


def validate_mixed_readings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run all validation steps on the mixed-metric exports.

    Writes valid rows to ``readings``. Rows with no parseable timestamp or no values go to ``quarantine`` with a reason.
    """
    out = JobOutput(spark, output, "validate_mixed_readings")
    raw = read_mixed(spark, source)
    validated = validate(build_time_series(raw), MIXED_VALUE_COLUMNS).rows
    validated = materialize(
        validated.select(
            *READING_COLUMNS, *MIXED_VALUE_COLUMNS, *MIXED_OUTLIER_COLUMNS, "has_value"
        )
    )

    null_ts_rows = raw.where(col("ts").isNull()).withColumn(
        "reason", concat(_parse_status(), lit("_timestamp"))
    )
    no_value_rows = validated.where(~col("has_value")).select(
        *READING_COLUMNS, lit("no_values").alias("reason")
    )
    tables = {
        "readings": validated.where("has_value").drop("has_value"),
        "quarantine": union_by_name([null_ts_rows.distinct(), no_value_rows]),
    }
    return out.write_all(tables)["readings"]


def validation_report(spark: SparkSession, source: str) -> DataFrame:
    """Report data quality issues and retained row counts per wearer for the mixed-metric exports."""
    raw = read_mixed(spark, source)
    cleaned = clean(build_time_series(raw), MIXED_VALUE_COLUMNS).rows
    profiled = raw.withColumn("missing", null_cells(["ts", *MIXED_VALUE_COLUMNS]))
    profiled = deduplicate_readings(
        profiled, "ts", "step_count", "duration_minutes", "missing"
    )
    return validation_counts(profiled, cleaned, WEARER_KEY, col("missing"))
