"""Completeness and range checks for the raw series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, when

from wristwise.functions.numbers import percent
from wristwise.functions.times import hours_between
from wristwise.operators.cleaning import null_cells
from wristwise.plans.inputs import READING_ORDER, SERIES_KEY
from wristwise.sources.tables import deduplicate_readings, read_feeds, read_rules


def count_null_cells(value_col: str) -> Column:
    """Count the nulls in a reading's timestamp, value and, for sleep readings, sleep stage."""
    return null_cells(["ts", value_col]) + when(
        col("data_type") == "sleep", null_cells(["sleep_stage"])
    ).otherwise(0)


def compute_completeness(readings_df: DataFrame, value_col: str) -> DataFrame:
    """Compute each series' row count, null count, percentage of non-null cells and time span in hours."""
    n_cells = count("*") * when(col("data_type") == "sleep", 3).otherwise(2)
    n_null = F.sum(count_null_cells(value_col))
    return readings_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_rows"),
        n_null.alias("null_cells"),
        percent(n_cells - n_null, n_cells).alias("quality_pct"),
        hours_between(F.min("ts"), F.max("ts")).alias("span_hours"),
    )


def quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the row count, completeness and time span of each raw series."""
    readings_df = deduplicate_readings(
        read_feeds(spark, source), "data_type", "ts", "value", "sleep_stage"
    )
    return compute_completeness(readings_df, "value")


def range_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw values in each series that fall outside the valid range for their data type."""
    value = col("value")
    n_below = count_if(value < col("valid_min"))
    n_above = count_if(value > col("valid_max"))
    return (
        deduplicate_readings(
            read_feeds(spark, source).where(value.isNotNull()), "data_type", "value"
        )
        .join(read_rules(spark, source), "data_type")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_values"),
            n_below.alias("n_below"),
            n_above.alias("n_above"),
            percent(n_below + n_above, count("*")).alias("violation_pct"),
        )
    )


def preview_first_readings(
    spark: SparkSession, source: str, n_rows: int = 10
) -> DataFrame:
    """Return the first ``n_rows`` readings of each series, along with its total row count."""
    readings_df = deduplicate_readings(
        read_feeds(spark, source).dropna(subset="ts"), "data_type", "ts", "value"
    )
    totals_df = readings_df.groupBy(*SERIES_KEY).agg(count("*").alias("total_rows"))
    # Spark pushes the row limit below this window's shuffle, so long series stay cheap.
    ranked_df = readings_df.withColumn(
        "row_no",
        row_number().over(Window.partitionBy(*SERIES_KEY).orderBy(*READING_ORDER)),
    )
    preview_df = ranked_df.where(col("row_no") <= n_rows).join(
        totals_df, list(SERIES_KEY)
    )
    return preview_df.select(
        *SERIES_KEY,
        "row_no",
        "reading_id",
        "ts",
        col("value").alias("metric_value"),
        "total_rows",
    )
