"""Preprocessing job for the device feeds, with row count reconciliation.

The first pass counts rows, sizes the series and finds readings with null timestamps; the second cleans the rest.
Run totals are collected as observed metrics while the tables are written, so they need no extra scan and always
match the stored data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    try_divide,
    when,
)

from wristwise.functions.numbers import alias_columns, or_zero, percent
from wristwise.operators.cleaning import null_cells, validate
from wristwise.operators.groups import GROUP_ROWS
from wristwise.operators.resampling import (
    validate_fill_method,
    count_rule,
    resample_to_grid,
    grid_size,
    frequency_to_seconds,
)
from wristwise.operators.series import Series
from wristwise.plans.inputs import READING_ORDER, SERIES_KEY, build_time_series
from wristwise.plans.preprocess.tracker_files import (
    COLUMN_TO_DATA_TYPE,
    build_bin_rules,
    build_grid_report,
    value_for_data_type,
)
from wristwise.session import materialize, observe_metrics, run_concurrently
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import (
    DATA_TYPES,
    VALUE_COLUMNS,
    read_feeds,
    union_by_name,
)

ROW_COUNT_COLUMNS = (
    "rows_read",
    "repeated_rows",
    "untimed_rows",
    "dropped_rows",
    "clean_rows",
    "outliers_flagged",
)

# Maps each metric name to its totals per data type, in DATA_TYPES order.
Totals = dict[str, list[float | None]]


def preprocess_feeds_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    target_frequency: str = "15min",
    fill_method: str = "interpolate",
) -> DataFrame:
    """Clean the three feeds, resample them to a gap-filled grid, and reconcile row counts per data type.

    Each input row counts as a duplicate, missing a timestamp, dropped for having no values, or clean. Writes
    ``aligned`` (partitioned by data type), ``quarantine`` (rows with no timestamp or no values, with the reason),
    ``validation_report`` and ``alignment_report`` (both per wearer and data type), and ``run_totals``.
    """
    step = frequency_to_seconds(target_frequency)
    validate_fill_method(fill_method)
    out = JobOutput(spark, output, "preprocess_feeds_run")
    raw = read_feeds(spark, source).select(
        *SERIES_KEY,
        *READING_ORDER,
        *COLUMN_TO_DATA_TYPE,
        col("value").alias("raw_value"),
    )
    input_counts = materialize(_tally(raw, step))
    null_ts_rows = input_counts.where(col("is_untimed"))
    series_sizes = input_counts.where(~col("is_untimed"))
    series = validate(
        build_time_series(raw, SERIES_KEY, series_sizes), list(COLUMN_TO_DATA_TYPE)
    )
    with series.cached() as validated:
        cleaned = validated.where(col("has_value"))
        rules = build_bin_rules(cleaned) | {"n_readings": count_rule("ts")}
        bins = resample_to_grid(
            cleaned, step, rules, fill_method, only_kept=True
        ).rows.withColumn("metric_value", value_for_data_type())
        bins = bins.select(
            *SERIES_KEY,
            "bin_start",
            "metric_value",
            "sleep_stage",
            "is_outlier",
            "n_readings",
        )
        validation_metrics = {name: col(name) for name in ROW_COUNT_COLUMNS} | {
            "n_wearers": (col("clean_rows") > 0).cast("int")
        }
        alignment_metrics = {"hours_covered": col("hours_covered")}
        grid_totals, validation_totals, alignment_totals, _ = run_concurrently(
            spark,
            lambda: _write_with_totals(
                out,
                "aligned",
                bins,
                _grid_metrics(),
                partition_by=["data_type"],
                rebalance=False,
            ),
            lambda: _write_with_totals(
                out,
                "validation_report",
                _build_validation_report(input_counts, validated),
                validation_metrics,
            ),
            lambda: _write_with_totals(
                out,
                "alignment_report",
                build_grid_report(cleaned, target_frequency, fill_method),
                alignment_metrics,
            ),
            lambda: out.write(
                "quarantine", _build_quarantine_rows(null_ts_rows, validated)
            ),
        )
    return out.write(
        "run_totals",
        _build_run_totals(spark, grid_totals | validation_totals | alignment_totals),
    )


def _tally(raw: DataFrame, step: int) -> DataFrame:
    """Compute row counts and grid sizes per series, with a separate row for each distinct null-timestamp reading."""
    is_ts_null = col("ts").isNull()
    null_ts_keys = {
        name: when(is_ts_null, col(name))
        for name in raw.columns
        if name not in (*SERIES_KEY, "ts")
    }
    aggregates = {
        "ts": F.min("ts"),
        "rows_read": count("*"),
        GROUP_ROWS: grid_size(step),
    }
    return raw.groupBy(
        *SERIES_KEY, is_ts_null.alias("is_untimed"), *alias_columns(null_ts_keys)
    ).agg(*alias_columns(aggregates))


def _write_with_totals(
    out: JobOutput, name: str, df: DataFrame, metrics: dict[str, Column], **layout
) -> Totals:
    """Write a table and return the sum of each metric per data type, observed during the write."""
    sums = {
        metric: array(
            *(
                F.sum(when(col("data_type") == data_type, expr))
                for data_type in DATA_TYPES
            )
        )
        for metric, expr in metrics.items()
    }
    observed, get_totals = observe_metrics(df, **sums)
    out.write(name, observed, **layout)
    return {
        metric: by_type or [None] * len(DATA_TYPES)
        for metric, by_type in get_totals().items()
    }


def _grid_metrics() -> dict[str, Column]:
    """Return per-bin metrics for the run totals. A bin's cells are its start, value, outlier flag and, for sleep, stage."""
    has_stage_cell = (col("data_type") == "sleep").cast("int")
    return {
        "aligned_rows": lit(1),
        "empty_bins": (col("n_readings") == 0).cast("int"),
        "value_sum": col("metric_value"),
        "n_values": col("metric_value").isNotNull().cast("int"),
        "n_cells": 3 + has_stage_cell,
        "null_cells": null_cells(["metric_value"])
        + has_stage_cell * null_cells(["sleep_stage"]),
    }


def _build_run_totals(spark: SparkSession, totals: Totals) -> DataFrame:
    by_type = {"data_type": list(DATA_TYPES)} | totals
    metric_arrays = spark.range(1, numPartitions=1).select(
        alias_columns({name: lit(values) for name, values in by_type.items()})
    )
    value_sum, n_values, n_cells, n_null_cells, hours_covered = (
        col(name).cast("double")
        for name in ("value_sum", "n_values", "n_cells", "null_cells", "hours_covered")
    )
    return metric_arrays.select(inline(arrays_zip(*by_type))).select(
        "data_type",
        *(
            or_zero(name).cast("long").alias(name)
            for name in (*ROW_COUNT_COLUMNS, "n_wearers", "aligned_rows", "empty_bins")
        ),
        try_divide(value_sum, n_values).alias("avg_value"),
        percent(n_cells - n_null_cells, n_cells).alias("quality_pct"),
        hours_covered.alias("hours_covered"),
    )


def _build_validation_report(input_counts: DataFrame, validated: Series) -> DataFrame:
    """Count each series' rows by validation outcome, plus its missing and negative values after deduplication."""
    has_value = col("has_value")
    value = col("raw_value")
    is_ts_null = col("is_untimed")
    value_checks = {"missing_values": value.isNull(), "negative_values": value < 0}
    is_outlier = greatest(*(f"{name}_outlier" for name in VALUE_COLUMNS.values()))
    outcomes = {
        "dropped_rows": ~has_value,
        "clean_rows": has_value,
        "outliers_flagged": is_outlier,
    }
    null_ts_checks = {"untimed_rows": is_ts_null} | {
        name: is_ts_null & condition for name, condition in value_checks.items()
    }
    partial_counts = [
        input_counts.select(
            *SERIES_KEY,
            "rows_read",
            *(
                condition.cast("long").alias(name)
                for name, condition in null_ts_checks.items()
            ),
        ),
        validated.aggregate(
            **{
                name: count_if(condition)
                for name, condition in (outcomes | value_checks).items()
            }
        ),
    ]
    sums = {
        name: or_zero(F.sum(name))
        for name in ("rows_read", "untimed_rows", *outcomes, *value_checks)
    }
    sums["repeated_rows"] = (
        sums["rows_read"]
        - sums["untimed_rows"]
        - sums["dropped_rows"]
        - sums["clean_rows"]
    )
    return (
        union_by_name(partial_counts)
        .groupBy(*SERIES_KEY)
        .agg(*(sums[name].alias(name) for name in (*ROW_COUNT_COLUMNS, *value_checks)))
    )


def _build_quarantine_rows(null_ts_rows: DataFrame, validated: Series) -> DataFrame:
    columns = [
        *SERIES_KEY,
        *READING_ORDER,
        col("raw_value").alias("metric_value"),
        "sleep_stage",
    ]
    rejected_by_reason = {
        "missing_timestamp": null_ts_rows,
        "no_values": validated.rows.where(~col("has_value")),
    }
    return union_by_name(
        df.select(*columns, lit(reason).alias("reason"))
        for reason, df in rejected_by_reason.items()
    )
