"""Preprocessing job that cleans uploaded tracker files and resamples them to a regular time grid."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from wristwise.operators.cleaning import clean, validation_counts
from wristwise.operators.groups import GROUP_ROWS
from wristwise.operators.resampling import (
    BinRule,
    alignment_counts,
    any_rule,
    validate_fill_method,
    default_rules,
    resample_to_grid,
    grid_size,
    infer_sampling_interval,
    frequency_to_seconds,
)
from wristwise.operators.series import Series
from wristwise.plans.ingest.uploads import filter_latest_uploads
from wristwise.plans.inputs import SERIES_KEY
from wristwise.plans.profile.quality import compute_completeness, count_null_cells
from wristwise.session import materialize
from wristwise.sources.store import JobOutput, Table
from wristwise.sources.tables import VALUE_COLUMNS, read_table
from wristwise.sources.uploads import (
    is_accepted,
    get_rejected_files,
    screen_tracker_files,
    tracker_records,
)

RECORD_ORDER = ("ts", "record_no")

# Maps each standard column to its data type.
COLUMN_TO_DATA_TYPE = {name: data_type for data_type, name in VALUE_COLUMNS.items()} | {
    "sleep_stage": "sleep"
}


def preprocess_tracker_uploads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    target_frequency: str = "1min",
    fill_method: str = "interpolate",
) -> DataFrame:
    """Load the latest tracker file per wearer and data type, then clean, resample and gap-fill it.

    Writes ``aligned`` (partitioned by data type), ``quarantine`` and three reports per wearer and data type:
    ``validation_report``, ``alignment_report`` and ``summary`` (row count, completeness and hours covered).
    """
    step_seconds = frequency_to_seconds(target_frequency)
    validate_fill_method(fill_method)
    job_output = JobOutput(spark, output, "preprocess_tracker_uploads")

    screened_df = materialize(
        screen_tracker_files(read_table(spark, source, "tracker_uploads"))
    )
    records_df = materialize(_get_latest_records(screened_df.where(is_accepted())))
    series = Series.of(
        records_df.where(col("ts").isNotNull()),
        SERIES_KEY,
        RECORD_ORDER,
        size=grid_size(step_seconds),
    )
    with clean(series, list(COLUMN_TO_DATA_TYPE)).cached() as cleaned:
        resampled = resample_to_grid(
            cleaned, step_seconds, build_bin_rules(cleaned), fill_method, only_kept=True
        )
        bins_df = resampled.rows.withColumn("metric_value", value_for_data_type())
        bins_df = bins_df.select(
            *SERIES_KEY, "bin_start", "metric_value", "sleep_stage", "is_outlier"
        )
        aligned_df = job_output.write(
            "aligned", bins_df, partition_by=["data_type"], rebalance=False
        )
        job_output.write_all(
            {
                "quarantine": get_rejected_files(screened_df),
                "validation_report": validation_counts(
                    records_df,
                    cleaned.rows,
                    SERIES_KEY,
                    count_null_cells("metric_value"),
                ),
                "alignment_report": build_grid_report(
                    cleaned, target_frequency, fill_method
                ).drop("hours_covered"),
                "summary": compute_completeness(
                    aligned_df.withColumnRenamed("bin_start", "ts"), "metric_value"
                ),
            }
        )
    return aligned_df


def load_aligned_series(
    spark: SparkSession, source: str, job_output: JobOutput, aligned_path: str | None
) -> Series:
    """Load the ``aligned`` table as series of ``ts`` and ``value`` for detectors and models.

    If ``aligned_path`` is not given, first preprocess the tracker files into the ``preprocessing`` directory of
    ``job_output``. The row counts in that job's summary are then reused to avoid recounting each series.
    """
    preprocessing_dir = f"{job_output.path}/preprocessing"
    bins_df = (
        Table(spark, aligned_path).read()
        if aligned_path
        else preprocess_tracker_uploads(spark, source, preprocessing_dir)
    )
    sizes_df = (
        None
        if aligned_path
        else Table(spark, f"{preprocessing_dir}/summary")
        .read()
        .withColumnRenamed("n_rows", GROUP_ROWS)
    )
    return Series.of(
        bins_df.withColumnsRenamed({"bin_start": "ts", "metric_value": "value"}),
        SERIES_KEY,
        ["ts"],
        size=sizes_df,
    )


def _get_latest_records(accepted_df: DataFrame) -> DataFrame:
    """Return the latest uploads' records, copying each value to its standard column so that column's rules apply."""
    records_df = tracker_records(filter_latest_uploads(accepted_df, SERIES_KEY))
    value = col("metric_value")
    data_type = col("data_type")
    return records_df.withColumns(
        {
            column: when(data_type == type_name, value)
            for type_name, column in VALUE_COLUMNS.items()
        }
    )


def value_for_data_type() -> Column:
    """Select the standard value column that matches the row's data type."""
    return coalesce(
        *(
            when(col("data_type") == type_name, col(name))
            for type_name, name in VALUE_COLUMNS.items()
        )
    )


def build_bin_rules(cleaned: Series) -> dict[str, BinRule]:
    """Build the resampling rules for all data types. Each column is expected only in series of its own data type."""
    rules = {
        name: replace(rule, expected=col("data_type") == COLUMN_TO_DATA_TYPE[name])
        for name, rule in default_rules(cleaned, list(COLUMN_TO_DATA_TYPE)).items()
    }
    return rules | {
        "is_outlier": any_rule(
            greatest(*(f"{name}_outlier" for name in VALUE_COLUMNS.values()))
        )
    }


def build_grid_report(
    cleaned: Series, target_frequency: str, fill_method: str
) -> DataFrame:
    """Report each series' row count and sampling interval before resampling, joined with its ``alignment_counts``."""
    original_stats_df = infer_sampling_interval(cleaned).select(
        *SERIES_KEY,
        col("n_readings").alias("original_rows"),
        col("cadence").alias("original_frequency"),
        lit(target_frequency).alias("target_frequency"),
        lit(fill_method).alias("fill_method"),
    )
    aligned_stats_df = alignment_counts(
        cleaned,
        frequency_to_seconds(target_frequency),
        build_bin_rules(cleaned),
        fill_method,
    )
    return original_stats_df.join(aligned_stats_df, list(SERIES_KEY))
