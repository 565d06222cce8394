"""Queries that resample readings to regular time grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from wristwise.functions.numbers import clip_negative, or_zero
from wristwise.functions.times import frequency_seconds
from wristwise.operators.cleaning import clean
from wristwise.operators.resampling import (
    alignment_counts,
    any_rule,
    count_rule,
    default_rules,
    resample_to_grid,
    grid_size,
    mean_rule,
    mode_rule,
    infer_sampling_interval,
    resample,
    frequency_to_seconds,
    sum_rule,
)
from wristwise.operators.series import Series
from wristwise.plans.inputs import (
    READING_COLUMNS,
    read_feed_series,
    read_heart_rate_series,
    build_time_series,
    wearer_series,
)
from wristwise.sources.tables import read_feeds, read_mixed, read_table

DEFAULT_SETTINGS = {"target_frequency": "1min", "fill_method": "interpolate"}
MINUTE = frequency_to_seconds("1min")
HOUR = frequency_to_seconds("1hour")


def detect_cadence(spark: SparkSession, source: str) -> DataFrame:
    """Infer each series' native sampling interval from the most common gap between its readings."""
    return infer_sampling_interval(read_feed_series(spark, source))


def resample_heart_rate_by_minute(spark: SparkSession, source: str) -> Series:
    """Resample cleaned heart rates to an interpolated one-minute grid, returning a ``Series`` for further processing."""
    cleaned = clean(
        read_heart_rate_series(spark, source, size=grid_size(MINUTE)), ["heart_rate"]
    )
    rules = {
        "n_readings": count_rule("*"),
        "heart_rate": mean_rule("heart_rate"),
        "has_outlier": any_rule("heart_rate_outlier"),
    }
    return resample_to_grid(cleaned, MINUTE, rules, "interpolate")


def align_heart_rate(spark: SparkSession, source: str) -> DataFrame:
    """Resample cleaned heart rates to a complete one-minute grid, preserving outlier flags."""
    return resample_heart_rate_by_minute(spark, source).rows.select(
        "wearer_id", "bin_start", "n_readings", "heart_rate", "has_outlier"
    )


def resample_steps(
    spark: SparkSession, source: str, frequency: str = "15min"
) -> DataFrame:
    """Sum step counts per bin on a complete grid, treating negative counts and empty bins as 0."""
    step = frequency_to_seconds(frequency)
    series = wearer_series(spark, source, "steps", size=grid_size(step))
    rules = {
        "n_readings": count_rule("*"),
        "step_count": sum_rule(clip_negative(col("step_count"))),
    }
    return resample(series, step, rules)


def resample_sleep_stages(
    spark: SparkSession, source: str, frequency: str = "1hour"
) -> DataFrame:
    """Resample sleep to total minutes and the most frequent stage per bin, filling missing stages from neighbouring bins."""
    step = frequency_to_seconds(frequency)
    rules = {
        "duration_minutes": sum_rule(clip_negative(col("duration_minutes"))),
        "sleep_stage": mode_rule("sleep_stage"),
        "n_stages": count_rule("sleep_stage"),
    }
    series = wearer_series(spark, source, "sleep", size=grid_size(step))
    is_stage_filled = (col("n_stages") == 0) & col("sleep_stage").isNotNull()
    return (
        resample(series, step, rules, "interpolate")
        .withColumn("stage_filled", is_stage_filled)
        .drop("n_stages")
    )


def resample_forward_fill(
    spark: SparkSession, source: str, frequency: str = "5min"
) -> DataFrame:
    """Resample raw heart rates to a complete grid, forward-filling gaps with the last known bin mean."""
    step = frequency_to_seconds(frequency)
    rules = {
        "n_values": count_rule("heart_rate"),
        "heart_rate": mean_rule("heart_rate"),
    }
    return resample(
        read_heart_rate_series(spark, source, size=grid_size(step)),
        step,
        rules,
        "forward_fill",
    )


def _resample_mixed(
    spark: SparkSession,
    source: str,
    frequency: str,
    fill_method: str,
    columns: Sequence[str],
) -> DataFrame:
    step = frequency_to_seconds(frequency)
    series = build_time_series(
        read_mixed(spark, source).select(*READING_COLUMNS, *columns),
        size=grid_size(step),
    )
    return resample(series, step, default_rules(series, columns), fill_method)


def resample_backward_fill(
    spark: SparkSession, source: str, frequency: str = "15min"
) -> DataFrame:
    """Resample mixed-metric exports to a complete grid, backward-filling gaps from the next known bin."""
    columns = ["heart_rate", "sleep_stage", "step_count", "duration_minutes"]
    return _resample_mixed(spark, source, frequency, "backward_fill", columns)


def resample_zero_fill(
    spark: SparkSession, source: str, frequency: str = "30min"
) -> DataFrame:
    """Resample mixed-metric exports to a complete grid, filling numeric gaps with 0 and leaving string gaps null."""
    columns = [
        "heart_rate",
        "skin_temp",
        "step_count",
        "duration_minutes",
        "sleep_stage",
        "note",
    ]
    return _resample_mixed(spark, source, frequency, "zero", columns)


def resample_drop_gaps(
    spark: SparkSession, source: str, frequency: str = "1hour"
) -> DataFrame:
    """Resample mixed-metric exports, dropping bins with a null in any column."""
    columns = [
        "heart_rate",
        "skin_temp",
        "step_count",
        "duration_minutes",
        "sleep_stage",
    ]
    return _resample_mixed(spark, source, frequency, "drop", columns)


def resample_custom_metric(
    spark: SparkSession, source: str, frequency: str = "1hour"
) -> DataFrame:
    """Resample each user's events to an interpolated grid with the default rules: mean for numbers, first for strings."""
    step = frequency_to_seconds(frequency)
    events = read_table(spark, source, "events").withColumnRenamed(
        "value", "metric_value"
    )
    series = Series.of(
        events.dropna(subset=["user_id", "ts"]),
        ["user_id"],
        ["ts", "event_id"],
        size=grid_size(step),
    )
    return resample(
        series,
        step,
        default_rules(series, ["metric_value", "event_type"]),
        "interpolate",
    )


def _settings_with_defaults() -> dict[str, Column]:
    return {
        name: coalesce(name, lit(default)) for name, default in DEFAULT_SETTINGS.items()
    }


def _build_wearer_grid_args(series: Series, settings: DataFrame) -> dict:
    """Build resampling arguments from each wearer's settings, excluding wearers with an unsupported frequency."""
    step = frequency_seconds(col("target_frequency"))
    configured = (
        series.with_table(settings, "left")
        .with_columns(**_settings_with_defaults())
        .where(step.isNotNull())
    )
    rules = {"heart_rate": mean_rule("heart_rate")}
    return {
        "series": configured,
        "step_seconds": step,
        "rules": rules,
        "fill": col("fill_method"),
    }


def align_by_wearer_settings(spark: SparkSession, source: str) -> DataFrame:
    """Resample raw heart rates with each wearer's configured frequency and fill method, in a single pass."""
    settings = read_table(spark, source, "wearer_settings").select(
        "wearer_id", *DEFAULT_SETTINGS
    )
    grid = resample_to_grid(
        **_build_wearer_grid_args(
            read_heart_rate_series(spark, source, size=grid_size(MINUTE)), settings
        )
    ).rows
    return grid.where("kept").select(
        "wearer_id", "bin_start", "heart_rate", (col("gap_cells") > 0).alias("is_gap")
    )


def alignment_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each wearer's original and configured frequencies, row counts before and after resampling, and gaps filled."""
    settings = read_table(spark, source, "wearer_settings").select(
        "wearer_id", *DEFAULT_SETTINGS
    )
    series = read_heart_rate_series(spark, source).in_order()
    return (
        infer_sampling_interval(series)
        .join(settings, "wearer_id", "left")
        .withColumns(_settings_with_defaults())
        .join(
            alignment_counts(**_build_wearer_grid_args(series, settings)),
            "wearer_id",
            "left",
        )
        .select(
            "wearer_id",
            col("n_readings").alias("original_rows"),
            col("cadence").alias("original_frequency"),
            *DEFAULT_SETTINGS,
            frequency_seconds(col("target_frequency")).isNotNull().alias("success"),
            *(or_zero(name).alias(name) for name in ("resampled_rows", "gaps_filled")),
        )
    )


def hourly_wide_grid(spark: SparkSession, source: str) -> DataFrame:
    """Build a wide table of heart rate, steps and sleep on a complete hourly grid per wearer, without filling gaps."""
    rules = {
        "heart_rate": mean_rule("heart_rate"),
        "step_count": sum_rule(clip_negative(col("step_count"))),
        "duration_minutes": sum_rule(clip_negative(col("duration_minutes"))),
        "sleep_stage": mode_rule("sleep_stage"),
    }
    # Reading IDs are only unique within a feed, so use a composite key that includes the data type.
    reading_key = struct("data_type", "reading_id").alias("reading_id")
    readings = read_feeds(spark, source).select("wearer_id", "ts", reading_key, *rules)
    return resample(build_time_series(readings, size=grid_size(HOUR)), HOUR, rules)
