"""Queries that split time series into sliding windows and extract features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from wristwise.functions.numbers import or_zero
from wristwise.operators.cleaning import fill_with_median
from wristwise.operators.features import (
    BASIC_FEATURES,
    BASIC_WINDOW,
    SHAPE_FEATURES,
    SHAPE_WINDOW,
    aggregate_windows,
    value_at_offset,
    compute_feature_variance,
    rank_features_by_variance,
    window_features,
)
from wristwise.operators.groups import Groups
from wristwise.operators.resampling import (
    resample_to_grid,
    grid_size,
    mean_rule,
    frequency_to_seconds,
)
from wristwise.plans.inputs import SERIES_KEY, read_feed_series, read_heart_rate_series
from wristwise.session import materialize


def sliding_windows(
    spark: SparkSession, source: str, window_size: int = BASIC_WINDOW
) -> DataFrame:
    """Return each series' sliding windows (50% overlap) with their bounds and null counts."""
    return aggregate_windows(
        read_feed_series(spark, source),
        window_size,
        first_reading_id=value_at_offset("reading_id", 0),
        last_reading_id=value_at_offset("reading_id", window_size - 1),
        start_ts=F.min("ts"),
        end_ts=F.max("ts"),
        n_missing=count_if(col("value").isNull()).cast("int"),
    )


def window_features_basic(
    spark: SparkSession, source: str, window_size: int = BASIC_WINDOW
) -> DataFrame:
    """Compute ten basic statistics for each sliding window (50% overlap) of non-null values."""
    return window_features(
        read_feed_series(spark, source, values_only=True),
        "value",
        window_size,
        BASIC_FEATURES,
    )


def window_features_shape(
    spark: SparkSession, source: str, window_size: int = SHAPE_WINDOW
) -> DataFrame:
    """Compute nine level and shape features per window, including skewness, kurtosis and entropy."""
    return window_features(
        read_feed_series(spark, source, values_only=True),
        "value",
        window_size,
        SHAPE_FEATURES,
    )


def impute_window_features(spark: SparkSession, source: str) -> DataFrame:
    """Impute skewness and kurtosis of constant windows for clustering, using the series median or 0 as a fallback."""
    shape_columns = ["skew_value", "kurt_value"]
    windows = window_features(
        read_feed_series(spark, source, values_only=True),
        "value",
        SHAPE_WINDOW,
        shape_columns,
    )
    groups = Groups.of(materialize(windows), SERIES_KEY, ["window_id"])
    imputed = fill_with_median(
        groups.with_columns(was_imputed=col("skew_value").isNull()), shape_columns
    ).rows
    return imputed.select(
        *SERIES_KEY,
        "window_id",
        *(or_zero(name).alias(name) for name in shape_columns),
        "was_imputed",
    )


def constant_features(spark: SparkSession, source: str) -> DataFrame:
    """Flag basic features that are constant within a series and therefore uninformative for clustering."""
    variances = compute_feature_variance(
        window_features_basic(spark, source), SERIES_KEY, BASIC_FEATURES
    )
    return variances.select(*SERIES_KEY, "feature", "n_windows", "is_constant")


def top_variance_features(
    spark: SparkSession, source: str, n_features: int = 5
) -> DataFrame:
    """Return each series' highest-variance basic features, with their variance and mean."""
    return rank_features_by_variance(
        compute_feature_variance(
            window_features_basic(spark, source), SERIES_KEY, BASIC_FEATURES
        ),
        SERIES_KEY,
        n_features,
    )


def aligned_window_features(
    spark: SparkSession, source: str, window_minutes: int = 60
) -> DataFrame:
    """Compute heart rate features on an interpolated one-minute grid, so window duration is fixed at any sampling rate."""
    step = frequency_to_seconds("1min")
    series = read_heart_rate_series(
        spark, source, values_only=True, size=grid_size(step)
    )
    return window_features(
        resample_to_grid(
            series, step, {"heart_rate": mean_rule("heart_rate")}, "interpolate"
        ),
        "heart_rate",
        window_minutes,
        ["mean_value", "median_value", "std_value", "min_value", "max_value"],
        start_ts=F.min("bin_start"),
        n_observed=count_if(col("gap_cells") == 0).cast("int"),
    )
