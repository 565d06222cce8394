"""Feature extraction over sliding windows with 50% overlap, and variance-based feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    row_number,
    sequence,
    sort_array,
    sqrt,
    transform,
    try_divide,
    var_samp,
    when,
)

from wristwise.functions.numbers import TOLERANCE, alias_columns
from wristwise.functions.vectors import array_sum
from wristwise.operators.series import POSITION, Series

BASIC_WINDOW = 60
SHAPE_WINDOW = 30
ENTROPY_BINS = 10

BASIC_FEATURES = (
    "sum_value",
    "median_value",
    "mean_value",
    "n_values",
    "std_value",
    "var_value",
    "rms_value",
    "max_value",
    "abs_max_value",
    "min_value",
)
SHAPE_FEATURES = (
    "mean_value",
    "std_value",
    "median_value",
    "min_value",
    "max_value",
    "range_value",
    "skew_value",
    "kurt_value",
    "entropy_value",
)


def aggregate_windows(series: Series, size: int, **aggregates: Column) -> DataFrame:
    """Aggregate each complete window into one row. Window ``k`` covers ``size`` rows from position ``k * (size // 2)``."""
    if size < 2:
        raise ValueError("A window needs at least two readings")
    step, position = size // 2, col(POSITION)
    window_ids = sequence(
        greatest(lit(0), ceil((position - size + 1) / step)), floor(position / step)
    )
    windowed = (
        series.with_position()
        .with_columns(window_id=explode(window_ids))
        .with_columns(_offset=position - col("window_id") * step)
    )
    aggregated = windowed.aggregate("window_id", _members=F.count("*"), **aggregates)
    return aggregated.where(col("_members") == size).drop("_members")


def value_at_offset(column: str, offset: int) -> Column:
    """Build an aggregate that returns the column's value ``offset`` rows from the start of the window."""
    return F.max(when(col("_offset") == offset, col(column)))


def entropy_bin(value: Column, min_value: Column, max_value: Column) -> Column:
    """Return the value's index among ``ENTROPY_BINS`` equal-width bins; the last bin includes ``max_value``."""
    scaled = try_divide(ENTROPY_BINS * (value - min_value), max_value - min_value)
    return least(lit(ENTROPY_BINS - 1), floor(scaled + TOLERANCE))


def entropy(bin_counts: Column, n_values: Column | int) -> Column:
    """Compute the Shannon entropy of an array of bin counts; exactly 0 if all values fall in one bin."""
    raw_entropy = -array_sum(
        bin_counts, lambda count: count / n_values * log(count / n_values + 1e-10)
    )
    return when(array_max(bin_counts) == n_values, 0.0).otherwise(raw_entropy)


def window_features(
    series: Series,
    column: str,
    size: int,
    features: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the keys, ``window_id``, ``extra_aggs`` and ``features`` per window. ``column`` must not contain nulls.

    Features are computed from the window's sorted values, so equal windows give bit-identical results.
    """
    values, mean, min_value, max_value = (
        col(name) for name in ("_values", "mean_value", "min_value", "max_value")
    )
    variance = col("var_value")

    def central_moment(power: int) -> Column:
        return array_sum(values, lambda value: (value - mean) ** power) / size

    base_stats = {
        "sum_value": array_sum(values),
        "median_value": (get(values, (size - 1) // 2) + get(values, size // 2)) / 2,
        "n_values": lit(size),
        "min_value": values[0],
        "max_value": element_at(values, -1),
    }
    derived_stats = {
        "mean_value": col("sum_value") / size,
        "range_value": max_value - min_value,
        "abs_max_value": greatest(F.abs(min_value), F.abs(max_value)),
        "_bins": transform(
            values, lambda value: entropy_bin(value, min_value, max_value)
        ),
    }
    dispersion_stats = {
        "var_value": when(max_value > min_value, central_moment(2)).otherwise(0.0),
        "_counts": array(
            *(size - F.size(array_remove("_bins", b)) for b in range(ENTROPY_BINS))
        ),
    }
    shape_stats = {
        "std_value": sqrt(variance),
        "rms_value": sqrt(variance + mean * mean),
        "skew_value": try_divide(central_moment(3), variance**1.5),
        "kurt_value": try_divide(central_moment(4), variance**2) - 3,
        "entropy_value": entropy(col("_counts"), size),
    }
    windows = aggregate_windows(
        series, size, _values=sort_array(collect_list(column)), **extra_aggs
    )
    for stats in (base_stats, derived_stats, dispersion_stats, shape_stats):
        windows = windows.withColumns(stats)
    return windows.select(*series.keys, "window_id", *extra_aggs, *features)


def unpivot_features(
    windows: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    return windows.unpivot(list(id_columns), list(features), "feature", "feature_value")


def compute_feature_variance(
    windows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute the window count, variance, mean and ``is_constant`` flag per series and feature."""
    value = col("feature_value")
    aggs = {
        "n_windows": F.count("*"),
        "feature_variance": var_samp(value),
        "feature_mean": avg(value),
        "is_constant": (F.count("*") > 1) & (F.max(value) - F.min(value) <= TOLERANCE),
    }
    return (
        unpivot_features(windows, keys, features)
        .groupBy(*keys, "feature")
        .agg(*alias_columns(aggs))
    )


def rank_features_by_variance(
    feature_stats: DataFrame, keys: Sequence[str], n_features: int
) -> DataFrame:
    """Return each series' top non-constant features by variance. Ties within rounding error are broken by name."""
    variance = col("feature_variance")
    series_window = Window.partitionBy(*keys)
    variance_window = series_window.orderBy(variance.desc(), "feature")
    return (
        feature_stats.where((col("n_windows") > 1) & ~col("is_constant"))
        .withColumn(
            "_is_lower",
            variance < lag(variance).over(variance_window) * (1 - TOLERANCE),
        )
        .withColumn("_tier", count_if("_is_lower").over(variance_window))
        .withColumn(
            "feature_rank", row_number().over(series_window.orderBy("_tier", "feature"))
        )
        .where(col("feature_rank") <= n_features)
        .select(*keys, "feature_rank", "feature", "feature_variance", "feature_mean")
    )
