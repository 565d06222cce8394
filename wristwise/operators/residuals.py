"""Residual-based anomaly detection: flag readings that deviate strongly from a trend or a rolling mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide, when

from wristwise.functions.numbers import exceeds
from wristwise.operators.series import Series

DEFAULT_SIGMA_THRESHOLD = 3.0
ROLLING_ROWS = 10


def with_rolling_mean(series: Series, column: str, n_rows: int, name: str) -> Series:
    """Add the mean over a window of ``n_rows`` ending at the current row; null unless all ``n_rows`` have a value."""
    windowed = series.with_trailing(n_rows, _mean=avg(column), _known=count(column))
    return windowed.with_columns(
        **{name: when(col("_known") == n_rows, col("_mean"))}
    ).drop("_mean", "_known")


def flag_rolling_residuals(
    series: Series,
    column: str,
    n_rows: int = ROLLING_ROWS,
    n_sigmas: float = DEFAULT_SIGMA_THRESHOLD,
) -> Series:
    """Add ``rolling_mean``, ``residual`` and ``residual_anomaly``, which flags outlying residuals within a series."""
    return (
        with_rolling_mean(series, column, n_rows, "rolling_mean")
        .with_columns(residual=col(column) - col("rolling_mean"))
        .with_totals(_spread=stddev_samp("residual"))
        .with_columns(
            residual_anomaly=exceeds(F.abs("residual"), n_sigmas * col("_spread"))
        )
        .drop("_spread")
    )


def residual_moments() -> dict[str, Column]:
    """Return the aggregates for the residual mean and standard deviation that ``flag_by_zscore`` uses."""
    return {"_centre": avg("residual"), "_spread": stddev_samp("residual")}


def flag_by_zscore(
    fitted: Series,
    n_sigmas: float = DEFAULT_SIGMA_THRESHOLD,
    moments: DataFrame | None = None,
) -> Series:
    """Add ``anomaly_score``, the absolute z-score of the residual, and the ``residual_anomaly`` flag.

    Passing precomputed ``residual_moments`` per series avoids sorting and buffering the readings to compute them.
    """
    abs_deviation = F.abs(col("residual") - col("_centre"))
    stddev = col("_spread")
    aggregates = residual_moments()
    if moments is None:
        with_moments = fitted.with_totals(**aggregates)
    else:
        with_moments = fitted.with_table(moments.select(*fitted.keys, *aggregates))
    scores = {
        "anomaly_score": try_divide(abs_deviation, stddev),
        "residual_anomaly": exceeds(abs_deviation, n_sigmas * stddev),
    }
    return with_moments.with_columns(**scores).drop(*aggregates)


def flag_outside_band(
    fitted: Series, n_sigmas: float = DEFAULT_SIGMA_THRESHOLD
) -> Series:
    """Flag residuals that exceed ``threshold`` or the trend's band. Severity is High above twice the threshold."""
    abs_residual = F.abs("residual")
    threshold = col("threshold")
    reason = when(col("residual_anomaly"), "Deviates from predicted trend").otherwise(
        ""
    )
    severity = (
        when(~col("residual_anomaly"), "Normal")
        .when(abs_residual > 2 * threshold, "High")
        .otherwise("Medium")
    )
    return (
        fitted.with_totals(residual_std=stddev_samp("residual"))
        .with_columns(threshold=n_sigmas * col("residual_std"))
        .with_columns(
            residual_anomaly=exceeds(abs_residual, threshold)
            | exceeds(abs_residual, col("band_width"))
        )
        .with_columns(anomaly_reason=reason, severity=severity)
    )
