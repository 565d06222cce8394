"""Piecewise-linear trend fitting with sparse changepoints.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): candidate changepoints are evenly spaced over
the first 80% of the readings, and a Laplace prior shrinks their slope changes towards zero. The trend is linear
between candidates, so the fit only needs a few sufficient statistics per segment. Spark aggregates each
series, regardless of length, to at most 26 such rows, and NumPy solves whole batches of series at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    element_at,
    explode,
    floor,
    get,
    greatest,
    hypot,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from wristwise.functions.numbers import alias_columns
from wristwise.functions.times import add_seconds, hours_between
from wristwise.functions.vectors import array_sum
from wristwise.operators.series import POSITION, Series
from wristwise.operators.trend import (
    HORIZON_MINUTES,
    Z_95,
    prediction_band_columns,
    with_extent,
)
from wristwise.operators.trend_solver import (
    CHANGEPOINT_FIELDS,
    FIT_TYPE,
    solve_changepoints,
    solve_trends,
)

MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
PRIOR_SCALE = 0.05

# A slope change is significant if it is at least ``MIN_EVIDENCE`` standard errors and, extrapolated over the length
# of the history, amounts to at least ``MIN_CHANGE`` times the series' largest absolute value.
MIN_EVIDENCE = 3.5
MIN_CHANGE = 0.01


def fit_trends(
    series: Series, column: str, prior_scale: float = PRIOR_SCALE
) -> DataFrame:
    """Fit a trend to each series with at least two distinct timestamps, returning one model row per series.

    The arrays ``starts``, ``levels`` and ``slopes`` hold each segment's start time, initial trend value and slope
    per hour. ``scale`` is the series' largest absolute value and ``noise_std`` is its root mean squared residual.
    """

    @arrow_udf(FIT_TYPE)
    def solve(segment_stats: pa.Array, span: pa.Array, scale: pa.Array) -> pa.Array:
        return solve_trends(
            segment_stats, span, scale, prior_scale, MAX_CHANGEPOINTS + 1
        )

    fit_columns = {
        "fit": solve("stretches.sums", "span", "scale"),
        "starts": col("stretches.start"),
    }
    fitted = _aggregate_segment_stats(series, column).withColumns(fit_columns)
    return fitted.select(
        *series.keys, "n_readings", "first_ts", "last_ts", "scale", "starts", "fit.*"
    )


def _aggregate_segment_stats(series: Series, column: str) -> DataFrame:
    """Aggregate each series to its row count, time range, scale and per-segment statistics (``stretches``)."""
    value, hours = col(column), col("_hours")
    segmented = with_extent(series.with_position()).with_columns(
        _hours=hours_between(col("first_ts"), col("ts")),
        _stretch=_segment_index(col(POSITION), col("n_readings")),
    )
    segment_stats = array(
        count("*").cast("double"),
        F.min(hours),
        avg(hours),
        avg(value),
        var_pop(hours),
        covar_pop(hours, value),
        var_pop(value),
    )
    aggregations = {
        "start": F.min("ts"),
        "end": F.max("ts"),
        "size": count("*"),
        "scale": F.max(F.abs(value)),
    }

    def aggregate_segments(df: DataFrame) -> DataFrame:
        segments = df.groupBy(*series.keys, "_stretch").agg(
            *alias_columns(aggregations), segment_stats.alias("sums")
        )
        return segments.groupBy(*series.keys).agg(
            F.sum("size").alias("n_readings"),
            F.min("start").alias("first_ts"),
            F.max("end").alias("last_ts"),
            F.max("scale").alias("scale"),
            sort_array(collect_list(struct("_stretch", "start", "sums"))).alias(
                "stretches"
            ),
        )

    return segmented.gather(aggregate_segments).withColumn(
        "span", hours_between(col("first_ts"), col("last_ts"))
    )


def apply_trends(series: Series, trends: DataFrame, column: str) -> Series:
    """Add fitted values and residuals from stored ``trends``. Series without a trend are dropped."""
    ts, segment = col("ts"), col("_stretch")
    joined = series.with_table(trends).with_columns(_stretch=lit(0))
    # Binary search for the last segment that starts at or before the reading.
    for bit in reversed(range(MAX_CHANGEPOINTS.bit_length())):
        candidate = segment + 2**bit
        joined = joined.with_columns(
            _stretch=when(get("starts", candidate) <= ts, candidate).otherwise(segment)
        )
    hours = hours_between(get("starts", segment), ts)
    return (
        joined.with_columns(slope_per_hour=get("slopes", segment))
        .with_columns(predicted=get("levels", segment) + col("slope_per_hour") * hours)
        .with_columns(
            residual=col(column) - col("predicted"), band_width=Z_95 * col("noise_std")
        )
        .drop("_stretch", "starts", "levels", "slopes", "scale", "noise_std")
    )


def detect_slope_changes(
    series: Series, column: str, min_change: float = MIN_CHANGE
) -> DataFrame:
    """Return one row per statistically significant changepoint with a relative size of at least ``min_change``.

    The fit shrinks each slope change and spreads it across nearby candidates, so these are merged and re-estimated.
    """

    @arrow_udf(
        f"array<struct<{', '.join(f'{name}: double' for name in CHANGEPOINT_FIELDS)}>>"
    )
    def solve(segment_stats: pa.Array, span: pa.Array, scale: pa.Array) -> pa.Array:
        return solve_changepoints(
            segment_stats, span, scale, PRIOR_SCALE, MAX_CHANGEPOINTS + 1, MIN_EVIDENCE
        )

    slope_change = col("slope_after") - col("slope_before")
    return (
        _aggregate_segment_stats(series, column)
        .select("*", inline(solve("stretches.sums", "span", "scale")))
        .select(
            *series.keys,
            add_seconds(
                col("first_ts"), F.round(col("hours") * 3600).cast("long")
            ).alias("ts"),
            "trend_value",
            "slope_before",
            "slope_after",
            slope_change.alias("slope_change"),
            try_divide(slope_change * col("span"), col("scale")).alias(
                "relative_change"
            ),
            "evidence",
        )
        .where(F.abs("relative_change") >= min_change)
    )


def slope_drift_variance() -> Column:
    """Return the variance that future slope changes add to a stored trend at a one-hour horizon.

    Changes are assumed to occur at the historical rate of candidate changepoints, with Laplace-distributed sizes
    matching the observed mean magnitude. At rate r and mean magnitude b, the added variance at horizon h is
    2 r b^2 h^3 / 3, so no sampling is needed.
    """
    slopes = col("slopes")
    n_candidates = size(slopes) - 1
    slope_changes = zip_with(
        F.slice(slopes, 2, n_candidates),
        F.slice(slopes, 1, n_candidates),
        lambda a, b: a - b,
    )
    mean_abs_change = array_sum(slope_changes, F.abs) / greatest(n_candidates, lit(1))
    rate = n_candidates / hours_between(col("first_ts"), col("last_ts"))
    return 2 * rate * mean_abs_change**2 / 3


def forecast_with_uncertainty(
    trends: DataFrame, keys: Sequence[str], horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Forecast stored ``trends`` per minute, with a prediction interval that accounts for future slope changes."""
    hours = col("minutes_ahead") / 60
    level, slope, start = (
        element_at(name, -1) for name in ("levels", "slopes", "starts")
    )
    forecast_origins = trends.select(
        *keys,
        "last_ts",
        "noise_std",
        slope.alias("_slope"),
        (level + slope * hours_between(start, col("last_ts"))).alias("_level"),
        slope_drift_variance().alias("_drift"),
    )
    return (
        forecast_origins.withColumn(
            "minutes_ahead", explode(sequence(lit(0), lit(horizon_minutes)))
        )
        .where(col("minutes_ahead") > 0)
        .withColumn("trend_std", sqrt(col("_drift") * hours**3))
        .select(
            *keys,
            add_seconds(col("last_ts"), col("minutes_ahead") * 60).alias("ts"),
            "minutes_ahead",
            *prediction_band_columns(
                col("_level") + col("_slope") * hours,
                Z_95 * hypot("noise_std", "trend_std"),
            ),
            "noise_std",
            "trend_std",
        )
    )


def _segment_index(position: Column, n_readings: Column) -> Column:
    """Count the candidate changepoints at or before ``position``.

    Candidate j is at round(j * last_position / n_candidates).
    """
    last_position = floor(n_readings * CHANGEPOINT_RANGE) - 1
    n_candidates = least(last_position, lit(MAX_CHANGEPOINTS))
    return when(
        last_position > 0,
        least(
            n_candidates,
            floor((n_candidates * (2 * position + 1) - 1) / (2 * last_position)),
        ),
    ).otherwise(0)
