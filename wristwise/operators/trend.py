"""Linear trend fitting, and forecasting from any fitted trend.

A *fitted* series is one whose readings have ``predicted``, ``residual``, the trend's local ``slope_per_hour``,
the half-width ``band_width`` of its 95% prediction band, and the series' ``first_ts`` and ``last_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode_outer,
    first,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    when,
)

from wristwise.functions.numbers import or_zero
from wristwise.functions.times import add_seconds, hours_between
from wristwise.operators.series import TIED, Series

Z_95 = 1.96
HORIZON_MINUTES = 100


def with_extent(series: Series, **aggregates: Column) -> Series:
    """Add ``first_ts``, ``last_ts`` and ``n_readings``. Drop series with fewer than two distinct timestamps."""
    enriched = series.with_totals(
        first_ts=F.min("ts"), last_ts=F.max("ts"), n_readings=count("*"), **aggregates
    )
    return enriched.map(lambda df: df.where(col("last_ts") > col("first_ts")))


def fit_line(series: Series, column: str) -> Series:
    """Fit a least-squares line to each series; ``start_value`` is the fitted value at the first reading.

    Time is measured from the start of each series, so that doubles retain microsecond precision.
    """
    value = col(column)
    hours = col("_hours")
    residual = col("residual")
    return (
        with_extent(series)
        .with_columns(_hours=hours_between(col("first_ts"), col("ts")))
        .with_totals(
            start_value=regr_intercept(value, hours),
            slope_per_hour=regr_slope(value, hours),
        )
        .with_columns(predicted=col("start_value") + col("slope_per_hour") * hours)
        .with_columns(residual=value - col("predicted"))
        .with_totals(_squares=F.sum(residual * residual))
        .with_columns(
            band_width=Z_95 * sqrt(try_divide(col("_squares"), col("n_readings") - 2))
        )
        .drop("_hours", "_squares")
    )


def fit_error_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the MAE and RMSE of a fitted series."""
    residual = col("residual")
    return {"mae": avg(F.abs(residual)), "rmse": sqrt(avg(residual * residual))}


def prediction_band_columns(
    yhat: Column, half_width: Column, name: str = "yhat"
) -> list[Column]:
    return [
        yhat.alias(name),
        (yhat - half_width).alias("yhat_lower"),
        (yhat + half_width).alias("yhat_upper"),
    ]


def forecast(fitted: Series, horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """Return the trend and prediction band for each distinct historical timestamp and each minute of the horizon.

    Short series already flagged by ``with_ties`` can be deduplicated with a filter instead of an aggregation.
    """
    if horizon_minutes < 0:
        raise ValueError("The horizon cannot be negative")
    trend_columns = ("predicted", "slope_per_hour", "band_width", "last_ts")

    def deduplicate_by_ts(df: DataFrame) -> DataFrame:
        return df.groupBy(*fitted.keys, "ts").agg(
            *(first(name).alias(name) for name in trend_columns)
        )

    def drop_ties(small_df: DataFrame) -> DataFrame:
        return small_df.where(~col(TIED)).select(*fitted.keys, "ts", *trend_columns)

    minute_offsets = when(
        col("ts") == col("last_ts"), sequence(lit(0), lit(horizon_minutes))
    )
    offset = or_zero("_minutes")
    return (
        fitted.gather(
            (
                drop_ties
                if TIED in fitted.types and fitted.order[0] == "ts"
                else deduplicate_by_ts
            ),
            deduplicate_by_ts,
        )
        .withColumn("_minutes", explode_outer(minute_offsets))
        .select(
            *fitted.keys,
            when(offset > 0, add_seconds(col("ts"), offset * 60))
            .otherwise(col("ts"))
            .alias("ts"),
            (offset > 0).alias("is_future"),
            *prediction_band_columns(
                col("predicted") + col("slope_per_hour") * offset / 60,
                col("band_width"),
            ),
        )
    )
