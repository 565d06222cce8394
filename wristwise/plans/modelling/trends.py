"""Trend fitting and forecasting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first

from wristwise.functions.numbers import exceeds, percent
from wristwise.functions.times import add_seconds
from wristwise.operators.changepoints import (
    MIN_CHANGE,
    apply_trends,
    fit_trends,
    detect_slope_changes,
    forecast_with_uncertainty,
)
from wristwise.operators.trend import (
    HORIZON_MINUTES,
    fit_error_aggregates,
    fit_line,
    forecast,
)
from wristwise.plans.inputs import SERIES_KEY, read_feed_series, read_heart_rate_series
from wristwise.session import materialize
from wristwise.sources.store import JobOutput


def linear_trend_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a least-squares line to each series and return its parameters and error metrics."""
    fit_params = {
        name: first(name)
        for name in ("n_readings", "first_ts", "start_value", "slope_per_hour")
    }
    return fit_line(
        read_feed_series(spark, source, values_only=True), "value"
    ).aggregate(**fit_params, **fit_error_aggregates())


def linear_trend_forecast(
    spark: SparkSession, source: str, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Return each wearer's linear heart rate trend over the history and forecast horizon, with a 95% interval."""
    return forecast(
        fit_line(read_heart_rate_series(spark, source, values_only=True), "heart_rate"),
        horizon_minutes,
    )


def changepoint_trend_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon_minutes: int = HORIZON_MINUTES,
) -> DataFrame:
    """Fit a piecewise linear trend to each series and forecast it with a 95% prediction interval.

    Writes ``trends`` (model parameters), ``errors`` (MAE and RMSE) and ``forecast``.
    """
    out = JobOutput(spark, output, "changepoint_trend_forecast")
    with read_feed_series(
        spark, source, values_only=True
    ).with_position().cached() as series:
        fitted = apply_trends(
            series, out.write("trends", fit_trends(series, "value")), "value"
        )
        tables = {
            "forecast": forecast(fitted, horizon_minutes),
            "errors": fitted.aggregate(**fit_error_aggregates()),
        }
        return out.write_all(tables)["forecast"]


def trend_changepoints(
    spark: SparkSession, source: str, min_change: float = MIN_CHANGE
) -> DataFrame:
    """Detect significant changepoints in each series' fitted trend, reporting slopes per hour.

    ``evidence`` is the slope change in standard errors and must be at least 3.5. ``relative_change`` is its effect
    over the length of the history, as a fraction of the series' largest value, and must be at least ``min_change``.
    """
    return detect_slope_changes(
        read_feed_series(spark, source, values_only=True), "value", min_change
    )


def forecast_trend_uncertainty(
    spark: SparkSession, source: str, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Forecast each series with a 95% prediction interval that widens to allow for slope changes like its past ones.

    The interval combines observation noise (``noise_std``) with trend uncertainty (``trend_std``).
    """
    trends = materialize(
        fit_trends(read_feed_series(spark, source, values_only=True), "value")
    )
    return forecast_with_uncertainty(trends, SERIES_KEY, horizon_minutes)


def forecast_backtest(
    spark: SparkSession, source: str, horizon_minutes: int = HORIZON_MINUTES
) -> DataFrame:
    """Backtest each series' trend forecast, using its last ``horizon_minutes`` as the holdout set.

    ``coverage_pct`` is the percentage of holdout readings inside the 95% prediction interval. Series that are
    too short to leave any training data are excluded.
    """
    series = (
        read_feed_series(spark, source, values_only=True)
        .in_order()
        .with_totals(end_ts=F.max("ts"))
    )
    is_holdout = col("ts") > add_seconds(col("end_ts"), -60 * horizon_minutes)
    trends = materialize(fit_trends(series.where(~is_holdout), "value"))
    return apply_trends(series.where(is_holdout), trends, "value").aggregate(
        n_fitted=first("n_readings"),
        n_held_out=count("*"),
        **fit_error_aggregates(),
        coverage_pct=percent(
            count_if(~exceeds(F.abs("residual"), col("band_width"))), count("*")
        ),
    )
