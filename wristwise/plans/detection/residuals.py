"""Residual-based anomaly detection queries that compare readings with a fitted trend or rolling mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    first,
    row_number,
    sequence,
    stddev_samp,
)

from wristwise.functions.numbers import null_to_false, alias_columns, percent
from wristwise.operators.changepoints import apply_trends, fit_trends
from wristwise.operators.features import SHAPE_WINDOW
from wristwise.operators.residuals import (
    DEFAULT_SIGMA_THRESHOLD,
    flag_by_zscore,
    flag_rolling_residuals,
    flag_outside_band,
)
from wristwise.operators.series import POSITION, Series
from wristwise.operators.trend import (
    prediction_band_columns,
    fit_error_aggregates,
    fit_line,
    forecast,
)
from wristwise.plans.detection.clusters import ACTIVITY_TYPES, detect_rare_windows
from wristwise.plans.inputs import (
    READING_COLUMNS,
    SERIES_KEY,
    read_feed_series,
    read_heart_rate_series,
    wearer_series,
)
from wristwise.session import run_concurrently
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import FEED_TABLES, VALUE_COLUMNS, read_feeds, read_table

DETECTION_HORIZON = 50
TREND_COLUMNS = ("predicted", "yhat_lower", "yhat_upper", "residual", "threshold")
VERDICT_COLUMNS = ("residual_anomaly", "anomaly_reason", "severity")


def residual_detection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deviations: float = DEFAULT_SIGMA_THRESHOLD,
    horizon_minutes: int = DETECTION_HORIZON,
    data_type: str = "heart_rate",
) -> DataFrame:
    """Fit a trend with changepoints to each wearer's ``data_type`` readings and flag residual anomalies.

    A reading is anomalous if it is outside the 95% prediction band or more than ``deviations`` residual standard
    deviations from the trend. Writes ``trends``, ``forecast``, all ``readings`` with their flags, ``anomalies`` with
    reason and severity, a per-wearer ``report``, and ``unfitted`` (wearers with fewer than two usable timestamps).
    """
    out = JobOutput(spark, output, "residual_detection")
    with wearer_series(
        spark, source, data_type, values_only=True
    ).with_position().cached() as series:
        feed = read_table(spark, source, FEED_TABLES[data_type])
        readings = _detect_residual_anomalies(
            out, feed, series, VALUE_COLUMNS[data_type], deviations, horizon_minutes
        )
    return readings.drop("position", "anomaly_reason")


def step_residual_detection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    data_types: Sequence[str] = ACTIVITY_TYPES,
    deviations: float = DEFAULT_SIGMA_THRESHOLD,
    horizon_minutes: int = DETECTION_HORIZON,
) -> DataFrame:
    """Flag residual anomalies in step and sleep readings, and mark readings in windows that belong to rare clusters.

    Writes the same tables as ``residual_detection``, keyed by wearer and data type. The cluster detection tables
    are written to the ``cluster_detection`` subdirectory.
    """
    out = JobOutput(spark, output, "step_residual_detection")
    with read_feed_series(
        spark, source, data_types, values_only=True
    ).with_position().cached() as series:
        feeds = read_feeds(spark, source, data_types)
        readings, windows = run_concurrently(
            spark,
            lambda: _detect_residual_anomalies(
                out, feeds, series, "value", deviations, horizon_minutes
            ),
            lambda: detect_rare_windows(
                JobOutput(spark, f"{out.path}/cluster_detection"), series, "value"
            ),
        )
    window_start = col("window_id") * (SHAPE_WINDOW // 2)
    window_positions = explode(
        sequence(window_start, window_start + SHAPE_WINDOW - 1)
    ).alias("position")
    anomalous_positions = (
        windows.where("cluster_anomaly")
        .select(*SERIES_KEY, window_positions, "cluster_anomaly")
        .distinct()
    )
    return readings.join(anomalous_positions, [*SERIES_KEY, "position"], "left").select(
        "data_type",
        *READING_COLUMNS,
        col("value").alias("metric_value"),
        *TREND_COLUMNS,
        *VERDICT_COLUMNS,
        null_to_false(col("cluster_anomaly")).alias("cluster_anomaly"),
    )


def flag_trend_anomalies(fitted: Series, column: str, deviations: float) -> DataFrame:
    """Return the readings of a fitted series with their ``position``, ``TREND_COLUMNS`` and ``VERDICT_COLUMNS``."""
    return flag_outside_band(fitted, deviations).rows.select(
        *(key for key in fitted.keys if key not in READING_COLUMNS),
        *READING_COLUMNS,
        col(POSITION).alias("position"),
        column,
        *prediction_band_columns(col("predicted"), col("band_width"), "predicted"),
        "residual",
        "threshold",
        *VERDICT_COLUMNS,
    )


def _detect_residual_anomalies(
    out: JobOutput,
    feed: DataFrame,
    series: Series,
    column: str,
    deviations: float,
    horizon_minutes: int,
) -> DataFrame:
    """Fit trends, flag residual anomalies, write the output tables and return ``readings``."""
    keys = list(series.keys)
    trends = out.write("trends", fit_trends(series, column))
    fitted = apply_trends(series, trends, column)
    tables = {
        "readings": flag_trend_anomalies(fitted, column, deviations),
        "forecast": forecast(fitted, horizon_minutes),
        "unfitted": feed.select(keys).distinct().join(trends, keys, "left_anti"),
    }
    readings = out.write_all(tables)["readings"]
    report_aggregates = fit_error_aggregates() | {
        "n_readings": count("*"),
        "n_anomalies": count_if("residual_anomaly"),
        "anomaly_pct": percent(count_if("residual_anomaly"), count("*")),
        "residual_mean": avg("residual"),
        "residual_std": stddev_samp("residual"),
        "threshold": first("threshold"),
    }
    anomalies = readings.where("residual_anomaly").drop("residual_anomaly")
    out.write_all(
        {
            "anomalies": anomalies,
            "report": readings.groupBy(keys).agg(*alias_columns(report_aggregates)),
        }
    )
    return readings


def _fit_linear_trends(spark: SparkSession, source: str) -> Series:
    return fit_line(
        read_heart_rate_series(spark, source, values_only=True), "heart_rate"
    )


def residual_zscore_anomalies(
    spark: SparkSession, source: str, deviations: float = DEFAULT_SIGMA_THRESHOLD
) -> DataFrame:
    """Return heart rate readings with anomalous residuals from the wearer's linear trend, along with their z-scores."""
    anomalies = flag_by_zscore(
        _fit_linear_trends(spark, source), deviations
    ).rows.where("residual_anomaly")
    return anomalies.select(
        *READING_COLUMNS, "heart_rate", "predicted", "residual", "anomaly_score"
    )


def linear_residual_report(
    spark: SparkSession, source: str, deviations: float = DEFAULT_SIGMA_THRESHOLD
) -> DataFrame:
    """Count each wearer's heart rate anomalies against the linear trend's prediction band, overall and by severity."""
    severity = col("severity")
    return flag_outside_band(_fit_linear_trends(spark, source), deviations).aggregate(
        **{
            name: first(name)
            for name in ("n_readings", "residual_std", "threshold", "band_width")
        },
        n_anomalies=count_if("residual_anomaly"),
        n_high=count_if(severity == "High"),
        n_medium=count_if(severity == "Medium"),
        anomaly_pct=percent(count_if("residual_anomaly"), count("*")),
    )


def rolling_residual_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Return each heart rate reading's ten-reading rolling mean, residual and anomaly flag."""
    flagged = flag_rolling_residuals(
        read_heart_rate_series(spark, source), "heart_rate"
    ).rows
    return flagged.select(
        *READING_COLUMNS, "rolling_mean", "residual", "residual_anomaly"
    )


def top_deviations_per_wearer(
    spark: SparkSession, source: str, n_readings: int = 5
) -> DataFrame:
    """Return each wearer's top heart rate readings by absolute residual from the linear trend, for manual review."""
    # Spark applies the top-N limit within each partition before the window's shuffle, so this scales to long series.
    rank_window = Window.partitionBy("wearer_id").orderBy(
        F.round(F.abs("residual"), 6).desc(), "ts", "reading_id"
    )
    ranked = _fit_linear_trends(spark, source).rows.withColumn(
        "deviation_rank", row_number().over(rank_window)
    )
    top_readings = ranked.where(col("deviation_rank") <= n_readings)
    return top_readings.select(
        "wearer_id", "deviation_rank", "reading_id", "ts", "heart_rate", "residual"
    )
