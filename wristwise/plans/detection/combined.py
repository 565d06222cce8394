"""Queries that run several anomaly detectors over the same readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from wristwise.functions.numbers import null_to_false, alias_columns, percent
from wristwise.functions.vectors import POINT, array_sum
from wristwise.operators.changepoints import apply_trends, fit_trends
from wristwise.operators.cleaning import flag_outliers
from wristwise.operators.kmeans import KMeans, flag_distance_outliers
from wristwise.operators.residuals import (
    DEFAULT_SIGMA_THRESHOLD,
    flag_rolling_residuals,
)
from wristwise.operators.series import Series
from wristwise.operators.thresholds import HEART_RATE_RULE, flag_breaches
from wristwise.plans.detection.residuals import TREND_COLUMNS, flag_trend_anomalies
from wristwise.plans.detection.thresholds import RuleOverrides, flag_feeds_by_rules
from wristwise.plans.inputs import (
    READING_COLUMNS,
    SERIES_KEY,
    read_feed_series,
    read_heart_rate_series,
)
from wristwise.session import materialize
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import union_by_name

# Normal (min, max) range of a single reading, by data type. Bounds are inclusive.
NORMAL_RANGES = {"heart_rate": (40, 120), "steps": (0, 1000), "sleep": (180, 600)}

METHOD_FLAGS = ("threshold_anomaly", "residual_anomaly", "cluster_anomaly")


def combined_anomaly_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flag anomalous readings using range thresholds, rolling mean residuals and distance to the nearest centroid.

    Writes all ``readings``, ``anomalies_csv`` (readings flagged by any detector) and per-series ``counts``.
    """
    out = JobOutput(spark, output, "combined_anomaly_export")
    with read_feed_series(spark, source).with_position().cached() as series:
        readings = out.write("readings", _apply_all_detectors(series))
    counts = {"n_readings": count("*")} | {
        f"n_{flag}": count_if(flag) for flag in (*METHOD_FLAGS, "is_anomaly")
    }
    out.write(
        "anomalies_csv",
        readings.where("is_anomaly").drop("cluster_centre", "is_anomaly"),
        file_format="csv",
    )
    out.write("counts", readings.groupBy(*SERIES_KEY).agg(*alias_columns(counts)))
    return readings


def _apply_all_detectors(series: Series) -> DataFrame:
    value = col("value")
    data_type = col("data_type")
    is_out_of_range = coalesce(
        *(
            when(data_type == type_name, ~value.between(*bounds))
            for type_name, bounds in NORMAL_RANGES.items()
        )
    )
    flagged = flag_rolling_residuals(
        _flag_level_outliers(series), "value"
    ).rows.withColumn("threshold_anomaly", null_to_false(is_out_of_range))
    threshold_flag, residual_flag, cluster_flag = map(col, METHOD_FLAGS)
    return flagged.select(
        "data_type",
        *READING_COLUMNS,
        value.alias("metric_value"),
        threshold_flag,
        residual_flag,
        "cluster_centre",
        cluster_flag,
        (threshold_flag | residual_flag | cluster_flag).alias("is_anomaly"),
    )


def _flag_level_outliers(series: Series) -> Series:
    """Fit one-dimensional k-means (k=3) per series and flag outliers by distance to their centroid.

    If a series has fewer than three distinct values, each value is its own centroid.
    """
    value = col("value")
    points = series.with_columns(**{POINT: array(value)})
    kmeans = KMeans(dimensions=1)
    centroids = kmeans.fit(points.where(value.isNotNull()), 3)
    clustered = kmeans.assign(points, centroids, "left").with_columns(
        cluster_centre=coalesce(col("centre")[0], value)
    )
    flagged = flag_distance_outliers(
        clustered.with_columns(distance=F.abs(value - col("cluster_centre")))
    )
    return flagged.drop(POINT, "centre", "cluster_id", "distance")


def anomaly_detail_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    overrides: RuleOverrides | None = None,
    deviations: float = DEFAULT_SIGMA_THRESHOLD,
) -> DataFrame:
    """Return threshold and trend residual anomalies from all feeds, with their reasons, for review.

    Writes ``threshold_anomalies`` and ``residual_anomalies``. A reading flagged by both has one row per ``method``.
    """
    out = JobOutput(spark, output, "anomaly_detail_tables")
    detail_columns = [
        "data_type",
        *READING_COLUMNS,
        col("value").alias("metric_value"),
        "anomaly_reason",
        "severity",
    ]
    threshold_anomalies = flag_feeds_by_rules(
        spark, source, overrides or {}
    ).rows.where("threshold_anomaly")
    with read_feed_series(
        spark, source, values_only=True
    ).with_position().cached() as series:
        fitted = apply_trends(series, materialize(fit_trends(series, "value")), "value")
        residual_anomalies = flag_trend_anomalies(fitted, "value", deviations).where(
            "residual_anomaly"
        )
        anomalies_by_method = {
            "threshold": threshold_anomalies.select(detail_columns),
            "residual": residual_anomalies.select(*detail_columns, *TREND_COLUMNS),
        }
        written_tables = out.write_all(
            {f"{method}_anomalies": df for method, df in anomalies_by_method.items()}
        )
    return union_by_name(
        df.select(lit(method).alias("method"), "*")
        for method, df in zip(anomalies_by_method, written_tables.values())
    )


def detector_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Measure agreement between the sustained threshold, rolling residual and IQR detectors on heart rate readings."""
    series = flag_breaches(
        read_heart_rate_series(spark, source), "heart_rate", HEART_RATE_RULE
    )
    flagged = flag_outliers(
        flag_rolling_residuals(series, "heart_rate"), ["heart_rate"]
    )
    flag_columns = ["threshold_anomaly", "residual_anomaly", "iqr_outlier"]
    combination_counts = (
        flagged.with_columns(iqr_outlier=col("heart_rate_outlier"))
        .aggregate(*flag_columns, n=count("*"))
        .groupBy(flag_columns)
        .agg(F.sum("n").alias("n_readings"), count("*").alias("n_wearers"))
    )
    # Three flags yield at most eight rows, so it is safe to collect them into one array to compute the total.
    collected_counts = combination_counts.agg(collect_list(struct("*")).alias("all"))
    total = array_sum(col("all.n_readings")).alias("total")
    counts_with_total = collected_counts.select(inline("all"), total)
    return counts_with_total.withColumn(
        "share_pct", percent(col("n_readings"), col("total"))
    ).drop("total")
