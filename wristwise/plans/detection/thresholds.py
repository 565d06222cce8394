"""Queries that check readings against fixed or per-wearer thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from wristwise.functions.numbers import TOLERANCE, alias_columns, percent
from wristwise.operators.groups import GROUP_ROWS
from wristwise.operators.series import Series
from wristwise.operators.thresholds import (
    HEART_RATE_RULE,
    AlertRule,
    find_breach_episodes,
    flag_breaches,
    sweep_thresholds,
)
from wristwise.plans.inputs import SERIES_KEY, read_feed_series, read_heart_rate_series
from wristwise.plans.preprocess.alignment import resample_heart_rate_by_minute
from wristwise.plans.preprocess.tracker_files import load_aligned_series
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import (
    VALUE_COLUMNS,
    read_rules,
    read_table,
    union_by_name,
)

RULE_FIELDS = ("min_threshold", "max_threshold", "sustained_rows")
ALERT_COLUMNS = (
    "reading_id",
    "wearer_id",
    "ts",
    "heart_rate",
    "anomaly_reason",
    "severity",
)

# Parameter grid for the sensitivity sweep.
SWEEP_LOWS = (20, 30, 40, 50, 60)
SWEEP_HIGHS = (100, 120, 140, 160, 180)
SWEEP_RUN_LENGTHS = (0, 5, 10, 20, 30)

RuleOverrides = Mapping[str, Mapping[str, float]]


def threshold_detection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    overrides: RuleOverrides | None = None,
) -> DataFrame:
    """Flag immediate or sustained breaches of each data type's thresholds, with reason and severity.

    ``overrides`` replaces stored thresholds for this run, e.g. ``{"heart_rate": {"max_threshold": 140}}``.
    Writes all ``readings`` with their flags, the flagged ones as ``anomalies``, and a ``report`` of counts, rates
    and thresholds per series.
    """
    out = JobOutput(spark, output, "threshold_detection")
    scored = flag_feeds_by_rules(spark, source, overrides or {}).rows.withColumnRenamed(
        "value", "metric_value"
    )
    columns = [
        "data_type",
        "reading_id",
        "wearer_id",
        "ts",
        "metric_value",
        "threshold_anomaly",
        "anomaly_reason",
        "severity",
    ]
    readings = out.write("readings", scored.select(*columns, *RULE_FIELDS))
    anomalies = (
        readings.select(columns).where("threshold_anomaly").drop("threshold_anomaly")
    )
    report = readings.groupBy(*SERIES_KEY, *RULE_FIELDS).agg(
        *alias_columns(_anomaly_count_aggs())
    )
    out.write_all({"anomalies": anomalies, "report": report})
    return readings.select(columns)


def upload_threshold_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    overrides: RuleOverrides | None = None,
    aligned: str | None = None,
) -> DataFrame:
    """Preprocess each wearer's latest tracker files and raise threshold alerts on their one-minute grid.

    Writes ``alerts``, a ``report`` of counts, rates and thresholds per series, and the preprocessing job's tables
    under ``preprocessing``. ``aligned`` names a stored aligned table to use as input instead. A minute in which
    no sleep period starts is not flagged as insufficient sleep.
    """
    out = JobOutput(spark, output, "upload_threshold_alerts")
    minute_series = _join_rules(
        load_aligned_series(spark, source, out, aligned),
        read_rules(spark, source),
        overrides or {},
    )
    measured = when((col("data_type") != "sleep") | (col("value") != 0), col("value"))
    rule = replace(
        _rule_from_columns(),
        low=col("min_threshold") - TOLERANCE,
        high=col("max_threshold") + TOLERANCE,
    )
    scored = flag_breaches(
        minute_series.with_columns(measured=measured), "measured", rule
    )
    flagged = scored.rows.where("threshold_anomaly").withColumnsRenamed(
        {"ts": "bin_start", "value": "metric_value"}
    )
    columns = [
        *SERIES_KEY,
        "bin_start",
        "metric_value",
        "is_outlier",
        "anomaly_reason",
        "severity",
    ]
    alerts = out.write("alerts", flagged.select(columns))
    counts = _join_rules(
        _alert_counts(minute_series, alerts), read_rules(spark, source), overrides or {}
    )
    out.write(
        "report",
        counts.aggregate(
            *RULE_FIELDS, **_anomaly_count_aggs(F.sum("n_minutes"), F.max("n_alerts"))
        ),
    )
    return alerts


def threshold_detection_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the threshold anomaly count and rate per series, and each wearer's rate across all data types."""
    wearer_window = Window.partitionBy("wearer_id")
    overall_rate = percent(
        F.sum("anomalies_detected").over(wearer_window),
        F.sum("total_records").over(wearer_window),
    )
    return (
        flag_feeds_by_rules(spark, source, {})
        .aggregate(**_anomaly_count_aggs())
        .withColumn("detection_rate_pct", overall_rate)
    )


def personal_threshold_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return heart rate alerts using each wearer's own thresholds and run length, falling back to the defaults."""
    settings = read_table(spark, source, "wearer_settings").select(
        "wearer_id", "hr_min", "hr_max", "sustained_rows"
    )
    rule = replace(
        HEART_RATE_RULE,
        low=coalesce("hr_min", lit(HEART_RATE_RULE.low)),
        high=coalesce("hr_max", lit(HEART_RATE_RULE.high)),
        sustained_rows=coalesce("sustained_rows", lit(HEART_RATE_RULE.sustained_rows)),
    )
    series = read_heart_rate_series(spark, source).with_table(settings, "left")
    return (
        flag_breaches(series, "heart_rate", rule)
        .rows.where("threshold_anomaly")
        .select(*ALERT_COLUMNS)
    )


def aligned_threshold_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return sustained heart rate alerts on the cleaned one-minute grid, where ten rows span ten elapsed minutes.

    ``n_observed`` counts how many of those minutes were measured rather than interpolated.
    """
    rule = replace(
        HEART_RATE_RULE,
        low=HEART_RATE_RULE.low - TOLERANCE,
        high=HEART_RATE_RULE.high + TOLERANCE,
    )
    minute_series = flag_breaches(
        resample_heart_rate_by_minute(spark, source), "heart_rate", rule
    )
    # All ten minutes of an alert breach a threshold, so in-range minutes can be filtered out before counting.
    breaches = minute_series.where(~col("heart_rate").between(rule.low, rule.high))
    with_counts = breaches.with_trailing(
        rule.sustained_rows, n_observed=count_if(col("n_readings") > 0)
    ).rows
    return with_counts.where("threshold_anomaly").select(
        "wearer_id",
        "bin_start",
        "heart_rate",
        col("n_observed").cast("int"),
        "anomaly_reason",
        "severity",
    )


def sustained_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sustained heart rate alerts into episodes, each with its start, alert time, end and peak."""
    return find_breach_episodes(
        read_heart_rate_series(spark, source), "heart_rate", HEART_RATE_RULE
    ).select(
        "wearer_id",
        col("first_id").alias("first_reading_id"),
        "direction",
        "start_ts",
        "alert_ts",
        "end_ts",
        "n_readings",
        col("peak").alias("peak_heart_rate"),
        col("mean").alias("avg_heart_rate"),
    )


def threshold_sensitivity_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Count the readings and wearers that each combination of heart rate threshold and run length would flag."""
    sweep_results = sweep_thresholds(
        read_heart_rate_series(spark, source),
        "heart_rate",
        SWEEP_LOWS,
        SWEEP_HIGHS,
        SWEEP_RUN_LENGTHS,
    )
    return sweep_results.withColumnsRenamed(
        {"limit": "limit_bpm", "n_series": "n_wearers"}
    )


def flag_feeds_by_rules(
    spark: SparkSession, source: str, overrides: RuleOverrides
) -> Series:
    """Flag the readings of all feeds using the stored rules with ``overrides`` applied."""
    series = _join_rules(
        read_feed_series(spark, source), read_rules(spark, source), overrides
    )
    return flag_breaches(series, "value", _rule_from_columns())


def _rule_from_columns() -> AlertRule:
    return AlertRule(*map(col, ("metric_name", *RULE_FIELDS)))


def _join_rules(series: Series, rules: DataFrame, overrides: RuleOverrides) -> Series:
    fields = {name: col(name) for name in ("metric_name", *RULE_FIELDS)}
    for data_type, field_overrides in overrides.items():
        if data_type not in VALUE_COLUMNS or not set(field_overrides) <= set(
            RULE_FIELDS
        ):
            raise ValueError(
                f"Cannot override {sorted(field_overrides)} of {data_type!r}; limits are {', '.join(RULE_FIELDS)}"
            )
        rule_values = {
            "metric_name": coalesce("metric_name", lit(VALUE_COLUMNS[data_type])),
            **field_overrides,
        }
        for name, value in rule_values.items():
            fields[name] = when(col("data_type") == data_type, value).otherwise(
                fields[name]
            )
    return series.map(lambda df: df.join(rules, "data_type", "left")).with_columns(
        **fields
    )


def _alert_counts(minute_series: Series, alerts: DataFrame) -> Series:
    """Return one row per series with ``n_minutes`` and ``n_alerts``, without rescanning the grid."""
    counts = {"n_minutes": F.sum(GROUP_ROWS), "n_alerts": count("severity")}
    return Series(
        SERIES_KEY,
        (),
        union_by_name([minute_series.sizes, alerts])
        .groupBy(*SERIES_KEY)
        .agg(*alias_columns(counts)),
    )


def _anomaly_count_aggs(
    total: Column | None = None, flagged: Column | None = None
) -> dict[str, Column]:
    """Build the report's aggregate expressions. By default they count all scored rows and the flagged ones."""
    total = count("*") if total is None else total
    flagged = count_if("threshold_anomaly") if flagged is None else flagged
    return {
        "total_records": total,
        "anomalies_detected": flagged,
        "anomaly_pct": percent(flagged, total),
    }
