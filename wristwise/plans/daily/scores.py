"""Health scores and rule-based checks on daily metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from wristwise.functions import health
from wristwise.functions.numbers import alias_columns
from wristwise.sources.tables import read_table

AVERAGE_COLUMNS = tuple(f"avg_{metric}" for metric in health.DAILY_METRICS)


def score_wearers(days: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Compute ``n_days``, the three metric averages, any ``extra_aggregates`` and ``health_score`` per wearer."""
    wearer_stats = days.groupBy("wearer_id").agg(
        *alias_columns(health.daily_averages() | extra_aggregates)
    )
    return wearer_stats.withColumn("health_score", health.health_score())


def health_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each wearer's health score and its three components from average heart rate, steps and sleep."""
    n_metrics = sum(col(column).isNotNull().cast("int") for column in AVERAGE_COLUMNS)
    return score_wearers(read_table(spark, source, "daily_metrics")).select(
        "wearer_id",
        "n_days",
        n_metrics.alias("n_metrics"),
        *alias_columns(health.component_scores()),
        "health_score",
    )


def rule_based_risk_levels(spark: SparkSession, source: str) -> DataFrame:
    """Derive each wearer's risk level from their health score and daily rule violation count."""
    scores = score_wearers(
        read_table(spark, source, "daily_metrics"),
        n_events=F.sum(health.count_rule_violations()),
    )
    risk = health.risk_level(col("health_score"), col("n_events"))
    return scores.select(
        "wearer_id", "health_score", "n_events", risk.alias("risk_level")
    )


def daily_issue_severity(spark: SparkSession, source: str) -> DataFrame:
    """Return the severity and a one-line issue summary for each daily record."""
    return read_table(spark, source, "daily_metrics").select(
        "record_id",
        "wearer_id",
        "record_date",
        health.issue_severity().alias("severity"),
        health.issue_text().alias("issues"),
    )


def daily_anomaly_events(spark: SparkSession, source: str) -> DataFrame:
    """Explode daily records into one event per heart rate, activity or sleep rule violation."""
    events = read_table(spark, source, "daily_metrics").select(
        "*", inline(health.rule_violation_events())
    )
    return events.select(
        "record_id",
        "anomaly_type",
        "wearer_id",
        "record_date",
        "metric_value",
        "value_text",
        "severity",
    )
