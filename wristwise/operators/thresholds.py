"""Rule-based detection of threshold breaches, either immediate or sustained over consecutive readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    when,
)

from wristwise.functions.numbers import or_zero
from wristwise.operators.series import POSITION, Series


@dataclass(frozen=True)
class AlertRule:
    """Alert thresholds for one metric. Any field may be a column, so that rules can vary per series.

    ``sustained_rows`` consecutive readings must breach the same threshold; 0 or less alerts immediately.
    """

    metric_name: Column | str
    low: Column | float
    high: Column | float
    sustained_rows: Column | int


HEART_RATE_RULE = AlertRule("heart_rate", low=40, high=120, sustained_rows=10)


def flag_breaches(series: Series, column: str, rule: AlertRule) -> Series:
    """Add ``threshold_anomaly``, ``anomaly_reason`` and ``severity``. A null value breaks a run.

    High breaches are more severe under sustained rules; low breaches are more severe under immediate rules.
    """
    value = col(column)
    is_sustained = lit(rule.sustained_rows) > 0
    min_run_length = greatest(lit(rule.sustained_rows), lit(1))
    is_low = col("_low_run") >= min_run_length
    is_high = col("_high_run") >= min_run_length
    reason_prefix = (
        when(is_low & is_sustained, "Low ")
        .when(is_low, "Insufficient ")
        .when(is_high & is_sustained, "High ")
        .when(is_high, "Excessive ")
    )
    severity = (
        when(is_low, when(is_sustained, "Medium").otherwise("High"))
        .when(is_high, when(is_sustained, "High").otherwise("Medium"))
        .otherwise("Normal")
    )
    reason = coalesce(concat(reason_prefix, lit(rule.metric_name)), lit(""))
    return (
        series.with_run_lengths(_low_run=value < rule.low, _high_run=value > rule.high)
        .with_columns(
            threshold_anomaly=is_low | is_high, anomaly_reason=reason, severity=severity
        )
        .drop("_low_run", "_high_run")
    )


def find_breach_episodes(series: Series, column: str, rule: AlertRule) -> DataFrame:
    """Return one row per maximal run of breaches that is long enough to alert, with its timestamps and peak."""
    value = col(column)
    min_run_length = greatest(lit(rule.sustained_rows), lit(1))
    is_high = col("_high_run") > 0
    run_length = greatest("_low_run", "_high_run")
    breaches = (
        series.with_run_lengths(_low_run=value < rule.low, _high_run=value > rule.high)
        .with_columns(
            _run_id=col(POSITION) - run_length,
            direction=when(is_high, "high").otherwise("low"),
        )
        .where(run_length > 0)
    )
    runs_df = breaches.aggregate(
        "_run_id",
        "direction",
        first_id=F.max(when(run_length == 1, col(series.row_id))),
        start_ts=F.min("ts"),
        alert_ts=F.max(when(run_length == min_run_length, col("ts"))),
        end_ts=F.max("ts"),
        n_readings=count("*"),
        peak=when(col("direction") == "high", F.max(value)).otherwise(F.min(value)),
        mean=avg(value),
    )
    return runs_df.where(col("alert_ts").isNotNull()).drop("_run_id")


def sweep_thresholds(
    series: Series,
    column: str,
    lows: Sequence[int],
    highs: Sequence[int],
    run_lengths: Sequence[int],
) -> DataFrame:
    """Count flagged readings (``n_flagged``) and series (``n_series``) per direction, threshold and run length.

    Run lengths for all thresholds are computed in one pass, then compared with each candidate minimum length.
    """
    value = col(column)
    breach_conditions = [value < limit for limit in lows] + [
        value > limit for limit in highs
    ]
    run_conditions = {
        f"_run_{i}": condition for i, condition in enumerate(breach_conditions)
    }
    series_counts_df = (
        series.with_run_lengths(**run_conditions)
        .where((value < max(lows)) | (value > min(highs)))
        .map(
            lambda df: df.select(
                *series.keys, posexplode(array(*run_conditions)).alias("_limit", "_run")
            )
        )
        .where(col("_run") > 0)
        .aggregate(
            "_limit", _counts=array(*(count_if(col("_run") >= n) for n in run_lengths))
        )
    )
    totals_df = (
        series_counts_df.select(
            "_limit", posexplode("_counts").alias("_length", "_count")
        )
        .groupBy("_limit", "_length")
        .agg(
            F.sum("_count").alias("n_flagged"),
            count_if(col("_count") > 0).alias("n_series"),
        )
    )
    param_grid_df = (
        totals_df.sparkSession.range(1, numPartitions=1)
        .select(posexplode(lit([*lows, *highs])).alias("_limit", "limit"))
        .select(
            "*", posexplode(lit(list(run_lengths))).alias("_length", "sustained_rows")
        )
    )
    return param_grid_df.join(totals_df, ["_limit", "_length"], "left").select(
        when(col("_limit") < len(lows), "low").otherwise("high").alias("direction"),
        "limit",
        "sustained_rows",
        *(or_zero(name).alias(name) for name in ("n_flagged", "n_series")),
    )
