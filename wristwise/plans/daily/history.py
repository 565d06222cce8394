"""Rolling averages, trends, outliers and z-scores over each wearer's daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from wristwise.functions.health import DAILY_METRICS, goal_met, step_band
from wristwise.functions.numbers import TOLERANCE, alias_columns
from wristwise.functions.vectors import coordinate_columns
from wristwise.operators.cleaning import QUARTILES, outlier_aggregates
from wristwise.operators.groups import Groups
from wristwise.operators.residuals import with_rolling_mean
from wristwise.operators.scaling import standardize
from wristwise.operators.series import POSITION
from wristwise.plans.inputs import WEARER_KEY, read_daily_series
from wristwise.sources.tables import read_table


def daily_chart_series(spark: SparkSession, source: str) -> DataFrame:
    """Return daily dashboard chart data: seven-day rolling mean heart rate, step band and step goal flag."""
    return with_rolling_mean(
        read_daily_series(spark, source), "heart_rate", 7, "heart_rate_avg7"
    ).rows.select(
        "record_id",
        "wearer_id",
        "record_date",
        "heart_rate_avg7",
        step_band().alias("step_band"),
        goal_met().alias("goal_met"),
    )


def half_period_trend(spark: SparkSession, source: str) -> DataFrame:
    """Classify each metric as up, down or flat by comparing its means over the two halves of a wearer's history."""
    is_first_half = col(POSITION) < greatest(floor(col("n_days") / 2), lit(1))
    metric_aggregates = (
        {
            "metric": lit(metric),
            "earlier_mean": avg(when(is_first_half, col(metric))),
            "later_mean": avg(when(~is_first_half, col(metric))),
        }
        for metric in DAILY_METRICS
    )
    difference = col("later_mean") - col("earlier_mean")
    mean_change = col("mean_change")
    return (
        read_daily_series(spark, source)
        .with_position()
        .with_totals(n_days=count("*"))
        .aggregate(
            metrics=array(
                *(struct(*alias_columns(fields)) for fields in metric_aggregates)
            )
        )
        .select("wearer_id", inline("metrics"))
        .withColumn(
            "mean_change",
            when(F.abs(difference) >= TOLERANCE, difference).otherwise(0.0),
        )
        .withColumn(
            "direction",
            when(mean_change > 0, "up").when(mean_change < 0, "down").otherwise("flat"),
        )
    )


def daily_iqr_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the IQR bounds and outliers for each wearer and daily metric."""
    days = read_table(spark, source, "daily_metrics")
    metric_values = days.unpivot(
        ["wearer_id", "record_id"], list(DAILY_METRICS), "metric", "value"
    ).dropna(subset="value")
    groups = Groups.of(metric_values, ["wearer_id", "metric"], ["record_id"])
    return groups.with_quantiles(QUARTILES, quartiles="value").aggregate(
        **outlier_aggregates("value")
    )


def standardize_daily_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Prepare daily metrics for modelling: impute nulls with the wearer's mean and add unit-variance z-scores."""
    wearer_groups = Groups.of(
        read_table(spark, source, "daily_metrics"), WEARER_KEY, ["record_id"]
    )
    imputed_columns = (
        coalesce(metric, col("means")[i]).alias(metric)
        for i, metric in enumerate(DAILY_METRICS)
    )
    return standardize(wearer_groups, DAILY_METRICS).rows.select(
        "record_id", "wearer_id", *imputed_columns, *coordinate_columns(DAILY_METRICS)
    )
