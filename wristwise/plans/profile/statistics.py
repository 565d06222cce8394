"""Summary statistics and distributions of the raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    first,
    kurtosis,
    percentile_approx,
    skewness,
    sqrt,
    stddev_samp,
    var_samp,
    when,
)

from wristwise.functions.numbers import alias_columns, or_zero
from wristwise.operators.cleaning import QUARTILES, outlier_aggregates
from wristwise.operators.features import ENTROPY_BINS, entropy, entropy_bin
from wristwise.operators.joins import lookup
from wristwise.plans.inputs import SERIES_KEY, WEARER_KEY, read_feed_values
from wristwise.sources.tables import deduplicate_readings, read_feeds

QUARTILE_PROBABILITIES = (0.25, 0.5, 0.75)

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def key_metrics_overview(spark: SparkSession, source: str) -> DataFrame:
    """Compute each wearer's key heart rate, step and sleep metrics directly from the three feeds."""
    is_sleep = col("data_type") == "sleep"
    sleep_hours = col("duration_minutes") / 60
    aggregates = {
        "avg_heart_rate": avg("heart_rate"),
        "min_heart_rate": F.min("heart_rate"),
        "max_heart_rate": F.max("heart_rate"),
        "std_heart_rate": stddev_samp("heart_rate"),
        "total_steps": or_zero(F.sum("step_count")),
        "avg_steps": avg("step_count"),
        "max_steps": F.max("step_count"),
        "avg_sleep_hours": avg(sleep_hours),
        "min_sleep_hours": F.min(sleep_hours),
        "max_sleep_hours": F.max(sleep_hours),
        "sleep_records": count_if(is_sleep),
        "data_points": count_if(~is_sleep),
    }
    readings_df = deduplicate_readings(
        read_feeds(spark, source),
        "data_type",
        "heart_rate",
        "step_count",
        "duration_minutes",
    )
    return readings_df.groupBy("wearer_id").agg(*alias_columns(aggregates))


def _moment_aggs() -> dict[str, Column]:
    return {
        "n_values": count("*"),
        "mean_value": avg("value"),
        "std_value": stddev_samp("value"),
    }


def describe_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each series' count, mean, standard deviation, min, max and exact quartiles, with sleep in hours."""
    value = col("value")
    quartiles = col("quartiles")
    return (
        read_feed_values(spark, source)
        .with_columns(
            value=when(col("data_type") == "sleep", value / 60).otherwise(value)
        )
        .with_quantiles(QUARTILE_PROBABILITIES, quartiles="value")
        .aggregate(
            **_moment_aggs(),
            min_value=F.min(value),
            q1=first(quartiles[0]),
            median_value=first(quartiles[1]),
            q3=first(quartiles[2]),
            max_value=F.max(value),
        )
    )


def distribution_shape(spark: SparkSession, source: str) -> DataFrame:
    """Compute variance, range, bias-corrected skewness and kurtosis, and entropy per heart rate and step series."""
    value = col("value")
    n = col("n_values").cast("double")
    stats_df = (
        read_feed_values(spark, source, ["heart_rate", "steps"])
        .with_totals(lowest=F.min(value), highest=F.max(value))
        .with_columns(bin=entropy_bin(value, col("lowest"), col("highest")))
        .aggregate(
            n_values=count("*"),
            var_value=var_samp(value),
            range_value=F.max(value) - F.min(value),
            g1=skewness(value),
            g2=kurtosis(value),
            bin_counts=array(
                *(
                    count_if(col("bin") == bin_index)
                    for bin_index in range(ENTROPY_BINS)
                )
            ),
        )
    )

    def guard_statistic(min_count: int, statistic: Column) -> Column:
        return when(
            n >= min_count, when(col("range_value") > 0, statistic).otherwise(0.0)
        )

    return stats_df.select(
        *SERIES_KEY,
        "n_values",
        "var_value",
        "range_value",
        guard_statistic(3, col("g1") * sqrt(n * (n - 1)) / (n - 2)).alias("skew_value"),
        guard_statistic(
            4, ((n + 1) * col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
        ).alias("kurt_value"),
        entropy(col("bin_counts"), n).alias("entropy_value"),
    )


def approx_population_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each data type across wearers: exact moments, min and max, and quartiles from a mergeable sketch."""
    quartiles = percentile_approx(
        "value", list(QUARTILE_PROBABILITIES), SKETCH_ACCURACY
    )
    aggregates = _moment_aggs() | {
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "q1": quartiles[0],
        "median_value": quartiles[1],
        "q3": quartiles[2],
    }
    values_df = deduplicate_readings(
        read_feeds(spark, source).dropna(subset="value"), "data_type", "value"
    )
    return values_df.groupBy("data_type").agg(*alias_columns(aggregates))


def approx_wearer_fences(spark: SparkSession, source: str) -> DataFrame:
    """Count each wearer's heart rate outliers, using approximate quartiles to avoid sorting long series."""
    quartiles = percentile_approx("value", list(QUARTILES), SKETCH_ACCURACY)
    values_df = deduplicate_readings(
        read_feeds(spark, source, ["heart_rate"]).dropna(subset="value"), "value"
    )
    with_quartiles_df = lookup(
        values_df,
        values_df.groupBy(*WEARER_KEY).agg(quartiles.alias("quartiles")),
        WEARER_KEY,
    )
    return with_quartiles_df.groupBy(*WEARER_KEY).agg(
        *alias_columns(outlier_aggregates("value"))
    )
