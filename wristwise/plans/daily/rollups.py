"""Daily and nightly aggregates of the intraday feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from wristwise.functions.health import minutes_asleep
from wristwise.functions.numbers import clip_negative
from wristwise.functions.times import add_seconds
from wristwise.plans.daily.scores import score_wearers
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import deduplicate_readings, read_feeds, read_table

# Sleep is bucketed into noon-to-noon nights and checked against the normal (min, max) duration in minutes.
NIGHT_STARTS_HOUR = 12
NORMAL_SLEEP_MINUTES = (180, 720)


def _aggregate_feeds_by_day(spark: SparkSession, source: str) -> DataFrame:
    derived_columns = {
        "record_date": col("ts").cast("date"),
        "steps": clip_negative(col("step_count")),
        "asleep": minutes_asleep(),
    }
    readings = (
        read_feeds(spark, source)
        .where(col("ts").isNotNull())
        .withColumns(derived_columns)
    )
    return (
        deduplicate_readings(readings, "data_type", "heart_rate", *derived_columns)
        .groupBy("wearer_id", "record_date")
        .agg(
            avg("heart_rate").alias("heart_rate"),
            F.sum("steps").cast("double").alias("steps"),
            (F.sum("asleep") / 60).alias("sleep_hours"),
            count("*").alias("n_readings"),
        )
    )


def daily_rollup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate the three feeds by wearer and UTC date into a wide table, and write it as ``days``."""
    return JobOutput(spark, output, "daily_rollup").write(
        "days", _aggregate_feeds_by_day(spark, source)
    )


def intraday_health_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compare each wearer's health score from the raw feeds with the score from the stored daily metrics."""
    stored_scores = score_wearers(read_table(spark, source, "daily_metrics"))
    return (
        score_wearers(_aggregate_feeds_by_day(spark, source))
        .join(
            stored_scores.select(
                "wearer_id", col("health_score").alias("stored_score")
            ),
            "wearer_id",
            "left",
        )
        .withColumn("score_gap", col("health_score") - col("stored_score"))
    )


def nightly_sleep_check(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sleep segments per wearer and night. Severity is High for too little sleep and Medium for too much."""
    night_date = add_seconds(col("ts"), -NIGHT_STARTS_HOUR * 3600).cast("date")
    minutes, (min_minutes, max_minutes) = (
        F.round("sleep_minutes", 6),
        NORMAL_SLEEP_MINUTES,
    )
    severity = (
        when(minutes < min_minutes, "High")
        .when(minutes > max_minutes, "Medium")
        .otherwise("Normal")
    )
    segments = read_table(spark, source, "sleep_readings").dropna(
        subset=["ts", "duration_minutes"]
    )
    segments = segments.withColumns(
        {"night_date": night_date, "asleep": minutes_asleep()}
    )
    return (
        deduplicate_readings(segments, "night_date", "asleep")
        .groupBy("wearer_id", "night_date")
        .agg(count("*").alias("n_segments"), F.sum("asleep").alias("sleep_minutes"))
        .withColumns({"sleep_hours": col("sleep_minutes") / 60, "severity": severity})
    )
