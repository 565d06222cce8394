"""Streaming jobs for the heart rate feed. Late readings are always accepted, and duplicates are counted once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from wristwise.functions.numbers import null_to_false
from wristwise.functions.times import FREQUENCIES
from wristwise.operators.series import Series
from wristwise.operators.thresholds import HEART_RATE_RULE, flag_breaches
from wristwise.plans.detection.thresholds import ALERT_COLUMNS
from wristwise.plans.ingest.merges import logged, merge_bins
from wristwise.plans.inputs import READING_ORDER, WEARER_KEY
from wristwise.session import materialize
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import stream_table
from wristwise.streaming.runner import run_stream

WEARER_DAY_KEY = ("wearer_id", "day")


def stream_heart_rate_bins(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update five-minute heart rate aggregates as readings arrive. Writes ``bins`` and ``readings``."""
    out = JobOutput(spark, output, "stream_heart_rate_bins")
    aggregations = {
        "n_values": count("*"),
        "avg_heart_rate": avg("heart_rate"),
        "min_heart_rate": F.min("heart_rate"),
        "max_heart_rate": F.max("heart_rate"),
    }
    stream = stream_table(spark, source, "heart_rate_readings", files_per_batch).dropna(
        subset="heart_rate"
    )
    merge_batch = partial(merge_bins, out, FREQUENCIES["5min"], aggregations)
    return run_stream(
        stream.drop("received_at"), merge_batch, out, "bins", interval
    ).drop("day")


def stream_sustained_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise sustained heart rate alerts on the live feed, and add or retract them when late readings arrive.

    Writes ``alerts``, the ``readings`` seen so far and their ``daily_counts``.
    """
    out = JobOutput(spark, output, "stream_sustained_alerts")
    stream = stream_table(spark, source, "heart_rate_readings", files_per_batch).drop(
        "received_at"
    )
    return run_stream(
        stream, partial(merge_alerts, out), out, "alerts", interval
    ).select(*ALERT_COLUMNS)


def merge_alerts(out: JobOutput, batch: DataFrame) -> None:
    """Recompute alerts for the days a batch can affect, reading only the history needed to detect sustained breaches."""
    with logged(out, batch) as (readings_table, incoming_df):
        updated_days = materialize(incoming_df.select(*WEARER_DAY_KEY).distinct())
    counts_table = out.table("daily_counts", key=WEARER_DAY_KEY, bucket_by="wearer_id")
    counts_table.upsert(
        readings_table.matching(updated_days, WEARER_DAY_KEY)
        .groupBy(*WEARER_DAY_KEY)
        .count(),
        updated_days,
    )
    days = materialize(
        find_days_to_reprocess(
            counts_table.matching(updated_days, WEARER_KEY),
            updated_days,
            HEART_RATE_RULE.sustained_rows - 1,
        )
    )
    affected_days = days.where("is_affected")

    series = Series.of(
        readings_table.matching(days, WEARER_DAY_KEY), WEARER_KEY, READING_ORDER
    )
    alerts = flag_breaches(series, "heart_rate", HEART_RATE_RULE).rows.where(
        "threshold_anomaly"
    )
    alerts = alerts.join(affected_days, list(WEARER_DAY_KEY), "left_semi").select(
        *ALERT_COLUMNS, "day"
    )
    out.table(
        "alerts", key=WEARER_DAY_KEY, partition_by=["day"], bucket_by="wearer_id"
    ).upsert(alerts, touched=affected_days)


def find_days_to_reprocess(
    daily_counts: DataFrame, updated_days: DataFrame, lookback_rows: int
) -> DataFrame:
    """Return the days to read, with ``is_affected`` marking those whose alerts may change due to ``updated_days``.

    A new reading affects the next ``lookback_rows`` readings, and evaluating a day needs as many preceding ones,
    however many days apart they are. Window partitions hold one row per day for a wearer, so they stay small.
    """
    asc_window = Window.partitionBy("wearer_id").orderBy("day")
    desc_window = Window.partitionBy("wearer_id").orderBy(col("day").desc())
    start = col("end") - col("count")
    end = col("end")
    return (
        daily_counts.join(
            updated_days.withColumn("is_touched", lit(True)),
            list(WEARER_DAY_KEY),
            "left",
        )
        .withColumn("end", F.sum("count").over(asc_window))
        .withColumn(
            "is_affected",
            null_to_false(
                start
                < F.max(when(col("is_touched"), end)).over(asc_window) + lookback_rows
            ),
        )
        .withColumn(
            "is_needed",
            end
            > F.min(when(col("is_affected"), start)).over(desc_window) - lookback_rows,
        )
        .where("is_needed")
        .select(*WEARER_DAY_KEY, "is_affected")
    )
