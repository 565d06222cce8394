"""Incrementally merge corrected, late-arriving and duplicate rows into stored tables.

Logs are append-only, and a merge reads and writes only the partitions affected by its load. Merges are
idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, floor, lit, struct, when

from wristwise.functions.health import DAILY_METRICS
from wristwise.functions.numbers import clip_negative, alias_columns, or_zero
from wristwise.functions.times import FREQUENCIES, bin_index, floor_time, month_start
from wristwise.session import cached
from wristwise.sources.store import JobOutput, Table
from wristwise.sources.tables import read_table, union_by_name

DAY_KEY = ("month", "wearer_id", "record_date")


def upsert_daily_revisions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert corrected and new daily records into the daily table, which holds one row per wearer and date.

    Writes ``days``, and rows without a date to ``quarantine``. ``change_kind`` marks a day as kept, updated or inserted.
    """
    out = JobOutput(spark, output, "upsert_daily_revisions")
    originals = originals_to_versions(read_table(spark, source, "daily_metrics"))
    revisions = revisions_to_versions(read_table(spark, source, "daily_revisions"))
    missing_date_rows = (
        union_by_name([originals, revisions])
        .where(col("record_date").isNull())
        .distinct()
    )
    out.table("quarantine", key=["has_original", "source_id"]).append_new(
        missing_date_rows
    )

    days_table = get_days_table(out)
    upsert_days(days_table, originals)
    upsert_days(days_table, revisions)
    change_kind = (
        when(col("received_at").isNull(), "kept")
        .when(col("has_original"), "updated")
        .otherwise("inserted")
    )
    return days_table.read().select(
        "wearer_id",
        "record_date",
        *DAILY_METRICS,
        "source_id",
        change_kind.alias("change_kind"),
    )


def merge_late_step_bins(
    spark: SparkSession, source: str, output: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Merge step readings into stored hourly totals, in ``n_loads`` batches by arrival time.

    Writes ``bins`` and the underlying ``readings``. There is no lateness cutoff, and duplicates are counted once.
    """
    out = JobOutput(spark, output, "merge_late_step_bins")
    aggregates = {
        "step_count": or_zero(F.sum(clip_negative(col("step_count")))),
        "n_readings": count("*"),
        "last_received_at": F.max("received_at"),
    }
    for load in split_by_arrival_time(
        read_table(spark, source, "step_readings"), n_loads
    ):
        merge_bins(out, FREQUENCIES["1hour"], aggregates, load)
    return out.table("bins").read().drop("day")


def originals_to_versions(daily_metrics: DataFrame) -> DataFrame:
    """Convert daily summaries to versioned records. Their arrival time is null, so any revision supersedes them."""
    version_columns = {
        "received_at": lit(None).cast("timestamp_ntz"),
        "has_original": lit(True),
    }
    return daily_metrics.withColumnRenamed("record_id", "source_id").withColumns(
        version_columns
    )


def revisions_to_versions(revisions: DataFrame) -> DataFrame:
    return revisions.withColumnRenamed("revision_id", "source_id").withColumn(
        "has_original", lit(False)
    )


def get_days_table(out: JobOutput) -> Table:
    """Return the table of current daily records, partitioned by month and bucketed by wearer so loads can prune files."""
    return out.table("days", key=DAY_KEY, partition_by=["month"], bucket_by="wearer_id")


def upsert_days(days_table: Table, versions: DataFrame) -> None:
    """Upsert the latest version of each daily record across the incoming and stored rows."""
    load = versions.dropna(subset="record_date").withColumn(
        "month", month_start(col("record_date"))
    )
    candidates = (
        load.unionByName(days_table.matching(load, DAY_KEY))
        if days_table.exists()
        else load
    )
    latest_versions = candidates.groupBy(*DAY_KEY).agg(
        F.max(struct("received_at", "source_id", *DAILY_METRICS)).alias("newest"),
        bool_or("has_original").alias("has_original"),
    )
    days_table.upsert(
        latest_versions.select(*DAY_KEY, "newest.*", "has_original"), touched=load
    )


def split_by_arrival_time(readings: DataFrame, n_loads: int) -> Iterator[DataFrame]:
    """Split a backlog into equal ``received_at`` intervals, so an interruption loses at most one interval's work."""
    if n_loads < 1:
        raise ValueError("At least one load is needed")
    arrival_second = bin_index(col("received_at"), 1)
    min_second, max_second = readings.agg(
        or_zero(F.min(arrival_second)), or_zero(F.max(arrival_second))
    ).first()
    for load_index in range(n_loads):
        yield readings.where(
            floor(
                (arrival_second - min_second) * n_loads / (max_second - min_second + 1)
            )
            == load_index
        )


@contextmanager
def logged(out: JobOutput, load: DataFrame) -> Iterator[tuple[Table, DataFrame]]:
    """Append a load's timestamped readings to the deduplicated log, and yield the log and those readings.

    The log is partitioned by the reading's ``day``, so a late reading requires a scan of that partition only. The log
    replaces streaming state, which could never evict a reading and would grow without bound.
    """
    log = out.table("readings", key=["day", "reading_id"], partition_by=["day"])
    timestamped = (
        load.where(col("ts").isNotNull())
        .distinct()
        .withColumn("day", col("ts").cast("date"))
    )
    with cached(timestamped):
        log.append_new(timestamped)
        yield log, timestamped


def merge_bins(
    out: JobOutput, step_seconds: int, aggregates: dict[str, Column], load: DataFrame
) -> None:
    """Append a load of readings to the log and recompute the affected ``bins`` from the log."""
    key = ["day", "wearer_id", "bin_start"]
    bin_start = floor_time(col("ts"), step_seconds)
    with logged(out, load) as (log, incoming):
        affected_keys = incoming.withColumn("bin_start", bin_start).select(key)
        readings = (
            log.partitions_of(incoming)
            .withColumn("bin_start", bin_start)
            .join(affected_keys.distinct(), key, "left_semi")
        )
        # A streaming micro-batch affects few bins across many wearers, so large day partitions are bucketed by bin.
        bins = out.table("bins", key=key, partition_by=["day"], bucket_by="bin_start")
        bins.upsert(
            readings.groupBy(key).agg(*alias_columns(aggregates)), affected_keys
        )
