"""Jobs that validate and load the files that wearers upload."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, struct

from wristwise.functions.headers import standard_name
from wristwise.plans.inputs import WEARER_KEY
from wristwise.session import materialize
from wristwise.sources.store import JobOutput, Table
from wristwise.sources.tables import read_table
from wristwise.sources.uploads import (
    daily_records,
    is_accepted,
    get_rejected_files,
    screen_daily_files,
    screen_tracker_files,
    tracker_records,
)


def validate_tracker_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Infer each tracker file's data type from its name, and validate its format and columns."""
    screened = screen_tracker_files(
        read_table(spark, source, "tracker_uploads"), with_records=False
    )
    return screened.select(
        "upload_id", "wearer_id", "data_type", "verdict", "missing_names", "n_records"
    )


def validate_daily_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Report each daily file's size, and whether it has the four exact column names and only parseable timestamps."""
    screened = screen_daily_files(read_table(spark, source, "daily_uploads"))
    return screened.select(
        "upload_id", "wearer_id", "verdict", "n_records", "n_columns"
    )


def standardize_headers(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw column name in parseable tracker files, its standard name and the number of files using it."""
    screened = screen_tracker_files(
        read_table(spark, source, "tracker_uploads"), with_records=False
    )
    return (
        screened.select(explode(array_distinct("header")).alias("raw_name"))
        .groupBy("raw_name")
        .agg(
            standard_name(col("raw_name")).alias("standard_name"),
            count("*").alias("n_uploads"),
        )
    )


def ingest_tracker_uploads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load every valid tracker file into typed readings.

    Appends to ``readings``, partitioned by data type, and writes rejected files with their ``verdict`` to ``quarantine``.
    Files ingested by an earlier run are skipped.
    """
    out = JobOutput(spark, output, "ingest_tracker_uploads")
    screened = materialize(
        screen_tracker_files(read_table(spark, source, "tracker_uploads"))
    )
    readings = out.table(
        "readings",
        key=["data_type", "upload_id"],
        partition_by=["data_type"],
        rebalance=False,
    )
    out.table("quarantine", key=["upload_id"]).append_new(get_rejected_files(screened))
    readings.append_new(tracker_records(screened.where(is_accepted())))
    return readings.read()


def ingest_daily_uploads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load daily files, replacing each wearer's stored records with those of their latest accepted file.

    Each call merges one load into ``days``, ``accepted_uploads`` and ``quarantine``. Loads may be replayed,
    overlap or arrive out of order.
    """
    out = JobOutput(spark, output, "ingest_daily_uploads")
    days_table = out.table("days", key=WEARER_KEY, bucket_by="wearer_id")
    load_latest_files(
        out,
        screen_daily_files(read_table(spark, source, "daily_uploads")),
        daily_records,
        days_table,
    )
    return days_table.read()


def summarize_latest_uploads(accepted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the file count ``n_accepted`` per key, with the ``upload_id`` and ``n_records`` of the latest file."""
    latest = F.max(struct("uploaded_at", "upload_id", "n_records"))
    return accepted.groupBy(*keys).agg(
        count("*").alias("n_accepted"),
        latest["upload_id"].alias("upload_id"),
        latest["n_records"].alias("n_records"),
    )


def filter_latest_uploads(accepted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter the stored ``accepted`` files to the latest one per key."""
    return accepted.join(
        summarize_latest_uploads(accepted, keys), "upload_id", "left_semi"
    )


def load_latest_files(
    out: JobOutput,
    screened: DataFrame,
    read_records: Callable[[DataFrame], DataFrame],
    table: Table,
) -> tuple[DataFrame, DataFrame]:
    """Merge a load of screened files; return ``summarize_latest_uploads`` for the affected keys, and the new records.

    A log of accepted uploads determines the latest file per key, and only those files are converted to typed records
    and stored. Every step is idempotent, so a partially applied load can safely be retried.
    """
    keys = table.key
    screened = materialize(screened.dropDuplicates(["upload_id"]))
    rejected = get_rejected_files(screened).withColumn(
        "uploaded_day", col("uploaded_at").cast("date")
    )
    out.table(
        "quarantine", key=["uploaded_day", "upload_id"], partition_by=["uploaded_day"]
    ).append_new(rejected)
    accepted = screened.where(is_accepted())
    upload_log = out.table(
        "accepted_uploads", key=["wearer_id", "upload_id"], bucket_by="wearer_id"
    )
    upload_log.append_new(
        accepted.select(*keys, "upload_id", "uploaded_at", "n_records")
    )

    latest_summary = materialize(
        summarize_latest_uploads(upload_log.matching(accepted, keys), keys)
    )
    latest_files = accepted.join(latest_summary, "upload_id", "left_semi")
    records = read_records(latest_files)
    table.upsert(records, touched=latest_files)
    return latest_summary, records
