"""Streaming ingestion of uploaded tracker files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wristwise.plans.ingest.uploads import load_latest_files
from wristwise.plans.inputs import SERIES_KEY
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import stream_table
from wristwise.sources.uploads import screen_tracker_files, tracker_records
from wristwise.streaming.runner import run_stream


def stream_tracker_uploads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest tracker files as they arrive, loading the latest accepted file per wearer and data type.

    Writes that file's ``readings``, the ``accepted_uploads``, the ``quarantine`` and a ``loaded`` summary.
    """
    out = JobOutput(spark, output, "stream_tracker_uploads")
    readings_table = out.table(
        "readings", key=SERIES_KEY, partition_by=["data_type"], bucket_by="wearer_id"
    )
    loaded_table = out.table("loaded", key=SERIES_KEY, bucket_by="wearer_id")

    def merge_batch(batch: DataFrame) -> None:
        latest_files, records = load_latest_files(
            out, screen_tracker_files(batch), tracker_records, readings_table
        )
        time_ranges = records.groupBy("upload_id").agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        )
        if loaded_table.exists():
            time_ranges = time_ranges.union(
                loaded_table.matching(latest_files, SERIES_KEY).select(
                    time_ranges.columns
                )
            ).distinct()
        summary = latest_files.join(time_ranges, "upload_id", "left").select(
            *latest_files.columns, "first_ts", "last_ts"
        )
        loaded_table.upsert(summary, touched=latest_files)

    return run_stream(
        stream_table(spark, source, "tracker_uploads", files_per_batch),
        merge_batch,
        out,
        "loaded",
        interval,
    )
