"""Jobs that export readings for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from wristwise.session import materialize
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import (
    deduplicate_readings,
    read_feeds,
    read_table,
    union_by_name,
)

EXPORT_FORMATS = ("csv", "json")


def export_readings_roundtrip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the all-metric readings as ``readings_csv`` and ``readings_json``, and read both back.

    CSV cannot distinguish empty strings from nulls, so they become null in both formats. All other values are preserved.
    """
    out = JobOutput(spark, output, "export_readings_roundtrip")
    readings = read_table(spark, source, "mixed_readings").distinct()
    string_columns = [name for name, dtype in readings.dtypes if dtype == "string"]
    readings = materialize(
        readings.withColumns({name: nullif(name, lit("")) for name in string_columns})
    )
    return union_by_name(
        out.write(f"readings_{file_format}", readings, file_format=file_format).select(
            lit(file_format).alias("file_format"), "*"
        )
        for file_format in EXPORT_FORMATS
    )


def publish_long_readings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the three feeds as one long-format table partitioned by data type and date, and summarize each partition.

    Appends new records to ``readings``, or to ``quarantine`` if they have no timestamp.
    """
    out = JobOutput(spark, output, "publish_long_readings")
    readings = deduplicate_readings(
        read_feeds(spark, source), "data_type", "ts", "value", "sleep_stage"
    )
    partition_columns = ["data_type", "reading_date"]
    missing_ts_readings = readings.where(col("ts").isNull()).withColumn(
        "reason", lit("missing_timestamp")
    )
    out.table("quarantine", key=["data_type", "reading_id"]).append_new(
        missing_ts_readings
    )
    published = out.table(
        "readings",
        key=[*partition_columns, "reading_id"],
        partition_by=partition_columns,
    )
    published.append_new(
        readings.dropna(subset="ts").withColumn("reading_date", col("ts").cast("date"))
    )
    return (
        published.read()
        .groupBy(partition_columns)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("wearer_id").alias("n_wearers"),
            count("value").alias("n_values"),
            F.sum("value").alias("value_sum"),
        )
    )
