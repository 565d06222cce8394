"""Jobs that load readings directly from files: large CSV and JSON exports, JSON logs and folders of tracker files.

Each job parses its input once, appends only new records to its tables, and returns the rows of the current load.
Loads are idempotent: a rerun writes no duplicates, even after an interruption or on a file that has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from wristwise.functions.times import month_start
from wristwise.operators.groups import PARTITION_ROWS
from wristwise.operators.joins import fits_broadcast, make_lookup_joiner
from wristwise.plans.inputs import check_data_types
from wristwise.session import (
    parquet_compression,
    materialize,
    sized_shuffle_partitions,
    run_concurrently,
    stage,
)
from wristwise.sources.bulk_csv import VALUE_PARSERS, read_csv_export
from wristwise.sources.bulk_json import read_json_logs
from wristwise.sources.csv_folder import MAX_RECORD_LINES, read_csv_folder
from wristwise.sources.files import LOADED
from wristwise.sources.inbox import small_file_tuning, read_files_of_type
from wristwise.sources.json_export import MAX_RECORD_BYTES, read_json_export
from wristwise.sources.store import JobOutput
from wristwise.sources.uploads import (
    is_accepted,
    get_rejected_files,
    screen_tracker_files,
    tracker_records,
)


def load_csv_export(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Load one multi-wearer CSV file of any size, quarantining invalid records individually.

    Appends valid records to ``readings``, partitioned by month, and each invalid record's content, reason and source
    file to ``quarantine``. Returns each distinct record with its ``status`` and occurrence count, ``n_copies``.
    Otherwise valid records that share a ``reading_id`` but differ in value are all quarantined as ``conflicting_id``.
    """
    out = JobOutput(spark, output, "load_csv_export")
    lines = read_csv_export(spark, path)
    return _write_csv_records(
        out,
        lines.groupBy(lines.columns).agg(count("*").alias("n_copies")),
        ["source_file"],
    )


def load_csv_folder(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Load all CSV files under a path, supporting per-file headers and multiline quoted fields.

    Writes and returns the same output as ``load_csv_export``, and also stores each record's starting line number.
    A reading duplicated across files is stored once, from the first file by name. Records from a file with an
    invalid header are quarantined as ``bad_header``.
    """
    out = JobOutput(spark, output, "load_csv_folder")
    records = read_csv_folder(spark, path, max_record_lines)
    lineage_columns = ["source_file", "line_no"]
    file_if_invalid = when(col("status") != LOADED, col("source_file"))
    data_columns = records.drop(*lineage_columns).columns
    first_occurrence = F.min(struct(*lineage_columns))
    deduplicated = records.groupBy(*data_columns, file_if_invalid).agg(
        first_occurrence.alias("first"), count("*").alias("n_copies")
    )
    return _write_csv_records(
        out, deduplicated.select("first.*", *data_columns, "n_copies"), lineage_columns
    )


def load_json_logs(
    spark: SparkSession,
    path: str,
    data_type: str,
    output: str | None = None,
    layout: str = "lines",
) -> DataFrame:
    """Load the JSON Lines files under a path, or single-document JSON files when ``layout`` is ``documents``.

    Appends deduplicated readings to ``<data_type>_readings``, and each malformed line with its source file to
    ``quarantine``. Returns one row per record and per malformed line.
    """
    check_data_types([data_type])
    out = JobOutput(spark, output, "load_json_logs")
    parsed = stage(read_json_logs(spark, path, data_type, layout, "long"))
    _write_json_rows(out, parsed, data_type)
    return parsed.drop("record_no", "record_key")


def load_json_export(
    spark: SparkSession,
    path: str,
    data_type: str,
    output: str | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load JSON files that each hold one array or ``data`` envelope of any size, splitting each file across tasks.

    Writes the same tables as ``load_json_logs``, but quarantines invalid records individually, and only the tail of a
    truncated file. Returns one row per record with its ``record_no`` in the file, and one per quarantined fragment.
    """
    check_data_types([data_type])
    with parquet_compression(spark):
        parsed = stage(
            read_json_export(spark, path, data_type, max_record_bytes, "long")
        )
        _write_json_rows(
            JobOutput(spark, output, "load_json_export"), parsed, data_type
        )
    return parsed.drop("record_key")


def load_tracker_folder(
    spark: SparkSession, folder: str, data_type: str, output: str | None = None
) -> DataFrame:
    """Load the files of one data type from a mixed folder, without opening the others.

    Files are named <wearer_id>_<upload_id>_<original name> and validated like uploads; a file without the IDs is rejected
    as ``missing_ids``. Appends to ``readings``, partitioned by data type, and writes rejected files to ``quarantine``.
    """
    check_data_types([data_type])
    out = JobOutput(spark, output, "load_tracker_folder")
    is_missing_ids = isnull("upload_id") | isnull("wearer_id")
    with small_file_tuning(spark):
        files = read_files_of_type(spark, folder, data_type)
        screened = materialize(
            screen_tracker_files(files, objection=when(is_missing_ids, "missing_ids"))
        )
    records = tracker_records(
        screened.where(is_accepted()), col("file_name").alias("source_file")
    )
    readings = out.table(
        "readings", key=["data_type", "upload_id"], partition_by=["data_type"]
    )
    run_concurrently(
        spark,
        lambda: readings.append_new(records),
        lambda: out.table("quarantine", key=["path"]).append_new(
            get_rejected_files(screened).hint("rebalance")
        ),
    )
    sleep_columns = ["sleep_stage"] if data_type == "sleep" else []
    return records.select(
        "upload_id",
        "record_no",
        "wearer_id",
        "source_file",
        "ts",
        "metric_value",
        *sleep_columns,
    )


def _write_json_rows(out: JobOutput, parsed: DataFrame, data_type: str) -> None:
    is_loaded = col("status") == LOADED
    data_columns = [
        name
        for name in parsed.columns
        if name not in ("record_key", "status", "raw_line")
    ]
    invalid_records = (
        parsed.where(~is_loaded)
        .select("record_key", "source_file", "raw_line")
        .distinct()
    )
    with sized_shuffle_partitions(out.spark, parsed.count(), PARTITION_ROWS):
        valid_records = _deduplicate_by_record_key(
            parsed.where(is_loaded).select("record_key", *data_columns)
        )
        out.table(f"{data_type}_readings", key=["record_key"]).append_new(valid_records)
    out.table("quarantine", key=["record_key"]).append_new(invalid_records)


def _deduplicate_by_record_key(records: DataFrame) -> DataFrame:
    """Keep the lowest-sorting record per ``record_key``. If few keys repeat, only keys and duplicates are shuffled."""
    key = "record_key"

    def select_min_per_key(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.min(struct(*df.drop(key).columns)).alias("first"))
            .select(key, "first.*")
        )

    duplicate_keys = materialize(
        records.groupBy(key).count().where("count > 1").select(key)
    )
    if not fits_broadcast(duplicate_keys):
        return select_min_per_key(records)
    unique_records, duplicates = (
        records.join(broadcast(duplicate_keys), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_records.unionByName(select_min_per_key(duplicates))


def _write_csv_records(
    out: JobOutput, distinct_records: DataFrame, lineage_columns: list[str]
) -> DataFrame:
    records = _flag_id_conflicts(stage(distinct_records))
    is_loaded = col("status") == LOADED
    id_columns = ["reading_id", "wearer_id"]
    valid_records = (
        records.where(is_loaded)
        .drop("status", "content")
        .withColumn("month", month_start(col("ts")))
    )
    invalid_records = records.where(~is_loaded).select(
        *lineage_columns,
        *id_columns,
        col("status").alias("reason"),
        "content",
        "n_copies",
    )
    run_concurrently(
        out.spark,
        lambda: out.table(
            "readings", key=["month", "reading_id"], partition_by=["month"]
        ).append_new(valid_records),
        lambda: out.table("quarantine", key=["source_file", "content"]).append_new(
            invalid_records
        ),
    )
    return records.select(*id_columns, "n_copies", "status", "ts", *VALUE_PARSERS)


def _flag_id_conflicts(records: DataFrame) -> DataFrame:
    """Flag staged, distinct valid records that share a ``reading_id``, shuffling only the IDs to find them."""
    is_loaded = col("status") == LOADED
    version_counts = (
        records.where(is_loaded)
        .groupBy("reading_id")
        .agg(count("*").alias("n_versions"))
    )
    joined = make_lookup_joiner(
        materialize(version_counts.where("n_versions > 1")), ["reading_id"], "left"
    )(records)
    has_conflict = is_loaded & col("n_versions").isNotNull()
    record_json = to_json(
        struct(
            "reading_id",
            "wearer_id",
            col("ts").cast("string").alias("ts"),
            *VALUE_PARSERS,
        )
    )
    conflict_values = {"status": lit("conflicting_id"), "content": record_json}
    updated_columns = {
        name: when(has_conflict, value).otherwise(col(name))
        for name, value in conflict_values.items()
    }
    return joined.withColumns(updated_columns).drop("n_versions")
