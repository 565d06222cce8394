"""Tests that streams and merges produce the same tables regardless of batching, duplicates and interruptions."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    frame,
    minute,
    run_reference_sql,
    get_sample_data_path,
    stopped_while_writing,
    read_output_table,
    to_pandas,
)
from wristwise.plans.daily.anomalies import population_isolation_forest
from wristwise.plans.ingest.merges import logged, merge_late_step_bins
from wristwise.plans.ingest.uploads import (
    ingest_tracker_uploads,
    validate_tracker_uploads,
)
from wristwise.sources.store import JobOutput, Table
from wristwise.streaming.days import stream_forest_scoring
from wristwise.streaming.readings import find_days_to_reprocess, stream_sustained_alerts
from wristwise.streaming.uploads import stream_tracker_uploads


def split_into_overlapping_batches(source, table_name):
    table = pq.read_table(f"{source}/{table_name}.parquet")
    batch_size = len(table) // 3
    return (
        table.slice(2 * batch_size),
        table.slice(0, batch_size + 5),
        table.slice(batch_size, batch_size + 5),
    )


def test_each_batch_appends_only_its_new_readings_to_log(spark, tmp_path):
    def append_and_get_log_size(start_id, end_id):
        batch_df = spark.range(start_id, end_id, numPartitions=1).selectExpr(
            "xxhash64(id) AS reading_id", f"TIMESTAMP_NTZ '{minute(0)}' AS ts"
        )
        with logged(JobOutput(spark, str(tmp_path)), batch_df):
            return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    sizes = [
        append_and_get_log_size(-50_000, 0),
        *(append_and_get_log_size(40 * i - 5, 40 * i + 40) for i in range(30)),
    ]
    assert np.diff(sizes).max() < min(1.2 * np.diff(sizes).min(), sizes[0] / 100)
    assert len(read_output_table(spark, tmp_path, "readings")) == 50_000 + 30 * 40


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "heart_rate_readings.parquet").mkdir()
    assert stream_sustained_alerts(spark, str(tmp_path)).isEmpty()


def test_late_readings_add_and_retract_alerts_on_other_days(spark, tmp_path):
    def ingest_and_get_alert_ids(*readings):
        rows = [
            (i, 1, minute(day * 1440), heart_rate, minute(0))
            for i, day, heart_rate in readings
        ]
        alerts_df = stream_sustained_alerts(
            spark,
            append_parquet_file(tmp_path, "heart_rate_readings", rows),
            str(tmp_path / "out"),
        )
        return sorted(row.reading_id for row in alerts_df.collect())

    assert ingest_and_get_alert_ids(*((day, day, 130.0) for day in range(1, 11))) == [
        10
    ]
    assert ingest_and_get_alert_ids((20, 0, 130.0)) == [9, 10]
    assert ingest_and_get_alert_ids((21, 0.5, None), (10, 10, 130.0)) == [10]
    assert ingest_and_get_alert_ids((22, 1.5, 80.0), (23, 30, 130.0)) == [23]


def test_batch_reads_only_affected_and_lookback_days(spark):
    counts_df = frame(
        spark,
        [(1, date(2026, 3, day), 5) for day in range(1, 30)],
        "wearer_id long, day date, count long",
    )
    batch_df = frame(
        spark,
        [(1, date(2026, 3, 10)), (1, date(2026, 3, 29))],
        "wearer_id long, day date",
    )
    affected_by_day = {
        row.day.day: row.is_affected
        for row in find_days_to_reprocess(counts_df, batch_df, 9).collect()
    }
    assert affected_by_day == {
        8: False,
        9: False,
        10: True,
        11: True,
        12: True,
        27: False,
        28: False,
        29: True,
    }


def test_upload_stream_keeps_latest_accepted_upload(spark, tmp_path):
    full_source = get_sample_data_path("sf0.01")
    output_dir = tmp_path / "out"
    first_batch, *later_batches = split_into_overlapping_batches(
        full_source, "tracker_uploads"
    )
    stream_tracker_uploads(
        spark,
        append_parquet_file(tmp_path, "tracker_uploads", first_batch),
        str(output_dir),
    )
    source = append_parquet_file(
        tmp_path, "tracker_uploads", pa.concat_tables(later_batches)
    )
    with stopped_while_writing("readings"):
        stream_tracker_uploads(spark, source, str(output_dir))
    loaded = to_pandas(
        stream_tracker_uploads(spark, source, str(output_dir)), "wearer_id", "data_type"
    )

    uploads = to_pandas(validate_tracker_uploads(spark, full_source)).merge(
        pq.read_table(f"{full_source}/tracker_uploads.parquet").to_pandas()
    )
    accepted = (
        uploads[uploads.verdict == "accepted"]
        .sort_values(["uploaded_at", "upload_id"])
        .groupby(["wearer_id", "data_type"])
    )
    records = to_pandas(
        ingest_tracker_uploads(spark, full_source), "upload_id", "record_no"
    )
    records = records[records.upload_id.isin(loaded.upload_id)].reset_index(drop=True)
    assert loaded.n_accepted.tolist() == accepted.size().tolist()
    assert loaded.upload_id.tolist() == accepted.upload_id.last().tolist()
    np.testing.assert_array_equal(
        loaded.last_ts, loaded.upload_id.map(records.groupby("upload_id").ts.max())
    )
    assert read_output_table(
        spark, output_dir, "readings", "upload_id", "record_no"
    ).equals(records)
    assert (
        len(read_output_table(spark, output_dir, "quarantine"))
        == (uploads.verdict != "accepted").sum()
    )


def test_saved_isolation_forest_streaming_scores_match_training_scores(
    spark, odd_source, tmp_path
):
    daily_metrics = pq.read_table(f"{odd_source}/daily_metrics.parquet")
    output_dir = str(tmp_path / "out")
    revisions = [(*row.values(), minute(0)) for row in daily_metrics.to_pylist()]
    append_parquet_file(tmp_path, "daily_metrics", daily_metrics)
    stream_forest_scoring(
        spark,
        append_parquet_file(tmp_path, "daily_revisions", revisions[:300]),
        output_dir,
    )
    append_parquet_file(tmp_path, "daily_metrics", [(9999, 1, None, 9999.0, 0.0, 0.0)])
    scores_df = stream_forest_scoring(
        spark,
        append_parquet_file(tmp_path, "daily_revisions", revisions[200:] * 2),
        output_dir,
    )
    expected_df = (
        population_isolation_forest(spark, odd_source)
        .withColumnRenamed("record_id", "revision_id")
        .drop("z_norm")
    )
    assert_same_rows(scores_df.select(expected_df.columns), expected_df)


def test_step_bin_merge_is_idempotent_after_interrupted_write(
    spark, odd_source, tmp_path
):
    with stopped_while_writing("bins"):
        merge_late_step_bins(spark, odd_source, str(tmp_path))
    for n_loads in (2, 1):
        bins_df = merge_late_step_bins(spark, odd_source, str(tmp_path), n_loads)
        assert_same_rows(bins_df, run_reference_sql("merge_late_step_bins", odd_source))
    assert read_output_table(spark, tmp_path, "readings").reading_id.is_unique
