"""Tests for event-time bins: watermark-based closing, state size and restart behaviour."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    with_read_counter,
    minute,
    run_reference_sql,
    settings,
    read_output_table,
)
from wristwise.sources.tables import FEED_TABLES, stream_feeds
from wristwise.streaming import closed_bins
from wristwise.streaming.closed_bins import stream_closed_bins

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Use few shuffle partitions: each commits its state store every batch, which dominates runtime on small inputs."""
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def feeds(source_dir, heart_rates=(), steps=()):
    """Append one file to each feed. Each reading is a tuple of (id, event time, value, arrival time)."""
    for table, rows in zip(FEED_TABLES.values(), (heart_rates, steps, ())):
        append_parquet_file(
            source_dir, table, [(reading_id, 1, *rest) for reading_id, *rest in rows]
        )
    return str(source_dir)


def collect_bins(df):
    return sorted(tuple(row)[1:] for row in df.collect())


def read_committed_files(output):
    """Return the contents of each file committed by the sink, keyed by path."""
    logs = (
        log.read_text().splitlines()[1:]
        for log in (output / "bins" / "_spark_metadata").glob("[0-9]*")
    )
    paths = [
        Path(json.loads(entry)["path"].removeprefix("file://"))
        for entries in logs
        for entry in entries
    ]
    return {path: path.read_bytes() for path in paths}


def test_bin_accepts_readings_until_exact_closing_microsecond(spark, tmp_path):
    output = str(tmp_path / "out")
    append_parquet_file(
        tmp_path, "metric_rules", [("steps", "step_count", 0.0, 100.0, 0.0, 50.0, 1)]
    )
    initial = [
        (1, minute(0), 60.0, minute(0)),
        (2, minute(181) - ONE_MICROSECOND, 70.0, minute(121) - ONE_MICROSECOND),
    ]
    too_early = [
        (1, minute(0.5), 9, minute(-59.5) - ONE_MICROSECOND),
        (2, minute(900), 9, minute(0)),
    ]
    assert (
        collect_bins(
            stream_closed_bins(spark, feeds(tmp_path, initial, too_early), output)
        )
        == []
    )

    near_cutoff = [
        (3, minute(1) - ONE_MICROSECOND, 80.0, minute(121) - ONE_MICROSECOND),
        (4, minute(0), 99.0, minute(121)),
        initial[0],
    ]
    closing_steps = [
        (3, minute(1), -4, minute(121)),
        (4, minute(1), 6, minute(121)),
        (5, minute(181), 1, minute(121)),
    ]
    expected = [
        ("heart_rate", minute(0), 2, 1, 0, 70.0, False),
        ("steps", minute(0), 0, 0, 1, 0.0, False),
    ]
    assert (
        collect_bins(
            stream_closed_bins(
                spark, feeds(tmp_path, near_cutoff, closing_steps[1:]), output
            )
        )
        == expected
    )

    source_at_watermark = feeds(
        tmp_path,
        [*near_cutoff, (5, minute(182), None, minute(182))],
        closing_steps + too_early,
    )
    expected.append(("steps", minute(1), 2, 0, 0, 6.0, True))
    assert (
        collect_bins(stream_closed_bins(spark, source_at_watermark, output)) == expected
    )
    assert read_output_table(
        spark, tmp_path / "out", "set_aside", "reason"
    ).reason.tolist() == ["early", "early", "late"]
    assert read_output_table(
        spark, tmp_path / "out", "batches", "batch_id"
    ).n_after_closing.tolist() == [0, 0, 2]


def test_output_is_append_only_and_unaffected_by_batching_duplicates_and_restart(
    spark, odd_source, tmp_path, monkeypatch
):
    source = append_parquet_file(
        tmp_path, "metric_rules", pq.read_table(f"{odd_source}/metric_rules.parquet")
    )
    output = tmp_path / "out"

    def append_feeds(until):
        for table in FEED_TABLES.values():
            readings = pq.read_table(f"{odd_source}/{table}.parquet")
            append_parquet_file(
                tmp_path,
                table,
                readings.filter(pc.less(readings["received_at"], minute(until))),
            )

    def fail_before_bins_query(
        writer, checkpoint, interval=None, original_run=closed_bins.run_query
    ):
        if checkpoint.endswith("bins"):
            raise OSError("stopped on purpose")
        return original_run(writer, checkpoint, interval)

    append_feeds(until=250)
    stream_closed_bins(spark, source, str(output), batch_hours=12)
    committed = read_committed_files(output)
    append_feeds(until=10_000)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(closed_bins, "run_query", fail_before_bins_query)
        stream_closed_bins(spark, source, str(output), batch_hours=24)
    result = stream_closed_bins(spark, source, str(output), batch_hours=12)
    assert_same_rows(result, run_reference_sql("stream_closed_bins", odd_source))
    assert committed and committed.items() < read_committed_files(output).items()
    assert (
        spark.read.parquet(str(output / "bins")).count()
        == result.where("n_timely > 0").count()
    )


def test_state_is_bounded_to_open_bins(spark, tmp_path):
    append_parquet_file(tmp_path, "metric_rules", [])
    source = feeds(
        tmp_path, [(i, minute(i), 60.0 + i % 5, minute(i + 3)) for i in range(4_000)]
    )
    output = tmp_path / "out"
    timing_options = {
        "target_frequency": "5min",
        "delay_minutes": 20,
        "lead_minutes": 10,
    }
    result = stream_closed_bins(
        spark, source, str(output), batch_hours=24, **timing_options
    )
    assert collect_bins(result) == [
        ("heart_rate", minute(i), 5, 0, 0, 62.0, False) for i in range(0, 3_965, 5)
    ]
    (batch,) = read_output_table(spark, output, "batches").itertuples()
    assert (batch.n_timely, batch.n_spans, batch.max_state_rows) == (4_000, 4, 35 + 7)
    with pytest.raises(ValueError, match="other timings"):
        stream_closed_bins(spark, source, str(output))


def test_empty_feeds_return_no_rows_and_stream_resumes_when_files_arrive(
    spark, tmp_path
):
    source = append_parquet_file(tmp_path, "metric_rules", [])
    output = str(tmp_path / "out")
    for table in FEED_TABLES.values():
        (tmp_path / f"{table}.parquet").mkdir()
    assert collect_bins(stream_closed_bins(spark, source, output)) == []
    feeds(
        tmp_path,
        [
            (1, minute(0), None, minute(0)),
            (2, minute(500), 1.0, minute(500)),
            (3, None, 1.0, minute(0)),
        ],
    )
    assert collect_bins(stream_closed_bins(spark, source, output)) == [
        ("heart_rate", minute(0), 1, 0, 0, None, False)
    ]
    with pytest.raises(ValueError, match="Unsupported"):
        stream_closed_bins(spark, source, target_frequency="2min")


def test_bins_opened_and_closed_within_one_span_bypass_state_store(
    spark, tmp_path, monkeypatch
):
    state_updates = []

    def record_state_updates(
        writer, checkpoint, interval=None, original_run=closed_bins.run_query
    ):
        query = original_run(writer, checkpoint, interval)
        state_updates.extend(
            operator["numRowsUpdated"]
            for progress in query.recentProgress
            for operator in progress["stateOperators"]
        )
        return query

    monkeypatch.setattr(closed_bins, "run_query", record_state_updates)
    append_parquet_file(tmp_path, "metric_rules", [])
    source = feeds(
        tmp_path, [(i, minute(i), 60.0, minute(i)) for i in range(4_000)] * 2
    )
    expected = [
        ("heart_rate", minute(i), 1, 0, 0, 60.0, False) for i in range(4_000 - 181)
    ]
    assert (
        collect_bins(stream_closed_bins(spark, source, str(tmp_path / "out")))
        == expected
    )
    assert 0 < sum(state_updates) < 800


def test_batch_is_scanned_twice_and_staged_readings_of_closed_bins_once(
    spark, tmp_path, monkeypatch
):
    feed_reads = spark.sparkContext.accumulator(0)
    staging_reads = spark.sparkContext.accumulator(0)

    def read_with_staging_counter(reader, path, original_read=DataFrameReader.parquet):
        df = original_read(reader, path)
        return (
            with_read_counter(df, staging_reads)
            if "/_work/" in path and "out_of_range" in df.columns
            else df
        )

    monkeypatch.setattr(
        closed_bins,
        "stream_feeds",
        lambda *args: with_read_counter(stream_feeds(*args), feed_reads),
    )
    monkeypatch.setattr(DataFrameReader, "parquet", read_with_staging_counter)
    append_parquet_file(tmp_path, "metric_rules", [])
    for start in (0, 200):
        on_time_rows = [
            (i, minute(i), 60.0, minute(i)) for i in range(start, start + 200)
        ]
        source = feeds(tmp_path, on_time_rows, [(start, None, 1, minute(start))])
        stream_closed_bins(spark, source, str(tmp_path / "out"))
    assert (feed_reads.value, staging_reads.value) == (2 * 402, 2 * (200 - 181))


def test_batch_log_covers_duplicates_null_ids_and_batches_without_valid_rows(
    spark, tmp_path
):
    source = append_parquet_file(tmp_path, "metric_rules", [])
    output = tmp_path / "out"
    on_time_rows = [
        (None, None, minute(0), 60.0, minute(0)),
        (1, 1, minute(0), None, minute(1)),
    ]
    rejected_rows = [
        (2, None, None, None, minute(0)),
        (3, 1, minute(0), 1.0, minute(121)),
        (3, 1, minute(0), 2.0, minute(121)),
    ]
    for rows in (
        [],
        rejected_rows * 2,
        [*on_time_rows * 2, (4, 1, minute(300), 70.0, minute(300))],
        on_time_rows,
    ):
        feeds(tmp_path)
        append_parquet_file(tmp_path, "heart_rate_readings", rows)
        result = stream_closed_bins(spark, source, str(output), batch_hours=1)
    assert {tuple(row) for row in result.collect()} == {
        (None, "heart_rate", minute(0), 1, 0, 0, 60.0, False),
        (1, "heart_rate", minute(0), 1, 2, 0, None, False),
    }
    assert read_output_table(spark, output, "set_aside", "reason").reason.tolist() == [
        "late",
        "late",
        "untimed",
    ]
    assert read_output_table(spark, output, "batches", "batch_id").drop(
        columns="newest_bin"
    ).to_dict("list") == {
        "batch_id": [0, 1, 2, 3],
        "n_timely": [0, 0, 5, 2],
        "n_late": [0, 4, 0, 0],
        "n_early": [0, 0, 0, 0],
        "n_untimed": [0, 2, 0, 0],
        "n_spans": [0, 0, 2, 1],
        "n_after_closing": [0, 0, 0, 2],
        "max_state_rows": [0, 0, 4, 2],
    }
