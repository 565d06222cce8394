"""Tests for the feed preprocessing job: its run totals and the input scans needed to compute them."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    START,
    append_parquet_file,
    assert_same_rows,
    with_read_counter,
    minute,
    write_heart_rate_only_feeds,
    stopped_while_writing,
    read_output_table,
    to_pandas,
)
from wristwise.plans.preprocess import feeds
from wristwise.plans.preprocess.feeds import ROW_COUNT_COLUMNS, preprocess_feeds_run
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import read_feeds


@pytest.mark.parametrize(
    ("frequency", "fill_method"),
    [("15min", "interpolate"), ("5min", "drop"), ("1hour", "zero")],
)
def test_totals_match_output_tables(
    spark, odd_source, tmp_path, frequency, fill_method
):
    totals = preprocess_feeds_run(
        spark, odd_source, str(tmp_path), frequency, fill_method
    )
    totals = to_pandas(totals, "data_type").set_index("data_type")
    aligned = read_output_table(spark, tmp_path, "aligned")
    quarantine = read_output_table(spark, tmp_path, "quarantine")
    by_type = aligned.groupby("data_type")
    spans = aligned.groupby(["data_type", "wearer_id"]).bin_start.agg(np.ptp)
    null_counts = aligned.metric_value.isna() * 1 + (
        aligned.sleep_stage.isna() & (aligned.data_type == "sleep")
    )
    reason_counts = pd.crosstab(quarantine.data_type, quarantine.reason)
    expected = {
        "untimed_rows": reason_counts.missing_timestamp,
        "dropped_rows": reason_counts.no_values,
        "aligned_rows": by_type.size(),
        "empty_bins": by_type.n_readings.agg(lambda counts: (counts == 0).sum()),
        "avg_value": by_type.metric_value.mean(),
        "quality_pct": 100
        - 100 * null_counts.groupby(aligned.data_type).mean() / [3, 4, 3],
        "hours_covered": spans.groupby("data_type").sum() / pd.Timedelta(hours=1),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(totals[name], values, err_msg=name)
    validation = read_output_table(spark, tmp_path, "validation_report").groupby(
        "data_type"
    )
    assert totals[list(ROW_COUNT_COLUMNS)].equals(
        validation[list(ROW_COUNT_COLUMNS)].sum()
    )
    assert totals.rows_read.equals(
        totals.loc[:, "repeated_rows":"clean_rows"].sum(axis=1)
    )
    alignment = read_output_table(spark, tmp_path, "alignment_report").groupby(
        "data_type"
    )
    assert totals.aligned_rows.equals(
        alignment.resampled_rows.sum()
    ) and totals.n_wearers.equals(alignment.size())


def test_totals_scan_no_files_and_include_empty_feeds(spark, tmp_path, monkeypatch):
    input_files, original_write = {}, JobOutput.write

    def write_spy(output, name, df, **write_options):
        input_files[name] = df.inputFiles()
        return original_write(output, name, df, **write_options)

    monkeypatch.setattr(JobOutput, "write", write_spy)
    source = write_heart_rate_only_feeds(
        tmp_path, {1: np.array([np.nan, 60, 64] + [np.nan] * 28)}
    )
    assert sorted(map(tuple, preprocess_feeds_run(spark, source).collect())) == [
        (
            "heart_rate",
            31,
            0,
            0,
            1,
            30,
            1,
            1,
            3,
            0,
            pytest.approx(64 - 4 / 14 / 3),
            100.0,
            0.5,
        ),
        *((data_type, *[0] * 9, None, None, None) for data_type in ("sleep", "steps")),
    ]
    assert input_files["run_totals"] == []
    empty_totals = preprocess_feeds_run(
        spark, write_heart_rate_only_feeds(tmp_path / "nothing", {})
    ).collect()
    assert [tuple(row)[1:] for row in empty_totals] == [
        (*[0] * 9, None, None, None)
    ] * 3


def test_feeds_are_scanned_once_for_counting_and_once_for_cleaning(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        feeds,
        "read_feeds",
        lambda *args: with_read_counter(read_feeds(*args), rows_read),
    )
    preprocess_feeds_run(
        spark, write_heart_rate_only_feeds(tmp_path, {1: np.full(20, 60.0)})
    )
    assert rows_read.value == 2 * 20


def test_reports_duplicates_and_rows_with_null_ids_or_timestamps(
    spark, tmp_path, any_layout
):
    with_ts = [
        (1, 1, minute(0), None),
        (2, 1, minute(1), 60.0),
        (3, 1, minute(600), 60.0),
        (4, None, minute(0), 70.0),
    ]
    null_ts = [
        (5, 1, None, -1.0),
        (5, 1, None, 61.0),
        (None, 1, None, None),
        (6, 2, None, 62.0),
        (7, None, None, None),
    ]
    append_parquet_file(
        tmp_path,
        "heart_rate_readings",
        [(*row, START) for row in (with_ts + null_ts) * 2],
    )
    output = JobOutput(spark, str(tmp_path / "out"))
    preprocess_feeds_run(spark, write_heart_rate_only_feeds(tmp_path, {}), output.path)
    assert {
        row.wearer_id: tuple(row)[2:]
        for row in output.table("validation_report").read().collect()
    } == {
        1: (12, 6, 3, 1, 2, 0, 2, 1),
        2: (2, 1, 1, 0, 0, 0, 0, 0),
        None: (4, 2, 1, 0, 1, 0, 1, 0),
    }
    quarantine_df = (
        output.table("quarantine")
        .read()
        .select("reading_id", "wearer_id", "ts", "metric_value", "reason")
    )
    expected = [
        (*with_ts[0], "no_values"),
        *((*row, "missing_timestamp") for row in null_ts),
    ]
    assert sorted(map(tuple, quarantine_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_rerun_after_interrupted_write_is_idempotent(spark, odd_source, tmp_path):
    def run_and_read_tables():
        preprocess_feeds_run(spark, odd_source, str(tmp_path))
        table_names = (
            "aligned",
            "validation_report",
            "alignment_report",
            "quarantine",
            "run_totals",
        )
        return [
            spark.read.parquet(str(tmp_path / name)).toArrow() for name in table_names
        ]

    expected_tables = run_and_read_tables()
    with stopped_while_writing("validation_report"):
        run_and_read_tables()
    for actual, expected in zip(run_and_read_tables(), expected_tables):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "setting", [{"target_frequency": "2min"}, {"fill_method": "guess"}]
)
def test_rejects_unsupported_settings(spark, odd_source, setting):
    with pytest.raises(ValueError, match="Unsupported"):
        preprocess_feeds_run(spark, odd_source, **setting)
