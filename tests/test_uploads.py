"""Tests for upload validation, ingestion and preprocessing. All files are synthetic; many are malformed on purpose."""

import io
import json
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    minute,
    get_sample_data_path,
    stopped_while_writing,
    read_output_table,
    to_pandas,
)
from wristwise.plans.daily.reports import daily_dashboard, uploaded_days_dashboard
from wristwise.plans.ingest import uploads
from wristwise.plans.preprocess.tracker_files import preprocess_tracker_uploads

DAY = datetime(2026, 3, 1)
DAILY_HEADER = "timestamp,heart_rate,steps,sleep_hours"

TRACKER_FILES = [
    ("hr.csv", "\ufeffTime,HR\r\n\r\n2026-03-01,70\r\n\r\n", "accepted", None, 1),
    ("hr.csv", "time,hr", "accepted", None, 0),
    ("steps.json", '{"date": "2026-03-01", "Steps": 5}', "accepted", None, 1),
    (
        "steps.json",
        '{"data": [{"time": null}, {"step": 5}], "version": 2}',
        "accepted",
        None,
        2,
    ),
    ("hr.CSV", "time,hr\n2026-03-01,70", "bad_format", None, None),
    ("hr.csv", None, "unreadable", None, None),
    ("hr.csv", "\ufeff \n", "unreadable", None, None),
    ("hr.csv", "time,hr\n2026-03-01,70,1", "unreadable", None, None),
    ("hr.csv", 'time,hr\n2026-03-01,"70', "unreadable", None, None),
    ("hr.json", '[{"time": "2026-03-01", "hr": 7', "unreadable", None, None),
    ("hr.json", '[{"time": "2026-03-01", "hr": NaN}]', "accepted", None, 1),
    (
        "hr.json",
        '{"data": 3, "time": "2026-03-01", "hr": 70}',
        "unreadable",
        None,
        None,
    ),
    ("hr.json", '[{"hr": 70}, 3]', "unreadable", None, None),
    ("hr.json", "17", "unreadable", None, None),
    ("hr.json", "[" * 200_000, "unreadable", None, None),
    ("export.csv", "time,Time\n1,2", "unknown_type", None, 1),
    ("hr.csv", "time,date\n1,2", "duplicate_columns", None, 1),
    (
        "sleep.csv",
        " time,stage\n1,2",
        "missing_columns",
        "duration_minutes,timestamp",
        1,
    ),
    ("hr.json", "[]", "missing_columns", "heart_rate,timestamp", 0),
    ("hr.json", '[{"\\ud800": [1], "hr": {}}]', "missing_columns", "timestamp", 1),
]

DAILY_FILES = [
    ("a.csv", f"{DAILY_HEADER},steps\n2026-03-01,70,1e3, 7.5 ,9\n,x", "accepted", 2, 5),
    (
        "a.txt",
        '[{"timestamp": null, "heart_rate": "71"}, {"steps": true, "sleep_hours": -1}]',
        "accepted",
        2,
        4,
    ),
    (
        "a.csv",
        f"{DAILY_HEADER}\n2026-03-01,70,1,7\n2026-02-30,70,1,7",
        "bad_timestamp",
        2,
        4,
    ),
    (
        "a.csv",
        "Timestamp,heart_rate,steps,sleep_hours\nsoon,70,1,7",
        "missing_columns",
        1,
        4,
    ),
    ("a.json", '{"data": []}', "unreadable", None, None),
    ("a.CSV", DAILY_HEADER, "unreadable", None, None),
]


def upload_all(folder, table, files):
    """Append the files to an uploads table, assigning each a distinct wearer ID."""
    return append_parquet_file(
        folder,
        table,
        [
            (i, i, name, minute(0), content)
            for i, (name, content, *_) in enumerate(files)
        ],
    )


def collect_sorted_rows(df, *columns):
    return [tuple(row) for row in df.orderBy(df.columns[:2]).select(*columns).collect()]


def test_validates_tracker_uploads_and_standardizes_headers(spark, tmp_path):
    source = upload_all(tmp_path, "tracker_uploads", TRACKER_FILES)
    validated_df = uploads.validate_tracker_uploads(spark, source)
    assert collect_sorted_rows(
        validated_df, "verdict", "missing_names", "n_records"
    ) == [file[2:] for file in TRACKER_FILES]
    headers = {
        name: rest
        for name, *rest in uploads.standardize_headers(spark, source).collect()
    }
    assert [headers[name] for name in ("time", "Time", " time")] == [
        ["timestamp", 5],
        ["timestamp", 2],
        ["_time", 1],
    ]
    assert "version" not in headers


def test_validates_daily_uploads_and_parses_values(spark, tmp_path):
    source = upload_all(tmp_path, "daily_uploads", DAILY_FILES)
    validated_df = uploads.validate_daily_uploads(spark, source)
    assert collect_sorted_rows(validated_df, "verdict", "n_records", "n_columns") == [
        file[2:] for file in DAILY_FILES
    ]
    assert collect_sorted_rows(
        uploads.ingest_daily_uploads(spark, source),
        "ts",
        "heart_rate",
        "steps",
        "sleep_hours",
    ) == [
        (DAY, 70, 1000, 7.5),
        (None, None, None, None),
        (None, 71, None, None),
        (None, None, None, -1),
    ]


def test_tracker_ingestion_is_consistent_across_file_formats(spark, tmp_path):
    stage = ' deep,\r\n"é" '
    records = [
        {"time": "2026-03-01", "stage": stage, "duration": " -4.5 "},
        {"time": "soon", "stage": ""},
    ]
    quoted = '"' + stage.replace('"', '""') + '"'
    files = [
        ("sleep.json", json.dumps(records)),
        ("sleep.json", json.dumps({"data": records}, ensure_ascii=False, indent=2)),
        (
            "sleep.csv",
            f"timestamp,sleep_stage,duration_minutes\n2026-03-01,{quoted},-4.5\nsoon\n",
        ),
        (
            "sleep.csv",
            f'note,Duration,STAGE,Date\r\nx,"-45e-1",{quoted},2026-03-01T05:30:00+05:30\r\n,n/a,"",\r\n',
        ),
        ("sleep.txt", "set aside"),
    ]
    source = upload_all(tmp_path, "tracker_uploads", files)
    output = tmp_path / "out"
    for _ in range(2):
        readings_df = uploads.ingest_tracker_uploads(spark, source, str(output))
    expected = [(1, DAY, -4.5, stage), (2, None, None, None)]
    assert (
        collect_sorted_rows(
            readings_df, "record_no", "ts", "metric_value", "sleep_stage"
        )
        == expected * 4
    )
    assert read_output_table(spark, output, "quarantine")[
        ["content", "verdict"]
    ].values.tolist() == [["set aside", "bad_format"]]


def test_daily_ingestion_matches_pandas_on_sample_data(spark):
    source = get_sample_data_path("sf0.01")
    files = pd.read_parquet(f"{source}/daily_uploads.parquet").merge(
        to_pandas(uploads.validate_daily_uploads(spark, source))
    )
    latest_files = (
        files[files.verdict == "accepted"]
        .sort_values(["uploaded_at", "upload_id"])
        .groupby("wearer_id")
        .tail(1)
    )
    ingested = to_pandas(uploads.ingest_daily_uploads(spark, source), "record_no")
    assert len(ingested) == latest_files.n_records.sum() > 0
    for file in latest_files.itertuples():
        text = file.content.removeprefix("\ufeff")
        raw = (
            pd.read_csv(io.StringIO(text))
            if file.file_name.endswith(".csv")
            else pd.DataFrame(json.loads(text))
        )
        actual = ingested[ingested.upload_id == file.upload_id]
        np.testing.assert_array_equal(
            actual.ts,
            pd.to_datetime(raw.timestamp, format="mixed", utc=True).dt.tz_localize(
                None
            ),
        )
        for metric in ("heart_rate", "steps", "sleep_hours"):
            np.testing.assert_allclose(
                actual[metric], pd.to_numeric(raw[metric], errors="coerce")
            )


def test_daily_ingestion_keeps_latest_accepted_file_across_batches(spark, tmp_path):
    def make_upload(
        upload_id, wearer_id, upload_minute, *heart_rates, header=DAILY_HEADER
    ):
        return (
            upload_id,
            wearer_id,
            "a.csv",
            minute(upload_minute),
            "\n".join([header, *(f"2026-03-01,{x},1,7" for x in heart_rates)]),
        )

    batches = [
        [
            make_upload(1, 1, 10, 60, 61, 62),
            make_upload(2, 2, 10, 70),
            make_upload(3, 3, 10, 80),
            make_upload(4, 4, 10, 90),
        ],
        [
            make_upload(5, 1, 10, 65),
            make_upload(6, 2, 5, 75),
            make_upload(7, 3, 20),
            make_upload(8, 4, 20, 95, header="a,b,c,d"),
        ],
    ]
    sources = [
        append_parquet_file(tmp_path / f"load{i}", "daily_uploads", batch)
        for i, batch in enumerate(batches)
    ]
    for source in [*sources, *sources]:
        daily_df = uploads.ingest_daily_uploads(spark, source, str(tmp_path / "out"))
    assert collect_sorted_rows(daily_df, "wearer_id", "heart_rate") == [
        (1, 65),
        (2, 70),
        (4, 90),
    ]
    assert read_output_table(
        spark, tmp_path / "out", "quarantine"
    ).upload_id.tolist() == [8]


def test_uploads_dashboard_matches_daily_dashboard_of_ingested_rows(spark, tmp_path):
    ingested = (
        uploads.ingest_daily_uploads(spark, get_sample_data_path())
        .orderBy("wearer_id", "record_no")
        .collect()
    )
    daily_rows = [
        (i, row.wearer_id, None, row.heart_rate, row.steps, row.sleep_hours)
        for i, row in enumerate(ingested)
    ]
    expected_df = daily_dashboard(
        spark, append_parquet_file(tmp_path, "daily_metrics", daily_rows)
    )
    assert_same_rows(
        uploaded_days_dashboard(spark, get_sample_data_path()), expected_df
    )


def align_with_pandas(records, data_type):
    records = (
        records.dropna(subset="ts").sort_values(["ts", "record_no"]).set_index("ts")
    )
    values = (
        records.metric_value
        if data_type == "heart_rate"
        else records.metric_value.clip(lower=0)
    )
    values = (
        values.fillna(values.median())
        if data_type == "sleep"
        else values.ffill(limit=5).interpolate()
    )
    q1, q3 = values.quantile([0.25, 0.75])
    is_outlier = np.maximum(q1 - values, values - q3) > 1.5 * (q3 - q1) + 1e-9
    cleaned = pd.DataFrame(
        {
            "value": values,
            "stage": records.sleep_stage.astype("string").ffill(),
            "far": is_outlier,
        }
    )
    cleaned = cleaned.dropna(subset=["value", "stage"], how="all")
    bins = cleaned.resample("1min")
    bin_values = (
        bins.value.mean().interpolate()
        if data_type == "heart_rate"
        else bins.value.sum()
    )
    stages = cleaned.stage.dropna()
    bin_stages = (
        stages.groupby(stages.index.floor("min"))
        .agg(lambda group: group.mode().min())
        .reindex(bin_values.index)
    )
    return bin_values, bin_stages.astype("string").ffill().bfill(), bins.far.sum() > 0


def test_preprocessing_matches_pandas(spark, tmp_path, any_layout):
    source = get_sample_data_path()
    aligned = to_pandas(
        preprocess_tracker_uploads(spark, source, str(tmp_path)), "bin_start"
    )
    records = to_pandas(uploads.ingest_tracker_uploads(spark, source))
    files = pd.read_parquet(f"{source}/tracker_uploads.parquet").merge(
        to_pandas(uploads.validate_tracker_uploads(spark, source))
    )
    accepted = files[files.verdict == "accepted"].sort_values(
        ["uploaded_at", "upload_id"]
    )
    n_expected = 0
    for file in accepted.groupby(["wearer_id", "data_type"]).tail(1).itertuples():
        actual = aligned[
            (aligned.wearer_id == file.wearer_id)
            & (aligned.data_type == file.data_type)
        ]
        values, stages, is_outlier = align_with_pandas(
            records[records.upload_id == file.upload_id], file.data_type
        )
        np.testing.assert_array_equal(actual.bin_start, values.index)
        np.testing.assert_allclose(actual.metric_value, values)
        assert (
            actual.sleep_stage.astype("string").fillna("").tolist()
            == stages.fillna("").tolist()
        )
        assert actual.is_outlier.tolist() == is_outlier.tolist()
        n_expected += len(values)
    assert len(aligned) == n_expected > 0
    assert (
        read_output_table(spark, tmp_path, "alignment_report").resampled_rows.sum()
        == n_expected
    )
    assert len(read_output_table(spark, tmp_path, "quarantine")) == len(files) - len(
        accepted
    )


def test_preprocessing_reports_with_custom_settings(spark, tmp_path):
    timestamps = [
        "2026-03-01 08:00:00",
        "2026-03-01 08:01:00",
        "2026-03-01 08:02:00",
        "2026-03-01 08:16:00",
        "never",
    ]
    files = [
        (
            f"{name}.csv",
            "\n".join([f"time,{name}", *map(",".join, zip(timestamps, values))]),
        )
        for name, values in (
            ("hr", ["", "60", "62", "70", "80"]),
            ("steps", ["10", "-5", "", "7", "1"]),
        )
    ]
    source = upload_all(tmp_path, "tracker_uploads", files)
    output = tmp_path / "out"
    aligned = to_pandas(
        preprocess_tracker_uploads(spark, source, str(output), "5min", "drop"),
        "wearer_id",
        "bin_start",
    )
    assert aligned.metric_value.tolist() == [61, 70, 10, 0, 0, 7]

    def read_report_values(table):
        return (
            read_output_table(spark, output, table, "wearer_id")
            .iloc[:, 2:]
            .values.tolist()
        )

    assert read_report_values("validation_report") == [
        [5, 1, 0, 0, 2, 0, 1, 3],
        [5, 1, 1, 0, 2, 0, 0, 4],
    ]
    assert read_report_values("alignment_report") == [
        [3, "1min", "5min", "drop", 2, 2],
        [4, "1min", "5min", "drop", 4, 0],
    ]
    assert read_report_values("summary") == [[2, 0, 100, 0.25], [4, 0, 100, 0.25]]


def test_preprocessing_is_idempotent_after_interrupted_write(spark, tmp_path):
    def run_and_read_tables():
        preprocess_tracker_uploads(spark, get_sample_data_path(), str(tmp_path))
        names = (
            "aligned",
            "validation_report",
            "alignment_report",
            "summary",
            "quarantine",
        )
        return [
            spark.read.parquet(str(tmp_path / name)).drop("header").toArrow()
            for name in names
        ]

    expected_tables = run_and_read_tables()
    with stopped_while_writing("summary"):
        run_and_read_tables()
    for actual, expected in zip(run_and_read_tables(), expected_tables):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "setting", [{"target_frequency": "2min"}, {"fill_method": "guess"}]
)
def test_preprocessing_rejects_unsupported_settings(spark, setting):
    with pytest.raises(ValueError, match="Unsupported"):
        preprocess_tracker_uploads(spark, get_sample_data_path(), **setting)
