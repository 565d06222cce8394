"""End-to-end tests that multi-stage jobs detect injected anomalies and write exports that standard readers can load."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    START,
    append_parquet_file,
    assert_same_rows,
    with_read_counter,
    minute,
    read_output_table,
    to_pandas,
)
from wristwise.catalog import discover_queries
from wristwise.operators import groups
from wristwise.plans.detection.clusters import step_cluster_detection
from wristwise.plans.detection.combined import anomaly_detail_tables
from wristwise.plans.detection.residuals import step_residual_detection
from wristwise.plans.detection.thresholds import upload_threshold_alerts
from wristwise.sources.store import Table

METRIC_RULES = [
    ("heart_rate", "heart_rate", 30.0, 220.0, 40.0, 120.0, 10),
    ("steps", "step_count", 0.0, 100_000.0, 0.0, 1000.0, 5),
    ("sleep", "duration_minutes", 0.0, 1440.0, 180.0, 720.0, 0),
]
SPRINT, SHORT_NIGHT = range(900, 906), 20


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Synthetic feeds and uploads with a sprint, a short night, a sustained high heart rate and a single spike."""
    folder = tmp_path_factory.mktemp("planted")
    rng = np.random.default_rng(0)
    steps = rng.integers(90, 110, 1800)
    sleep_minutes = rng.uniform(440, 460, 50)
    steps[SPRINT], sleep_minutes[SHORT_NIGHT] = 3000, 100
    append_parquet_file(folder, "metric_rules", METRIC_RULES)
    append_parquet_file(folder, "heart_rate_readings", [])
    append_parquet_file(
        folder,
        "step_readings",
        [(i, 1, minute(i), n, START) for i, n in enumerate(steps.tolist())],
    )
    sleep_rows = [
        (i, 1, minute(1440 * i), None, x, START)
        for i, x in enumerate(sleep_minutes.tolist())
    ]
    append_parquet_file(
        folder, "sleep_readings", [*sleep_rows, (99, 2, START, None, 900.0, START)]
    )

    def make_csv(header, values):
        return "\n".join(
            [header, *(f"{minute(offset)},{value}" for offset, value in values.items())]
        )

    resting_with_spike = dict(enumerate(rng.uniform(60, 66, 300).round(1))) | {150: 110}
    files = [
        (1, "hr.csv", make_csv("time,hr", {0: 30, 30: 30})),
        (1, "hr.csv", make_csv("time,hr", {0: 120, 1: 130, 11: 130, 12: 120})),
        (1, "hr.txt", "rejected"),
        (1, "sleep.csv", make_csv("time,duration,stage", {0: 400, 5: 100})),
        (2, "hr.csv", make_csv("time,hr", resting_with_spike)),
        (3, "steps.csv", make_csv("time,steps", {0: 5})),
    ]
    return append_parquet_file(
        folder,
        "tracker_uploads",
        [(i, w, name, START, text) for i, (w, name, text) in enumerate(files)],
    )


def test_upload_alerts_use_aligned_bins(spark, source, tmp_path):
    alerts = to_pandas(
        upload_threshold_alerts(spark, source, str(tmp_path)), "data_type", "bin_start"
    )
    assert alerts[["bin_start", "anomaly_reason", "severity"]].values.tolist() == [
        [minute(10), "High heart_rate", "High"],
        [minute(11), "High heart_rate", "High"],
        [minute(5), "Insufficient duration_minutes", "High"],
    ]
    assert read_output_table(
        spark, tmp_path, "report", "wearer_id", "data_type"
    ).anomalies_detected.tolist() == [2, 1, 0, 0]
    assert read_output_table(
        spark, tmp_path, "preprocessing/quarantine"
    ).verdict.tolist() == ["bad_format"]
    overrides = {"heart_rate": {"max_threshold": 130}}
    upload_threshold_alerts(
        spark,
        source,
        str(tmp_path),
        overrides,
        aligned=f"{tmp_path}/preprocessing/aligned",
    )
    assert read_output_table(spark, tmp_path, "alerts").data_type.tolist() == ["sleep"]


def test_aligned_table_is_read_once_each_for_summary_and_alerts_and_not_cached(
    spark, source, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    cached_columns = []

    def read_spy(table, original_read=Table.read):
        return (
            with_read_counter(original_read(table), rows_read)
            if table.path.endswith("/aligned")
            else original_read(table)
        )

    def cached_spy(df, original_cached=groups.cached):
        cached_columns.extend(df.columns)
        return original_cached(df)

    monkeypatch.setattr(Table, "read", read_spy)
    monkeypatch.setattr(groups, "cached", cached_spy)
    upload_threshold_alerts(spark, source, str(tmp_path))
    assert rows_read.value == 2 * (13 + 6 + 300 + 1)
    assert "threshold_anomaly" not in cached_columns


def test_alert_report_includes_series_without_wearer_rule_or_alerts(
    spark, tmp_path, any_layout
):
    # Synthetic uploads: a duplicated high heart rate file, one with a null wearer ID, a steps file and two without records.
    high_hr_upload = (
        1,
        1,
        "hr.csv",
        START,
        f"time,hr\n{minute(0)},130\n{minute(39)},130\n,130",
    )
    other_uploads = [
        (2, None, "hr.csv", START, f"time,hr\n{minute(0)},30\n{minute(9)},30"),
        (3, 2, "steps.csv", START, f"time,steps\n{minute(0)},5000\n{minute(1)},"),
        (4, 3, "hr.csv", START, "time,hr"),
        (5, 4, "hr.csv", START, None),
    ]
    source = append_parquet_file(tmp_path, "metric_rules", METRIC_RULES[:1])
    output = str(tmp_path / "out")

    def run_and_read_report(**options):
        upload_threshold_alerts(spark, source, output, **options)
        return sorted(
            map(tuple, Table(spark, f"{output}/report").read().collect()), key=str
        )

    append_parquet_file(tmp_path, "tracker_uploads", [])
    assert run_and_read_report() == []
    append_parquet_file(
        tmp_path, "tracker_uploads", [high_hr_upload, high_hr_upload, *other_uploads]
    )
    steps_row = (2, "steps", None, None, None, 2, 0, 0.0)
    assert run_and_read_report() == [
        (1, "heart_rate", 40.0, 120.0, 10, 40, 31, 77.5),
        steps_row,
        (None, "heart_rate", 40.0, 120.0, 10, 10, 1, 10.0),
    ]
    assert run_and_read_report(
        overrides={"heart_rate": {"max_threshold": 130}},
        aligned=f"{output}/preprocessing/aligned",
    ) == [
        (1, "heart_rate", 40.0, 130.0, 10, 40, 0, 0.0),
        steps_row,
        (None, "heart_rate", 40.0, 130.0, 10, 10, 1, 10.0),
    ]


@pytest.mark.parametrize(
    ("size", "holding_the_sprint"), [(30, [59, 60]), (20, [89, 90])]
)
def test_step_cluster_detection_flags_sprint_across_window_sizes(
    spark, source, tmp_path, size, holding_the_sprint
):
    windows = to_pandas(
        step_cluster_detection(spark, source, str(tmp_path), window_size=size),
        "window_id",
    )
    flagged = windows[windows.cluster_anomaly]
    assert flagged.window_id.tolist() == holding_the_sprint
    assert (flagged.end_ts - flagged.start_ts == pd.Timedelta(minutes=size - 1)).all()
    assert flagged.anomaly_reason.tolist() == [
        f"Belongs to small cluster #{cluster_id}" for cluster_id in flagged.cluster_id
    ]
    assert read_output_table(spark, tmp_path, "clusters")["size"].sum() == len(windows)


def test_step_and_sleep_anomalies_are_flagged_and_listed_in_detail_tables(
    spark, source, tmp_path
):
    scored_df = step_residual_detection(spark, source, str(tmp_path))
    rows = to_pandas(scored_df, "data_type", "reading_id")
    assert rows[rows.residual_anomaly].reading_id.tolist() == [SHORT_NIGHT, *SPRINT]
    assert rows[rows.cluster_anomaly].reading_id.tolist() == list(range(885, 930))
    assert read_output_table(spark, tmp_path, "unfitted").values.tolist() == [
        [2, "sleep"]
    ]

    details_df = anomaly_detail_tables(spark, source)
    residual_anomalies_df = details_df.where("method = 'residual'").drop("method")
    assert_same_rows(
        residual_anomalies_df,
        scored_df.where("residual_anomaly").select(residual_anomalies_df.columns),
    )
    threshold_anomalies = to_pandas(
        details_df.where("method = 'threshold'"), "reading_id"
    )
    assert threshold_anomalies.reading_id.tolist() == [SHORT_NIGHT, 99, 904, 905]
    assert threshold_anomalies.predicted.isna().all()


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("export_readings_roundtrip", ["readings_csv", "readings_json"]),
        ("health_report_export", ["days_csv", "anomalous_days_csv", "report"]),
        ("daily_dashboard", ["dashboard"]),
        ("combined_anomaly_export", ["anomalies_csv"]),
    ],
)
def test_standard_reader_sees_no_duplicates_after_rerun(
    spark, odd_source, tmp_path, name, tables
):
    def count_rows(table):
        reader = spark.read.options(
            header=True, escape='"', multiLine=table.endswith("csv")
        )
        file_format = (
            table.rpartition("_")[2] if table.endswith(("_csv", "_json")) else "parquet"
        )
        return reader.load(str(tmp_path / table), file_format).count()

    def run_and_count_rows():
        discover_queries()[name](spark, odd_source, str(tmp_path))
        return list(map(count_rows, tables))

    assert (
        run_and_count_rows()
        == run_and_count_rows()
        == [len(read_output_table(spark, tmp_path, table)) for table in tables]
    )
