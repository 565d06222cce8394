"""Tests every query that has a reference SQL statement against hand-computed edge cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import log, sqrt

import pytest

from tests.support import START, append_parquet_file, minute
from wristwise.catalog import discover_queries
from wristwise.statements import list_statement_names

_ = None
MARCH_DATES = [None, *(date(2026, 3, day) for day in range(1, 10))]

# Wearer ID -> (minutes between readings, values). Reading i of wearer w has the ID 100 * w + i.
HEART_RATES = {
    1: (60, [1, 2, 3, 10]),
    2: (1, [_, 1, _, _, _, _, _, _, _, _, 10, _, _]),
    3: (1, [120, *[121] * 9, 130, 120]),
    4: (1, list(range(90))),
    5: (1, [70] * 44 + [100]),
}
STEPS = [(0, 100), (0.5, 150), (14.99, -5), (15, _), (45, 400)]
SLEEP = [
    (0, "rem", 60),
    (30, "deep", 120),
    (120, " Awake ", 30),
    (239, _, _),
    (240, _, -10),
]
DAILY_RECORDS = {
    1: [
        (72, 10000, 8),
        (100, 3000, 5),
        (102, 2999, 4.9),
        (103, 5000, 10),
        (50, 8000, 10.5),
        (49, 4999, 7),
        (42, _, 7),
    ],
    2: [(70, 5000, 4.6), (74, 7000, _)],
}
TABLES = {
    "heart_rate_readings": [
        (100 * wearer_id + i, wearer_id, minute(i * interval), value, START)
        for wearer_id, (interval, values) in HEART_RATES.items()
        for i, value in enumerate(values)
    ],
    "step_readings": [
        (i, 1, minute(offset), n, minute(offset)) for i, (offset, n) in enumerate(STEPS)
    ]
    * 2,
    "sleep_readings": [
        (i, 1, minute(offset), *segment, minute(offset))
        for i, (offset, *segment) in enumerate(SLEEP)
    ],
    "mixed_readings": [
        (0, 1, "2026-03-01 08:00:00", _, -1, _, _, 33, " a,\n"),
        (1, 1, "2026-03-01T14:00:00+05:30", 60, 5, "rem", 10, _, _),
        (2, 1, "2026-03-01T09:00:00Z", _, _, _, _, _, ""),
        (3, 1, "2026-02-29", 70, _, _, _, _, "NULL"),
    ],
    "daily_metrics": [
        (10 * w + i, w, MARCH_DATES[i], *day)
        for w, days in DAILY_RECORDS.items()
        for i, day in enumerate(days, 1)
    ],
    "daily_revisions": [
        (1, 2, MARCH_DATES[2], 74, 3000, 4.6, minute(9)),
        (2, 2, MARCH_DATES[2], 101, 0, 7, minute(1)),
        (3, 2, MARCH_DATES[3], _, 10000, _, minute(1)),
    ],
    "wearer_settings": [
        (1, _, _, _, "1MIN", _),
        (2, _, _, _, "5min", "drop"),
        (3, _, 121, 0, _, _),
    ],
    "metric_rules": [
        ("heart_rate", "heart_rate", 30, 220, 40, 120, 10),
        ("sleep", "duration_minutes", 0, 1440, 60, 100, 0),
    ],
    "events": [
        (2, minute(0), 1, "b", 1),
        (1, minute(0), 1, "c", 3),
        (3, minute(120), 1, "a", 6),
    ],
}

W1, W2, W3, W4, W5 = (f"wearer_id = {wearer_id}" for wearer_id in range(1, 6))
PULSE_OF_1 = f"{W1} AND data_type = 'heart_rate'"
ALL = "true"
FILLED_VALUES = [1, 1, 1, 1, 1, 1, 3.25, 5.5, 7.75, 10, 10, 10]
BAND_HALF_WIDTH = 1.96 * sqrt(10.8 / 2)

# Query name -> (filter condition, columns to select, expected rows in ascending order).
EXAMPLES = {
    "export_readings_roundtrip": (
        "file_format = 'csv'",
        "reading_id note",
        [(0, " a,\n"), (1, _), (2, _), (3, "NULL")],
    ),
    "publish_long_readings": (
        "data_type = 'steps'",
        "reading_date n_rows n_values value_sum",
        [(MARCH_DATES[1], 5, 4, 645)],
    ),
    "merge_late_step_bins": (
        ALL,
        "bin_start step_count n_readings last_received_at",
        [(START, 650, 5, minute(45))],
    ),
    "upsert_daily_revisions": (
        W2,
        "source_id change_kind",
        [(1, "updated"), (3, "inserted"), (21, "kept")],
    ),
    "parse_timestamps": (
        ALL,
        "reading_id ts",
        [(0, START), (1, minute(30)), (2, minute(60)), (3, _)],
    ),
    "clean_heart_rate": (
        W2,
        "reading_id heart_rate",
        list(enumerate(FILLED_VALUES, 201)),
    ),
    "clean_steps": (
        "reading_id > 1",
        "reading_id step_count is_outlier",
        [(2, 0, False), (3, 0, False), (4, 400, True)],
    ),
    "clean_sleep": (
        "reading_id > 2",
        "reading_id sleep_stage duration_minutes",
        [(3, " Awake ", 45), (4, " Awake ", 0)],
    ),
    "validate_mixed_readings": (
        ALL,
        "reading_id heart_rate step_count duration_minutes",
        [(0, _, 0, 10), (1, 60, 5, 10), (2, 60, 5, 10)],
    ),
    "validation_report": (
        ALL,
        "bad_timestamps negative_steps missing_values final_rows",
        [(1, 1, 15, 3)],
    ),
    "detect_cadence": (
        W1,
        "data_type cadence",
        [("heart_rate", "1hour"), ("sleep", "1min"), ("steps", "sub_minute")],
    ),
    "align_heart_rate": (
        f"{W1} AND minute(bin_start) = 30",
        "heart_rate n_readings",
        [(1.5, 0), (2.5, 0), (6.5, 0)],
    ),
    "resample_steps": (
        ALL,
        "bin_start step_count",
        [(START, 250), (minute(15), 0), (minute(30), 0), (minute(45), 400)],
    ),
    "resample_sleep_stages": (
        "hour(bin_start) < 10",
        "duration_minutes sleep_stage stage_filled",
        [(0, "deep", True), (180, "deep", False)],
    ),
    "resample_forward_fill": (W2, "n_values heart_rate", [(0, 1), (1, 1), (1, 10)]),
    "resample_backward_fill": (
        ALL,
        "step_count heart_rate",
        [(-1, 60), (0, _), (0, _), (0, 60), (5, 60)],
    ),
    "resample_zero_fill": (
        ALL,
        "heart_rate skin_temp note",
        [(0, 0, ""), (0, 33, " a,\n"), (60, 0, _)],
    ),
    "resample_drop_gaps": (
        ALL,
        "bin_start heart_rate skin_temp step_count",
        [(START, 60, 33, 4)],
    ),
    "resample_custom_metric": (
        ALL,
        "metric_value event_type",
        [(2, "c"), (4, "c"), (6, "a")],
    ),
    "align_by_wearer_settings": (
        "wearer_id < 3",
        "bin_start heart_rate",
        [(START, 1), (minute(10), 10)],
    ),
    "alignment_report": (
        "wearer_id < 3",
        "success resampled_rows gaps_filled",
        [(False, 0, 0), (True, 2, 1)],
    ),
    "hourly_wide_grid": (
        W1,
        "heart_rate step_count",
        [(_, 0), (1, 650), (2, 0), (3, 0), (10, 0)],
    ),
    "quality_profile": (
        "data_type = 'sleep'",
        "n_rows null_cells quality_pct span_hours",
        [(5, 3, 80, 4)],
    ),
    "range_violations": (W4, "n_values n_below n_above", [(90, 30, 0)]),
    "preview_first_readings": (
        f"{W2} AND row_no > 8",
        "row_no reading_id total_rows",
        [(9, 208, 13), (10, 209, 13)],
    ),
    "key_metrics_overview": (
        W1,
        "avg_heart_rate total_steps max_sleep_hours data_points",
        [(4, 645, 2, 9)],
    ),
    "describe_metrics": (
        PULSE_OF_1,
        "std_value q1 median_value q3",
        [(sqrt(50 / 3), 1.75, 2.5, 4.75)],
    ),
    "distribution_shape": (
        PULSE_OF_1,
        "skew_value kurt_value entropy_value",
        [(1.763633, 3.228, log(4))],
    ),
    "sliding_windows": (
        ALL,
        "window_id first_reading_id last_reading_id",
        [(0, 400, 459), (1, 430, 489)],
    ),
    "window_features_basic": (
        ALL,
        "sum_value median_value var_value",
        [(1770, 29.5, 3599 / 12), (3570, 59.5, 3599 / 12)],
    ),
    "window_features_shape": (
        W5,
        "mean_value std_value skew_value",
        [(70, 0, _), (71, sqrt(29), 28 / sqrt(29))],
    ),
    "impute_window_features": (
        W5,
        "was_imputed kurt_value",
        [(False, 726 / 29), (True, 726 / 29)],
    ),
    "constant_features": (
        "is_constant",
        "feature n_windows",
        [("n_values", 2), ("std_value", 2), ("var_value", 2)],
    ),
    "top_variance_features": (
        "feature_rank < 3",
        "feature feature_variance",
        [("abs_max_value", 450), ("sum_value", 1_620_000)],
    ),
    "aligned_window_features": (
        f"{W1} AND window_id > 3",
        "n_observed min_value max_value",
        [(1, 3, 10 - 7 / 60)],
    ),
    "linear_trend_fit": (
        PULSE_OF_1,
        "start_value slope_per_hour mae rmse",
        [(-0.2, 2.8, 1.5, sqrt(2.7))],
    ),
    "linear_trend_forecast": (
        f"{W1} AND ts = '2026-03-01 12:00:00'",
        "is_future yhat_upper",
        [(True, 11 + BAND_HALF_WIDTH)],
    ),
    "linear_residual_report": (
        W1,
        "residual_std band_width n_anomalies",
        [(sqrt(3.6), BAND_HALF_WIDTH, 0)],
    ),
    "top_deviations_per_wearer": (
        W1,
        "deviation_rank residual",
        [(1, -2.4), (2, 1.8), (3, 1.2), (4, -0.6)],
    ),
    "residual_zscore_anomalies": (
        ALL,
        "reading_id predicted",
        [(544, 70 + 30 / 45 + 30 * 22**2 / 7590)],
    ),
    "rolling_residual_anomalies": (
        "residual_anomaly AND wearer_id != 4",
        "reading_id residual",
        [(544, 27)],
    ),
    "detector_agreement": (
        "threshold_anomaly",
        "residual_anomaly iqr_outlier n_readings",
        [(False, True, 1), (True, False, 31)],
    ),
    "threshold_detection": (
        "threshold_anomaly AND wearer_id < 4",
        "metric_value severity",
        [(-10, "High"), (30, "High"), (120, "Medium"), (130, "High")],
    ),
    "threshold_detection_report": (
        "data_type = 'sleep'",
        "anomaly_pct detection_rate_pct",
        [(60, 300 / 14)],
    ),
    "personal_threshold_alerts": (
        W3,
        "reading_id anomaly_reason",
        [(310, "Excessive heart_rate")],
    ),
    "aligned_threshold_alerts": (
        W2,
        "bin_start severity",
        [(minute(offset), "Medium") for offset in (10, 11, 12)],
    ),
    "sustained_episodes": (
        ALL,
        "first_reading_id n_readings avg_heart_rate",
        [(301, 10, 121.9), (400, 40, 19.5)],
    ),
    "threshold_sensitivity_sweep": (
        "limit_bpm = 120",
        "sustained_rows n_flagged",
        [(0, 10), (5, 6), (10, 1), (20, 0), (30, 0)],
    ),
    "daily_chart_series": (
        "record_id BETWEEN 14 AND 17",
        "step_band heart_rate_avg7",
        [(_, 74), ("good", _), ("low", _), ("mid", _)],
    ),
    "half_period_trend": (
        W2,
        "mean_change direction",
        [(0, "flat"), (4, "up"), (2000, "up")],
    ),
    "daily_iqr_outliers": (
        f"{W2} AND metric = 'heart_rate'",
        "q1 q3 lower_fence upper_fence",
        [(71, 73, 68, 76)],
    ),
    "standardize_daily_metrics": (
        W2,
        "z_steps sleep_hours z_sleep_hours",
        [(-1, 4.6, 0), (1, 4.6, 0)],
    ),
    "daily_rollup": (W1, "heart_rate steps sleep_hours n_readings", [(4, 650, 3, 14)]),
    "intraday_health_scores": (
        W2,
        "health_score stored_score score_gap",
        [(67, 72, -5)],
    ),
    "nightly_sleep_check": (
        ALL,
        "sleep_minutes n_segments severity",
        [(0, 1, "High"), (180, 3, "Normal")],
    ),
    "health_scores": (
        W2,
        "hr_score step_score sleep_score health_score",
        [(100, 60, 57.5, 72)],
    ),
    "rule_based_risk_levels": (
        ALL,
        "n_events risk_level",
        [(1, "MEDIUM"), (7, "HIGH")],
    ),
    "daily_issue_severity": (
        "record_id IN (12, 15, 17)",
        "severity issues",
        [
            ("high", "Low Heart Rate: 42 BPM"),
            ("low", ""),
            ("medium", "Excessive Sleep: 10.5 hrs"),
        ],
    ),
    "daily_anomaly_events": (
        "value_text LIKE '%BPM'",
        "metric_value severity",
        [(42, "medium"), (49, "medium"), (102, "medium"), (103, "high")],
    ),
    "stream_daily_events": (
        ALL,
        "revision_id metric_value",
        [(1, 4.6), (2, 0), (2, 101)],
    ),
    "stream_health_scores": (
        W2,
        "n_days avg_heart_rate avg_steps health_score",
        [(3, 72, 6000, 72)],
    ),
    "stream_heart_rate_bins": (
        W3,
        "n_values avg_heart_rate",
        [(2, 125), (5, 120.8), (5, 121)],
    ),
    "stream_sustained_alerts": (
        "reading_id < 410",
        "reading_id severity",
        [(310, "High"), (409, "Medium")],
    ),
    "stream_closed_bins": (
        f"data_type = 'steps' OR bin_start > TIMESTAMP_NTZ '{minute(58)}'",
        "bin_start n_timely metric_value",
        [
            (START, 2, 250),
            (minute(14), 1, 0),
            (minute(15), 1, 0),
            (minute(45), 1, 400),
            (minute(59), 1, 59),
        ],
    ),
    "preprocess_feeds_run": (
        "data_type = 'steps'",
        "rows_read repeated_rows clean_rows outliers_flagged aligned_rows empty_bins avg_value hours_covered",
        [(10, 5, 5, 1, 4, 1, 162.5, 0.75)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """A future for each selected example's rows. Planning dominates small queries, so they run concurrently."""
    source = tmp_path_factory.mktemp("examples")
    queries = discover_queries()
    for table, rows in TABLES.items():
        append_parquet_file(source, table, rows)

    def run_query(name):
        condition, columns, _ = EXAMPLES[name]
        df = queries[name](spark.newSession(), str(source)).where(condition)
        return df.select(columns.split()).orderBy(columns.split()).collect()

    cases = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case.callspec.params["name"]: pool.submit(run_query, **case.callspec.params)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_with_reference_sql_has_an_example():
    assert set(EXAMPLES) == set(discover_queries()) & set(list_statement_names())


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    def approx_if_numeric(value):
        return pytest.approx(value, abs=1e-6) if type(value) in (int, float) else value

    assert list(map(tuple, results[name].result())) == [
        tuple(map(approx_if_numeric, row)) for row in EXAMPLES[name][2]
    ]
