"""Edge-case tests for row-level column functions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.support import frame
from wristwise.functions import headers, health, numbers, times


def evaluate(spark, column_fn, dtype, values):
    df = frame(spark, list(enumerate(values)), f"i int, x {dtype}")
    return [
        row.y
        for row in df.select("i", column_fn(col("x")).alias("y")).orderBy("i").collect()
    ]


def assert_maps(spark, column_fn, dtype, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, dtype, list(cases)))) == cases


def test_parse_timestamp_normalizes_to_utc(spark):
    cases = {
        "2026-03-04": datetime(2026, 3, 4),
        "  2026-03-04 07:30:00 ": datetime(2026, 3, 4, 7, 30),
        "2026-03-04T07:30:00.25Z": datetime(2026, 3, 4, 7, 30, 0, 250000),
        "2026-03-04T03:00:00.000001+05:30": datetime(2026, 3, 3, 21, 30, 0, 1),
        "2026-03-04 07:30:00-18:00": datetime(2026, 3, 5, 1, 30),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "1582-10-10": datetime(1582, 10, 10),
    }
    assert_maps(spark, times.parse_timestamp, "string", cases)


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    # These inputs are deliberately malformed.
    bad_dates = [
        None,
        "",
        "2026-02-30",
        "2026-3-4",
        "0000-01-01",
        "2026-03-04Z",
        "2026-03-04\n",
        "\t2026-03-04",
        "２０２６-03-04",
    ]
    bad_times = [
        " 24:00:00",
        " 07:30:60",
        " 07:30",
        "t07:30:00",
        " 07:30:00z",
        " 07:30:00.1234567",
        "  07:30:00",
    ]
    bad_zones = [
        " 07:30:00+18:01",
        " 07:30:00+0530",
        " 07:30:00+05:60",
        " 07:30:00 UTC",
    ]
    invalid_inputs = bad_dates + [
        "2026-03-04" + suffix for suffix in bad_times + bad_zones
    ]
    assert_maps(spark, times.parse_timestamp, "string", dict.fromkeys(invalid_inputs))


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {"7": 7.0, " -7.5 ": -7.5, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0}
    cases |= dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "0x10", "1,000", "7d", "7f", "--", "1 2"]
    )
    assert_maps(spark, numbers.parse_number, "string", cases)


def test_clip_negative_preserves_nulls(spark):
    assert evaluate(spark, numbers.clip_negative, "long", [None, -3, 4]) == [None, 0, 4]


@pytest.mark.parametrize(
    ("decimals", "cases"),
    [
        (0, {72.5: "72", 73.5: "74", -0.2: "0", 12345.0: "12345"}),
        (1, {4.25: "4.2", 4.75: "4.8", 4.0: "4.0"}),
    ],
)
def test_format_fixed_point_rounds_half_to_even(spark, decimals, cases):
    assert_maps(
        spark, lambda x: numbers.format_fixed_point(x, decimals), "double", cases
    )


def test_cadence_labels(spark):
    cases = {
        None: "insufficient_data",
        0: "sub_minute",
        59: "sub_minute",
        60: "1min",
        63: "1.0min",
        150: "2.5min",
    }
    cases |= {3600: "1hour", 86400: "1440.0min"}
    assert_maps(
        spark, lambda x: times.cadence_label(x.cast("decimal(18,6)")), "long", cases
    )


def test_data_type_is_inferred_from_first_matching_filename_hint(spark):
    cases = {
        "my_HR.csv": "heart_rate",
        "three_steps.csv": "heart_rate",
        "sleep_and_steps.json": "sleep",
    }
    assert_maps(
        spark,
        headers.data_type_of,
        "string",
        cases | {"Activity.csv": "steps", "export.csv": "unknown"},
    )


def test_standard_name_ignores_case_but_does_not_trim_whitespace(spark):
    cases = {
        "HR": "heart_rate",
        "Heart Rate": "heart_rate",
        "DateTime": "timestamp",
        " hr": "_hr",
        "A B c": "a_b_c",
    }
    assert_maps(spark, headers.standard_name, "string", cases)


def test_risk_levels(spark):
    cases = {
        (80, 0): "LOW",
        (85, 2): "MEDIUM",
        (60, 3): "MEDIUM",
        (59, 0): "HIGH",
        (90, 4): "HIGH",
    }
    assert_maps(spark, lambda x: health.risk_level(x[0], x[1]), "array<int>", cases)


def test_issue_and_summary_severity_use_different_scales(spark):
    daily_df = frame(
        spark,
        [(105.0, 2500.0, 4.0)],
        "heart_rate double, steps double, sleep_hours double",
    )
    expected_issues = (
        "High Heart Rate: 105 BPM | Low Activity: 2500 steps | Sleep Deficit: 4.0 hrs"
    )
    severity_df = daily_df.select(
        health.issue_severity(), health.summary_severity(), health.issue_text()
    )
    assert tuple(severity_df.first()) == ("medium", "high", expected_issues)
