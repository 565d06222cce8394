"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from tests.support import override_limits, get_sample_data_path, settings
from wristwise.catalog import discover_queries
from wristwise.plans.inputs import read_feed_series
from wristwise.session import stage
from wristwise.sources import uploads
from wristwise.sources.tables import read_table

SERIES_QUERIES = [
    "align_heart_rate",
    "aligned_threshold_alerts",
    "aligned_window_features",
    "clean_sleep",
    "hourly_wide_grid",
    "linear_trend_forecast",
    "rolling_residual_anomalies",
    "sustained_episodes",
    "window_features_shape",
]


def get_query_plan(spark, capsys, query_name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        discover_queries()[query_name](spark, get_sample_data_path()).explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_unskewed_series_are_shuffled_once_and_stay_in_jvm(spark, capsys, name):
    plan = get_query_plan(spark, capsys, name)
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["clean_heart_rate", "resample_forward_fill", "rolling_residual_anomalies"]
)
def test_long_series_windows_are_partitioned_by_block(spark, capsys, monkeypatch, name):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr("wristwise.operators.groups.stage", explain_and_stage)
    with override_limits(spark, series_rows=0):
        partition_keys = re.findall(
            r"windowspecdefinition\((\w+)", get_query_plan(spark, capsys, name)
        )
    assert set(partition_keys) == {"_block"}


def test_cached_series_is_not_shuffled_or_sorted_again(spark, capsys):
    with read_feed_series(spark, get_sample_data_path()).cached() as series:
        series.with_neighbours("value").rows.explain()
    plan_above_cache, _ = capsys.readouterr().out.split("InMemoryTableScan", 1)
    assert not re.search("Exchange|Sort", plan_above_cache)
    assert not series.small.is_cached


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    plan = get_query_plan(spark, capsys, "detect_cadence")
    assert plan.count("PushedFilters: [IsNotNull(ts)]") == 3
    assert (
        plan.count(
            "ReadSchema: struct<reading_id:bigint,wearer_id:bigint,ts:timestamp_ntz>"
        )
        == 3
    )


@pytest.mark.parametrize(
    ("name", "wanted", "unwanted"),
    [
        ("preview_first_readings", "WindowGroupLimit", "_block"),
        ("approx_wearer_fences", "HashAggregate", "Window"),
        ("alignment_report", "HashAggregate", "Generate"),
    ],
)
def test_reports_avoid_materializing_intermediate_rows(
    spark, capsys, name, wanted, unwanted
):
    plan = get_query_plan(spark, capsys, name)
    assert wanted in plan and unwanted not in plan


@pytest.mark.parametrize(
    ("table", "screen", "records"),
    [
        ("tracker_uploads", uploads.screen_tracker_files, uploads.tracker_records),
        ("daily_uploads", uploads.screen_daily_files, uploads.daily_records),
    ],
)
def test_files_are_parsed_once_and_accepted_files_drop_raw_content(
    spark, capsys, table, screen, records
):
    accepted_df = screen(read_table(spark, get_sample_data_path(), table)).where(
        uploads.is_accepted()
    )
    records(accepted_df).explain()
    (python_eval_node,) = re.findall(r"\w*Python\b.*", capsys.readouterr().out)
    assert python_eval_node.count("split(") == 1
    assert {row.content for row in accepted_df.select("content").collect()} == {None}
