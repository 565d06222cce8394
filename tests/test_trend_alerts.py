"""Tests for scoring streaming readings against stored trend models, restart recovery, and refit recommendations."""

import re

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    START,
    append_parquet_file,
    assert_same_rows,
    override_limits,
    minute,
    write_heart_rate_only_feeds,
    stopped_while_writing,
    to_pandas,
)
from wristwise.operators.joins import SALT
from wristwise.plans.inputs import SERIES_KEY
from wristwise.session import stage
from wristwise.sources.bucketed import BucketedTable
from wristwise.sources.tables import read_feeds
from wristwise.streaming.trend_alerts import (
    lookup_models,
    store_trend_models,
    stream_trend_alerts,
    trend_drift_report,
    join_models,
)

HOUR = pd.Timedelta(hours=1)


def expected_trend_status(reading, reach_minutes):
    """Return the status, predicted value and expected standard deviation for a reading joined with its model."""
    if pd.isna(reading.last_ts):
        return "no_model", np.nan, np.nan
    if (
        not reading.first_ts
        <= reading.ts
        <= reading.last_ts + pd.Timedelta(minutes=reach_minutes)
    ):
        return (
            "before_model" if reading.ts < reading.first_ts else "expired",
            np.nan,
            np.nan,
        )
    segments = zip(reading.starts, reading.levels, reading.slopes)
    predictions = [
        level + slope * ((reading.ts - start) / HOUR)
        for start, level, slope in segments
        if start <= reading.ts
    ]
    slope_changes = np.abs(np.diff(reading.slopes))
    hours_ahead = max((reading.ts - reading.last_ts) / HOUR, 0)
    change_rate = len(slope_changes) / ((reading.last_ts - reading.first_ts) / HOUR)
    mean_change = slope_changes.sum() / max(len(slope_changes), 1)
    return (
        "judged",
        predictions[-1],
        np.sqrt(
            reading.noise_std**2 + 2 * change_rate * mean_change**2 * hours_ahead**3 / 3
        ),
    )


def test_out_of_sample_scores_match_reference_implementation(
    spark, odd_source, tmp_path
):
    sort_cols = "data_type", "reading_id"
    with override_limits(spark, broadcast_rows=1):
        actual = to_pandas(
            stream_trend_alerts(spark, odd_source, str(tmp_path), reach_minutes=90),
            *sort_cols,
        )
    readings = to_pandas(
        read_feeds(spark, odd_source).dropna(subset=["ts", "value"]).distinct(),
        *sort_cols,
    )
    is_new = readings.groupby(list(SERIES_KEY)).ts.transform(
        "max"
    ) - readings.ts < pd.Timedelta(minutes=90)
    cannot_fit = (
        readings.assign(ts=readings.ts.mask(is_new))
        .groupby(list(SERIES_KEY))
        .ts.transform("nunique")
        < 2
    )
    readings = readings[is_new | cannot_fit]
    models = BucketedTable.at(spark, str(tmp_path / "models"))
    readings = readings.merge(to_pandas(models.read()), on=list(SERIES_KEY), how="left")
    status, predicted, expected_std = map(
        np.array,
        zip(*(expected_trend_status(reading, 90) for reading in readings.itertuples())),
    )
    abs_residual = (readings.value - predicted).abs() - 1e-9
    assert actual.reading_id.tolist() == readings.reading_id.tolist()
    assert actual.status.tolist() == status.tolist() and set(status) == {
        "judged",
        "no_model",
        "expired",
    }
    np.testing.assert_allclose(
        actual[["predicted", "expected_std"]].T,
        [predicted, expected_std],
        rtol=1e-7,
        atol=1e-9,
    )
    severity = np.select(
        [abs_residual > 6 * expected_std, abs_residual > 3 * expected_std],
        ["High", "Medium"],
        "Normal",
    )
    assert actual.severity.tolist() == severity.tolist()
    assert actual.residual_anomaly.tolist() == (severity != "Normal").tolist()

    plan = (
        lookup_models(read_feeds(spark, odd_source), models)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    models_subplan = re.split(r"\n {6}\+- ", plan)[-1]
    assert "Bucketed: true" in models_subplan and "Exchange" not in models_subplan


def test_incremental_loads_are_scored_exactly_once_across_restart_and_trigger_refit_advice(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    output = tmp_path / "out"
    source = write_heart_rate_only_feeds(
        tmp_path, {wearer: 70 + rng.normal(0, 2, 400) for wearer in (1, 2, 3)}
    )
    store_trend_models(spark, source, str(output))
    original_model_files = {
        path: path.read_bytes() for path in (output / "models").iterdir()
    }

    levels = {1: 70, 2: 85}
    steady_readings = [
        (wearer, 400.37 + i, levels[wearer] + rng.uniform(-2, 2))
        for wearer in levels
        for i in range(30)
    ]
    edge_cases = [
        (1, 410.5, 79.0),
        (1, 100.5, 140.0),
        (1, -1, 140.0),
        (3, 459, 70.0),
        (3, 459.01, 140.0),
        (4, 5, 140.0),
    ]
    new_readings = [
        (10_000 + i, wearer, minute(offset), x, minute(500))
        for i, (wearer, offset, x) in enumerate(edge_cases + steady_readings)
    ]
    append_parquet_file(
        tmp_path,
        "heart_rate_readings",
        [*new_readings[:40], (20_000, 1, None, 1.0, START)],
    )
    stream_trend_alerts(spark, source, str(output), reach_minutes=60)
    append_parquet_file(tmp_path, "heart_rate_readings", new_readings[30:] * 2)
    with stopped_while_writing("verdicts"):
        stream_trend_alerts(spark, source, str(output), reach_minutes=60)
    actual = to_pandas(
        stream_trend_alerts(spark, source, str(output), reach_minutes=60), "reading_id"
    )

    assert actual.reading_id.tolist() == [reading[0] for reading in new_readings]
    assert actual.status[:6].tolist() == [
        "judged",
        "judged",
        "before_model",
        "judged",
        "expired",
        "no_model",
    ]
    assert (
        actual.severity.tolist() == ["Medium", "High"] + ["Normal"] * 34 + ["High"] * 30
    )
    assert original_model_files == {
        path: path.read_bytes() for path in (output / "models").iterdir()
    }
    report = to_pandas(trend_drift_report(spark, source, str(output)), "wearer_id")
    assert report.advice.tolist() == ["keep", "refit_drifted", "refit_expired", "fit"]
    assert report.n_outside_band.tolist() == [2, 30, 0, 0] and report.bias[
        1
    ] == pytest.approx(15, abs=1)

    store_trend_models(spark, source, str(output))
    assert to_pandas(
        trend_drift_report(spark, source, str(output))
    ).wearer_id.tolist() == [4]


def test_rejects_negative_reach_minutes(spark, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        stream_trend_alerts(spark, str(tmp_path), reach_minutes=-1)


def test_join_models_avoids_salting_above_broadcast_limit(spark, tmp_path):
    series = {wearer: np.arange(300.0 if wearer else 900.0) % 7 for wearer in range(5)}
    source = write_heart_rate_only_feeds(tmp_path, series)
    write_heart_rate_only_feeds(tmp_path, series)
    store_trend_models(spark, source, str(tmp_path), newest_minutes=10)
    models = BucketedTable.at(spark, str(tmp_path / "models"))
    with override_limits(spark, broadcast_rows=2, series_rows=1_000):
        joined_df = join_models(read_feeds(spark, source), models)
    assert SALT not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        to_pandas(joined_df).groupby("wearer_id").model_id.count().tolist() == [10] * 5
    )


def test_drift_report_is_unchanged_without_broadcast_or_salted_join(
    spark, tmp_path, monkeypatch
):
    source = write_heart_rate_only_feeds(
        tmp_path, {wearer: np.arange(300.0) % (5 + wearer) for wearer in range(3)}
    )
    expected = trend_drift_report(spark, source).toArrow()
    monkeypatch.delattr("wristwise.operators.joins.salted_join")
    with override_limits(spark, broadcast_rows=1):
        assert_same_rows(trend_drift_report(spark, source), expected)
    assert expected["n_judged"].to_pylist() == [100] * 3


def test_training_readings_are_filtered_from_backlog_before_deduplication(
    spark, tmp_path
):
    source = write_heart_rate_only_feeds(tmp_path, {1: np.arange(300.0) % 7})
    store_trend_models(spark, source, str(tmp_path), newest_minutes=10)
    joined_df = join_models(
        read_feeds(spark, source), BucketedTable.at(spark, str(tmp_path / "models"))
    )
    plan = joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        re.search(r"Aggregate \[.*reading_id", plan).start()
        < re.search("Filter .*last_received", plan).start()
    )


def test_initial_scores_skip_staging_and_use_zstd_compression(
    spark, tmp_path, monkeypatch
):
    source = write_heart_rate_only_feeds(tmp_path, {1: np.arange(300.0) % 7})
    staged_columns = []

    def stage_spy(df):
        staged_columns.extend(df.columns)
        return stage(df)

    monkeypatch.setattr("wristwise.streaming.trend_alerts.stage", stage_spy)
    assert (
        trend_drift_report(spark, source, str(tmp_path / "out")).first().n_judged == 100
    )
    assert "severity" not in staged_columns
    assert {path.suffixes[-2] for path in (tmp_path / "out").rglob("*.parquet")} == {
        ".zstd"
    }
