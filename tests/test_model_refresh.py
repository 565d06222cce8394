"""Tests for the incremental refresh of per-series models."""

import numpy as np
import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    minute,
    stopped_while_writing,
    to_pandas,
)
from wristwise.plans.modelling.refresh import (
    apply_model_load,
    read_current_models,
    refresh_series_models,
)
from wristwise.sources.store import Table

MINUTES_PER_WEEK = 168 * 60


def readings(wearer_id, minutes, arrival_minute):
    heart_rates = np.random.default_rng(wearer_id).normal(70, 9, 5_000).round(1)
    return [
        (
            10_000 * wearer_id + i,
            wearer_id,
            minute(i),
            heart_rates[i],
            minute(arrival_minute),
        )
        for i in minutes
    ]


def write_feeds(folder, heart_rates):
    append_parquet_file(folder, "step_readings", [])
    append_parquet_file(folder, "sleep_readings", [])
    return append_parquet_file(folder, "heart_rate_readings", heart_rates)


def test_model_load_is_atomic_and_idempotent(spark, tmp_path):
    models_dir = tmp_path / "models"
    options = {"window_size": 10, "horizon_minutes": 5}
    first_source = write_feeds(tmp_path / "first", readings(1, range(50), 0))
    second_source = write_feeds(
        tmp_path / "second", readings(1, range(10), 0) + readings(2, range(250), 1)
    )

    def apply_second_load():
        return apply_model_load(
            spark,
            second_source,
            str(models_dir),
            7,
            method="dbscan",
            map_method="tsne",
            **options,
        )

    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in models_dir.rglob("*.parquet")}

    apply_model_load(spark, first_source, str(models_dir), 1, **options)
    mtimes_after_first = get_file_mtimes()
    with stopped_while_writing("load_no=7"):
        apply_second_load()
    assert to_pandas(
        read_current_models(spark, str(models_dir))
    ).wearer_id.tolist() == [1]
    history = apply_second_load().toArrow()
    mtimes_after_second = get_file_mtimes()
    assert_same_rows(apply_second_load(), history)
    assert_same_rows(
        apply_model_load(spark, first_source, str(models_dir), 1, **options), history
    )
    assert (
        mtimes_after_first.items() < get_file_mtimes().items()
        and get_file_mtimes() == mtimes_after_second
    )

    projection_counts = (
        to_pandas(read_current_models(spark, str(models_dir), "projection"))
        .groupby("wearer_id")[["pc1", "tsne_1"]]
        .count()
    )
    assert projection_counts.values.tolist() == [[9, 0], [0, 49]]
    with pytest.raises(ValueError, match="must be above 7"):
        apply_model_load(
            spark,
            write_feeds(tmp_path / "third", readings(3, [1], 2)),
            str(models_dir),
            7,
        )


def test_empty_feeds_return_no_history_and_unknown_map_method_is_rejected(
    spark, tmp_path
):
    assert refresh_series_models(spark, write_feeds(tmp_path, [])).collect() == []
    with pytest.raises(ValueError, match="Unsupported"):
        apply_model_load(
            spark, str(tmp_path), str(tmp_path / "models"), 1, map_method="umap"
        )


def test_short_series_are_batched_to_python_and_duplicate_timestamps_are_forecast_once(
    spark, tmp_path, monkeypatch
):
    duplicate_ts_rows = [
        (1, 1, minute(7), 70.0, minute(0)),
        (2, 1, minute(199), 200.0, minute(2 * MINUTES_PER_WEEK)),
    ]
    source = write_feeds(tmp_path, (readings(1, range(200), 0) + duplicate_ts_rows) * 2)
    models_dir = str(tmp_path / "models")
    monkeypatch.delattr("wristwise.operators.tasks._apply")
    history = to_pandas(refresh_series_models(spark, source, models_dir), "load_no")
    assert history[["n_new", "n_readings", "n_clusters"]].values.tolist() == [
        [201, 201, 3],
        [1, 202, 3],
    ]
    assert spark.read.parquet(f"{models_dir}/readings").count() == 202
    assert to_pandas(
        read_current_models(spark, models_dir, "forecast"), "ts"
    ).ts.tolist() == list(map(minute, range(300)))
    anomalies = to_pandas(read_current_models(spark, models_dir, "residual_anomalies"))
    assert 2 in anomalies.reading_id.values and len(anomalies) == history.n_anomalies[1]
