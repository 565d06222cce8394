"""Tests for detection, validation and profiling behaviour that the reference SQL does not cover."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    run_reference_sql,
    get_sample_data_path,
    read_output_table,
    to_pandas,
)
from wristwise.plans.detection.combined import combined_anomaly_export
from wristwise.plans.detection.thresholds import threshold_detection
from wristwise.plans.ingest.exports import publish_long_readings
from wristwise.plans.preprocess.cleaning import validate_mixed_readings
from wristwise.plans.profile.statistics import (
    approx_population_quartiles,
    approx_wearer_fences,
)


def test_combines_threshold_residual_and_cluster_anomalies(
    spark, odd_source, tmp_path, any_layout
):
    result = to_pandas(
        combined_anomaly_export(spark, odd_source, str(tmp_path)), "ts", "reading_id"
    )
    assert len(result) == len(run_reference_sql("threshold_detection", odd_source))
    for (_, data_type), group in result.groupby(["wearer_id", "data_type"]):
        values = group.metric_value
        non_null = group.dropna(subset="metric_value")
        low, high = {"heart_rate": (40, 120), "steps": (0, 1000), "sleep": (180, 600)}[
            data_type
        ]
        residuals = values - values.rolling(10).mean()
        distances = (values - group.cluster_centre).abs()
        assert group.threshold_anomaly.equals((values < low) | (values > high))
        assert group.residual_anomaly.equals(
            residuals.abs() > 3 * residuals.std() + 1e-9
        )
        assert group.cluster_anomaly.equals(distances > distances.quantile(0.95))
        assert group.cluster_centre.isna().equals(values.isna())
        np.testing.assert_allclose(
            non_null.cluster_centre,
            non_null.groupby("cluster_centre").metric_value.transform("mean"),
        )
        if len(non_null):
            labels = non_null.groupby("cluster_centre").ngroup()
            brute_force.assert_kmeans_converged(
                non_null[["metric_value"]].to_numpy(), labels, min(values.nunique(), 3)
            )
    assert result.is_anomaly.equals(
        result.threshold_anomaly | result.residual_anomaly | result.cluster_anomaly
    )
    assert (
        len(read_output_table(spark, tmp_path, "anomalies_csv"))
        == result.is_anomaly.sum()
    )
    assert (
        read_output_table(spark, tmp_path, "counts").n_cluster_anomaly.sum()
        == result.cluster_anomaly.sum()
    )


def test_threshold_overrides_apply_even_without_stored_rule(
    spark, odd_source, tmp_path
):
    overrides = {
        "heart_rate": {"max_threshold": 200, "sustained_rows": 0},
        "steps": {"max_threshold": 2000},
    }
    by_reason = to_pandas(
        threshold_detection(spark, odd_source, str(tmp_path), overrides)
    ).groupby("anomaly_reason")
    assert by_reason.get_group("Excessive heart_rate").metric_value.tolist() == [250]
    assert by_reason.get_group("Excessive step_count").metric_value.tolist() == [2600]
    assert by_reason.get_group("Insufficient heart_rate").metric_value.max() < 40
    written_counts = read_output_table(
        spark, tmp_path, "anomalies"
    ).anomaly_reason.value_counts()
    assert written_counts.to_dict() == by_reason.size().drop("").to_dict()
    report = read_output_table(spark, tmp_path, "report")
    assert report.groupby("data_type").max_threshold.max().to_dict() == {
        "heart_rate": 200,
        "sleep": 720,
        "steps": 2000,
    }
    with pytest.raises(ValueError, match="Cannot override"):
        threshold_detection(spark, odd_source, overrides={"heart_rate": {"maximum": 1}})


def test_dropped_rows_are_quarantined_with_reason(spark, odd_source, tmp_path):
    validate_mixed_readings(spark, odd_source, str(tmp_path))
    report = run_reference_sql("validation_report", odd_source).to_pandas().sum()
    reason_counts = read_output_table(
        spark, tmp_path, "quarantine"
    ).reason.value_counts()
    assert (
        reason_counts.missing_timestamp + reason_counts.invalid_timestamp
        == report.bad_timestamps
    )
    assert reason_counts.no_values == report.rows_removed


def test_publishing_readings_is_idempotent(spark, odd_source, tmp_path):
    for _ in range(2):
        publish_long_readings(spark, odd_source, str(tmp_path))
    feeds = run_reference_sql("feeds", odd_source)
    assert (
        len(read_output_table(spark, tmp_path, "quarantine")) == feeds["ts"].null_count
    )
    assert (
        len(read_output_table(spark, tmp_path, "readings"))
        == len(feeds) - feeds["ts"].null_count
    )
    assert any(tmp_path.glob("readings/data_type=sleep/reading_date=2026-03-01"))


def assert_near_quantile(values, estimate, quantile):
    tolerance = 0.001 * len(values) + 1
    assert (
        (values < estimate).sum() - tolerance
        <= quantile * len(values)
        <= (values <= estimate).sum() + tolerance
    )


def test_population_quartiles_are_within_rank_error(spark):
    source = get_sample_data_path("sf0.01")
    values = (
        run_reference_sql("feeds", source)
        .to_pandas()
        .dropna(subset="v")
        .groupby("data_type")
        .v
    )
    result = to_pandas(approx_population_quartiles(spark, source), "data_type")
    np.testing.assert_allclose(
        result.iloc[:, 1:6], values.agg(["size", "mean", "std", "min", "max"])
    )
    for row in result.itertuples():
        for estimate, quantile in (
            (row.q1, 0.25),
            (row.median_value, 0.5),
            (row.q3, 0.75),
        ):
            assert_near_quantile(values.get_group(row.data_type), estimate, quantile)


def test_approximate_iqr_fences_count_outliers_exactly(spark, odd_source, any_layout):
    values = (
        run_reference_sql("heart_rates", odd_source)
        .to_pandas()
        .dropna(subset="heart_rate")
        .groupby("wearer_id")
        .heart_rate
    )
    result = to_pandas(approx_wearer_fences(spark, odd_source), "wearer_id")
    assert result.n_values.tolist() == values.size().tolist()
    for row in result.itertuples():
        group = values.get_group(row.wearer_id)
        assert_near_quantile(group, row.q1, 0.25)
        assert_near_quantile(group, row.q3, 0.75)
        assert (
            row.n_outliers
            == (
                np.maximum(row.q1 - group, group - row.q3)
                > 1.5 * (row.q3 - row.q1) + 1e-9
            ).sum()
        )
