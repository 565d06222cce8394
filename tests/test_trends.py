"""Tests for piecewise linear trends: optimality on raw readings, changepoint recovery, and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    minute,
    write_heart_rate_only_feeds,
    run_reference_sql,
    get_sample_data_path,
    read_output_table,
    to_pandas,
)
from wristwise.operators.changepoints import PRIOR_SCALE, fit_trends
from wristwise.plans.detection.residuals import residual_detection
from wristwise.plans.inputs import read_feed_series
from wristwise.plans.modelling import trends

SERIES_KEYS = ["wearer_id", "data_type"]
BENT, STRAIGHT, EXACT, PAIR = 1, 2, 3, 4


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write four synthetic series: slope +6/h then -3/h from minute 400, a noisy line, an exact line, two points."""
    rng, t = np.random.default_rng(0), np.arange(1000)
    series = {
        BENT: 60 + 0.1 * t - 0.15 * np.maximum(t - 400, 0) + rng.normal(0, 1, 1000),
        STRAIGHT: 70 + 0.01 * t + rng.normal(0, 8, 1000),
        EXACT: 50 + 0.3 * t,
        PAIR: np.array([60.0, 66.0]),
    }
    return write_heart_rate_only_feeds(tmp_path_factory.mktemp("planted"), series)


def iter_fittable_series(source):
    for key, series in (
        run_reference_sql("numbered_values", source)
        .to_pandas()
        .sort_values("i")
        .groupby(SERIES_KEYS)
    ):
        if series.ts.nunique() > 1:
            yield key, series.assign(
                hours=(series.ts - series.ts.min()) / pd.Timedelta(hours=1)
            )


@pytest.mark.parametrize("tables", ["odd_source", "planted"])
def test_fits_are_optimal_on_raw_readings(spark, request, tables):
    """Check the KKT conditions: the L1 penalty bounds each candidate's gradient, with equality at active knots."""
    source = request.getfixturevalue(tables)
    models = to_pandas(
        fit_trends(read_feed_series(spark, source, values_only=True), "value")
    ).set_index(SERIES_KEYS)
    for key, series in iter_fittable_series(source):
        model = models.loc[key]
        hours = series.hours.to_numpy()
        last_knot_index = int(len(hours) * 0.8) - 1
        knots = hours[
            np.linspace(0, last_knot_index, min(25, last_knot_index) + 1)
            .round()
            .astype(int)
        ]
        np.testing.assert_allclose(
            (model.starts - model.starts[0]) / np.timedelta64(1, "h"), knots
        )
        hinges = np.maximum(hours[:, None] - knots, 0)
        slope_changes = np.diff(model.slopes, prepend=0)
        residuals = series.v.to_numpy() - model.levels[0] - hinges @ slope_changes
        assert model.noise_std == pytest.approx(
            np.sqrt(np.mean(residuals**2)), abs=1e-9
        )
        gradient = hinges.T @ residuals / hours[-1] / model.scale
        l1_penalty = np.mean((residuals / model.scale) ** 2) / PRIOR_SCALE
        np.testing.assert_allclose([residuals.mean(), gradient[0]], 0, atol=1e-8)
        assert (abs(gradient[1:]) <= l1_penalty * 1.001 + 1e-8).all()
        np.testing.assert_allclose(
            (gradient * np.sign(slope_changes))[1:][slope_changes[1:] != 0],
            l1_penalty,
            rtol=1e-3,
            atol=1e-8,
        )


def assert_beats_linear_baseline(forecast, source):
    sse_reductions = []
    by_series = forecast.groupby(SERIES_KEYS)
    for key, series in iter_fittable_series(source):
        series_forecast = by_series.get_group(key).set_index("ts")
        history = series_forecast[~series_forecast.is_future]
        future = series_forecast[series_forecast.is_future]
        assert history.index.tolist() == series.ts.unique().tolist()
        assert (
            (future.index - series.ts.max()) / pd.Timedelta(minutes=1)
        ).tolist() == list(range(1, 101))
        np.testing.assert_allclose(
            np.diff(series_forecast.yhat.iloc[-101:], 2), 0, atol=1e-7
        )

        sse = ((series.v - series.ts.map(history.yhat)) ** 2).sum()
        baseline_sse = (
            (series.v - np.polyval(np.polyfit(series.hours, series.v, 1), series.hours))
            ** 2
        ).sum()
        assert sse <= baseline_sse * (1 + 1e-9) + 1e-9
        for half_width in (
            series_forecast.yhat_upper - series_forecast.yhat,
            series_forecast.yhat - series_forecast.yhat_lower,
        ):
            np.testing.assert_allclose(
                half_width, 1.96 * np.sqrt(sse / len(series)), atol=1e-9
            )
        sse_reductions.append(baseline_sse - sse)
    assert len(sse_reductions) == by_series.ngroups
    assert sum(sse_reductions) > 1


def test_forecast_beats_linear_baseline_on_edge_case_data(
    spark, odd_source, tmp_path, any_layout
):
    forecast = to_pandas(
        trends.changepoint_trend_forecast(spark, odd_source, str(tmp_path)), "ts"
    )
    assert_beats_linear_baseline(forecast, odd_source)
    errors, models = (
        read_output_table(spark, tmp_path, table, *SERIES_KEYS)
        for table in ("errors", "trends")
    )
    np.testing.assert_allclose(errors.rmse, models.noise_std, atol=1e-9)


def test_forecast_beats_linear_baseline_on_sample_data(spark):
    assert_beats_linear_baseline(
        to_pandas(
            trends.changepoint_trend_forecast(spark, get_sample_data_path()), "ts"
        ),
        get_sample_data_path(),
    )


def test_detects_only_the_injected_changepoint(spark, planted):
    changepoints = to_pandas(trends.trend_changepoints(spark, planted))
    (changepoint,) = changepoints.itertuples()
    assert changepoint.wearer_id == BENT
    assert abs(changepoint.ts - minute(400)) < pd.Timedelta(minutes=5)
    assert [
        changepoint.slope_before,
        changepoint.slope_after,
        changepoint.trend_value,
    ] == pytest.approx([6, -3, 100], abs=0.3)


def test_detected_changepoint_count_matches_injected_count(spark, tmp_path):
    rng, t = np.random.default_rng(1), np.arange(1000)
    true_changepoints = rng.integers(150, 700, 100)
    true_trends = [
        0.1 * t - 0.15 * np.maximum(t - changepoint, 0)
        for changepoint in true_changepoints
    ]
    true_trends += [
        0.1 * t - 0.15 * np.maximum(t - 250, 0) + 0.12 * np.maximum(t - 600, 0)
    ] * 30 + [0 * t] * 30
    series = {
        wearer: 60 + trend + rng.normal(0, 0.1 + wearer % 4, 1000)
        for wearer, trend in enumerate(true_trends)
    }
    changepoints = to_pandas(
        trends.trend_changepoints(spark, write_heart_rate_only_feeds(tmp_path, series))
    )
    counts = np.bincount(changepoints.wearer_id, minlength=len(series))
    single_changepoints = changepoints[
        (changepoints.wearer_id < 100) & (counts[changepoints.wearer_id] == 1)
    ]
    error_minutes = (single_changepoints.ts - minute(0)) / pd.Timedelta(
        minutes=1
    ) - true_changepoints[single_changepoints.wearer_id]
    assert (
        (error_minutes.abs() < 20)
        & single_changepoints.slope_change.between(-9.9, -8.1)
    ).sum() >= 90
    assert (counts[100:130] == 2).sum() >= 27
    assert not counts[130:].any()


def test_prediction_interval_widens_only_for_series_with_slope_changes(
    spark, planted, tmp_path
):
    future = to_pandas(
        trends.forecast_trend_uncertainty(spark, planted), "wearer_id", "ts"
    )
    baseline = to_pandas(
        trends.changepoint_trend_forecast(spark, planted, str(tmp_path)).where(
            "is_future"
        ),
        "wearer_id",
        "ts",
    )
    np.testing.assert_allclose(future.yhat, baseline.yhat)
    extra_width = future.yhat_upper - baseline.yhat_upper
    has_slope_change = (
        read_output_table(spark, tmp_path, "trends")
        .set_index("wearer_id")
        .slopes.map(np.ptp)
        > 0
    )
    assert has_slope_change[[BENT, EXACT, PAIR]].tolist() == [True, False, False]
    for wearer, wearer_extra_width in extra_width.groupby(future.wearer_id):
        assert (
            np.sign(np.diff(wearer_extra_width, prepend=0).round(12))
            == has_slope_change[wearer]
        ).all()


def test_trend_uncertainty_matches_simulated_slope_changes(spark, planted):
    model = (
        fit_trends(read_feed_series(spark, planted, values_only=True), "value")
        .where(f"wearer_id = {BENT}")
        .first()
    )
    rng = np.random.default_rng(1)
    slope_changes = np.diff(model.slopes)
    change_mask = rng.random((40_000, 100)) < len(slope_changes) / 999
    drift = (
        (change_mask * rng.laplace(0, abs(slope_changes).mean(), change_mask.shape))
        @ (np.arange(100) + 0.5)
        / 60
    )
    last_forecast = (
        trends.forecast_trend_uncertainty(spark, planted)
        .where(f"wearer_id = {BENT} AND minutes_ahead = 100")
        .first()
    )
    assert last_forecast.trend_std == pytest.approx(drift.std(), rel=0.03)


def test_holdout_rmse_is_close_to_noise_std(spark, planted, any_layout):
    report = to_pandas(trends.forecast_backtest(spark, planted), "wearer_id")
    assert report[["wearer_id", "n_fitted", "n_held_out"]].values.tolist() == [
        [w, 900, 100] for w in (BENT, STRAIGHT, EXACT)
    ]
    np.testing.assert_allclose(report.rmse, [1, 8, 0], rtol=0.2, atol=1e-9)
    assert (report.coverage_pct >= 88).all()


def test_residual_detection_assigns_severity_by_prediction_interval_and_threshold(
    spark, odd_source, tmp_path, any_layout
):
    actual = to_pandas(
        residual_detection(
            spark, odd_source, str(tmp_path), deviations=1.5, horizon_minutes=7
        )
    )
    abs_residual = (actual.heart_rate - actual.predicted).abs()
    is_anomaly = (abs_residual > actual.threshold + 1e-9) | ~actual.heart_rate.between(
        actual.yhat_lower - 1e-9, actual.yhat_upper + 1e-9
    )
    np.testing.assert_allclose(
        actual.threshold,
        1.5 * actual.groupby("wearer_id").residual.transform("std"),
        atol=1e-9,
    )
    assert actual.residual_anomaly.equals(is_anomaly)
    assert (
        actual.severity
        == np.select(
            [~is_anomaly, abs_residual > 2 * actual.threshold],
            ["Normal", "High"],
            "Medium",
        )
    ).all()
    assert actual.severity.nunique() == 3
    assert actual.groupby(["wearer_id", "ts"]).predicted.nunique().max() == 1

    assert read_output_table(
        spark, tmp_path, "unfitted", "wearer_id"
    ).wearer_id.tolist() == [3, 4, 5, 7]
    assert (
        read_output_table(spark, tmp_path, "report").n_anomalies.sum()
        == is_anomaly.sum()
    )
    reasons = read_output_table(spark, tmp_path, "anomalies").anomaly_reason
    assert reasons.tolist() == ["Deviates from predicted trend"] * is_anomaly.sum()
    assert (
        read_output_table(spark, tmp_path, "forecast").is_future.sum()
        == 7 * actual.wearer_id.nunique()
    )


def test_residual_detection_supports_other_data_types(spark, odd_source):
    actual = to_pandas(residual_detection(spark, odd_source, data_type="steps"))
    np.testing.assert_allclose(actual.residual, actual.step_count - actual.predicted)
    with pytest.raises(ValueError, match="data type"):
        residual_detection(spark, odd_source, data_type="mood")
