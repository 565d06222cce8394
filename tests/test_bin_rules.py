"""Tests for per-bin aggregation rules on short and long series."""

import numpy as np

from tests.support import frame, minute, to_pandas
from wristwise.operators.resampling import mode_rule, resample
from wristwise.operators.series import Series


def resample_sleep_stages(spark, bins):
    readings = [
        (1, minute(bin_idx), 100 * bin_idx + i, stage)
        for bin_idx, stages in enumerate(bins)
        for i, stage in enumerate(stages)
    ]
    df = frame(spark, readings, "key int, ts timestamp_ntz, id long, stage string")
    return resample(
        Series.of(df, ["key"], ["ts", "id"]), 60, {"stage": mode_rule("stage")}
    )


def test_mode_rule_picks_most_frequent_value_and_smallest_on_ties(spark, any_layout):
    rng = np.random.default_rng(8)
    bins = [
        rng.choice([None, "awake", "deep", "rem"], 1 + bin_idx % 9).tolist()
        for bin_idx in range(200)
    ]
    expected = [
        max(sorted(filter(None, stages)), key=stages.count, default=None)
        for stages in bins
    ]
    assert (
        to_pandas(resample_sleep_stages(spark, bins), "bin_start").stage.tolist()
        == expected
    )


def test_short_series_avoid_per_bin_hash_map(spark, capsys):
    resample_sleep_stages(spark, [["rem", "deep", "rem"]]).explain()
    assert "mode(" not in capsys.readouterr().out
