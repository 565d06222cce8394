"""Tests that series operations are independent of partitioning and that blocks stay balanced under skew."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from tests.support import frame, override_limits, minute, settings, to_pandas
from wristwise.operators.blocks import BLOCK
from wristwise.operators.cleaning import forward_fill_and_interpolate
from wristwise.operators.joins import lookup
from wristwise.operators.resampling import (
    resample_to_grid,
    grid_size,
    mean_rule,
    resample,
)
from wristwise.operators.series import POSITION, Series

LAYOUTS = {
    "whole": {},
    "blocks": {"series_rows": 20, "block_rows": 60},
    "blocks_shorter_than_the_frame": {"series_rows": 0, "block_rows": 6},
    "nothing_broadcast": {"series_rows": 20, "block_rows": 60, "broadcast_rows": 0},
}
VALUES_WITH_GAPS = [None, 1.0, *[None] * 8, 10.0, None, None]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_operations_match_pandas(spark, layout):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 60, 260).astype(float)
    values[(rng.random(260) < 0.1) | (abs(np.arange(260) - 90) < 40)] = np.nan
    expected = pd.DataFrame(
        {
            "key": np.repeat([1, 2, 3, 4], [200, 45, 14, 1]),
            "id": range(260),
            "x": values,
        }
    )
    rows = [
        (key, i, None if np.isnan(x) else x)
        for key, i, x in expected.sample(frac=1, random_state=2).itertuples(False)
    ]

    with override_limits(spark, **LAYOUTS[layout]):
        series = Series.of(
            frame(spark, rows + rows[:50], "key long, id long, x double"),
            ["key"],
            ["id"],
            drop_copies=True,
        )
        series = (
            series.with_trailing(10, recent=F.sum("x"))
            .with_neighbours("x")
            .with_run_lengths(run=col("x") > 5)
        )
        series = series.with_totals(total=F.sum("x")).with_quantiles(
            [0, 0.25, 0.95, 1], quantiles="x"
        )
        actual = to_pandas(series.rows, "id")

    by_key = expected.groupby("key").x
    above_threshold = expected.x > 5
    np.testing.assert_array_equal(actual[POSITION], by_key.cumcount())
    np.testing.assert_array_equal(
        actual.recent, by_key.rolling(10, min_periods=1).sum()
    )
    np.testing.assert_array_equal(
        actual.x_before, by_key.transform(lambda x: x.shift(1).ffill())
    )
    np.testing.assert_array_equal(
        actual.x_after, by_key.transform(lambda x: x.shift(-1).bfill())
    )
    np.testing.assert_array_equal(
        actual.run,
        above_threshold.groupby([expected.key, (~above_threshold).cumsum()]).cumsum(),
    )
    np.testing.assert_array_equal(actual.total, by_key.transform("sum"))
    quantiles = [by_key.transform("quantile", q) for q in (0, 0.25, 0.95, 1)]
    np.testing.assert_allclose(np.stack(actual.quantiles), np.column_stack(quantiles))


@pytest.mark.parametrize("arrange", [Series.settled, Series.in_order])
def test_hot_key_with_identical_timestamps_is_split_into_balanced_blocks(
    spark, arrange
):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(30_000).select("id", key.alias("key"), lit(0).alias("ts"))
    with override_limits(spark, series_rows=2_000, block_rows=1_000):
        groups = arrange(Series.of(df, ["key"], ["ts", "id"]))
    assert (groups.n_large, groups.large_rows, groups.rows.count()) == (
        1,
        10_000,
        30_000,
    )
    assert to_pandas(groups.large.groupBy(BLOCK).count())["count"].max() < 1_500
    assert groups.small.where("key = -1").isEmpty()


def test_resampling_splits_large_gap_across_blocks(spark):
    df = frame(
        spark,
        [(1, minute(0), 0.0), (1, minute(50_000), 50_000.0)],
        "key int, ts timestamp_ntz, x double",
    )
    with override_limits(spark, series_rows=10_000, block_rows=5_000):
        grid = resample_to_grid(
            Series.of(df, ["key"], ["ts"], size=grid_size(60)),
            60,
            {"x": mean_rule("x")},
            "interpolate",
        )
    bins = to_pandas(grid.large, "bin_start")
    np.testing.assert_allclose(bins.x, np.arange(50_001))
    assert bins[BLOCK].value_counts().max() == 5_000


@pytest.mark.parametrize(
    ("limit", "join"), [(8, "BroadcastHashJoin"), (7, "SortMergeJoin")]
)
def test_lookup_uses_salted_join_above_broadcast_limit(spark, capsys, limit, join):
    skewed_df = spark.range(1_000, numPartitions=8).withColumn(
        "key", greatest(col("id") - 990, lit(0))
    )
    lookup_df = spark.range(8).selectExpr("id AS key", "id + 1 AS next")
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 8,
    }
    with override_limits(spark, broadcast_rows=limit, block_rows=20), settings(
        spark, fixed_partitions_conf
    ):
        joined_df = lookup(skewed_df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        joined_df.explain()
        result = to_pandas(joined_df, "id")
    assert re.search(r"\w+Join", capsys.readouterr().out)[0] == join
    assert result.id.tolist() == list(range(998)) and result.next.equals(result.key + 1)
    assert result.task.value_counts().max() < 300


def create_series_with_gaps(spark):
    df = frame(
        spark,
        [(1, minute(i), x) for i, x in enumerate(VALUES_WITH_GAPS)],
        "key int, ts timestamp_ntz, x double",
    )
    return Series.of(df, ["key"], ["ts"])


def test_cleaning_forward_fills_five_rows_then_interpolates(spark):
    filled_df = forward_fill_and_interpolate(
        create_series_with_gaps(spark), ["x"]
    ).rows.orderBy("ts")
    assert [row.x for row in filled_df.collect()] == [
        None,
        1,
        1,
        1,
        1,
        1,
        1,
        3.25,
        5.5,
        7.75,
        10,
        10,
        10,
    ]


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        ("interpolate", [1, *range(1, 11), 10, 10]),
        ("forward_fill", [None, *[1] * 9, 10, 10, 10]),
        ("backward_fill", [1, 1, *[10] * 9, None, None]),
        ("zero", [0, 1, *[0] * 8, 10, 0, 0]),
        ("drop", [1, 10]),
        (None, VALUES_WITH_GAPS),
    ],
)
def test_fill_methods(spark, fill, expected):
    resampled_df = resample(
        create_series_with_gaps(spark), 60, {"x": mean_rule("x")}, fill
    ).orderBy("bin_start")
    assert [row.x for row in resampled_df.collect()] == expected
