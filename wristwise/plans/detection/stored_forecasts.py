"""Fit and store forecasts once, then score readings against them repeatedly without refitting.

The forecast is bucketed by *shard* and sorted by series and time. A shard is a whole series, or part of a series that
is long enough to skew a bucket. A join shuffles only the readings: the stored side is neither shuffled nor sorted,
and a single-shard series is scored in the same task that joins it to its forecast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    stddev_samp,
    transform,
    when,
    xxhash64,
)

from wristwise.functions.numbers import alias_columns, or_zero, percent
from wristwise.functions.times import add_seconds
from wristwise.operators.changepoints import apply_trends, fit_trends
from wristwise.operators.groups import PARTITION_ROWS, Groups
from wristwise.operators.joins import make_lookup_joiner, lookup
from wristwise.operators.residuals import DEFAULT_SIGMA_THRESHOLD, flag_outside_band
from wristwise.operators.series import Series
from wristwise.operators.trend import forecast
from wristwise.plans.detection.residuals import (
    DETECTION_HORIZON,
    TREND_COLUMNS,
    VERDICT_COLUMNS,
)
from wristwise.plans.inputs import (
    READING_COLUMNS,
    READING_ORDER,
    SERIES_KEY,
    read_feed_series,
)
from wristwise.session import (
    Limits,
    parquet_compression,
    materialize,
    partition_count,
    stage,
)
from wristwise.sources.bucketed import BucketedTable, sorted_bucket_scans
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import read_feeds, union_by_name

FORECAST_JOIN_KEYS = (*SERIES_KEY, "ts")
SHARD = "shard"
SHARDS_PER_BUCKET = 4


def store_forecasts(
    spark: SparkSession,
    source: str,
    output: str,
    horizon_minutes: int = DETECTION_HORIZON,
    newest_minutes: int = 0,
) -> DataFrame:
    """Fit a changepoint trend per series and write its ``forecast`` with a 95% band, plus the fitted ``trends``.

    Readings within ``newest_minutes`` of their series' latest reading are held out of the fit.
    """
    out = JobOutput(spark, output)
    series = (
        read_feed_series(spark, source, values_only=True)
        .in_order()
        .with_totals(last_ts=F.max("ts"))
    )
    history = series.where(~_is_recent(newest_minutes)).drop("last_ts")
    with sorted_bucket_scans(spark), parquet_compression(
        spark
    ), history.with_position().cached() as training:
        trends = out.write("trends", fit_trends(training, "value"))
        (n_rows,) = trends.agg(
            or_zero(F.sum(col("n_readings") + horizon_minutes))
        ).first()
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        n_buckets = min(partition_count(spark, n_rows, PARTITION_ROWS), max_buckets)
        shard_rows = max(n_rows / (n_buckets * SHARDS_PER_BUCKET), 1)
        n_shards = ceil((col("n_readings") + horizon_minutes) / shard_rows)
        # The collect is bounded: fewer than SHARDS_PER_BUCKET * n_buckets series can span multiple shards.
        multi_shard = trends.where(n_shards > 1).select(
            _series_name(), n_shards, col("last_ts").cast("string")
        )
        splits = {name: split for name, *split in multi_shard.collect()}

        # Shuffle only the time points to their buckets, then evaluate the trend and its band after the shuffle.
        time_points = _repartition_by_shard(
            training.aggregate("ts", value=first("value")), splits, n_buckets
        )
        shard_trends = trends.withColumn(
            SHARD, explode(transform(sequence(lit(0), n_shards - 1), _shard_key))
        )
        fitted = apply_trends(
            Series((SHARD, *SERIES_KEY), ("ts",), time_points),
            shard_trends.hint("merge"),
            "value",
        )
        table = BucketedTable(
            spark,
            f"{output}/forecast",
            [SHARD],
            n_buckets=n_buckets,
            then_by=FORECAST_JOIN_KEYS,
            splits=splits,
        )
        return table.replace(forecast(fitted, horizon_minutes)).drop(SHARD)


def judge_by_stored_forecast(
    spark: SparkSession,
    source: str,
    forecasts: str,
    output: str | None = None,
    sigma_threshold: float = DEFAULT_SIGMA_THRESHOLD,
) -> DataFrame:
    """Flag readings that deviate from the forecast stored in the ``forecasts`` directory, which is only read.

    Each reading is joined to the forecast on its exact timestamp and is never flagged without a match. It is anomalous
    if it is outside the band or off by more than ``sigma_threshold`` standard deviations of its series' residuals.
    Writes all ``readings``, the flagged ones with reason and severity as ``anomalies``, and a ``report`` per series.
    """
    out = JobOutput(spark, output, "judge_by_stored_forecast")
    forecast_table = BucketedTable.at(spark, f"{forecasts}/forecast")
    valid_readings = (
        read_feeds(spark, source)
        .select(*FORECAST_JOIN_KEYS, "reading_id", col("value").alias("metric_value"))
        .dropna()
    )
    residual = col("metric_value") - col("predicted")
    band_bound = when(residual < 0, col("yhat_lower")).otherwise(col("yhat_upper"))
    with sorted_bucket_scans(spark), parquet_compression(spark):
        joined = with_forecast(
            Groups.of(valid_readings, SERIES_KEY, READING_ORDER), forecast_table
        )
        joined = joined.with_columns(
            residual=residual, band_width=F.abs(band_bound - col("predicted"))
        )
        scored = flag_outside_band(
            joined.with_totals(last_ts=F.max("ts")), sigma_threshold
        ).rows
        has_forecast = col("predicted").isNotNull().alias("has_forecast")
        columns = [
            "data_type",
            *READING_COLUMNS,
            "metric_value",
            "last_ts",
            has_forecast,
            *TREND_COLUMNS,
            *VERDICT_COLUMNS,
        ]
        readings = out.write("readings", scored.select(columns))
    report_aggs = {
        "n_readings": count("*"),
        "n_without_forecast": count_if(~col("has_forecast")),
        "n_anomalies": count_if("residual_anomaly"),
        "anomaly_pct": percent(count_if("residual_anomaly"), count("*")),
        "residual_mean": avg("residual"),
        "residual_std": stddev_samp("residual"),
        "threshold": first("threshold"),
    }
    anomalies = readings.where("residual_anomaly").drop(
        "residual_anomaly", "has_forecast", "last_ts"
    )
    out.write_all(
        {
            "anomalies": anomalies,
            "report": readings.groupBy(*SERIES_KEY).agg(*alias_columns(report_aggs)),
        }
    )
    return readings


def stored_forecast_detection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon_minutes: int = DETECTION_HORIZON,
    sigma_threshold: float = DEFAULT_SIGMA_THRESHOLD,
) -> DataFrame:
    """Store forecasts fitted with each series' last ``horizon_minutes`` held out, then score all readings against them.

    ``is_new`` marks the held-out readings. Writes the output tables of both steps.
    """
    output_dir = JobOutput(spark, output, "stored_forecast_detection").path
    store_forecasts(
        spark, source, output_dir, horizon_minutes, newest_minutes=horizon_minutes
    )
    scored = judge_by_stored_forecast(
        spark, source, output_dir, output_dir, sigma_threshold
    ).drop("anomaly_reason")
    return scored.withColumn("last_ts", _is_recent(horizon_minutes)).withColumnRenamed(
        "last_ts", "is_new"
    )


def with_forecast(readings: Groups, table: BucketedTable) -> Groups:
    """Deduplicate readings and left-join ``predicted`` and the band from the stored forecast by series and timestamp.

    A multi-shard series becomes a large group. Most of its readings may share one timestamp, so the forecast for
    such a hot key is attached with a lookup join instead.
    """
    join_keys = list(FORECAST_JOIN_KEYS)
    spark = table.spark
    splits = table.splits
    stored_forecast = table.read().select(
        *table.order, col("yhat").alias("predicted"), "yhat_lower", "yhat_upper"
    )

    def join_forecast(df: DataFrame, splits: Mapping[str, Sequence]) -> DataFrame:
        return (
            _repartition_by_shard(df, splits, table.n_buckets)
            .distinct()
            .join(stored_forecast.hint("merge"), table.order, "left")
        )

    def join_skewed(df: DataFrame) -> DataFrame:
        counts = df.groupBy(join_keys).count()
        hot_keys = materialize(
            counts.where(col("count") > Limits.of(spark).block_rows).select(join_keys)
        )
        regular_rows, skewed_rows = (
            make_lookup_joiner(hot_keys, join_keys, how)(df)
            for how in ("left_anti", "left_semi")
        )
        joined = union_by_name(
            [
                join_forecast(regular_rows, splits),
                lookup(
                    skewed_rows.distinct(), join_forecast(hot_keys, splits), join_keys
                ),
            ]
        )
        return stage(joined.withColumn(SHARD, _shard_key(lit(0))))

    is_split = _series_name().isin(list(splits))
    large_groups = readings.map(
        lambda small: small.where(is_split), lambda large: large
    )
    return replace(
        readings,
        keys=(SHARD, *readings.keys),
        small=(
            None
            if readings.small is None
            else join_forecast(readings.small.where(~is_split), {})
        ),
        large=(
            join_skewed(large_groups.rows)
            if splits or readings.large is not None
            else None
        ),
        n_large=readings.n_large + len(splits),
        large_keys=None,
    )


def _series_name() -> Column:
    return concat_ws(" ", *SERIES_KEY)


def _shard_key(number: Column) -> Column:
    return xxhash64(*SERIES_KEY, number.cast("long"))


def _repartition_by_shard(
    df: DataFrame, splits: Mapping[str, Sequence], n_buckets: int
) -> DataFrame:
    """Repartition rows by ``SHARD``. ``splits`` maps each multi-shard series to its shard count and last timestamp.

    Forecast horizon rows are derived from the last timestamp, so they belong to its shard.
    """
    shard_index = lit(0)
    if splits:
        split_names = lit(list(splits))
        series_name = _series_name()
        shard_counts, last_timestamps = (
            lit(list(values)) for values in zip(*splits.values())
        )
        n_shards, last_ts = (
            map_from_arrays(split_names, x)[series_name]
            for x in (shard_counts, last_timestamps.cast("array<timestamp_ntz>"))
        )
        shard_index = when(
            series_name.isin(list(splits)),
            pmod(xxhash64(least("ts", last_ts)), n_shards),
        ).otherwise(0)
    return df.repartition(n_buckets, _shard_key(shard_index)).withColumn(
        SHARD, _shard_key(shard_index)
    )


def _is_recent(minutes: int) -> Column:
    return col("ts") > add_seconds(col("last_ts"), -60 * minutes)
