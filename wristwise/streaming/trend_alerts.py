"""Score incoming readings against stored trend models, and report which models need refitting.

A forecast table covers only fixed timestamps, which rarely match a device's. Instead, the trend model is stored
and evaluated at each reading's event time. A verdict depends only on the reading and its model, so the stream is
stateless and independent of batch boundaries. Models are bucketed by series: each batch joins its distinct series
keys to those buckets, so only the models it needs are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    greatest,
    hypot,
    isnull,
    lit,
    size,
    sqrt,
    when,
    xxhash64,
)

from wristwise.functions.numbers import exceeds, null_to_false, alias_columns
from wristwise.functions.times import add_seconds, hours_between
from wristwise.operators.changepoints import fit_trends, slope_drift_variance
from wristwise.operators.groups import Groups
from wristwise.operators.residuals import DEFAULT_SIGMA_THRESHOLD
from wristwise.operators.trend import HORIZON_MINUTES, Z_95
from wristwise.plans.inputs import READING_ORDER, SERIES_KEY, build_time_series
from wristwise.session import parquet_compression, partition_count, stage
from wristwise.sources.bucketed import BucketedTable
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import read_feeds, stream_feeds
from wristwise.streaming.runner import run_stream

MAX_HORIZON_MINUTES = 1_440
MODELS_PER_BUCKET = 100_000

JUDGED = "judged"
NO_MODEL = "no_model"
BEFORE_MODEL = "before_model"
EXPIRED = "expired"

# The expected miss rate of a calibrated 95% prediction interval, and how many standard errors above it indicate drift.
MISS_RATE, DRIFT_EVIDENCE = 0.05, 3.0


def store_trend_models(
    spark: SparkSession, source: str, output: str, newest_minutes: int = 0
) -> DataFrame:
    """Fit a changepoint trend per series and overwrite the ``models`` table that ``stream_trend_alerts`` reads.

    The last ``newest_minutes`` of each series are held out. A series needs at least two distinct timestamps.
    """
    feeds = read_feeds(spark, source).select(
        *SERIES_KEY, *READING_ORDER, "value", col("received_at").alias("arrival")
    )
    with parquet_compression(spark):
        series = (
            build_time_series(feeds.dropna(subset="value"), SERIES_KEY)
            .in_order()
            .with_totals(newest=F.max("ts"))
        )
        history = series.where(
            col("ts") <= add_seconds(col("newest"), -60 * newest_minutes)
        ).drop("newest")
        with history.with_position().cached() as training_series:
            last_arrivals = training_series.aggregate(
                last_received=F.max("arrival")
            ).hint("merge")
            trends = fit_trends(training_series, "value").join(
                last_arrivals, list(SERIES_KEY)
            )
            model_id = xxhash64(
                *SERIES_KEY, "n_readings", "first_ts", "last_ts", "last_received"
            )
            models = stage(
                trends.withColumns(
                    {"drift": slope_drift_variance(), "model_id": model_id}
                )
            )
        n_buckets = partition_count(spark, models.count(), MODELS_PER_BUCKET)
        return BucketedTable(
            spark, f"{output}/models", key=SERIES_KEY, n_buckets=n_buckets
        ).replace(models)


def stream_trend_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    reach_minutes: int = MAX_HORIZON_MINUTES,
    deviations: float = DEFAULT_SIGMA_THRESHOLD,
    interval: str | None = None,
) -> DataFrame:
    """Score each out-of-sample reading against its stored trend and append the result to ``verdicts`` exactly once.

    If ``models`` does not exist, the first run fits them, holding out each series' last 100 minutes, or its last
    ``reach_minutes`` if that is shorter. The stream never refits. To refresh the models, stop it, run
    ``store_trend_models`` on its output and restart it; existing verdicts are preserved.
    """
    if reach_minutes < 0 or deviations <= 0:
        raise ValueError(
            "The reach cannot be negative, and the deviations must be positive"
        )
    out = JobOutput(spark, output, "stream_trend_alerts")
    if not out.table("models").exists():
        store_trend_models(spark, source, out.path, min(reach_minutes, HORIZON_MINUTES))
    models_table = BucketedTable.at(spark, f"{out.path}/models")
    verdicts_table = out.table(
        "verdicts",
        key=["received_day", "data_type", "reading_id"],
        partition_by=["received_day"],
    )

    def merge_batch(batch: DataFrame) -> None:
        scored_df = flag_trend_anomalies(
            join_models(batch, models_table), reach_minutes, deviations
        )
        with parquet_compression(batch.sparkSession):
            # Stage only when deduplicating against stored verdicts, which reads the new rows more than once.
            scored_df = stage(scored_df) if verdicts_table.exists() else scored_df
            verdicts_table.append_new(
                scored_df.withColumn("received_day", col("received_at").cast("date"))
            )

    return run_stream(
        stream_feeds(spark, source), merge_batch, out, "verdicts", interval
    ).drop("received_day")


def trend_drift_report(
    spark: SparkSession, source: str, output: str | None = None, min_readings: int = 20
) -> DataFrame:
    """Report model performance for each series with new readings, and whether it needs fitting.

    Reads the ``output`` of ``stream_trend_alerts``, running it first if needed. Only the current model's verdicts
    count. The ``advice`` is ``fit`` if there is no model, ``refit_expired`` if a reading was beyond its forecast horizon,
    ``refit_drifted`` if its 95% interval missed significantly too many of at least ``min_readings``, and otherwise ``keep``.
    """
    out = JobOutput(spark, output, "trend_drift_report")
    if not out.table("verdicts").exists():
        stream_trend_alerts(spark, source, out.path)
    status = col("status")
    residual = col("residual")
    n_scored = col("n_judged")
    aggregations = {
        "n_readings": count("*"),
        "n_judged": count_if(status == JUDGED),
        "n_expired": count_if(status == EXPIRED),
        "n_anomalies": count_if("residual_anomaly"),
        "n_outside_band": count_if(
            exceeds(F.abs(residual), Z_95 * col("expected_std"))
        ),
        "bias": avg(residual),
        "rmse": sqrt(avg(residual * residual)),
    }
    current_models = (
        BucketedTable.at(spark, f"{out.path}/models")
        .read()
        .select(*SERIES_KEY, col("model_id").alias("present"))
    )
    model_metrics = (
        out.table("verdicts")
        .read()
        .groupBy(*SERIES_KEY, "model_id")
        .agg(*alias_columns(aggregations))
    )
    model_metrics = model_metrics.join(
        current_models.hint("merge"), list(SERIES_KEY), "left"
    ).where("model_id <=> present")
    max_misses = n_scored * MISS_RATE + DRIFT_EVIDENCE * sqrt(
        n_scored * MISS_RATE * (1 - MISS_RATE)
    )
    advice = (
        when(isnull("present"), "fit")
        .when(col("n_expired") > 0, "refit_expired")
        .when(
            (n_scored >= min_readings) & (col("n_outside_band") > max_misses),
            "refit_drifted",
        )
        .otherwise("keep")
    )
    return model_metrics.select(*SERIES_KEY, *aggregations, advice.alias("advice"))


def lookup_models(readings: DataFrame, models_table: BucketedTable) -> DataFrame:
    """Return the stored models for the series in ``readings``, without shuffling the bucketed table."""
    series_keys = (
        readings.select(*SERIES_KEY)
        .distinct()
        .repartition(models_table.n_buckets, *SERIES_KEY)
    )
    return series_keys.join(models_table.read().hint("merge"), list(SERIES_KEY))


def join_models(readings: DataFrame, models_table: BucketedTable) -> DataFrame:
    """Left-join the deduplicated, non-null, out-of-sample readings to their series' models.

    A model row is much wider than a reading, so it is moved once: to its series' partition, or through a lookup if the
    series is too large for one task. A backlog is mostly training data, which is filtered out before deduplication.
    """
    valid_df = readings.select(
        *SERIES_KEY, "reading_id", "ts", "value", "received_at"
    ).dropna()
    is_in_sample = null_to_false(
        (col("ts") <= col("last_ts")) & (col("received_at") <= col("last_received"))
    )
    models = lookup_models(valid_df, models_table)
    training_cutoffs = models.select(*SERIES_KEY, "last_ts", "last_received").hint(
        "merge"
    )
    out_of_sample = (
        Groups.of(valid_df, SERIES_KEY, READING_ORDER)
        .with_table(training_cutoffs, "left")
        .where(~is_in_sample)
    )
    return (
        out_of_sample.map(lambda df: df.select(valid_df.columns).distinct())
        .with_table(models.hint("merge"), "left")
        .rows
    )


def flag_trend_anomalies(
    readings_with_models: DataFrame, reach_minutes: int, sigma_threshold: float
) -> DataFrame:
    """Flag readings whose absolute residual exceeds ``sigma_threshold * expected_std``; above twice that is High.

    ``expected_std`` is the fit's noise, widened past the training data to allow for slope changes. A reading is never
    flagged if it has ``no_model``, is ``before_model``, or is over ``reach_minutes`` past the training data (``expired``).
    """
    ts = col("ts")
    is_scored = col("status") == JUDGED
    abs_residual = F.abs("residual")
    status = (
        when(isnull("model_id"), NO_MODEL)
        .when(ts < col("first_ts"), BEFORE_MODEL)
        .when(ts > add_seconds(col("last_ts"), 60 * reach_minutes), EXPIRED)
        .otherwise(JUDGED)
    )
    hours_ahead = greatest(hours_between(col("last_ts"), ts), lit(0.0))
    expected_std = hypot("noise_std", sqrt(col("drift") * hours_ahead**3))
    threshold = sigma_threshold * col("expected_std")
    severity = (
        when(exceeds(abs_residual, 2 * threshold), "High")
        .when(exceeds(abs_residual, threshold), "Medium")
        .otherwise("Normal")
    )
    return (
        readings_with_models.withColumn("status", status)
        .withColumns(
            {
                "predicted": when(is_scored, _evaluate_trend(ts)),
                "expected_std": when(is_scored, expected_std),
            }
        )
        .select(
            *SERIES_KEY,
            "reading_id",
            "ts",
            "received_at",
            "value",
            "model_id",
            "status",
            "predicted",
            "expected_std",
        )
        .withColumn("residual", col("value") - col("predicted"))
        .withColumns(
            {"residual_anomaly": exceeds(abs_residual, threshold), "severity": severity}
        )
        .withColumnRenamed("value", "metric_value")
    )


def _evaluate_trend(ts: Column) -> Column:
    """Evaluate the piecewise linear trend. Nearly all new readings fall in the last segment and skip the search."""
    n_segments_started = size(F.filter("starts", lambda start: start <= ts))
    segment = (
        when(ts >= col("last_ts"), size("starts")).otherwise(n_segments_started) - 1
    )
    return get("levels", segment) + get("slopes", segment) * hours_between(
        get("starts", segment), ts
    )
