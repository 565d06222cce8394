"""Read the input tables as keyed series for use by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wristwise.functions.vectors import POINT
from wristwise.operators.groups import Groups
from wristwise.operators.scaling import Scaler
from wristwise.operators.series import Series
from wristwise.session import Limits, ensure_min_partitions, stage
from wristwise.sources.tables import (
    DATA_TYPES,
    FEED_TABLES,
    VALUE_COLUMNS,
    read_feeds,
    read_table,
)

WEARER_KEY = ("wearer_id",)
SERIES_KEY = ("wearer_id", "data_type")
READING_COLUMNS = ("reading_id", "wearer_id", "ts")
READING_ORDER = ("ts", "reading_id")
POPULATION = "population"


def build_time_series(
    readings: DataFrame, keys: Sequence[str] = WEARER_KEY, size: Column | None = None
) -> Series:
    """Build deduplicated, time-ordered series from the readings that have a timestamp."""
    timestamped = readings.where(col("ts").isNotNull()).drop("received_at", "ts_text")
    return Series.of(timestamped, keys, READING_ORDER, size=size, drop_copies=True)


def check_data_types(data_types: Sequence[str]) -> None:
    if not data_types or not set(data_types) <= set(DATA_TYPES):
        raise ValueError(
            f"Unsupported data types {list(data_types)}; choose from {', '.join(DATA_TYPES)}"
        )


def read_feed_series(
    spark: SparkSession,
    source: str,
    data_types: Sequence[str] = DATA_TYPES,
    *,
    values_only: bool = False,
) -> Series:
    """Read one ``value`` series per wearer and data type."""
    check_data_types(data_types)
    readings = read_feeds(spark, source, data_types).select(
        *SERIES_KEY, *READING_ORDER, "value"
    )
    return build_time_series(
        readings.dropna(subset="value") if values_only else readings, SERIES_KEY
    )


def wearer_series(
    spark: SparkSession,
    source: str,
    data_type: str,
    *,
    values_only: bool = False,
    size: Column | None = None,
) -> Series:
    """Read one series per wearer from a data type's feed, keeping the feed's own columns."""
    check_data_types([data_type])
    readings = read_table(spark, source, FEED_TABLES[data_type])
    return build_time_series(
        readings.dropna(subset=VALUE_COLUMNS[data_type]) if values_only else readings,
        size=size,
    )


read_heart_rate_series = partial(wearer_series, data_type="heart_rate")


def read_feed_values(
    spark: SparkSession, source: str, data_types: Sequence[str] = DATA_TYPES
) -> Groups:
    """Read the non-null values per wearer and data type, including those without a timestamp."""
    values = (
        read_feeds(spark, source, data_types)
        .select(*SERIES_KEY, "reading_id", "value")
        .dropna(subset="value")
    )
    return Groups.of(values, SERIES_KEY, ["reading_id"], drop_copies=True)


def read_daily_series(spark: SparkSession, source: str) -> Series:
    daily_metrics = read_table(spark, source, "daily_metrics").where(
        col("record_date").isNotNull()
    )
    return Series.of(daily_metrics, WEARER_KEY, ["record_date", "record_id"])


def build_model_groups(df: DataFrame, keys: Sequence[str], id_column: str) -> Groups:
    """Build groups for models that compare points pairwise and therefore need the stricter size limit."""
    return Groups.of(
        df, keys, [id_column], limit=Limits.of(df.sparkSession).model_points
    )


def build_population_points(
    df: DataFrame, scaler_stats: DataFrame, id_columns: Sequence[str]
) -> Groups:
    """Build a single group of scaled points from all rows. The group is always distributed across many tasks."""
    points = stage(
        ensure_min_partitions(df).withColumns(
            {POINT: Scaler.from_table(scaler_stats).point(), POPULATION: lit(0)}
        )
    )
    return Groups.all_large(
        points, [POPULATION], id_columns, n_groups=1, group_rows=points.count()
    )
