"""Utilities for processing groups that are too large for a single task.

A large group is range-partitioned into blocks. Window functions run within each block, and cross-block
state is joined in from a summary table with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    monotonically_increasing_id,
    percentile,
    posexplode,
    spark_partition_id,
    when,
)

from wristwise.operators.joins import count_up_to, lookup
from wristwise.session import Limits, materialize, partition_count, stage

BLOCK = "_block"
BLOCK_POSITION = "_place"


def assign_range_blocks(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Range-partition into similar-sized blocks, adding ``BLOCK`` and ``BLOCK_POSITION`` ordered by ``columns``.

    Boundaries follow the data distribution rather than fixed time intervals, so a burst at one timestamp is split
    like any other range. They are sampled, so the result is staged to keep them stable across reads.
    """
    spark = df.sparkSession
    n_blocks = partition_count(spark, n_rows, Limits.of(spark).block_rows)
    sorted_df = (
        df.drop(BLOCK)
        .repartitionByRange(n_blocks, *columns)
        .sortWithinPartitions(*columns)
    )
    return stage(
        sorted_df.withColumns(
            {BLOCK: spark_partition_id(), BLOCK_POSITION: monotonically_increasing_id()}
        )
    )


def with_block_offsets(
    blocks: DataFrame, keys: Sequence[str], amount: Column
) -> DataFrame:
    """Add the sum of ``amount`` over the group's preceding blocks (``_offset``) and all its blocks (``_total``).

    Also adds ``_first``, the group's minimum ``BLOCK_POSITION`` within the row's block.
    """
    size = col("_size")
    group_window = Window.partitionBy(*keys)
    offsets = (
        blocks.groupBy(*keys, BLOCK)
        .agg(F.sum(amount).alias("_size"), F.min(BLOCK_POSITION).alias("_first"))
        .withColumns(
            {
                "_offset": F.sum(size).over(group_window.orderBy(BLOCK)) - size,
                "_total": F.sum(size).over(group_window),
            }
        )
    )
    return lookup(blocks, offsets.drop("_size"), [*keys, BLOCK])


def block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(BLOCK, *keys).orderBy(BLOCK_POSITION)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: dict[str, str],
    probabilities: Sequence[float],
    n_rows: int,
) -> DataFrame:
    """Return one row per group, with an array of linearly interpolated quantiles for each ``name: column`` entry.

    Rows are first aggregated to value counts, which is usually enough because sensor values have low cardinality.
    If many distinct values remain, they are ranked block by block so that no task processes a whole group.
    """
    rank_keys = [*keys, "_column"]
    values = array(*(col(column).cast("double") for column in columns.values()))
    value_counts = materialize(
        df.select(*keys, posexplode(values).alias("_column", "_value"))
        .where(col("_value").isNotNull())
        .groupBy(*rank_keys, "_value")
        .count()
    )
    limit = Limits.of(df.sparkSession).series_rows
    if n_rows * len(columns) <= limit or count_up_to(value_counts, limit) <= limit:
        quantiles = percentile("_value", list(probabilities), col("count"))
    else:
        count = col("count")
        blocks = with_block_offsets(
            assign_range_blocks(value_counts, [*rank_keys, "_value"], n_rows),
            rank_keys,
            count,
        )
        value_counts = blocks.withColumn(
            "_before",
            col("_offset") + F.sum(count).over(block_window(rank_keys)) - count,
        )
        quantiles = array(*map(_interpolate_quantile, probabilities))
    quantiles_df = value_counts.groupBy(*rank_keys).agg(quantiles.alias("_quantiles"))
    return quantiles_df.groupBy(*keys).agg(
        *(
            F.max(when(col("_column") == i, col("_quantiles"))).alias(name)
            for i, name in enumerate(columns)
        )
    )


def _interpolate_quantile(share: float) -> Column:
    rank = share * (col("_total") - 1)
    low, high = (
        F.max(when(col("_before") <= r, col("_value")))
        for r in (floor(rank), ceil(rank))
    )
    return low + (high - low) * F.max(rank - floor(rank))
