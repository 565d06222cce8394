"""Skew-aware grouping that splits rows into groups that fit in one task and groups distributed across many."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    percentile,
    pmod,
    when,
    xxhash64,
)

from wristwise.functions.numbers import alias_columns, or_zero
from wristwise.operators.blocks import BLOCK, BLOCK_POSITION, exact_quantiles
from wristwise.operators.joins import lookup
from wristwise.session import Limits, cached, materialize, partition_count, stage

GROUP_ROWS = "_group_rows"
PARTITION_ROWS = 1_000_000
BLOCKS_PER_TASK = 4

Transform = Callable[[DataFrame], DataFrame]
AnyGroups = TypeVar("AnyGroups", bound="Groups")


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys``, with per-group operations that stay balanced under any skew.

    ``small`` holds the groups within the size limit. They are shuffled by key once, and every later
    window, aggregate and join reuses that partitioning. ``large`` holds the other groups, split into
    blocks; their per-group statistics are pre-aggregated and joined back. Either is None if it has no
    groups, so the only overhead for data without hot keys is one count.

    ``order`` lists the sort columns within a group and ends with the row id. There are at most ``n_large`` large
    groups with ``large_rows`` rows in total; ``large_keys`` lists them if there are also small groups. ``unsettled``
    means that ``large`` ends in a shuffle and should be staged to avoid recomputation. ``sizes`` holds each
    group's ``GROUP_ROWS`` as computed by ``of`` and is not updated by later transformations.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    small: DataFrame | None
    large: DataFrame | None = None
    n_large: int = 0
    large_rows: int = 0
    large_keys: DataFrame | None = None
    unsettled: bool = False
    sizes: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        limit: int | None = None,
        size: Column | DataFrame | None = None,
        drop_copies: bool = False,
    ) -> Self:
        """Compute the group sizes of ``df`` and split off the groups above ``limit``. Keys must be non-null.

        ``size`` is the aggregate that measures a group, by default its row count. To skip that pass, provide a
        materialized table of every group's keys and ``GROUP_ROWS`` instead. ``drop_copies`` deduplicates by
        row id. ``df`` is read more than once, so materialize it if it is expensive to compute.
        """
        spark = df.sparkSession
        keys, order = tuple(keys), tuple(order)
        is_large = col(GROUP_ROWS) > (
            Limits.of(spark).series_rows if limit is None else limit
        )
        if isinstance(size, DataFrame):
            sizes = size.select(*keys, GROUP_ROWS)
        else:
            sizes = materialize(
                df.groupBy(*keys).agg(
                    (count("*") if size is None else size).alias(GROUP_ROWS)
                )
            )
        totals = (
            count_if(is_large),
            F.sum(when(is_large, col(GROUP_ROWS))),
            F.sum(GROUP_ROWS),
        )
        n_large, large_rows, total_rows = sizes.agg(*map(or_zero, totals)).first()

        small, large, large_keys = df, None, None
        if n_large:
            large_keys = sizes.where(is_large)
            joined = lookup(df, large_keys, keys, "left", n_large)
            small = (
                joined.where(col(GROUP_ROWS).isNull()).drop(GROUP_ROWS)
                if total_rows > large_rows
                else None
            )
            large = joined.where(col(GROUP_ROWS).isNotNull())
            large = _assign_salted_blocks(
                large.distinct() if drop_copies else large, order, large_rows
            )
        if small is not None:
            small = small.repartition(
                partition_count(spark, total_rows - large_rows, PARTITION_ROWS), *keys
            )
            small = (
                _drop_adjacent_duplicates(small, keys, order) if drop_copies else small
            )
        return cls(
            keys,
            order,
            small,
            large,
            n_large,
            large_rows,
            large_keys,
            unsettled=drop_copies,
            sizes=sizes,
        )

    @classmethod
    def all_large(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_groups: int,
        group_rows: int,
    ) -> Self:
        """Treat every group as large. For groups of the same known size, such as a whole population."""
        large = _assign_salted_blocks(
            df.withColumn(GROUP_ROWS, lit(group_rows)), order, n_groups * group_rows
        )
        return cls(
            tuple(keys), tuple(order), None, large, n_groups, n_groups * group_rows
        )

    @property
    def row_id(self) -> str:
        return self.order[-1]

    @property
    def rows(self) -> DataFrame:
        return self.gather(lambda df: df.drop(BLOCK, BLOCK_POSITION, GROUP_ROWS))

    @property
    def types(self) -> dict[str, str]:
        return dict((self.large if self.small is None else self.small).dtypes)

    @property
    def large_tasks(self) -> int:
        """The number of tasks to use for expensive operations on the large groups."""
        spark = self.large.sparkSession
        return partition_count(spark, self.large_rows, Limits.of(spark).block_rows)

    def map(self, step: Transform, large_step: Transform | None = None) -> Self:
        """Apply ``step`` to ``small`` and ``large``. If given, ``large_step`` overrides it for ``large``."""
        return replace(
            self,
            small=None if self.small is None else step(self.small),
            large=None if self.large is None else (large_step or step)(self.large),
        )

    def gather(self, step: Transform, large_step: Transform | None = None) -> DataFrame:
        """Like ``map``, but union the results into one DataFrame."""
        mapped = self.map(step, large_step)
        return reduce(
            DataFrame.unionByName,
            (df for df in (mapped.small, mapped.large) if df is not None),
        )

    def settled(self) -> Self:
        """Stage ``large`` if needed so that it is cheap to read twice: to aggregate it and to join the result back."""
        if self.large is None or not self.unsettled:
            return self
        return replace(self, large=stage(self.large), unsettled=False)

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Cache the groups so that all tables written inside the ``with`` block share one scan, shuffle and sort."""
        with nullcontext() if self.small is None else cached(self.small):
            yield self.settled()

    def with_columns(self, **columns: Column) -> Self:
        return self.map(lambda df: df.withColumns(columns))

    def drop(self, *columns: str) -> Self:
        return self.map(lambda df: df.drop(*columns))

    def where(self, condition: Column) -> Self:
        return self.map(lambda df: df.where(condition))

    def aggregate(self, *by: str | Column, **aggregates: Column) -> DataFrame:
        """Aggregate by the group keys and any additional ``by`` columns."""
        columns = alias_columns(aggregates)
        return self.gather(lambda df: df.groupBy(*self.keys, *by).agg(*columns))

    def with_totals(self, *by: str, **aggregates: Column) -> Self:
        """Add plain aggregates to every row, partitioned by the group keys and any additional ``by`` columns."""
        keys = [*self.keys, *by]
        # Sorting fixes the floating-point summation order, so results do not depend on input order.
        window = Window.partitionBy(*keys).orderBy(*self.order)
        window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def join_totals(large: DataFrame) -> DataFrame:
            totals_df = large.groupBy(*keys).agg(*alias_columns(aggregates))
            return (
                lookup(large, totals_df, keys)
                if by
                else self.lookup(large, materialize(totals_df))
            )

        totals = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return self.settled().map(lambda small: small.withColumns(totals), join_totals)

    def with_quantiles(self, probabilities: Sequence[float], **columns: str) -> Self:
        """For each ``name=column``, add an array of the group's exact quantiles to every row."""
        window = Window.partitionBy(*self.keys)
        quantiles = {
            name: percentile(column, list(probabilities)).over(window)
            for name, column in columns.items()
        }

        def join_quantiles(large: DataFrame) -> DataFrame:
            quantiles_df = exact_quantiles(
                large, self.keys, columns, probabilities, self.large_rows
            )
            return self.lookup(large, materialize(quantiles_df), "left")

        return self.settled().map(
            lambda small: small.withColumns(quantiles), join_quantiles
        )

    def with_table(self, lookup_df: DataFrame, how: str = "inner") -> Self:
        """Join a materialized lookup table that has at most one row per group."""
        keys = list(self.keys)

        def join_large(large: DataFrame) -> DataFrame:
            matched = (
                lookup_df
                if self.large_keys is None
                else materialize(lookup_df.join(self.large_keys, keys, "left_semi"))
            )
            return self.lookup(large, matched, how)

        return self.map(lambda small: small.join(lookup_df, keys, how), join_large)

    def lookup(
        self, large: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``large`` to a lookup table that has at most one row per large group and no other rows."""
        return lookup(large, lookup_df, self.keys, how, self.n_large)


def block_count(spark: SparkSession, large_rows: int) -> Column:
    """Return the block count for a row's large group. Several blocks per task keep hash partitioning balanced."""
    n_blocks = BLOCKS_PER_TASK * partition_count(
        spark, large_rows, Limits.of(spark).block_rows
    )
    return ceil(greatest(GROUP_ROWS, lit(1)) / math.ceil(max(large_rows, 1) / n_blocks))


def _assign_salted_blocks(
    large: DataFrame, order: Sequence[str], large_rows: int
) -> DataFrame:
    return large.withColumn(
        BLOCK, pmod(xxhash64(*order), block_count(large.sparkSession, large_rows))
    )


def _drop_adjacent_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by comparing adjacent row ids, reusing the sort that later windows need anyway."""
    row_id = col(order[-1])
    is_duplicate = (
        lag(row_id).over(Window.partitionBy(*keys).orderBy(*order)).eqNullSafe(row_id)
    )
    return (
        df.withColumn("_is_copy", is_duplicate).where(~col("_is_copy")).drop("_is_copy")
    )
