"""Order-dependent operations on series of any length."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
)

from wristwise.functions.numbers import alias_columns
from wristwise.operators.blocks import (
    BLOCK,
    BLOCK_POSITION,
    assign_range_blocks,
    with_block_offsets,
    block_window,
)
from wristwise.operators.groups import Groups
from wristwise.operators.joins import lookup
from wristwise.session import Limits

POSITION = "_position"
TIED = "_tied"


@dataclass(frozen=True)
class Series(Groups):
    """Groups of ordered rows.

    A short series is one window partition. A long one is split, when an operation first needs it, into
    consecutive blocks that are processed in parallel and combined, with exactly the same result.
    ``gapless`` indicates that the positions within those blocks are still contiguous.
    """

    gapless: bool = False

    def where(self, condition: Column) -> Series:
        """Filter rows and drop the position and tie columns, which filtering invalidates."""
        return replace(super().where(condition).drop(POSITION, TIED), gapless=False)

    def in_order(self) -> Series:
        """Ensure that long series are range-partitioned into consecutive blocks and cheap to read."""
        if self.large is None or BLOCK_POSITION in self.large.columns:
            return self.settled()
        blocks = assign_range_blocks(
            self.large, [*self.keys, *self.order], self.large_rows
        )
        return replace(self, large=blocks, unsettled=False, gapless=True)

    def with_position(self) -> Series:
        """Add ``POSITION``, the zero-based row number within the series."""
        if POSITION in self.types:
            return self
        series = self.in_order()

        def transform_large(large: DataFrame) -> DataFrame:
            with_offsets = with_block_offsets(large, self.keys, lit(1))
            if series.gapless:
                local_index = col(BLOCK_POSITION) - col("_first")
            else:
                with_offsets = self._by_block(with_offsets)
                local_index = row_number().over(block_window(self.keys)) - 1
            return with_offsets.withColumn(POSITION, col("_offset") + local_index).drop(
                "_offset", "_total", "_first"
            )

        position = row_number().over(self._whole()).cast("long") - 1
        return series.map(
            lambda small: small.withColumn(POSITION, position), transform_large
        )

    def with_ties(self) -> Series:
        """Add ``TIED``: whether the previous row has the same value in the first ``order`` column.

        For short series this shares the row-numbering pass. For long series it would need a shuffle, so it is null.
        """
        if TIED in self.types:
            return self
        sort_key = col(self.order[0])

        def transform_small(small: DataFrame) -> DataFrame:
            # Keep the lag in its own column: Spark merges a bare window function into the preceding window pass.
            lagged = small.withColumn("_before", lag(sort_key).over(self._whole()))
            return lagged.withColumn(TIED, sort_key.eqNullSafe(col("_before"))).drop(
                "_before"
            )

        return self.map(
            transform_small,
            lambda large: large.withColumn(TIED, lit(None).cast("boolean")),
        )

    def with_neighbours(self, *columns: str, ahead: bool = True) -> Series:
        """Add each column's previous non-null value as ``<column>_before``.

        With ``ahead``, also add its next non-null value as ``<column>_after``.
        """
        if not columns:
            return self
        directions = [("before", "lag", max_by), ("after", "lead", min_by)][: 1 + ahead]
        specs = [
            (f"{column}_{suffix}", column, shift, agg)
            for column in columns
            for suffix, shift, agg in directions
        ]

        def find_non_null(shift: str, column: str, window: WindowSpec) -> Column:
            return expr(f"{shift}(`{column}`) IGNORE NULLS").over(window)

        def transform_small(small: DataFrame) -> DataFrame:
            window = self._whole()
            return small.withColumns(
                {
                    name: find_non_null(shift, column, window)
                    for name, column, shift, _ in specs
                }
            )

        def transform_large(large: DataFrame) -> DataFrame:
            within_block = block_window(self.keys)
            across_blocks = Window.partitionBy(*self.keys).orderBy(BLOCK)
            boundary_values = {
                name: agg(c, when(col(c).isNotNull(), col(BLOCK_POSITION)))
                for name, c, _, agg in specs
            }
            block_neighbours = (
                large.groupBy(*self.keys, BLOCK)
                .agg(*alias_columns(boundary_values))
                .withColumns(
                    {
                        name: find_non_null(shift, name, across_blocks)
                        for name, _, shift, _ in specs
                    }
                )
            )
            neighbours = {
                name: coalesce(find_non_null(shift, column, within_block), name)
                for name, column, shift, _ in specs
            }
            return lookup(
                self._by_block(large), block_neighbours, [*self.keys, BLOCK]
            ).withColumns(neighbours)

        return replace(
            self.in_order().map(transform_small, transform_large), unsettled=True
        )

    def with_trailing(self, n_rows: int, **aggregates: Column) -> Series:
        """Add plain aggregates over a rolling window of the current row and the ``n_rows - 1`` preceding rows."""

        def apply_window(df: DataFrame, window: WindowSpec) -> DataFrame:
            frame = window.rowsBetween(1 - n_rows, 0)
            return df.withColumns(
                {name: agg.over(frame) for name, agg in aggregates.items()}
            )

        def transform_large(large: DataFrame) -> DataFrame:
            """Split into equal blocks by position, replicating each block's last rows into the next as overlap."""
            block_rows = max(Limits.of(large.sparkSession).block_rows, n_rows)
            source_block, last_block = (
                floor((col(POSITION) + offset) / block_rows)
                for offset in (0, n_rows - 1)
            )
            overlapping = self._by_block(
                large.withColumn(BLOCK, explode(sequence(source_block, last_block)))
            )
            return apply_window(overlapping, block_window(self.keys)).where(
                col(BLOCK) == source_block
            )

        result = self.with_position().map(
            lambda small: apply_window(small, self._whole()), transform_large
        )
        return replace(result, unsettled=True, gapless=False)

    def with_run_lengths(self, **conditions: Column) -> Series:
        """For each ``name=condition``, count the consecutive matching rows ending at this row. Null counts as false."""
        position = col(POSITION)
        breaks = {
            name: when(condition, None).otherwise(position)
            for name, condition in conditions.items()
        }
        lengths = {
            name: position - coalesce(name, f"{name}_before", lit(-1))
            for name in conditions
        }
        with_breaks = (
            self.with_position()
            .with_columns(**breaks)
            .with_neighbours(*conditions, ahead=False)
        )
        return with_breaks.with_columns(**lengths).drop(*neighbour_columns(*conditions))

    def _whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _by_block(self, large: DataFrame) -> DataFrame:
        return large.repartition(self.large_tasks, BLOCK, *self.keys)


def neighbour_columns(*columns: str) -> list[str]:
    """Return the column names that ``with_neighbours`` can add for these columns."""
    return [
        f"{column}_{suffix}" for column in columns for suffix in ("before", "after")
    ]
