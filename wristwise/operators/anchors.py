"""Find the nearest non-null values (anchors) on each side of a gap, for use by all gap-filling methods."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, try_divide, when

from wristwise.operators.series import Series, neighbour_columns


class Anchor(NamedTuple):
    """A non-null value and its position in the series. Both fields are null if no such value exists."""

    place: Column
    value: Column


def with_anchors(series: Series, columns: Sequence[str], position: Column) -> Series:
    """Add the helper columns that ``get_anchors`` reads."""
    positions = {
        f"_{column}_at": when(col(column).isNotNull(), position) for column in columns
    }
    values = {f"_{column}": col(column) for column in columns}
    return series.with_columns(**positions, **values).with_neighbours(
        *positions, *values
    )


def drop_anchor_columns(series: Series, columns: Sequence[str]) -> Series:
    helper_columns = [
        f"_{column}{suffix}" for column in columns for suffix in ("_at", "")
    ]
    return series.drop(*helper_columns, *neighbour_columns(*helper_columns))


def get_anchors(column: str) -> tuple[Anchor, Anchor]:
    """Return anchors for the column's last non-null value at or before the current row and its first one after."""
    helper_columns = (f"_{column}_at", f"_{column}")
    before = Anchor(*(coalesce(name, f"{name}_before") for name in helper_columns))
    return before, Anchor(*(col(f"{name}_after") for name in helper_columns))


def interpolate(position: Column, before: Anchor, after: Anchor) -> Column:
    """Linearly interpolate between two anchors at ``position``. The result is null if either anchor is missing."""
    numerator = (after.value - before.value) * (position - before.place)
    return before.value + try_divide(numerator, after.place - before.place)
