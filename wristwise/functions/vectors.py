"""Vector expressions on points represented as arrays of doubles."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, lit, sqrt, zip_with

POINT = "point"


def array_sum(
    values: Column, transform: Callable[[Column], Column] = lambda x: x
) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + transform(x))


def dot(a: Column, b: Column) -> Column:
    return array_sum(zip_with(a, b, lambda x, y: x * y))


def distance(a: Column, b: Column) -> Column:
    return sqrt(array_sum(zip_with(a, b, lambda x, y: (x - y) * (x - y))))


def axes(dimensions: int) -> list[Column]:
    return [col(POINT)[axis] for axis in range(dimensions)]


def coordinate_columns(features: Sequence[str]) -> list[Column]:
    """Expand a standardized point into one ``z_<feature>`` column per dimension."""
    return [
        col(POINT)[axis].alias(f"z_{feature}") for axis, feature in enumerate(features)
    ]
