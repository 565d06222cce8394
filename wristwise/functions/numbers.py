"""Null-safe numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, format_string, lit, try_divide, when

TOLERANCE = 1e-9
DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), value)


def clip_negative(value: Column) -> Column:
    """Replace negative values with zero. Nulls are preserved."""
    return when(value < 0, 0).otherwise(value)


def null_to_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return coalesce(condition, lit(False))


def exceeds(value: Column, limit: Column | float) -> Column:
    """Check whether ``value`` exceeds ``limit`` by more than the floating-point tolerance. Nulls yield false."""
    return null_to_false(value - limit > TOLERANCE)


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator * 100.0, denominator)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid."""
    return finite_or_null(when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, accepting forms like ``12.0`` and ``1e3``. Invalid input yields null."""
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(38,18)"))
    return coalesce(
        text.try_cast("long"), when(number % 1 == 0, number.try_cast("long"))
    )


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format ``value`` with exactly ``decimals`` decimal places, rounding half to even."""
    return format_string(f"%.{decimals}f", bround(value, decimals).cast("double"))
