"""Data validation: clip invalid values, impute nulls with a per-column strategy and flag outliers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, first, lit, when

from wristwise.functions.numbers import clip_negative, exceeds, alias_columns, or_zero
from wristwise.operators.anchors import (
    Anchor,
    get_anchors,
    interpolate,
    with_anchors,
    drop_anchor_columns,
)
from wristwise.operators.groups import AnyGroups
from wristwise.operators.series import POSITION, Series, neighbour_columns

FORWARD_FILL_LIMIT = 5
IQR_MULTIPLIER = 1.5
QUARTILES = (0.25, 0.75)
NUMERIC_TYPES = ("int", "bigint", "float", "double")

# Cleaning rules for the standard columns. Any other column is left unfilled.
NON_NEGATIVE_COLUMNS = ("step_count", "duration_minutes")
INTERPOLATED_COLUMNS = ("heart_rate", "step_count")
MEDIAN_FILL_COLUMNS = ("duration_minutes",)
FORWARD_FILL_COLUMNS = ("sleep_stage",)


def forward_fill_and_interpolate(series: Series, columns: Sequence[str]) -> Series:
    """Forward-fill up to ``FORWARD_FILL_LIMIT`` rows of each gap, then interpolate the rest linearly by row position.

    Trailing nulls take the series' last value, and leading nulls stay null.
    """
    if not columns:
        return series
    position = col(POSITION)

    def fill_column(column: str) -> Column:
        before, after = get_anchors(column)
        fill_end = Anchor(before.place + FORWARD_FILL_LIMIT, before.value)
        return coalesce(
            when(position > fill_end.place, interpolate(position, fill_end, after)),
            before.value,
        )

    anchored = with_anchors(series.with_position(), columns, position)
    return drop_anchor_columns(
        anchored.with_columns(**{column: fill_column(column) for column in columns}),
        columns,
    )


def forward_fill(series: Series, columns: Sequence[str]) -> Series:
    """Fill nulls with the previous non-null value, with no limit on gap length."""
    fill_exprs = {column: coalesce(column, f"{column}_before") for column in columns}
    return (
        series.with_neighbours(*columns, ahead=False)
        .with_columns(**fill_exprs)
        .drop(*neighbour_columns(*columns))
    )


def fill_with_median(groups: AnyGroups, columns: Sequence[str]) -> AnyGroups:
    """Fill nulls with the group median. Groups that contain only nulls stay null."""
    if not columns:
        return groups
    medians = {f"_{column}_median": column for column in columns}
    fill_exprs = {
        column: coalesce(column, col(median)[0]) for median, column in medians.items()
    }
    return (
        groups.with_quantiles([0.5], **medians)
        .with_columns(**fill_exprs)
        .drop(*medians)
    )


def iqr_bounds(quartiles: Column) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds (Tukey's fences) for a ``[q1, q3]`` array."""
    q1, q3 = quartiles[0], quartiles[1]
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


def is_iqr_outlier(value: Column, quartiles: Column) -> Column:
    lower, upper = iqr_bounds(quartiles)
    return exceeds(lower, value) | exceeds(value, upper)


def flag_outliers(groups: AnyGroups, columns: Sequence[str]) -> AnyGroups:
    """Add a ``<column>_outlier`` flag for values outside their group's IQR bounds."""
    if not columns:
        return groups
    quartiles = {f"_{column}_quartiles": column for column in columns}
    flags = {
        f"{column}_outlier": is_iqr_outlier(col(column), col(q))
        for q, column in quartiles.items()
    }
    return (
        groups.with_quantiles(QUARTILES, **quartiles)
        .with_columns(**flags)
        .drop(*quartiles)
    )


def outlier_aggregates(column: str) -> dict[str, Column]:
    """Build aggregates for the quartiles, IQR bounds, and value and outlier counts. Requires a ``quartiles`` column."""
    quartiles = col("quartiles")
    lower, upper = iqr_bounds(quartiles)
    return {
        "n_values": count(column),
        "q1": first(quartiles[0]),
        "q3": first(quartiles[1]),
        "lower_fence": first(lower),
        "upper_fence": first(upper),
        "n_outliers": count_if(is_iqr_outlier(col(column), quartiles)),
    }


def validate(series: Series, columns: Sequence[str]) -> Series:
    """Clip negatives, fill nulls and flag outliers in ``columns``. ``has_value`` is false where all remain null."""

    def columns_in(names: Sequence[str]) -> list[str]:
        return [column for column in columns if column in names]

    numeric_columns = columns_in(
        [name for name, dtype in series.types.items() if dtype in NUMERIC_TYPES]
    )
    clipped = series.with_columns(
        **{
            column: clip_negative(col(column))
            for column in columns_in(NON_NEGATIVE_COLUMNS)
        }
    )
    filled = forward_fill(
        forward_fill_and_interpolate(clipped, columns_in(INTERPOLATED_COLUMNS)),
        columns_in(FORWARD_FILL_COLUMNS),
    )
    flagged = flag_outliers(
        fill_with_median(filled, columns_in(MEDIAN_FILL_COLUMNS)), numeric_columns
    )
    return flagged.with_columns(
        has_value=reduce(or_, (col(column).isNotNull() for column in columns))
    )


def clean(series: Series, columns: Sequence[str]) -> Series:
    """Validate the series and drop rows where all ``columns`` are still null."""
    return validate(series, columns).where(col("has_value")).drop("has_value")


def null_cells(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return sum((col(column).isNull().cast("int") for column in columns), lit(0))


def validation_counts(
    raw_df: DataFrame, cleaned_df: DataFrame, keys: Sequence[str], null_count: Column
) -> DataFrame:
    """Count data quality issues and rows before and after cleaning, per series.

    ``null_count`` is an expression for the number of nulls in a raw row.
    """
    outlier_count = sum(
        or_zero(col(name).cast("int"))
        for name in cleaned_df.columns
        if name.endswith("_outlier")
    )
    raw_aggs = {
        "original_rows": count("*"),
        "bad_timestamps": count_if(col("ts").isNull()),
        "negative_steps": count_if(col("step_count") < 0),
        "negative_durations": count_if(col("duration_minutes") < 0),
        "missing_values": F.sum(null_count),
    }
    cleaned_counts = cleaned_df.groupBy(*keys).agg(
        F.sum(outlier_count).alias("outliers_flagged"), count("*").alias("final_rows")
    )
    final_rows = or_zero("final_rows")
    return (
        raw_df.groupBy(*keys)
        .agg(*alias_columns(raw_aggs))
        .join(cleaned_counts, list(keys), "left")
        .select(
            *keys,
            *raw_aggs,
            or_zero("outliers_flagged").alias("outliers_flagged"),
            (col("original_rows") - col("bad_timestamps") - final_rows).alias(
                "rows_removed"
            ),
            final_rows.alias("final_rows"),
        )
    )
