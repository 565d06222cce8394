"""Standardize feature columns: impute nulls with the mean, then scale to zero mean and unit population variance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wristwise.functions.numbers import (
    TOLERANCE,
    finite_or_null,
    alias_columns,
    or_zero,
)
from wristwise.functions.vectors import POINT
from wristwise.operators.groups import AnyGroups
from wristwise.operators.joins import lookup


def _moment_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    aggregates = {"mean": avg, "std": stddev_pop, "count": count}
    return {"_rows": count("*")} | {
        f"_{c}_{name}": func(c) for c in columns for name, func in aggregates.items()
    }


def _imputed_stddev(column: str) -> Column:
    """Return the standard deviation after imputation. Imputed values equal the mean, so only the divisor grows."""
    return col(f"_{column}_std") * sqrt(
        try_divide(col(f"_{column}_count"), col("_rows"))
    )


def _z_score(column: str, mean: Column, stddev: Column) -> Column:
    return or_zero(
        when(
            stddev >= TOLERANCE, finite_or_null(try_divide(col(column) - mean, stddev))
        )
    )


def standardize(groups: AnyGroups, columns: Sequence[str]) -> AnyGroups:
    """Add ``point``, the row's z-scores within its group, and ``means``. Constant or all-null columns scale to 0."""
    moments = _moment_aggregates(columns)
    means = [col(f"_{column}_mean") for column in columns]
    point = array(
        *(
            _z_score(column, mean, _imputed_stddev(column))
            for column, mean in zip(columns, means)
        )
    )
    return (
        groups.with_totals(**moments)
        .with_columns(**{POINT: point, "means": array(*means)})
        .drop(*moments)
    )


def fit_population_scaling(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return a row per column with its ``axis``, ``feature`` name, ``mean`` and ``deviation``, globally or per key."""
    feature_stats = (
        struct(
            lit(axis).alias("axis"),
            lit(column).alias("feature"),
            col(f"_{column}_mean").alias("mean"),
            _imputed_stddev(column).alias("deviation"),
        )
        for axis, column in enumerate(columns)
    )
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(_moment_aggregates(columns)))
        .select(*keys, inline(array(*feature_stats)))
    )


def apply_scaling(
    df: DataFrame,
    scaling: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    n_keys: int,
) -> DataFrame:
    """Add the standardized ``point`` to each row, using a ``fit_population_scaling`` table of at most ``n_keys`` keys."""
    sorted_stats = sort_array(collect_list(struct("axis", "mean", "deviation"))).alias(
        "_axes"
    )
    moments = (col("_axes")[axis] for axis in range(len(columns)))
    point = array(
        *(
            _z_score(column, stats["mean"], stats["deviation"])
            for column, stats in zip(columns, moments)
        )
    )
    joined = lookup(
        df, scaling.groupBy(*keys).agg(sorted_stats), keys, table_rows=n_keys
    )
    return joined.withColumn(POINT, point).drop("_axes")


@dataclass(frozen=True)
class Scaler:
    """A scaler with fixed parameters. It needs no join, so it also works on streaming DataFrames."""

    axes: tuple[tuple[str, float, float], ...]

    @classmethod
    def from_table(cls, scaling: DataFrame) -> Scaler:
        rows = sorted(scaling.collect(), key=lambda row: row.axis)
        return cls(
            tuple((row.feature, row.mean or 0.0, row.deviation or 0.0) for row in rows)
        )

    def point(self) -> Column:
        return array(
            *(
                _z_score(name, lit(mean), lit(stddev))
                for name, mean, stddev in self.axes
            )
        )
