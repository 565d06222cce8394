"""Resample irregular readings to a regular time grid.

Readings are aggregated into bins, and the values needed for gap filling are looked up on the non-empty bins only.
Each of these is then exploded into itself and the empty bins after it, so the full grid, which can be far
larger than the input, is never shuffled, sorted or joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    mode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from wristwise.functions.numbers import alias_columns, or_zero
from wristwise.functions.times import (
    FREQUENCIES,
    bin_index,
    bin_start,
    cadence_label,
    seconds_between,
)
from wristwise.operators.anchors import (
    get_anchors,
    interpolate,
    with_anchors,
    drop_anchor_columns,
)
from wristwise.operators.blocks import BLOCK, BLOCK_POSITION
from wristwise.operators.cleaning import NUMERIC_TYPES
from wristwise.operators.series import Series
from wristwise.session import Limits

FILL_METHODS = ("interpolate", "forward_fill", "backward_fill", "zero", "drop")
SUMMED_COLUMNS = ("step_count", "duration_minutes")
BIN = "_bin"


@dataclass(frozen=True)
class BinRule:
    """A column's aggregate per bin and its value for empty bins; ``empty=None`` defers to the fill method.

    ``expected`` marks the series that have the column. In other series a null is not a gap. ``if_short`` is an
    equivalent, cheaper aggregate that holds all of a bin's values in memory, so it is used for short series only.
    """

    aggregate: Column
    empty: int | bool | None = None
    expected: Column | bool = True
    if_short: Column | None = None


def mean_rule(column: Column | str) -> BinRule:
    return BinRule(avg(column))


def sum_rule(column: Column | str) -> BinRule:
    return BinRule(or_zero(F.sum(column)), 0)


def count_rule(column: Column | str) -> BinRule:
    return BinRule(count(column), 0)


def any_rule(column: Column | str) -> BinRule:
    return BinRule(bool_or(column), False)


def mode_rule(column: str) -> BinRule:
    """Build a rule that takes the most frequent non-null value, the smallest on ties.

    Short series avoid ``mode`` because it builds and serializes a hash map for each bin.
    """
    return BinRule(
        mode(column, deterministic=True),
        if_short=_longest_run_value(sort_array(collect_list(column))),
    )


def _longest_run_value(values: Column) -> Column:
    """Return the value with the longest run in a sorted array, the first on ties."""

    def make_state(
        previous: Column, run_length: Column, best_value: Column, max_length: Column
    ) -> Column:
        return struct(
            *alias_columns(
                {
                    "last": previous,
                    "length": run_length,
                    "best": best_value,
                    "most": max_length,
                }
            )
        )

    def update_state(acc: Column, value: Column) -> Column:
        run_length = when(value == acc["last"], acc["length"] + 1).otherwise(1)
        best_value = when(run_length > acc["most"], value).otherwise(acc["best"])
        return make_state(
            value, run_length, best_value, greatest(run_length, acc["most"])
        )

    first = get(values, 0)
    most_frequent = F.aggregate(
        values, make_state(first, lit(0), first, lit(0)), update_state
    )["best"]
    return when(size(values) > 2, most_frequent).otherwise(first)


def first_value_rule(column: str, order: Sequence[str]) -> BinRule:
    """Build a rule that takes the first non-null value by ``order``, the smallest on ties."""
    return BinRule(F.min(when(col(column).isNotNull(), struct(*order, column)))[column])


def default_rules(series: Series, columns: Sequence[str]) -> dict[str, BinRule]:
    """Choose sum for counts, mode for sleep stages, any for booleans, mean for other numbers and first otherwise."""
    types = series.types

    def choose_rule(column: str) -> BinRule:
        if column in SUMMED_COLUMNS:
            return sum_rule(column)
        if column == "sleep_stage":
            return mode_rule(column)
        if types[column] == "boolean":
            return any_rule(column)
        return (
            mean_rule(column)
            if types[column] in NUMERIC_TYPES
            else first_value_rule(column, series.order)
        )

    return {column: choose_rule(column) for column in columns}


def frequency_to_seconds(frequency: str) -> int:
    if frequency not in FREQUENCIES:
        raise ValueError(
            f"Unsupported frequency {frequency!r}; choose from {', '.join(FREQUENCIES)}"
        )
    return FREQUENCIES[frequency]


def validate_fill_method(fill_method: str) -> None:
    if fill_method not in FILL_METHODS:
        raise ValueError(
            f"Unsupported fill method {fill_method!r}; choose from {', '.join(FILL_METHODS)}"
        )


def grid_size(step_seconds: int) -> Column:
    """Return the ``size`` expression for a series that will be resampled, since a few readings can span a huge grid."""
    n_bins = (
        bin_index(F.max("ts"), step_seconds) - bin_index(F.min("ts"), step_seconds) + 1
    )
    return greatest(count("*"), n_bins)


def resample_to_grid(
    series: Series,
    step_seconds: Column | int,
    rules: dict[str, BinRule],
    fill: Column | str | None = None,
    only_kept: bool = False,
) -> Series:
    """Return every bin from each series' first reading to its last, with ``bin_start`` and one column per rule.

    The step and the fill method may be columns that differ between series. ``gap_cells`` counts a bin's
    nulls before filling and ``open_cells`` after; ``kept`` is false where the ``drop`` method rejects the bin.
    With ``only_kept``, rejected bins are filtered out and the empty ones among them are never generated.
    """
    fillable = [name for name, rule in rules.items() if rule.empty is None]
    configured = series.with_columns(
        _step=lit(step_seconds), _fill=lit(fill).cast("string")
    )
    non_empty_bins = with_anchors(
        _aggregate_bins(configured, rules), [BIN, *fillable], col(BIN)
    )
    types = non_empty_bins.types

    null_count = sum(
        ((col(name).isNull() & rules[name].expected).cast("int") for name in fillable),
        lit(0),
    )
    can_have_gaps = reduce(or_, (rules[name].expected for name in fillable), lit(False))
    drops_gaps = col("_fill").eqNullSafe("drop") & can_have_gaps
    has_readings = col(BIN) == get_anchors(BIN)[0].value
    bin_values = {
        name: when(has_readings, col(name)).otherwise(rule.empty)
        for name, rule in rules.items()
    }
    grid = (
        _expand_gaps(non_empty_bins, unless=drops_gaps & only_kept)
        .with_columns(**bin_values, bin_start=bin_start(col(BIN), col("_step")))
        .with_columns(gap_cells=null_count)
        .with_columns(
            **{
                name: _fill_empty_bin(name, types[name] in NUMERIC_TYPES)
                for name in fillable
            }
        )
        .with_columns(open_cells=null_count)
        .with_columns(kept=~drops_gaps | (col("open_cells") == 0))
    )
    grid = grid.where(col("kept")) if only_kept else grid
    return drop_anchor_columns(grid, [BIN, *fillable]).drop("_step", "_fill")


def resample(
    series: Series,
    step_seconds: Column | int,
    rules: dict[str, BinRule],
    fill: Column | str | None = None,
) -> DataFrame:
    """Return the filled grid as a DataFrame with the keys, ``bin_start`` and one column per rule."""
    grid = resample_to_grid(series, step_seconds, rules, fill, only_kept=True)
    return grid.rows.select(*series.keys, "bin_start", *rules)


def _aggregate_bins(series: Series, rules: dict[str, BinRule]) -> Series:
    group_keys = [
        *series.keys,
        "_step",
        "_fill",
        bin_index(col("ts"), col("_step")).alias(BIN),
    ]
    aggs = alias_columns({name: rule.aggregate for name, rule in rules.items()})
    short_aggs = alias_columns(
        {
            name: rule.aggregate if rule.if_short is None else rule.if_short
            for name, rule in rules.items()
        }
    )

    def transform_large(large: DataFrame) -> DataFrame:
        """Aggregate and assign blocks by time range. Bins are evenly spaced, so the block size is bounded."""
        block = floor(col(BIN) / Limits.of(large.sparkSession).block_rows)
        return (
            large.groupBy(*group_keys)
            .agg(*aggs)
            .withColumns({BLOCK: block, BLOCK_POSITION: col(BIN)})
        )

    bins = series.map(
        lambda small: small.groupBy(*group_keys).agg(*short_aggs), transform_large
    )
    return replace(bins, order=(BIN,), unsettled=True, gapless=False)


def _expand_gaps(bins: Series, unless: Column) -> Series:
    """Explode each bin, with its anchors, into itself and the empty bins that follow it."""
    current, following = get_anchors(BIN)
    first = current.value
    last = coalesce(when(~unless, following.value - 1), current.value)

    def transform_large(large: DataFrame) -> DataFrame:
        """Repartition by time block before exploding bins, so that even a single huge gap is spread across tasks."""
        block_rows = Limits.of(large.sparkSession).block_rows
        start = col(BLOCK) * block_rows
        return (
            large.withColumn(
                BLOCK,
                explode(sequence(floor(first / block_rows), floor(last / block_rows))),
            )
            .repartition(bins.large_tasks, BLOCK, *bins.keys)
            .withColumn(
                BIN,
                explode(
                    sequence(
                        greatest(first, start), least(last, start + block_rows - 1)
                    )
                ),
            )
            .withColumn(BLOCK_POSITION, col(BIN))
        )

    grid = bins.map(
        lambda small: small.withColumn(BIN, explode(sequence(first, last))),
        transform_large,
    )
    return replace(grid, gapless=True)


def _fill_empty_bin(name: str, is_numeric: bool) -> Column:
    method, (before, after) = col("_fill"), get_anchors(name)
    interpolated = [interpolate(col(BIN), before, after)] if is_numeric else []
    fill_value = (
        when(
            method == "interpolate", coalesce(*interpolated, before.value, after.value)
        )
        .when(method == "forward_fill", before.value)
        .when(method == "backward_fill", after.value)
    )
    return coalesce(
        name, fill_value.when(method == "zero", 0) if is_numeric else fill_value
    )


def alignment_counts(
    series: Series,
    step_seconds: Column | int,
    rules: dict[str, BinRule],
    fill: Column | str | None,
) -> DataFrame:
    """Return per series the ``resampled_rows`` that ``resample_to_grid`` keeps, their span, and nulls filled or dropped.

    These are derived from the count, first and last of the non-null bins, so the grid is never generated.
    """
    fillable = {name: rule for name, rule in rules.items() if rule.empty is None}
    configured = series.with_columns(
        _step=lit(step_seconds), _fill=lit(fill).cast("string")
    )
    non_empty_bins = _aggregate_bins(configured, rules)
    method = col("_fill")
    first = F.min(BIN)
    last = F.max(BIN)
    n_bins = last - first + 1
    total_filled = lit(0).cast("long")
    is_complete = lit(True)
    for name, rule in fillable.items():
        non_null_bin = when(col(name).isNotNull(), col(BIN))
        n_gaps = n_bins - count(name)
        n_filled = (
            when(method == "interpolate", when(count(name) > 0, n_gaps))
            .when(method == "forward_fill", n_gaps - (F.min(non_null_bin) - first))
            .when(method == "backward_fill", n_gaps - (last - F.max(non_null_bin)))
            .when(
                (method == "drop")
                | (method == "zero") & (non_empty_bins.types[name] in NUMERIC_TYPES),
                n_gaps,
            )
        )
        total_filled += or_zero(when(lit(rule.expected), n_filled))
        is_complete &= non_null_bin.isNotNull() | ~lit(rule.expected)
    drops_gaps = (method == "drop") & reduce(
        or_, (rule.expected for rule in fillable.values()), lit(False)
    )
    n_rows = when(drops_gaps, count_if(is_complete)).otherwise(n_bins)
    retained_bin = when(~drops_gaps | is_complete, col(BIN))
    hours = (F.max(retained_bin) - F.min(retained_bin)) * F.first("_step") / 3600
    return non_empty_bins.aggregate(
        "_fill", resampled_rows=n_rows, gaps_filled=total_filled, hours_covered=hours
    ).drop("_fill")


def infer_sampling_interval(series: Series) -> DataFrame:
    """Return each series' ``n_readings``, most frequent sampling interval (the smallest on ties) and cadence label."""
    gap = seconds_between(col("ts_before"), col("ts")).alias("gap")
    counts = series.with_neighbours("ts", ahead=False).aggregate(gap, n=count("*"))
    rank = when(col("gap").isNotNull(), struct(-col("n"), "gap"))
    modal_gaps = counts.groupBy(*series.keys).agg(
        F.sum("n").alias("n_readings"), F.min(rank)["gap"].alias("gap")
    )
    return modal_gaps.select(
        *series.keys,
        "n_readings",
        col("gap").cast("double").alias("gap_seconds"),
        cadence_label(col("gap")).alias("cadence"),
    )
