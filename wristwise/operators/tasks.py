"""Apply a NumPy function to each group of a DataFrame. Callers must ensure that group sizes are bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wristwise.functions.vectors import POINT
from wristwise.operators.blocks import BLOCK
from wristwise.operators.groups import Groups, block_count

SEED = 42
DISTANCE_BATCH_CELLS = 2**16

Arrays = dict[str, np.ndarray]


def to_numpy(column: pa.Array) -> np.ndarray | list[np.ndarray]:
    """Convert an Arrow column to NumPy. Equal-length lists become extra axes; ragged lists become a list of arrays."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    values = to_numpy(column.flatten())
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths != lengths[:1]).any():
        return np.split(values, lengths.cumsum()[:-1])
    return values.reshape(
        len(column), len(values) // max(len(column), 1), *values.shape[1:]
    )


def _to_arrow(values: np.ndarray | list, arrow_type: pa.DataType) -> pa.Array:
    is_nested = isinstance(values, np.ndarray) and values.ndim > 1
    return pa.array(values.tolist() if is_nested else values, arrow_type)


def _group_to_arrays(group: pa.Table, keys: Sequence[str]) -> Arrays:
    return {
        name: to_numpy(group[name].combine_chunks())
        for name in group.column_names
        if name not in keys
    }


def _concat_parts(parts: list[np.ndarray | list]) -> np.ndarray | list:
    return (
        np.concatenate(parts)
        if isinstance(parts[0], np.ndarray)
        else list(chain.from_iterable(parts))
    )


def _keyed_schema(df: DataFrame, keys: Sequence[str], result_ddl: str) -> StructType:
    return StructType(
        df.select(*keys).schema.toNullable().fields
        + StructType.fromDDL(result_ddl).fields
    )


def _apply(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    func: Callable,
    schema: StructType,
    tasks: int,
) -> DataFrame:
    """Apply ``func`` to each group of one DataFrame, or to each cogroup of two.

    Setting ``tasks`` stops Spark from coalescing partitions that are small in bytes but expensive to process.
    """
    # Both inputs often share a lineage; re-aliasing their columns avoids ambiguous references.
    dfs = [df.toDF(*df.columns) for df in dfs]
    first, *others = (
        (df.repartition(tasks, *keys) if tasks else df).groupBy(*keys) for df in dfs
    )
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda left, right: func(left, right), schema
        )
    return first.applyInArrow(lambda group: func(group), schema)


def apply_per_group(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    func: Callable[..., Arrays | None],
    result_ddl: str,
    tasks: int = 0,
) -> DataFrame:
    """Apply ``func`` to each group and return the keys plus the columns declared in ``result_ddl``.

    ``func`` receives the group's columns from each of the one or two ``dfs``. A group produces no rows if it is
    missing from any input or if ``func`` returns None.
    """
    schema = _keyed_schema(dfs[0], keys, result_ddl)
    arrow_schema = to_arrow_schema(schema)
    result_fields = list(arrow_schema)[len(keys) :]

    def process_group(*groups: pa.Table) -> pa.Table:
        result = (
            func(*(_group_to_arrays(group, keys) for group in groups))
            if all(map(len, groups))
            else None
        )
        if result is None or not len(result[result_fields[0].name]):
            return arrow_schema.empty_table()
        columns = [_to_arrow(result[field.name], field.type) for field in result_fields]
        return pa.table(
            [pa.repeat(groups[0][key][0], len(columns[0])) for key in keys] + columns,
            schema=arrow_schema,
        )

    return _apply(dfs, keys, process_group, schema, tasks)


def apply_per_group_batched(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[Arrays]], Iterable[Arrays | None]],
    result_ddl: str,
) -> DataFrame:
    """Batched ``apply_per_group`` for many small groups, where the per-group Python overhead would dominate.

    Each group is collected into one row. ``func`` receives the groups of one Arrow batch and returns a result for each.
    """
    schema = _keyed_schema(df, keys, result_ddl)
    names = [name for name in df.columns if name not in keys]
    arrow_schema = to_arrow_schema(schema)
    result_fields = list(arrow_schema)[len(keys) :]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = dict(
                zip(names, map(to_numpy, batch["_members"].flatten().flatten()))
            )
            bounds = pairwise(
                [0, *to_numpy(batch["_members"].value_lengths()).cumsum()]
            )
            results = list(
                func(
                    [
                        {name: np.asarray(arrays[name][a:b]) for name in names}
                        for a, b in bounds
                    ]
                )
            )
            lengths = [
                0 if result is None else len(result[result_fields[0].name])
                for result in results
            ]
            if results := [
                result for result, length in zip(results, lengths) if length
            ]:
                key_batch = batch.select(list(keys)).take(
                    np.arange(len(batch)).repeat(lengths)
                )
                columns = [
                    _to_arrow(_concat_parts([r[f.name] for r in results]), f.type)
                    for f in result_fields
                ]
                yield pa.record_batch(key_batch.columns + columns, schema=arrow_schema)

    return (
        df.groupBy(*keys)
        .agg(collect_list(struct(*names)).alias("_members"))
        .mapInArrow(process_batches, schema)
    )


def label_rows(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    row_id: str,
    func: Callable[..., Arrays],
    result_ddl: str,
    tasks: int = 0,
) -> DataFrame:
    """Apply ``func`` to each group and append the columns declared in ``result_ddl`` to the first DataFrame.

    ``func`` receives the group's points and ids sorted by id, plus its columns from the second DataFrame, if any.
    """
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType(dfs[0].schema.toNullable().fields + result_schema.fields)
    arrow_schema = to_arrow_schema(schema)
    result_fields = list(to_arrow_schema(result_schema))
    input_columns = dfs[0].columns

    def label_group(group: pa.Table, *others: pa.Table) -> pa.Table:
        if not len(group):
            return arrow_schema.empty_table()
        group = group.sort_by(row_id)
        points_and_ids = (
            to_numpy(group[name].combine_chunks()) for name in (POINT, row_id)
        )
        result = func(
            *points_and_ids, *(_group_to_arrays(other, keys) for other in others)
        )
        columns = [_to_arrow(result[field.name], field.type) for field in result_fields]
        return pa.table(
            group.select(input_columns).columns + columns, schema=arrow_schema
        )

    return _apply(dfs, keys, label_group, schema, tasks)


def hash_to_uniform(*ids: str | Column) -> Column:
    """Hash the ids to a uniform value in [0, 1), so that sampling is deterministic across retries and reordering."""
    return pmod(xxhash64(lit(SEED), *ids), lit(2**52)) / 2**52


def draw_uniforms(ids: np.ndarray, streams: np.ndarray) -> np.ndarray:
    """Hash each (stream, id) pair to a uniform value in (0, 1). NumPy counterpart of ``hash_to_uniform``."""
    hashes = _splitmix64(
        ids.astype(np.uint64)
        ^ _splitmix64(streams.astype(np.uint64) + (SEED << 32))[:, None]
    )
    return ((hashes >> 12) + 0.5) / 2**52


def _splitmix64(x: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator (Steele, Lea and Flood, 2014)."""
    x = x * 0x9E3779B97F4A7C15
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9
    x = (x ^ x >> 27) * 0x94D049BB133111EB
    return x ^ x >> 31


def replicate_across_blocks(
    groups: Groups, df: DataFrame, name: str = BLOCK
) -> DataFrame:
    """Replicate each row once per block of its large group. The rows must include the group's size."""
    block_ids = sequence(lit(0), block_count(df.sparkSession, groups.large_rows) - 1)
    return df.withColumn(name, explode(block_ids))


def squared_distances(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the pairwise squared distances from ``a`` to ``b``, in chunks of rows that fit the CPU cache."""
    a, b = a - b[0], b - b[0]
    left = np.column_stack([-2 * a, (a * a).sum(axis=1), np.ones(len(a))])
    right = np.vstack([b.T, np.ones(len(b)), (b * b).sum(axis=1)])
    chunk_rows = max(DISTANCE_BATCH_CELLS // len(b), 8)
    for start in range(0, len(a), chunk_rows):
        chunk = left[start : start + chunk_rows] @ right
        yield np.abs(chunk, out=chunk)
