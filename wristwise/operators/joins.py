"""Joins and per-key aggregates that stay balanced under key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wristwise.session import Limits, materialize

SALT = "_salt"
SALTS_PER_PARTITION = 6
FIELD_BYTES = 8


def count_up_to(df: DataFrame, limit: int) -> int:
    """Count a materialized table's rows, capped at ``limit + 1``, in one short task without a shuffle."""
    return df.coalesce(1).limit(limit + 1).count()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is within the broadcast row and byte limits.

    The size of variable-length values is estimated from their JSON encoding.
    """
    limits = Limits.of(df.sparkSession)
    varlen_types = (ArrayType, BinaryType, MapType, StringType, StructType)
    varlen_cols = [
        field.name for field in df.schema if isinstance(field.dataType, varlen_types)
    ]
    row_bytes = lit(FIELD_BYTES * len(df.columns)) + (
        octet_length(to_json(struct(*varlen_cols))) if varlen_cols else 0
    )
    sizes = (
        df.coalesce(1).limit(limits.broadcast_rows + 1).select(row_bytes.alias("bytes"))
    )
    n_rows, n_bytes = sizes.agg(count("*"), F.sum("bytes")).first()
    return n_rows <= limits.broadcast_rows and (n_bytes or 0) <= limits.broadcast_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table to avoid a shuffle, or hint a sort-merge join if it is too large.

    Use only for join keys that are not skewed.
    """
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join a lookup table on keys that may be skewed. A small table is broadcast; otherwise the keys are salted.

    The table is materialized and measured first, unless ``table_rows`` shows it is small enough to broadcast as is.
    """
    limits = Limits.of(df.sparkSession)
    if table_rows is not None and table_rows <= min(
        limits.broadcast_rows, limits.unmeasured_rows
    ):
        return df.join(broadcast(lookup_df), list(keys), how)
    return make_lookup_joiner(materialize(lookup_df), keys, how)(df)


def make_lookup_joiner(
    lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``lookup`` function for an already materialized table, checking its size only once."""
    if fits_broadcast(lookup_df):
        return lambda df: df.join(broadcast(lookup_df), list(keys), how)
    return lambda df: salted_join(df, lookup_df, keys, how)


def with_salt(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Add a salt column with several values per shuffle partition. It is deterministic, so task retries are safe."""
    n_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn(SALT, pmod(xxhash64(*hash_cols), lit(n_salts)).cast("int"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Join on salted keys, replicating each lookup row only for the salt values that occur with its key."""
    salted = with_salt(df, df.columns)
    join_keys = [*keys, SALT]
    replicated = (
        salted.select(join_keys).distinct().join(lookup_df.hint(strategy), list(keys))
    )
    return salted.join(
        replicated.toDF(*replicated.columns).hint(strategy), join_keys, how
    ).drop(SALT)


def with_key_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    aggregates: Sequence[Column],
    postprocess: Callable[[DataFrame], DataFrame] = lambda per_key: per_key,
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, like a window but without shuffling all of a key's rows to one task.

    ``postprocess`` may add columns to the aggregated table, or filter out keys and thereby their rows.
    ``df`` is read twice.
    """
    salted = with_salt(df, hash_cols)
    per_key = postprocess(
        salted.groupBy(*keys).agg(collect_set(SALT).alias(SALT), *aggregates)
    )
    replicated = per_key.withColumn(SALT, explode(SALT))
    return salted.join(
        replicated.toDF(*replicated.columns).hint("merge"), [*keys, SALT]
    ).drop(SALT)
