"""Shared helpers for reading, normalising, deduplicating and joining corpus tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
    translate,
    when,
)

from wristwise.llm.bloom import BlockedBloomFilter
from wristwise.operators.joins import broadcast_if_small, make_lookup_joiner
from wristwise.session import materialize

ID = "doc_id"
TEXT = "text"

# The Bloom filter of lookup ids is broadcast and capped at 32 MiB.
FILTER_BITS_PER_ID, MAX_FILTER_BLOCKS = 12, 2**19


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def valid_utf8_text(column: str = TEXT) -> Column:
    """Return the text column used by all operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(TEXT)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII strings use Spark's built-in ``lower``, which is much faster."""
    fallback = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(fallback)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per id, keeping the lexicographically greatest text and dropping null ids.

    The duplicate check reads only the id column, and only rows with a duplicate id are shuffled.
    """
    docs = docs.where(col(ID).isNotNull())
    duplicate_ids = (
        docs.groupBy(ID).agg(count("*").alias("rows")).where("rows > 1").select(ID)
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    sort_key = struct(TEXT, to_json(struct("*")))
    deduped = (
        make_lookup_joiner(duplicate_ids, [ID], "left_semi")(docs)
        .groupBy(ID)
        .agg(max_by(struct("*"), sort_key).alias("row"))
    )
    return (
        make_lookup_joiner(duplicate_ids, [ID], "left_anti")(docs)
        .unionByName(deduped.select("row.*"))
        .select(*quoted_columns(docs))
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns in order, backtick-quoted so that names are interpreted literally."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def join_by_id(docs: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join a lookup table with at most one row per id, broadcasting it if small to avoid shuffling the documents."""
    return docs.join(broadcast_if_small(materialize(lookup)), ID, how)


def split_and_join_by_id(
    docs: DataFrame, staged_lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents by Bloom filter into possible matches, left-joined to ``staged_lookup``, and non-matches.

    Only possible matches are shuffled, and the plan is the same at any scale. An undersized filter only adds
    false positives.
    """
    bloom = BlockedBloomFilter.of(
        staged_lookup, ID, FILTER_BITS_PER_ID, MAX_FILTER_BLOCKS
    )
    probed = bloom.probe(docs, ID, "_listed")
    might_match = col("_listed")
    joined = (
        probed.where(might_match)
        .drop("_listed")
        .join(staged_lookup.hint("merge"), ID, "left")
    )
    return joined, probed.where(~might_match).drop("_listed")


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``excluded``, with their columns unchanged."""
    return join_by_id(docs, excluded.select(ID), "left_anti").select(
        *quoted_columns(docs)
    )
