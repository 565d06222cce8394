"""Deduplicate text units, such as lines or paragraphs, across a corpus.

Units are normalised and hashed map-side, so only digests and offsets are shuffled. Most units are unique and are
filtered out by counting digests alone. For the rest, each digest's earliest occurrence is found by
pre-aggregation and joined back on salted keys to avoid skew from very common units. Only texts that contain
duplicates are shuffled for the join with their removal ranges.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from wristwise.llm.batches import Columns, map_slices, without_ranges
from wristwise.llm.bloom import BlockedBloomFilter
from wristwise.llm.documents import (
    ID,
    TEXT,
    deduplicate_by_id,
    split_and_join_by_id,
    valid_utf8_text,
)
from wristwise.operators.joins import with_key_aggregates
from wristwise.session import shuffle_file_cleanup, stage

# Patterns that terminate a unit. The delimiter is removed together with its unit.
PARAGRAPH_DELIMITER = r"\n\s*\n"
LINE_DELIMITER = r"\n"
SENTENCE_DELIMITER = r"[.!?] +|\n"

# The Bloom filter of duplicate digests is broadcast and is capped at 32 MiB.
FILTER_BITS_PER_DIGEST = 8
MAX_FILTER_BLOCKS = 2**19

# Short lines with at most this many words are flagged ``terse``, since unrelated texts can share them by chance.
SHORT_UNIT_WORDS = 2

REMOVED_RANGES_TYPE = "array<struct<start: long, end: long>>"

_PUNCTUATION = string.punctuation.encode()

# (start, end, digest, is_terse)
Unit = tuple[int, int, bytes, bool]


def normalise(unit: str) -> bytes:
    """Apply NFKC normalisation and case folding, strip ASCII punctuation, and collapse whitespace."""
    return b" ".join(
        unicodedata.normalize("NFKC", unit)
        .casefold()
        .encode()
        .translate(None, _PUNCTUATION)
        .split()
    )


def remove_repeated_units(
    docs: DataFrame,
    delimiters: Sequence[str] = (LINE_DELIMITER, SENTENCE_DELIMITER),
    min_bytes: int = 40,
    rank: Column | None = None,
    chance_uses: int = 1,
) -> DataFrame:
    """Keep only the first occurrence of each unit, ordered by ``rank`` (nulls last), then ``doc_id``, then offset.

    Each pattern in ``delimiters`` splits the text into units. The defaults are lines and the sentences within
    them, so passages pasted into the middle of a line are also detected. Every non-blank whole line is compared
    on its own. Units under ``min_bytes`` after normalisation are also hashed with the following units and with
    the preceding units, up to that length, so a short sentence is only removed as part of a repeated passage.
    Short lines of one or two words are kept if they occur at most ``chance_uses`` times in the corpus.

    Returns one row per distinct document: ``doc_id``, the maximal ``removed`` ranges as code point offsets into
    the original text (end exclusive), and the remaining ``text``. Null texts become empty strings.
    """
    patterns = [re.compile(delimiter) for delimiter in delimiters]
    docs = deduplicate_by_id(
        docs.select(
            ID, TEXT, *([] if rank is None else [rank.cast("double").alias("rank")])
        )
    )
    order_cols = [ID, "start"] if rank is None else ["rank", ID, "start"]
    rank_cols = (
        [] if rank is None else [coalesce("rank", lit(float("nan"))).alias("rank")]
    )

    def hash_units(part: pa.RecordBatch) -> Columns:
        texts = enumerate(part[TEXT].to_pylist())
        units = [
            (row, *unit)
            for row, text in texts
            for unit in _extract_units(text, patterns, min_bytes)
        ]
        rows, starts, ends, digests, is_terse = zip(*units) if units else [()] * 5
        doc_metadata = part.drop_columns(TEXT).take(pa.array(rows, pa.int64()))
        halves = np.frombuffer(b"".join(digests), np.int64)
        unit_cols = {
            "start": starts,
            "end": ends,
            "high": halves[::2],
            "low": halves[1::2],
            "terse": is_terse,
        }
        return unit_cols | dict(zip(doc_metadata.column_names, doc_metadata.columns))

    schema = "doc_id long, start int, end int, high long, low long, terse boolean" + (
        ", rank double" if rank_cols else ""
    )
    units = stage(
        map_slices(docs.select(ID, valid_utf8_text(), *rank_cols), hash_units, schema)
    )
    with shuffle_file_cleanup(docs.sparkSession):
        duplicates = _find_duplicate_occurrences(
            _filter_duplicate_candidates(units), order_cols, chance_uses
        )
        ranges = duplicates.groupBy(ID).agg(
            sort_array(collect_list(array("start", "end"))).alias("ranges")
        )
        affected, unaffected = split_and_join_by_id(
            docs.select(col(ID).cast("long"), valid_utf8_text()), stage(ranges)
        )
    deduplicated = map_slices(
        affected,
        _remove_ranges,
        f"doc_id long, removed {REMOVED_RANGES_TYPE}, text string",
    )
    return deduplicated.unionByName(
        unaffected.withColumn("removed", array().cast(REMOVED_RANGES_TYPE))
    )


def _filter_duplicate_candidates(units: DataFrame) -> DataFrame:
    """Prefilter units with a Bloom filter of duplicate digests. An undersized filter only adds false positives."""
    duplicate_digests = stage(
        units.groupBy("high").count().where(col("count") > 1).select("high")
    )
    bloom = BlockedBloomFilter.of(
        duplicate_digests, "high", FILTER_BITS_PER_DIGEST, MAX_FILTER_BLOCKS
    )
    return bloom.probe(units, "high", "passed").where("passed").drop("passed")


def _find_duplicate_occurrences(
    units: DataFrame, order_cols: list[str], chance_uses: int
) -> DataFrame:
    aggregates = [
        F.min(struct(*order_cols)).alias("earliest"),
        count("*").alias("uses"),
    ]
    repeated = with_key_aggregates(
        units, ["high", "low"], order_cols, aggregates, lambda df: df.where("uses > 1")
    )
    is_coincidental = col("terse") & (col("uses") <= chance_uses)
    return repeated.where((struct(*order_cols) != col("earliest")) & ~is_coincidental)


def _extract_units(
    text: str, patterns: list[re.Pattern], min_bytes: int
) -> Iterator[Unit]:
    """Yield the units for all patterns, counting overlapping units with the same digest as one occurrence."""
    units = {
        unit for pattern in patterns for unit in _hash_units(text, pattern, min_bytes)
    }
    last_end_by_digest = {}
    for start, end, digest, is_terse in sorted(
        units, key=lambda unit: (unit[0], -unit[1])
    ):
        if last_end_by_digest.get(digest, 0) <= start:
            last_end_by_digest[digest] = end
            yield start, end, digest, is_terse


def _hash_units(text: str, pattern: re.Pattern, min_bytes: int) -> Iterator[Unit]:
    """Hash long units, whole lines and the spans around short units. Punctuation-only lines keep their punctuation."""
    pieces = []
    for start, end in pairwise(
        [0, *(match.end() for match in pattern.finditer(text)), len(text)]
    ):
        if normalised := normalise(text[start:end]):
            pieces.append((start, end, normalised))
        if normalised and len(normalised) >= min_bytes:
            yield start, end, xxh3_128_digest(normalised), False
        elif _is_whole_line(text, start, end) and (
            line := normalised or "".join(text[start:end].split()).encode()
        ):
            yield start, end, xxh3_128_digest(line), len(
                normalised.split()
            ) <= SHORT_UNIT_WORDS
    yield from _group_short_pieces(pieces, min_bytes)


def _is_whole_line(text: str, start: int, end: int) -> bool:
    return (start == 0 or text[start - 1] == "\n") and (
        end == len(text) or text[end - 1] == "\n"
    )


def _group_short_pieces(
    pieces: list[tuple[int, int, bytes]], min_bytes: int
) -> Iterator[Unit]:
    """For each short piece, yield the shortest span of at least ``min_bytes`` in each direction from it."""
    joined = b" ".join(normalised for _, _, normalised in pieces)
    offsets = [0, *accumulate(len(normalised) + 1 for _, _, normalised in pieces)]
    bounds = set()
    for i, (_, _, normalised) in enumerate(pieces):
        if len(normalised) < min_bytes:
            bounds.add((i, bisect_right(offsets, offsets[i] + min_bytes)))
            bounds.add((bisect_left(offsets, offsets[i + 1] - min_bytes) - 1, i + 1))
    for start, stop in bounds:
        if start >= 0 and stop <= len(pieces):
            span = joined[offsets[start] : offsets[stop] - 1]
            yield pieces[start][0], pieces[stop - 1][1], xxh3_128_digest(span), False


def _remove_ranges(part: pa.RecordBatch) -> Columns:
    removed = [_merged(ranges or ()) for ranges in part["ranges"].to_pylist()]
    return {
        ID: part[ID],
        "removed": removed,
        TEXT: list(map(without_ranges, part[TEXT].to_pylist(), removed)),
    }


def _merged(ranges: Sequence[Sequence[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
