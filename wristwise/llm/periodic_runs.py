"""Detect and collapse periodic runs (consecutive repeats of any period), common in generated and scraped text.

Each document is exploded into overlapping tiles, once per octave (power-of-two band of periods), with tile size
growing with the period. Tiles are processed independently, and those of long documents are spread across tasks.
Only the resulting run fragments are shuffled, by document and period, to be merged into runs. Texts without a run
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from wristwise.llm.batches import (
    Columns,
    pack_binary_segments,
    to_code_points,
    factorize,
    map_slices,
    unpack_binary_segments,
    slice_batch,
    without_ranges,
)
from wristwise.llm.documents import (
    ID,
    TEXT,
    deduplicate_by_id,
    split_and_join_by_id,
    valid_utf8_text,
)
from wristwise.llm.run_tiles import PeriodBand
from wristwise.session import stage

WORD_DTYPE = np.dtype(np.int32)
TILE_BATCH_BYTES = 2**22

# Texts are smaller than 2**31 bytes, so this covers every possible period.
MAX_OCTAVES = 30

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


def find_runs(
    docs: DataFrame,
    min_length: int = 6,
    min_exponent: int = 4,
    tile_words: int = 2**13,
    by_character: bool = False,
) -> DataFrame:
    """Return one row per run in each distinct document: ``doc_id``, ``start``, ``length`` and ``period``, in words.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span whose smallest period is
    ``period`` and that is at least ``min_length`` words and ``min_exponent`` periods long. Runs may overlap.
    ``doc_id`` must be an integer. ``tile_words`` does not affect the result.

    ``by_character`` treats every code point, including whitespace, as a word, for scripts written without spaces.
    """
    return _compute_runs(
        _texts(docs), min_length, min_exponent, tile_words, by_character
    )


def collapse_runs(
    docs: DataFrame,
    min_length: int = 6,
    min_exponent: int = 4,
    tile_words: int = 2**13,
    by_character: bool = False,
) -> DataFrame:
    """Collapse each run from ``find_runs`` to its first period. Words are removed with their leading whitespace.

    Returns one row per distinct document: ``doc_id``, its ``runs`` sorted by start and period, and the remaining
    ``text``. Null texts become empty strings.
    """
    texts = _texts(docs)
    sorted_runs = sort_array(collect_list(struct("start", "period", "length")))
    run_array = transform(
        sorted_runs, lambda run: struct(run["start"], run["length"], run["period"])
    ).cast(RUNS_TYPE)
    runs = (
        _compute_runs(texts, min_length, min_exponent, tile_words, by_character)
        .groupBy(ID)
        .agg(run_array.alias("runs"))
    )
    affected, unaffected = split_and_join_by_id(texts, stage(runs))
    collapse = _collapse_characters if by_character else _collapse_words
    collapsed = map_slices(
        affected, collapse, f"doc_id long, runs {RUNS_TYPE}, text string"
    )
    return collapsed.unionByName(unaffected.withColumn("runs", array().cast(RUNS_TYPE)))


def max_exponent_run(runs: Column) -> Column:
    """Return the first run with the highest exponent (length / period, compared exactly), or null if there is none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_exponent)


def _texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(col(ID).cast("long"), TEXT)).select(
        ID, valid_utf8_text()
    )


def _compute_runs(
    texts: DataFrame,
    min_length: int,
    min_exponent: int,
    tile_words: int,
    by_character: bool,
) -> DataFrame:
    if min_exponent < 2:
        raise ValueError("A run has at least two periods.")
    octaves = [
        PeriodBand.of(index, min_length, min_exponent, tile_words)
        for index in range(MAX_OCTAVES)
    ]
    encode = _encode_characters if by_character else _encode_words

    def build_tiles(part: DataFrame) -> DataFrame:
        encoded = map_slices(part, encode, "doc_id long, n_words long, words binary")
        return _split_into_tiles(encoded, octaves, min_exponent)

    # A long document spans several tiles, assuming about eight bytes per word.
    is_long = octet_length(TEXT) > 32 * tile_words
    long_doc_tiles = build_tiles(texts.where(is_long)).repartition(ID, "octave", "core")
    all_tiles = build_tiles(texts.where(~is_long)).unionByName(long_doc_tiles)
    schema = "doc_id long, period long, start long, end long"
    runs = _merge_fragments(
        map_slices(all_tiles, partial(_solve, octaves), schema, _slice_tile_batch)
    )
    return runs.where(
        col("length") >= greatest(lit(min_length), min_exponent * col("period"))
    )


def _split_into_tiles(
    encoded: DataFrame, octaves: list[PeriodBand], min_exponent: int
) -> DataFrame:
    """Explode each document into tiles for every octave that fits its length.

    A tile's ``words`` start at word offset ``first``, and the boundaries it checks start at offset ``core``.
    """
    min_period, stride, core_width = (
        lit([getattr(octave, name) for octave in octaves]).cast("array<long>")[
            col("octave")
        ]
        for name in ("lowest", "stride", "core")
    )
    n_words = col("n_words")
    core = col("core")
    first = col("first")
    end = least(core + core_width + 2 * min_period, n_words)
    position = first * WORD_DTYPE.itemsize + 1
    size = (end - first) * WORD_DTYPE.itemsize
    return (
        encoded.where(n_words >= min_exponent)
        .withColumn(
            "octave",
            explode(sequence(lit(0), length(F.bin(floor(n_words / min_exponent))) - 1)),
        )
        .withColumn(
            "core", explode(sequence(lit(0), n_words - min_period - 1, core_width))
        )
        .withColumn("first", greatest(core - stride, lit(0)))
        .select(
            ID,
            "octave",
            core,
            first,
            col("words").substr(position.cast("int"), size.cast("int")).alias("words"),
        )
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping fragments with the same period into runs."""
    window = Window.partitionBy(ID, "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        fragments.withColumn(
            "begins_run", coalesce(col("start") > prev_max_end, lit(True))
        )
        .withColumn("run", count_if("begins_run").over(window))
        .groupBy(ID, "period", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(
            ID,
            "start",
            (col("end") - col("start") + col("period")).alias("length"),
            "period",
        )
    )


def _find_word_boundaries(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, the text offsets, and the start and end offsets of each word."""
    data, bounds = unpack_binary_segments(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1], mid_word[bounds] = in_word[:-1] & in_word[1:], False
    return (
        data,
        bounds,
        np.flatnonzero(in_word & ~mid_word[:-1]),
        np.flatnonzero(in_word & ~mid_word[1:]) + 1,
    )


def _encode_words(part: pa.RecordBatch) -> Columns:
    data, bounds, starts, ends = _find_word_boundaries(part[TEXT])
    words_and_gaps = pack_binary_segments(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    word_ids = factorize(words_and_gaps.take(2 * np.arange(len(starts)))).astype(
        WORD_DTYPE
    )
    offsets = np.searchsorted(starts, bounds)
    return {
        ID: part[ID],
        "n_words": np.diff(offsets),
        "words": pack_binary_segments(word_ids, offsets),
    }


def _encode_characters(part: pa.RecordBatch) -> Columns:
    codes, offsets = to_code_points(part[TEXT])
    return {
        ID: part[ID],
        "n_words": np.diff(offsets),
        "words": pack_binary_segments(codes.view(WORD_DTYPE), offsets),
    }


def _slice_tile_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return slice_batch(
        batch, np.diff(unpack_binary_segments(batch["words"])[1]), TILE_BATCH_BYTES
    )


def _solve(octaves: list[PeriodBand], tiles: pa.RecordBatch) -> Columns:
    words, bounds = unpack_binary_segments(tiles["words"], WORD_DTYPE)
    doc_ids, octave_ids, core_starts, tile_starts = (
        tiles[name].to_numpy() for name in (ID, "octave", "core", "first")
    )
    shifts, fragments = bounds[:-1] - tile_starts, []
    for octave_id in np.unique(octave_ids):
        rows = np.flatnonzero(octave_ids == octave_id)
        tile_offsets = bounds[rows], core_starts[rows] + shifts[rows], bounds[rows + 1]
        for tile, (period, start, end) in octaves[octave_id].fragments(
            words, *tile_offsets
        ):
            fragments.append(
                (
                    doc_ids[rows[tile]],
                    period,
                    start - shifts[rows[tile]],
                    end - shifts[rows[tile]],
                )
            )
    return dict(
        zip(
            (ID, "period", "start", "end"),
            np.array(fragments, np.int64).reshape(-1, 4).T,
        )
    )


def _get_removal_ranges(runs: list[dict]) -> np.ndarray:
    """Return sorted, non-overlapping word ranges covering each run after its first period."""
    ranges = sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    )
    return np.maximum.accumulate(np.array(ranges, np.int64).ravel()).reshape(-1, 2)


def _collapse_characters(part: pa.RecordBatch) -> Columns:
    runs = [doc_runs or [] for doc_runs in part["runs"].to_pylist()]
    texts = [
        without_ranges(text, _get_removal_ranges(doc_runs))
        for text, doc_runs in zip(part[TEXT].to_pylist(), runs)
    ]
    return {ID: part[ID], "runs": runs, TEXT: texts}


def _collapse_words(part: pa.RecordBatch) -> Columns:
    data, bounds, starts, ends = _find_word_boundaries(part[TEXT])
    runs = [doc_runs or [] for doc_runs in part["runs"].to_pylist()]
    texts = []
    for doc_runs, first_word, doc_start, doc_end in zip(
        runs, np.searchsorted(starts, bounds), bounds, bounds[1:]
    ):
        byte_ranges = ends[first_word + _get_removal_ranges(doc_runs) - 1] - doc_start
        texts.append(
            without_ranges(data[doc_start:doc_end].tobytes(), byte_ranges).decode()
        )
    return {ID: part[ID], "runs": runs, TEXT: texts}
