"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each sliding window of words is kept as a fingerprint. Texts that share a whole
window also share its fingerprint, so joining on fingerprints finds every span of that length. Each seed match is
then extended word by word in both directions to measure the span and remove false positives.

Only built-in Spark expressions are used. Texts are scanned in place, and only those with a match are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    get,
    inline,
    least,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wristwise.llm.bloom import BlockedBloomFilter
from wristwise.llm.documents import (
    ID,
    TEXT,
    ascii_lower,
    deduplicate_by_id,
    valid_utf8_text,
    join_by_id,
    exclude_ids,
)
from wristwise.operators.joins import fits_broadcast, make_lookup_joiner
from wristwise.session import materialize, stage

# Matches digits, letters and all non-ASCII characters. Separators are listed individually because Java's regex
# engine uses a lookup table for single characters but checks ranges sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# If the benchmark has too many fingerprints to broadcast, a Bloom filter of at most 32 MiB prefilters the join.
FILTER_BITS_PER_HASH = 16
MAX_FILTER_BLOCKS = 2**19


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Find the spans of each document that match at least ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has the columns ``item_id`` and ``text``. An item shorter than the window must match in full, and
    one without words is ignored. Items with the same id are reported as one; an item with a null id still matches
    but is omitted from ``item_ids``. Matching ignores ASCII case and ASCII punctuation.

    Returns one row per distinct document: ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` as word offsets
    (end exclusive), ``item_ids`` as sorted strings, and ``contaminated``, which is true if at least one word and at
    least ``min_percent`` percent of the words match. A null text has no words.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    texts = deduplicate_by_id(docs.select(ID, TEXT)).select(ID, valid_utf8_text())
    item_fingerprints, window_sizes = _fingerprint_benchmark_items(
        benchmark, window_words
    )
    doc_seeds = stage(_find_seed_matches(texts, item_fingerprints, window_sizes))
    matches = _extend_seed_matches(
        join_by_id(texts, doc_seeds.where(size("seeds") > 0), "inner"),
        item_fingerprints,
        window_words,
    )
    n_hit = coalesce("n_hit", lit(0)).cast("long")
    return doc_seeds.join(matches, ID, "left").select(
        ID,
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Deduplicate documents by id and drop the contaminated ones, leaving the columns unchanged."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        find_contamination(docs, benchmark, window_words, min_percent).where(
            "contaminated"
        ),
    )


def winnow(
    df: DataFrame, max_window_size: int, window_size: Column | None = None
) -> DataFrame:
    """Return one row per fingerprint of ``words``, with its ``hash`` and the ``position`` of its k-gram.

    ``window_size`` can vary per row, up to ``max_window_size``. The k-gram length is just over half the window
    size. Ties go to the leftmost hash. An input shorter than the window yields one row with a null fingerprint.
    """
    window_size = lit(max_window_size) if window_size is None else window_size
    k = shiftright(window_size, 1) + 1
    words = col("words")
    hashes = col("hashes")
    window_start = col("at")

    def get_start_positions(length: Column) -> Column:
        return when(size(words) >= window_size, sequence(lit(0), size(words) - length))

    def get_window_hashes(count: Column) -> list[Column]:
        return [
            when(count > offset, hashes[window_start + offset])
            for offset in range(max_window_size - max_window_size // 2)
        ]

    kgram_hashes = transform(
        get_start_positions(k),
        lambda i: xxhash64(window_size, F.slice(words, i + 1, k)),
    )
    windows = df.withColumn("hashes", kgram_hashes).withColumn(
        "at", explode_outer(get_start_positions(window_size))
    )
    overlap_min = _least(get_window_hashes(window_size - k))
    incoming_hash = hashes[window_start + window_size - k]
    candidates = get_window_hashes(window_size - k + 1)
    # Emit a new fingerprint only if the previous minimum has just left the window or the incoming hash is smaller.
    is_min_evicted = coalesce(get(hashes, window_start - 1) <= overlap_min, lit(True))
    fingerprints = windows.where(
        is_min_evicted | (incoming_hash < overlap_min)
    ).withColumn("hash", _least(candidates))
    offset = coalesce(
        *(
            when(candidate == col("hash"), offset)
            for offset, candidate in enumerate(candidates)
        )
    )
    return fingerprints.withColumn("position", window_start + offset).drop(
        "hashes", "at"
    )


def _least(values: Sequence[Column]) -> Column:
    return least(*values) if len(values) > 1 else values[0]


def _tokenize_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", regexp_extract_all(ascii_lower(col(TEXT)), lit(WORD_PATTERN), 0)
    ).drop(TEXT)


def _with_context(df: DataFrame, window_words: int, prefix: str = "") -> DataFrame:
    """Replace ``words`` with up to one window of context on each side of ``position``, nearest word first."""
    position = col("position")
    n_before = least("position", lit(window_words - 1))
    left_context = reverse(F.slice("words", position - n_before + 1, n_before))
    right_context = F.slice("words", position + 1, window_words)
    return df.withColumns(
        {f"{prefix}before": left_context, f"{prefix}onward": right_context}
    ).drop("words")


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = zip_with(left, right, lambda a, b: coalesce(a == b, lit(False)))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _fingerprint_benchmark_items(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the item fingerprints, with their context and minimum match length, and the window sizes in use.

    A short item uses the largest power of two that fits its length as the window size, so documents only need to
    be winnowed at a few sizes.
    """
    items = _tokenize_words(
        benchmark.select(col("item_id").cast("string"), valid_utf8_text())
    )
    items = items.withColumn("needed", least(size("words"), lit(window_words))).where(
        "needed > 0"
    )
    candidate_sizes = [
        window_words,
        *(2**power for power in reversed(range((window_words - 1).bit_length()))),
    ]
    items = materialize(
        items.withColumn(
            "window", coalesce(*(when(col("needed") >= n, n) for n in candidate_sizes))
        )
    )
    window_sizes = sorted(
        row.window for row in items.select("window").distinct().collect()
    ) or [window_words]
    fingerprints = winnow(items, window_words, col("window"))
    fingerprints = _with_context(fingerprints, window_words, "item_").drop(
        "position", "window"
    )
    return materialize(fingerprints.distinct()), window_sizes


def _find_seed_matches(
    texts: DataFrame, item_fingerprints: DataFrame, window_sizes: list[int]
) -> DataFrame:
    """Return each document's ``n_words`` and ``seeds``, the fingerprints it shares with any benchmark item."""
    tokenized = _tokenize_words(texts).withColumn("n_words", size("words").cast("long"))
    exploded = tokenized.withColumn("window", explode(lit(window_sizes)))
    fingerprints = winnow(exploded, max(window_sizes), col("window")).drop(
        "words", "window"
    )
    item_hashes = materialize(
        item_fingerprints.select("hash", lit(True).alias("is_seed")).distinct()
    )
    # Keep the first window's row so that documents without seeds still appear in the output.
    is_first_window = coalesce("position", lit(0)) < max(window_sizes)
    if not fits_broadcast(item_hashes):
        bloom = BlockedBloomFilter.of(
            item_hashes, "hash", FILTER_BITS_PER_HASH, MAX_FILTER_BLOCKS
        )
        fingerprints = stage(
            bloom.probe(fingerprints, "hash", "passed").where(
                col("passed") | is_first_window
            )
        )
    filtered = make_lookup_joiner(item_hashes, ["hash"], "left")(fingerprints).where(
        col("is_seed") | is_first_window
    )
    seed = when(col("is_seed"), struct("position", "hash"))
    return filtered.groupBy(ID, "n_words").agg(collect_list(seed).alias("seeds"))


def _extend_seed_matches(
    candidate_docs: DataFrame, item_fingerprints: DataFrame, window_words: int
) -> DataFrame:
    seeds = _tokenize_words(candidate_docs).select(ID, "words", inline("seeds"))
    position = col("position")
    spans = make_lookup_joiner(item_fingerprints, ["hash"])(
        _with_context(seeds, window_words)
    ).select(
        ID,
        "item_id",
        "needed",
        (position - _common_prefix_length("before", "item_before")).alias("start"),
        (position + _common_prefix_length("onward", "item_onward")).alias("end"),
    )
    matches = (
        spans.where(col("end") - col("start") >= col("needed"))
        .withColumn("word", explode(sequence("start", col("end") - 1)))
        .groupBy(ID)
        .agg(
            sort_array(collect_set("word")).alias("hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    span_starts = F.filter(
        "hit", lambda word_index, i: ~get("hit", i - 1).eqNullSafe(word_index - 1)
    )
    span_ends = F.filter(
        "hit", lambda word_index, i: ~get("hit", i + 1).eqNullSafe(word_index + 1)
    )
    merged_spans = zip_with(
        span_starts,
        span_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
    return matches.select(
        ID, size("hit").alias("n_hit"), merged_spans.alias("spans"), "item_ids"
    )
