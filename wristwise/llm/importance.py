"""Sample documents that resemble a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

Web text has many duplicate lines, so texts are split on newlines and each distinct line is tokenised and hashed once.
Its feature counts are weighted by its occurrences in the corpus histogram, and its summed log ratio is joined back to
each document containing it. N-grams that span a newline are built separately from the words at line boundaries.

Only built-in Spark expressions are used. Only the log ratios, one per bucket, are collected to the driver.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count_if,
    crc32,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    ln,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from wristwise.functions.numbers import alias_columns, or_zero
from wristwise.llm.documents import (
    ID,
    TEXT,
    ascii_lower,
    deduplicate_by_id,
    valid_utf8_text,
)
from wristwise.llm.winnowing import WORD_PATTERN
from wristwise.operators.blocks import (
    BLOCK_POSITION,
    assign_range_blocks,
    with_block_offsets,
)
from wristwise.operators.joins import salted_join
from wristwise.session import (
    with_columns_evaluated_once,
    materialize,
    shuffle_file_cleanup,
    stage,
)
from wristwise.sources.tables import union_by_name

MAX_BUCKETS = 2**20

# Log ratios and scores are integer thousandths of a natural logarithm, so that sums are order-independent.
LOG_RATIO_SCALE = 1000

# Word separator: the complement of the word character class.
WHITESPACE_PATTERN = WORD_PATTERN.replace("[^", "[", 1)

LINE_KEY = ("high", "low")


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of 1 to ``max_words`` words, lowercased, space-joined and hashed by CRC-32 into ``n_buckets``."""

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word, and from 1 to {MAX_BUCKETS} buckets."
            )

    def of_lines(self, texts: DataFrame) -> DataFrame:
        """Return the 128-bit key, ``occurrences``, ``n_words`` and feature ``buckets`` of each distinct line."""
        words = col("words")

        def hash_ngrams(n: int) -> Column:
            first_words = F.slice(words, 1, greatest(size(words) - n + 1, lit(0)))
            return transform(
                first_words,
                lambda word, i: self._bucket(
                    word, *(words[i + k] for k in range(1, n))
                ),
            )

        lines = (
            _explode_lines(texts).groupBy("line").agg(F.count("*").alias("occurrences"))
        )
        tokenized = with_columns_evaluated_once(lines, words=_split_words(col("line")))
        buckets = concat(*(hash_ngrams(n) for n in range(1, self.max_words + 1))).alias(
            "buckets"
        )
        return tokenized.select(
            *_line_key(), "occurrences", size(words).alias("n_words"), buckets
        )

    def across_lines(self, texts: DataFrame) -> DataFrame:
        """Return, for each text, the ``buckets`` of the n-grams that span a line break."""
        context_size = self.max_words - 1
        lines = col("lines")
        boundary_pattern = f"{WORD_PATTERN}(?:{WHITESPACE_PATTERN}{WORD_PATTERN}){{0,{context_size - 1}}}"

        def hash_cross_line_ngrams(tail: Column, line_index: Column) -> Column:
            next_words = flatten(F.slice("heads", line_index + 2, context_size))
            splits = [
                (n_tail, n_next)
                for n_tail in range(1, context_size + 1)
                for n_next in range(1, self.max_words - n_tail + 1)
            ]
            features = (
                when(
                    (size(tail) >= n_tail) & (size(next_words) >= n_next),
                    self._bucket(
                        F.slice(tail, -n_tail, n_tail), F.slice(next_words, 1, n_next)
                    ),
                )
                for n_tail, n_next in splits
            )
            return array_compact(array(*features))

        with_lines = with_columns_evaluated_once(
            texts,
            lines=F.filter(split(TEXT, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        boundaries = with_columns_evaluated_once(
            with_lines,
            heads=transform(
                lines,
                lambda line: _split_words(regexp_extract(line, boundary_pattern, 0)),
            ),
            tails=transform(
                lines,
                lambda line: _split_words(
                    reverse(regexp_extract(reverse(line), boundary_pattern, 0))
                ),
            ),
        )
        return boundaries.select(
            *texts.drop(TEXT).columns,
            flatten(transform("tails", hash_cross_line_ngrams)).alias("buckets"),
        )

    def _bucket(self, *words: Column) -> Column:
        feature = concat_ws(" ", *words) if len(words) > 1 else words[0]
        return (crc32(feature.cast("binary")) % self.n_buckets).cast("int")


@dataclass(frozen=True)
class _CorpusFeatures:
    """Staged corpus features: n-grams within distinct ``lines`` and, if ``max_words > 1``, those ``crossing`` lines."""

    lines: DataFrame
    crossing: list[DataFrame]

    @classmethod
    def of(cls, texts: DataFrame, features: HashedNgrams) -> _CorpusFeatures:
        with shuffle_file_cleanup(texts.sparkSession):
            lines = stage(features.of_lines(texts))
        return cls(
            lines,
            [stage(features.across_lines(texts))] if features.max_words > 1 else [],
        )

    def histogram(self) -> DataFrame:
        combined = union_by_name([self.lines, *self.crossing])
        counts = combined.select(
            explode("buckets").alias("bucket"),
            coalesce("occurrences", lit(1)).alias("uses"),
        )
        return counts.groupBy("bucket").agg(F.sum("uses").alias("uses"))


def count_features(
    docs: DataFrame, features: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Count the ``uses`` of each ``bucket`` in the deduplicated documents, adding ``features`` settings as columns."""
    counts = _CorpusFeatures.of(_texts(docs), features).histogram()
    return counts.withColumns(
        {name: lit(value) for name, value in asdict(features).items()}
    )


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    corpus_counts: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` for each distinct document.

    Each bucket gets the log ratio of its relative frequencies in ``target`` and ``docs``, with add-one smoothing,
    scaled by ``LOG_RATIO_SCALE`` and floored. A document's weight is the floored mean log ratio of its features,
    or 0 if it has none, as with null text. The target is not deduplicated; an empty target is treated as uniform.

    If ``docs`` is one shard of a corpus, pass the union of ``count_features`` over all shards as ``corpus_counts``.
    These replace the shard's own counts, so its weights match those computed on the full corpus.
    """
    if corpus_counts is not None:
        _validate_feature_settings(corpus_counts, features)
    texts = _texts(docs)
    source_features = _CorpusFeatures.of(texts, features)
    target_features = _CorpusFeatures.of(target.select(valid_utf8_text()), features)
    log_ratios = _bucket_log_ratios(
        source_features.histogram() if corpus_counts is None else corpus_counts,
        target_features.histogram(),
        features.n_buckets,
    )
    log_ratio_sum = aggregate(
        "buckets", lit(0).cast("long"), lambda acc, bucket: acc + log_ratios[bucket]
    )
    sums = alias_columns({"n_features": size("buckets"), "gain": log_ratio_sum})

    # Salt the join because a line shared by most documents is a hot key. Even an empty text has one line,
    # so the join drops no documents.
    doc_lines = stage(_explode_lines(texts).select(ID, *_line_key()))
    by_line = salted_join(
        doc_lines, source_features.lines.select(*LINE_KEY, "n_words", *sums), LINE_KEY
    )
    partial_sums = union_by_name(
        [
            by_line,
            *(crossing.select(ID, *sums) for crossing in source_features.crossing),
        ]
    )
    totals = partial_sums.groupBy(ID).agg(
        *(F.sum(name).alias(name) for name in ("n_words", "n_features", "gain"))
    )
    log_ratio_sum = col("gain")
    count = col("n_features")
    weight = or_zero(
        when(
            count > 0,
            call_function("div", log_ratio_sum - pmod(log_ratio_sum, count), count),
        )
    )
    return totals.select(ID, "n_words", count, weight.alias("weight"))


def resample(
    weighted_docs: DataFrame, percent: int, seed: int, min_words: int = 0
) -> DataFrame:
    """Sample ``percent`` of the weighted documents with at least ``min_words``, rounded down, without replacement.

    Adds ``score``, the weight plus Gumbel noise determined only by the seed and id, and ``rank``, the 1-based
    rank of sampled rows by descending score and then by id. Unsampled rows have a null rank.
    Ranks are exact: rows are sorted within range blocks, and only the block sizes are aggregated globally.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw lies between 0 and 100 percent.")
    digest = sha2(concat(lit(f"{seed}:"), col(ID).cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    score = col("weight") + floor(-LOG_RATIO_SCALE * ln(-ln(uniform)))
    columns = [ID, "n_words", "n_features", "weight"]
    sort_keys = {"too_short": col("n_words") < min_words, "cost": -score}
    scored = stage(weighted_docs.select(*columns, *alias_columns(sort_keys)))
    n_rows, n_eligible = scored.agg(F.count("*"), count_if(~col("too_short"))).first()
    with_offsets = with_block_offsets(
        assign_range_blocks(scored, [*sort_keys, ID], n_rows), [], lit(1)
    )
    rank = col("_offset") + col(BLOCK_POSITION) - col("_first") + 1
    sample_rank = when(rank <= percent * n_eligible // 100, rank)
    return with_offsets.select(
        *columns, (-col("cost")).alias("score"), sample_rank.alias("rank")
    )


def _texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(ID, TEXT)).select(ID, valid_utf8_text())


def _validate_feature_settings(counts: DataFrame, features: HashedNgrams) -> None:
    is_mismatch = (col("max_words") != features.max_words) | (
        col("n_buckets") != features.n_buckets
    )
    if not counts.where(is_mismatch).isEmpty():
        raise ValueError(f"The corpus was counted with other features than {features}.")


def _bucket_log_ratios(source: DataFrame, target: DataFrame, n_buckets: int) -> Column:
    """Return a constant array of scaled log ratios for all buckets, including those absent from both histograms."""
    all_buckets = source.sparkSession.range(n_buckets, numPartitions=1).toDF("bucket")
    source_counts = source.selectExpr("bucket", "uses AS own")
    target_counts = target.selectExpr("bucket", "uses AS wanted")
    counts = union_by_name([source_counts, target_counts, all_buckets]).fillna(0)
    counts = materialize(
        counts.groupBy("bucket").agg(
            *(F.sum(name).alias(name) for name in ("own", "wanted"))
        )
    )
    source_total, target_total = (
        float((total or 0) + n_buckets)
        for total in counts.agg(F.sum("own"), F.sum("wanted")).first()
    )
    ratio = (col("wanted") + 1) * source_total / ((col("own") + 1) * target_total)
    log_ratios = dict(
        counts.select("bucket", floor(LOG_RATIO_SCALE * ln(ratio))).collect()
    )
    log_ratios_csv = ",".join(str(log_ratios[bucket]) for bucket in range(n_buckets))
    return split(lit(log_ratios_csv), ",").cast("array<long>")


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.withColumn("line", explode(split(TEXT, "\n"))).drop(TEXT)


def _line_key() -> list[Column]:
    return [xxhash64(lit(name), "line").alias(name) for name in LINE_KEY]


def _split_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)
