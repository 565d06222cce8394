"""Quality filtering based on divergence from per-language reference distributions.

Each document's character-class and common-word histograms are compared by Jensen-Shannon distance with those
of its declared language and of every widespread language. The nearest reference is used, so a wrong or missing
label does not penalise a document written in a widespread language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    min_by,
    percentile,
    row_number,
    sort_array,
    struct,
    transform,
)

from wristwise.llm.batches import Columns, factorize, map_slices, apply_arrow_udf
from wristwise.llm.documents import ID, TEXT, valid_utf8_text
from wristwise.llm.text_statistics import (
    CHARACTER_CLASSES,
    SPACE,
    SYMBOL,
    TokenizedTexts,
    character_class_table,
    count_character_classes,
    fails_base_rules,
    count_lines,
)
from wristwise.operators.joins import make_lookup_joiner
from wristwise.session import stage

LANGUAGE = "lang"
UNDETERMINED = "und"
REFERENCE = "reference"

# Shares are scaled to integers so that sums are order-independent and medians need little memory.
CLASS_SHARE_SCALE = 1_000
WORD_SHARE_SCALE = 10**8

VERDICT_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, nearest_lang string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageReference:
    """Typical relative frequencies of ``CHARACTER_CLASSES`` and of the most common words in a language."""

    language: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class LanguageReferenceSet:
    """Language references: ``widespread`` ones apply to all documents, ``rare`` ones only where ``lang`` matches.

    The number of rare references is unbounded, so they stay in a staged table of ``lang`` and ``reference``.
    """

    widespread: Sequence[LanguageReference]
    rare: DataFrame | None = None

    def __iter__(self) -> Iterator[LanguageReference]:
        yield from self.widespread
        if self.rare is not None:
            yield from _collect_references(self.rare)


@dataclass(frozen=True)
class DivergenceThresholds:
    """Maximum allowed distances, and the minimum lengths below which a histogram is too noisy to check.

    Sampling noise alone makes n words diverge from their own language by about bins / (8 n ln 2) bits.
    The thresholds allow for ``noise_allowance`` times that divergence, so they are looser for short texts.
    """

    max_class_distance: float = 0.16
    max_word_distance: float = 0.30
    min_characters: int = 100
    min_words: int = 50
    noise_allowance: float = 1.5

    def widened(
        self, distance: float, bins: np.ndarray | int, n_words: np.ndarray
    ) -> np.ndarray:
        return np.sqrt(
            distance**2
            + self.noise_allowance * bins / (8 * np.log(2) * np.maximum(n_words, 1))
        )


def jensen_shannon_distance(counts: np.ndarray, shares: Sequence[float]) -> np.ndarray:
    """Return the distance, from 0 to 1, between each row of ``counts`` and the reference histogram ``shares``."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.asarray(shares) / np.sum(shares)

    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)

    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def fit_references(
    docs: DataFrame,
    common_words: int = 24,
    min_documents: int = 5,
    min_share: float = 0.001,
) -> LanguageReferenceSet:
    """Fit a reference for each value of ``lang`` from all documents that pass the base rules.

    Class shares are medians and word shares are means over documents, which limits the influence of large groups
    of junk and of very long texts. Every language with at least ``min_documents`` gets a reference. The largest
    language and those with at least ``min_share`` of the documents are widespread. A missing label is never
    treated as a rare language.
    """
    class_table = character_class_table()
    schema = "lang string, word string, class int, share int, weight long"
    stats = map_slices(
        docs.select(_language_column(docs), valid_utf8_text()),
        lambda batch: _tally(batch, class_table),
        schema,
    )
    stats = stage(
        stats.groupBy(LANGUAGE, "word", "class", "share").agg(
            F.sum("weight").alias("weight")
        )
    )

    class_stats = stats.where(col("class").isNotNull())
    languages = (
        class_stats.groupBy(LANGUAGE, "class")
        .agg(
            percentile("share", 0.5, col("weight")).alias("share"),
            F.sum("weight").alias("documents"),
        )
        .groupBy(LANGUAGE, "documents")
        .agg(
            sort_array(collect_list(struct("class", "share")))["share"].alias("medians")
        )
        .where((col("documents") >= min_documents) & (array_max("medians") > 0))
    )
    word_rank = row_number().over(
        Window.partitionBy(LANGUAGE).orderBy(desc("weight"), "word")
    )
    top_words = (
        stats.where(col("word").isNotNull())
        .withColumn("place", word_rank)
        .where(col("place") <= common_words)
        .groupBy(LANGUAGE)
        .agg(sort_array(collect_list(struct("place", "word", "weight"))).alias("words"))
    )
    words = coalesce("words", array())
    reference = struct(
        col(LANGUAGE).alias("language"),
        transform("medians", lambda share: share / CLASS_SHARE_SCALE).alias(
            "class_shares"
        ),
        words["word"].alias("words"),
        transform(
            words, lambda word: word["weight"] / WORD_SHARE_SCALE / col("documents")
        ).alias("word_shares"),
    )
    references_df = stage(
        languages.join(top_words, LANGUAGE, "left").select(
            LANGUAGE, "documents", reference.alias(REFERENCE)
        )
    )

    n_documents = (
        class_stats.where(col("class") == 0).agg(F.sum("weight")).first()[0] or 0
    )
    by_size = struct(-col("documents"), LANGUAGE)
    n_languages, top_language = references_df.agg(
        count("*"), min_by(LANGUAGE, by_size)
    ).first()
    is_widespread = (col("documents") >= min_share * n_documents) | (
        col(LANGUAGE) == top_language
    )
    widespread = _collect_references(references_df.where(is_widespread))
    rare = references_df.where(~is_widespread & (col(LANGUAGE) != UNDETERMINED)).drop(
        "documents"
    )
    return LanguageReferenceSet(
        widespread, rare if n_languages > len(widespread) else None
    )


def judge_by_divergence(
    docs: DataFrame,
    references: Iterable[LanguageReference] | None = None,
    limits: DivergenceThresholds = DivergenceThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, distances to the nearest language and ``kept`` flag.

    Texts that fail the base rules, including null and empty ones, are never kept. If a text is below a histogram's
    minimum length, that distance is null and its check passes. A text whose declared language has no reference is
    checked on character classes only, because that language's common words are unknown. Ties go to the first
    language. References are fitted on ``docs`` unless provided; the ``lang`` column is optional.
    """
    return _compute_verdicts(docs, col(ID), references, limits).select(
        col("carried").alias(ID), "verdict.*"
    )


def filter_by_divergence(
    docs: DataFrame,
    references: Iterable[LanguageReference] | None = None,
    limits: DivergenceThresholds = DivergenceThresholds(),
) -> DataFrame:
    """Return the rows that pass ``judge_by_divergence``, with their columns unchanged.

    The rows are shuffled only if the table of rare references is too large to broadcast.
    """
    return (
        _compute_verdicts(docs, struct("*"), references, limits)
        .where("verdict.kept")
        .select("carried.*")
    )


def _collect_references(references_df: DataFrame) -> list[LanguageReference]:
    return [
        LanguageReference(*row[REFERENCE])
        for row in sorted(references_df.collect(), key=lambda row: row[LANGUAGE])
    ]


def _language_column(docs: DataFrame) -> Column:
    declared = [col(LANGUAGE).cast("string")] if LANGUAGE in docs.columns else []
    return coalesce(*declared, lit(UNDETERMINED)).alias(LANGUAGE)


def _tally(batch: pa.RecordBatch, class_table: np.ndarray) -> Columns:
    """Compute partial statistics per language: summed word shares and document counts by character class and share."""
    words = TokenizedTexts.of(batch[TEXT])
    n_words = words.count()
    passed = ~fails_base_rules(n_words, words.count(words.in_repeated_windows()))
    languages = batch[LANGUAGE].dictionary_encode()
    folded_vocab = words.folded_vocabulary().dictionary_encode()

    word_mask = passed[words.owners]
    text_indices = words.owners[word_mask]
    word_ids = folded_vocab.indices.to_numpy()[words.ids[word_mask]]
    weights = WORD_SHARE_SCALE // n_words[text_indices]
    pairs = pa.table(
        {
            LANGUAGE: languages.indices.take(text_indices),
            "word": word_ids,
            "weight": weights,
        }
    )
    sums = pairs.group_by([LANGUAGE, "word"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    word_rows = pa.table(
        {
            LANGUAGE: languages.dictionary.take(sums[LANGUAGE]),
            "word": folded_vocab.dictionary.take(sums["word"]),
            "weight": sums["weight_sum"],
        }
    )

    counts = count_character_classes(batch[TEXT], class_table)[passed]
    class_rows = pa.table(
        {
            LANGUAGE: batch[LANGUAGE].take(
                np.repeat(np.flatnonzero(passed), len(CHARACTER_CLASSES))
            ),
            "class": np.tile(np.arange(len(CHARACTER_CLASSES)), len(counts)),
            "share": np.rint(
                CLASS_SHARE_SCALE * counts / counts.sum(axis=1, keepdims=True)
            )
            .astype(int)
            .ravel(),
            "weight": np.ones(counts.size, np.int64),
        }
    )
    word_rows = word_rows.filter(pc.not_equal(word_rows["word"], ""))
    combined = pa.concat_tables([word_rows, class_rows], promote_options="default")
    return dict(zip(combined.column_names, combined.columns))


def _compute_verdicts(
    docs: DataFrame,
    passthrough: Column,
    references: Iterable[LanguageReference] | None,
    limits: DivergenceThresholds,
) -> DataFrame:
    """Return a ``verdict`` struct for each row, with ``passthrough`` in the ``carried`` column."""
    if not isinstance(references, LanguageReferenceSet):
        references = (
            fit_references(docs)
            if references is None
            else LanguageReferenceSet(list(references))
        )
    df = docs.select(
        passthrough.alias("carried"), valid_utf8_text(), _language_column(docs)
    )
    widespread = references.widespread
    if references.rare is not None:
        df = make_lookup_joiner(references.rare, [LANGUAGE], "left")(df)
    class_table = character_class_table()

    def evaluate_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch[TEXT])
        class_counts = count_character_classes(batch[TEXT], class_table)
        n_words = words.count()
        n_repeat_words = words.count(words.in_repeated_windows())
        base_failed = fails_base_rules(n_words, n_repeat_words)
        diverges, distances = _compare_to_references(
            batch, words, class_counts, widespread, limits
        )
        return distances | {
            "n_words": n_words,
            "word_chars": class_counts.sum(axis=1) - class_counts[:, SPACE],
            "n_symbols": class_counts[:, SYMBOL],
            "n_dup_lines": count_lines(batch[TEXT])[1],
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & ~diverges,
        }

    inputs = map(col, df.drop("carried").columns)
    return df.select(
        "carried",
        apply_arrow_udf(evaluate_batch, VERDICT_FIELDS, *inputs).alias("verdict"),
    )


def _compare_to_references(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    class_counts: np.ndarray,
    widespread: Sequence[LanguageReference],
    limits: DivergenceThresholds,
) -> tuple[np.ndarray, Columns]:
    """Return a mask of texts that diverge from every reference, plus each text's nearest language and distances."""
    languages = [reference.language for reference in widespread]
    declared = batch[LANGUAGE].to_pylist()
    n_words = words.count()
    folded_vocab = words.folded_vocabulary()

    # One row per widespread language, plus a final row for each text's declared rare language, if any.
    shape = len(widespread) + 1, len(batch)
    class_distances = np.full(shape, np.inf)
    word_distances = np.full(shape, np.inf)
    bins = np.zeros(shape)
    for row, reference in enumerate(widespread):
        class_distances[row] = jensen_shannon_distance(
            class_counts, reference.class_shares
        )
        word_distances[row] = _word_distance(words, folded_vocab, reference)
        bins[row] = len(reference.words)
    for reference, text_indices in _iter_rare_references(batch):
        subset_words = TokenizedTexts.of(batch[TEXT].take(text_indices))
        class_distances[-1, text_indices] = jensen_shannon_distance(
            class_counts[text_indices], reference.class_shares
        )
        word_distances[-1, text_indices] = _word_distance(
            subset_words, subset_words.folded_vocabulary(), reference
        )
        bins[-1, text_indices] = len(reference.words)

    compared = np.isfinite(class_distances)
    known_labels = {UNDETERMINED, *languages}
    is_known = compared[-1] | np.array(
        [language in known_labels for language in declared]
    )
    check_classes = compared.any(axis=0) & (
        class_counts.sum(axis=1) >= limits.min_characters
    )
    check_words = compared.any(axis=0) & is_known & (n_words >= limits.min_words)
    class_limits = limits.widened(
        limits.max_class_distance, len(CHARACTER_CLASSES), n_words
    )
    exceeds_limit = check_classes & (class_distances > class_limits)
    exceeds_limit |= check_words & (
        word_distances > limits.widened(limits.max_word_distance, bins, n_words)
    )

    nearest = np.lexsort((class_distances + word_distances, exceeds_limit), axis=0)[0]
    nearest_index = nearest, np.arange(len(nearest))
    names = [
        languages[row] if row < len(languages) else label
        for row, label in zip(nearest, declared)
    ]
    return exceeds_limit[nearest_index], {
        "nearest_lang": pa.array(
            names, pa.string(), mask=~(check_classes | check_words)
        ),
        "class_distance": pa.array(class_distances[nearest_index], mask=~check_classes),
        "word_distance": pa.array(word_distances[nearest_index], mask=~check_words),
    }


def _iter_rare_references(
    batch: pa.RecordBatch,
) -> Iterator[tuple[LanguageReference, np.ndarray]]:
    """Yield each rare reference joined to the batch, with the indices of the texts it applies to."""
    if REFERENCE in batch.column_names:
        labels = factorize(batch[LANGUAGE])
        for label in np.unique(
            labels[batch[REFERENCE].is_valid().to_numpy(zero_copy_only=False)]
        ):
            text_indices = np.flatnonzero(labels == label)
            yield LanguageReference(
                **batch[REFERENCE][text_indices[0]].as_py()
            ), text_indices


def _word_distance(
    words: TokenizedTexts, folded_vocab: pa.Array, reference: LanguageReference
) -> np.ndarray:
    """Return each text's distance to the reference, using one bin per common word and one for all other words."""
    other_bin = len(reference.words)
    bins = (
        pc.index_in(folded_vocab, pa.array(reference.words, folded_vocab.type))
        .fill_null(other_bin)
        .to_numpy()
    )
    counts = np.bincount(
        words.owners * (other_bin + 1) + bins[words.ids],
        minlength=words.n_texts * (other_bin + 1),
    )
    shares = [*reference.word_shares, max(1 - sum(reference.word_shares), 0)]
    return jensen_shannon_distance(counts.reshape(words.n_texts, other_bin + 1), shares)
