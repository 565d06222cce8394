"""Weakly supervised document quality classifier.

Overlapping heuristic labelling functions (labellers) vote on each document or abstain. Expectation-maximisation
estimates their accuracies from their agreement (Dawid and Skene, 1979), which gives each document a posterior
probability of being good. These soft labels train a logistic regression on hashed features, which can also score
texts on which every labeller abstains.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wristwise.llm.batches import (
    Columns,
    to_code_points,
    map_slices,
    lengths_to_offsets,
    apply_arrow_udf,
)
from wristwise.llm.documents import ID, TEXT, valid_utf8_text
from wristwise.llm.text_statistics import (
    CHARACTER_CLASSES,
    LOWER,
    MIN_WORDS,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UNCASED,
    UPPER,
    TokenizedTexts,
    character_class_table,
    count_character_classes,
    count_lines,
)
from wristwise.operators.tasks import hash_to_uniform

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_LABELLERS = 12
EM_TOLERANCE = 1e-9
MAX_EM_STEPS = 100_000

# Accuracy prior as pseudo-counts: 16 correct votes out of 20. It breaks the symmetry between the good and bad classes.
PRIOR_RIGHT, PRIOR_VOTES = 16, 20

FEATURE_BUCKETS = 2**16
SHARD_ROWS = 2_000
DESCENT_STEPS = 300
L2_PENALTY = 1e-4

Signals = Mapping[str, np.ndarray]
Labeller = Callable[[Signals], np.ndarray]


def vote(good: np.ndarray | bool = False, bad: np.ndarray | bool = False) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


def _has_varied_vocabulary(signals: Signals) -> np.ndarray:
    """Check lexical diversity, since prose-like formatting is weak evidence when a text repeats the same few words."""
    return signals["variety"] > 4


LABELLERS: dict[str, Labeller] = {
    "lower_case": lambda s: vote(
        good=(s["lower_share"] > 0.9) & _has_varied_vocabulary(s),
        bad=s["lower_share"] < 0.75,
    ),
    "shouting": lambda s: vote(bad=s["upper_share"] > 0.4),
    "markup": lambda s: vote(bad=s["symbols_per_word"] > 0.1),
    "plain_words": lambda s: vote(
        good=(s["plain_share"] > 0.9) & _has_varied_vocabulary(s),
        bad=s["plain_share"] < 0.7,
    ),
    "sentences": lambda s: vote(
        good=(s["sentence_rate"] > 1 / 16) & _has_varied_vocabulary(s),
        bad=s["sentence_rate"] < 1 / 60,
    ),
    "repeated_phrases": lambda s: vote(bad=s["repeat_share"] > 0.3),
    "repeated_lines": lambda s: vote(bad=s["dup_line_share"] > 0.3),
    "few_distinct_words": lambda s: vote(bad=s["variety"] < 3),
    "dominant_word": lambda s: vote(bad=s["top_word_share"] > 0.25),
}


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    labellers: Mapping[str, Labeller]
    label_model: LabelModel
    weights: np.ndarray


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns and their document counts.

    Accuracies are floored at 0.5, so a labeller that the others contradict is ignored rather than inverted.
    """
    model = LabelModel(0.5, np.full(patterns.shape[1], PRIOR_RIGHT / PRIOR_VOTES))
    for _ in range(MAX_EM_STEPS):
        n_good = model.posterior(patterns) * counts
        n_correct = n_good @ (patterns == GOOD) + (counts - n_good) @ (patterns == BAD)
        accuracies = np.maximum(
            (n_correct + PRIOR_RIGHT) / (counts @ (patterns != ABSTAIN) + PRIOR_VOTES),
            0.5,
        )
        previous = model
        model = LabelModel((n_good.sum() + 1) / (counts.sum() + 2), accuracies)
        if (
            abs(model.good_share - previous.good_share)
            + np.abs(accuracies - previous.accuracies).sum()
            < EM_TOLERANCE
        ):
            return model
    raise RuntimeError(
        f"The labellers' accuracies did not settle in {MAX_EM_STEPS} steps."
    )


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    training_rows: int = 24_000,
) -> QualityModel:
    """Estimate labeller accuracies from all documents, then train the classifier on about ``training_rows`` of them.

    Only the vote pattern counts (at most 3 ** len(labellers) rows) and the weights are collected to the driver.
    Documents are sampled by a hash of id and text, then split into shards whose fitted weights are averaged
    (Mann et al., 2009).
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give 1 to {MAX_LABELLERS} labellers.")
    class_table = character_class_table()
    texts = docs.select(ID, valid_utf8_text())

    def apply_labellers(batch: pa.RecordBatch) -> Columns:
        return {
            "votes": _TextFeatures(batch[TEXT], class_table).votes(labellers).tolist()
        }

    pattern_counts = sorted(
        map_slices(texts.select(TEXT), apply_labellers, "votes array<int>")
        .groupBy("votes")
        .count()
        .collect()
    )
    counts = np.array([count for _, count in pattern_counts], np.int64)
    label_model = estimate_accuracies(
        np.reshape([votes for votes, _ in pattern_counts], (-1, len(labellers))), counts
    )

    def build_training_examples(batch: pa.RecordBatch) -> Columns:
        text_features = _TextFeatures(batch[TEXT], class_table)
        offsets, buckets, values = text_features.features()
        return {
            "ticket": batch["ticket"],
            "label": label_model.posterior(text_features.votes(labellers)),
            "buckets": pa.LargeListArray.from_arrays(offsets, buckets),
            "values": pa.LargeListArray.from_arrays(offsets, values.astype(np.float32)),
        }

    n_documents = max(int(counts.sum()), 1)
    n_shards = -(-min(n_documents, training_rows) // SHARD_ROWS)
    sample = texts.select(TEXT, hash_to_uniform(ID, TEXT).alias("ticket")).where(
        col("ticket") * n_documents < training_rows
    )
    weight_rows = (
        map_slices(
            sample,
            build_training_examples,
            "ticket double, label double, buckets array<int>, values array<float>",
        )
        .withColumn("shard", pmod(xxhash64("ticket"), lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(lambda shard: _fit_shard(shard), "bucket int, weight double")
        .groupBy("bucket")
        .agg(_exact_sum(col("weight") / n_shards).alias("weight"))
        .collect()
    )
    mean_weights = np.zeros(FEATURE_BUCKETS)
    mean_weights[[row.bucket for row in weight_rows]] = [
        row.weight for row in weight_rows
    ]
    return QualityModel(dict(labellers), label_model, mean_weights)


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``kept``, the classifier ``score``, and the labellers' ``votes`` and ``posterior`` per row.

    Labellers abstain on texts under 20 words. Texts without words, including nulls, score 0. The ``min_score``
    threshold is inclusive. If no model is given, one is fitted to ``docs``. Scoring requires no shuffle.
    """
    model, class_table = model or fit_quality_model(docs), character_class_table()

    def classify_batch(batch: pa.RecordBatch) -> Columns:
        text_features = _TextFeatures(batch[TEXT], class_table)
        offsets, buckets, values = text_features.features()
        scores = _sigmoid(
            np.add.reduceat(model.weights[buckets] * values, offsets[:-1])
        ) * (text_features.n_words > 0)
        votes = text_features.votes(model.labellers)
        posterior = model.label_model.posterior(votes)
        return {
            "kept": scores >= min_score,
            "score": scores,
            "posterior": posterior,
            "votes": votes.tolist(),
        }

    result = apply_arrow_udf(
        classify_batch,
        "kept boolean, score double, posterior double, votes array<int>",
        valid_utf8_text(),
    )
    return docs.select(ID, result.alias("result")).select(ID, "result.*")


class _TextFeatures:
    """Feature extraction for a batch of texts, shared by the labellers and the classifier."""

    def __init__(self, texts: pa.Array, class_table: np.ndarray) -> None:
        self.texts = texts
        self.class_table = class_table
        self.words = TokenizedTexts.of(texts)
        self.n_words, self.n_repeated = self.words.count(), self.words.count(
            self.words.in_repeated_windows()
        )
        code_points, offsets = to_code_points(self.words.vocabulary)
        first, last = offsets[:-1], offsets[1:] - 1
        # A word's shape is the character classes of its first, second-to-last and last characters.
        self.shapes = class_table[
            code_points[np.stack([first, np.maximum(last - 1, first), last])]
        ]
        self.ends_sentence = np.isin(code_points[last], list(map(ord, ".?!。")))

    def signals(self) -> Signals:
        words = self.words
        n_words = np.maximum(self.n_words, 1)
        class_counts = count_character_classes(self.texts, self.class_table)
        n_characters = np.maximum(class_counts.sum(axis=1) - class_counts[:, SPACE], 1)
        n_lines, n_dup_lines = count_lines(self.texts)
        is_letter = np.isin(self.shapes, (LOWER, UPPER, UNCASED))
        is_plain = (
            is_letter[0]
            & is_letter[1]
            & (is_letter[2] | (self.shapes[2] == PUNCTUATION))
        )
        text_word_keys, term_counts = np.unique(
            words.owners * len(words.vocabulary) + words.ids, return_counts=True
        )
        text_indices = text_word_keys // max(len(words.vocabulary), 1)
        max_term_counts = np.zeros(words.n_texts, np.int64)
        np.maximum.at(max_term_counts, text_indices, term_counts)
        return {
            "lower_share": (class_counts[:, LOWER] + class_counts[:, UNCASED])
            / n_characters,
            "upper_share": class_counts[:, UPPER] / n_characters,
            "symbols_per_word": class_counts[:, SYMBOL] / n_words,
            "plain_share": words.count(is_plain[words.ids]) / n_words,
            "sentence_rate": (
                words.count((is_plain & self.ends_sentence)[words.ids]) + 1
            )
            / n_words,
            "repeat_share": self.n_repeated / n_words,
            "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
            "variety": np.bincount(text_indices, minlength=words.n_texts)
            / np.sqrt(n_words),
            "top_word_share": max_term_counts / n_words,
        }

    def votes(self, labellers: Mapping[str, Labeller]) -> np.ndarray:
        signals = self.signals()
        votes = np.column_stack([labeller(signals) for labeller in labellers.values()])
        return np.where(self.n_words[:, None] >= MIN_WORDS, votes, ABSTAIN)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashed features in CSR format (offsets, buckets, values), with one row per text.

        Values are the square roots of the relative frequencies of words, word shapes and repeated words, which
        normalises for text length. A constant feature acts as the intercept and ensures that no row is empty.
        """
        words = self.words
        n_shapes = len(CHARACTER_CLASSES) ** 3
        word_buckets = _buckets(
            pc.utf8_lower(words.vocabulary).cast(pa.large_binary()).to_pylist()
        )
        shape_buckets = _buckets([b"shape %d" % shape for shape in range(n_shapes)])
        shape_buckets = shape_buckets[
            np.ravel_multi_index(self.shapes, (len(CHARACTER_CLASSES),) * 3)
        ]
        repeat_bucket, intercept_bucket = _buckets([b"a repeated word", b"any word"])
        row_starts = np.arange(words.n_texts) * FEATURE_BUCKETS
        n_words = np.maximum(self.n_words, 1)
        flat_indices = [
            row_starts[words.owners] + buckets[words.ids]
            for buckets in (word_buckets, shape_buckets)
        ]
        flat_indices += [
            np.repeat(row_starts + repeat_bucket, self.n_repeated),
            np.repeat(row_starts + intercept_bucket, n_words),
        ]
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        text_indices, buckets = np.divmod(flat_indices, FEATURE_BUCKETS)
        return (
            lengths_to_offsets(np.bincount(text_indices)),
            buckets.astype(np.int32),
            np.sqrt(counts / n_words[text_indices]),
        )


def _buckets(feature_names: list[bytes]) -> np.ndarray:
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, feature_names), np.uint64)
        % FEATURE_BUCKETS
    ).astype(np.int64)


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit an L2-regularised logistic regression to soft labels with Nesterov's accelerated gradient descent.

    Row norms are at most 2, so a step size of 1 is safe.
    """
    shard = shard.sort_by("ticket")
    labels = shard["label"].to_numpy()
    lengths = pc.list_value_length(shard["buckets"]).to_numpy()
    buckets, column_indices = np.unique(
        pc.list_flatten(shard["buckets"]).to_numpy(), return_inverse=True
    )
    values = pc.list_flatten(shard["values"]).to_numpy().astype(np.float64)
    row_starts = lengths_to_offsets(lengths)[:-1]
    weights = prev_weights = np.zeros(len(buckets))
    for step in range(DESCENT_STEPS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        errors = (
            _sigmoid(np.add.reduceat(lookahead[column_indices] * values, row_starts))
            - labels
        ) / len(labels)
        prev_weights = weights
        weights = (1 - L2_PENALTY) * lookahead - np.bincount(
            column_indices, np.repeat(errors, lengths) * values
        )
    return pa.table({"bucket": buckets, "weight": weights})


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(18,12)")).cast("double")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _logit(p: np.ndarray | float) -> np.ndarray:
    return np.log(p) - np.log1p(-p)
