"""Plain Python reference implementations of the divergence rules and the weakly supervised classifier."""

import math
import re
import string
import unicodedata
from collections import Counter

import numpy as np

from tests.llm.brute_force import WORD, base_counts

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
LETTER_CLASSES = CHARACTER_CLASSES[:3]


def class_of(character):
    if character in string.whitespace + "#*$%&|<>":
        return "space" if character.isspace() else "symbol"
    class_by_pattern = {
        "Ll": "lower",
        "L[ut]": "upper",
        "[LM]": "uncased",
        "N": "digit",
        "P": "punctuation",
        "": "other",
    }
    return next(
        name
        for pattern, name in class_by_pattern.items()
        if re.match(pattern, unicodedata.category(character))
    )


def distance(counts, probs):
    pairs = [
        (count / sum(counts), prob / sum(probs))
        for count, prob in zip(counts, probs, strict=True)
    ]
    return math.sqrt(
        sum(x * math.log2(2 * x / sum(pair)) for pair in pairs for x in pair if x) / 2
    )


def divergence_verdict(text, references):
    """Return the divergence filter's result. Assumes a text of at least 100 characters with no language label."""
    class_counts = Counter(map(class_of, text))
    word_counts = Counter(
        word.lower().strip(string.punctuation) for word in WORD.findall(text)
    )

    def compare_to(reference):
        common_counts = [word_counts[word] for word in reference.words]
        class_distance = distance(
            [class_counts[name] for name in CHARACTER_CLASSES], reference.class_shares
        )
        word_probs = [*reference.word_shares, 1 - sum(reference.word_shares)]
        word_distance = distance(
            [*common_counts, word_counts.total() - sum(common_counts)], word_probs
        )
        sampling_noise = 1.5 / (8 * math.log(2) * word_counts.total())
        is_divergent = class_distance**2 > 0.16**2 + sampling_noise * len(
            CHARACTER_CLASSES
        )
        is_divergent |= (
            word_counts.total() >= 50
            and word_distance**2 > 0.3**2 + sampling_noise * len(common_counts)
        )
        return (
            is_divergent,
            class_distance + word_distance,
            reference.language,
            class_distance,
            word_distance,
        )

    is_divergent, _, language, class_distance, word_distance = min(
        map(compare_to, references)
    )
    return {
        "kept": not is_divergent and not base_counts(text)["base_failed"],
        "nearest_lang": language,
        "class_distance": class_distance,
        "word_distance": word_distance if word_counts.total() >= 50 else None,
    }


def shape_of(word):
    return class_of(word[0]), class_of(word[-2:][0]), class_of(word[-1])


def votes(text):
    words = WORD.findall(text)
    counts = base_counts(text)
    class_counts = Counter(map(class_of, text))
    if len(words) < 20:
        return [0] * 9
    word_shapes = zip(words, map(shape_of, words))
    alpha_words = [
        word
        for word, (a, b, c) in word_shapes
        if {a, b} <= {*LETTER_CLASSES} and c in (*LETTER_CLASSES, "punctuation")
    ]
    n_lower = class_counts["lower"] + class_counts["uncased"]
    n_upper = class_counts["upper"]
    n_sentences = 1 + sum(word[-1] in ".?!。" for word in alpha_words)
    lexical_diversity = len(set(words)) / math.sqrt(len(words))

    def vote_by_threshold(ratio, bad_below, good_above):
        return (
            -1
            if ratio < bad_below
            else int(ratio > good_above and lexical_diversity > 4)
        )

    return [
        vote_by_threshold(n_lower / counts["word_chars"], 0.75, 0.9),
        -(n_upper / counts["word_chars"] > 0.4),
        -(class_counts["symbol"] / len(words) > 0.1),
        vote_by_threshold(len(alpha_words) / len(words), 0.7, 0.9),
        vote_by_threshold(n_sentences / len(words), 1 / 60, 1 / 16),
        -(counts["n_repeat_words"] / len(words) > 0.3),
        -(
            counts["n_dup_lines"] / sum(bool(line.strip()) for line in text.split("\n"))
            > 0.3
        ),
        -(lexical_diversity < 3),
        -(max(Counter(words).values()) / len(words) > 0.25),
    ]


def label(all_votes):
    """Fit the label model by EM and return the labelling function accuracies and each document's posterior P(good)."""
    vote_matrix, prior, accuracies = (
        np.array(all_votes),
        0.5,
        np.full(len(all_votes[0]), 0.8),
    )
    for _ in range(3_000):
        likelihood_good, likelihood_bad = (
            np.select(
                [vote_matrix == x, vote_matrix == -x], [accuracies, 1 - accuracies], 1
            ).prod(1)
            for x in (1, -1)
        )
        posterior = (
            prior
            * likelihood_good
            / (prior * likelihood_good + (1 - prior) * likelihood_bad)
        )
        expected_correct = np.select(
            [vote_matrix == 1, vote_matrix == -1],
            [posterior[:, None], 1 - posterior[:, None]],
            0,
        ).sum(axis=0)
        accuracies = np.maximum(
            (expected_correct + 16) / (np.count_nonzero(vote_matrix, axis=0) + 20), 0.5
        )
        prior = (posterior.sum() + 1) / (len(vote_matrix) + 2)
    return accuracies, posterior


def scores(texts, labels):
    """Score texts by ridge logistic regression on unhashed features, solved exactly by Newton's method in kernel form."""

    def extract_features(text):
        words = WORD.findall(text)
        counts = Counter([*map(str.lower, words), *map(shape_of, words)])
        counts |= {
            "a repeated word": base_counts(text)["n_repeat_words"],
            "any word": len(words),
        }
        return {name: math.sqrt(count / len(words)) for name, count in counts.items()}

    vectors = list(map(extract_features, texts))
    kernel = np.array(
        [
            [sum(a[name] * b[name] for name in a.keys() & b.keys()) for b in vectors]
            for a in vectors
        ]
    )
    weights = np.zeros(len(texts))
    l2_penalty = 1e-4 * len(texts)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-kernel @ weights))
        jacobian = (probs * (1 - probs))[:, None] * kernel + l2_penalty * np.eye(
            len(texts)
        )
        weights -= np.linalg.solve(jacobian, probs - labels + l2_penalty * weights)
    return probs
