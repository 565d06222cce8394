"""Word, line, repetition and character class counts used to assess text quality.

A word is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

import string
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wristwise.llm.batches import to_code_points, factorize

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
LOWER, UPPER, UNCASED, DIGIT, SPACE, PUNCTUATION, SYMBOL, OTHER = range(
    len(CHARACTER_CLASSES)
)

# Characters that are common in markup and rare in prose.
SYMBOLS = "#*$%&|<>"
WORD_STRIP_CHARS = string.punctuation + "«»‹›„“”‚‘’¿¡…–—"

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@cache
def character_class_table() -> np.ndarray:
    """Return a lookup table from code point to character class. Built on the driver and sent to the executors."""
    by_category = {
        "Ll": LOWER,
        "Lu": UPPER,
        "Lt": UPPER,
        "L": UNCASED,
        "M": UNCASED,
        "N": DIGIT,
        "P": PUNCTUATION,
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (by_category.get(name, by_category.get(name[0], OTHER)) for name in categories),
        np.uint8,
    )
    table[list(map(ord, string.whitespace))] = SPACE
    table[list(map(ord, SYMBOLS))] = SYMBOL
    return table


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in order: word ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owners[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        words = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.greater(pc.binary_length(words.flatten()), 0)
        encoded = words.flatten().filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(words).filter(is_nonempty).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
        )

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def folded_vocabulary(self) -> pa.Array:
        """Return the vocabulary lowercased, with leading and trailing punctuation stripped."""
        return pc.utf8_trim(pc.utf8_lower(self.vocabulary), WORD_STRIP_CHARS)

    def local_ids(self) -> np.ndarray:
        """Return an id for each word, shared only by equal words in the same text."""
        return factorize(self.owners * len(self.vocabulary) + self.ids)

    def in_repeated_windows(self, width: int = REPEAT_WINDOW) -> np.ndarray:
        """Return a mask of the words covered by a ``width``-word window that occurs at least twice in their text."""
        window_ids, current_width = self.local_ids(), 1
        starts = np.arange(len(window_ids))
        while True:
            starts = starts[np.bincount(window_ids[starts])[window_ids[starts]] > 1]
            if current_width == width:
                break
            step = min(current_width, width - current_width)
            starts = starts[np.isin(starts + step, starts, kind="table")]
            starts = starts[self.owners[starts] == self.owners[starts + step]]
            window_ids[starts] = factorize(
                window_ids[starts] * len(window_ids) + window_ids[starts + step]
            )
            current_width += step
        is_repeated = np.zeros(len(window_ids), bool)
        for offset in range(width):
            is_repeated[starts + offset] = True
        return is_repeated


def count_character_classes(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    """Return one row per text with its character count for each of ``CHARACTER_CLASSES``."""
    code_points, offsets = to_code_points(texts)
    classes = class_table[code_points]
    rows = [
        np.bincount(classes[start:end], minlength=len(CHARACTER_CLASSES))
        for start, end in zip(offsets, offsets[1:])
    ]
    return np.array(rows)


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines per text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    text_indices = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    line_ids = factorize(lines.flatten().filter(is_nonblank))
    first_occurrences = np.unique(
        text_indices * len(line_ids) + line_ids, return_index=True
    )[1]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        text_indices[first_occurrences], minlength=len(texts)
    )


def fails_base_rules(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that are too short or too repetitive."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
