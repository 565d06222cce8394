"""Split texts into the matches of ``SPLIT_PATTERN``, the pre-tokens that byte-level BPE merges independently.

The matches cover a text without gaps, and whether one starts at a character depends only on nearby characters.
All split points in a batch can therefore be found with a few vectorised operations.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import tiktoken

from wristwise.llm.batches import (
    all_unicode_characters,
    to_code_points,
    split_at_char_offsets,
)

# The pattern used to train the published byte-level vocabularies, and the English contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)


def build_char_class_table() -> np.ndarray:
    """Classify every code point using tiktoken's own regex engine, since classes vary between Unicode versions."""
    characters = all_unicode_characters()
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in {
        LETTER: r"\p{L}{1,8}",
        NUMBER: r"\p{N}",
        WHITE_SPACE: r"\s",
    }.items():
        encoding = tiktoken.Encoding(
            "kinds", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_table[
            list(map(ord, bytes(encoding.encode_ordinary(characters)).decode()))
        ] = char_class
    return class_table


def split_texts(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of UTF-8 pre-tokens and the offsets that delimit each text within it."""
    code_points, text_offsets = to_code_points(texts)
    classes = class_table[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. If it is a plain space, it prefixes the next pre-token.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == WHITE_SPACE)
        & (classes[1:] != WHITE_SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_split[last_whitespace] = True
    is_split[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True

    split_offsets = np.flatnonzero(is_split)
    return split_at_char_offsets(texts, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )
