"""Count tokens for a SentencePiece BPE model, with a fast path for pre-tokens that encode to a single token.

Two properties are derived from the vocabulary before any text is read:

- A merge cannot span two characters that are never adjacent in any piece. Splitting there yields pre-tokens
  that can be encoded independently.
- Running the merges on a vocabulary string shows whether it encodes to that single token. Vocabulary
  membership is not enough, because an earlier merge may produce a different segmentation.

A pre-token that matches a verified string counts as one token. The rest are deduplicated and then merged.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor

from wristwise.llm.batches import (
    Columns,
    pack_binary_segments,
    to_code_points,
    apply_arrow_udf,
    segment_sums,
    unpack_binary_segments,
)
from wristwise.llm.documents import ID, TEXT, valid_utf8_text
from wristwise.llm.merging import MergeRules, PairIndex

SPACE_MARKER = "▁"

# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)

# Has repeated spaces, mixed case and compatibility forms, so any normalisation beyond escaping spaces changes it.
NORMALISATION_PROBE = "  Two  ﬁne\tＷords\n"


class PieceVocabulary:
    """Scored pieces of a model that escapes spaces, adds a dummy prefix space, and uses byte fallback."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        # Symbols 0 to 3 are reserved for unknown characters of one to four UTF-8 bytes.
        symbols = sorted({*scores, *"".join(scores)})
        symbol_ids = {
            symbol: symbol_id for symbol_id, symbol in enumerate(symbols, start=4)
        }
        self.costs = np.array(
            [
                1,
                2,
                3,
                4,
                *(
                    1 if symbol in scores else len(symbol.encode())
                    for symbol in symbols
                ),
            ]
        )
        self.symbol_of = np.searchsorted(
            UTF8_LENGTH_BOUNDARIES, np.arange(sys.maxunicode + 1), "right"
        )
        self.symbol_of = self.symbol_of.astype(np.min_scalar_type(len(self.costs)))
        for character in set("".join(scores)):
            self.symbol_of[ord(character)] = symbol_ids[character]

        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self.rules = MergeRules(
            symbol_ids, {piece: rank_by_score[score] for piece, score in scores.items()}
        )
        self.neighbours = PairIndex(
            sorted(
                {
                    (symbol_ids[a], symbol_ids[b])
                    for p in scores
                    for a, b in zip(p, p[1:])
                }
            )
        )

        code_points, offsets = to_code_points(pa.array(list(scores)))
        piece_symbols = self.symbol_of[code_points]
        self.whole_tokens = pack_binary_segments(piece_symbols, offsets).filter(
            self._merged_counts(piece_symbols, offsets) == 1
        )

    def count(self, texts: pa.Array) -> Columns:
        """Count the tokens, pre-tokens and fast-path pre-tokens in each text."""
        escaped_texts = [
            text and f" {text}".replace(" ", SPACE_MARKER) for text in texts.to_pylist()
        ]
        code_points, text_offsets = to_code_points(
            pa.array(escaped_texts, pa.large_string())
        )
        symbols = self.symbol_of[code_points]
        is_split = np.zeros(len(symbols) + 1, bool)
        is_split[1:-1] = (
            self.neighbours.find(symbols[:-1], symbols[1:]) == self.neighbours.missing
        )
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)

        pre_tokens = pack_binary_segments(symbols, split_offsets).dictionary_encode()
        is_whole = pc.is_in(pre_tokens.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(is_whole), np.int64)
        counts[~is_whole] = self._merged_counts(
            *unpack_binary_segments(
                pre_tokens.dictionary.filter(~is_whole), symbols.dtype
            )
        )

        pre_token_ids = pre_tokens.indices.to_numpy()
        offsets = np.searchsorted(split_offsets, text_offsets)
        return {
            "n_tokens": segment_sums(counts[pre_token_ids], offsets),
            "n_pre_tokens": np.diff(offsets),
            "n_whole_tokens": segment_sums(is_whole[pre_token_ids], offsets),
        }

    def _merged_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        merged, offsets = self.rules.merge(symbols, offsets)
        return segment_sums(self.costs[merged], offsets)


def load_piece_vocabulary(path: str) -> PieceVocabulary:
    """Load a ``.model`` file, raising ``ValueError`` if token counts for the model would not be exact."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    if model.normalize(NORMALISATION_PROBE) != f" {NORMALISATION_PROBE}".replace(
        " ", SPACE_MARKER
    ):
        raise ValueError(f"{path} normalises texts beyond marking their spaces.")
    if sum(map(model.is_byte, ids)) != 256:
        raise ValueError(f"{path} has no byte fallback.")
    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    vocabulary = PieceVocabulary(scores)
    expected = [len(tokens) for tokens in model.encode(list(scores), num_threads=1)]
    if vocabulary.count(pa.array(list(scores)))["n_tokens"].tolist() != expected:
        raise ValueError(f"{path} does not encode its own pieces by merging pairs.")
    return vocabulary


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_pre_tokens`` and ``n_whole_tokens`` for each input row.

    No BOS or EOS token is added, strings like ``<s>`` are treated as plain text, and a null or empty text has no
    tokens. When pairs have equal scores, the leftmost is merged first. Does not shuffle.
    """
    schema = "n_tokens long, n_pre_tokens long, n_whole_tokens long"
    counts = apply_arrow_udf(
        lambda batch: vocabulary.count(batch[TEXT]), schema, valid_utf8_text()
    )
    n_bytes = coalesce(octet_length(TEXT), lit(0)).cast("long")
    return docs.select(ID, n_bytes.alias("n_bytes"), counts.alias("counts")).select(
        ID, "n_bytes", "counts.*"
    )
