"""Byte-level BPE encoding and decoding, using a vocabulary file of ranked byte strings.

No shuffle is needed. Each task pre-tokenizes its texts into pieces, merges each distinct piece once per slice
using padded matrices, and gathers the ids. The vocabulary is serialised with the tasks, and its size is
independent of the corpus.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from wristwise.llm.batches import (
    SLICE_BYTES,
    Columns,
    pack_binary_segments,
    map_slices,
    unpack_binary_segments,
    slice_batch,
)
from wristwise.llm.documents import ID, TEXT, valid_utf8_text
from wristwise.llm.merging import MergeRules
from wristwise.llm.splitting import build_char_class_table, split_texts

TOKEN_IDS = "token_ids"


class ByteVocabulary:
    """A vocabulary in which each byte string's rank is both its token id and merge priority. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.kinds = build_char_class_table()
        self.rules = MergeRules(ranks, ranks)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        data, offsets = unpack_binary_segments(self.tokens.drop_null())
        if len(self.rules.merge(self.byte_ids[data], offsets)[0]) != len(ranks):
            raise ValueError(
                "Some tokens cannot be reached by merging their own bytes."
            )

    @classmethod
    def load(cls, path: str) -> ByteVocabulary:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces, text_offsets = split_texts(texts, self.kinds)
        dict_array = pieces.dictionary_encode()
        data, offsets = unpack_binary_segments(dict_array.dictionary)
        ids, offsets = self.rules.merge(self.byte_ids[data], offsets)
        ids_by_piece = pa.LargeListArray.from_arrays(offsets, ids).take(
            dict_array.indices
        )
        return pa.LargeListArray.from_arrays(
            ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        if tokens.null_count:
            raise ValueError(
                f"The vocabulary has no token with id {ids.filter(tokens.is_null())[0]}."
            )
        data, offsets = unpack_binary_segments(tokens)
        list_offsets = id_lists.offsets.to_numpy()
        return pack_binary_segments(data, offsets[list_offsets - list_offsets[0]])


def encode_texts(
    docs: DataFrame, vocabulary: ByteVocabulary, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``token_ids`` for each input row. Null or empty text yields no tokens.

    Among pairs of equal rank, the leftmost is merged first. With ``round_trip``, the ids are decoded in the
    same pass into a ``decoded`` column, so callers can verify that the encoding is lossless.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = vocabulary.encode(batch[TEXT])
        return {ID: batch[ID], TOKEN_IDS: ids} | (
            {"decoded": vocabulary.decode(ids)} if round_trip else {}
        )

    schema_ddl = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return map_slices(docs.select(ID, valid_utf8_text()), encode_batch, schema_ddl)


def decode_tokens(encoded_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of ``token_ids`` for each input row.

    The output is binary because a token sequence may end in the middle of a character. A null list decodes to
    empty bytes; a null or unknown id raises an error.
    """
    return map_slices(
        encoded_df.select(ID, coalesce(TOKEN_IDS, array()).alias(TOKEN_IDS)),
        lambda chunk: {ID: chunk[ID], "decoded": vocabulary.decode(chunk[TOKEN_IDS])},
        "doc_id long, decoded binary",
        lambda batch: slice_batch(
            batch, pc.list_value_length(batch[TOKEN_IDS]).to_numpy(), SLICE_BYTES // 4
        ),
    )
