"""A caching wrapper around the ``tokenizers`` library that encodes each distinct word only once.

A byte-level tokenizer never merges across matches of its pre-tokenization pattern. Texts are therefore split only
where that pattern is guaranteed to split too, and the ids of the pieces are concatenated. This also keeps the
library's working memory, which is a large multiple of its input size, independent of text length.
"""

from __future__ import annotations

import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from wristwise.llm.batches import (
    pack_binary_segments,
    lengths_to_offsets,
    unpack_binary_segments,
)

CACHE_BYTES, ENTRY_OVERHEAD = 2**27, 128
WORD_BATCH_SIZE = 256

# UTF-8 lead bytes of the non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class CachedEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)`` for a JSON ``definition``.

    Pieces are cached until the cache reaches ``cache_bytes``. If the tokenizer is not plain byte-level BPE, each
    text is treated as a single piece.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self.tokenizer, self.token_bytes = _load_tokenizer(definition)
        self.is_letter, self.ends_word, self.starts_word = _build_byte_class_tables(
            self.tokenizer
        )
        self.known: dict[bytes, bytes] = {}
        self.room = cache_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with the offsets that delimit each text."""
        data, text_offsets = unpack_binary_segments(texts)
        split_offsets = self._cuts(data, text_offsets)
        pieces = pc.dictionary_encode(pack_binary_segments(data, split_offsets))
        ids, offsets = unpack_binary_segments(
            self._ids_of(_to_bytes_list(pieces.dictionary)).take(pieces.indices),
            np.uint32,
        )
        return ids, offsets[np.searchsorted(split_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: between a letter and a non-letter, before a word's leading space, and between texts."""
        raw_bytes = data.tobytes()
        tables = (self.is_letter, self.ends_word, self.starts_word)
        is_letter, ends_word, starts_word = (
            np.frombuffer(raw_bytes.translate(table), bool) for table in tables
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ends_word[1:]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & starts_word[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, distinct_pieces: list[bytes]) -> pa.Array:
        piece_ids = list(map(self.known.get, distinct_pieces))
        miss_indices = [i for i, ids in enumerate(piece_ids) if ids is None]
        new_entries = self._ask([distinct_pieces[i] for i in miss_indices])
        for i in miss_indices:
            piece_ids[i] = new_entries[distinct_pieces[i]]
        if self.room > 0:
            self.known |= new_entries
            self.room -= sum(
                map(len, chain(new_entries, new_entries.values()))
            ) + ENTRY_OVERHEAD * len(new_entries)
        return pa.array(piece_ids, pa.large_binary())

    def _ask(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Encode uncached pieces with the tokenizer.

        The overhead of a call is comparable to encoding one word, so space-prefixed words are concatenated into
        batches, which the pre-tokenizer splits again.
        """
        words, other_pieces = [], []
        for piece in pieces:
            (
                words
                if len(piece) > 1
                and piece[0] == ord(" ")
                and self.starts_word[piece[1]]
                else other_pieces
            ).append(piece)
        word_batches = (
            b"".join(words[start : start + WORD_BATCH_SIZE])
            for start in range(0, len(words), WORD_BATCH_SIZE)
        )
        ids = np.frombuffer(b"".join(map(self._encode_whole, word_batches)), np.uint32)
        word_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]),
            lengths_to_offsets(np.fromiter(map(len, words), np.int64)),
        )
        piece_ids = chain(
            _to_bytes_list(pack_binary_segments(ids, word_offsets)),
            map(self._encode_whole, other_pieces),
        )
        return dict(zip(words + other_pieces, piece_ids))

    def _encode_whole(self, text: bytes) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32).tobytes()


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """Return the tokenizer and the byte length of each token by id. Lengths are valid only for byte-level tokenizers."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    lengths = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_bytes = np.zeros(max(lengths) + 1, np.int64)
    token_bytes[list(lengths)] = list(lengths.values())
    return tokenizer, token_bytes


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits unmodified text with the standard pattern and its tokens preserve every byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and isinstance(model, BPE)
        and pre_tokenizer.use_regex
        and tokenizer.normalizer is None
        and not (
            pre_tokenizer.add_prefix_space
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(symbol) is not None for symbol in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added_tokens
        )
    )


def _build_byte_class_tables(tokenizer: Tokenizer) -> list[bytes]:
    """Build three lookup tables marking the bytes guaranteed to be letters, non-letters and non-whitespace.

    Added tokens must stay intact, so their bytes never trigger a split. If the tokenizer is not plain byte-level
    BPE, no byte triggers one.
    """
    tables = is_letter, ends_word, starts_word = np.zeros((3, 256), bool)
    if _is_plain_byte_level(tokenizer):
        is_letter[list(string.ascii_letters.encode())] = True
        ends_word[:128], starts_word[ord(" ") + 1 :] = ~is_letter[:128], True
        starts_word[list(MULTIBYTE_SPACE_LEAD_BYTES)] = False
        for token in tokenizer.get_added_tokens_decoder().values():
            ends_word[list(token.content.encode())] = starts_word[
                token.content.encode()[0]
            ] = False
    return [table.tobytes() for table in tables]
