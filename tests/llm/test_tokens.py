"""Tests for token counting and byte-level BPE against the reference libraries, SentencePiece and tiktoken."""

import base64

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    create_docs_with_invalid_ids,
)
from tests.support import frame
from wristwise.llm.byte_bpe import ByteVocabulary, decode_tokens, encode_texts
from wristwise.llm.merging import MergeRules, vocabulary_path
from wristwise.llm.queries import BYTE_RANKS_FILE, PIECE_MODEL_FILE
from wristwise.llm.splitting import SPLIT_PATTERN, split_texts
from wristwise.llm.token_counts import (
    PieceVocabulary,
    count_tokens,
    load_piece_vocabulary,
)

FRAGMENTS = [
    *"'' \n\r\t\xa0\x1c\x85sdtmlrev7²-.é中😀▁",
    "  ",
    "'ll",
    "the",
    "<s>",
    "<0x0A>",
    "<|endoftext|>",
]
edge_case_text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
text_list_strategy = st.lists(
    edge_case_text_strategy | st.text(max_size=20), min_size=1, max_size=6
)
hypothesis_settings = settings(max_examples=150, deadline=None, database=None)

LONG_PRETOKEN_TEXTS = [
    "a" * 70_001,
    " " * 3_000 + "x",
    "".join(generate_prose(4_000, 1, "de").replace(".", "").split()),
    "=" * 257,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *LONG_PRETOKEN_TEXTS,
    generate_prose(400_000, 2, "de"),
    generate_prose(300, 3),
]


@pytest.fixture(scope="module")
def pieces():
    path = vocabulary_path(PIECE_MODEL_FILE)
    return load_piece_vocabulary(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def byte_level():
    with open(vocabulary_path(BYTE_RANKS_FILE), "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteVocabulary.load(vocabulary_path(BYTE_RANKS_FILE)), reference_tokenizer


@pytest.mark.parametrize("n", [3, 255, 257, 1001])
def test_matrix_and_heap_merges_break_ties_by_leftmost_pair(n):
    rules = MergeRules({"a": 0, "aa": 1}, {"aa": 0})
    symbols, offsets = rules.merge(np.zeros(n + 1, int), np.array([0, n, n, n + 1]))
    assert symbols.tolist() == [1] * (n // 2) + [0, 0]
    assert np.diff(offsets).tolist() == [n // 2 + 1, 0, 1]


def test_vocabulary_piece_unreachable_by_merges_skips_fast_path():
    vocabulary = PieceVocabulary(
        {"bc": -1, "ab": -2, "cd": -3, "abcd": -4} | dict.fromkeys("▁abcd", -9)
    )
    counts = vocabulary.count(pa.array(["abcd", "ab", "ü"]))
    assert counts["n_tokens"].tolist() == [4, 2, 3]
    assert counts["n_whole_tokens"].tolist() == [1, 2, 1]


@hypothesis_settings
@given(text_list_strategy)
def test_token_counts_match_sentencepiece(pieces, texts):
    vocabulary, reference_tokenizer = pieces
    assert vocabulary.count(pa.array(texts))["n_tokens"].tolist() == [
        len(reference_tokenizer.encode(text)) for text in texts
    ]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_pretokenization_matches_split_regex(byte_level, texts):
    pretokens, offsets = split_texts(pa.array(texts), byte_level[0].kinds)
    pretokens_by_text = pa.LargeListArray.from_arrays(
        offsets, pretokens.cast(pa.large_string())
    )
    assert pretokens_by_text.to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@hypothesis_settings
@given(text_list_strategy)
def test_token_ids_match_tiktoken(byte_level, texts):
    vocabulary, reference_tokenizer = byte_level
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(reference_tokenizer.encode_ordinary, texts)
    )


def test_counts_tokens_in_full_documents(spark, pieces):
    vocabulary, reference_tokenizer = pieces
    rows = collect_by_id(count_tokens(documents(spark, TEXTS), vocabulary)).values()
    expected = [
        (len((text or "").encode()), len(reference_tokenizer.encode(text or "")))
        for text in TEXTS
    ]
    assert [(row["n_bytes"], row["n_tokens"]) for row in rows] == expected
    assert all(
        row["n_whole_tokens"] <= row["n_pre_tokens"] <= row["n_tokens"] for row in rows
    )


def test_encode_decode_round_trips_full_documents(spark, byte_level):
    vocabulary, reference_tokenizer = byte_level
    encoded_df = encode_texts(documents(spark, TEXTS), vocabulary)
    assert [row["token_ids"] for row in collect_by_id(encoded_df).values()] == [
        reference_tokenizer.encode_ordinary(t or "") for t in TEXTS
    ]
    decoded_rows = collect_by_id(decode_tokens(encoded_df, vocabulary)).values()
    assert [row["decoded"] for row in decoded_rows] == [
        (text or "").encode() for text in TEXTS
    ]


def test_decode_handles_partial_utf8_and_null_input_and_rejects_unknown_ids(
    spark, byte_level
):
    vocabulary, reference_tokenizer = byte_level
    token_ids_df = frame(
        spark,
        [(1, [reference_tokenizer.encode_single_token(b"\xc3")]), (2, None)],
        "doc_id long, token_ids array<int>",
    )
    assert [
        row["decoded"]
        for row in collect_by_id(decode_tokens(token_ids_df, vocabulary)).values()
    ] == [b"\xc3", b""]
    for unknown_id in (-1, 50_256, None):
        with pytest.raises(ValueError, match="no token"):
            vocabulary.decode(pa.array([[5, unknown_id]]))


def test_returns_one_row_per_input_row_and_handles_empty_input(
    spark, pieces, byte_level
):
    for operator, vocabulary in (
        (count_tokens, pieces[0]),
        (encode_texts, byte_level[0]),
    ):
        doc_ids = [
            row.doc_id
            for row in operator(
                create_docs_with_invalid_ids(spark, "Hello"), vocabulary
            ).collect()
        ]
        assert sorted(doc_ids, key=str) == [1, 1, 2, 2, None]
        assert collect_by_id(operator(documents(spark, []), vocabulary)) == {}
