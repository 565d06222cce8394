"""Tests for token files: bit/byte plane compression, the cached encoder and write/read round trips."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    create_documents_df,
    create_docs_with_invalid_ids,
)
from tests.support import override_limits
from wristwise.llm import token_files
from wristwise.llm.cached_encoder import CachedEncoder
from wristwise.llm.merging import vocabulary_path
from wristwise.llm.planes import BIT_PLANES, BYTE_PLANES, compress_planes, expand_planes
from wristwise.llm.token_files import (
    ChunkLayout,
    TokenFiles,
    append_token_files,
    write_token_files,
)

END_ID = 50_256

# Fragments that exercise the pre-tokenizer regex and special-token handling, combined in arbitrary order.
FRAGMENTS = "a|Z|s|ll|é|日|7|.|'|'re|<|>| |  |\n|\t|\x00|\x1c|\x85|\xa0|\u2003|\u3000|😀|endoftext".split(
    "|"
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "|", "<|endoftext|>"]), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    """Return an encoder whose cache is small enough to fill up halfway through the examples."""
    return CachedEncoder(
        Path(vocabulary_path(request.param)).read_text(), cache_bytes=4_000
    )


def encode_documents(rows: list[tuple], tokenizer_file: str) -> dict[int, list[int]]:
    encode = Tokenizer.from_file(tokenizer_file).encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, END_ID]
        for doc_id, text in sorted(rows)
    }


@pytest.mark.parametrize("plane_bits", [BIT_PLANES, BYTE_PLANES])
@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 32).flatmap(
        lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=40)
    )
)
def test_planes_round_trip_ids_of_any_bit_width(plane_bits, ids):
    frames = compress_planes(np.array(ids, np.uint32), plane_bits, 3)
    assert len(frames) == -(-max(ids, default=0).bit_length() // plane_bits)
    assert expand_planes(frames, len(ids), plane_bits).tolist() == ids


def test_planes_store_one_bit_or_byte_per_id_and_detect_corruption():
    ids = np.array([1, 2, 3, 0x0104], np.uint32)
    bit_frames, byte_frames = (
        compress_planes(ids, plane_bits, 3) for plane_bits in (BIT_PLANES, BYTE_PLANES)
    )
    assert [zstandard.decompress(frame)[0] for frame in bit_frames] == [
        0b0101,
        0b0110,
        0b1000,
        0,
        0,
        0,
        0,
        0,
        0b1000,
    ]
    assert list(map(zstandard.decompress, byte_frames)) == [b"\1\2\3\4", b"\0\0\0\1"]
    with pytest.raises(zstandard.ZstdError):
        expand_planes(
            [byte_frames[0].replace(b"\1\2\3\4", b"\1\2\3\5"), byte_frames[1]],
            4,
            BYTE_PLANES,
        )


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_cached_encoder_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    ("layout", "broadcast_rows"),
    [
        (ChunkLayout(), 1_000),
        (ChunkLayout(500, BIT_PLANES, shard_bytes=2**16), 1),
        (ChunkLayout(64), 1_000),
    ],
)
def test_documents_round_trip_with_stream_offsets(
    spark, tmp_path, tokenizer_file, layout, broadcast_rows
):
    texts = [
        *(generate_prose(30 * n, n) for n in range(40)),
        generate_prose(60_000, 1),
        "a <|endoftext|> b",
        "=" * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(
        zip(
            (np.random.default_rng(1).permutation(len(texts)) * 2**33 - 5).tolist(),
            texts,
        )
    )
    with override_limits(spark, broadcast_rows=broadcast_rows):
        files = write_token_files(
            create_documents_df(spark, rows),
            str(tmp_path),
            tokenizer_file,
            END_ID,
            layout,
        )
        actual = collect_by_id(files.documents())
    expected, start = {}, 0
    for doc_id, ids in encode_documents(rows, tokenizer_file).items():
        expected[doc_id] = {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids": np.uint32(ids).tobytes(),
        }
        start += len(ids)
    assert actual == expected


def test_index_supports_sequential_pyarrow_reads_and_range_queries(
    spark, tmp_path, tokenizer_file
):
    rows = [(100 - n, generate_prose(200, n)) for n in range(30)]
    layout = ChunkLayout(chunk_ids=700, shard_bytes=10_000)
    files = write_token_files(
        create_documents_df(spark, rows), str(tmp_path), tokenizer_file, END_ID, layout
    )
    index = pq.read_table(tmp_path / "index").sort_by("start").to_pylist()
    stream = []
    for entry, next_entry in zip(index, [*index[1:], {"file": None}]):
        offset_filter = [("offset", "=", entry["offset"])]
        (chunk,) = pq.read_table(
            tmp_path / "chunks" / entry["file"], filters=offset_filter
        ).to_pylist()
        assert entry["start"] == len(stream)
        assert entry["n_ids"] == 700 or entry["file"] != next_entry["file"]
        stream += expand_planes(
            chunk["planes"], chunk["n_ids"], chunk["plane_bits"]
        ).tolist()
    assert stream == sum(encode_documents(rows, tokenizer_file).values(), [])
    assert len({entry["file"] for entry in index}) > 2
    assert sum(entry["stored_bytes"] for entry in index) < 2 * len(stream)
    for start, end in [
        (0, 1),
        (650, 2_900),
        (len(stream) - 3, len(stream) + 9),
        (10**9, 10**9 + 1),
    ]:
        parts = sorted(files.between(start, end).collect())
        assert (
            np.frombuffer(b"".join(part.ids for part in parts), "<u4").tolist()
            == stream[start:end]
        )


def test_reports_corrupt_and_missing_chunks_and_reads_unaffected_documents(
    spark, tmp_path, tokenizer_file
):
    docs_df = documents(spark, [generate_prose(200, n) for n in range(40)])
    layout = ChunkLayout(500, shard_bytes=10_000)
    files = write_token_files(
        docs_df, str(tmp_path / "sound"), tokenizer_file, END_ID, layout
    )
    all_docs = collect_by_id(files.documents())
    index = files.index().orderBy("start").collect()
    assert files.faults().isEmpty()

    # Simulate a corrupt copy: flip a bit in the first chunk, truncate one file and omit another.
    first_file, *intact_files, truncated_file, omitted_file = dict.fromkeys(
        entry.file for entry in index
    )
    file_bytes = {
        name: (tmp_path / "sound/chunks" / name).read_bytes()
        for name in (first_file, *intact_files, truncated_file)
    }
    plane = pq.read_table(tmp_path / "sound/chunks" / first_file)["planes"][0][
        0
    ].as_py()
    file_bytes[first_file] = file_bytes[first_file].replace(
        plane, plane[:-9] + bytes([plane[-9] ^ 1]) + plane[-8:]
    )
    file_bytes[truncated_file] = file_bytes[truncated_file][:-100]
    corrupt_copy = TokenFiles(spark, str(tmp_path / "copy"))
    files.index().write.parquet(f"{corrupt_copy.folder}/index")
    (tmp_path / "copy/chunks").mkdir()
    for name, data in file_bytes.items():
        (tmp_path / "copy/chunks" / name).write_bytes(data)

    missing_chunks = {
        entry.start: "missing"
        for entry in index
        if entry.file in (truncated_file, omitted_file)
    }
    assert {row.start: row.fault for row in corrupt_copy.faults().collect()} == {
        0: "damaged"
    } | missing_chunks
    (tmp_path / "copy/chunks" / truncated_file).write_bytes(
        (tmp_path / "sound/chunks" / truncated_file).read_bytes()
    )
    readable_ids = range(
        index[0].last_doc_id + 1,
        min(entry.first_doc_id for entry in index if entry.file == omitted_file),
    )
    assert collect_by_id(
        corrupt_copy.documents_between(readable_ids[0], readable_ids[-1])
    ) == {i: all_docs[i] for i in readable_ids}
    assert collect_by_id(corrupt_copy.documents_between(7, 7)) == {7: all_docs[7]}
    assert collect_by_id(corrupt_copy.documents_between(1_000, 2_000)) == {}


def test_append_after_interrupted_write_matches_single_write(
    spark, tmp_path, tokenizer_file, monkeypatch
):
    rows = [
        (2 * n - 9, text)
        for n, text in enumerate(
            [*(generate_prose(80, n) for n in range(20)), None, ""]
        )
    ]

    def append_rows(batch, layout=ChunkLayout(300, shard_bytes=4_000), end_id=END_ID):
        return append_token_files(
            create_documents_df(spark, batch),
            str(tmp_path),
            tokenizer_file,
            end_id,
            layout,
        )

    def raise_os_error(*_):
        raise OSError("stopped on purpose")

    append_rows(rows[:8])
    snapshot_before = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(token_files, "_index", raise_os_error)
        append_rows([*rows[5:15], (10, "Never indexed")])
    files = append_rows(rows, ChunkLayout(128, BIT_PLANES))
    snapshot_after = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    append_rows(rows[10:])
    assert snapshot_before.items() < snapshot_after.items() and set(
        tmp_path.rglob("*.parquet")
    ) == set(snapshot_after)

    expected = encode_documents(rows, tokenizer_file)
    actual = sorted(files.documents().collect())
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == list(expected.items())
    assert [row.start for row in actual] == np.cumsum(
        [0, *map(len, expected.values())]
    )[:-1].tolist()
    stream = b"".join(part.ids for part in sorted(files.between(0, 10**9).collect()))
    assert stream == b"".join(row.ids for row in actual)
    with pytest.raises(ValueError, match="Document 10 is new"):
        append_rows([(10, "Never indexed"), (99, "In order")])
    with pytest.raises(ValueError, match="another tokenizer or end id"):
        append_rows([(99, "In order")], end_id=0)


def test_write_deduplicates_rows_and_refuses_to_overwrite(
    spark, tmp_path, tokenizer_file
):
    docs_df = create_docs_with_invalid_ids(spark, "Hello world")
    actual = collect_by_id(
        write_token_files(docs_df, str(tmp_path), tokenizer_file, 0).documents()
    )
    assert [
        (row["doc_id"], row["start"], row["n_tokens"]) for row in actual.values()
    ] == [(1, 0, 3), (2, 3, 3)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), tokenizer_file, 0)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_text_writes_only_end_ids(spark, tmp_path, tokenizer_file, texts):
    actual = collect_by_id(
        write_token_files(
            documents(spark, texts), str(tmp_path), tokenizer_file, 0
        ).documents()
    )
    assert [(row["start"], row["ids"]) for row in actual.values()] == [
        (i, bytes(4)) for i in range(len(texts))
    ]
