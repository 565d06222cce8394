"""End-to-end tests for the corpus pipeline, from documents to token IDs. All PII and low-quality text is synthetic."""

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_prose,
    create_documents_df,
)
from tests.support import CODEGEN_CONF, frame, settings
from wristwise.llm.byte_bpe import ByteVocabulary
from wristwise.llm.merging import vocabulary_path
from wristwise.llm.queries import BYTE_RANKS_FILE
from wristwise.session import stage

BENCHMARK_ITEM = generate_prose(30, 900)
CLEAN_TEXTS = [
    *(generate_prose(120, seed) for seed in range(12)),
    generate_prose(100_000, 12),
]
JUNK, COPY, LEAK, PRIVATE = 100, 101, 102, 103
ROWS = [
    *enumerate(CLEAN_TEXTS),
    (JUNK, generate_prose(120, 20).replace(" ", "$$$ ")),
    (COPY, CLEAN_TEXTS[3].lower()),
    (LEAK, f"{generate_prose(120, 21)} {BENCHMARK_ITEM}"),
    (PRIVATE, f"{generate_prose(120, 22)} someone@example.org"),
    *enumerate(EDGE_CASE_TEXTS, 200),
    (0, CLEAN_TEXTS[0]),
    (None, generate_prose(120, 23)),
]


@pytest.fixture
def source(spark, tmp_path):
    frame(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with settings(spark, CODEGEN_CONF):
        yield str(tmp_path)


def create_corpus_df(spark, rows):
    extra_columns = {
        "lang": when(col("doc_id") != 1, "en"),
        "n_chars": length("text").cast("long"),
    }
    return create_documents_df(spark, rows).withColumns(extra_columns)


def test_each_stage_handles_its_target_rows_and_preserves_schema(spark, source):
    docs_df = create_corpus_df(spark, ROWS)
    stage_dfs = []
    input_dtypes = docs_df.dtypes
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(stage_fn(spark, docs_df, source))
        stage_dfs.append(docs_df)
    clean_ids = list(range(len(CLEAN_TEXTS)))
    assert [row.doc_id for row in stage_dfs[0].orderBy("doc_id").collect()] == [
        None,
        0,
        *clean_ids,
        COPY,
        LEAK,
        PRIVATE,
    ]
    assert list(collect_by_id(stage_dfs[1])) == [*clean_ids, LEAK, PRIVATE]
    assert list(collect_by_id(stage_dfs[2])) == [*clean_ids, PRIVATE]

    texts = [*CLEAN_TEXTS, f"{generate_prose(120, 22)} [EMAIL]"]
    encoded_rows = collect_by_id(stage_dfs[4]).values()
    assert [
        (row["text"], row["n_chars"]) for row in collect_by_id(stage_dfs[3]).values()
    ] == [(t, len(t)) for t in texts]
    assert [row["decoded_sha256"] for row in encoded_rows] == [
        hashlib.sha256(t.encode()).hexdigest() for t in texts
    ]
    decoded = ByteVocabulary.load(vocabulary_path(BYTE_RANKS_FILE)).decode(
        pa.array(row["token_ids"] for row in encoded_rows)
    )
    assert decoded.to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "name", ["near_dedup", "decontamination", "personal_data", "tokenization"]
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, source, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, CLEAN_TEXTS[0]),
        (20, CLEAN_TEXTS[0]),
        (21, None),
        (21, CLEAN_TEXTS[1]),
        (None, CLEAN_TEXTS[2]),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_corpus_df(spark, rows), source
    )
    if name == "tokenization":
        expected_digests = Counter(
            (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text in rows
        )
        assert (
            Counter(map(tuple, result_df.select("doc_id", "decoded_sha256").collect()))
            == expected_digests
        )
        return
    # Texts without words share a fingerprint, so near-deduplication keeps only the first one.
    dropped_ids = {None, 1, 2} if name == "near_dedup" else {None}
    assert {i: row["text"] for i, row in collect_by_id(result_df).items()} == {
        i: text for i, text in rows if i not in dropped_ids
    }
    assert result_df.dtypes == create_corpus_df(spark, rows).dtypes


def test_pipeline_handles_empty_corpus(spark, source):
    create_corpus_df(spark, []).write.parquet(f"{source}/documents.parquet")
    result_df = corpus_pipeline.run(spark, source)
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"],
        0,
    )
