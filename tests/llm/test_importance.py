"""Tests for importance resampling towards a target corpus."""

import math

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    create_docs_with_invalid_ids,
)
from tests.support import frame, override_limits
from wristwise.llm.importance import (
    HashedNgrams,
    count_features,
    compute_importance_weights,
    resample,
)

FOOTER = "Made-up footer: ALL rights reserved"
MULTILINE_TEXTS = [
    "a\nb\nc\nd\ne",
    "one two\n\n--\n😀É three\nfour\r\nfive six, seven eight nine\n",
    "\nx\n",
    "x\nx\nx",
]


def build_corpus() -> list[str | None]:
    """Build a corpus with few distinct lines, using duplicate pages and a footer shared by every page."""
    pages = [
        f"{generate_prose(15 + 3 * (n % 30), n % 30, 'de' if n % 3 else 'en')}\n{FOOTER}"
        for n in range(70)
    ]
    return [*pages, generate_prose(30_000, 5), *MULTILINE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(("max_words", "n_buckets"), [(1, 10_000), (2, 997), (4, 50)])
def test_weights_scores_and_ranks_match_brute_force_on_full_texts(
    spark, max_words, n_buckets
):
    texts = build_corpus()
    target = [generate_prose(300, 90), generate_prose(300, 90), None, *MULTILINE_TEXTS]
    with override_limits(spark, block_rows=20):
        features = HashedNgrams(max_words, n_buckets)
        weighted_df = compute_importance_weights(
            documents(spark, texts), documents(spark, target), features
        )
        rows = collect_by_id(
            resample(weighted_df, percent=30, seed=2024, min_words=20).drop("n_words")
        )
    assert rows == brute_force.importance_sample(
        dict(enumerate(texts)), target, max_words, n_buckets, 30, 20
    )


def test_batched_counts_and_weights_match_full_corpus_sample(spark, tmp_path):
    texts = build_corpus()
    target = [generate_prose(300, 90)]
    features = HashedNgrams(2, 997)
    docs = documents(spark, texts)
    batches = docs.where("doc_id < 25"), docs.where("doc_id >= 25")
    for batch in batches:
        count_features(batch, features).write.mode("append").parquet(str(tmp_path))
    counts_df = spark.read.parquet(str(tmp_path))
    first_df, second_df = (
        compute_importance_weights(batch, documents(spark, target), features, counts_df)
        for batch in batches
    )
    rows = collect_by_id(
        resample(first_df.union(second_df), percent=30, seed=2024, min_words=20).drop(
            "n_words"
        )
    )
    assert rows == brute_force.importance_sample(
        dict(enumerate(texts)), target, 2, 997, 30, 20
    )
    with pytest.raises(ValueError, match="other features"):
        compute_importance_weights(docs, docs, HashedNgrams(1, 997), counts_df)


def test_unseen_word_gets_smoothed_log_ratio(spark):
    features = HashedNgrams(1, 100)
    counts_df = count_features(documents(spark, ["old " * 50]), features)
    rows = collect_by_id(
        compute_importance_weights(
            documents(spark, ["new"]), documents(spark, ["old"]), features, counts_df
        )
    )
    assert rows[0]["weight"] == math.floor(1000 * math.log(150 / 101))


def test_duplicate_lines_are_hashed_once(spark):
    lines_df = HashedNgrams().of_lines(
        documents(spark, [f"{FOOTER}\nOwn line {n}\n{FOOTER}" for n in range(5)])
    )
    actual = sorted(
        (row.occurrences, row.n_words, len(row.buckets)) for row in lines_df.collect()
    )
    assert actual == [(1, 3, 5)] * 5 + [(10, 6, 11)]


def test_sample_favours_target_language(spark):
    docs = documents(
        spark, [generate_prose(60, n, "de" if n % 2 else "en") for n in range(400)]
    )
    weighted_df = compute_importance_weights(
        docs, documents(spark, [generate_prose(20_000, 999)]), HashedNgrams(1)
    )
    sampled_ids = [
        row.doc_id
        for row in resample(weighted_df, percent=10, seed=1)
        .where("rank IS NOT NULL")
        .collect()
    ]
    assert len(sampled_ids) == 40
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) >= 34


def test_score_ties_are_broken_by_smallest_id(spark):
    schema = "doc_id long, n_words long, n_features long, weight long"
    noise = collect_by_id(
        resample(frame(spark, [(i, 20, 20, 0) for i in range(9)], schema), 0, seed=7)
    )
    tied_df = frame(
        spark,
        [(i, 19 + (i > 0), 20, -row["score"]) for i, row in noise.items()],
        schema,
    )
    rows = collect_by_id(resample(tied_df, percent=49, seed=7, min_words=20))
    assert [row["rank"] for row in rows.values()] == [None, 1, 2, 3] + [None] * 5


def test_weights_are_defined_for_invalid_ids_and_empty_tables(spark):
    empty_df = documents(spark, [])
    features = HashedNgrams(1, 100)
    docs = create_docs_with_invalid_ids(spark, "word word").withColumn(
        "doc_id", col("doc_id").cast("string")
    )
    rows = collect_by_id(compute_importance_weights(docs, empty_df, features))
    weight = math.floor(1000 * math.log(104 / (5 * 100)))
    assert {i: (row["n_features"], row["weight"]) for i, row in rows.items()} == {
        "1": (2, weight),
        "2": (2, weight),
    }
    assert (
        collect_by_id(
            resample(compute_importance_weights(empty_df, docs), percent=10, seed=1)
        )
        == {}
    )
