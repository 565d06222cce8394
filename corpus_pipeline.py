"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, sanitise and encode.

Each stage reads the output of the previous one. Its result is materialised as Parquet in the session's shared
directory, so losing an executor never recomputes more than part of one stage. Edge cases are handled as documented
by the operators in ``wristwise.llm``: the first stage drops null and empty texts, the second handles rows with a
null or duplicate id, and extra columns pass through unchanged until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wristwise.llm.byte_bpe import TOKEN_IDS, ByteVocabulary, encode_texts
from wristwise.llm.disclosure import sanitise
from wristwise.llm.divergence import filter_by_divergence
from wristwise.llm.documents import ID, TEXT, read_corpus_table
from wristwise.llm.merging import vocabulary_path
from wristwise.llm.queries import BYTE_RANKS_FILE, round_trip_digests
from wristwise.llm.simhash import drop_near_duplicates
from wristwise.llm.winnowing import drop_contaminated
from wristwise.session import stage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too divergent from every language in the corpus."""
    return filter_by_divergence(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark is 5% or more."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and the terms that disclose them, and recompute ``n_chars`` if present."""
    sanitised_df = sanitise(docs)
    dtypes = dict(docs.dtypes)
    return (
        sanitised_df.withColumn("n_chars", length(TEXT).cast(dtypes["n_chars"]))
        if "n_chars" in dtypes
        else sanitised_df
    )


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    encoded_df = encode_texts(
        docs, ByteVocabulary.load(vocabulary_path(BYTE_RANKS_FILE)), round_trip=True
    )
    return encoded_df.select(ID, *round_trip_digests(), TOKEN_IDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
