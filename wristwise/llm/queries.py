"""Queries that run each corpus operator on a full table and summarise results as counts and digests for auditing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wristwise.llm.byte_bpe import TOKEN_IDS, ByteVocabulary, encode_texts
from wristwise.llm.disclosure import find_personal_data
from wristwise.llm.divergence import judge_by_divergence
from wristwise.llm.documents import ID, TEXT, read_corpus_table
from wristwise.llm.identifiers import IDENTIFIER_KINDS
from wristwise.llm.importance import HashedNgrams, compute_importance_weights, resample
from wristwise.llm.merging import vocabulary_path
from wristwise.llm.periodic_runs import collapse_runs, max_exponent_run
from wristwise.llm.prefix_doubling import remove_repeated_substrings
from wristwise.llm.repeated_units import remove_repeated_units
from wristwise.llm.simhash import find_near_duplicate_groups
from wristwise.llm.token_counts import count_tokens, load_piece_vocabulary
from wristwise.llm.token_files import write_token_files
from wristwise.llm.url_filter import ALLOW, BLOCK, classify_urls
from wristwise.llm.weak_labels import classify_quality
from wristwise.llm.winnowing import find_contamination
from wristwise.sources.store import JobOutput

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
END_ID = 0

# Allow and block rules by host and path. These take precedence over the blocklist.
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def _digest(values: Column, separator: str) -> Column:
    return sha2(array_join(values.cast("array<string>"), separator), 256)


def _size(values: Column | str) -> Column:
    return size(values).cast("long")


def _total_length(ranges: str) -> Column:
    return aggregate(
        ranges,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def divergence_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts, its distances to the nearest corpus language, and whether it passes the filter."""
    return judge_by_divergence(read_corpus_table(spark, source))


def weak_label_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score from a weakly supervised classifier, and whether it passes the filter."""
    return classify_quality(read_corpus_table(spark, source))


def token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    vocabulary = load_piece_vocabulary(vocabulary_path(PIECE_MODEL_FILE, tokenizers))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(read_corpus_table(spark, source), vocabulary)
    return counts.select(
        ID, "n_bytes", "n_tokens", over_limit, "n_pre_tokens", "n_whole_tokens"
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    return remove_repeated_substrings(read_corpus_table(spark, source)).select(
        ID,
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        _size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Report PII per document: identifier counts, and the spans of identifiers and of terms that disclose them."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_corpus_table(spark, source)).select(
        ID,
        *(_size(filter_spans(kind)).alias(f"n_{kind}") for kind in IDENTIFIER_KINDS),
        _digest(format_spans(filter_spans(*IDENTIFIER_KINDS)), ",").alias(
            "base_sha256"
        ),
        array_join(format_spans(col("spans")), ",").alias("spans"),
        sha2(TEXT, 256).alias("sanitised_sha256"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, source))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines and sentences across the corpus, returning each document's text and removed ranges."""
    deduplicated = remove_repeated_units(read_corpus_table(spark, source))
    removal_stats = _total_length("removed").alias("n_removed"), _size("removed").alias(
        "n_spans"
    )
    return deduplicated.select(ID, *removal_stats, "removed", TEXT)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which benchmark items they match."""
    contamination = find_contamination(
        read_corpus_table(spark, source), read_corpus_table(spark, source, "benchmark")
    )
    item_stats = _size("item_ids").alias("n_items"), _digest(
        col("item_ids"), ","
    ).alias("items_sha256")
    return contamination.select(ID, "n_words", "n_hit", *item_stats, "contaminated")


def url_verdicts(
    spark: SparkSession, source: str, blocked: str | DataFrame
) -> DataFrame:
    """Allow or block each page by the longest matching rule. Unmatched URLs are allowed unless blocklisted.

    ``blocked`` is the blocklist: a path to text files with one URL per line, or a DataFrame with a ``url`` column.
    """
    blocklist = (
        spark.read.text(blocked).toDF("url") if isinstance(blocked, str) else blocked
    )
    return classify_urls(
        read_corpus_table(spark, source, "pages"), blocklist, URL_RULES
    )


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and for digests of the token ids and decoded bytes."""
    return [
        _size(TOKEN_IDS).alias("n_tokens"),
        _digest(col(TOKEN_IDS), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode every document and decode it again."""
    vocabulary = ByteVocabulary.load(vocabulary_path(BYTE_RANKS_FILE, tokenizers))
    return encode_texts(
        read_corpus_table(spark, source), vocabulary, round_trip=True
    ).select(ID, *round_trip_digests())


def token_file_round_trip(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset, token count and checksum."""
    output_dir = JobOutput(spark, output, "token_files").path
    tokenizer_path = vocabulary_path(BYTE_TOKENIZER_FILE, tokenizers)
    stored = write_token_files(
        read_corpus_table(spark, source), output_dir, tokenizer_path, END_ID
    ).documents()
    return stored.select(ID, "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, highest-exponent run, and digests of its runs and collapsed text."""
    top_run, runs = col("strongest"), col("runs")
    lines = transform(
        runs,
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        collapse_runs(docs)
        .withColumn("strongest", max_exponent_run(runs))
        .select(
            ID,
            _size(runs).alias("n_runs"),
            "strongest.*",
            call_function("div", 1000 * top_run["length"], top_run["period"]).alias(
                "exponent_milli"
            ),
            _digest(lines, "").alias("runs_sha256"),
            sha2(trim(regexp_replace(TEXT, r"[\x20\x09-\x0D]+", " ")), 256).alias(
                "collapsed_sha256"
            ),
        )
    )


def importance_resampling(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark, with ranks for the sampled 10%."""
    docs, target = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    weighted = compute_importance_weights(
        docs, target, HashedNgrams(max_words=1, n_buckets=10_000)
    )
    return resample(weighted, percent=10, seed=2024, min_words=20).drop("n_words")
