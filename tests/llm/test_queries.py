"""Tests for the full-table queries, run with their built-in parameters on the sample tables."""

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, substring_index

from tests.llm import expected
from tests.llm.expected import assert_matches, read_column_by_id
from tests.support import CODEGEN_CONF, get_sample_data_path, settings
from wristwise.llm import queries
from wristwise.llm.documents import read_corpus_table

QUERY_CASES = [
    (queries.divergence_quality, expected.quality, ["documents"]),
    (queries.token_counts, expected.token_counts, ["documents"]),
    (queries.repeated_substrings, expected.repeats, ["documents"]),
    (queries.personal_data, expected.personal_data, ["documents"]),
    (queries.near_duplicates, expected.near_duplicates, ["documents"]),
    (queries.repeated_lines, expected.repeated_lines, ["documents"]),
    (
        queries.benchmark_contamination,
        expected.contamination,
        ["documents", "benchmark"],
    ),
    (queries.byte_bpe_round_trip, expected.round_trip, ["documents"]),
    (queries.token_file_round_trip, expected.token_files, ["documents"]),
    (queries.importance_resampling, expected.resampling, ["documents", "benchmark"]),
]


@pytest.fixture
def source(spark):
    with settings(spark, CODEGEN_CONF):
        yield get_sample_data_path()


@pytest.mark.parametrize(
    ("query", "rule", "tables"),
    QUERY_CASES,
    ids=[case[0].__name__ for case in QUERY_CASES],
)
def test_query_matches_brute_force(spark, source, query, rule, tables):
    assert_matches(
        query(spark, source),
        rule(*(read_column_by_id(source, table) for table in tables)),
    )


def test_url_verdicts_apply_rules_before_blocklist_file(spark, source, tmp_path):
    urls = read_column_by_id(source, "pages", "url")
    blocked_urls = list(urls.values())[::2]
    (tmp_path / "blocked.txt").write_text(
        "\n".join(f"{url}#reported" for url in blocked_urls)
    )
    result_df = queries.url_verdicts(spark, source, str(tmp_path / "blocked.txt"))
    assert_matches(result_df, expected.url_verdicts(urls, blocked_urls))
    assert {row.verdict for row in result_df.where("rule IS NULL").collect()} == {
        "allow",
        "block",
    }


def test_run_report_matches_brute_force_on_texts_with_periodic_suffix(spark, source):
    periodic_suffix = repeat(
        concat(lit(" "), substring_index("text", " ", 7)),
        (col("doc_id") % 7).cast("int"),
    )
    docs_df = read_corpus_table(spark, source).withColumn(
        "text", concat("text", periodic_suffix)
    )
    texts = {row.doc_id: row.text or "" for row in docs_df.collect()}
    assert_matches(queries.run_report(docs_df), expected.periodic_run_report(texts))
