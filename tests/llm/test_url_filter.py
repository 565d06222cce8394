"""Tests for URL rules, canonicalization and the Bloom filter applied before the exact join. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import collect_by_id
from tests.support import frame, to_pandas
from wristwise.llm.url_filter import canonicalize_url, classify_urls

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
}


def create_pages_df(spark, urls):
    extra_columns = dict.fromkeys(
        ("host", "canonical", "listed", "verdict", "_salt"), lit("extra")
    )
    return frame(spark, list(enumerate(urls)), "page_id long, url string").withColumns(
        extra_columns
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "a/" * 200_000
    cases = {
        "HTTPS://Blog.EXAMPLE.com/en/X?a#b": (
            "blog.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "x://net/es/://y": ("net", "/es/://y", "net/es/", "block"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "http://listed.com/": ("listed.com", "/", "com/", "allow"),
        "https://www.listed.org/a/?utm_source=x": (
            "www.listed.org",
            "/a/",
            None,
            "block",
        ),
        f"http://x.org{long_path}": ("x.org", long_path, None, "allow"),
        "listed.org/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = create_pages_df(
        spark,
        [
            "http://listed.com",
            "http://listed.org/a",
            "ftp://listed.org/a",
            "listed.org/a",
            None,
        ],
    )
    rows = collect_by_id(
        classify_urls(create_pages_df(spark, cases), blocklist_df, RULES), "page_id"
    ).values()
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(cases.values())


def test_canonicalizes_urls(spark):
    cases = {
        "https://me@WWW.Site.org.:443/A/index.html?b=2&utm_medium=x&a=1&ref=y#top": "site.org/A?a=1&b=2",
        "http://site.org:8080/?&referee=1": "site.org:8080?referee=1",
        "http://site.org/#a?b": "site.org",
        "file:///etc": None,
    }
    result_df = create_pages_df(spark, cases).select(
        "url", canonicalize_url(col("url"))
    )
    assert dict(result_df.collect()) == cases


@pytest.mark.parametrize(
    ("max_blocks", "least", "most"), [(1, 0.9, 1), (1000, 0, 0.01)]
)
def test_exact_join_eliminates_bloom_filter_false_positives(
    spark, capsys, max_blocks, least, most
):
    """The join key is skewed: a third of the rows share one blocklisted URL."""
    urls = [f"http://site.org/{max(i, 1500)}" for i in range(4500)]
    classified_df = classify_urls(
        create_pages_df(spark, urls),
        create_pages_df(spark, urls[:2000]),
        max_blocks=max_blocks,
    )
    classified_df.explain()
    plan = capsys.readouterr().out
    rows = to_pandas(classified_df, "page_id")
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan
    )
    assert rows.verdict.tolist() == ["block"] * 2000 + ["allow"] * 2500
    assert least <= rows.possible_hit[2000:].mean() <= most


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    pages_df = frame(
        spark, [(1, "a://b"), (1, "a://b"), (None, "a://b")], "page_id long, url string"
    )
    assert [row.verdict for row in classify_urls(pages_df, pages_df).collect()] == [
        "block"
    ] * 3
    assert [
        row.verdict for row in classify_urls(pages_df, pages_df.limit(0)).collect()
    ] == ["allow"] * 3
    assert classify_urls(pages_df.limit(0), pages_df).collect() == []
