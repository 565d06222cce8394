"""Classify URLs by host/path rules and a URL blocklist, using only built-in Spark expressions.

The blocklist may be far too large to broadcast, so a Bloom filter of bounded size is broadcast instead. Only its
possible matches are shuffled into an exact hash join, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    when,
)

from wristwise.llm.bloom import BlockedBloomFilter
from wristwise.llm.documents import ascii_lower
from wristwise.operators.joins import salted_join
from wristwise.session import stage

ALLOW, BLOCK = "allow", "block"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|\z)"


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the text between the first ``://`` and the path with A-Z lowercased, or an empty string if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash or index page, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"^(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = regexp_replace(extract_path(url), r"/(?:index\.html?)?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the longest ``host/path`` rule matching the URL's host (or a parent domain) and a prefix of its path.

    Block rules take precedence among rules of equal length.
    """
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        domain, slash, prefix = rule.partition("/")
        match_exprs.append(
            when(
                concat(lit("."), host).endswith(f".{domain}")
                & path.startswith(slash + prefix),
                rule,
            )
        )
    return coalesce(*match_exprs, lit(None).cast("string"))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Mapping[str, str] | None = None,
    bits_per_url: float = 16,
    max_blocks: int = 2**19,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``possible_hit`` and ``listed`` per input row.

    Both tables need a ``url`` column; ``rules`` maps ``host/path`` to allow or block. A matching rule takes
    precedence. Otherwise a page is blocked if its canonical URL is ``listed`` in ``blocklist``. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Such URLs and duplicates are ignored in the blocklist.
    The Bloom filter uses ``bits_per_url`` bits per blocklisted URL, capped at ``max_blocks`` 64-byte blocks.
    """
    rules = rules or {}
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule must say {ALLOW} or {BLOCK}.")
    url = col("url").cast("string")
    blocked_urls = stage(
        blocklist.select(canonicalize_url(url).alias("canonical")).dropna().distinct()
    )
    bloom = BlockedBloomFilter.of(blocked_urls, "canonical", bits_per_url, max_blocks)

    url_columns = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonicalize_url(url).alias("canonical"),
    )
    probed = bloom.probe(
        pages.select("page_id", *url_columns), "canonical", "possible_hit"
    )
    blocked_urls = blocked_urls.withColumn("listed", lit(True))
    joined = salted_join(
        probed.where("possible_hit"),
        blocked_urls,
        ["canonical"],
        "left",
        "shuffle_hash",
    )
    annotated = joined.unionByName(
        probed.where(~col("possible_hit")), allowMissingColumns=True
    ).withColumns(
        {
            "rule": match_longest_rule(col("host"), col("path"), rules),
            "listed": coalesce("listed", lit(False)),
        }
    )
    is_blocked_by_rule = col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    is_blocked = when(col("rule").isNull(), col("listed")).otherwise(is_blocked_by_rule)
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    return annotated.select(
        "page_id", "host", "path", "rule", verdict, "possible_hit", "listed"
    )
