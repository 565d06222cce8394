"""Expected results of the full-table queries, keyed by id, from brute force and the reference tokenizer libraries."""

import base64
import hashlib
import os
import re
import zlib
from fractions import Fraction
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tests.llm import brute_force

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_column_by_id(source, table, column="text"):
    """Read a text or URL column into a dict keyed by the table's first column, replacing nulls with empty strings."""
    pdf = pd.read_parquet(f"{source}/{table}.parquet")
    return pdf.set_index(pdf.columns[0])[column].fillna("").to_dict()


def assert_matches(actual_df, expected):
    rows = actual_df.collect()
    assert len(rows) == len(expected)
    assert {row[0] for row in rows} == set(expected)
    for row in rows:
        assert {column: row[column] for column in expected[row[0]]} == expected[
            row[0]
        ], (row, expected[row[0]])


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def quality(texts):
    return {doc_id: brute_force.base_counts(text) for doc_id, text in texts.items()}


def token_counts(texts):
    model = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    counts = {doc_id: len(model.encode(text)) for doc_id, text in texts.items()}
    return {
        i: {"n_bytes": len(texts[i].encode()), "n_tokens": n, "over_limit": n > 4096}
        for i, n in counts.items()
    }


def repeats(texts):
    return {
        i: {
            "n_removed": len(texts[i].encode()) - len(deduped),
            "n_spans": len(spans),
            "kept_sha256": sha256(deduped),
        }
        for i, (spans, deduped) in brute_force.without_repeats(texts, 200).items()
    }


def personal_data(texts):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def summarise(spans):
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        }
        return counts | {"base_sha256": sha256(format_spans(spans))}

    pii_spans = brute_force.find_pii_spans(texts)
    return {
        i: summarise(brute_force.find_identifiers(text))
        | {"spans": format_spans(pii_spans[i])}
        for i, text in texts.items()
    }


def near_duplicates(texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.connected_components(fingerprints, 3)
    return {
        i: {"fingerprint": f"{fingerprints[i]:016x}", "component_id": components[i]}
        for i in texts
    }


def contamination(texts, items):
    def build_row(n_words, matched_positions, item_ids):
        counts = {
            "n_words": n_words,
            "n_hit": len(matched_positions),
            "n_items": len(item_ids),
        }
        return counts | {
            "items_sha256": sha256(",".join(item_ids)),
            "contaminated": 20 * len(matched_positions) >= max(n_words, 1),
        }

    return {
        doc_id: build_row(*brute_force.contamination(text, list(items.items())))
        for doc_id, text in texts.items()
    }


def page_named_by(url):
    parts = urlsplit(url)
    query_params = (
        pair
        for pair in parse_qsl(parts.query)
        if pair[0] != "ref" and not pair[0].startswith("utm_")
    )
    return (
        (parts.hostname or "").removeprefix("www."),
        parts.path.removesuffix("/"),
        *sorted(query_params),
    )


def url_verdicts(urls, blocklist):
    blocklist = set(map(page_named_by, blocklist))
    allow_rules = ["com/", "www.example.com/en/"]
    block_rules = ["example.com/en/", "net/es/", "net/fr/"]

    def build_row(url):
        host, path = (
            match.groups()
            if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
            else ("", "")
        )
        host = host.translate(brute_force.ASCII_LOWER)
        host_suffixes = [host.split(".", n)[-1] for n in range(host.count(".") + 1)]
        matching_rules = (
            rule
            for rule in allow_rules + block_rules
            if any((suffix + path).startswith(rule) for suffix in host_suffixes)
        )
        rule = max(matching_rules, key=len, default=None)
        is_blocked = rule in block_rules if rule else page_named_by(url) in blocklist
        return {
            "host": host,
            "path": path,
            "rule": rule,
            "verdict": "block" if is_blocked else "allow",
        }

    return {page_id: build_row(url) for page_id, url in urls.items()}


def round_trip(texts):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encode = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

    def build_row(text, ids):
        return {
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids))),
            "decoded_sha256": sha256(text),
        }

    return {doc_id: build_row(text, encode(text)) for doc_id, text in texts.items()}


def repeated_lines(texts):
    doc_spans = brute_force.find_repeated_units(texts).items()
    return {
        i: {
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
        }
        for i, spans in doc_spans
    }


def token_files(texts):
    encode = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ).encode
    rows = {}
    offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4")
        rows[doc_id] = {
            "start": offset,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }
        offset += len(ids)
    return rows


def periodic_run_report(texts):
    def build_row(words):
        runs = brute_force.find_periodic_runs(words)
        start, length, period = max(
            runs, key=lambda run: Fraction(*run[1:]), default=[None] * 3
        )
        return {
            "n_runs": len(runs),
            "start": start,
            "length": length,
            "period": period,
            "exponent_milli": period and 1000 * length // period,
            "runs_sha256": sha256(
                "".join(",".join(map(str, run)) + "\n" for run in runs)
            ),
            "collapsed_sha256": sha256(
                " ".join(brute_force.collapse_periodic_runs(words, runs))
            ),
        }

    return {
        doc_id: build_row(brute_force.WORD.findall(text))
        for doc_id, text in texts.items()
    }


def resampling(texts, items):
    return brute_force.importance_sample(
        texts, list(items.values()), 1, 10_000, percent=10, min_words=20
    )
