"""Brute-force, pure Python reference implementations of the operators, for small corpora."""

from __future__ import annotations

import hashlib
import math
import re
import string
import unicodedata
import zlib
from collections import Counter
from itertools import chain, groupby, product

from xxhash import xxh64_intdigest

from wristwise.llm.identifiers import canonicalise_identifier

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def base_counts(text: str | None) -> dict:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def runs(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def without_repeats(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[i : i + length]
        for text in encoded.values()
        for i in range(len(text) - length + 1)
    )
    result = {}
    for doc_id, text in encoded.items():
        start_ranges = runs(
            {
                i
                for i in range(len(text) - length + 1)
                if window_counts[text[i : i + length]] > 1
            }
        )
        covered = {
            pos for start, end in start_ranges for pos in range(start, end - 1 + length)
        }
        result[doc_id] = runs(covered), bytes(
            byte for i, byte in enumerate(text) if i not in covered
        )
    return result


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character in string.digits]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: (span[1], list(rules).index(span[0])))


def simhash(text: str | None) -> int:
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            fingerprint = fingerprints[stack.pop()]
            for other_id, other_fingerprint in fingerprints.items():
                if (
                    other_id not in components
                    and ((fingerprint ^ other_fingerprint) % 2**64).bit_count()
                    <= max_distance
                ):
                    components[other_id] = root
                    stack.append(other_id)
    return components


def contamination(
    text: str | None, items: list[tuple], window: int = 13
) -> tuple[int, set[int], list[str]]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
            )
        )

    words, matched_positions, matched_ids, ids_by_ngram = (
        tokenize(text),
        set(),
        set(),
        {},
    )
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for i in range(max(len(item_words) - window + 1, 1) if item_words else 0):
            ids_by_ngram.setdefault(item_words[i : i + window], set()).add(item_id)
    for size in set(map(len, ids_by_ngram)):
        for i in range(len(words) - size + 1):
            if words[i : i + size] in ids_by_ngram:
                matched_positions.update(range(i, i + size))
                matched_ids |= ids_by_ngram[words[i : i + size]]
    return (
        len(words),
        matched_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def find_periodic_runs(
    words: list, min_length: int = 6, min_exponent: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) runs sorted by start and period, keeping the smallest period for each span."""
    period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_length, min_exponent * period):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_periodic_runs(
    words: list, periodic_runs: list[tuple[int, int, int]]
) -> list:
    dropped = {
        i
        for start, length, period in periodic_runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def importance_sample(
    texts: dict[int, str | None],
    target: list[str | None],
    max_words: int,
    n_buckets: int,
    percent: int,
    min_words: int,
) -> dict[int, dict]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = (
            " ".join(words[i : i + n])
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]

    buckets_by_id = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    corpus_counts = Counter(chain(*buckets_by_id.values()))
    target_counts = Counter(chain(*map(hash_ngrams, target)))
    n_corpus = corpus_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_corpus / ((corpus_counts[b] + 1) * n_target)
            )
        )
        for b in corpus_counts
    }
    rows = {}
    for doc_id, buckets in buckets_by_id.items():
        weight = sum(log_ratios[b] for b in buckets) // len(buckets) if buckets else 0
        uniform = (
            int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows[doc_id] = {
            "doc_id": doc_id,
            "n_features": len(buckets),
            "weight": weight,
            "score": score,
            "rank": None,
        }
    eligible = sorted(
        (i for i in texts if len(tokenize(texts[i])) >= min_words),
        key=lambda i: (-rows[i]["score"], i),
    )
    for rank, doc_id in enumerate(eligible[: percent * len(eligible) // 100], 1):
        rows[doc_id]["rank"] = rank
    return rows


def find_repeated_units(
    texts: dict[int, str | None], min_bytes: int = 40
) -> dict[int, list[tuple[int, int]]]:
    """Return the spans of lines, long sentences and runs of short sentences whose normalised text occurred earlier."""

    def normalise(unit: str) -> str:
        cleaned = "".join(
            c
            for c in unicodedata.normalize("NFKC", unit).casefold()
            if c not in string.punctuation
        )
        return " ".join(WORD.findall(cleaned))

    def iter_units(text: str, delimiter: str):
        boundaries = [
            0,
            *(match.end() for match in re.finditer(delimiter, text)),
            len(text),
        ]
        segments = [
            (start, end, normalise(text[start:end]))
            for start, end in zip(boundaries, boundaries[1:])
        ]
        if delimiter == "\n":
            yield from (
                (start, end, dedup_key or "".join(text[start:end].split()))
                for start, end, dedup_key in segments
            )
        segments = [segment for segment in segments if segment[2]]
        for i in range(len(segments)):
            forward_windows = (segments[i : j + 1] for j in range(i, len(segments)))
            for windows in (
                forward_windows,
                (segments[j : i + 1] for j in range(i, -1, -1)),
            ):
                candidates = (
                    (run[0][0], run[-1][1], " ".join(segment[2] for segment in run))
                    for run in windows
                )
                yield next(
                    (unit for unit in candidates if len(unit[2].encode()) >= min_bytes),
                    (0, 0, ""),
                )

    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        units = {
            unit
            for delimiter in ("\n", r"[.!?] +|\n")
            for unit in iter_units(text or "", delimiter)
            if unit[2]
        }
        removed, last_end_by_key = set(), {}
        for start, end, dedup_key in sorted(
            units, key=lambda unit: (unit[0], -unit[1])
        ):
            if start >= last_end_by_key.get(dedup_key, 0):
                removed.update(range(start, end) if dedup_key in seen else ())
                seen.add(dedup_key)
                last_end_by_key[dedup_key] = end
        result[doc_id] = runs(removed)
    return result


def find_pii_spans(
    texts: dict[int, str | None], max_disclosure: float = 0.95
) -> dict[int, list[tuple]]:
    """Return the spans of identifiers and of terms whose PMI with an entity is too high for its information content."""

    def generalisation_levels(term: str) -> list[str]:
        lowered = "".join(character.lower()[0] for character in term)
        return [lowered, lowered[:3] + "*"] if len(lowered) > 3 else [lowered]

    def find_non_identifier_terms(text: str) -> list[re.Match]:
        covered = {
            i for _, start, end in find_identifiers(text) for i in range(start, end)
        }
        return [
            term
            for term in re.finditer(r"\w+", text)
            if covered.isdisjoint(range(*term.span()))
        ]

    distinct_texts = [text or "" for text in set(texts.values())]
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    n_docs = len(distinct_texts)
    for text in distinct_texts:
        entities = {
            canonicalise_identifier(text, span) for span in find_identifiers(text)
        }
        term_counts.update(
            {
                level
                for term in set(re.findall(r"\w+", text))
                for level in generalisation_levels(term)
            }
        )
        entity_counts.update(entities)
        if entities:
            pair_counts.update(
                product(
                    entities,
                    {
                        level
                        for term in find_non_identifier_terms(text)
                        for level in generalisation_levels(term[0])
                    },
                )
            )
    risky_terms = {
        term
        for (entity, term), pair_count in pair_counts.items()
        if entity_counts[entity] < n_docs
        and pair_count >= min(2, term_counts[term])
        and math.log(pair_count * n_docs / entity_counts[entity] / term_counts[term])
        >= max_disclosure * math.log(n_docs / entity_counts[entity])
    }

    def find_spans(text: str) -> list[tuple]:
        risky_matches = (
            term
            for term in find_non_identifier_terms(text)
            if generalisation_levels(term[0])[0] in risky_terms
        )
        term_spans = [
            (
                (
                    "removed"
                    if risky_terms >= set(generalisation_levels(term[0]))
                    else "generalised"
                ),
                *term.span(),
            )
            for term in risky_matches
        ]
        return sorted(find_identifiers(text) + term_spans, key=lambda span: span[1])

    return {doc_id: find_spans(text or "") for doc_id, text in texts.items()}
