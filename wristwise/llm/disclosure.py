"""Information-theoretic sanitisation (Sanchez and Batet, 2016).

Masking an identifier is not enough if a rare co-occurring term allows re-identification. Such terms are detected
from corpus statistics: an entity c has information content -log p(c), and the amount a term t discloses is their
pointwise mutual information, log p(c, t) / (p(c) p(t)). A term that discloses nearly all of an entity's
information is replaced throughout the corpus by a generalisation that is below the disclosure threshold for
every entity. If no such generalisation exists, the term is removed.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    least,
    lit,
    log,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)

from wristwise.llm.batches import (
    Columns,
    all_unicode_characters,
    to_code_points,
    split_at_char_offsets,
    map_slices,
    apply_arrow_udf,
)
from wristwise.llm.bloom import BlockedBloomFilter
from wristwise.llm.documents import (
    ID,
    MAX_FILTER_BLOCKS,
    TEXT,
    deduplicate_by_id,
    valid_utf8_text,
    join_by_id,
    exclude_ids,
)
from wristwise.llm.identifiers import Span, canonicalise_identifier, find_identifiers
from wristwise.operators.joins import lookup, salted_join
from wristwise.session import shuffle_file_cleanup, stage

TERM_PATTERN = re.compile(r"\w+")
GENERALISED, REMOVED = "generalised", "removed"
STEM_LENGTH = 3

# The set of disclosing terms grows with the corpus, so broadcast only a Bloom filter of it and join the hits.
FILTER_BITS_PER_TERM = 16

RESULT_FIELDS = "spans array<struct<kind: string, start: long, end: long>>, text string"

# A batch's terms and generalisations, followed by the row index and term index of each distinct (text, term) pair.
TermOccurrences = tuple[pa.Array, np.ndarray, np.ndarray]


def stems(terms: pa.Array) -> pa.Array:
    """Generalise each term to a prefix plus a wildcard, which needs no thesaurus. Short terms yield null."""
    prefixes = pc.utf8_rpad(
        pc.utf8_slice_codeunits(terms, 0, STEM_LENGTH), STEM_LENGTH + 1, "*"
    )
    return pc.if_else(pc.greater(pc.utf8_length(terms), STEM_LENGTH), prefixes, None)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for flagging a term as disclosing, and the generalisations that may replace it.

    max_disclosure: the fraction of an entity's information content at or above which a term is disclosing.
    min_documents: the minimum number of documents containing both the term and the entity. A single co-occurrence
        says nothing about the term's other occurrences.
    unique_terms: whether one co-occurrence is enough for a term that appears in no other document. Such a term
        directly identifies the entity, even one mentioned only once, and redacting it affects only documents
        that contain an identifier.
    generalisations: functions mapping lower-case terms to broader terms or nulls, ordered from specific to broad.
    """

    max_disclosure: float = 0.95
    min_documents: int = 2
    unique_terms: bool = True
    generalisations: Sequence[Callable[[pa.Array], pa.Array]] = (stems,)

    def levels(self, terms: pa.Array) -> list[pa.Array]:
        """Return the lower-cased terms, followed by one array per generalisation level."""
        lowercase_terms = pc.utf8_lower(terms.cast(pa.string()))
        return [
            lowercase_terms,
            *(generalise(lowercase_terms) for generalise in self.generalisations),
        ]

    def ladders(self, matches: list[re.Match]) -> list[tuple[str | None, ...]]:
        """Return each matched term's generalisation hierarchy as a tuple of its ``levels``."""
        return list(
            zip(
                *(
                    level.to_pylist()
                    for level in self.levels(pa.array([match[0] for match in matches]))
                )
            )
        )


def find_disclosing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each ``term`` that reaches the disclosure threshold, with its maximum ``disclosure`` over all entities.

    Probabilities are relative document frequencies, with exact duplicates counted once. A term and an entity
    co-occur if they appear in the same document, at any distance. An entity that appears in every document has
    zero information content and is ignored.
    """
    return _compute_disclosing_terms(deduplicate_by_id(docs.select(ID, TEXT)), policy)


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id``, the ``spans`` to redact, and the sanitised ``text`` for each document, deduplicated by id.

    Spans use code point offsets and are sorted by start. Their kind is an identifier type, ``generalised`` or
    ``removed``. Identifiers are always redacted, and terms that overlap one get no separate span. Null text
    yields no spans and an empty string.
    """
    return _sanitise_documents(docs.select(ID, TEXT), policy).select(
        "document.doc_id", "result.*"
    )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Deduplicate documents by id and sanitise their text. Other columns and null texts are preserved."""
    text = when(col("document.text").isNotNull(), col("result.text"))
    return (
        _sanitise_documents(docs, policy)
        .select(col("document").withField(TEXT, text).alias("row"))
        .select("row.*")
    )


def _sanitise_documents(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    docs = deduplicate_by_id(docs)
    with shuffle_file_cleanup(docs.sparkSession):
        risky_terms = stage(
            _compute_disclosing_terms(docs.select(ID, TEXT), policy).select("term")
        )
        bloom = BlockedBloomFilter.of(
            risky_terms, "term", FILTER_BITS_PER_TERM, MAX_FILTER_BLOCKS
        )
        doc_terms = bloom.probe(
            _extract_document_terms(docs.select(ID, valid_utf8_text()), policy),
            "term",
            "passed",
        )
        matched_terms = salted_join(
            stage(doc_terms.where("passed").drop("passed")), risky_terms, ["term"]
        )
        matched_terms = matched_terms.groupBy(ID).agg(
            collect_list("term").alias("risky")
        )
        annotated_docs = join_by_id(
            docs.select(ID, TEXT, struct("*").alias("document")), matched_terms
        )

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        results = [
            _redact_text(*row, policy)
            for row in zip(batch[TEXT].to_pylist(), batch["risky"].to_pylist())
        ]
        return dict(zip(("spans", TEXT), zip(*results)))

    return annotated_docs.select(
        "document",
        apply_arrow_udf(
            redact_batch, RESULT_FIELDS, valid_utf8_text(), col("risky")
        ).alias("result"),
    )


def _compute_disclosing_terms(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Find disclosing terms, pruning term-entity pairs that would miss the threshold even at maximum co-occurrence."""
    texts = _deduplicate_by_text(docs).select(ID, valid_utf8_text())
    n_texts = texts.count()

    def disclosure_ratio(n_both: Column) -> Column:
        information_content = log(n_texts / col("n_entity"))
        return try_divide(
            information_content + log(n_both / col("n_term")), information_content
        )

    mentions = stage(_extract_entity_mentions(texts))
    entity_counts = (
        mentions.groupBy("entity")
        .agg(count("*").alias("n_entity"))
        .where(col("n_entity") < n_texts)
    )
    mentions = stage(lookup(mentions, entity_counts, ["entity"]))

    # A document's most frequent entity has the lowest information content, so a term that cannot disclose it
    # cannot disclose any of the others.
    docs_with_entities = join_by_id(
        docs, mentions.groupBy(ID).agg(F.max("n_entity").alias("n_entity")), "inner"
    )
    context_terms = stage(
        _extract_context_terms(
            docs_with_entities.select(ID, "n_entity", valid_utf8_text()), policy
        )
    )
    term_counts = stage(_compute_document_frequencies(texts, policy))
    is_frequent_entity = col("n_entity") >= policy.min_documents
    could_disclose = (
        disclosure_ratio(least("n_entity", "n_term")) >= policy.max_disclosure
    )
    frequent_terms = term_counts.where(col("n_term") >= policy.min_documents)
    candidates = (
        salted_join(context_terms.where(is_frequent_entity), frequent_terms, ["term"])
        .where(could_disclose)
        .drop("n_entity")
    )

    # Candidates are partitioned by term and large tables use a salted join, so a document with many entities
    # is spread across tasks instead of causing skew.
    pairs = lookup(stage(candidates), mentions.where(is_frequent_entity), [ID]).where(
        could_disclose
    )
    pairs = pairs.groupBy("entity", "n_entity", "term", "n_term").agg(
        count("*").alias("n_both")
    )
    scores = pairs.where(col("n_both") >= policy.min_documents).select(
        "term", disclosure_ratio(col("n_both"))
    )
    if policy.unique_terms:
        unique_terms = term_counts.where("n_term = 1").join(
            context_terms.select("term").distinct().hint("merge"), "term", "left_semi"
        )
        scores = scores.union(unique_terms.select("term", lit(1.0)))
    max_scores = (
        scores.toDF("term", "share")
        .groupBy("term")
        .agg(F.max("share").alias("disclosure"))
    )
    return max_scores.where(col("disclosure") >= policy.max_disclosure)


def _deduplicate_by_text(docs: DataFrame) -> DataFrame:
    """Keep the document with the lowest id for each text, so duplicates do not inflate co-occurrence counts."""
    min_ids = docs.groupBy(unhex(sha2(col(TEXT).cast("string"), 256))).agg(
        F.min(ID).alias(ID)
    )
    return exclude_ids(docs, exclude_ids(docs.select(ID), min_ids))


def _extract_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per document and distinct entity it mentions."""

    def extract_entities(text: str) -> set[str]:
        return {canonicalise_identifier(text, span) for span in find_identifiers(text)}

    return map_slices(
        texts,
        lambda batch: _explode_matches(batch, "entity", extract_entities),
        "doc_id long, entity string",
    )


def _extract_context_terms(
    docs_with_entities: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return one row per document and distinct term or generalisation found outside its identifiers."""

    def extract_terms(text: str) -> set[str]:
        return set(
            filter(
                None,
                chain(
                    *policy.ladders(
                        list(_iter_non_identifier_terms(text, find_identifiers(text)))
                    )
                ),
            )
        )

    return map_slices(
        docs_with_entities,
        lambda batch: _explode_matches(batch, "term", extract_terms),
        "doc_id long, n_entity long, term string",
    )


def _explode_matches(
    batch: pa.RecordBatch, output_col: str, extract: Callable[[str], set[str]]
) -> Columns:
    """Return one row per value extracted from each text, repeating the source row's other columns."""
    matches = [sorted(extract(text)) for text in batch[TEXT].to_pylist()]
    repeated_rows = batch.drop_columns(TEXT).take(
        np.repeat(np.arange(len(batch)), list(map(len, matches)))
    )
    return dict(zip(repeated_rows.column_names, repeated_rows.columns)) | {
        output_col: list(chain(*matches))
    }


def _compute_document_frequencies(
    texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Count the documents that contain each term or generalisation."""
    find_occurrences = _make_occurrence_finder(policy)

    def count_terms(batch: pa.RecordBatch) -> Columns:
        terms, _, term_ids = find_occurrences(batch)
        return {"term": terms, "n_term": np.bincount(term_ids, minlength=len(terms))}

    return (
        map_slices(texts, count_terms, "term string, n_term long")
        .groupBy("term")
        .agg(F.sum("n_term").alias("n_term"))
    )


def _extract_document_terms(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one row per document and distinct term or generalisation it contains."""
    find_occurrences = _make_occurrence_finder(policy)

    def explode_terms(batch: pa.RecordBatch) -> Columns:
        terms, row_indices, term_ids = find_occurrences(batch)
        return {ID: batch[ID].take(row_indices), "term": terms.take(term_ids)}

    return map_slices(texts, explode_terms, "doc_id long, term string")


def _make_occurrence_finder(
    policy: DisclosurePolicy,
) -> Callable[[pa.RecordBatch], TermOccurrences]:
    is_word_char = np.zeros(sys.maxunicode + 1, bool)
    is_word_char[
        list(map(ord, "".join(TERM_PATTERN.findall(all_unicode_characters()))))
    ] = True

    def find_occurrences(batch: pa.RecordBatch) -> TermOccurrences:
        code_points, offsets = to_code_points(batch[TEXT])
        word_mask = is_word_char[code_points]
        is_boundary = np.diff(word_mask, prepend=False, append=False)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_term = word_mask[boundaries[:-1]]
        row_indices = np.repeat(
            np.arange(len(batch)), np.diff(np.searchsorted(boundaries, offsets))
        )[is_term]
        encoded_terms = (
            split_at_char_offsets(batch[TEXT], boundaries)
            .filter(is_term)
            .dictionary_encode()
        )

        levels = policy.levels(encoded_terms.dictionary)
        encoded_levels = pa.concat_arrays(levels).dictionary_encode()
        term_ids = (
            encoded_levels.indices.fill_null(-1)
            .to_numpy()
            .reshape(len(levels), -1)[:, encoded_terms.indices.to_numpy()]
        )
        packed_pairs = np.sort((row_indices << 32 | term_ids)[term_ids >= 0])
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
        return encoded_levels.dictionary, packed_pairs >> 32, packed_pairs & (2**32 - 1)

    return find_occurrences


def _iter_non_identifier_terms(
    text: str, identifiers: list[Span]
) -> Iterator[re.Match]:
    """Iterate over the terms that do not overlap any identifier."""
    starts = [start for _, start, _ in identifiers]
    running_max_end = [0, *accumulate((end for _, _, end in identifiers), max)]
    return (
        term
        for term in TERM_PATTERN.finditer(text)
        if running_max_end[bisect_right(starts, term.end() - 1)] <= term.start()
    )


def _redact_text(
    text: str, risky_terms: list[str] | None, policy: DisclosurePolicy
) -> tuple[list[Span], str]:
    identifiers, risky_terms = find_identifiers(text), set(risky_terms or ())
    edits = [(span, f"[{span[0].upper()}]") for span in identifiers]
    terms = list(_iter_non_identifier_terms(text, identifiers)) if risky_terms else []
    for term, (lowercase_term, *generalisations) in zip(
        terms, policy.ladders(terms) if terms else ()
    ):
        if lowercase_term in risky_terms:
            safe_term = next(
                (
                    candidate
                    for candidate in generalisations
                    if candidate and candidate not in risky_terms
                ),
                None,
            )
            edits.append(
                (
                    (GENERALISED if safe_term else REMOVED, *term.span()),
                    safe_term or f"[{REMOVED.upper()}]",
                )
            )
    edits.sort(key=lambda edit: edit[0][1])
    pieces, cursor = [], 0
    for (_, start, end), replacement in edits:
        if start >= cursor:
            pieces += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return [span for span, _ in edits], "".join([*pieces, text[cursor:]])
