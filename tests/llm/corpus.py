"""Small test corpora. All texts, names, addresses and numbers in them are synthetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu mit".split(),
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ung ein ge ber ü ä ch ie te ver".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "\x00",
    "é É İ 😀\x1c",
    "\n\nsame\nsame\n \n \nsame\r",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "kept verdict result fingerprint component_id spans words hash rank block _salt document row rows risky a.b"
).split()


def generate_prose(n_words: int, seed: int, language: str = "en") -> str:
    """Generate sentences of common and synthetic words, with up to three sentences per line."""
    rng = np.random.default_rng(seed)
    synthetic_words = map("".join, rng.choice(SYLLABLES[language], (n_words, 3)))
    common_words = rng.choice(COMMON_WORDS[language], n_words)
    common_mask = rng.random(n_words) < 0.35
    words = [
        str(common if is_common else synthetic)
        for common, is_common, synthetic in zip(
            common_words, common_mask, synthetic_words
        )
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def documents(
    spark: SparkSession, texts: list[str | None], first_id: int = 0
) -> DataFrame:
    return create_documents_df(spark, list(enumerate(texts, first_id)))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    return (
        frame(spark, rows, "doc_id long, text string")
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def create_docs_with_invalid_ids(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with a duplicate row, an id shared by two different texts, and a null id."""
    return create_documents_df(
        spark, [(1, text), (1, text), (2, None), (2, text), (None, text)]
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in sorted(rows, key=lambda row: row[id_col])}


def ranges(spans: list[dict]) -> list[tuple]:
    return [tuple(span.values()) for span in spans]
