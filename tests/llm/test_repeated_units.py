"""Tests for line-, sentence- and paragraph-level deduplication."""

import numpy as np
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    ranges,
    create_docs_with_invalid_ids,
)
from wristwise.llm.repeated_units import (
    LINE_DELIMITER,
    PARAGRAPH_DELIMITER,
    remove_repeated_units,
)

NOTICE = "All the five rights of this made-up notice are reserved."


def test_keeps_first_occurrence_and_reports_offsets_in_original_text(spark):
    notice_variant = "ALL  the ﬁve rights, of this made-up notice are reserved\r"
    texts = [
        f"Ok.\n{NOTICE}\n{NOTICE}",
        f"😀\n{notice_variant}\nOk.",
        f"Before. {NOTICE} After.",
        *EDGE_CASE_TEXTS,
    ]
    rows = list(
        collect_by_id(
            remove_repeated_units(documents(spark, texts), chance_uses=3)
        ).values()
    )
    assert [row["text"] for row in rows[:3]] == [
        f"Ok.\n{NOTICE}\n",
        "😀\nOk.",
        "Before. After.",
    ]
    assert [ranges(row["removed"]) for row in rows[:3]] == [
        [(61, 117)],
        [(2, 60)],
        [(8, 65)],
    ]
    assert [(row["removed"], row["text"]) for row in rows[3:]] == [
        ([], text or "") for text in EDGE_CASE_TEXTS
    ]


def test_line_and_equivalent_nested_sentence_count_as_one_occurrence(spark):
    line = f"... {NOTICE} !!!\n"
    rows = collect_by_id(remove_repeated_units(documents(spark, [line, f"{line}Ok."])))
    assert [row["text"] for row in rows.values()] == [line, "Ok."]


def test_removes_short_units_only_within_repeated_passage(spark):
    menu = "Home\nAbout us\nProducts\nContact\nHelp and support\n"
    short_sentences = "We came. We saw. We left. It rained all day long. "
    texts = [
        menu + short_sentences,
        f"Start\n{menu}End",
        f"First. {short_sentences}Last.",
    ]
    texts.append("Home\nWe saw. We came.\nContact\nProducts\nHelp")
    rows = collect_by_id(
        remove_repeated_units(documents(spark, [*texts, "Spam. " * 18]), chance_uses=3)
    )
    assert [row["text"] for row in rows.values()] == [
        texts[0],
        "Start\nEnd",
        "First. Last.",
        texts[3],
        "Spam. " * 9,
    ]


def test_removes_duplicate_short_line_regardless_of_context(spark):
    contexts = [
        (generate_prose(20, seed), generate_prose(20, 50 + seed)) for seed in range(2)
    ]
    texts = [f"{before}\nAll rights reserved\n{after}" for before, after in contexts]
    rows = collect_by_id(
        remove_repeated_units(
            documents(spark, [*texts, "Back to top", "Bye\nBack to top!"])
        )
    )
    assert [row["text"] for row in rows.values()] == [
        texts[0],
        "\n".join(contexts[1]),
        "Back to top",
        "Bye\n",
    ]


def test_keeps_short_lines_unless_frequency_exceeds_threshold(spark):
    lines = ["Read more"] * 4 + ["* * *"] * 4 + ["Yes."] * 3
    texts = [f"{generate_prose(20, seed)}\n\n{line}" for seed, line in enumerate(lines)]
    rows = collect_by_id(remove_repeated_units(documents(spark, texts), chance_uses=3))
    last_lines = [row["text"].split("\n\n")[1] for row in rows.values()]
    assert last_lines == [
        "Read more",
        "",
        "",
        "",
        "* * *",
        "",
        "",
        "",
        "Yes.",
        "Yes.",
        "Yes.",
    ]


def test_removes_trailing_short_sentences_of_repeated_passage(spark):
    passage = f"{NOTICE} Thank you. Come again."
    texts = [
        f"One. {passage} More.",
        f"Two. {passage}",
        f"Three. {passage} Other.",
        "Four. Thank you.",
    ]
    rows = collect_by_id(remove_repeated_units(documents(spark, texts)))
    assert [row["text"] for row in rows.values()] == [
        texts[0],
        "Two. ",
        "Three. Other.",
        texts[3],
    ]


def test_line_dedup_matches_sequential_scan_with_frequent_line_and_long_text(spark):
    texts = [
        f"{generate_prose(90, seed % 25)}\n{NOTICE}\n{generate_prose(60, 100 + seed)}"
        for seed in range(60)
    ] + [generate_prose(200_000, 3)]
    rows = collect_by_id(
        remove_repeated_units(documents(spark, texts).repartition(4), [LINE_DELIMITER])
    )
    seen_lines = set()
    for doc_id, text in enumerate(texts):
        removed_offsets, start = set(), 0
        for line in text.splitlines(keepends=True):
            removed_offsets.update(
                range(start, start + len(line)) if line.strip() in seen_lines else ()
            )
            seen_lines.add(line.strip())
            start += len(line)
        assert ranges(rows[doc_id]["removed"]) == brute_force.runs(removed_offsets)
        assert rows[doc_id]["text"] == "".join(
            character for i, character in enumerate(text) if i not in removed_offsets
        )


def test_default_units_match_brute_force(spark):
    rng = np.random.default_rng(4)
    parts = [
        NOTICE,
        NOTICE.upper(),
        "Yes.",
        "We came.",
        "It rained all day long!",
        "* * *",
        "",
        "Ｒead  more",
        "Ok?",
    ]
    parts += [generate_prose(n_words, n_words) for n_words in range(1, 25)]
    segments_per_doc = (
        zip(rng.choice(parts, 6), rng.choice([" ", " ", "\n", "\n\n"], 6))
        for _ in range(60)
    )
    texts = [
        "".join(part + separator for part, separator in segments)
        for segments in segments_per_doc
    ] + EDGE_CASE_TEXTS
    rows = collect_by_id(remove_repeated_units(documents(spark, texts)))
    expected = brute_force.find_repeated_units(dict(enumerate(texts)))
    assert {doc_id: ranges(row["removed"]) for doc_id, row in rows.items()} == expected
    assert rows[len(texts) - 1]["text"] == "\n\nsame\n \n \n"


def test_paragraph_dedup_orders_by_rank_nulls_last_then_doc_id(spark):
    docs_df = documents(
        spark, [f"{i}\n\n{NOTICE.replace(' ', chr(10), i)}" for i in range(4)]
    )
    rank = lit([None, 9, 2, 2])[col("doc_id").cast("int")]
    rows = collect_by_id(
        remove_repeated_units(docs_df, [PARAGRAPH_DELIMITER], rank=rank)
    )
    assert [doc_id for doc_id, row in rows.items() if not row["removed"]] == [2]


def test_deduplicates_input_rows_and_handles_empty_input(spark):
    rows = collect_by_id(
        remove_repeated_units(create_docs_with_invalid_ids(spark, NOTICE))
    )
    assert {doc_id: row["text"] for doc_id, row in rows.items()} == {1: NOTICE, 2: ""}
    assert collect_by_id(remove_repeated_units(documents(spark, []))) == {}
