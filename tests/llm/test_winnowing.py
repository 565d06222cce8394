"""Tests for benchmark decontamination against a brute-force lookup of every sliding window."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    ranges,
    create_docs_with_invalid_ids,
)
from tests.support import CODEGEN_CONF, frame, override_limits, settings
from wristwise.llm.winnowing import drop_contaminated, find_contamination, winnow

BENCHMARK_SCHEMA = "item_id long, text string"
WORDS = [f"w{i}" for i in range(30)]


def assert_matches_brute_force(spark, texts, items, window=13):
    with settings(spark, CODEGEN_CONF):
        rows = collect_by_id(
            find_contamination(
                documents(spark, texts), frame(spark, items, BENCHMARK_SCHEMA), window
            )
        )
    for row, text in zip(rows.values(), texts, strict=True):
        n_words, matched_positions, item_ids = brute_force.contamination(
            text, items, window
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert ranges(row["spans"]) == brute_force.runs(matched_positions)
        assert row["contaminated"] == (
            bool(matched_positions) and 20 * len(matched_positions) >= n_words
        )
    return list(rows.values())


def test_matches_brute_force_on_thresholds_short_items_and_edge_cases(spark):
    passage = " ".join(WORDS)
    long_text = generate_prose(100_000, 1)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (2, "Émile's"),
        (None, "no id here"),
        (3, None),
        (4, "?!"),
    ]
    items.append((5, long_text[300_000:300_200]))
    matching_window = ",\n".join(WORDS[9:22]).upper()
    texts = [
        " ".join(WORDS[:12]),
        f"{matching_window} {'x ' * 247}",
        f"{'x ' * 248}{matching_window}",
        "ÉMILE-S",
        "émile s",
    ]
    rows = assert_matches_brute_force(
        spark, [*texts, "No id_here", long_text, *EDGE_CASE_TEXTS], items
    )
    assert [row["contaminated"] for row in rows[:7]] == [
        False,
        True,
        False,
        True,
        False,
        True,
        False,
    ]
    assert rows[1]["item_ids"] == ["10", "9"]


def test_finds_all_shared_windows_with_hash_ties_and_broadcast_disabled(spark):
    """With a two-word vocabulary, k-grams repeat frequently, so a window's minimum hash is often tied."""
    rng = np.random.default_rng(0)

    def generate_random_texts(sizes):
        return [" ".join(rng.choice(["a", "b"], size, p=[0.7, 0.3])) for size in sizes]

    with override_limits(spark, broadcast_rows=0):
        rows = assert_matches_brute_force(
            spark,
            generate_random_texts(range(0, 120, 2)),
            list(enumerate(generate_random_texts([9, 12, 13, 14, 30, 40]))),
        )
    assert 10 < sum(row["contaminated"] for row in rows) < 55


def test_winnow_selects_leftmost_min_hash_per_window_without_udfs_or_shuffle(
    spark, capsys
):
    words = generate_prose(600, 2).split() + ["same"] * 20
    words_df = frame(spark, [(words,)], "words array<string>")
    kgrams_df = frame(
        spark,
        [(i, words[i : i + 7]) for i in range(len(words) - 6)],
        "i int, gram array<string>",
    )
    hashes = [
        row[0]
        for row in kgrams_df.orderBy("i").select(xxhash64(lit(13), "gram")).collect()
    ]
    expected = {i + int(np.argmin(hashes[i : i + 7])) for i in range(len(words) - 12)}
    assert sorted(
        row.position for row in winnow(words_df, 13).drop("words").collect()
    ) == sorted(expected)
    assert len(expected) < 0.3 * len(words)
    winnow(words_df, 13).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize(("items", "kept"), [([], [1, 2]), ([(1, "some")], [])])
def test_drop_contaminated_keeps_distinct_clean_documents_and_preserves_schema(
    spark, items, kept
):
    docs_df = create_docs_with_invalid_ids(spark, "Some text")
    result_df = drop_contaminated(docs_df, frame(spark, items, BENCHMARK_SCHEMA))
    assert (result_df.dtypes, list(collect_by_id(result_df))) == (docs_df.dtypes, kept)


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_brute_force(spark, [], [(1, "some")]) == []
