"""Tests for detecting and collapsing periodic runs (consecutive repeats) in text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    ranges,
    create_docs_with_invalid_ids,
)
from wristwise.llm.periodic_runs import collapse_runs, find_runs, max_exponent_run
from wristwise.llm.run_tiles import z_function


def looping_text(seed: int) -> str:
    """Generate small-vocabulary text whose periodic runs nest, overlap or fall just short of the minimum length."""
    rng, words = np.random.default_rng(seed), []
    while len(words) < 600:
        unit = words[-rng.integers(1, 70) :] if rng.random() < 0.4 else []
        unit = (
            unit + rng.choice(list("abc"[: 2 + seed % 2]), rng.integers(1, 5)).tolist()
        )
        words += (unit * 6)[: rng.integers(len(unit), 6 * len(unit))]
    return " ".join(words)


def fibonacci_text(n_words: int) -> str:
    previous, current = "a", "ab"
    while len(current) < n_words:
        previous, current = current, current + previous
    return " ".join(current)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=40))
def test_z_function_returns_longest_common_prefix_lengths(items):
    expected = [
        max(n for n in range(len(items) - i + 1) if items[:n] == items[i : i + n])
        for i in range(len(items))
    ]
    assert z_function(items) == expected


@pytest.mark.parametrize(
    ("min_length", "min_exponent", "tile_words"),
    [(6, 4, 2**13), (6, 4, 1), (6, 4, 37), (2, 2, 16), (25, 3, 50)],
)
def test_runs_match_brute_force_for_any_tile_size(
    spark, min_length, min_exponent, tile_words
):
    texts = [
        *map(looping_text, range(24)),
        fibonacci_text(500),
        "x " * 300,
        generate_prose(400, 1),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_id(
        collapse_runs(documents(spark, texts), min_length, min_exponent, tile_words)
    )
    assert len(rows) == len(texts)
    for row, text in zip(rows.values(), texts):
        words = brute_force.WORD.findall(text or "")
        expected = brute_force.find_periodic_runs(words, min_length, min_exponent)
        assert ranges(row["runs"]) == expected
        assert brute_force.WORD.findall(
            row["text"]
        ) == brute_force.collapse_periodic_runs(words, expected)


@pytest.mark.parametrize("tile_words", [2**13, 5])
def test_character_runs_match_brute_force_in_texts_without_spaces(spark, tile_words):
    unspaced_texts = [
        looping_text(seed).translate(str.maketrans("abc", "哈😀\n", " "))
        for seed in range(12)
    ]
    texts = ["好的" + "谢谢你" * 5 + "。", *unspaced_texts, *EDGE_CASE_TEXTS]
    rows = collect_by_id(
        collapse_runs(documents(spark, texts), tile_words=tile_words, by_character=True)
    )
    assert (ranges(rows[0]["runs"]), rows[0]["text"]) == ([(2, 15, 3)], "好的谢谢你。")
    for row, text in zip(rows.values(), texts, strict=True):
        expected = brute_force.find_periodic_runs(list(text or ""), 6, 4)
        assert ranges(row["runs"]) == expected
        assert list(row["text"]) == brute_force.collapse_periodic_runs(
            list(text or ""), expected
        )


def test_collapse_requires_six_words_and_four_periods_and_preserves_surrounding_whitespace(
    spark,
):
    texts = [
        "ha " * 5,
        " Oh\n\tha ha\nha  ha ha ha \r\né!\n",
        "a b " * 3 + "a",
        "a b " * 4,
        "A a A a a a a a",
    ]
    rows = collect_by_id(collapse_runs(documents(spark, texts))).values()
    assert [ranges(row["runs"]) for row in rows] == [
        [],
        [(1, 6, 1)],
        [],
        [(0, 8, 2)],
        [],
    ]
    assert [row["text"] for row in rows] == [
        texts[0],
        " Oh\n\tha \r\né!\n",
        texts[2],
        "a b ",
        texts[4],
    ]


def test_finds_maximal_runs_with_short_and_long_periods_in_long_text(spark):
    period = [f"w{i}" for i in range(40_000)]
    text = " ".join(["start", *period * 4, *period[:123], "break", *["z"] * 100_000])
    runs = (
        find_runs(documents(spark, [text]))
        .select("start", "length", "period")
        .collect()
    )
    assert sorted(map(tuple, runs)) == [(1, 160_123, 40_000), (160_125, 100_000, 1)]


def test_max_exponent_run_breaks_ties_by_start_and_compares_exponents_exactly(spark):
    long_period = " ".join(f"w{i}" for i in range(1_500)) + " "
    texts = ["a b " * 6 + "c " * 6, "a b " * 4 + long_period * 4 + "w0", "none"]
    max_run_df = collapse_runs(documents(spark, texts)).select(
        "doc_id", max_exponent_run(col("runs")).alias("best")
    )
    assert [
        row["best"] and row["best"]["period"]
        for row in collect_by_id(max_run_df).values()
    ] == [2, 1_500, None]


def test_duplicate_rows_count_once_and_empty_table_returns_no_rows(spark):
    rows = collect_by_id(collapse_runs(create_docs_with_invalid_ids(spark, "go " * 7)))
    assert {
        doc_id: (ranges(row["runs"]), row["text"]) for doc_id, row in rows.items()
    } == dict.fromkeys((1, 2), ([(0, 7, 1)], "go "))
    assert collect_by_id(collapse_runs(documents(spark, []))) == {}
    with pytest.raises(ValueError, match="two periods"):
        find_runs(documents(spark, []), min_exponent=1)
