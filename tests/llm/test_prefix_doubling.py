"""Tests for repeated substring removal against a brute-force count of every sliding window."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    ranges,
    create_docs_with_invalid_ids,
)
from wristwise.llm.prefix_doubling import remove_repeated_substrings
from wristwise.llm.suffix_sampling import find_redundant_periods


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows = collect_by_id(
        remove_repeated_substrings(
            documents(spark, texts, first_id=2**60), min_length, **options
        )
    )
    expected = brute_force.without_repeats(dict(enumerate(texts, 2**60)), min_length)
    assert {
        doc_id: (ranges(row["removed"]), row["kept"]) for doc_id, row in rows.items()
    } == expected
    assert [row["n_bytes"] for row in rows.values()] == [
        len((text or "").encode()) for text in texts
    ]
    return list(rows.values())


def test_matches_brute_force_on_threshold_duplicate_periodic_and_long_texts(spark):
    base_text = generate_prose(400, 1, "de")
    long_text = generate_prose(60_000, 2)
    threshold_texts = [
        f"{marker}{long_text[1000 * n : 1001 * n]}{marker}"
        for n in range(195, 206)
        for marker in "<>"
    ]
    edited_texts = [
        base_text[:offset] + "§" + base_text[offset + 1 :]
        for offset in range(100, 2000, 170)
    ]
    boundary_texts = ["#" + "x" * 150, "x" * 150 + "#"]
    periodic_texts = [
        "a" * 200,
        "b" * 201,
        "ü" * 101,
        "word " * 300,
        "(" + "0123456" * 30 + ")",
    ]
    rows = assert_matches_brute_force(
        spark,
        [
            *threshold_texts,
            *boundary_texts,
            *periodic_texts,
            base_text,
            base_text,
            *edited_texts,
            long_text,
            *EDGE_CASE_TEXTS,
        ],
        200,
    )
    assert [len(row["kept"]) for row in rows[:22:2]] == [
        197,
        198,
        199,
        200,
        201,
        *[2] * 6,
    ]
    assert [len(row["removed"]) for row in rows[22:29]] == [0, 0, 0, 1, 1, 1, 1]


@pytest.mark.parametrize(("length", "spacing"), [(12, 1), (17, 7), (24, None)])
def test_result_is_independent_of_spacing_and_block_size(spark, length, spacing):
    """A two-letter alphabet produces many overlapping repeats close to the minimum length."""
    rng = np.random.default_rng(length)
    probabilities = [1 - 5 / length, 5 / length]
    texts = [
        "".join(rng.choice(["a", "b"], size, p=probabilities))
        for size in rng.integers(0, 8 * length, 60)
    ]
    rows = assert_matches_brute_force(
        spark, texts, length, spacing=spacing, block_bytes=700
    )
    assert any(row["removed"] and row["kept"] for row in rows)


def test_multi_stage_shuffle_between_blocks_and_buckets_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr("wristwise.llm.pair_ranking.FAN_OUT", 3)
    rng = np.random.default_rng(5)
    texts = [
        "".join(rng.choice(["a", "b"], size, p=[0.7, 0.3]))
        for size in rng.integers(0, 130, 70)
    ]
    rows = assert_matches_brute_force(spark, texts, 17, spacing=7, block_bytes=500)
    assert any(row["removed"] and row["kept"] for row in rows)


def test_long_periodic_runs_are_shortened_for_search_and_removed_exactly(spark):
    phrase = generate_prose(40, 4)
    other_text = generate_prose(60, 5)
    runs = [phrase[:period] * (13_000 // period) for period in (1, 7, 150, 200, 201)]
    texts = [
        f"{other_text[:99]}{run}{generate_prose(50, n)}{run[:5_000]}"
        for n, run in enumerate(runs)
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            "=" * 4_496,
            other_text,
            "é" * 9_000,
            f"<{runs[2][70:280]}>",
            texts[1][:320],
        ],
        200,
    )

    text_bytes = f"{other_text} {'=' * 20_000_000} {phrase}".encode()
    assert (
        sum(
            end - start
            for start, end in find_redundant_periods(
                text_bytes, np.array([0, len(text_bytes)]), 200
            )
        )
        > 19_990_000
    )
    (row,) = collect_by_id(
        remove_repeated_substrings(documents(spark, [text_bytes.decode()]))
    ).values()
    assert (row["kept"], len(row["removed"])) == (f"{other_text}  {phrase}".encode(), 1)


def test_duplicate_row_does_not_count_as_repeated_substring(spark):
    text = generate_prose(80, 3)
    rows = collect_by_id(
        remove_repeated_substrings(
            create_docs_with_invalid_ids(spark, text).where("doc_id IS DISTINCT FROM 2")
        )
    )
    assert {doc_id: row["kept"] for doc_id, row in rows.items()} == {1: text.encode()}


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_brute_force(spark, [], 200) == []


def test_rejects_spacing_that_could_miss_repeats(spark):
    with pytest.raises(ValueError, match="spacing"):
        remove_repeated_substrings(documents(spark, []), 200, spacing=99)
