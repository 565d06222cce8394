"""Tests for the divergence-based quality filter and the weakly supervised classifier. All junk text is synthetic."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.llm import brute_force, plain_quality
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    create_docs_with_invalid_ids,
)
from tests.support import override_limits, get_sample_data_path, to_pandas
from wristwise.llm import queries
from wristwise.llm.divergence import (
    fit_references,
    jensen_shannon_distance,
    judge_by_divergence,
    filter_by_divergence,
)
from wristwise.llm.text_statistics import TokenizedTexts, count_lines
from wristwise.llm.weak_labels import (
    classify_quality,
    estimate_accuracies,
    fit_quality_model,
)


def junk(seed):
    words = generate_prose(200, seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 5),
        " ".join(words[:5] * 40),
    ]


ENGLISH, GERMAN = (
    [generate_prose(60 + 9 * seed, seed, language) for seed in range(40)]
    for language in ("en", "de")
)
KEYWORDS = " ".join(word for word in generate_prose(900, 1).split() if len(word) > 5)
TEXTS = [
    *GERMAN,
    *ENGLISH,
    generate_prose(300, 77, "de"),
    generate_prose(200_000, 78),
    KEYWORDS,
    *junk(79),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus in which a third of the rows are duplicates of a single junk text."""
    lang_col = when(col("doc_id") < len(GERMAN), "de").when(
        col("doc_id") != len(GERMAN), "en"
    )
    return documents(spark, TEXTS + junk(80)[:1] * 30).withColumn("lang", lang_col)


@pytest.fixture(scope="module")
def references(docs):
    return fit_references(docs, common_words=8)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a ", "b\n", "a\n", "\x0b", "é\xa0"]),
            max_size=40,
        ),
        min_size=1,
    )
)
def test_counts_match_brute_force(fragments):
    texts = pa.array(["skipped", *map("".join, fragments)])[1:]
    tokenized = TokenizedTexts.of(texts)
    expected = pd.DataFrame(map(brute_force.base_counts, texts.to_pylist()))
    assert tokenized.count().tolist() == expected.n_words.tolist()
    assert (
        tokenized.count(tokenized.in_repeated_windows()).tolist()
        == expected.n_repeat_words.tolist()
    )
    assert count_lines(texts)[1].tolist() == expected.n_dup_lines.tolist()


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_histograms():
    distances = jensen_shannon_distance(np.array([[4, 0], [0, 7], [3, 3]]), [1, 0])
    np.testing.assert_allclose(distances, [0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_references_are_robust_to_many_junk_duplicates(references):
    assert {reference.language: set(reference.words) for reference in references} == {
        language: set(words) for language, words in COMMON_WORDS.items()
    }
    assert [reference.class_shares[6] for reference in references] == [0, 0]


def test_keeps_prose_regardless_of_language_label_and_drops_junk(docs, references):
    rows = list(collect_by_id(judge_by_divergence(docs, references)).values())
    for row, text in zip(rows, TEXTS):
        assert row.items() >= brute_force.base_counts(text).items()
    assert [row["doc_id"] for row in rows if row["kept"]] == list(range(82))
    unlabelled_row = rows[40]
    mislabelled_row = rows[80]
    keywords_row = rows[82]
    null_row = rows[87]
    assert (unlabelled_row["nearest_lang"], mislabelled_row["nearest_lang"]) == (
        "en",
        "de",
    )
    assert keywords_row["class_distance"] < 0.1 < 0.4 < keywords_row["word_distance"]
    assert [
        null_row[name] for name in ("nearest_lang", "class_distance", "word_distance")
    ] == [None] * 3
    filtered_df = filter_by_divergence(docs, references)
    assert (filtered_df.dtypes, list(collect_by_id(filtered_df))) == (
        docs.dtypes,
        list(range(82)),
    )


def test_distances_and_verdicts_match_brute_force_across_junk_ratios(spark, references):
    texts = [
        generate_prose(n, n, "de" if n % 2 else "en") + " " + junk(n)[n % 3][: 6 * n]
        for n in range(15, 120)
    ]
    texts += [
        generate_prose(300, n) + " " + junk(n)[n % 3][: 40 * n] for n in range(30)
    ]
    rows = list(
        collect_by_id(judge_by_divergence(documents(spark, texts), references)).values()
    )
    expected = [
        plain_quality.divergence_verdict(text, list(references)) for text in texts
    ]
    assert [{name: row[name] for name in expected[0]} for row in rows] == list(
        map(pytest.approx, expected)
    )
    assert 20 < sum(row["kept"] for row in rows) < len(rows) - 20


def test_nearest_language_tie_resolves_to_first_reference(spark, references):
    tied_references = [
        replace(list(references)[1], language=name) for name in ("zz", "aa")
    ]
    assert (
        collect_by_id(
            judge_by_divergence(documents(spark, ENGLISH[9:10]), tied_references)
        )[0]["nearest_lang"]
        == "zz"
    )


def test_base_rule_thresholds_for_language_without_reference(spark, references):
    def make_number_text(n):
        return " ".join(map(str, range(n)))

    texts = [
        make_number_text(19),
        make_number_text(20),
        f"{make_number_text(85)} {make_number_text(15)}",
        f"{make_number_text(84)} {make_number_text(15)}",
    ]
    rows = collect_by_id(
        judge_by_divergence(
            documents(spark, texts).withColumn("lang", lit("xx")), references
        )
    )
    assert [not row["base_failed"] for row in rows.values()] == [
        False,
        True,
        True,
        False,
    ]
    assert [row["kept"] for row in rows.values()] == [False, True, False, False]


def test_language_without_reference_falls_back_to_character_classes(spark, references):
    docs_df = documents(spark, [ENGLISH[20], *junk(81)[:2]]).withColumn(
        "lang", lit("xx")
    )
    rows = collect_by_id(judge_by_divergence(docs_df, list(references))).values()
    assert [(row["kept"], row["word_distance"]) for row in rows] == [
        (True, None),
        (False, None),
        (False, None),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_rare_language_is_scored_against_its_own_reference(spark, broadcast_rows):
    keywords = " ".join(
        word for word in generate_prose(900, 1, "de").split() if len(word) > 5
    )
    rare_lang_texts = [*GERMAN[30:36], keywords, junk(82)[0]]
    docs_df = documents(spark, rare_lang_texts + ENGLISH[:10] * 900)
    docs_df = docs_df.withColumn(
        "lang", when(col("doc_id") < len(rare_lang_texts), "de").otherwise("en")
    )
    fitted_references = fit_references(docs_df)
    with override_limits(spark, broadcast_rows=broadcast_rows):
        rows = list(
            collect_by_id(judge_by_divergence(docs_df, fitted_references)).values()
        )
        filtered_df = filter_by_divergence(docs_df, fitted_references)
    assert [row["doc_id"] for row in rows if not row["kept"]] == [6, 7]
    assert {row["nearest_lang"] for row in rows[:6]} == {"de"}
    assert [reference.language for reference in fitted_references] == ["en", "de"]
    assert (filtered_df.dtypes, filtered_df.count()) == (docs_df.dtypes, len(rows) - 2)


@pytest.mark.parametrize("judge", [judge_by_divergence, classify_quality])
def test_classifies_every_input_row_and_handles_empty_input(spark, judge):
    result_df = (
        judge(create_docs_with_invalid_ids(spark, ENGLISH[5]))
        .orderBy("doc_id", "kept")
        .select("doc_id", "kept")
    )
    assert list(map(tuple, result_df.collect())) == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
        (2, True),
    ]
    assert collect_by_id(judge(documents(spark, []))) == {}


def test_expectation_maximisation_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [model.good_share, *model.accuracies], [0.7, *accuracies], atol=0.015
    )
    model_predictions = model.posterior(votes) > 0.5
    majority_predictions = votes.sum(axis=1) >= 0
    assert (model_predictions == (true_labels[:, 0] > 0)).mean() > (
        majority_predictions == (true_labels[:, 0] > 0)
    ).mean() + 0.02


def test_classifier_scores_unseen_texts_when_all_labelling_functions_abstain(spark):
    training_df = documents(
        spark, [*ENGLISH, *GERMAN, *(text for seed in range(8) for text in junk(seed))]
    )
    model = fit_quality_model(training_df, training_rows=90)
    np.testing.assert_array_equal(
        model.weights,
        fit_quality_model(training_df.repartition(4), training_rows=90).weights,
    )
    unseen_texts = [
        generate_prose(12, 500),
        generate_prose(200_000, 501, "de"),
        junk(502)[0][:90],
        *junk(503),
        None,
        " ",
    ]
    rows = list(
        collect_by_id(classify_quality(documents(spark, unseen_texts), model)).values()
    )
    assert [row["kept"] for row in rows] == [True, True, *[False] * 7]
    assert not any(rows[0]["votes"] + rows[2]["votes"])
    assert rows[-1]["score"] == rows[-2]["score"] == 0


def test_votes_accuracies_and_scores_match_brute_force_and_min_score_is_inclusive(
    spark,
):
    texts = [
        *ENGLISH[:20],
        *GERMAN[:9],
        *(text for seed in range(4) for text in junk(seed)),
        "\n".join(["a b c."] * 9),
    ]
    texts += [
        generate_prose(12, 1),
        *(f"{generate_prose(100, n)} {junk(n)[n % 4][: 90 * n]}" for n in range(12)),
    ]
    docs_df = documents(spark, texts)
    model = fit_quality_model(docs_df)
    votes = list(map(plain_quality.votes, texts))
    rows, (accuracies, posteriors) = list(
        collect_by_id(classify_quality(docs_df, model)).values()
    ), plain_quality.label(votes)
    assert [row["votes"] for row in rows] == votes
    np.testing.assert_allclose(model.label_model.accuracies, accuracies, atol=1e-7)
    np.testing.assert_allclose(
        [row["posterior"] for row in rows], posteriors, atol=1e-7
    )
    np.testing.assert_allclose(
        [row["score"] for row in rows],
        plain_quality.scores(texts, posteriors),
        atol=0.03,
    )
    thresholded_rows = collect_by_id(
        classify_quality(docs_df, model, min_score=rows[3]["score"])
    )
    assert [row["kept"] for row in thresholded_rows.values()] == [
        row["score"] >= rows[3]["score"] for row in rows
    ]


@pytest.mark.parametrize(
    ("query", "least"),
    [(queries.divergence_quality, 0.94), (queries.weak_label_quality, 0.97)],
)
def test_predictions_agree_with_held_out_labels(spark, query, least):
    source = get_sample_data_path("sf0.01")
    predictions = to_pandas(query(spark, source)).merge(
        pd.read_parquet(f"{source}/labels.parquet")
    )
    assert (predictions.kept == predictions.quality).mean() >= least
    assert predictions[predictions.quality == 0].kept.mean() < 0.1
