import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.quality_rules import train_quality_rules
from claimloom.llm.ragged import Ragged
from claimloom.llm.rule_ensemble import RuleEnsemble, train_rule_ensemble
from claimloom.llm.statistics import compute_text_counts
from claimloom.llm.toxicity import train_toxicity
from claimloom.llm.training import Calibration, collect_labelled_sample, sigmoid
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    make_documents_df,
    make_labels_df,
    make_documents,
    odd_documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    words_of,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Synthetic placeholders for toxic words.
INSULTS = ("grobnik", "zwarf", "plonkish", "quaxel")


def base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def insulting(rng, text):
    words = text.split(" ")
    for _ in range(1 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def spoiled(rng, text):
    """Return a low-quality variant of the text: all caps, symbol-heavy or menu-like."""
    all_caps = text.upper().replace(" ", "!! ")
    return rng.choice([all_caps, text.replace(" ", "## "), text.replace(" ", " | ")])


def make_half_labelled_corpus(spark, transform, transformed_label):
    """Generate 400 documents, apply `transform` to every fifth one and label the first 200."""
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(60, 300)) for _ in range(400)]
    texts = [text if n % 5 else transform(rng, text) for n, text in enumerate(texts)]
    labels = [
        (n, 1 - transformed_label if n % 5 else transformed_label) for n in range(200)
    ]
    return make_documents_df(spark, make_documents(texts)), make_labels_df(
        spark, [*labels, (None, 1), (201, None)]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    return train_toxicity(*make_half_labelled_corpus(spark, insulting, 1))


@pytest.fixture(scope="module")
def quality_rules(spark):
    return train_quality_rules(*make_half_labelled_corpus(spark, spoiled, 0))


@pytest.fixture(scope="module")
def ensemble(spark):
    return train_rule_ensemble(*make_half_labelled_corpus(spark, spoiled, 0))


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab é#\n\r\u00a0", max_size=40), max_size=6))
def test_counts_match_brute_force(texts):
    counts = compute_text_counts(Ragged.from_strings(pa.array(texts, pa.string())))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(base_counts, texts)
    )


def test_labelled_sample_respects_limits_and_weights_classes_by_size(spark):
    docs_df, labels_df = make_half_labelled_corpus(spark, insulting, 1)
    sample = collect_labelled_sample(
        docs_df, labels_df, max_rows=30, max_bytes=20_000
    ).to_pandas()
    assert (
        len(sample) <= 30 and sample.text.str.encode("utf-8").map(len).sum() <= 20_000
    )
    assert sample.groupby("label").weight.sum().tolist() == pytest.approx([160, 40])


def test_calibration_recovers_true_parameters_and_zeroes_negative_coefficients():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(2 * scores[:, 0] - 0.1 * scores[:, 1] - 1)
    calibration = Calibration.fit(scores, labels, np.ones(20_000))
    assert [*calibration.coefficients, calibration.intercept] == pytest.approx(
        [2, 0, -1], abs=0.07
    )


def test_toxicity_flags_unseen_toxic_texts_without_false_positives(spark, toxicity):
    flagged_df = toxicity.score(
        make_half_labelled_corpus(spark, insulting, 1)[0]
    ).where("score >= 0.3")
    assert collect_sorted_rows(flagged_df, "doc_id") == [(n,) for n in range(0, 400, 5)]


def test_toxicity_is_case_insensitive_and_does_not_truncate_long_texts(spark, toxicity):
    rng = random.Random(2)
    clean_text = generate_text(rng, 20_000)
    texts = [
        clean_text,
        f"{clean_text} {insulting(rng, generate_text(rng, 1500))}",
        "ZWARF! " * 50,
        "",
        None,
    ]
    scored_df = toxicity.score(make_documents_df(spark, make_documents(texts)))
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert scores[0] < 0.3 <= min(scores[1:3]) and scores[3:] == [0, 0]


def test_toxic_near_duplicates_do_not_mark_benign_words_as_toxic(spark):
    rng = random.Random(3)
    docs_df, labels_df = make_half_labelled_corpus(spark, insulting, 1)
    original = insulting(rng, f"harmless {generate_text(rng, 200)}")
    near_duplicates = [
        (n, apply_random_edits(rng, original, 2), "web") for n in range(1000, 1060)
    ]
    labels_df = labels_df.union(
        make_labels_df(spark, [(n, 1) for n, _, _ in near_duplicates])
    )
    model = train_toxicity(
        docs_df.union(make_documents_df(spark, near_duplicates)), labels_df
    )
    assert b"<grobnik>" in model.toxic and b"<grobnik>" not in model.ordinary
    assert b"<harmless>" not in model.toxic


def test_quality_rules_reject_unseen_low_quality_texts_and_keep_the_rest(
    spark, quality_rules
):
    filtered_df = quality_rules.filter(make_half_labelled_corpus(spark, spoiled, 0)[0])
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(400) if n % 5
    ]
    assert_columns_preserved(filtered_df)


def test_word_count_and_repetition_thresholds_are_inclusive(spark):
    words = [f"w{n}" for n in range(50)]
    texts = [words, words[:49], words[:25] + ["x"] * 25, words[:24] + ["x"] * 26]
    docs_df = make_documents_df(spark, make_documents(map(" ".join, texts)))
    report_df = train_quality_rules(docs_df, make_labels_df(spark, [])).report(docs_df)
    assert collect_sorted_rows(report_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, True, False),
        (2, False, True),
        (3, True, False),
    ]


def test_ensemble_is_sparse_and_classifies_unseen_texts_correctly(spark, ensemble):
    assert 0 < len(ensemble.rules) < 60
    high_quality_df = ensemble.score(
        make_half_labelled_corpus(spark, spoiled, 0)[0]
    ).where("score >= 0.5")
    assert collect_sorted_rows(high_quality_df, "doc_id") == [
        (n,) for n in range(400) if n % 5
    ]


def test_classifiers_filter_rows_and_preserve_columns(spark, toxicity, ensemble):
    non_toxic_df = toxicity.filter(make_half_labelled_corpus(spark, insulting, 1)[0])
    high_quality_df = ensemble.filter(make_half_labelled_corpus(spark, spoiled, 0)[0])
    for filtered_df in (non_toxic_df, high_quality_df):
        assert collect_sorted_rows(filtered_df, "doc_id") == [
            (n,) for n in range(400) if n % 5
        ]
        assert_columns_preserved(filtered_df)


def test_rules_compile_to_weighted_sum(spark):
    model = RuleEnsemble(
        0.5, [("words > 2 AND symbol_share <= 0.1", 2.0), ("words <= 3", -1.0)]
    )
    scored_df = model.score(
        make_documents_df(spark, make_documents(["a b c", "a b #", "a b c d", None]))
    )
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(sigmoid(np.array([1.5, -0.5, 2.5, -0.5])))


def test_scoring_returns_one_row_per_edge_case_document(
    spark, toxicity, quality_rules, ensemble
):
    docs_df = make_documents_df(spark, odd_documents())
    for model in (toxicity, ensemble):
        scored_rows = collect_sorted_rows(model.score(docs_df), "doc_id", "score")
        assert [row[:1] for row in scored_rows] == sort_rows(
            row[:1] for row in odd_documents()
        )
        assert all(0 <= score <= 1 for _, score in scored_rows)
    expected = sort_rows(
        (doc_id, *base_counts(text)) for doc_id, text, _ in odd_documents()
    )
    assert (
        collect_sorted_rows(quality_rules.report(docs_df), "doc_id", *BASE_COUNTS)
        == expected
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 1)], [(1, 0), (3, 0), (4, 1), (4, 0), (7, 1), (9, 1)]]
)
def test_training_handles_edge_case_rows_and_few_labels(spark, labels):
    docs_df = make_documents_df(spark, odd_documents() if labels else [])
    labels = make_labels_df(spark, labels)
    for scored_df in (
        train_toxicity(docs_df, labels).score(docs_df),
        train_rule_ensemble(docs_df, labels).score(docs_df),
        train_quality_rules(docs_df, labels)
        .report(docs_df)
        .withColumnRenamed("probability", "score"),
    ):
        assert scored_df.where("score BETWEEN 0 AND 1").count() == docs_df.count()
