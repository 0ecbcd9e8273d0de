"""Tests for the class-based language model, using a synthetic grammar with three word classes."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from riskweave.llm import word_classes
from riskweave.llm.class_model import (
    ClassModelSettings,
    fit_class_model,
    score_likelihood,
)
from riskweave.llm.word_classes import ContextCounts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    random_text,
    table,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows

WORD_CLASSES = [
    ["the", "a", "my", "that"],
    ["cat", "dog", "fox", "hen", "owl"],
    ["sees", "likes", "bites", "hears"],
]
SETTINGS = ClassModelSettings(classes=6, endings=4, exchange_steps=12, lexicon_words=15)


def random_clauses(seed, n_clauses=12):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(class_words)
        for _ in range(n_clauses)
        for class_words in WORD_CLASSES
    )


TRAINING = [
    (doc_id, f"{random_clauses(doc_id)} {random_text(doc_id % 50, 2)}")
    for doc_id in range(80)
]
TRAINING += [(80, None), (81, "THE the"), (81, "THE the")]


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(with_clashing_columns(table(spark, TRAINING)), SETTINGS)


def get_word_classes(model, words):
    units, _ = model.bigrams.lexicon.look_up(
        pa.array([word.encode() for word in words], pa.binary())
    )
    return model.bigrams.classes[units].tolist()


def test_exchange_clustering_separates_parts_of_speech(model):
    class_sets = [
        set(get_word_classes(model, class_words)) for class_words in WORD_CLASSES
    ]
    assert sum(map(len, class_sets)) == len(set().union(*class_sets))


def test_reassignment_gain_equals_likelihood_delta():
    sequence = np.random.default_rng(0).integers(0, 7, 400)
    bigrams = np.zeros((7, 7))
    np.add.at(bigrams, (sequence, np.roll(sequence, 1)), 1)

    def count_contexts(classes):
        one_hot = np.eye(4)[classes]
        return ContextCounts(
            classes, bigrams @ one_hot, bigrams.T @ one_hot, np.diag(bigrams)
        )

    baseline = count_contexts(np.array([0, 1, 2, 3, 1, 2, 2]))
    for unit, gains in enumerate(baseline.gains(np.arange(7), baseline.transitions)):
        likelihoods = [
            count_contexts(
                np.where(np.arange(7) == unit, target, baseline.classes)
            ).likelihood
            for target in range(4)
        ]
        assert gains - gains[baseline.classes[unit]] == pytest.approx(
            np.array(likelihoods) - baseline.likelihood, abs=1e-8
        )


def test_scores_match_python_reference(spark, model):
    counts = Counter(token for _, text in TRAINING for token in [*words_of(text), None])
    transition_counts = np.zeros((6, 6))
    for _, text in TRAINING:
        for transition in pairwise([0, *get_word_classes(model, words_of(text)), 0]):
            transition_counts[transition] += 1
    oov_classes = model.bigrams.classes[-SETTINGS.endings :]
    class_totals = transition_counts.sum(0) + np.bincount(
        [0, *get_word_classes(model, filter(None, counts)), *oov_classes], minlength=6
    )
    transition_probs = (transition_counts + 6 * class_totals / class_totals.sum()) / (
        transition_counts.sum(1, keepdims=True) + 6
    )

    def compute_expected_row(doc_id, text):
        token_counts = np.array([counts[token] for token in [*words_of(text), None]])
        class_ids = [0, *get_word_classes(model, words_of(text)), 0]
        score = np.log10(
            transition_probs[class_ids[:-1], class_ids[1:]]
            * (token_counts + 1)
            / class_totals[class_ids[1:]]
        ).sum()
        unigram_score = np.log10(
            (token_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        return (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            unigram_score,
            score,
            10 ** (-score / len(token_counts)),
        )

    rows = TRAINING + EDGE_CASE_ROWS
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    result_df = score_likelihood(with_clashing_columns(table(spark, rows)), model)
    assert_same_rows(result_df, [compute_expected_row(*row) for row in rows])


def test_scores_depend_on_word_order_but_not_lexicon_size_or_partitioning(
    spark, model, monkeypatch
):
    words = random_clauses("unseen", 40).split()
    documents_df = table(
        spark,
        enumerate(
            [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
        ),
    )
    original, shuffled = sorted(score_likelihood(documents_df, model).collect())
    assert shuffled.score < original.base_score < original.score and math.isclose(
        original.base_score, shuffled.base_score
    )

    monkeypatch.setattr(word_classes, "BIGRAMS_AT_ONCE", 10)
    refitted_model = fit_class_model(
        table(spark, TRAINING).repartition(5), replace(SETTINGS, lexicon_words=1000)
    )
    assert_same_rows(
        score_likelihood(documents_df, refitted_model), [original, shuffled]
    )


@pytest.mark.parametrize("lexicon_words", [0, 8])
def test_frequent_words_outside_lexicon_keep_class_assignments(
    spark, model, as_if_large, lexicon_words
):
    refitted_model = fit_class_model(
        table(spark, TRAINING), replace(SETTINGS, lexicon_words=lexicon_words)
    )
    assert refitted_model.bigrams.classes.tolist() == model.bigrams.classes.tolist()
    documents_df = table(spark, TRAINING + EDGE_CASE_ROWS)
    assert_same_rows(
        score_likelihood(documents_df, refitted_model),
        score_likelihood(documents_df, model).collect(),
    )


def test_long_words_with_shared_suffix_are_clustered_by_context(spark, model):
    long_words = {
        word: word + "!" * 60 for class_words in WORD_CLASSES for word in class_words
    }
    rows = [
        (doc_id, " ".join(long_words.get(word, word) for word in words_of(text)))
        for doc_id, text in TRAINING
    ]
    result_df = score_likelihood(
        table(spark, rows), fit_class_model(table(spark, rows), SETTINGS)
    )
    assert_same_rows(
        result_df, score_likelihood(table(spark, TRAINING), model).collect()
    )


def test_frequent_words_are_clustered_individually_in_large_vocabulary(spark):
    n_words = 140_000
    texts = [
        " ".join(f"{number}ing" for number in range(start, start + 100))
        for start in range(0, n_words, 100)
    ] * 2
    fitted_model = fit_class_model(
        table(spark, enumerate(texts)),
        ClassModelSettings(6, min_count=2, exchange_steps=1),
    )
    assert fitted_model.bigrams.lexicon.n_single == n_words

    unit_by_word = {
        row.word.decode(): row.unit for row in fitted_model.vocabulary.collect()
    }
    transition_counts = np.zeros((6, 6))
    assert sorted(unit_by_word.values()) == list(range(1, n_words + 1))
    for text in texts:
        class_ids = fitted_model.bigrams.classes[
            [0, *map(unit_by_word.get, text.split()), 0]
        ]
        np.add.at(transition_counts, (class_ids[:-1], class_ids[1:]), 1)
    class_priors = (
        fitted_model.bigrams.class_totals / fitted_model.bigrams.class_totals.sum()
    )
    assert fitted_model.bigrams.transitions == pytest.approx(
        (transition_counts + 6 * class_priors)
        / (transition_counts.sum(1, keepdims=True) + 6)
    )


def test_model_fitted_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    row = score_likelihood(
        table(spark, [(1, "two words")]), fit_class_model(table(spark, []))
    ).first()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
