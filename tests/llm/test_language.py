"""Tests for language identification, using two synthetic languages with different alphabets."""

import random

import numpy as np
import pytest

from riskweave.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
    label_language_spans,
)
from riskweave.llm.recurrent import PADDING, ByteTagger
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    table,
    with_clashing_columns,
)

SYLLABLES = {"ka": ["ka", "ki", "tok", "rat"], "ñu": ["ñu", "lé", "mum", "bel"]}
SCHEMA = "doc_id bigint, text string, lang string"


def random_language_text(lang, seed, n_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_language_text(lang, seed, 30), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    invalid_rows = [(50, None, "xx"), (51, "", "xx"), (52, "no language", None)]
    return fit_language_model(
        table(spark, rows + invalid_rows, SCHEMA), LanguageSettings(steps=40)
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(
        *[weights.astype(float) for weights in ByteTagger.random(3, 2, rng).parameters]
    )
    windows = np.array([[0, 1, 2, 1, 0], [2, 2, 1, PADDING, PADDING]], np.uint8).T
    targets = np.array([0, 1])

    def loss(network):
        return -np.log(
            network.probabilities(windows)[:, targets, [0, 1]][windows != PADDING]
        ).mean()

    for index, gradient in enumerate(tagger.gradients(windows, targets)):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        tagger_plus, tagger_minus = (
            ByteTagger(
                *[
                    param + sign * delta if i == index else param
                    for i, param in enumerate(tagger.parameters)
                ]
            )
            for sign in (1, -1)
        )
        assert (loss(tagger_plus) - loss(tagger_minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    rows = [
        (seed, random_language_text(lang, seed, 3), lang)
        for seed in range(100, 120)
        for lang in SYLLABLES
    ]
    mixed_row = (
        0,
        f"{random_language_text('ka', 0, 3000)} {random_language_text('ñu', 0, 9000)}",
        "ñu",
    )
    *monolingual, mixed = identify_languages(
        table(spark, [*rows, mixed_row], SCHEMA), model
    ).collect()
    assert model.languages == ["ka", "ñu"] and all(
        row.lang_pred == row.lang and row.score > 0.8 for row in monolingual
    )
    assert mixed.lang_pred == "ñu" and mixed.lang_scores == pytest.approx(
        {"ka": 2 / 9, "ñu": 7 / 9}, abs=0.03
    )


def test_spans_cover_every_byte_and_detect_language_boundary(spark, model):
    first = random_language_text("ka", 1, 50)
    second = random_language_text("ñu", 1, 50)
    mixed_row, null_row = label_language_spans(
        table(spark, [(1, f"{first} {second}"), (2, None)]), model
    ).collect()
    labels = [
        span.lang for span in mixed_row.lang_spans for _ in range(span.start, span.end)
    ]
    expected = ["ka"] * len(first) + ["ñu"] * (1 + len(second.encode()))
    assert np.mean(np.array(labels) == expected) > 0.9 and null_row.lang_spans == []


def test_texts_without_letters_are_undetermined(spark, model):
    rows = identify_languages(
        with_clashing_columns(table(spark, EDGE_CASE_ROWS), "Score"), model
    ).collect()
    assert_preserves_input_columns(rows)
    for row, (_, text) in zip(rows, EDGE_CASE_ROWS, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_scores) == ("und", 0, None)


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    untrained = fit_language_model(table(spark, [], SCHEMA))
    assert identify_languages(table(spark, [(1, "kaki")]), untrained).first()[2:] == (
        "und",
        0,
        None,
    )
