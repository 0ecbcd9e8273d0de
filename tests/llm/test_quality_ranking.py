"""Tests for pairwise quality ranking. Low-quality texts are deliberately corrupted."""

from collections import Counter

import numpy as np
import pytest

from riskweave.llm.quality_ranking import (
    fit_bradley_terry,
    fit_quality_model,
    low_quality_fraction,
    preferences_from_labels,
    rank_quality,
    threshold_by_quantile,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    random_text,
    table,
    with_clashing_columns,
    words_of,
)

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text[:12] * 30,
]


def mixed_texts(doc_ids):
    return [
        (
            i,
            (
                TEXT_CORRUPTIONS[i % 3](random_text(i, 40))
                if i % 4 == 0
                else random_text(i, 30 + i % 30)
            ),
        )
        for i in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    pairs = [(i, i // 4 * 4) for i in range(80) if i % 4] + [
        (1, 0),
        (None, 0),
        (1, 999),
        (1, 901),
        (908, 0),
    ]
    documents = with_clashing_columns(
        table(spark, mixed_texts(range(80)) + EDGE_CASE_ROWS)
    )
    return fit_quality_model(
        documents, table(spark, pairs, "winner_id bigint, loser_id bigint")
    )


def test_bradley_terry_recovers_weights_from_simulated_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    diffs = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(diffs)) < 1 / (1 + np.exp(-diffs @ weights))
    assert fit_bradley_terry(
        np.where(first_wins[:, None], diffs, -diffs), 1e-6
    ) == pytest.approx(weights, abs=0.05)


def test_preference_pairs_scale_linearly_and_use_every_label(spark):
    rows = [(i, int(i >= 10)) for i in range(50)] + [
        (3, 0),
        (None, 1),
        (60, None),
        (61, 5),
    ]
    labels = table(spark, rows, "doc_id bigint, quality int")
    winners, losers = map(
        Counter,
        zip(*preferences_from_labels(labels, opponents=3).collect(), strict=True),
    )
    assert winners == dict.fromkeys(range(10, 50), 3) and losers == dict.fromkeys(
        range(10), 12
    )
    assert low_quality_fraction(labels) == pytest.approx(0.2)


def test_unseen_low_quality_texts_fall_below_quantile_threshold(spark, model):
    rows = threshold_by_quantile(
        rank_quality(table(spark, mixed_texts(range(100, 200))), model), 0.25
    ).collect()
    assert len(rows) == 100 and all(
        row.predicted == (row.doc_id % 4 > 0) == (row.score >= 0.7) for row in rows
    )


@pytest.mark.parametrize(
    ("share", "n_accepted"), [(0, 5), (0.2, 4), (0.6, 4), (0.8, 1), (1, 0)]
)
def test_ties_at_quantile_threshold_are_accepted(spark, share, n_accepted):
    ranked = table(
        spark, [[None], [-900.0], [1.0], [1.0], [1.0], [900.0]], "strength double"
    )
    rows = threshold_by_quantile(ranked, share).collect()
    assert [row.predicted for row in rows] == [0] * (6 - n_accepted) + [1] * n_accepted
    assert rows[0].score == 0 and all(0 <= row.score <= 1 for row in rows)


def test_strength_is_null_only_for_texts_without_words(spark, model):
    rows = rank_quality(
        with_clashing_columns(table(spark, EDGE_CASE_ROWS), "strength"), model
    ).collect()
    assert_preserves_input_columns(rows)
    assert [row.strength is not None for row in rows] == [
        bool(words_of(text)) for _, text in EDGE_CASE_ROWS
    ]
