"""Tests for toxicity scoring. The insults and their misspellings are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskweave.llm import toxicity
from riskweave.llm.toxicity import (
    SubwordBags,
    drop_toxic,
    fit_toxicity_model,
    ngram_buckets,
    score_toxicity,
)
from riskweave.llm.training import Sample, softmax
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    random_text,
    table,
    with_clashing_columns,
    words_of,
)

HARMLESS = random_text("harmless", 300).split()
INSULTS = ["grumbleworm", "snarkface", "dolthead"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def message(seed, *extra_words):
    rng = random.Random(seed)
    words = [*rng.choices(HARMLESS, k=40), *extra_words]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, message(i, *[INSULTS[i % 3]] * (i % 4 == 0))) for i in range(240)]
    labels = [(i, int(i % 4 == 0)) for i in range(240)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (901, 1),
        (999, 0),
    ]
    return fit_toxicity_model(
        with_clashing_columns(table(spark, rows + EDGE_CASE_ROWS)),
        table(spark, labels, LABELS_SCHEMA),
    )


@pytest.fixture(scope="module")
def unprojected():
    texts = {
        i: message(i, *[INSULTS[i % 3]] * (i % 4 == 0)).encode() for i in range(240)
    }
    return toxicity.train_on_sample(
        Sample.of([(i, int(i % 4 == 0)) for i in texts], texts),
        toxicity.ToxicitySettings(),
    )


def test_detects_unseen_misspellings_and_keeps_clean_texts(spark, model):
    misspellings = [
        ("grumblew0rm", "SNARKFACES!"),
        ("doltheaad", "snarkfase"),
        ("grummbleworm", "d0lthead"),
    ]
    rows = [
        (i, message(1000 + i, *words))
        for i, words in enumerate([*misspellings, *[()] * 40])
    ]
    assert [
        row.doc_id for row in drop_toxic(table(spark, rows), model).collect()
    ] == list(range(3, 43))


def test_score_is_softmax_of_mean_embedding(unprojected):
    model = unprojected
    text = message(7, "doltheads", "é")
    buckets, _ = ngram_buckets(pa.array([word.encode() for word in words_of(text)]))
    assert len(buckets) == sum(
        max(len(word.encode()) + 3 - size, 0)
        for word in words_of(text)
        for size in range(3, 7)
    )
    embeddings = dict(zip(model.buckets, model.embeddings, strict=True))
    mean_embedding = sum(embeddings.get(bucket, 0) for bucket in buckets) / len(buckets)
    expected = softmax(mean_embedding @ model.weights + model.bias)[1]
    assert model.score(pa.array([text.encode()])).to_pylist() == pytest.approx(
        [expected], abs=1e-5
    )


def test_embedding_projection_preserves_scores(unprojected):
    texts = pa.array(
        [b"", *[message(500 + i, *INSULTS[: i % 4]).encode() for i in range(20)]]
    )
    projected = unprojected.projected()
    assert (unprojected.embeddings.shape[1], projected.embeddings.shape[1]) == (8, 1)
    assert projected.score(texts) == unprojected.score(texts)


def test_spread_is_transpose_of_average(monkeypatch):
    monkeypatch.setattr(toxicity, "LOT_SIZE", 4)
    rng = np.random.default_rng(0)
    bags = SubwordBags.of(pa.array([b"aa bb aa", b"", b"bb cccc"]))
    per_text = rng.normal(size=3)
    per_subword = rng.normal(size=bags.n_subwords)
    assert per_text @ bags.average(per_subword) == pytest.approx(
        bags.spread(per_text) @ per_subword
    )


def test_edge_case_rows_are_scored_and_texts_without_words_score_zero(spark, model):
    rows = score_toxicity(
        with_clashing_columns(table(spark, EDGE_CASE_ROWS), "score"), model
    ).collect()
    assert_preserves_input_columns(rows)
    for row, (_, text) in zip(rows, EDGE_CASE_ROWS, strict=True):
        assert 0 <= row.score <= bool(words_of(text)) and row.predicted == (
            row.score >= 0.7
        )


def test_single_class_training_data_yields_neutral_scores(spark):
    documents = table(spark, [(1, message(1)), (2, message(2))])
    untrained = fit_toxicity_model(
        documents, table(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    )
    assert [row[2:] for row in score_toxicity(documents, untrained).collect()] == [
        (0.5, 0)
    ] * 2
