"""Tests for the learners, using synthetic feature matrices."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import FMClassifier
from pyspark.sql.functions import col, explode, lit, sequence

from riskweave.features.matrix import FeatureMatrix
from riskweave.learning import boosting, newton, passes, training_set
from riskweave.learning.binning import compute_bin_edges
from riskweave.learning.histograms import concatenate_trees, sigmoid, sum_leaf_values
from riskweave.learning.logistic import Logistic
from riskweave.learning.mllib import Forest, MllibClassifier
from riskweave.learning.models import Scorer, fit_model, fit_models, with_settings
from riskweave.learning.trees import BoostedTrees
from riskweave.operators.folds import assign_folds
from riskweave.presets import BEHAVIOUR_LEARNERS, SEARCH_SPACES
from tests import brute_force
from tests.support import spark_settings

SUBSAMPLED_TREES = BoostedTrees(
    trees=30,
    rate=0.3,
    depth=5,
    second_order=True,
    l2=1,
    row_share=0.7,
    feature_share=0.7,
)
LEARNERS = {
    "logistic": Logistic(class_weight="balanced"),
    "lasso": Logistic(c=0.1, penalty="l1"),
    "boosted": BoostedTrees(trees=30, rate=0.2),
    "subsampled": SUBSAMPLED_TREES,
    "forest": Forest(trees=20, depth=6),
}


def make_classification_data(n_rows, width=20, seed=0):
    """Generate small integer features and binary tags. The first two features are informative; the last is constant."""
    rng = np.random.default_rng(seed)
    features = rng.integers(-1, 12, (n_rows, width)).astype(float)
    features[:, -1] = 4
    return features, (
        features[:, 0] - features[:, 1] + rng.normal(0, 2, n_rows) > 3
    ).astype(int)


def as_matrix(spark, features, tags):
    rows = list(zip(range(len(tags)), tags.tolist(), features.tolist(), strict=True))
    df = spark.createDataFrame(rows, "uid bigint, tag int, features array<double>")
    return FeatureMatrix(
        assign_folds(df), [f"f{index}" for index in range(features.shape[1])]
    ).stored()


def predict_scores(model, matrix):
    return np.array(
        [
            row.score
            for row in sorted(model.score(matrix.rows).select("uid", "score").collect())
        ]
    )


@pytest.fixture(scope="module")
def matrix(spark):
    return as_matrix(spark, *make_classification_data(900))


def test_boosting_matches_brute_force(spark):
    features, tags = make_classification_data(400, width=5)
    baseline = BoostedTrees(trees=10, rate=0.3, min_leaf=12)
    learners = {
        "plain": baseline,
        "shorter": replace(baseline, trees=4),
        "large splits": replace(baseline, min_split=120),
        "stumps": replace(baseline, depth=1),
        "penalised": replace(
            baseline,
            min_leaf=1,
            second_order=True,
            l1=0.5,
            l2=2,
            min_child_weight=3,
            min_gain=0.8,
        ),
    }
    train_matrix = as_matrix(spark, features, tags)
    for name, model in fit_models([train_matrix], learners)[0].items():
        expected = brute_force.boosted_probabilities(features, tags, learners[name])
        assert predict_scores(model, train_matrix) == pytest.approx(
            expected, abs=1e-6
        ), name


@pytest.mark.slow
def test_boosting_preset_and_search_candidates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    # Use enough feature combinations that 1,000 trees do not exhaust the gain and start splitting on rounding error.
    features = rng.integers(0, 4, (1500, 4)).astype(float)
    tags = (
        features[:, 0] * features[:, 1] - features[:, 2] + rng.normal(0, 4, 1500) > 0
    ).astype(int)
    learners = {"standard": BEHAVIOUR_LEARNERS["boosted"]} | {
        f"{model} {setting} {candidate}": with_settings(
            SEARCH_SPACES[model].base, {setting: candidate}
        )
        for model in ("boosted", "subsampled")
        for setting, candidates in SEARCH_SPACES[model].candidates.items()
        for candidate in candidates
        if setting not in ("features", "row_share", "feature_share")
    }
    expected = {
        learner: brute_force.boosted_probabilities(features, tags, learner)
        for learner in set(learners.values())
    }
    for name, model in fit_models([as_matrix(spark, features, tags)], learners)[
        0
    ].items():
        actual = sigmoid(
            model.base_margin
            + sum_leaf_values(concatenate_trees(model.trees), features, model.depth)
        )
        assert len(model.trees) == learners[name].trees
        assert actual == pytest.approx(expected[learners[name]], abs=1e-9), name


def test_trees_respect_size_limits_and_leaf_values_match_newton_steps(spark):
    features, tags = make_classification_data(400, width=5)
    learner = BoostedTrees(trees=30, rate=0.2, depth=5, min_leaf=7)
    model = fit_model(as_matrix(spark, features, tags), learner)
    assert len(model.trees) == learner.trees

    margins = np.full(len(tags), model.base_margin)
    for tree in model.trees:
        node_ids = np.zeros(len(tags), int)
        for _ in range(learner.depth):
            goes_right = (
                features[np.arange(len(tags)), tree["feature"][node_ids]]
                > tree["threshold"][node_ids]
            )
            node_ids = tree["left"][node_ids] + goes_right
        probabilities = 1 / (1 + np.exp(-margins))
        for leaf in np.unique(node_ids):
            in_leaf = node_ids == leaf
            newton_step = (tags - probabilities)[in_leaf].sum() / (
                probabilities * (1 - probabilities)
            )[in_leaf].sum()
            assert tree["left"][leaf] == leaf and in_leaf.sum() >= learner.min_leaf
            assert tree["value"][leaf] == pytest.approx(
                learner.rate * newton_step, abs=1e-5
            )
        margins += tree["value"][node_ids]


def test_binning_handles_skewed_and_low_cardinality_features(spark):
    rng = np.random.default_rng(0)
    skewed_values = np.where(rng.random(20_000) < 0.8, -1, rng.lognormal(size=20_000))
    features = np.column_stack([skewed_values, np.minimum(np.arange(20_000), 3)])
    skewed_edges, discrete_edges = compute_bin_edges(
        {
            0: training_set.TrainingSet.of(
                as_matrix(spark, features, np.arange(20_000) % 2)
            )
        },
        64,
    )[0]
    bin_counts = np.bincount(np.searchsorted(skewed_edges, skewed_values))
    assert (
        55 <= len(bin_counts) <= 64
        and bin_counts[1:].max() < 1.1 * bin_counts[1:].mean()
    )
    assert bin_counts[0] == (skewed_values == -1).sum() and discrete_edges.tolist() == [
        0.5,
        1.5,
        2.5,
    ]


def test_boosting_on_continuous_features_is_invariant_to_partitioning_and_batch_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 4))
    train_matrix = as_matrix(
        spark,
        features,
        (features[:, 0] * features[:, 1] + rng.normal(size=12_000) > 0.5).astype(int),
    )
    learners = {
        "sampled": replace(SUBSAMPLED_TREES, trees=4, depth=3, features="sqrt"),
        "plain": BoostedTrees(trees=3),
    }
    expected = fit_models([train_matrix], learners)[0]
    monkeypatch.setattr(training_set, "MAX_PARTITION_VALUES", 10_000)
    monkeypatch.setattr(passes, "PARTS_PER_SUM", 3)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 5)
    assert training_set.TrainingSet.of(train_matrix).partitions == 5
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}):
        for name, model in fit_models([train_matrix], learners)[0].items():
            assert (
                predict_scores(model, train_matrix).tolist()
                == predict_scores(expected[name], train_matrix).tolist()
            )


def test_boosting_recovers_from_cache_eviction(matrix, monkeypatch):
    learner = BoostedTrees(trees=4)
    expected = predict_scores(fit_model(matrix, learner), matrix)
    original_histograms = boosting._DistributedTrainer._histograms

    def unpersist_and_compute_histograms(self, requests):
        self.blocks.unpersist(True)
        self.state.unpersist(True)
        return original_histograms(self, requests)

    monkeypatch.setattr(
        boosting._DistributedTrainer, "_histograms", unpersist_and_compute_histograms
    )
    monkeypatch.setattr(training_set, "MAX_PARTITION_VALUES", 9000)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 4)
    assert (
        predict_scores(fit_model(matrix, learner), matrix).tolist() == expected.tolist()
    )


def test_classifier_without_weight_support_trains_on_replicated_rows(spark):
    rows = [(1, 1, 9, [0.0]), (2, 0, 1, [0.0])]
    schema = "uid bigint, tag int, copies int, features array<double>"
    weighted_matrix = FeatureMatrix(spark.createDataFrame(rows, schema), ["f"])
    model = fit_model(
        weighted_matrix,
        MllibClassifier(FMClassifier(solver="gd", stepSize=6, maxIter=25)),
    )
    assert predict_scores(model, weighted_matrix) == pytest.approx(0.9, abs=0.02)


@pytest.mark.parametrize(
    "learner",
    [BoostedTrees(trees=5, min_leaf=9), Logistic(class_weight="balanced", tolerance=0)],
)
def test_frequency_weights_are_equivalent_to_repeated_rows(matrix, learner):
    weighted_df = matrix.rows.withColumn("copies", col("uid") % 3 + 1)
    repeated_df = weighted_df.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    ).drop("copies")
    actual, expected = (
        predict_scores(fit_model(replace(matrix, rows=df), learner), matrix)
        for df in (weighted_df, repeated_df)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("n_rows", [50, 600])
def test_logistic_regression_converges_on_correlated_features(spark, n_rows):
    features, tags = make_classification_data(n_rows, width=5)
    features = np.column_stack(
        [features, features[:, 0], 1000 * features[:, 2] + features[:, 1]]
    )
    model = fit_model(
        as_matrix(spark, features, tags),
        Logistic(3, class_weight="balanced", tolerance=0),
    )
    assert [*model.weights, model.intercept] == pytest.approx(
        brute_force.fit_logistic_regression(features, tags, 3), abs=1e-4
    )


def test_logistic_fits_share_data_passes_and_are_partition_invariant(
    matrix, monkeypatch
):
    learners = {
        f"{c} {max_iter}": Logistic(c, iterations=max_iter)
        for c in (0.01, 1, 10)
        for max_iter in (2, 100, 1000)
    }
    folds = [matrix.where(f"fold <> {fold}") for fold in range(3)]
    standalone_models = fit_model(folds[1], learners["10 2"]), fit_model(
        folds[1], learners["10 100"]
    )
    monkeypatch.setattr(training_set, "MAX_PARTITION_VALUES", 5000)
    monkeypatch.setattr(newton, "add_up", add_up_spy := mock.Mock(wraps=newton.add_up))
    batched_models = fit_models(folds, learners)[1]
    assert add_up_spy.call_count < 15
    assert (
        batched_models["10 100"] == batched_models["10 1000"] != batched_models["10 2"]
    )
    for model, expected in zip(
        (batched_models["10 2"], batched_models["10 100"]),
        standalone_models,
        strict=True,
    ):
        assert model.weights == pytest.approx(expected.weights, abs=1e-9)


@pytest.mark.parametrize("name", ["logistic", "lasso", "boosted", "forest"])
def test_constant_features_predict_class_prior(spark, name):
    constant_matrix = as_matrix(spark, np.full((100, 3), -1.0), np.arange(100) % 2)
    assert predict_scores(
        fit_model(constant_matrix, LEARNERS[name]), constant_matrix
    ) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    ("condition", "expected"), [("tag = 0", 0.0), ("tag = 1", 1.0), ("false", 0.5)]
)
def test_single_class_or_empty_training_set_yields_constant_model(
    spark, matrix, out_dir, condition, expected
):
    Scorer(fit_model(matrix.where(condition), Logistic()), matrix.names).save(
        spark, out_dir
    )
    assert set(predict_scores(Scorer.load(spark, out_dir).model, matrix)) == {expected}


@pytest.mark.parametrize(
    "settings", [{"features": "half"}, {"bins": 300}, {"row_share": 0}, {"trees": 0}]
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        BoostedTrees(**settings)
