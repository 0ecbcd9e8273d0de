"""Tests for per-feature effects on model scores."""

from dataclasses import replace

import numpy as np
import pytest

from riskweave.learning.histograms import concatenate_trees, sigmoid, sum_leaf_values
from riskweave.learning.models import fit_model
from riskweave.learning.reasons import compute_feature_effects
from riskweave.learning.trees import BoostedTrees
from tests.support import physical_plan
from tests.test_learners import as_matrix, make_classification_data


@pytest.mark.parametrize("condition", ["true", "tag = 1"])
def test_tree_feature_effects_match_rescoring_without_python_udfs(spark, condition):
    (features, tags), baseline = make_classification_data(300, width=4), [
        5.0,
        2.5,
        11.0,
        4.0,
    ]
    matrix = as_matrix(spark, features, tags)
    model = fit_model(
        matrix.where(condition), BoostedTrees(trees=20, depth=6, min_leaf=3)
    )
    model = replace(model, trees=model.trees * 15)
    effects_df = compute_feature_effects(matrix, {"trees": model}, baseline)
    assert "Python" not in physical_plan(effects_df)

    def score(rows):
        return sigmoid(
            model.base_margin
            + sum_leaf_values(concatenate_trees(model.trees), rows, model.depth)
        )

    expected = [
        score(features) - score(np.where(feature_mask, baseline, features))
        for feature_mask in np.eye(4)
    ]
    assert np.array_equal(
        effects_df.toPandas().pivot(
            index="feature", columns="uid", values="trees_effect"
        ),
        expected,
    )
