"""Gradient-boosted trees: hyperparameters and the fitted model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from riskweave.learning.growth import FEATURES_PER_SPLIT
from riskweave.learning.histograms import (
    NODE_DTYPE,
    concatenate_trees,
    compute_ablation_deltas,
    sigmoid,
    sum_leaf_values,
)
from riskweave.session import limit_feature_batches
from riskweave.sources.files import read_document, write_document


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for gradient-boosted trees with log loss. Each tree fits the gradients of the ensemble so far.

    Splits minimise the squared error of the gradients or, with ``second_order``, the regularised
    second-order approximation of the loss. ``min_split`` and ``min_leaf`` are row counts, and
    ``min_child_weight`` is a sum of Hessians. ``row_share`` and ``feature_share`` control subsampling per
    tree, and ``features`` per split. ``l1`` and ``l2`` regularise leaf values.
    """

    trees: int = 100
    rate: float = 0.1
    depth: int = 3
    features: str = "all"
    min_split: int = 2
    min_leaf: int = 1
    second_order: bool = False
    min_child_weight: float = 0.0
    min_gain: float = 0.0
    row_share: float = 1.0
    feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    bins: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if self.features not in FEATURES_PER_SPLIT:
            raise ValueError(
                f"features must be one of {', '.join(FEATURES_PER_SPLIT)}, not {self.features!r}"
            )
        if min(self.trees, self.depth, self.min_leaf) < 1 or not 2 <= self.bins <= 256:
            raise ValueError(
                "trees, depth and min_leaf must be at least 1, and bins from 2 to 256"
            )
        if not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(
                "row_share and feature_share must be above 0 and at most 1"
            )


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """A fitted tree ensemble. A row's log-odds are ``base_margin`` plus the sum of its leaf values across all trees."""

    base_margin: float
    depth: int
    trees: list[np.ndarray]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        model_data = read_document(spark, path, "trees")
        trees = [
            np.array([tuple(node) for node in tree], NODE_DTYPE)
            for tree in model_data["trees"]
        ]
        return cls(model_data["base_margin"], model_data["depth"], trees)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        trees = [tree.tolist() for tree in self.trees]
        write_document(
            spark,
            {"base_margin": self.base_margin, "depth": self.depth, "trees": trees},
            path,
            "trees",
        )

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the positive-class probability predicted from ``features``."""
        limit_feature_batches(df.sparkSession)
        trees = concatenate_trees(self.trees)
        depth = self.depth
        base_margin = self.base_margin

        @arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            values = (
                features.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(features), -1)
            )
            return pa.array(
                sigmoid(base_margin + sum_leaf_values(trees, values, depth))
            )

        return df.withColumn(output_col, predict_probability("features"))

    def score_variants(
        self, df: DataFrame, baseline: Sequence[float], output_col: str
    ) -> DataFrame:
        """Add an array column whose element ``i`` is the score with only feature ``i`` set to its baseline value."""
        limit_feature_batches(df.sparkSession)
        trees, depth, base_margin, baseline = (
            concatenate_trees(self.trees),
            self.depth,
            self.base_margin,
            np.array(baseline),
        )

        @arrow_udf("array<double>")
        def predict_ablated_probabilities(features: pa.Array) -> pa.Array:
            values = (
                features.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(features), -1)
            )
            leaf_sums = sum_leaf_values(trees, values, depth)[
                :, None
            ] + compute_ablation_deltas(trees, values, depth, baseline)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(baseline)
            return pa.ListArray.from_arrays(
                offsets, sigmoid(base_margin + leaf_sums).ravel()
            )

        return df.withColumn(output_col, predict_ablated_probabilities("features"))

    def strengths(self, n_features: int) -> np.ndarray:
        """Return feature importances, measured as the total split gain per feature."""
        nodes, _ = concatenate_trees(self.trees)
        return np.bincount(nodes["feature"], nodes["gain"], n_features)


def decode_bin_thresholds(
    tree: np.ndarray, bin_edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a copy of the tree with its split thresholds converted from bin indices to feature values."""
    decoded_tree = tree.copy()
    for index in np.flatnonzero(tree["left"] != np.arange(len(tree))):
        decoded_tree["threshold"][index] = bin_edges[tree["feature"][index]][
            int(tree["threshold"][index])
        ]
    return decoded_tree
