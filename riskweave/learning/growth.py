"""Grow boosted trees sequentially from gradient histograms, using level-wise growth."""

import math
import sys
from collections.abc import Generator
from types import SimpleNamespace

import numpy as np
from pyspark import cloudpickle

from riskweave.learning.blocks import leaf_histogram, with_features, update_margins
from riskweave.learning.histograms import (
    CURVATURE,
    GRADIENT,
    NODE_DTYPE,
    PRECISION,
    ROWS,
    quantise,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Feature subset strategies: each maps the feature count to the number of candidates per split.
FEATURES_PER_SPLIT = {"all": int, "sqrt": math.sqrt, "log2": math.log2}

Solver = Generator[SimpleNamespace, np.ndarray, None]


def grow_trees(
    trees: list[np.ndarray], settings: SimpleNamespace, bin_offsets: np.ndarray
) -> Solver:
    """Return a solver that appends to ``trees``. Gradient histograms sent to it must reflect all trees so far."""
    for tree_id in range(settings.trees):
        trees.append(
            (
                yield from _grow_tree(
                    settings,
                    bin_offsets,
                    np.random.default_rng([settings.seed, tree_id]),
                )
            )
        )


def grow_on_block(block: dict, settings: SimpleNamespace) -> list[np.ndarray]:
    """Grow all trees locally for a single-block training set, whose histograms need no aggregation."""
    trees = []
    n_applied = 0
    margins = np.full(len(block["tag"]), block["base_margin"])
    solver = grow_trees(trees, settings, block["bin_offsets"])
    histogram = None
    while True:
        try:
            request = solver.send(histogram)
        except StopIteration:
            return trees
        margins = update_margins(block, margins, trees[n_applied:])
        n_applied = len(trees)
        histogram = measure_block(block, margins, [], request)


def measure_block(
    block: dict, margins: np.ndarray, newer: list[np.ndarray], request: SimpleNamespace
) -> np.ndarray:
    """Compute a block's partial histogram for a request, after applying the ``newer`` trees to its margins."""
    return leaf_histogram(
        with_features(block, request.features),
        update_margins(block, margins, newer),
        request,
    )


def _grow_tree(
    settings: SimpleNamespace, bin_offsets: np.ndarray, rng: np.random.Generator
) -> Generator:
    width = len(bin_offsets) - 1
    row_seed = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
    tree_features = rng.permutation(width)[
        : max(1, int(settings.feature_share * width))
    ]
    sampling_params = {
        "row_share": settings.row_share,
        "row_draw": row_seed,
        "features": tree_features,
    }

    def build_request(leaves: np.ndarray, level: int) -> SimpleNamespace:
        return SimpleNamespace(tree=tree, leaves=leaves, level=level, **sampling_params)

    tree, leaves = _create_leaves(0, np.zeros((3, 1)), settings), np.zeros(1, np.intp)
    histogram = yield build_request(leaves, 0)
    tree = _create_leaves(0, histogram[:, :, : bin_offsets[1]].sum(axis=2), settings)
    splittable = np.ones(1, bool)
    for level in range(1, settings.depth + 1):
        feature_mask = _sample_split_features(
            tree_features, width, len(splittable), settings, rng
        )[splittable]
        split_idx, gains, best_bins, left, right = _find_best_splits(
            histogram, bin_offsets, feature_mask, settings
        )
        if not len(split_idx):
            break
        parents = leaves[split_idx]
        children = len(tree) + 2 * np.arange(len(split_idx))
        tree = np.concatenate(
            [
                tree,
                _create_leaves(
                    len(tree), np.dstack([left, right]).reshape(3, -1), settings
                ),
            ]
        )
        features = np.searchsorted(bin_offsets, best_bins, side="right") - 1
        tree["feature"][parents], tree["threshold"][parents] = (
            features,
            best_bins - bin_offsets[features],
        )
        tree["left"][parents], tree["gain"][parents] = children, gains
        if level < settings.depth:
            # Histogram subtraction: compute only the smaller child and derive its sibling from the parent.
            right_is_smaller = right[ROWS] < left[ROWS]
            leaves = np.concatenate(
                [children + right_is_smaller, children + ~right_is_smaller]
            )
            splittable = _can_split(
                np.hstack(np.where(right_is_smaller, [right, left], [left, right])),
                settings,
            )
            needs_hist = splittable.reshape(2, -1).any(axis=0)
            if not needs_hist.any():
                break
            smaller_hist = yield build_request(
                leaves[: len(split_idx)][needs_hist], level
            )
            histogram = np.concatenate(
                [smaller_hist, histogram[:, split_idx[needs_hist]] - smaller_hist],
                axis=1,
            )
            histogram, leaves = (
                histogram.compress(splittable[np.tile(needs_hist, 2)], axis=1),
                leaves[splittable],
            )
    return tree


def _can_split(sums: np.ndarray, settings: SimpleNamespace) -> np.ndarray:
    """Return a mask of the leaves with enough rows and Hessian weight for two children."""
    has_enough_rows = sums[ROWS] >= max(settings.min_split, 2 * settings.min_leaf)
    return has_enough_rows & (sums[CURVATURE] >= 2 * settings.min_child_weight)


def _create_leaves(
    first_node_id: int, sums: np.ndarray, settings: SimpleNamespace
) -> np.ndarray:
    """Create a leaf for each column of ``sums``, with a Newton step on the regularised log loss as its value."""
    nodes = np.zeros(sums.shape[1], NODE_DTYPE)
    nodes["left"], nodes["threshold"] = first_node_id + np.arange(len(nodes)), np.inf
    steps = _soft_threshold(sums[GRADIENT], settings.l1) / np.maximum(
        sums[CURVATURE] + settings.l2, PRECISION
    )
    nodes["value"] = quantise(settings.rate * steps)
    return nodes


def _sample_split_features(
    tree_features: np.ndarray,
    width: int,
    n_leaves: int,
    settings: SimpleNamespace,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each leaf's split candidates from the tree's features and return a (leaf, feature) mask."""
    n_candidates = max(
        1, int(FEATURES_PER_SPLIT[settings.features](len(tree_features)))
    )
    mask = np.zeros((n_leaves, width), bool)
    selected = np.arange(len(tree_features)) < n_candidates
    mask[:, tree_features] = (
        selected
        if selected.all()
        else rng.permuted(np.tile(selected, (n_leaves, 1)), axis=1)
    )
    return mask


def _find_best_splits(
    histogram: np.ndarray,
    bin_offsets: np.ndarray,
    feature_mask: np.ndarray,
    settings: SimpleNamespace,
) -> tuple[np.ndarray, ...]:
    """Return each leaf's best split, if its gain is positive: leaf index, gain, last left bin, left and right sums."""
    parent = histogram[:, :, : bin_offsets[1]].sum(axis=2, keepdims=True)
    # Each feature's bins sum to the leaf total, so subtracting it resets the cumulative sum at feature boundaries.
    left = histogram.copy()
    left[:, :, bin_offsets[1:-1]] -= parent
    np.cumsum(left, axis=2, out=left)

    # Skip empty bins, which would duplicate the previous split candidate.
    is_candidate = (histogram[ROWS] > 0) & feature_mask.repeat(
        np.diff(bin_offsets), axis=1
    )
    candidates = np.flatnonzero(is_candidate)
    gains = np.zeros(is_candidate.shape)
    candidate_parents = parent[:, :, 0].repeat(
        np.count_nonzero(is_candidate, axis=1), axis=1
    )
    gains.ravel()[candidates] = _split_gain(
        left.reshape(3, -1).take(candidates, axis=1), candidate_parents, settings
    )
    split_idx = np.flatnonzero(gains.max(axis=1) > 0)
    bins = gains.argmax(axis=1)[split_idx]
    return (
        split_idx,
        gains[split_idx, bins],
        bins,
        left[:, split_idx, bins],
        parent[:, split_idx, 0] - left[:, split_idx, bins],
    )


def _split_gain(
    left: np.ndarray, parent: np.ndarray, settings: SimpleNamespace
) -> np.ndarray:
    """Return the gain of each candidate split, or 0 if it violates the constraints in ``settings``."""

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        denominator = sums[CURVATURE if settings.second_order else ROWS] + settings.l2
        return _soft_threshold(sums[GRADIENT], settings.l1) ** 2 / np.maximum(
            denominator, PRECISION
        )

    right = parent - left
    parent_score = score_leaf(parent)
    gain = score_leaf(left) + score_leaf(right) - parent_score
    is_valid = (gain > settings.min_gain + 1e-12 * parent_score) & (
        parent[ROWS] >= settings.min_split
    )
    is_valid &= np.minimum(left[ROWS], right[ROWS]) >= settings.min_leaf
    if settings.min_child_weight:
        is_valid &= (
            np.minimum(left[CURVATURE], right[CURVATURE]) >= settings.min_child_weight
        )
    return gain * is_valid


def _soft_threshold(gradient: np.ndarray, l1: float) -> np.ndarray:
    return gradient - np.clip(gradient, -l1, l1) if l1 else gradient
