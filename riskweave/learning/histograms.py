"""NumPy routines that boosting tasks run on their local rows.

*Trees* are stored as a pair of a node array and the indices of the roots in it.
A node's right child immediately follows its left child; a leaf's left child index points to itself.
A *histogram* has the shape (statistic, leaf, bin), with the bins of all features concatenated.
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("left", "i4"),
        ("threshold", "f8"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)

# Quantisation step for gradients and leaf values. Sums of up to 2^27 of them are exact and order-independent.
PRECISION = 2.0**-26
LARGEST_EXACT_SUM = 2.0**53 * PRECISION

# Indices of the per-bin histogram statistics: gradient sum, Hessian sum and row count.
GRADIENT, CURVATURE, ROWS = range(3)

# Approximate number of array elements per batch, chosen to fit in the CPU cache.
CELLS_PER_BATCH = 2**16


def quantise(values: np.ndarray | float) -> np.ndarray:
    """Round values to the nearest multiple of ``PRECISION``."""
    return np.rint(values / PRECISION) * PRECISION


def concatenate_trees(trees: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate per-tree node arrays and return the combined array with the root indices."""
    sizes = np.array([len(tree) for tree in trees], np.intp)
    roots = np.cumsum(sizes) - sizes
    nodes = np.frombuffer(bytearray().join(trees), NODE_DTYPE)
    nodes["left"] += np.repeat(roots, sizes)
    return nodes, roots


def traverse_trees(
    trees: tuple[np.ndarray, np.ndarray], rows: np.ndarray, depth: int
) -> np.ndarray:
    """Return the index of the node that each row reaches in each tree, with shape (tree, row)."""
    nodes, roots = trees
    features = nodes["feature"].astype(np.intp)
    left = nodes["left"].astype(np.intp)
    thresholds = nodes["threshold"].copy()
    flat_rows = rows.ravel()
    offsets = np.arange(len(rows)) * rows.shape[1]
    node_ids = np.repeat(roots[:, None], len(rows), axis=1)
    for _ in range(depth):
        node_ids = left.take(node_ids) + (
            flat_rows.take(offsets + features.take(node_ids))
            > thresholds.take(node_ids)
        )
    return node_ids


def sum_leaf_values(
    trees: tuple[np.ndarray, np.ndarray], rows: np.ndarray, depth: int
) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    values = trees[0]["value"].copy()
    batch_size = CELLS_PER_BATCH // (len(trees[1]) + 1) + 1
    sums = np.zeros(len(rows))
    for i in range(0, len(sums), batch_size):
        sums[i : i + batch_size] = values[
            traverse_trees(trees, rows[i : i + batch_size], depth)
        ].sum(axis=0)
    return sums


def compute_ablation_deltas(
    trees: tuple[np.ndarray, np.ndarray],
    rows: np.ndarray,
    depth: int,
    baseline: np.ndarray,
) -> np.ndarray:
    """Return the change in ``sum_leaf_values`` per row and feature when only that feature is set to its baseline."""
    deltas = np.zeros(rows.shape)
    batch_size = CELLS_PER_BATCH // (len(trees[1]) + 1) + 1
    for i in range(0, len(rows), batch_size):
        for flat_indices, leaf_deltas in _find_path_divergences(
            trees, rows[i : i + batch_size], depth, baseline
        ):
            np.add.at(deltas[i : i + batch_size].ravel(), flat_indices, leaf_deltas)
    return deltas


def _find_path_divergences(
    trees: tuple[np.ndarray, np.ndarray],
    rows: np.ndarray,
    depth: int,
    baseline: np.ndarray,
) -> list[tuple]:
    """Return, per level, the flat indices in ``rows`` whose ablation first changes a path, and the leaf value deltas."""
    nodes, roots = trees
    features = nodes["feature"].astype(np.intp)
    left = nodes["left"].astype(np.intp)
    thresholds = nodes["threshold"].copy()
    values = nodes["value"]
    flat_rows = rows.ravel()
    offsets, node_ids = np.tile(
        np.arange(len(rows)) * rows.shape[1], len(roots)
    ), roots.repeat(len(rows))
    baseline_goes_right = baseline[features] > thresholds
    diverged_features = np.full((depth, len(node_ids)), -1, np.int32)
    divergences = []
    for level in range(depth):
        split_features = features.take(node_ids)
        goes_right = flat_rows.take(offsets + split_features) > thresholds.take(
            node_ids
        )
        diverging = np.flatnonzero(goes_right != baseline_goes_right.take(node_ids))
        diverging = diverging[
            (diverged_features[:level, diverging] != split_features[diverging]).all(
                axis=0
            )
        ]
        diverged_features[level, diverging] = ablated_features = split_features[
            diverging
        ]
        alt_offsets, alt_ids = (
            offsets[diverging],
            left[node_ids[diverging]] + ~goes_right[diverging],
        )
        for _ in range(level + 1, depth):
            row_goes_right = (
                flat_rows[alt_offsets + features[alt_ids]] > thresholds[alt_ids]
            )
            alt_ids = left[alt_ids] + np.where(
                features[alt_ids] == ablated_features,
                baseline_goes_right[alt_ids],
                row_goes_right,
            )
        divergences.append((alt_offsets + ablated_features, diverging, alt_ids))
        node_ids = left.take(node_ids) + goes_right
    return [
        (indices, values[alt_ids] - values[node_ids[diverging]])
        for indices, diverging, alt_ids in divergences
    ]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))
