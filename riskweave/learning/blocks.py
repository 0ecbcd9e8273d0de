"""Columnar storage for binned training rows, and per-task gradient histogram computation.

A *block* is a dict of arrays. ``key``, ``tag`` and ``copies`` have one entry per row. A feature is either *dense*,
storing a one-byte bin index per row, or *sparse*, storing only the rows outside its default (most frequent) bin.
"""

import sys
from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
from pyspark import cloudpickle

from riskweave.learning.histograms import CELLS_PER_BATCH, LARGEST_EXACT_SUM, quantise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sparse entry takes about four bytes, so sparse storage is smaller below this density.
SPARSE_DENSITY_THRESHOLD = 0.25

# Minimum row count at which bundling features into joint histograms is faster, and the maximum cells per bundle.
MIN_ROWS_TO_BUNDLE = 2**12
MAX_BUNDLE_CELLS = 2**13

# Lower margins could overflow, and would round to the same gradients anyway.
MIN_MARGIN = -50.0


def pack_bins(bins: np.ndarray, bin_offsets: np.ndarray) -> dict:
    """Pack a (features, rows) array of bins into dense and sparse block arrays. A *cell* is a bin's histogram index."""
    bin_counts = [np.bincount(column) for column in bins]
    default_bins = np.array([counts.argmax() for counts in bin_counts], np.uint8)
    default_counts = np.array([counts.max() for counts in bin_counts])
    is_dense = default_counts < (1 - SPARSE_DENSITY_THRESHOLD) * bins.shape[1]
    starts = np.append(
        0, np.cumsum(np.where(is_dense, 0, bins.shape[1] - default_counts))
    )
    dense = np.empty((is_dense.sum(), bins.shape[1]), np.uint8)
    dense_indices = np.cumsum(is_dense) - 1
    rows = np.empty(starts[-1], np.min_scalar_type(bins.shape[1]))
    cells = np.empty(starts[-1], np.min_scalar_type(bin_offsets[-1]))
    for feature, column in enumerate(bins):
        if is_dense[feature]:
            dense[dense_indices[feature]] = column
        else:
            span = slice(*starts[feature : feature + 2])
            sparse_rows = np.flatnonzero(column != default_bins[feature])
            rows[span], cells[span] = (
                sparse_rows,
                bin_offsets[feature] + column[sparse_rows],
            )
    return {
        "dense": dense,
        "dense_place": np.where(is_dense, dense_indices, -1),
        "usual": default_bins,
        "sparse_starts": starts,
        "sparse_rows": rows,
        "sparse_cells": cells,
    }


def with_features(block: dict, features: np.ndarray) -> dict:
    """Restrict a block to a tree's feature subset. Excluded dense features map every row to their default bin."""
    dense_indices = block["dense_place"]
    if len(features) == len(dense_indices):
        return block
    return block | {
        "dense_place": np.where(
            np.isin(np.arange(len(dense_indices)), features), dense_indices, -1
        )
    }


def update_margins(
    block: dict, margins: np.ndarray, trees: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each row's margin plus its leaf value from every tree."""
    for tree in trees:
        margins = margins + tree["value"].take(_find_leaf_indices(block, tree))
    return margins


def leaf_histogram(
    block: dict, margins: np.ndarray, request: SimpleNamespace
) -> np.ndarray:
    """Compute the block's histogram for the requested leaves of a growing tree, using that tree's row sample."""
    node_slots = np.full(len(request.tree), -1)
    n_leaves = len(request.leaves)
    node_slots[request.leaves] = np.arange(n_leaves)
    slots = node_slots.take(_find_leaf_indices(block, request.tree))
    rows = np.flatnonzero(slots >= 0)
    if request.row_share < 1:
        # Multiply-shift hashing of the row key gives a deterministic sample for each tree.
        rows = rows[block["key"][rows] * request.row_draw / 2.0**64 < request.row_share]
    row_selector = rows if len(rows) < len(slots) else slice(None)
    slots = slots[row_selector]
    weights = block["copies"][row_selector].astype(float)
    probabilities = 1 / (1 + np.exp(-np.maximum(margins[row_selector], MIN_MARGIN)))
    # Pack the gradient and hessian into one complex number to accumulate both in a single pass.
    grad_hess = np.empty(len(rows), complex)
    grad_hess.real = quantise(block["tag"][row_selector] - probabilities) * weights
    grad_hess.imag = quantise(probabilities * (1 - probabilities)) * weights

    # Row counts scaled above the total hessian can share the imaginary part, as long as the sums stay exact.
    count_scale = np.floor(grad_hess.imag.sum()) + 2
    if count_scale * (weights.sum() + 1) > LARGEST_EXACT_SUM:
        sums, counts = _build_histograms(
            (grad_hess, weights), block, rows, slots, n_leaves
        )
        return np.stack([sums.real, sums.imag, counts])
    grad_hess.imag += count_scale * weights
    (sums,) = _build_histograms((grad_hess,), block, rows, slots, n_leaves)
    counts = np.floor(sums.imag / count_scale)
    return np.stack([sums.real, sums.imag - count_scale * counts, counts])


def _build_histograms(
    amounts: tuple, block: dict, rows: np.ndarray, slots: np.ndarray, n_leaves: int
) -> list[np.ndarray]:
    """Sum each per-row array in ``amounts`` by leaf and bin."""
    sums = [
        np.zeros(n_leaves * block["bin_offsets"][-1], values.dtype)
        for values in amounts
    ]
    if len(rows):
        accumulate_dense = (
            _add_bundled if len(rows) >= MIN_ROWS_TO_BUNDLE else _accumulate_dense
        )
        accumulate_dense(sums, amounts, block, rows, slots)
        _accumulate_sparse(sums, amounts, block, rows, slots)
    return [hist.reshape(n_leaves, -1) for hist in sums]


def _accumulate_dense(
    sums: list, amounts: tuple, block: dict, rows: np.ndarray, slots: np.ndarray
) -> None:
    dense = block["dense"]
    offsets = block["bin_offsets"]
    is_dense = block["dense_place"] >= 0
    leaf_starts = slots * offsets[-1]
    feature_starts = offsets[:-1][is_dense, None]
    indices = block["dense_place"][is_dense]
    bins = dense if len(rows) == dense.shape[1] else dense.take(rows, axis=1)
    batch_size = max(1, min(len(indices), CELLS_PER_BATCH // len(rows)))
    tiled_amounts = [np.tile(values, batch_size) for values in amounts]
    has_leaf_offsets = slots.any()
    for start in range(0, len(indices), batch_size):
        cells = bins[indices[start : start + batch_size]].astype(np.intp)
        cells += feature_starts[start : start + batch_size]
        if has_leaf_offsets:
            cells += leaf_starts
        for hist, values in zip(sums, tiled_amounts, strict=True):
            np.add.at(hist, cells.ravel(), values[: cells.size])


def _add_bundled(
    sums: list, amounts: tuple, block: dict, rows: np.ndarray, slots: np.ndarray
) -> None:
    """Like ``_accumulate_dense``, but add each row once per feature bundle to a joint histogram, then marginalize."""
    offsets = block["bin_offsets"]
    is_dense = block["dense_place"] >= 0
    dense = [block["dense"][index] for index in block["dense_place"][is_dense]]
    starts = offsets[:-1][is_dense].tolist()
    n_bins = np.diff(offsets)[is_dense].tolist()
    n_leaves = len(sums[0]) // int(offsets[-1])
    slots = slots.astype(np.uint32)
    for bundle, n_cells in _bundle_features(
        n_bins, min(MAX_BUNDLE_CELLS, len(rows) // (2 * n_leaves))
    ):
        joint_bins = dense[bundle[0]].astype(np.uint16)
        for index in bundle[1:]:
            joint_bins *= n_bins[index]
            joint_bins += dense[index]
        joint_bins = (
            joint_bins if len(rows) == len(joint_bins) else joint_bins.take(rows)
        )
        cells = (joint_bins if n_leaves == 1 else slots * n_cells + joint_bins).astype(
            np.intp
        )
        for hist, values in zip(sums, amounts, strict=True):
            joint_hist = np.zeros(n_leaves * n_cells, values.dtype)
            by_leaf = hist.reshape(n_leaves, -1)
            np.add.at(joint_hist, cells, values)
            for index in bundle:
                joint_hist = joint_hist.reshape(n_leaves, n_bins[index], -1)
                np.add.reduce(
                    joint_hist,
                    axis=2,
                    out=by_leaf[:, starts[index] : starts[index] + n_bins[index]],
                )
                if index != bundle[-1]:
                    joint_hist = np.add.reduce(joint_hist, axis=1)


def _bundle_features(
    bins_per_feature: Sequence[int], max_cells: int
) -> Iterator[tuple[range, int]]:
    """Group consecutive features into bundles, yielding each index range and its number of bin combinations."""
    start, n_cells = 0, 1
    for index, n_bins in enumerate(bins_per_feature):
        if index > start and n_cells * n_bins > max_cells:
            yield range(start, index), n_cells
            start, n_cells = index, 1
        n_cells *= n_bins
    if bins_per_feature:
        yield range(start, len(bins_per_feature)), n_cells


def _accumulate_sparse(
    sums: list, amounts: tuple, block: dict, rows: np.ndarray, slots: np.ndarray
) -> None:
    offsets = block["bin_offsets"]
    n_rows = len(block["tag"])
    sparse_rows = block["sparse_rows"].astype(np.intp)
    cells = block["sparse_cells"]
    if len(rows) < n_rows:
        row_positions = np.full(n_rows, -1)
        row_positions[rows] = np.arange(len(rows))
        selected_entries = np.flatnonzero((row_positions >= 0).take(sparse_rows))
        sparse_rows = row_positions.take(sparse_rows.take(selected_entries))
        cells = cells.take(selected_entries)
    cells = (slots * offsets[-1]).take(sparse_rows) + cells
    for hist, values in zip(sums, amounts, strict=True):
        np.add.at(hist, cells, values.take(sparse_rows))
        # Derive each feature's default bin by subtracting its other bins from the leaf total.
        by_leaf = hist.reshape(-1, offsets[-1])
        totals = np.zeros(len(by_leaf), hist.dtype)
        np.add.at(totals, slots, values)
        by_leaf[:, offsets[:-1] + block["usual"]] += totals[:, None] - np.add.reduceat(
            by_leaf, offsets[:-1], axis=1
        )


def _find_leaf_indices(block: dict, tree: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. Children are stored after their parents, so one pass over the nodes is enough."""
    node_ids = np.zeros(len(block["tag"]), np.min_scalar_type(len(tree)))
    for node, (feature, left, threshold, _, _) in enumerate(tree.tolist()):
        if left != node:
            goes_right = _get_feature_bins(block, feature) > int(threshold)
            node_ids += (
                goes_right.view(np.uint8) + node_ids.dtype.type(left - node)
            ) * (node_ids == node).view(np.uint8)
    return node_ids


def _get_feature_bins(block: dict, feature: int) -> np.ndarray:
    if (dense_index := block["dense_place"][feature]) >= 0:
        return block["dense"][dense_index]
    bins = np.full(len(block["tag"]), block["usual"][feature])
    span = slice(*block["sparse_starts"][feature : feature + 2])
    bins[block["sparse_rows"][span]] = (
        block["sparse_cells"][span] - block["bin_offsets"][feature]
    )
    return bins
