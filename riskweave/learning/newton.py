"""L2-regularised logistic regression using damped Newton steps, with one aggregation per step for all fits.

Each step needs the full Hessian, so this scales to a few thousand features and any number of rows.
"""

from collections.abc import Generator, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel

from riskweave.learning.histograms import sigmoid
from riskweave.learning.passes import (
    FitKey,
    add_up,
    build_row_chunks,
    run_solvers_in_lockstep,
)
from riskweave.learning.training_set import TrainingSet

# Relative changes in a sum below this threshold may be floating-point rounding error.
ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Objective:
    """Half the squared L2 norm of the weights plus the total log loss, weighted per class by ``tag_factors``.

    Optimisation stops after ``steps`` iterations, or once the predicted relative improvement is below ``tolerance``.
    """

    tag_factors: tuple[float, float]
    steps: int
    tolerance: float


def compute_newton_iterates(
    sets: Mapping[int, TrainingSet], objectives: Mapping[FitKey, Objective]
) -> dict[FitKey, list[np.ndarray]]:
    """Return each fit's coefficients (weights, then intercept) at initialisation and after every step."""
    chunks = build_row_chunks(sets).persist(StorageLevel.MEMORY_AND_DISK)
    max_partitions = max(training_set.partitions for training_set in sets.values())

    def aggregate_derivatives(
        requests: Mapping[FitKey, tuple],
    ) -> dict[FitKey, np.ndarray]:
        n_bytes = sum(coefs.nbytes * (len(coefs) + 2) for coefs, _ in requests.values())
        return add_up(
            _compute_loss_derivatives(chunks, means, requests),
            len(requests),
            max_partitions,
            n_bytes,
        )

    try:
        means = _compute_feature_means(chunks)
        solvers = {
            key: _newton_solver(sets[key[0]].width, objective)
            for key, objective in objectives.items()
        }
        iterates_by_fit = run_solvers_in_lockstep(solvers, aggregate_derivatives)
    finally:
        chunks.unpersist()
    return {
        key: [
            np.append(coefs[:-1], coefs[-1] - coefs[:-1] @ means[key[0]])
            for coefs in iterates
        ]
        for key, iterates in iterates_by_fit.items()
    }


def _newton_solver(
    width: int, objective: Objective
) -> Generator[tuple, np.ndarray, list[np.ndarray]]:
    penalty_mask = np.append(np.ones(width), 0)
    iterates = []
    coefs = np.zeros(width + 1)
    best_loss = np.inf
    while len(iterates) <= objective.steps:
        sums = yield coefs, np.array(objective.tag_factors)
        loss = sums[-1, 0] + penalty_mask @ coefs**2 / 2
        if loss > best_loss * (1 + max(objective.tolerance, ROUNDING_TOLERANCE)):
            coefs = (coefs + iterates[-1]) / 2
            if np.allclose(coefs, iterates[-1], rtol=ROUNDING_TOLERANCE, atol=0):
                break
            continue
        iterates.append(coefs)
        gradient = sums[-2] + penalty_mask * coefs
        hessian = sums[:-2] + np.diag(penalty_mask)
        best_loss = loss
        # The features are unscaled and often collinear, so precondition the system before solving it.
        scales = np.sqrt(np.diag(hessian)) + ROUNDING_TOLERANCE
        scaled_hessian = hessian / np.outer(
            scales, scales
        ) + ROUNDING_TOLERANCE * np.eye(width + 1)
        step = np.linalg.solve(scaled_hessian, gradient / scales) / scales
        coefs = coefs - step
        if gradient @ step <= max(objective.tolerance, ROUNDING_TOLERANCE) * loss:
            return [*iterates, coefs]
    return iterates


def _compute_feature_means(chunks: RDD) -> dict[int, np.ndarray]:
    """Return each set's feature means. After centring, a constant feature and its weight are both exactly 0."""

    def compute_stats(chunk: dict) -> tuple:
        values = chunk["values"]
        return chunk["set"], (
            values.min(axis=0),
            values.max(axis=0),
            values.sum(axis=0),
            len(values),
        )

    def merge_stats(left: tuple, right: tuple) -> tuple:
        return (
            np.minimum(left[0], right[0]),
            np.maximum(left[1], right[1]),
            left[2] + right[2],
            left[3] + right[3],
        )

    stats = chunks.map(compute_stats).reduceByKey(merge_stats).collectAsMap()
    return {
        set_id: np.clip(total / n_rows, low, high)
        for set_id, (low, high, total, n_rows) in stats.items()
    }


def _compute_loss_derivatives(
    chunks: RDD, means: Mapping[int, np.ndarray], requests: Mapping[FitKey, tuple]
) -> RDD:
    """Compute the Hessian of the loss per partition and fit, with the gradient and loss appended as two extra rows."""

    def aggregate_partition(
        partition: Iterable[dict],
    ) -> Iterator[tuple[FitKey, np.ndarray]]:
        totals = {}
        for chunk in partition:
            labels = chunk["tag"]
            design = np.column_stack(
                [chunk["values"] - means[chunk["set"]], np.ones(len(labels))]
            )
            for key, (coefs, class_weights) in requests.items():
                if key[0] == chunk["set"]:
                    margins = design @ coefs
                    weights = class_weights[labels] * chunk["copies"]
                    weighted_design = (
                        design
                        * np.sqrt(weights * sigmoid(margins) * sigmoid(-margins))[
                            :, None
                        ]
                    )
                    sums = totals.setdefault(
                        key, np.zeros((len(coefs) + 2, len(coefs)))
                    )
                    sums[:-2] += weighted_design.T @ weighted_design
                    sums[-2] += weights * (sigmoid(margins) - labels) @ design
                    sums[-1, 0] += weights @ np.logaddexp(0, margins * (1 - 2 * labels))
        return iter(totals.items())

    return chunks.mapPartitions(aggregate_partition)
