"""Brute-force reference implementations of the library's computations, in plain Python."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from statistics import fmean

import numpy as np

from riskweave.learning.histograms import quantise
from riskweave.learning.trees import BoostedTrees
from riskweave.sources.schemas import ACCOUNT_LISTS, attributes
from tests.support import read_rows


def cleaned_events(data_dir: str, table: str) -> list[dict]:
    """Return deduplicated events with an added ``hour`` field, excluding account 17520."""
    distinct_rows = {
        tuple(row.items()) for row in read_rows(data_dir, table) if row["uid"] != 17520
    }
    events = [dict(row) for row in distinct_rows]
    for event in events:
        digits = event["time"][:2]
        event["hour"] = (
            int(digits)
            if len(digits) == 2 and digits.isascii() and digits.isdigit()
            else None
        )
    return events


def group_by_column(events: Iterable[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for event in events:
        if event[column] is not None:
            groups[event[column]].append(event)
    return groups


def _summaries(prefix: str, values: Sequence[float]) -> dict[str, float]:
    return {
        f"{prefix}_{agg_func.__name__.removeprefix('f')}": agg_func(values or [-1])
        for agg_func in (max, min, fmean)
    }


def _log_features(
    events: list[dict], log_name: str, with_pairs: bool
) -> dict[int, dict[str, float]]:
    columns = attributes(log_name, "hour")
    events_by_value = {column: group_by_column(events, column) for column in columns}
    account_counts = {
        (column, value): len(group_by_column(rows, "uid"))
        for column in columns
        for value, rows in events_by_value[column].items()
    }
    features = {}
    for uid, account_events in group_by_column(events, "uid").items():
        row = features[uid] = {}
        for column in columns:
            values = [
                event[column] for event in account_events if event[column] is not None
            ]
            row[f"{column}_nunique"] = len(set(values))
            row |= _summaries(
                f"{column}_nunique_uid",
                [account_counts[column, value] for value in values],
            )
            row |= _summaries(
                f"{column}_count_uid",
                [len(events_by_value[column][value]) for value in values],
            )
        for unit, key_columns in (("day", ["day"]), ("hour", ["day", "hour"])):
            bucket_counts = Counter(
                tuple(event[key] for key in key_columns) for event in account_events
            )
            row |= _summaries(
                f"{unit}_frequency",
                [
                    count
                    for bucket, count in bucket_counts.items()
                    if None not in bucket
                ],
            )
        for column, value in [
            ("os", 105),
            ("os", 107),
            ("channel", 118),
            ("channel", 119),
        ]:
            if column in columns:
                row[f"{column}_has_{value}"] = int(
                    any(event[column] == value for event in account_events)
                )
        if "success" in columns:
            row["success_mean"] = fmean(
                [
                    event["success"]
                    for event in account_events
                    if event["success"] is not None
                ]
                or [-1]
            )
        complete_events = [
            event for event in account_events if None not in event.values()
        ]
        for a, b in combinations(columns, 2) if with_pairs else ():
            cooccurrences = [
                [
                    other[b]
                    for other in events_by_value[a][event[a]]
                    if other[b] is not None
                ]
                for event in complete_events
            ]
            row |= _summaries(
                f"{a}_{b}_nunique", [len(set(values)) for values in cooccurrences]
            )
            row |= _summaries(
                f"{a}_{b}_count", [len(values) for values in cooccurrences]
            )
    return features


def behaviour_features(
    data_dir: str, split: str, with_pairs: bool = False
) -> dict[int, dict[str, float]]:
    """Return a mapping of feature name to value for each account in the split's account list."""
    log_features = {
        suffix: _log_features(
            cleaned_events(data_dir, f"{log_name}_{split}"), log_name, with_pairs
        )
        for log_name, suffix in (("operation", "_x"), ("transaction", "_y"))
    }
    feature_names = {
        suffix: set(next(iter(features.values())))
        for suffix, features in log_features.items()
    }
    shared_names = feature_names["_x"] & feature_names["_y"]
    return {
        account["uid"]: {
            name
            + suffix
            * (name in shared_names): log_features[suffix]
            .get(account["uid"], {})
            .get(name, -1)
            for suffix in log_features
            for name in feature_names[suffix]
        }
        for account in read_rows(data_dir, ACCOUNT_LISTS[split])
    }


def device_neighbours(data_dir: str, tables: Iterable[str]) -> dict[int, set[int]]:
    events = [event for table in tables for event in cleaned_events(data_dir, table)]
    neighbours = {event["uid"]: set() for event in events}
    for column in ("device_code1", "device_code2", "device_code3"):
        for rows in group_by_column(events, column).values():
            accounts = {row["uid"] for row in rows}
            for uid in accounts:
                neighbours[uid] |= accounts
    return neighbours


def shortest_path_lengths(
    neighbours: dict[int, set[int]], start: int
) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for uid in queue:
        for neighbour in neighbours.get(uid, set()) - set(distances):
            distances[neighbour] = distances[uid] + 1
            queue.append(neighbour)
    return distances


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs) + 1).mean() / 2) if score_diffs.size else None


def nearest_roc_point(
    rows: Iterable[tuple[int, int, float]], target_fpr: float
) -> tuple:
    """Return ``(rank, score, tpr, fpr)`` for the top-ranked ``(uid, tag, score)`` row closest to ``target_fpr``."""
    ranked_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    labels = np.array([label for _, label, _ in ranked_rows])
    if len(set(labels)) < 2:
        return None, None, None, None
    tpr = labels.cumsum() / labels.sum()
    fpr = (1 - labels).cumsum() / (1 - labels).sum()
    index = int(np.abs(fpr - target_fpr).argmin())
    return index + 1, ranked_rows[index][2], float(tpr[index]), float(fpr[index])


def weighted_tpr(rows: Sequence[tuple[int, int, float]]) -> float | None:
    tprs = [
        nearest_roc_point(rows, target_fpr)[2] for target_fpr in (0.001, 0.005, 0.01)
    ]
    return None if None in tprs else 0.4 * tprs[0] + 0.3 * tprs[1] + 0.3 * tprs[2]


def contiguous_folds(uids: Iterable[int], n_folds: int = 3) -> dict[int, int]:
    return {
        int(uid): fold
        for fold, fold_uids in enumerate(np.array_split(sorted(uids), n_folds))
        for uid in fold_uids
    }


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Fit a class-balanced L2 logistic regression with damped Newton steps and return its weights, intercept last."""
    design = np.column_stack([features, np.ones(len(labels))])
    sample_weights = c * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(300):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (sample_weights * probs * (1 - probs)) @ design + penalty
        weights -= 0.3 * np.linalg.solve(
            hessian, design.T @ (sample_weights * (probs - labels)) + penalty @ weights
        )
    return weights


def boosted_probabilities(
    features: np.ndarray, labels: np.ndarray, learner: BoostedTrees
) -> np.ndarray:
    """Fit boosted trees sequentially with exact greedy split search and return the training-set probabilities.

    Gradients and leaf values are quantised as in the library, since rounding affects ties and borderline thresholds.
    """
    margins = np.full(
        len(labels), quantise(np.log(labels.mean() / (1 - labels.mean())))
    )

    def soft_threshold_gradient(rows: np.ndarray) -> float:
        gradient_sum = gradient[rows].sum()
        return np.sign(gradient_sum) * max(abs(gradient_sum) - learner.l1, 0)

    def score_node(rows: np.ndarray) -> float:
        return soft_threshold_gradient(rows) ** 2 / (
            (hessian[rows].sum() if learner.second_order else len(rows)) + learner.l2
        )

    def is_large_enough(rows: np.ndarray) -> bool:
        return (
            len(rows) >= learner.min_leaf
            and hessian[rows].sum() >= learner.min_child_weight
        )

    def grow_tree(rows: np.ndarray, remaining_depth: int) -> None:
        columns = (
            features[rows].T
            if remaining_depth and len(rows) >= learner.min_split
            else []
        )
        splits = [
            (rows[column <= threshold], rows[column > threshold])
            for column in columns
            for threshold in np.unique(column)[:-1]
        ]
        gains = [
            (
                sum(map(score_node, split)) - score_node(rows)
                if all(map(is_large_enough, split))
                else 0
            )
            for split in splits
        ]
        if max(gains, default=0) > learner.min_gain + 1e-12 * score_node(rows):
            for child_rows in splits[int(np.argmax(gains))]:
                grow_tree(child_rows, remaining_depth - 1)
        else:
            margins[rows] += quantise(
                learner.rate
                * (soft_threshold_gradient(rows) / (hessian[rows].sum() + learner.l2))
            )

    for _ in range(learner.trees):
        probs = 1 / (1 + np.exp(-margins))
        gradient, hessian = quantise(labels - probs), quantise(probs * (1 - probs))
        grow_tree(np.arange(len(labels)), learner.depth)
    return 1 / (1 + np.exp(-margins))
