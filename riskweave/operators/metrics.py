"""Exact per-group ranking metrics for rows of ``uid, tag, score``.

Rows are sorted by descending score, then ascending ``uid``. A metric is null for a group that
lacks either class. When ranking, an optional ``copies`` column acts as a frequency weight.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from riskweave.functions.statistics import hard_label, mean_if_complete
from riskweave.operators.folds import FOLDS
from riskweave.operators.ordering import running_totals

# Weight of each target false-positive rate (FPR) in the weighted true-positive rate (TPR).
TPR_WEIGHTS = {0.001: 0.4, 0.005: 0.3, 0.01: 0.3}


def _rank_tie_groups(
    scored: DataFrame, by: Sequence[str], tie_break: Sequence[str] = ("uid",)
) -> DataFrame:
    """Aggregate rows with the same sort key into tie groups, with cumulative counts of both classes."""
    copies = col("copies") if "copies" in scored.columns else lit(1)
    tie_groups = scored.groupBy(*by, "score", *tie_break).agg(
        F.sum(copies * col("tag")).alias("positives"),
        F.sum(copies * (1 - col("tag"))).alias("negatives"),
    )
    return running_totals(
        tie_groups, [desc("score"), *tie_break], ["positives", "negatives"], by
    )


def _auc_aggregates() -> list[Column]:
    """Return aggregate expressions for class counts and ROC AUC. Expects one row per distinct score."""
    negatives_below = (
        col("total_negatives") - col("running_negatives") + col("negatives") / 2
    )
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        try_divide(F.sum(col("positives") * negatives_below), n_pairs).alias("roc_auc"),
    ]


def _nearest_roc_point(target_fpr: float) -> dict[str, Column]:
    """Return expressions for the first ROC point nearest ``target_fpr``; null outside the tie group containing it.

    That point is the negative row at which the false-positive count reaches the nearest integer to
    the target count, or the first row overall if that integer is 0.
    """
    if not 0 <= target_fpr <= 1:
        raise ValueError(f"a false-positive rate must be from 0 to 1, not {target_fpr}")
    positives = col("positives")
    negatives = col("negatives")
    total_negatives = col("total_negatives")
    positives_before = col("running_positives") - positives
    negatives_before = col("running_negatives") - negatives

    def distance_to_target(fp_count: Column) -> Column:
        return F.abs(try_divide(fp_count, total_negatives) - target_fpr)

    floor_fp = floor(total_negatives * target_fpr)
    target_fp = floor_fp + (
        distance_to_target(floor_fp + 1) < distance_to_target(floor_fp)
    ).cast("int")
    is_first_tie_group = positives_before + negatives_before == 0
    contains_point = (target_fp - negatives_before).between(1, negatives) | (
        is_first_tie_group & (target_fp == 0)
    )

    true_positives = positives_before + (positives > 0).cast("int")
    false_positives = greatest(target_fp, (negatives > 0).cast("int"))
    point = {
        "place": true_positives + false_positives,
        "score": col("score"),
        "tpr": try_divide(true_positives, "total_positives"),
        "fpr": try_divide(false_positives, total_negatives),
    }
    # With no negatives the distances are null, so no tie group contains the point.
    return {
        name: when(contains_point & (col("total_positives") > 0), value)
        for name, value in point.items()
    }


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_positive, n_negative, roc_auc`` per group; tied positive-negative pairs count as half correct."""
    return (
        _rank_tie_groups(scored, by, tie_break=()).groupBy(*by).agg(*_auc_aggregates())
    )


def roc_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve, with one point per account and score."""
    return _rank_tie_groups(scored, by).select(
        *by,
        "uid",
        (col("running_positives") + col("running_negatives")).alias("place"),
        "score",
        (col("positives") > 0).cast("int").alias("tag"),
        col("running_positives").alias("true_positives"),
        col("running_negatives").alias("false_positives"),
        try_divide("running_positives", "total_positives").alias("tpr"),
        try_divide("running_negatives", "total_negatives").alias("fpr"),
    )


def tpr_at_fpr(
    scored: DataFrame,
    by: Sequence[str],
    target_fprs: Sequence[float] = tuple(TPR_WEIGHTS),
) -> DataFrame:
    """Return ``place, score, tpr, fpr`` of the first ROC point nearest each ``target`` FPR."""

    def build_point(target_fpr: float) -> Column:
        fields = [
            F.max(value).alias(name)
            for name, value in _nearest_roc_point(target_fpr).items()
        ]
        return struct(lit(target_fpr).alias("target"), *fields)

    points = (
        _rank_tie_groups(scored, by)
        .groupBy(*by)
        .agg(array(*map(build_point, target_fprs)).alias("points"))
    )
    return points.select(*by, inline("points"))


def ranking_metrics(
    scored: DataFrame, by: Sequence[str], weights: Mapping[float, float] = TPR_WEIGHTS
) -> DataFrame:
    """Compute ``n_positive, n_negative, roc_auc, weighted_tpr``, ranking the rows only once."""
    per_score = (
        _rank_tie_groups(scored, by)
        .groupBy(*by, "score")
        .agg(
            *[F.sum(name).alias(name) for name in ("positives", "negatives")],
            *[
                F.max(name).alias(name)
                for name in ("running_negatives", "total_negatives")
            ],
            *[
                F.max(_nearest_roc_point(fpr)["tpr"]).alias(f"tpr_{index}")
                for index, fpr in enumerate(weights)
            ],
        )
    )
    weighted_tpr = sum(
        weight * F.max(f"tpr_{index}") for index, weight in enumerate(weights.values())
    )
    return per_score.groupBy(*by).agg(
        *_auc_aggregates(), weighted_tpr.alias("weighted_tpr")
    )


def fold_metrics(
    scored: DataFrame, groups: DataFrame, n_folds: int = FOLDS
) -> DataFrame:
    """Compute ``n_users, n_positive, roc_auc, weighted_tpr`` per row of ``groups`` and ``fold``, including empty folds.

    An extra ``mean`` fold holds the summed counts and unweighted metric means; a mean is null if any fold's metric is.
    """
    by = groups.columns
    all_folds = groups.withColumn("fold", explode(sequence(lit(0), lit(n_folds - 1))))
    per_fold = all_folds.join(
        ranking_metrics(scored, [*by, "fold"]), [*by, "fold"], "left"
    )
    with_mean_fold = per_fold.withColumn(
        "fold", explode(array(col("fold").cast("string"), lit("mean")))
    )
    return (
        with_mean_fold.fillna(0, ["n_positive", "n_negative"])
        .groupBy(*by, "fold")
        .agg(
            F.sum(col("n_positive") + col("n_negative")).alias("n_users"),
            F.sum("n_positive").alias("n_positive"),
            *[
                mean_if_complete(name).alias(name)
                for name in ("roc_auc", "weighted_tpr")
            ],
        )
    )


def confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix of the binary predictions for each group."""
    cells = {
        "true_positives": (1, 1),
        "false_positives": (1, 0),
        "true_negatives": (0, 0),
        "false_negatives": (0, 1),
    }
    return scored.groupBy(*by).agg(
        *[
            count_if((hard_label() == predicted) & (col("tag") == actual)).alias(name)
            for name, (predicted, actual) in cells.items()
        ]
    )


def calibration_curve(scored: DataFrame, by: Sequence[str], n_bins: int) -> DataFrame:
    """Compute the row count, mean score and positive rate per equal-width score bin (``band``, zero-based)."""
    score_bin = (
        least(floor(col("score") * n_bins), lit(n_bins - 1)).cast("int").alias("band")
    )
    return scored.groupBy(*by, score_bin).agg(
        count("*").alias("n_users"),
        avg("score").alias("mean_score"),
        avg("tag").alias("tag_rate"),
    )
