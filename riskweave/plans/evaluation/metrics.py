"""Jobs that evaluate precomputed account and event scores against the labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from riskweave.functions.statistics import hard_label
from riskweave.operators import metrics
from riskweave.operators.metrics import (
    TPR_WEIGHTS,
    calibration_curve,
    confusion_counts,
    ranking_metrics,
)
from riskweave.operators.sketches import estimate_roc_auc, estimate_thresholds
from riskweave.plans.evaluation.scores import (
    labelled_account_scores,
    labelled_event_scores,
    target_per_mille,
)
from riskweave.sources.inputs import Inputs


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(labelled_account_scores(Inputs(spark, data_dir)), ["model"])


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per account."""
    return metrics.roc_points(
        labelled_account_scores(Inputs(spark, data_dir)), ["model"]
    )


def tpr_at_fpr(
    spark: SparkSession, data_dir: str, targets: Sequence[float] = tuple(TPR_WEIGHTS)
) -> DataFrame:
    """Find each model's score threshold and true-positive rate (TPR) at the target false-positive rates."""
    points = metrics.tpr_at_fpr(
        labelled_account_scores(Inputs(spark, data_dir)), ["model"], targets
    )
    return points.select("model", target_per_mille(), "place", "score", "tpr", "fpr")


def weighted_tpr(
    spark: SparkSession, data_dir: str, weights: Mapping[float, float] = TPR_WEIGHTS
) -> DataFrame:
    """Compute each model's weighted TPR for both its probabilities and its hard (0/1) labels."""
    scores = labelled_account_scores(Inputs(spark, data_dir)).withColumn(
        "hard", explode(lit([False, True]))
    )
    scores = scores.withColumn(
        "score", when(col("hard"), hard_label()).otherwise(col("score"))
    )
    return (
        ranking_metrics(scores, ["model", "hard"], weights)
        .groupBy("model")
        .agg(
            F.max(col("n_positive") + col("n_negative")).alias("n_users"),
            F.max(when(~col("hard"), col("weighted_tpr"))).alias("weighted_tpr"),
            F.max(when(col("hard"), col("weighted_tpr"))).alias("weighted_tpr_hard"),
        )
    )


def hard_label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model's hard (0/1) labels."""
    return confusion_counts(labelled_account_scores(Inputs(spark, data_dir)), ["model"])


def score_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compute each model's calibration curve to check whether an unweighted mean is a suitable blend."""
    return calibration_curve(
        labelled_account_scores(Inputs(spark, data_dir)), ["model"], bands
    )


def event_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and weighted TPR of each log's event scores."""
    metrics_by_log = ranking_metrics(
        labelled_event_scores(Inputs(spark, data_dir)), ["log_name"]
    )
    return metrics_by_log.selectExpr(
        "log_name", "n_positive + n_negative AS n_events", "roc_auc", "weighted_tpr"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each log's event scores without sorting the events."""
    return estimate_roc_auc(
        labelled_event_scores(Inputs(spark, data_dir)), ["log_name"]
    )


def approx_alert_thresholds(
    spark: SparkSession, data_dir: str, targets: Sequence[float] = tuple(TPR_WEIGHTS)
) -> DataFrame:
    """Estimate event score thresholds for the target false-positive rates and measure the resulting FPR and TPR."""
    thresholds = estimate_thresholds(
        labelled_event_scores(Inputs(spark, data_dir)), ["log_name"], targets
    )
    return thresholds.select(
        "log_name", target_per_mille(), "n_negative", "threshold", "fpr", "tpr"
    )
