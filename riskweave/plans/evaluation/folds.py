"""Jobs that assign validation folds, compute class weights and record fold metrics in the run log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from riskweave.functions.literals import create_literal_df
from riskweave.functions.statistics import hard_label
from riskweave.operators.blending import blend_for_ranking
from riskweave.operators.folds import FOLDS, assign_folds, balanced_weight, class_sizes
from riskweave.operators.metrics import fold_metrics, ranking_metrics
from riskweave.plans.evaluation.scores import account_scores, labelled_account_scores
from riskweave.sources.inputs import Inputs
from riskweave.sources.run_log import derive_run_id, record_run
from riskweave.workspace import materialize, output_folder


def fold_assignment(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, order: str = "uid"
) -> DataFrame:
    """Assign labelled accounts to unshuffled folds, both unstratified and stratified by class."""
    return assign_folds(Inputs(spark, data_dir).labels(), folds, order)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sample weights to the labelled accounts so that both classes have equal total weight."""
    labels = Inputs(spark, data_dir).labels()
    return labels.withColumn("weight", balanced_weight(class_sizes(labels)))


def evaluate_and_record(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    folds: int = FOLDS,
) -> DataFrame:
    """Record each model's ROC AUC over stratified folds and its hard-label weighted TPR over unstratified folds."""
    scores = assign_folds(
        labelled_account_scores(Inputs(spark, data_dir)), folds, by=["model"]
    )
    metric_inputs = array(
        struct(
            lit("roc_auc").alias("metric"),
            col("stratified_fold").alias("fold"),
            "score",
        ),
        struct(
            lit("weighted_tpr").alias("metric"),
            "fold",
            hard_label().cast("double").alias("score"),
        ),
    )
    per_fold = ranking_metrics(
        scores.select("model", "uid", "tag", inline(metric_inputs)),
        ["model", "metric", "fold"],
    )

    def average_over_folds(metric: str) -> Column:
        metric_value = when(col("metric") == metric, col(metric))
        return when(count(metric_value) == folds, avg(metric_value)).alias(metric)

    n_users = F.sum(
        when(col("metric") == "roc_auc", col("n_positive") + col("n_negative"))
    ).alias("n_users")
    results = materialize(
        per_fold.groupBy("model").agg(
            n_users, *map(average_over_folds, ("roc_auc", "weighted_tpr"))
        )
    )
    _record_metrics(results, "evaluation", data_dir, out_dir, run_id, folds)
    return results


def ensemble_fold_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    folds: int = FOLDS,
) -> DataFrame:
    """Evaluate the blend of the precomputed scores on each fold and record the mean metrics."""
    accounts = assign_folds(Inputs(spark, data_dir).labels(), folds)
    blended = accounts.join(
        blend_for_ranking(account_scores(Inputs(spark, data_dir))).dropna(
            subset="score"
        ),
        "uid",
    )
    models = create_literal_df(spark, [["ensemble"]], "model string")
    results = materialize(
        fold_metrics(blended.withColumn("model", lit("ensemble")), models, folds)
    )
    _record_metrics(
        results.where("fold = 'mean'"), "ensemble", data_dir, out_dir, run_id, folds
    )
    return results.select("fold", "n_users", "roc_auc", "weighted_tpr")


def _record_metrics(
    results: DataFrame,
    job: str,
    data_dir: str,
    out_dir: str | None,
    run_id: str | None,
    folds: int,
) -> None:
    spark = results.sparkSession
    run_id = run_id or derive_run_id(
        job, Inputs(spark, data_dir).signature(["prior_scores", "tag_train"]), folds
    )
    record_run(results, output_folder(spark, out_dir), run_id)
