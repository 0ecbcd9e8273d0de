"""Jobs that blend precomputed scores into one score per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc_nulls_last

from riskweave.concurrency import run_concurrently
from riskweave.operators.blending import blend_for_ranking, pool_scores, score_sheets
from riskweave.operators.ordering import rank_rows
from riskweave.plans.evaluation.scores import account_scores
from riskweave.sources.inputs import Inputs
from riskweave.sources.reports import write_report
from riskweave.sources.submissions import write_model_submissions, write_submission
from riskweave.workspace import materialize, output_folder


def blend_and_submit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Average the model scores and write per-model and ensemble submissions covering exactly the test accounts."""
    accounts, out_dir = Inputs(spark, data_dir).accounts("test"), output_folder(
        spark, out_dir
    )
    scores = account_scores(Inputs(spark, data_dir))
    model_scores = materialize(score_sheets(accounts, scores))
    blended_scores = materialize(pool_scores(accounts.join(scores, "uid", "left")))
    missing_counts = model_scores.groupBy("model").agg(
        count_if(col("score").isNull()).alias("n_missed")
    )
    run_concurrently(
        spark,
        lambda: write_model_submissions(model_scores, out_dir, single_file),
        lambda: write_submission(
            blended_scores, "score", out_dir, "ensemble", single_file
        ),
        lambda: write_report(missing_counts, out_dir, "missed_accounts"),
    )
    return blended_scores.toDF("uid", "n_models", "tag")


def pool_event_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Average each account's event scores across both logs and write the result as a submission."""
    pooled_scores = materialize(
        pool_scores(Inputs(spark, data_dir).table("prior_event_scores"))
    )
    write_submission(
        pooled_scores,
        "score",
        output_folder(spark, out_dir),
        "pooled_events",
        single_file,
    )
    return pooled_scores.withColumnRenamed("score", "tag")


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the test accounts for investigation by descending blended score, nulls last."""
    accounts = Inputs(spark, data_dir).accounts("test")
    blended = accounts.join(
        blend_for_ranking(account_scores(Inputs(spark, data_dir))), "uid", "left"
    )
    return rank_rows(blended, [desc_nulls_last("score"), "uid"])
