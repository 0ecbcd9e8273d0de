"""Readers for the precomputed scores used by the evaluation jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskweave.operators.joins import with_labels
from riskweave.sources.inputs import Inputs


def account_scores(inputs: Inputs) -> DataFrame:
    """Return deduplicated ``uid, model, score`` rows. Scores may be null."""
    return inputs.table("prior_scores").distinct()


def labelled_account_scores(inputs: Inputs) -> DataFrame:
    """Return the non-null scores of labelled accounts with their ``tag``."""
    scores = account_scores(inputs).where("score IS NOT NULL")
    return scores.join(inputs.labels(), "uid")


def labelled_event_scores(inputs: Inputs) -> DataFrame:
    """Return the non-null event scores of labelled accounts with their ``tag``. Duplicate rows are separate events."""
    return with_labels(
        inputs.table("prior_event_scores").where("score IS NOT NULL"),
        inputs.labels(),
        "inner",
    )


def target_per_mille() -> Column:
    """Convert the ``target`` rate to per mille, rounded to an integer."""
    return F.round(col("target") * 1000).cast("int").alias("target_per_mille")
