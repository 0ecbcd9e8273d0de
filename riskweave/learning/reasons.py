"""Score explanations by feature ablation: each feature's effect on an account's risk relative to a baseline value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    posexplode,
    row_number,
    transform,
    when,
)

from riskweave.features.matrix import MISSING, FeatureMatrix
from riskweave.functions.literals import array_literal
from riskweave.learning.models import Model, add_scores
from riskweave.learning.trees import BoostedModel
from riskweave.operators.blending import ensemble_mean
from riskweave.operators.ordering import running_totals
from riskweave.session import get_shuffle_partitions
from riskweave.workspace import disposable_stages, materialize


def typical_values(matrix: FeatureMatrix) -> list[float]:
    """Return the exact median of each feature, or ``MISSING`` if the matrix is empty.

    For an even row count, the median is the mean of the two middle values.
    """
    values_df = matrix.rows.select(posexplode("features").alias("position", "value"))
    with disposable_stages():
        counts_df = running_totals(
            values_df.groupBy("position", "value").count(),
            ["value"],
            ["count"],
            ["position"],
        )
        middle_df = counts_df.where(
            "2 * running_count >= total_count AND 2 * (running_count - count) <= total_count"
        )
        medians = dict(middle_df.groupBy("position").agg(avg("value")).collect())
    return [
        medians.get(position, float(MISSING)) for position in range(len(matrix.names))
    ]


def compute_feature_effects(
    matrix: FeatureMatrix, models: Mapping[str, Model], baseline: Sequence[float]
) -> DataFrame:
    """Compute and rank the effect of each feature on each account's score.

    Returns one row per account and feature with ``value, typical``, the ensemble ``score``, a
    ``<model>_effect`` per model, ``effect`` and ``place``.

    A model's effect is its predicted probability minus the probability with only that feature set to its
    baseline value. ``effect`` is the mean across models, and ``place`` ranks an account's features by
    descending effect, then by name.
    """
    # Tree models ablate all of a row's features in one traversal. Other models score a modified row per feature.
    boosted_models = {
        name: model for name, model in models.items() if isinstance(model, BoostedModel)
    }
    other_models = {
        f"{name}_varied": model
        for name, model in models.items()
        if name not in boosted_models
    }
    df = matrix.rows.select("uid", "features", col("features").alias("own"))
    for name, model in boosted_models.items():
        df = model.score_variants(df, baseline, f"{name}_varied")
    scored_df = add_scores(df, models)
    # Each row explodes into one row per feature, so use more partitions than the input size alone would need.
    exploded_df = materialize(scored_df).repartition(
        get_shuffle_partitions(scored_df.sparkSession), "uid"
    )
    exploded_df = exploded_df.select("*", posexplode("own").alias("position", "value"))
    position = col("position")
    is_baseline = col("value") == col("typical")
    ablated_features = transform(
        "own", lambda x, i: when(i == position, col("typical")).otherwise(x)
    )
    ablated_df = exploded_df.withColumn(
        "typical", array_literal(baseline, "double")[position]
    ).withColumn("features", ablated_features)
    ablated_df = ablated_df.withColumns(
        {f"{name}_varied": col(f"{name}_varied")[position] for name in boosted_models}
    )
    effect_cols = {
        f"{name}_effect": when(is_baseline, 0.0).otherwise(
            col(name) - col(f"{name}_varied")
        )
        for name in models
    }
    effects_df = add_scores(ablated_df, other_models).withColumns(effect_cols)
    return effects_df.select(
        "uid",
        array_literal(matrix.names, "string")[position].alias("feature"),
        "value",
        "typical",
        ensemble_mean(list(models)).alias("score"),
        *effect_cols,
        ensemble_mean(list(effect_cols)).alias("effect"),
    ).withColumn(
        "place",
        row_number().over(Window.partitionBy("uid").orderBy(desc("effect"), "feature")),
    )
