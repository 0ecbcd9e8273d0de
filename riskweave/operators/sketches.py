"""Approximate operators with fixed memory per group, for logs where the exact operators are too expensive.

These operators scan every row; none of them use sampling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskweave.operators.joins import lookup_join
from riskweave.operators.partitioning import apply_per_account
from riskweave.operators.reshape import melt
from riskweave.operators.sharing import VALUE_KEY, summarise_values, value_stats
from riskweave.operators.usage import USAGE_KEY
from riskweave.workspace import materialize

# 2^14 registers give a standard error of 0.8%, and small sets are counted exactly.
LOG2_REGISTERS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000
# With this many quantiles per class, the AUC error is at most 0.0011.
AUC_QUANTILES = 1000


def _fingerprint(column: str) -> Column:
    return when(col(column).isNotNull(), xxhash64(column))


def estimate_distinct(column: str, log2_registers: int = LOG2_REGISTERS) -> Column:
    """Estimate the distinct non-null count with HyperLogLog. Values are hashed first so that empty strings count."""
    return hll_sketch_estimate(hll_sketch_agg(_fingerprint(column), log2_registers))


def estimate_cardinalities(
    df: DataFrame, attributes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact non-null count ``n_filled`` and a ``distinct_estimate`` per group and attribute in one pass."""
    summaries = [
        struct(
            lit(name).alias("attribute"),
            count(name).alias("n_filled"),
            estimate_distinct(name).alias("distinct_estimate"),
        )
        for name in attributes
    ]
    return (
        df.groupBy(*by)
        .agg(array(*summaries).alias("summaries"))
        .select(*by, inline("summaries"))
    )


def estimate_sharing(events: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Estimate the account counts of ``sharing_features`` using a 64-bit hash of each value.

    No string values are shuffled, stored or compared. Counts are overestimated only on a hash collision
    within an attribute. Each account's events are deduplicated on ``attributes``.
    """

    def compute_usage(account_events: DataFrame) -> DataFrame:
        long_df = melt(
            account_events.distinct(), attributes, keep=["uid"], value_type="bigint"
        )
        return long_df.groupBy(*USAGE_KEY).agg(count("*").alias("n_events"))

    fingerprints = events.select(
        "uid", *[_fingerprint(name).alias(name) for name in attributes]
    )
    usage = materialize(apply_per_account(fingerprints, compute_usage))
    return summarise_values(usage, value_stats(usage).drop("count_uid"))


def frequent_values(df: DataFrame, min_support: float) -> DataFrame:
    """Return ``attribute, value, n_rows`` for values occurring in at least a ``min_support`` fraction of rows.

    A heavy-hitter pass finds about ``1 / min_support`` candidates per column, with no false
    negatives. A second pass counts only those candidates.
    """
    string_df = df.select(*[col(name).cast("string") for name in df.columns])
    items = string_df.freqItems(df.columns, min_support).toDF(*df.columns)
    candidates = items.unpivot([], None, "attribute", "values").select(
        "attribute", explode("values").alias("value")
    )
    long_df = melt(df, df.columns).join(
        broadcast(candidates), list(VALUE_KEY), "left_semi"
    )
    counts = long_df.groupBy(*VALUE_KEY).agg(count("*").alias("n_rows"))
    return counts.where(col("n_rows") / max(df.count(), 1) >= min_support)


def _class_quantiles(label: int, probabilities: Sequence[float]) -> Column:
    probabilities_array = expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    return percentile_approx(
        when(col("tag") == label, col("score")), probabilities_array, QUANTILE_ACCURACY
    )


def estimate_roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class counts and an ``auc_estimate`` from evenly spaced quantiles of each class's scores.

    The error bound holds for any score distribution, including those with many ties.
    """
    probabilities = [(index + 0.5) / AUC_QUANTILES for index in range(AUC_QUANTILES)]
    summary = scored.groupBy(*by).agg(
        count_if(col("tag") == 1).alias("n_positive"),
        count_if(col("tag") == 0).alias("n_negative"),
        _class_quantiles(1, probabilities).alias("risky"),
        _class_quantiles(0, probabilities).alias("normal"),
    )

    def add_concordant_pairs(n_pairs: Column, pos_score: Column) -> Column:
        return aggregate(
            "normal",
            n_pairs,
            lambda acc, neg_score: acc + (signum(pos_score - neg_score) + 1) / 2,
        )

    estimate = aggregate("risky", lit(0.0), add_concordant_pairs) / AUC_QUANTILES**2
    return summary.select(
        *by, "n_positive", "n_negative", estimate.alias("auc_estimate")
    )


def estimate_thresholds(
    scored: DataFrame, by: Sequence[str], target_fprs: Sequence[float]
) -> DataFrame:
    """Estimate a score ``threshold`` per ``target`` FPR, with the exact ``fpr`` and ``tpr`` of alerting above it."""
    thresholds = scored.groupBy(*by).agg(
        _class_quantiles(0, [1 - fpr for fpr in target_fprs]).alias("thresholds")
    )
    is_negative = col("tag") == 0
    is_positive = col("tag") == 1

    def evaluate_threshold(index: int) -> Column:
        threshold = col("thresholds")[index]
        is_alert = col("score") > threshold
        return struct(
            lit(target_fprs[index]).alias("target"),
            count_if(is_negative).alias("n_negative"),
            F.max(threshold).alias("threshold"),
            try_divide(count_if(is_negative & is_alert), count_if(is_negative)).alias(
                "fpr"
            ),
            try_divide(count_if(is_positive & is_alert), count_if(is_positive)).alias(
                "tpr"
            ),
        )

    joined = lookup_join(
        scored, materialize(thresholds.dropna(subset="thresholds")), by, "inner"
    )
    metrics = joined.groupBy(*by).agg(
        array(*map(evaluate_threshold, range(len(target_fprs)))).alias("outcomes")
    )
    return metrics.select(*by, inline("outcomes"))
