"""Exact profiling reports for inspecting an event log before model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    median,
    pmod,
    regr_slope,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskweave.functions.clock import is_valid_time
from riskweave.functions.literals import create_literal_df
from riskweave.functions.statistics import total, wilson_interval
from riskweave.operators.cleaning import count_copies
from riskweave.operators.ordering import top_n_per_group
from riskweave.operators.reshape import melt, union_with_source

# Columns with fewer distinct values than this can be pivoted into one feature per value.
LOW_CARDINALITY_THRESHOLD = 50


def _fill_missing_attributes(report: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Add a row with zero counts for each attribute missing from a per-attribute report."""
    attributes_df = create_literal_df(
        report.sparkSession, [[name] for name in attributes], "attribute string"
    )
    count_cols = [name for name, data_type in report.dtypes if data_type == "bigint"]
    return attributes_df.join(report, "attribute", "left").fillna(0, count_cols)


def profile_columns(
    df: DataFrame, threshold: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Count rows, nulls and distinct values per column, and flag low cardinality with and without null as a value."""
    counts = (
        melt(df, df.columns, keep_nulls=True)
        .groupBy("attribute", "value")
        .agg(count("*").alias("n"))
    )
    profile = counts.groupBy("attribute").agg(
        F.sum("n").alias("n_rows"),
        total(when(col("value").isNull(), col("n"))).alias("n_null"),
        count("value").alias("n_distinct"),
    )
    return _fill_missing_attributes(profile, df.columns).withColumns(
        {
            "is_low": col("n_distinct") < threshold,
            "is_low_with_null": col("n_distinct") + (col("n_null") > 0).cast("int")
            < threshold,
        }
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a one-row summary of row counts before and after dropping exact duplicates."""
    counts = count_copies(df).agg(
        total("copies").alias("rows_before"), count("*").alias("rows_after")
    )
    return counts.withColumn("rows_removed", col("rows_before") - col("rows_after"))


def count_classes(labelled_df: DataFrame) -> DataFrame:
    """Return a one-row summary of positive, negative and unlabelled counts and the positive-to-negative ratio."""
    counts = labelled_df.agg(
        count_if(col("tag") == 1).alias("n_positive"),
        count_if(col("tag") == 0).alias("n_negative"),
        count_if(col("tag").isNull()).alias("n_unlabelled"),
    )
    return counts.withColumn("ratio", try_divide("n_positive", "n_negative"))


def check_coverage(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return a one-row summary of ``uid`` coverage between events and accounts, plus null days and invalid times."""
    event_counts = events.groupBy("uid").agg(
        count("*").alias("n"),
        count_if(col("day").isNull()).alias("null_days"),
        count_if(~is_valid_time(col("time"))).alias("bad_times"),
    )
    is_unlisted = col("listed").isNull()
    return event_counts.join(
        accounts.select("uid", lit(True).alias("listed")), "uid", "full"
    ).agg(
        total("n").alias("n_events"),
        count("n").alias("n_users"),
        count_if(col("n").isNull()).alias("listed_without_events"),
        count_if(is_unlisted).alias("unlisted_users"),
        total(when(is_unlisted, col("n"))).alias("unlisted_events"),
        total("null_days").alias("null_day_events"),
        total("bad_times").alias("bad_time_events"),
    )


def events_per_account(events: DataFrame) -> DataFrame:
    """Count events per account, returning ``uid, n_events``."""
    return events.groupBy("uid").agg(count("*").alias("n_events"))


def fit_activity_trend(activity: DataFrame) -> DataFrame:
    """Fit a least-squares line of ``n_events`` on ``uid`` per ``table_name``, and append the fit and residuals.

    Ids are first shifted to start at 0 using decimal arithmetic, so large ids lose no precision.
    The broadcast tables have only one row per log.
    """
    origins = activity.groupBy("table_name").agg(F.min("uid").alias("origin"))
    offset = (col("uid").cast("decimal(20)") - col("origin")).cast("double")
    shifted = activity.join(broadcast(origins), "table_name").withColumn("x", offset)
    fit_params = shifted.groupBy("table_name").agg(
        regr_slope("n_events", "x").alias("slope"),
        avg("x").alias("mean_x"),
        avg("n_events").alias("mean_y"),
    )

    def predict(x: Column) -> Column:
        return col("mean_y") + col("slope") * (x - col("mean_x"))

    return shifted.join(broadcast(fit_params), "table_name").select(
        *activity.columns,
        "slope",
        predict(-col("origin").cast("double")).alias("intercept"),
        predict(col("x")).alias("fitted"),
        (col("n_events") - predict(col("x"))).alias("residual"),
    )


def most_active_accounts(activity: DataFrame, limit: int) -> DataFrame:
    """Return each log's top accounts by event count, with their share of events and ratio to the median count."""
    # The exact median keeps one counter per distinct count, and n events yield fewer than sqrt(2n) distinct counts.
    stats = activity.groupBy("table_name").agg(
        F.sum("n_events").alias("total"), median("n_events").alias("median")
    )
    top_accounts = top_n_per_group(
        activity, [desc("n_events"), "uid"], limit, ["table_name"]
    )
    return top_accounts.join(stats, "table_name").select(
        "table_name",
        "place",
        "uid",
        "n_events",
        (col("n_events") / col("total")).alias("event_share"),
        (col("n_events") / col("median")).alias("times_median"),
    )


def label_rate(positive_col: str, labelled_col: str) -> list[Column]:
    """Return ``tag_rate`` and its Wilson interval ``rate_low, rate_high`` from two event count columns."""
    low, high = wilson_interval(col(positive_col), col(labelled_col))
    return [
        try_divide(positive_col, labelled_col).alias("tag_rate"),
        low.alias("rate_low"),
        high.alias("rate_high"),
    ]


def profile_values(
    events: DataFrame,
    attributes: Sequence[str],
    threshold: int = LOW_CARDINALITY_THRESHOLD,
) -> DataFrame:
    """Compute event counts and label rate per value of low-cardinality attributes; null counts towards cardinality."""
    counts = (
        melt(events, attributes, keep=["tag"], keep_nulls=True)
        .groupBy("attribute", "value")
        .agg(
            count("*").alias("n_events"),
            count("tag").alias("n_labelled"),
            F.sum("tag").alias("n_risky"),
        )
    )
    return (
        filter_low_cardinality(counts, ["attribute"], threshold)
        .where(col("value").isNotNull())
        .select(
            "attribute",
            "value",
            "n_events",
            "n_labelled",
            *label_rate("n_risky", "n_labelled"),
        )
    )


def filter_low_cardinality(
    df: DataFrame, by: Sequence[str], threshold: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows of groups with fewer than ``threshold`` values. Expects one row per group and ``value``.

    The first ``threshold`` values are enough to tell whether a group qualifies, so the remaining
    values of a large group never need to be shuffled.
    """
    detail_cols = [name for name in df.columns if name not in by]
    first_values = top_n_per_group(df, ["value"], threshold, by)
    grouped = first_values.groupBy(*by).agg(
        collect_list(struct(*detail_cols)).alias("rows")
    )
    return grouped.where(size("rows") < threshold).select(*by, inline("rows"))


def prune_high_cardinality(
    df: DataFrame, by: Sequence[str], threshold: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Drop groups guaranteed to have at least ``threshold`` values. Expects materialized input with few groups.

    The number of occupied hash buckets is a lower bound on a group's cardinality and is counted in fixed memory.
    """
    buckets = df.select(*by, pmod(xxhash64("value"), lit(4 * threshold + 1))).distinct()
    high_cardinality_groups = (
        buckets.groupBy(*by).count().where(col("count") >= threshold)
    )
    return df.join(broadcast(high_cardinality_groups), list(by), "left_anti")


def label_counts_by_value(labelled_usage: DataFrame) -> DataFrame:
    """Count accounts and events per ``attribute, value``, overall and by label, from a usage table with ``tag``."""
    return labelled_usage.groupBy("attribute", "value").agg(
        count("*").alias("n_users"),
        count("tag").alias("n_labelled_users"),
        count_if(col("tag") == 1).alias("n_positive_users"),
        F.sum("n_events").alias("n_events"),
        total(col("n_events") * col("tag")).alias("n_positive_events"),
    )


def measure_drift(
    train: DataFrame, test: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute distinct and unseen value counts and the train/test total variation distance per attribute."""
    combined = union_with_source({"train": train, "test": test}, "split")
    split_counts = [
        count_if(col("split") == split).alias(split) for split in ("train", "test")
    ]
    counts = (
        melt(combined, attributes, keep=["split"])
        .groupBy("attribute", "value")
        .agg(*split_counts)
    )
    totals = counts.groupBy("attribute").agg(
        F.sum("train").alias("all_train"), F.sum("test").alias("all_test")
    )
    frequency_diff = F.abs(
        try_divide("train", "all_train") - try_divide("test", "all_test")
    )
    drift = (
        counts.join(broadcast(totals), "attribute", "left")
        .groupBy("attribute")
        .agg(
            count_if(col("train") > 0).alias("train_values"),
            count_if(col("test") > 0).alias("test_values"),
            count_if(col("train") == 0).alias("unseen_values"),
            total(when(col("train") == 0, col("test"))).alias("unseen_events"),
            when(F.sum(frequency_diff) > 2, 1.0)
            .otherwise(F.sum(frequency_diff) / 2)
            .alias("distance"),
        )
    )
    return _fill_missing_attributes(drift, attributes)
