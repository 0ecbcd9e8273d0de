"""Attribute value profiling: frequency, sharing across accounts, and association with the risk label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from riskweave.concurrency import parallel_map
from riskweave.operators.joins import with_labels
from riskweave.operators.ordering import top_n_per_group
from riskweave.operators.profiling import (
    profile_values,
    label_counts_by_value,
    label_rate,
)
from riskweave.operators.reshape import union_with_source, union_all
from riskweave.operators.sketches import frequent_values
from riskweave.operators.usage import value_usage
from riskweave.plans.logs import read_cleaned_log, read_filtered_log
from riskweave.plans.profiling.accounts import activity_by_log
from riskweave.presets import DEVICE_CODES
from riskweave.sources.files import write_table
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import LOG_NAMES, attributes
from riskweave.workspace import output_folder

DEVICES_AND_ADDRESSES = (*DEVICE_CODES, "ip1", "ip1_sub", "mac1")


def log_exploration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a value frequency and risk report for low-cardinality attributes, and an account activity table."""
    inputs, out_dir = Inputs(spark, data_dir), output_folder(spark, out_dir)
    profiles = {}
    for name in LOG_NAMES:
        train_df = with_labels(inputs.table(f"{name}_train"), inputs.labels())
        test_df = inputs.table(f"{name}_test").withColumn("tag", lit(None).cast("int"))
        profiles[f"{name}_train"] = profile_values(train_df, attributes(name))
        profiles[f"{name}_test"] = profile_values(test_df, attributes(name))
    tables = {
        "value_report": union_with_source(profiles, "table_name"),
        "account_activity": activity_by_log(inputs),
    }
    return parallel_map(
        spark, lambda name: write_table(tables[name], out_dir, name), tables
    )["value_report"]


def merchant_label_rates(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("merchant", "market_code"),
) -> DataFrame:
    """Compute the positive rate of labelled transactions per merchant and campaign, with a 95% confidence interval."""
    usage = value_usage(read_cleaned_log(spark, data_dir, "transaction_train"), columns)
    counts = label_counts_by_value(
        with_labels(usage, Inputs(spark, data_dir).labels(), "inner")
    )
    rate_cols = label_rate("n_positive_events", "n_events")
    return counts.select(
        "attribute", "value", "n_events", "n_users", "n_positive_users", *rate_cols
    )


def pure_label_values(
    spark: SparkSession, data_dir: str, min_users: int = 5
) -> DataFrame:
    """Find values used exclusively by risky or by normal accounts, as candidates for flag features."""
    inputs, counts = Inputs(spark, data_dir), {}
    for log_name, events in inputs.logs("train").items():
        usage = value_usage(
            events,
            [name for name in attributes(log_name) if name not in ("day", "time")],
        )
        counts[log_name] = label_counts_by_value(
            with_labels(usage, inputs.labels(), "inner")
        )
    pure_df = (
        union_with_source(counts, "log_name")
        .where(col("n_users") >= min_users)
        .where("n_positive_users IN (0, n_users)")
    )
    tag = (col("n_positive_users") > 0).cast("int").alias("tag")
    return pure_df.select("log_name", "attribute", "value", tag, "n_users", "n_events")


def most_shared_values(
    spark: SparkSession,
    data_dir: str,
    watched: Sequence[str] = DEVICES_AND_ADDRESSES,
    limit: int = 100,
) -> DataFrame:
    """Return the top devices and addresses by distinct account count across both training logs, with label counts."""
    logs = [
        read_filtered_log(spark, data_dir, f"{log_name}_train")
        for log_name in LOG_NAMES
    ]
    usage = value_usage(
        union_all(events.select("uid", *watched) for events in logs), watched
    )
    counts = label_counts_by_value(with_labels(usage, Inputs(spark, data_dir).labels()))
    return top_n_per_group(
        counts, [desc("n_users"), "value"], limit, ["attribute"]
    ).selectExpr(
        "attribute",
        "place",
        "value",
        "n_users",
        "n_labelled_users AS n_labelled",
        "n_positive_users AS n_positive",
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent values in each operation log column without counting every distinct value."""
    events = Inputs(spark, data_dir).table("operation_train")
    return frequent_values(events, min_share).withColumnRenamed(
        "n_rows", "count_estimate"
    )
