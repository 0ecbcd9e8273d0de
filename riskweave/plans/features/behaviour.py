"""Jobs that build behaviour features, by feature family or as the full matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweave.concurrency import parallel_map
from riskweave.features.behaviour import BehaviourFeatures
from riskweave.features.matrix import MISSING, FeatureMatrix
from riskweave.operators import sharing
from riskweave.operators.cleaning import with_time_parts
from riskweave.operators.reshape import union_with_source
from riskweave.operators.sketches import estimate_sharing
from riskweave.operators.usage import (
    ANY_EVENT,
    BURST_ATTRIBUTES,
    burst_frequencies,
    distinct_count,
    distinct_event_usage,
    melt_events,
    value_usage,
)
from riskweave.plans.logs import (
    read_cleaned_log,
    read_cleaned_logs,
    read_filtered_log,
    read_filtered_logs,
)
from riskweave.presets import EXTRA_FEATURES, SELECTED_FEATURES
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import SPLITS, attributes
from riskweave.workspace import materialize

ENCODED_ATTRIBUTES = ("merchant", "device_code1", "ip1")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values of each operation attribute per labelled account."""
    attribute_names = attributes("operation", "hour")
    usage = value_usage(
        read_filtered_log(spark, data_dir, "operation_train"),
        [*attribute_names, ANY_EVENT],
    )
    counts = usage.groupBy("uid").agg(*map(distinct_count, attribute_names))
    return Inputs(spark, data_dir).accounts("train").join(counts, "uid", "left")


def value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts and events per attribute value in the training operations."""
    events = read_filtered_log(spark, data_dir, "operation_train")
    return sharing.value_stats(
        distinct_event_usage(events, attributes("operation", "hour"))
    )


def sharing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per account and transaction attribute, how widely the account's values are shared."""
    events = read_filtered_log(spark, data_dir, "transaction_train")
    return sharing.sharing_features(
        materialize(distinct_event_usage(events, attributes("transaction", "hour")))
    )


def approx_sharing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how widely each account's operation values are shared, using approximate account counts."""
    events = with_time_parts(
        read_filtered_log(spark, data_dir, "operation_train"), "hour"
    )
    return estimate_sharing(events, attributes("operation", "hour"))


def frequency_encode(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ENCODED_ATTRIBUTES
) -> DataFrame:
    """Frequency-encode the given training transaction columns with per-value account and event counts."""
    events = materialize(read_cleaned_log(spark, data_dir, "transaction_train"))
    return sharing.frequency_encode(
        events, materialize(sharing.value_stats(value_usage(events, columns))), columns
    )


def burst_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's event counts per active day and per active hour in both training logs."""
    features_by_log = {
        log_name: value_usage(events, [*BURST_ATTRIBUTES, ANY_EVENT])
        .groupBy("uid")
        .agg(*burst_frequencies())
        for log_name, events in read_cleaned_logs(
            Inputs(spark, data_dir), "train"
        ).items()
    }
    return union_with_source(features_by_log, "log_name")


def success_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled account's success rate and flags for predictive operating systems and channels."""
    inputs = Inputs(spark, data_dir)
    features = inputs.accounts("train")
    for log_name, log in read_filtered_logs(inputs, "train").items():
        extras = [extra for extra in EXTRA_FEATURES if extra.log_name == log_name]
        # Deduplicate only when computing a mean; duplicates do not affect flags.
        events = log.distinct() if any(extra.value is None for extra in extras) else log
        melted = melt_events(
            events, [*dict.fromkeys(extra.attribute for extra in extras), ANY_EVENT]
        )
        features = features.join(
            melted.groupBy("uid").agg(*[extra.aggregate() for extra in extras]),
            "uid",
            "left",
        )
    return features.fillna(MISSING)


def device_sharing_summary(
    spark: SparkSession, data_dir: str, device: str = "device1"
) -> DataFrame:
    """Report each labelled account's distinct device count and how many accounts share those devices."""
    usage = materialize(
        value_usage(
            read_cleaned_log(spark, data_dir, "operation_train"), [device, ANY_EVENT]
        )
    )
    device_counts = usage.groupBy("uid").agg(distinct_count(device))
    summaries = sharing.sharing_features(usage.where(col("attribute") == device))
    stat_cols = ("nunique_uid_max", "nunique_uid_mean", "count_uid_max")
    sharing_stats = summaries.select(
        "uid", *[col(name).alias(f"{device}_{name}") for name in stat_cols]
    )
    accounts = Inputs(spark, data_dir).accounts("train")
    return (
        accounts.join(device_counts, "uid", "left")
        .join(sharing_stats, "uid", "left")
        .fillna(MISSING)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all behaviour features for each split's account list, using only that split's logs."""
    features = BehaviourFeatures(EXTRA_FEATURES)
    return FeatureMatrix(
        build_behaviour_rows(Inputs(spark, data_dir), features), features.names
    ).to_columns()


def build_behaviour_rows(inputs: Inputs, features: BehaviourFeatures) -> DataFrame:
    """Return ``split, uid, features`` rows for each split's account list."""

    def build_split_rows(split: str) -> DataFrame:
        return features.matrix(
            read_filtered_logs(inputs, split), inputs.accounts(split)
        ).rows

    return union_with_source(
        parallel_map(inputs.spark, build_split_rows, SPLITS), "split"
    )


def selected_feature_vectors(
    spark: SparkSession, data_dir: str, names: Sequence[str] = SELECTED_FEATURES
) -> DataFrame:
    """Build the test accounts' vectors from a saved feature list. Features missing from the logs are set to -1."""
    inputs = Inputs(spark, data_dir)
    features = BehaviourFeatures(EXTRA_FEATURES, only=names)
    return (
        features.matrix(read_filtered_logs(inputs, "test"), inputs.accounts("test"))
        .select(names)
        .rows
    )
