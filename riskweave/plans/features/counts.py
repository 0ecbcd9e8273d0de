"""Jobs that build count features, by feature family or as the full matrix."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskweave.concurrency import parallel_map
from riskweave.features.counts import CountFeatures
from riskweave.features.matrix import LOG_SUFFIXES
from riskweave.operators.profiling import events_per_account
from riskweave.operators.reshape import union_with_source
from riskweave.operators.usage import ANY_EVENT, melt_events, value_count
from riskweave.plans.logs import read_cleaned_log, read_cleaned_logs
from riskweave.sources.files import write_document
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import SPLITS
from riskweave.workspace import output_folder

PIVOT_VALUES = {"os": range(101, 108), "hour": range(24)}


def user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total events per labelled or active training account, with per-log counts for labelled accounts."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs.labels()
    for log_name, events in read_cleaned_logs(inputs, "train", excluded=()).items():
        accounts = accounts.join(
            events_per_account(events).toDF("uid", log_name), "uid", "full"
        )
    is_labelled = col("tag").isNotNull().cast("int")
    return accounts.select(
        "uid",
        "tag",
        *[
            (col(log_name) * is_labelled).alias(f"uid_count{suffix}")
            for log_name, suffix in LOG_SUFFIXES.items()
        ],
        sum(coalesce(log_name, lit(0)) for log_name in LOG_SUFFIXES).alias("n_events"),
    )


def value_count_pivot(
    spark: SparkSession, data_dir: str, values: Mapping[str, Sequence] = PIVOT_VALUES
) -> DataFrame:
    """Pivot each account's training operation counts into one column per given value."""
    melted = melt_events(
        read_cleaned_log(spark, data_dir, "operation_train", excluded=()),
        [*values, ANY_EVENT],
    )
    return melted.groupBy("uid").agg(
        *[value_count(name, value) for name in values for value in values[name]]
    )


def count_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit count features on the training split, write both splits' matrices and return their populated cells."""
    inputs, out_dir = Inputs(spark, data_dir), output_folder(spark, out_dir)
    usage_by_split = parallel_map(
        spark, lambda split: CountFeatures.usage(inputs.logs(split)), SPLITS
    )
    features = CountFeatures.fit(usage_by_split["train"])
    write_document(spark, asdict(features), out_dir, "count_features")

    def write_matrix(split: str) -> DataFrame:
        labels = inputs.labels() if split == "train" else None
        cells = features.cells(usage_by_split[split], labels)
        matrix = features.matrix(cells)
        (matrix if labels is None else matrix.for_accounts(labels, how="full")).save(
            out_dir, f"{split}_matrix"
        )
        return features.named(cells)

    return union_with_source(parallel_map(spark, write_matrix, SPLITS), "split")
