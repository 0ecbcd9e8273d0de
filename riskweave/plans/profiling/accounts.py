"""Jobs that profile account activity and shared-device links between accounts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from riskweave.operators.cleaning import distinct_accounts
from riskweave.operators.graph import (
    find_account_components,
    shortest_distances,
    build_shared_value_links,
)
from riskweave.operators.joins import lookup_join, with_labels
from riskweave.operators.profiling import (
    events_per_account,
    fit_activity_trend,
    most_active_accounts,
)
from riskweave.operators.reshape import union_with_source
from riskweave.plans.logs import read_filtered_log
from riskweave.presets import DEVICE_CODES
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import LOG_NAMES, LOG_TABLES
from riskweave.workspace import materialize


def activity_by_log(inputs: Inputs) -> DataFrame:
    """Return ``table_name, uid, n_events`` for every account in each raw log."""
    return union_with_source(
        {
            name: events_per_account(events)
            for name, events in inputs.all_logs().items()
        },
        "table_name",
    )


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress per-account event counts on account ID in each log. Large residuals indicate outliers."""
    return fit_activity_trend(materialize(activity_by_log(Inputs(spark, data_dir))))


def outlier_users(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """List each log's most active accounts as candidates for exclusion."""
    return most_active_accounts(
        materialize(activity_by_log(Inputs(spark, data_dir))), limit
    )


def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group training accounts into shared-device rings (connected components) with their sizes and positive counts."""
    logs = _read_logs(spark, data_dir, [f"{log_name}_train" for log_name in LOG_NAMES])
    components = find_account_components(build_shared_value_links(logs, DEVICE_CODES))
    accounts = with_labels(
        distinct_accounts(logs).drop("tag"), Inputs(spark, data_dir).labels()
    )
    account_components = accounts.join(components, "uid", "left")
    members = materialize(
        account_components.withColumn("component", coalesce("component", "uid"))
    )
    ring_stats = members.groupBy("component").agg(
        F.min("uid").alias("ring_id"),
        count("*").alias("ring_size"),
        count_if(col("tag") == 1).alias("ring_positives"),
    )
    return lookup_join(members, materialize(ring_stats), ["component"], "inner").drop(
        "component", "tag"
    )


def hops_to_risky_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test account's shortest-path distance to a known risky account in the shared-device graph."""
    inputs = Inputs(spark, data_dir)
    edges = build_shared_value_links(
        _read_logs(spark, data_dir, LOG_TABLES), DEVICE_CODES
    )
    return inputs.accounts("test").join(
        shortest_distances(edges, inputs.labels().where("tag = 1")), "uid", "left"
    )


def _read_logs(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> list[DataFrame]:
    return [read_filtered_log(spark, data_dir, table) for table in tables]
