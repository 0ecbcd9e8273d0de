"""Tests for query plan properties that matter at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from riskweave.operators import partitioning
from riskweave.operators.joins import (
    broadcast_threshold,
    fits_broadcast,
    lookup_join,
    lookup_join_values,
    salted_join,
)
from riskweave.operators.ordering import rank_rows, top_n_per_group
from riskweave.operators.sharing import value_stats
from riskweave.operators.usage import distinct_event_usage, value_usage
from riskweave.plans.evaluation.metrics import event_score_metrics, roc_points
from riskweave.plans.features.behaviour import approx_sharing_features, feature_matrix
from riskweave.plans.features.pairs import pair_stats
from riskweave.plans.preparation.cleaning import scoring_universe
from riskweave.plans.profiling.values import most_shared_values
from riskweave.session import get_size_setting
from riskweave.sources.files import exists
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import attributes
from riskweave.workspace import (
    discard_stages,
    disposable_stages,
    materialize,
    materialize_with_cleanup,
    shared_dir,
)
from tests.support import assert_same_rows, physical_plan, spark_settings, write_tables


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, a third of them duplicates with key 0, and a lookup table with two rows for most keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id") % 499)
    df = spark.range(6000, numPartitions=40).select(
        key.alias("key"), when(key != 0, col("id")).alias("payload")
    )
    return df, spark.range(800).select(
        (col("id") % 400).alias("key"), col("id").alias("detail")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    skewed_df, lookup_df = skewed
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_duplicates_across_partitions(
    spark, as_if_large, skewed
):
    joined_df = salted_join(*skewed, ["key"]).select(
        "key", spark_partition_id().alias("task")
    )
    partition_fractions = (
        joined_df.toPandas().query("key == 0").task.value_counts(normalize=True)
    )
    assert len(partition_fractions) >= 6 and partition_fractions.max() < 0.35


def test_lookup_join_broadcasts_only_within_size_threshold(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    events_df = inputs.table("operation_train")
    labels_df = inputs.labels()
    assert "_shard" not in physical_plan(lookup_join(events_df, labels_df, ["uid"]))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert re.search(
            r"SortMergeJoin \[uid#\d+L, _shard",
            physical_plan(lookup_join(events_df, labels_df, ["uid"])),
        )


def test_low_cardinality_attributes_are_broadcast_when_table_exceeds_threshold(
    spark, small_dir
):
    usage_df = materialize(
        value_usage(
            Inputs(spark, small_dir).table("operation_train"), ["os", "day", "time"]
        )
    )
    stats_df = materialize(value_stats(usage_df))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        joined_df = lookup_join_values(usage_df, stats_df)
        assert "In(attribute, [day,os])" in physical_plan(
            joined_df
        ) and "_shard" in physical_plan(joined_df)
        assert_same_rows(joined_df, usage_df.join(stats_df, ["attribute", "value"]))


def test_only_heavy_accounts_are_split_across_partitions(
    spark, as_if_large, awkward_dir
):
    events_df = Inputs(spark, awkward_dir).table("operation_train")
    names = attributes("operation")
    usage_df = distinct_event_usage(events_df, names)
    assert_same_rows(usage_df, value_usage(events_df.distinct(), names))
    n_partitions = (
        usage_df.select("uid", spark_partition_id().alias("task"))
        .toPandas()
        .groupby("uid")
        .task.nunique()
    )
    is_heavy = (
        events_df.select("uid").toPandas().groupby("uid").size()
        > partitioning.HEAVY_ACCOUNT_EVENTS
    )
    assert set(n_partitions[is_heavy]) == {8} and set(n_partitions[~is_heavy]) == {1}


@pytest.mark.parametrize("n_events", [2000, 8000])
def test_partition_size_stays_bounded_as_log_grows(spark, monkeypatch, n_events):
    monkeypatch.setattr(partitioning, "EVENTS_PER_TASK", 200)
    events_df = spark.range(n_events).select((col("id") % (n_events // 2)).alias("uid"))
    partitioned_df = partitioning.apply_per_account(
        events_df, lambda df: df.withColumn("task", spark_partition_id())
    )
    sizes = partitioned_df.toPandas().task.value_counts()
    assert sizes.sum() == n_events and sizes.max() < 300


@pytest.mark.parametrize("n_events", [600_000, 1_800_000])
def test_downstream_aggregation_partition_size_stays_bounded_as_log_grows(
    spark, n_events
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1b")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    events_df = session.range(n_events).selectExpr("id DIV 4 AS uid", "id AS device")
    sizes = (
        value_stats(distinct_event_usage(events_df, ["device"]))
        .groupBy(spark_partition_id())
        .count()
        .toPandas()
    )
    assert sizes["count"].sum() == n_events and sizes["count"].max() < 60_000


@pytest.mark.parametrize(
    ("n_events", "given", "used"),
    [(600_000, 2**27, 2**24), (600_000, 99, 99), (9, 2**27, 2**27)],
)
def test_partition_size_settings_are_capped_only_for_large_logs(
    spark, n_events, given, used
):
    session = spark.newSession()
    config_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    with spark_settings(session, dict.fromkeys(config_keys, str(given))):
        partitioning.apply_per_account(
            session.range(n_events).toDF("uid"), lambda df: df
        )
        assert [get_size_setting(session, key) for key in config_keys] == [used, used]


@pytest.mark.parametrize("job", [pair_stats, approx_sharing_features])
def test_shuffle_partition_count_scales_with_log_size(
    spark, monkeypatch, tmp_path, job
):
    monkeypatch.setattr(partitioning, "EVENTS_PER_TASK", 10)
    monkeypatch.setattr(partitioning, "SMALL_LOG_EVENTS", 50)
    events = [
        {"uid": uid, "time": "10:00:00", "ip1": str(uid % 7)} for uid in range(90)
    ]
    data_dir = write_tables(
        tmp_path,
        operation_train=events,
        tag_train=[{"uid": 0, "tag": 0}, {"uid": 1, "tag": 1}],
    )
    plan = physical_plan(job(spark.newSession(), data_dir))
    assert set(re.findall(r"(\d+)\), ENSURE_REQUIREMENTS", plan)) == {"18"}


def test_shuffle_count_is_independent_of_attribute_count(spark, small_dir):
    df = Inputs(spark, small_dir).table("transaction_train")
    plans = [
        physical_plan(value_stats(value_usage(df, names)))
        for names in (["ip1"], attributes("transaction"))
    ]
    assert [plan.count("Exchange") for plan in plans] == [2, 2]


@pytest.mark.parametrize(
    "job", [feature_matrix, roc_points, event_score_metrics, most_shared_values]
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, as_if_large, small_dir, job
):
    plan = physical_plan(job(spark, small_dir))
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_ranking_avoids_shuffling_entire_group_to_one_partition(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    assert "SinglePartition" not in physical_plan(rank_rows(df, ["id"]))
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(top_n_per_group(df, ["id"], 5, ["parity"])),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    schemas = re.findall(
        "ReadSchema: (.*)", physical_plan(scoring_universe(spark, small_dir))
    )
    assert set(schemas) == {"struct<uid:bigint>"}
    assert re.search(
        r"PushedFilters: .*EqualTo\(uid,17520\)",
        physical_plan(most_shared_values(spark, small_dir)),
    )


def test_stages_use_checkpoint_dir_and_only_disposable_stages_are_deleted(spark):
    retained_df = materialize(spark.range(3))
    with disposable_stages():
        deleted_files = materialize(spark.range(3)).inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in [*retained_df.inputFiles(), *deleted_files]
    )
    assert retained_df.count() == 3
    assert not any(exists(spark, path) for path in deleted_files)


def test_cleanup_deletes_intermediate_stages_and_preserves_result_and_inputs(
    spark, tmp_path
):
    spark.range(3).write.parquet(path := str(tmp_path / "given"))
    input_df = spark.read.parquet(path)
    staged_files = []

    def compute():
        staged_df = materialize(input_df)
        staged_files.extend(staged_df.inputFiles())
        return staged_df

    result_df = materialize_with_cleanup(compute)
    discard_stages(input_df)
    assert result_df.count() == input_df.count() == 3 and not any(
        exists(spark, file) for file in staged_files
    )


@pytest.mark.parametrize(
    ("setting", "n_bytes"),
    [("-1", -1), ("100b", 100), ("256k", 2**18), ("10MB", 10 * 2**20)],
)
def test_broadcast_check_compares_file_size_to_configured_threshold(
    spark, tmp_path, setting, n_bytes
):
    spark.range(3).write.parquet(path := str(tmp_path / "odd + name 100%"))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_threshold(spark) == n_bytes
        assert fits_broadcast(spark.read.parquet(path)) == (
            n_bytes > 100
        ) and not fits_broadcast(spark.range(3))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))
