"""Streaming count aggregations. Each micro-batch merges its increments into the rows for the affected keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from riskweave.features.behaviour import ExtraFeature
from riskweave.features.matrix import MISSING
from riskweave.operators.cleaning import with_time_parts
from riskweave.operators.reshape import melt, union_with_source
from riskweave.operators.sharing import VALUE_KEY
from riskweave.presets import DEVICE_CODES, EXTRA_FEATURES
from riskweave.sources.inputs import Inputs
from riskweave.sources.versioned import KeyedTable
from riskweave.streaming.arrivals import (
    arriving_events,
    first_arrivals,
    narrowed,
    run_stream,
    with_value_uses,
)
from riskweave.workspace import materialize, output_folder

TRACKED_ATTRIBUTES = ("merchant", "acc_id3", *DEVICE_CODES, "ip1", "mac1")

_FLAGS = [feature for feature in EXTRA_FEATURES if feature.value is not None]
_PROFILE_SCHEMA = (
    "uid bigint, n_operations bigint, n_transactions bigint, ip1_nunique bigint, "
    "n_successes double, n_outcomes bigint, success_mean double, "
    + ", ".join(f"{flag.name} int" for flag in _FLAGS)
)


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly operation and failure counts per account."""
    out_dir = output_folder(spark, out_dir)
    keys = ["uid", "day", "hour"]
    schema = "uid bigint, day int, hour int, n_events bigint, n_failed bigint"
    table = KeyedTable(spark, f"{out_dir}/hourly_activity", schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*keys).agg(
            count("*").alias("n_events"),
            count_if(col("success") == 0).alias("n_failed"),
        )
        table.accumulate(batch_id, materialize(counts, spark))

    operations = with_time_parts(
        arriving_events(Inputs(spark, data_dir), "operation_test"), "hour"
    ).dropna(subset=keys)
    deduplicated_df = first_arrivals(narrowed(operations, ["day", "hour", "success"]))
    run_stream(deduplicated_df, process_batch, out_dir, "hourly_activity", every)
    return table.read()


def stream_value_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    tracked: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Maintain exact distinct account counts and transaction counts per merchant, payee, device and address."""
    out_dir = output_folder(spark, out_dir)
    schema = "attribute string, value string, nunique_uid bigint, count_uid bigint"
    table = KeyedTable(spark, f"{out_dir}/live_value_stats", schema, VALUE_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            melt(batch_df, tracked, keep=["event"])
            .groupBy(*VALUE_KEY)
            .agg(
                count_if(col("event").isNull()).alias("nunique_uid"),
                count("event").alias("count_uid"),
            )
        )
        table.accumulate(batch_id, materialize(counts, spark))

    transactions = narrowed(
        arriving_events(Inputs(spark, data_dir), "transaction_test"), tracked
    )
    run_stream(
        first_arrivals(with_value_uses(transactions, tracked)),
        process_batch,
        out_dir,
        "value_stats",
        every,
    )
    return table.read()


def stream_user_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a profile per account from both logs: event counts, distinct IP count, success rate and flags."""
    inputs = Inputs(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    table = KeyedTable(spark, f"{out_dir}/account_profiles", _PROFILE_SCHEMA, ["uid"])
    success_mean = coalesce(
        try_divide(F.sum("n_successes"), F.sum("n_outcomes")), lit(MISSING)
    )
    custom_aggs = {"success_mean": success_mean} | {
        flag.name: F.max(flag.name) for flag in _FLAGS
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy("uid").agg(
            count_if(col("log_name") == "operation").alias("n_operations"),
            count_if(col("log_name") == "transaction").alias("n_transactions"),
            count_if(col("event").isNull()).alias("ip1_nunique"),
            F.sum("success").alias("n_successes"),
            count("success").alias("n_outcomes"),
            avg("success").alias("success_mean"),
            *map(_flag, _FLAGS),
        )
        table.accumulate(batch_id, materialize(increments, spark), custom_aggs)

    logs = {
        "operation": narrowed(
            arriving_events(inputs, "operation_test"), ["ip1", "success", "os"]
        ),
        "transaction": narrowed(
            arriving_events(inputs, "transaction_test"), ["ip1", "channel"]
        ),
    }
    run_stream(
        first_arrivals(with_value_uses(union_with_source(logs, "log_name"), ["ip1"])),
        process_batch,
        out_dir,
        "profiles",
        every,
    )
    return table.read().drop("n_successes", "n_outcomes")


def _flag(flag: ExtraFeature) -> Column:
    """Aggregate a flag: ``MISSING`` if the account has no events in its log, 1 if any event matches, otherwise 0.

    The value never decreases as events arrive, so batches can be merged with ``max``.
    """
    is_match = col(flag.attribute).eqNullSafe(flag.value).cast("int")
    return F.max(
        when(col("log_name") == flag.log_name, is_match).otherwise(MISSING)
    ).alias(flag.name)
