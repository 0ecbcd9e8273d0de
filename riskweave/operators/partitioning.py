"""Partitioning that lets multiple per-account transformations share a single shuffle."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from riskweave.operators.joins import MAX_HOT_KEYS
from riskweave.session import limit_task_input

# Accounts with more events than this are treated as skewed and not shuffled to a single task.
HEAVY_ACCOUNT_EVENTS = 2_000

# Spark sizes tasks by compressed input, but the transform expands each event into dozens of rows to aggregate.
EVENTS_PER_TASK = 100_000
# Downstream shuffles move the expanded rows, so they need more partitions than the events do.
PARTITIONS_PER_TASK = 2

# Everything derived from a log up to this size fits in one task, so the session config is left unchanged.
SMALL_LOG_EVENTS = 500_000


def apply_per_account(
    events: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``events``. The transform must process each account independently.

    Regular accounts are repartitioned by ``uid`` once, so any later grouping that includes ``uid``
    needs no shuffle. Heavy accounts use Spark's default plan, which partially aggregates before each
    shuffle and partitions by the full grouping key. Larger logs get more tasks rather than larger ones;
    ``limit_task_input`` extends this to the session's downstream aggregations, joins and sorts.
    """
    counts = events.groupBy("uid").count().where(col("count") > HEAVY_ACCOUNT_EVENTS)
    heavy_accounts = broadcast(
        counts.orderBy(desc("count"), "uid").limit(MAX_HOT_KEYS).select("uid")
    )
    regular_events = _repartition_by_account(
        events.join(heavy_accounts, "uid", "left_anti"), events.count()
    )
    return transform(regular_events).unionByName(
        transform(events.join(heavy_accounts, "uid", "left_semi"))
    )


def _repartition_by_account(events: DataFrame, n_events: int) -> DataFrame:
    if n_events <= EVENTS_PER_TASK:
        return events.repartition("uid")
    spark = events.sparkSession
    n_tasks = math.ceil(n_events / EVENTS_PER_TASK)
    if n_events > SMALL_LOG_EVENTS:
        limit_task_input(spark, PARTITIONS_PER_TASK * n_tasks)
    return events.repartition(
        max(spark.sparkContext.defaultParallelism, n_tasks), "uid"
    )
