"""Clean raw event logs for feature engineering."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from riskweave.functions.clock import extract_time_part
from riskweave.operators.joins import lookup_join
from riskweave.operators.partitioning import apply_per_account
from riskweave.operators.reshape import union_all

UNLABELLED = -1

Accounts = Collection[int] | DataFrame


def exclude_accounts(events: DataFrame, excluded: Accounts) -> DataFrame:
    """Drop events of the excluded accounts, given as a collection of ids or a table with a ``uid`` column."""
    if isinstance(excluded, DataFrame):
        return lookup_join(events, excluded.select("uid"), ["uid"], "left_anti")
    return events.where(col("uid").isNull() | ~col("uid").isin(list(excluded)))


def clean_events(events: DataFrame, excluded: Accounts = ()) -> DataFrame:
    """Drop excluded accounts and exact duplicate rows, treating nulls as equal."""
    return exclude_accounts(events, excluded).distinct()


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and cluster them by account, so repeated values are combined before a shuffle."""
    return apply_per_account(
        events, lambda df: df.distinct().sortWithinPartitions("uid")
    )


def count_copies(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its occurrence count in ``copies``."""
    return events.groupBy(*events.columns).agg(count("*").alias("copies"))


def with_time_parts(events: DataFrame, *parts: str) -> DataFrame:
    """Add the requested ``hour``, ``minute`` or ``second`` columns, extracted from ``time``."""
    return events.withColumns({part: extract_time_part(part) for part in parts})


def distinct_accounts(tables: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct accounts across all tables, tagged as unlabelled."""
    return (
        union_all(table.select("uid") for table in tables)
        .distinct()
        .withColumn("tag", lit(UNLABELLED))
    )
