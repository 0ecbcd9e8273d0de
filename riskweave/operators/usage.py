"""Build a log's usage table and the per-account features derived from it.

The usage table has one ``uid, attribute, value, n_events`` row per account and attribute value. It is
much smaller than the melted log, has at most one row per account for any value, and is additive across
batches. The remaining functions are aggregate expressions for ``usage.groupBy("uid")``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from riskweave.functions.clock import PART_POSITIONS, extract_time_part
from riskweave.operators.partitioning import apply_per_account
from riskweave.operators.reshape import melt

USAGE_KEY = ("uid", "attribute", "value")
USAGE_SCHEMA = "uid bigint, attribute string, value string, n_events bigint"

# Derived attribute present on every event, so accounts with only null attributes are not dropped.
ANY_EVENT = "any_event"
# Derived attribute identifying a (day, hour) bucket.
DAY_HOUR = "day_hour"

BURST_ATTRIBUTES = ("day", DAY_HOUR)
SUMMARIES = ("max", "min", "mean")


def _derive_attribute(attribute: str) -> Column:
    if attribute in PART_POSITIONS:
        return extract_time_part(attribute)
    if attribute == DAY_HOUR:
        return col("day").cast("bigint") * 100 + extract_time_part("hour")
    if attribute == ANY_EVENT:
        return lit("")
    raise ValueError(f"the log has no attribute {attribute}")


def melt_events(events: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Add any derived attributes and unpivot to unaggregated usage: one row per event and non-null attribute."""
    derived_cols = {
        name: _derive_attribute(name)
        for name in attributes
        if name not in events.columns
    }
    return melt(events.withColumns(derived_cols), attributes, keep=["uid"]).withColumn(
        "n_events", lit(1)
    )


def value_usage(events: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Build the usage table by counting events per account, attribute and value."""
    return (
        melt_events(events, attributes)
        .groupBy(*USAGE_KEY)
        .agg(count("*").alias("n_events"))
    )


def distinct_event_usage(events: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute ``value_usage`` on deduplicated events. Most events are shuffled once; melted rows are never shuffled."""
    return apply_per_account(events, lambda df: value_usage(df.distinct(), attributes))


def _attribute_event_count(attribute: str) -> Column:
    return when(col("attribute") == attribute, col("n_events"))


def _is_value(attribute: str, value: object) -> Column:
    return (col("attribute") == attribute) & (col("value") == str(value))


def event_count() -> Column:
    """Count the account's events. The usage table must include ``ANY_EVENT``."""
    return F.sum(_attribute_event_count(ANY_EVENT))


def distinct_count(attribute: str) -> Column:
    """Count the account's distinct values of the attribute."""
    return count_if(col("attribute") == attribute).alias(f"{attribute}_nunique")


def value_count(attribute: str, value: object) -> Column:
    """Count the account's events with the given value, or return null if there are none."""
    return F.sum(when(_is_value(attribute, value), col("n_events"))).alias(
        f"{attribute}_{value}_count"
    )


def has_value(attribute: str, value: object) -> Column:
    """Return 1 if any of the account's events has the given value, otherwise 0."""
    return F.max(_is_value(attribute, value).cast("int")).alias(
        f"{attribute}_has_{value}"
    )


def mean_value(attribute: str) -> Column:
    """Average a numeric attribute over the account's events, ignoring nulls."""
    weighted_value = _attribute_event_count(attribute) * col("value").try_cast("double")
    return (F.sum(weighted_value) / F.sum(_attribute_event_count(attribute))).alias(
        f"{attribute}_mean"
    )


def burst_frequencies() -> list[Column]:
    """Return max, min and mean events per active day and hour. The usage table must include ``BURST_ATTRIBUTES``."""
    return [
        agg_func(_attribute_event_count(attribute)).alias(f"{unit}_frequency_{name}")
        for unit, attribute in zip(("day", "hour"), BURST_ATTRIBUTES, strict=True)
        for name, agg_func in zip(SUMMARIES, (F.max, F.min, avg), strict=True)
    ]
