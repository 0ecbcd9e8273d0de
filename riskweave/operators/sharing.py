"""Features measuring how widely values are shared across accounts. Nulls never count as shared values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from riskweave.functions.statistics import weighted_summary
from riskweave.operators.joins import lookup_join_all, lookup_join_values
from riskweave.workspace import materialize

VALUE_KEY = ("attribute", "value")
VALUE_STATISTICS = ("nunique_uid", "count_uid")


def value_stats(usage: DataFrame) -> DataFrame:
    """Count distinct accounts (``nunique_uid``) and events (``count_uid``) per ``attribute, value``."""
    return usage.groupBy(*VALUE_KEY).agg(
        count("*").alias("nunique_uid"), F.sum("n_events").alias("count_uid")
    )


def summarise_values(usage: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute the event count and each value statistic's max, min and event-weighted mean per ``uid, attribute``."""
    stat_cols = [name for name in stats.columns if name not in VALUE_KEY]
    agg_exprs = [
        column for name in stat_cols for column in weighted_summary(name, "n_events")
    ]
    usage_with_stats = lookup_join_values(usage, materialize(stats))
    return usage_with_stats.groupBy("uid", "attribute").agg(
        F.sum("n_events").alias("n_events"), *agg_exprs
    )


def sharing_features(usage: DataFrame) -> DataFrame:
    """Compute value-sharing features per account. ``usage`` is read more than once, so materialize it first."""
    return summarise_values(usage, value_stats(usage))


def frequency_encode(
    events: DataFrame, stats: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Frequency-encode attributes using materialized ``value_stats``. Unseen values map to 0 and nulls stay null."""
    lookups, encoded_cols = [], {}
    for attribute in attributes:
        names = [f"{attribute}_{name}" for name in VALUE_STATISTICS]
        join_key = col("value").try_cast(events.schema[attribute].dataType)
        attribute_stats = stats.where(col("attribute") == attribute).select(
            join_key, *VALUE_STATISTICS
        )
        lookups.append((attribute_stats.toDF(attribute, *names), attribute))
        encoded_cols |= {
            name: when(col(attribute).isNotNull(), coalesce(name, lit(0)))
            for name in names
        }
    return lookup_join_all(events, lookups).withColumns(encoded_cols)
