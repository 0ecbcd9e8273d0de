"""Jobs that build attribute-pair features, such as the number of IP addresses seen with an account's devices."""

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame, SparkSession

from riskweave.features.pairs import PAIR_COLUMNS, all_pairs, complete_pair_features
from riskweave.operators import pairs as pair_operators
from riskweave.operators.cleaning import deduplicate_events
from riskweave.operators.pairs import PAIR_STATISTICS, Pair, pair_features, pair_names
from riskweave.operators.sketches import estimate_cardinalities
from riskweave.plans.logs import read_cleaned_log, read_filtered_log
from riskweave.presets import DEVICE_CODES
from riskweave.sources.schemas import attributes
from riskweave.workspace import materialize

IDENTIFIERS = (*DEVICE_CODES, "ip1", "mac1", "wifi", "geo_code")
PAYMENT_ATTRIBUTES = (
    "channel",
    "trans_amt",
    "merchant",
    "acc_id1",
    "acc_id3",
    "device_code1",
    "ip1",
    "geo_code",
    "market_code",
)
PAYMENT_PAIRS = (
    ("merchant", "device_code1"),
    ("device_code1", "ip1"),
    ("ip1", "acc_id1"),
)


def pair_stats(
    spark: SparkSession, data_dir: str, paired: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """For each identifier value in the operations, count the co-occurring values of every other identifier."""
    pairs = list(permutations(paired, 2))
    events = deduplicate_events(read_filtered_log(spark, data_dir, "operation_train"))
    stats = pair_operators.pair_stats(events, pairs)
    named_stats = stats.select(*pair_names(pairs), "value", *PAIR_STATISTICS)
    return named_stats.withColumnsRenamed(
        {"value": "value_a", "nunique": "nunique_b", "count": "count_b"}
    )


def approx_pair_stats(
    spark: SparkSession, data_dir: str, by: str = "merchant"
) -> DataFrame:
    """Estimate the cardinality of every other transaction attribute per value of ``by``."""
    events = read_filtered_log(spark, data_dir, "transaction_train").dropna(subset=by)
    estimates = estimate_cardinalities(
        events, [name for name in attributes("transaction") if name != by], by=[by]
    )
    return estimates.selectExpr(
        by, "attribute AS attribute_b", "distinct_estimate AS nunique_estimate"
    )


def pair_features_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every operation attribute pair per account, using only its events with no null attributes."""
    pairs = all_pairs("operation")
    events = read_filtered_log(spark, data_dir, "operation_train")
    return complete_pair_features("operation", events, pairs).select(
        "uid", *pair_names(pairs), *PAIR_COLUMNS
    )


def pair_features_all(
    spark: SparkSession, data_dir: str, paired: Sequence[str] = PAYMENT_ATTRIBUTES
) -> DataFrame:
    """Aggregate selected transaction attribute pairs per account over all its events. Suitable for sparse logs."""
    pairs = list(combinations(paired, 2))
    events = deduplicate_events(read_filtered_log(spark, data_dir, "transaction_train"))
    features = pair_features(materialize(events.select("uid", *paired)), pairs)
    return features.select("uid", *pair_names(pairs), *PAIR_COLUMNS)


def pair_encode(
    spark: SparkSession, data_dir: str, pairs: Sequence[Pair] = PAYMENT_PAIRS
) -> DataFrame:
    """Enrich each training transaction with the pair statistics for its attribute values."""
    return pair_operators.pair_encode(
        materialize(read_cleaned_log(spark, data_dir, "transaction_train")), pairs
    )
