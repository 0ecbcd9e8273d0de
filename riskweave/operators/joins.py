"""Skew-resistant joins for data where one account or value holds a large share of the rows."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from riskweave.session import get_size_setting
from riskweave.sources import files

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SHARD = 500_000

# Caps the broadcast list of hot keys (two numbers per key). Any key beyond the cap holds less than
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return get_size_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the input files fit the broadcast threshold. A DataFrame without files fits only if empty."""
    spark, paths = df.sparkSession, df.inputFiles()
    threshold = broadcast_threshold(spark)
    sizes = (files.get_size_and_mtime(spark, unquote(path))[0] for path in paths)
    return all(size <= threshold for size in accumulate(sizes, initial=0)) and (
        bool(paths) or df.isEmpty()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a file-backed lookup table with few rows per key.

    Broadcasts ``lookup_df`` if its files are small enough, and otherwise falls back to ``salted_join``.
    Call ``materialize`` on a computed lookup table first so that its size can be measured.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, how, keys_from)


def lookup_join_all(
    rows: DataFrame, lookups: Sequence[tuple[DataFrame, str]], how: str = "left"
) -> DataFrame:
    """Apply ``lookup_join`` for each (lookup table, join key) pair, appending the non-key columns in order."""
    joined, columns = rows, rows.columns
    for lookup_df, join_key in lookups:
        joined = lookup_join(joined, lookup_df, [join_key], how, keys_from=rows)
        columns = columns + [name for name in lookup_df.columns if name != join_key]
    return joined.select(*columns)


def lookup_join_values(long_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join on ``attribute, value`` to a file-backed lookup table whose other columns are numeric.

    Most rows belong to low-cardinality attributes, such as days and codes. If the full lookup table is
    too large, the attributes whose measured size fits are still broadcast, and only the rest are shuffled.
    """
    on = ["attribute", "value"]
    if fits_broadcast(lookup_df):
        return long_df.join(broadcast(lookup_df), on)
    small_attributes, _ = split_attributes_by_size(lookup_df)
    is_small = col("attribute").isin(small_attributes)
    broadcast_joined = long_df.where(is_small).join(
        broadcast(lookup_df.where(is_small)), on
    )
    return broadcast_joined.unionByName(
        salted_join(long_df.where(~is_small), lookup_df.where(~is_small), on, "inner")
    )


def split_attributes_by_size(lookup_df: DataFrame) -> tuple[list, list]:
    """Split a ``lookup_join_values`` table's attributes into the smallest that fit in one broadcast, and the rest."""
    row_bytes = octet_length(col("value").cast("string")) + 8 * len(lookup_df.columns)
    sizes = dict(lookup_df.groupBy("attribute").agg(F.sum(row_bytes)).collect())
    attributes = sorted(sizes, key=sizes.get)
    threshold = broadcast_threshold(lookup_df.sparkSession)
    n_small = sum(
        cumulative_bytes <= threshold
        for cumulative_bytes in accumulate(map(sizes.get, attributes))
    )
    return attributes[:n_small], attributes[n_small:]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    rows_per_key: str | None = None,
    spread_by: Sequence[str] = ("*",),
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting each hot key of ``rows`` into shards.

    Only lookup rows for hot keys are replicated, once per shard. The salt is a hash of the ``spread_by``
    columns and the input partition id, so exact duplicates also spread out and task retries are deterministic.
    Pass ``keys_from`` to count keys on a DataFrame that is cheaper to read than ``rows``, or ``rows_per_key``
    to use precomputed counts from that column of ``lookup_df``. Neither changes the result.
    """
    key_hash = xxhash64(*on).alias("_key_hash")
    if rows_per_key:
        counts = lookup_df.select(key_hash, col(rows_per_key).alias("count")).where(
            col("count") > ROWS_PER_SHARD
        )
        counts = counts.groupBy("_key_hash").agg(F.max("count").alias("count"))
    else:
        counts = (rows if keys_from is None else keys_from).groupBy(key_hash).count()
    hot_keys = (
        counts.select("_key_hash", ceil(col("count") / ROWS_PER_SHARD).alias("_shards"))
        .where("_shards > 1")
        .orderBy(desc("_shards"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )

    def with_shard_count(df: DataFrame) -> DataFrame:
        joined = df.select("*", key_hash).join(broadcast(hot_keys), "_key_hash", "left")
        return joined.drop("_key_hash").fillna({"_shards": 1})

    salt = pmod(xxhash64(spark_partition_id(), *spread_by), "_shards")
    all_salts = explode(sequence(lit(0), col("_shards") - 1))
    salted = with_shard_count(rows).withColumn("_shard", salt).drop("_shards")
    replicated = (
        with_shard_count(lookup_df).withColumn("_shard", all_salts).drop("_shards")
    )
    return salted.join(replicated, [*on, "_shard"], how).drop("_shard")


def with_labels(events: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Join account labels to events on ``uid``; ``how="inner"`` drops unlabelled accounts."""
    return lookup_join(events, labels, ["uid"], how)
