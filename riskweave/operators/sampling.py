"""Deterministic sampling of an exact number of rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from riskweave.operators.cleaning import count_copies
from riskweave.operators.ordering import rank_rows
from riskweave.workspace import materialize

COPIES_PER_CHUNK = 100_000
_SAMPLE_KEY_RANGE = 2**62


def sample_rows(rows: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are at most ``size``.

    Each row's sample key is a hash of the seed, its content and its index among its duplicates. The
    rows with the lowest keys are selected, so the sample is independent of partitioning and row order.
    """
    n_rows = rows.count()
    if n_rows <= size:
        return rows
    keyed_df = explode_copies(count_copies(rows)).withColumn(
        "_ticket", _ticket(rows.columns, seed)
    )
    # Sort only rows with keys low enough to be likely picks; widen the margin if too few pass the cutoff.
    margin = 6 * math.sqrt(size) + 20
    while True:
        cutoff = int(min(1.0, (size + margin) / n_rows) * _SAMPLE_KEY_RANGE)
        candidates = materialize(keyed_df.where(col("_ticket") < cutoff))
        if candidates.count() >= size:
            break
        margin *= 4
    ranked = rank_rows(candidates, ["_ticket", "_copy", *rows.columns])
    return ranked.where(col("place") <= size).select(*rows.columns)


def _ticket(columns: list[str], seed: int) -> Column:
    # Serialize to JSON first: a plain hash cannot distinguish rows that differ only in which column is null.
    return pmod(
        xxhash64(lit(seed), to_json(struct(*columns)), "_copy"), lit(_SAMPLE_KEY_RANGE)
    )


def explode_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a ``_copy`` index, splitting very large counts into parallel chunks."""
    chunk_starts = explode(sequence(lit(1), "copies", lit(COPIES_PER_CHUNK)))
    chunks = row_counts.withColumn("_start", chunk_starts)
    is_split = col("copies") > COPIES_PER_CHUNK
    # Set the partition count explicitly: chunks are too small in bytes for Spark to give them separate tasks.
    n_partitions = row_counts.sparkSession.sparkContext.defaultParallelism
    repartitioned = chunks.where(is_split).repartition(n_partitions, "_start", "copies")
    indices = sequence(
        "_start", least("copies", col("_start") + (COPIES_PER_CHUNK - 1))
    )
    return (
        chunks.where(~is_split)
        .union(repartitioned)
        .withColumn("_copy", explode(indices))
        .drop("_start", "copies")
    )
