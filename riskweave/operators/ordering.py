"""Running totals, ranking and top-N queries that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from riskweave.workspace import materialize

SortOrder = Sequence[Column | str]


def running_totals(
    df: DataFrame,
    order_by: SortOrder,
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add per-group ``running_<col>`` (including the current row) and ``total_<col>`` for each of ``sum_cols``.

    Rows are range-partitioned by the sort key. Each partition is summed independently and offset by
    the subtotals of earlier partitions, so a task combines only one row per partition for each group.
    ``order_by`` must be unique within a group: aggregate ties first. Set ``few_groups`` to broadcast
    the offsets, but only if the number of groups does not grow with the data.
    """
    # Range boundaries are sampled, so materialize to give both reads the same partition ids.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_group": struct(*by) if by else lit(0), "_range": spark_partition_id()}
        )
    )
    window = Window.partitionBy("_group")
    subtotals = partitioned.groupBy("_group", "_range").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = subtotals.select(
        "_group",
        "_range",
        *[
            (F.sum(name).over(window.orderBy("_range")) - col(name)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ],
        *[F.sum(name).over(window).alias(f"total_{name}") for name in sum_cols],
    )
    local_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(local_window)
        for name in sum_cols
    }
    offsets = broadcast(offsets) if few_groups else offsets
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumns(running)
        .drop("_group", "_range")
    )


def rank_rows(df: DataFrame, order_by: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, the consecutive 1-based row number within each group."""
    numbered = running_totals(df.withColumn("_one", lit(1)), order_by, ["_one"], by)
    return numbered.select(*df.columns, col("running__one").alias("place"))


def top_n_per_group(
    df: DataFrame, order_by: SortOrder, limit: int, by: Sequence[str]
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their rank in ``place``.

    Spark pushes the limit down to each input partition before the shuffle, as long as it is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Larger limits use range-partitioned ranking.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked = rank_rows(df, order_by, by)
    return ranked.where(col("place") <= limit).withColumn(
        "place", col("place").cast("int")
    )


def top_n_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a leading ``place`` column; each partition emits at most ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )
