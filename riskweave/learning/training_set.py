"""Labelled training data, partitioned for iterative learners."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from riskweave.features.matrix import FeatureMatrix
from riskweave.session import limit_feature_batches

# Bounds on feature values per partition. Below the minimum, scheduling overhead exceeds a task's work in a pass.
MIN_PARTITION_VALUES = 2**22
MAX_PARTITION_VALUES = 2**25


@dataclass(frozen=True)
class TrainingSet:
    """The rows of a materialized feature matrix that match an SQL ``condition``.

    ``width`` is the number of features, ``values`` the total number of feature values across all rows,
    and ``class_sizes`` the row count per label, weighted by ``copies``.
    """

    matrix_rows: DataFrame
    condition: str
    width: int
    values: int
    partitions: int
    class_sizes: dict[int, int]

    @classmethod
    def of(cls, matrix: FeatureMatrix, condition: str = "true") -> Self:
        """Build a training set from a materialized matrix, validating its labels and choosing a partition count."""
        limit_feature_batches(matrix.rows.sparkSession)
        rows = _select_training_columns(matrix.rows.where(condition))
        class_stats = (
            rows.groupBy("tag")
            .agg(count("*").alias("n_rows"), F.sum("copies").alias("size"))
            .take(3)
        )
        if invalid_labels := {row.tag for row in class_stats} - {0, 1}:
            raise ValueError(
                f"a training tag must be 0 or 1, not {invalid_labels.pop()}"
            )

        n_values = sum(row.n_rows for row in class_stats) * len(matrix.names)
        class_sizes = {row.tag: row.size for row in class_stats}
        return cls(
            matrix.rows, condition, len(matrix.names), n_values, 1, class_sizes
        ).spread()

    @property
    def stored_rows(self) -> DataFrame:
        """The matching rows as ``uid, tag, features`` and ``copies``, the number of identical rows each represents."""
        return _select_training_columns(self.matrix_rows.where(self.condition))

    @property
    def rows(self) -> DataFrame:
        """The rows, evenly hash-partitioned and sorted so that their order is independent of the storage layout."""
        row_hash = xxhash64("uid", "features")
        return self.stored_rows.repartition(
            self.partitions, row_hash
        ).sortWithinPartitions(row_hash)

    def spread(self, work_per_value: int = 1) -> Self:
        """Return a copy with the partition count scaled to the data size and the work per pass."""
        n_cores = self.matrix_rows.sparkSession.sparkContext.defaultParallelism
        parallelism = min(n_cores, self.values * work_per_value // MIN_PARTITION_VALUES)
        return replace(
            self,
            partitions=max(
                1, parallelism, math.ceil(self.values / MAX_PARTITION_VALUES)
            ),
        )


def iter_shared_scans(
    sets: Mapping[int, TrainingSet],
) -> Iterator[tuple[DataFrame, list[int]]]:
    """Yield one DataFrame per source matrix, with the indices of the training sets that share it.

    The boolean column ``in_<index>`` flags the rows that belong to each set.
    """
    indices_by_matrix = defaultdict(list)
    for index, training_set in sets.items():
        indices_by_matrix[training_set.matrix_rows].append(index)
    for rows, indices in indices_by_matrix.items():
        flags = [
            expr(sets[index].condition).eqNullSafe(True).alias(f"in_{index}")
            for index in indices
        ]
        yield _select_training_columns(rows, *flags).where(
            " OR ".join(f"in_{index}" for index in indices)
        ), indices


def _select_training_columns(rows: DataFrame, *extra_cols: Column) -> DataFrame:
    copies = col("copies") if "copies" in rows.columns else lit(1).alias("copies")
    return rows.select("uid", "tag", copies, "features", *extra_cols)
