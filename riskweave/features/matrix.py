"""Feature matrix stored as one array of doubles per row, plus a list of feature names.

Packing thousands of features into one array column keeps query plans small and allows arbitrary names. Keys and
labels are stored in the same row as the features, so nothing depends on row order.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from riskweave.functions.literals import array_literal
from riskweave.operators.reshape import prevent_inlining, quoted
from riskweave.sources.files import read_document, write_document, write_table
from riskweave.workspace import materialize

# Sentinel for a missing feature value.
MISSING = -1

# Readers decode thousands of rows per batch regardless of row width, but never more than one row group.
ROW_GROUP_VALUES = 2**21

# Suffixes that disambiguate feature names produced by both logs.
LOG_SUFFIXES = {"operation": "_x", "transaction": "_y"}


def disambiguate_feature_names(
    names: Mapping[str, Sequence[str]],
) -> dict[str, list[str]]:
    """Return each log's feature names, appending the log's suffix to names that occur in both logs."""
    occurrences = Counter(name for base_names in names.values() for name in base_names)
    return {
        log_name: [
            name + LOG_SUFFIXES[log_name] if occurrences[name] > 1 else name
            for name in base_names
        ]
        for log_name, base_names in names.items()
    }


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame (``rows``) with ``uid`` and ``features`` columns, plus the feature ``names`` in array order."""

    rows: DataFrame
    names: list[str]

    @classmethod
    def from_columns(cls, df: DataFrame, names: Sequence[str]) -> Self:
        """Pack the named columns into ``features``, filling nulls with ``MISSING`` and keeping all other columns."""
        other_columns = [quoted(name) for name in df.columns if name not in names]
        values = ", ".join(
            f"coalesce(CAST({quoted(name)} AS DOUBLE), {MISSING}D)" for name in names
        )
        return cls(
            df.selectExpr(
                *other_columns, f"CAST(array({values}) AS ARRAY<DOUBLE>) AS features"
            ),
            list(names),
        )

    @classmethod
    def from_cells(
        cls,
        long_df: DataFrame,
        position: Column,
        columns: Sequence[str],
        names: Sequence[str],
    ) -> Self:
        """Pivot a long table: each row's ``columns`` fill its account's feature array starting at ``position``.

        Unfilled positions are set to ``MISSING``. Each account must have at most one row per feature.
        """
        cell = struct(
            position.cast("int").alias("start"),
            array(*columns).cast("array<double>").alias("values"),
        )
        rows = long_df.groupBy("uid").agg(sort_array(collect_list(cell)).alias("cells"))
        # Left-pad each cell to fill the gap after the previous one, so each row is built in linear time.
        gap = f"cell.start - coalesce(get(cells, i - 1).start + {len(columns)}, 0)"
        padded = f"flatten(transform(cells, (cell, i) -> concat(array_repeat({MISSING}D, {gap}), cell.values)))"
        tail = f"array_repeat({MISSING}D, {len(names) - len(columns)} - element_at(cells, -1).start)"
        return cls(
            rows.selectExpr("uid", f"concat({padded}, {tail}) AS features"), list(names)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> Self:
        """Load a matrix written by ``save``."""
        return cls(
            spark.read.parquet(f"{folder}/{name}"),
            read_document(spark, folder, f"{name}_features"),
        )

    def save(self, folder: str, name: str) -> Self:
        """Write the rows as a table with a sidecar feature list, and return the saved matrix."""
        write_document(self.rows.sparkSession, self.names, folder, f"{name}_features")
        return replace(self, rows=write_table(self.rows, folder, name))

    def stored(self) -> Self:
        """Return a materialized copy of the matrix to avoid recomputation."""
        return replace(
            self,
            rows=materialize(
                self.rows, group_rows=ROW_GROUP_VALUES // max(1, len(self.names))
            ),
        )

    def where(self, condition: str) -> Self:
        """Filter rows by a SQL condition."""
        return replace(self, rows=self.rows.where(condition))

    def for_accounts(self, accounts: DataFrame, how: str = "left") -> Self:
        """Join the features onto ``accounts``, keeping its columns; ``how="full"`` also keeps unmatched matrix rows."""
        rows = accounts.join(self.rows.select("uid", "features"), "uid", how)
        return replace(
            self, rows=rows.withColumn("features", self._or_missing("features"))
        )

    def extended(self, other: Self) -> Self:
        """Append another matrix's features using a left join on ``uid``."""
        rows = self.rows.join(
            other.rows.select("uid", col("features").alias("_more")), "uid", "left"
        )
        features = concat("features", other._or_missing("_more"))
        return replace(
            self,
            rows=rows.withColumn("features", features).drop("_more"),
            names=self.names + other.names,
        )

    def select(self, names: Sequence[str]) -> Self:
        """Select the named features in order, filling any that are not in the matrix with ``MISSING``."""
        if list(names) == self.names:
            return self
        index_by_name = {name: index for index, name in enumerate(self.names)}
        indices = array_literal([index_by_name.get(name, -1) for name in names], "int")
        features = transform(
            indices, lambda index: coalesce(get("features", index), lit(float(MISSING)))
        )
        return replace(
            self,
            rows=self._evaluated().withColumn("features", features),
            names=list(names),
        )

    def to_columns(self) -> DataFrame:
        """Expand the feature array into one column per feature."""
        other_columns = [
            quoted(name) for name in self.rows.columns if name != "features"
        ]
        features = [
            f"features[{position}] AS {quoted(name)}"
            for position, name in enumerate(self.names)
        ]
        return self._evaluated().selectExpr(*other_columns, *features)

    def _evaluated(self) -> DataFrame:
        return self.rows.withColumn("features", prevent_inlining(col("features")))

    def _or_missing(self, column: str) -> Column:
        return coalesce(column, array_repeat(lit(float(MISSING)), len(self.names)))
