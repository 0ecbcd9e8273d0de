"""Numeric encoding of individual events: mode imputation for nulls and ordinal encoding for categories."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from riskweave.concurrency import run_concurrently
from riskweave.functions.clock import seconds_of_day
from riskweave.operators.joins import split_attributes_by_size, salted_join
from riskweave.operators.ordering import rank_rows
from riskweave.operators.reshape import melt
from riskweave.sources.files import read_document, write_document, write_table
from riskweave.workspace import materialize

UNSEEN = -1
CODE_BOOK_SCHEMA = "attribute string, value string, code bigint"

# Numbers sort numerically and strings by code point.
_VALUE_ORDER = ("number", "whole_number", "value")


def value_counts(events: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count ``n_events`` per ``attribute, value``, adding sort keys that preserve the original type's ordering."""
    numeric_columns = [
        name
        for name in attributes
        if isinstance(events.schema[name].dataType, NumericType)
    ]
    numeric_text = when(col("attribute").isin(numeric_columns), col("value"))
    counts = (
        melt(events, attributes)
        .groupBy("attribute", "value")
        .agg(count("*").alias("n_events"))
    )
    # Doubles lose precision on large 64-bit integers, so the bigint column breaks ties.
    return counts.withColumns(
        {
            "number": numeric_text.try_cast("double"),
            "whole_number": numeric_text.try_cast("bigint"),
        }
    )


def compute_modes(counts: DataFrame) -> dict[str, str]:
    """Return the mode of each attribute in ``value_counts`` as a string, breaking ties by the smallest value."""
    mode = min_by("value", struct(-col("n_events"), *_VALUE_ORDER))
    return dict(counts.groupBy("attribute").agg(mode).collect())


def fill_nulls(events: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Replace each column's nulls with its fill value, cast from a string to the column's type."""
    types = dict(events.dtypes)
    return events.withColumns(
        {
            name: coalesce(name, lit(text).cast(types[name]))
            for name, text in fill_values.items()
        }
    )


def build_code_book(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign zero-based codes to the values of each attribute in ``value_counts``, in ascending order."""
    ranked = rank_rows(counts.drop("n_events"), _VALUE_ORDER, [*by, "attribute"])
    return ranked.select(*by, "attribute", "value", (col("place") - 1).alias("code"))


@dataclass(frozen=True)
class EventEncoder:
    """Fill values and category codes, fitted on one log so that other logs are encoded consistently.

    The code book grows with the log, so it is kept as a DataFrame.
    """

    attributes: list[str]
    categories: list[str]
    fills: dict[str, str]
    codes: DataFrame

    @classmethod
    def fit(
        cls, events: DataFrame, attributes: Sequence[str], categories: Sequence[str]
    ) -> Self:
        """Compute fill values for all attributes and codes for those listed in ``categories``."""
        counts = materialize(value_counts(events, attributes))
        fill_values, codes = run_concurrently(
            events.sparkSession,
            lambda: compute_modes(counts),
            lambda: materialize(
                build_code_book(counts.where(col("attribute").isin(*categories)))
            ),
        )
        return cls(list(attributes), list(categories), fill_values, codes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by ``save``."""
        codes = spark.read.schema(CODE_BOOK_SCHEMA).parquet(f"{path}/codes")
        return cls(codes=codes, **read_document(spark, path, "columns"))

    def save(self, path: str) -> None:
        """Write the encoder to a directory."""
        metadata = {
            "attributes": self.attributes,
            "categories": self.categories,
            "fills": self.fills,
        }
        write_document(self.codes.sparkSession, metadata, path, "columns")
        write_table(self.codes, path, "codes")

    def transform(self, events: DataFrame) -> DataFrame:
        """Impute nulls, convert ``time`` to seconds and encode categories; other columns pass through.

        Categories whose measured code size is small enough use broadcast joins, which avoids shuffling the events.
        All remaining categories are looked up in a single join.
        """
        small_categories = [
            name for name in self.categories if name not in self._large_categories
        ]
        encoded = reduce(
            self._encode_in_place, small_categories, fill_nulls(events, self.fills)
        )
        if self._large_categories:
            encoded = self._encode_by_shuffle(encoded, self._large_categories)
        return (
            encoded.fillna(UNSEEN, self.categories)
            .withColumn("time", seconds_of_day())
            .select(*events.columns)
        )

    @cached_property
    def _large_categories(self) -> list[str]:
        return split_attributes_by_size(self.codes)[1]

    def _encode_in_place(self, events: DataFrame, name: str) -> DataFrame:
        codes = self.codes.where(col("attribute") == name).selectExpr(
            "value AS _value", "code AS _code"
        )
        joined = events.join(
            broadcast(codes), col(name).cast("string") == col("_value"), "left"
        )
        return joined.drop(name, "_value").withColumnRenamed("_code", name)

    def _encode_by_shuffle(self, events: DataFrame, names: Sequence[str]) -> DataFrame:
        # Materialize so that both sides of the join and any retried task see the same row ids.
        indexed = materialize(events.withColumn("_row", monotonically_increasing_id()))
        codes = self.codes.where(col("attribute").isin(*names))
        row_codes = salted_join(
            melt(indexed, names, keep=["_row"]), codes, ["attribute", "value"], "inner"
        )
        return indexed.drop(*names).join(
            row_codes.groupBy("_row").agg(*map(_pivot_attribute_code, names)),
            "_row",
            "left",
        )


def _pivot_attribute_code(attribute: str) -> Column:
    return F.max(when(col("attribute") == attribute, col("code"))).alias(attribute)
