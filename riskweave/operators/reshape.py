"""Helpers for reshaping DataFrames between wide and long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from riskweave.functions.literals import array_literal


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def prevent_inlining(column: Column) -> Column:
    """Force Spark to evaluate an expensive expression once per row instead of inlining it at every reference."""
    return explode(array(column))


def melt(
    events: DataFrame,
    attributes: Sequence[str],
    keep: Sequence[str] = (),
    keep_nulls: bool = False,
    value_type: str = "string",
) -> DataFrame:
    """Unpivot events to ``keep..., attribute, value`` rows, by default dropping nulls and casting losslessly to string.

    In long format, one shuffle covers any number of attributes. Unlike ``unpivot``,
    this preserves partitioning on the ``keep`` columns.
    """
    values_sql = ", ".join(
        f"CAST({quoted(name)} AS {value_type})" for name in attributes
    )
    long_df = events.selectExpr(
        *map(quoted, keep), f"posexplode(array({values_sql})) AS (_position, value)"
    )
    if not keep_nulls:
        long_df = long_df.where("value IS NOT NULL")
    return long_df.select(
        *keep,
        array_literal(attributes, "string")[col("_position")].alias("attribute"),
        "value",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``source_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )
