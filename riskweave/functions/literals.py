"""Array literals and small literal DataFrames."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length from a single JSON string, avoiding one JVM call per element."""
    return from_json(
        lit(json.dumps(list(values))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results that Spark evaluates without starting Python workers."""
    row_type = StructType.fromDDL(schema)
    records = array_literal(
        [dict(zip(row_type.names, row, strict=True)) for row in rows],
        row_type.simpleString(),
    )
    return spark.range(1, numPartitions=1).select(inline(records))
