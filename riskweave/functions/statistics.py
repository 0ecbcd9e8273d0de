"""Statistical helpers implemented as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

DECISION_THRESHOLD = 0.5
Z_95_PERCENT = 1.96


def hard_label(score_column: str = "score") -> Column:
    """Convert a probability to a 0/1 label. A score of exactly 0.5 maps to 0."""
    return (col(score_column) > DECISION_THRESHOLD).cast("int")


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95_PERCENT
) -> tuple[Column, Column]:
    """Return the Wilson score interval of a rate, exact at rates 0 and 1 and null for zero trials."""
    centre = successes + z * z / 2
    half_width = z * sqrt(
        try_divide(successes, trials) * (trials - successes) + z * z / 4
    )
    lower = when(successes == 0, 0.0).otherwise(
        (centre - half_width) / (trials + z * z)
    )
    upper = when(successes == trials, 1.0).otherwise(
        (centre + half_width) / (trials + z * z)
    )
    return when(trials > 0, lower), when(trials > 0, upper)


def weighted_mean(column: str, weight: Column) -> Column:
    """Return the mean of a column, using ``weight`` as each row's frequency weight.

    Products are summed as doubles to avoid overflow. The mean is clamped to the column's
    min and max in case floating-point rounding pushes it out of range.
    """
    mean = F.sum(col(column).cast("double") * weight) / F.sum(weight)
    return greatest(F.min(column), least(F.max(column), mean))


def weighted_summary(column: str, weight: str) -> list[Column]:
    """Return the ``<column>_max``, ``<column>_min`` and weighted ``<column>_mean`` aggregates."""
    return [
        F.max(column).alias(f"{column}_max"),
        F.min(column).alias(f"{column}_min"),
        weighted_mean(column, col(weight)).alias(f"{column}_mean"),
    ]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def mean_if_complete(column: str) -> Column:
    """Return the mean of a column, or null if any value is null."""
    return when(count(column) == count("*"), avg(column))
