"""Unshuffled cross-validation folds and class weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when

from riskweave.operators.ordering import running_totals

FOLDS = 3


def assign_folds(
    labelled: DataFrame,
    n_folds: int = FOLDS,
    order: str = "uid",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add zero-based ``fold`` and ``stratified_fold`` columns to rows with a 0/1 ``tag``.

    ``fold`` splits the accounts into contiguous, equally sized folds sorted by ``order``, with any
    remainder going to the first folds. ``stratified_fold`` does the same within each tag.
    """
    if n_folds < 2:
        raise ValueError(f"validation needs at least 2 folds, not {n_folds}")
    flagged = labelled.withColumns(
        {"any": lit(1), "risky": col("tag"), "normal": 1 - col("tag")}
    )
    with_totals = running_totals(
        flagged, list(dict.fromkeys([order, "uid"])), ["any", "risky", "normal"], by
    )
    stratified = when(col("tag") == 1, _fold_index("risky", n_folds)).otherwise(
        _fold_index("normal", n_folds)
    )
    return with_totals.select(
        *labelled.columns,
        _fold_index("any", n_folds).alias("fold"),
        stratified.alias("stratified_fold"),
    )


def _fold_index(counter: str, n_folds: int) -> Column:
    """Compute a row's fold index as the number of folds that end before it."""
    row_number = col(f"running_{counter}")
    fold_size = expr(f"total_{counter} DIV {n_folds}")
    remainder = col(f"total_{counter}") % n_folds
    return sum(
        (row_number > fold_size * fold + least(remainder, lit(fold))).cast("int")
        for fold in range(1, n_folds)
    )


def class_sizes(labelled: DataFrame, weight: Column | None = None) -> dict[int, int]:
    """Return the row count, or total ``weight``, for tags 0 and 1, omitting absent tags."""
    weight = lit(1) if weight is None else weight
    sizes = labelled.agg(
        *[F.sum(when(col("tag") == tag, weight)) for tag in (0, 1)]
    ).first()
    return {tag: size for tag, size in enumerate(sizes) if size}


def balanced_weight(sizes: dict[int, int]) -> Column:
    """Return a row weight with mean 1 that gives every class the same total weight."""
    weight = lit(None).cast("double")
    for tag, size in sizes.items():
        weight = when(
            col("tag") == tag, sum(sizes.values()) / (len(sizes) * size)
        ).otherwise(weight)
    return weight
