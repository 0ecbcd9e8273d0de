"""Quantile binning based on exact counts, so bin edges do not depend on partitioning or row order."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from riskweave.functions.statistics import total
from riskweave.learning.training_set import TrainingSet, iter_shared_scans
from riskweave.operators.ordering import running_totals
from riskweave.operators.reshape import union_all
from riskweave.workspace import disposable_stages, materialize


def compute_bin_edges(
    sets: Mapping[int, TrainingSet], max_bins: int
) -> dict[int, list[np.ndarray]]:
    """Compute the edges of up to ``max_bins`` bins of roughly equal weight for each training set and feature.

    Features with at most ``max_bins`` distinct values get one bin per value. Edges are midpoints of adjacent values.
    """
    feature_keys = ["set", "position"]
    with disposable_stages():
        counts = materialize(_aggregate_value_weights(sets, max_bins))
        cumulative_counts = running_totals(
            counts, ["value"], counts.columns[2:], ["position"], few_groups=True
        )
        bin_assignments = inline(
            array(*[_assign_bin(index, max_bins) for index in sets])
        )
        binned = cumulative_counts.select("position", "value", bin_assignments).dropna(
            subset="bin"
        )
        bounds = binned.groupBy(*feature_keys, "bin").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
        bounds = bounds.toArrow().to_pandas().sort_values([*feature_keys, "bin"])
    edges = {index: [] for index in sets}
    for (index, _), group in bounds.groupby(feature_keys):
        edges[index].append(
            (group["high"].to_numpy()[:-1] + group["low"].to_numpy()[1:]) / 2
        )
    return edges


def _aggregate_value_weights(
    sets: Mapping[int, TrainingSet], max_bins: int
) -> DataFrame:
    """Compute each set's presence flag ``values_<set>`` and capped ``weight_<set>`` per ``position, value``."""
    rows = union_all(rows for rows, _ in iter_shared_scans(sets))
    row_weights = [
        when(col(f"in_{index}"), col("copies")).alias(f"copies_{index}")
        for index in sets
    ]
    exploded = rows.select(
        *row_weights, posexplode("features").alias("position", "value")
    )
    agg_exprs = []
    for index, training_set in sets.items():
        # Cap the weight so a dominant value, such as the missing sentinel, leaves enough bins for other values.
        weight = least(
            total(f"copies_{index}"),
            lit(2 * sum(training_set.class_sizes.values()) // max_bins + 1),
        )
        is_present = F.sum(f"copies_{index}").isNotNull().cast("int")
        agg_exprs += [
            is_present.alias(f"values_{index}"),
            weight.alias(f"weight_{index}"),
        ]
    return exploded.groupBy("position", "value").agg(*agg_exprs)


def _assign_bin(index: int, max_bins: int) -> Column:
    """Return a ``set, bin`` struct for a value. The bin is null if the value does not occur in the set."""
    presence_col = f"values_{index}"
    weight_col = f"weight_{index}"
    # Bin each value by the midpoint of its cumulative weight range, so a dominant value gets its own bin.
    quantile_bin = expr(
        f"(2 * running_{weight_col} - {weight_col}) * {max_bins} DIV (2 * total_{weight_col})"
    )
    bin_id = when(
        col(f"total_{presence_col}") <= max_bins, col(f"running_{presence_col}")
    ).otherwise(quantile_bin)
    return struct(
        lit(index).alias("set"), when(col(presence_col) == 1, bin_id).alias("bin")
    )
