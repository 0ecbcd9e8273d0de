"""Graph operations on accounts linked by shared values, such as devices.

The graph is bipartite: accounts link to values rather than pairwise to each other, so a value shared
by a million accounts needs only a million links.
"""

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from riskweave.operators.joins import lookup_join, lookup_join_all
from riskweave.operators.reshape import melt, union_all
from riskweave.operators.sharing import VALUE_KEY
from riskweave.workspace import discard_stages, materialize

# BFS compacts this many levels into one table to keep the query plan small regardless of hop count.
LEVELS_PER_TABLE = 32


def build_shared_value_links(
    logs: Iterable[DataFrame], attributes: Sequence[str]
) -> DataFrame:
    """Return a ``uid, value_id, first_uid`` row for each account and value it shares with another account.

    ``first_uid`` is the smallest ``uid`` that uses the value.
    """
    account_values = materialize(
        union_all(melt(log, attributes, keep=["uid"]) for log in logs).distinct()
    )
    uid_ranges = account_values.groupBy(*VALUE_KEY).agg(
        F.min("uid").alias("first_uid"), F.max("uid").alias("last_uid")
    )
    shared = materialize(
        uid_ranges.where("first_uid < last_uid").withColumn(
            "value_id", monotonically_increasing_id()
        )
    )
    return lookup_join(account_values, shared, VALUE_KEY, "inner").select(
        "uid", "value_id", "first_uid"
    )


def find_account_components(links: DataFrame) -> DataFrame:
    """Return ``uid, component`` for every linked account; a connected component's id is any one of its uids.

    Each iteration merges every node into its minimum neighbour under a newly seeded hash (randomised
    contraction). This shrinks any graph by a constant factor, so a chain of n accounts takes about
    log n iterations instead of n.
    """
    edges = materialize(_normalize_edges(links, "uid", "first_uid"))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        relabelled = lookup_join_all(
            edges,
            [(mapping.toDF(end, f"new_{end}"), end) for end in edges.columns],
            "inner",
        )
        previous, edges = edges, materialize(
            _normalize_edges(relabelled, "new_low", "new_high")
        )
        discard_stages(previous)
    if not mappings:
        return edges.toDF("uid", "component")

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("target", "component"), ["target"]
        )
        previous = components
        components = materialize(
            joined.select("node", coalesce("component", "target").alias("target"))
        )
        discard_stages(previous, mapping)
    return components.toDF("uid", "component")


def _normalize_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = pairs.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return edges.where("low < high").distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, target``, where ``target`` has the smallest seeded hash among the node and its neighbours."""
    low_is_min = xxhash64(lit(seed), "low") <= xxhash64(lit(seed), "high")
    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        when(low_is_min, col("low")).otherwise(col("high")).alias("target"),
    )
    return candidates.groupBy("node").agg(
        min_by("target", xxhash64(lit(seed), "target")).alias("target")
    )


def shortest_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``uid, hops, nearest_uid`` for every account reachable from a source; ties go to the smallest uid.

    Uses breadth-first search. Once the frontier reaches a value, all its accounts are visited and its
    links are dropped, so each hop processes fewer links than the previous one.
    """
    links = materialize(links.select("uid", "value_id"))
    frontier = materialize(
        sources.select("uid", lit(0).alias("hops"), col("uid").alias("nearest_uid"))
    )
    visited = []
    nearest = F.min("nearest_uid").alias("nearest_uid")
    staged, remaining_links = links, links
    for hops in count(1):
        values = materialize(
            lookup_join(remaining_links, frontier, ["uid"], "inner")
            .groupBy("value_id")
            .agg(nearest)
        )
        previous = staged
        staged = materialize(lookup_join(remaining_links, values, ["value_id"]))
        discard_stages(previous, values)
        remaining_links = staged.where("nearest_uid IS NULL").drop("nearest_uid")
        reached = (
            staged.where("nearest_uid IS NOT NULL")
            .groupBy("uid")
            .agg(nearest)
            .join(frontier, "uid", "left_anti")
        )
        visited.append(frontier)
        frontier = materialize(
            reached.select("uid", lit(hops).alias("hops"), "nearest_uid")
        )
        is_done = frontier.isEmpty()
        if is_done or len(visited) >= LEVELS_PER_TABLE:
            levels = visited
            visited = [materialize(union_all(visited))]
            discard_stages(*levels)
        if is_done:
            discard_stages(staged, frontier)
            return visited[0]
