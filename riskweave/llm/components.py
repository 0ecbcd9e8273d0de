"""Connected components over an edge list with integer node columns ``one, other``."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from riskweave.llm.batches import splitmix64
from riskweave.operators.joins import salted_join
from riskweave.workspace import discard_stages, materialize

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized ``node, component`` mapping for every node in the edge list.

    Each task contracts the components within its partition of the edges. Overlapping local components
    form a graph that is smaller by a constant factor, so even a chain takes O(log n) iterations.
    Each component is identified by an arbitrary one of its nodes.
    """
    mappings, remaining_edges = [], edges
    while (n_partitions := math.ceil(remaining_edges.count() / LINKS_PER_TASK)) > 1:
        local_roots = materialize(
            _find_local_roots(remaining_edges, n_partitions, len(mappings))
        )
        mappings.append(
            materialize(
                local_roots.groupBy("node").agg(
                    min_by("root", "rank").alias("component")
                )
            )
        )
        overlaps = (
            local_roots.join(mappings[-1], "node")
            .where("root != component")
            .select("root", "component")
        )
        stale_stages = (
            [local_roots]
            if remaining_edges is edges
            else [local_roots, remaining_edges]
        )
        remaining_edges = materialize(overlaps.toDF("one", "other").distinct())
        discard_stages(*stale_stages)

    # The remaining edges fit in one partition, so there are no overlaps and its roots are final.
    components = materialize(
        _find_local_roots(remaining_edges, 1, len(mappings)).select(
            "node", col("root").alias("component")
        )
    )
    if remaining_edges is not edges:
        discard_stages(remaining_edges)
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, components.toDF("component", "further"), ["component"]
        )
        stale_stages = [mapping, components]
        components = materialize(
            joined.select("node", coalesce("further", "component").alias("component"))
        )
        discard_stages(*stale_stages)
    return components


class UnionFind:
    """Disjoint-set structure that tracks connected nodes within one task."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def connect(self, src_nodes: np.ndarray, dst_nodes: np.ndarray) -> np.ndarray:
        """Add edges in order and return a mask of those that merged two components."""
        merged = np.zeros(len(src_nodes), bool)
        for index, edge in enumerate(
            zip(src_nodes.tolist(), dst_nodes.tolist(), strict=True)
        ):
            src_root, dst_root = map(self._root, edge)
            merged[index], self.parents[src_root] = src_root != dst_root, dst_root
        return merged

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root. Two nodes share a root if and only if they are connected."""
        return np.fromiter(map(self._root, nodes.tolist()), np.int64)

    def _root(self, node: int) -> int:
        while (parent := self.parents.get(node, node)) != node:
            self.parents[node], node = self.parents.get(parent, parent), parent
        return node


def _find_local_roots(edges: DataFrame, n_partitions: int, step: int) -> DataFrame:
    return edges.repartition(n_partitions).mapInArrow(
        partial(_merge_local_components, step), "node long, root long, rank long"
    )


def _merge_local_components(
    step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its local component, ranking by a hash seeded with ``step``."""
    endpoints = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *[np.stack([batch["one"], batch["other"]]) for batch in batches],
        ]
    )
    hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(step)).view(
        np.int64
    )
    ranks, first_seen, edges = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = endpoints.ravel()[first_seen]
    parents = np.arange(len(ranks))
    while edges.size:
        np.minimum.at(parents, edges.max(0), edges.min(0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[parents], "rank": ranks[parents]}
    )
