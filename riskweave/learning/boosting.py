"""Train gradient-boosted trees as a series of Spark aggregations.

MLlib's boosting has no second-order gain, leaf regularisation, minimum child weight or minimum split
size. Here gradient histograms are computed per partition and then aggregated, using one job per
tree level and one task per core for all models and folds together. A single-partition training set
needs no aggregation, so it is trained locally within one task and yields identical trees.

The binned rows are checkpointed once and their margins periodically, so recovering from a lost executor
only requires rereading its partitions.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, replace
from itertools import groupby
from operator import iadd, itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from riskweave.concurrency import parallel_map
from riskweave.learning.binning import compute_bin_edges
from riskweave.learning.blocks import pack_bins, update_margins
from riskweave.learning.growth import grow_on_block, grow_trees, measure_block
from riskweave.learning.histograms import quantise
from riskweave.learning.passes import (
    FitKey,
    add_up,
    partition_sizes,
    sum_partitions_low_latency,
    run_solvers_in_lockstep,
)
from riskweave.learning.training_set import TrainingSet, iter_shared_scans
from riskweave.learning.trees import BoostedModel, BoostedTrees, decode_bin_thresholds
from riskweave.operators.reshape import union_all
from riskweave.workspace import disposable_stages, materialize, shared_dir

# Between margin checkpoints, every pass reapplies the trees added since the last checkpoint.
PASSES_PER_CHECKPOINT = 24

# Approximate upper bounds on block size, regardless of how many rows a task processes.
BLOCK_ROWS = 30_000
VALUES_PER_BLOCK = 2**23

# Readers load a whole row group into memory, and each chunk in it can be as large as a batch.
CHUNKS_PER_GROUP = 32


def fit_boosted(
    sets: Mapping[int, TrainingSet], learners: Sequence[BoostedTrees]
) -> dict[tuple[int, BoostedTrees], BoostedModel]:
    """Fit learners with the same ``bins`` to training sets that contain both classes.

    Learners that differ only in ``trees`` are trained once, and each takes a prefix of the largest ensemble.
    """
    spark = next(iter(sets.values())).matrix_rows.sparkSession
    shared_dir(spark)
    largest_by_config = {
        replace(learner, trees=1): learner
        for learner in sorted(learners, key=lambda x: x.trees)
    }
    models = [
        SimpleNamespace(**asdict(learner)) for learner in largest_by_config.values()
    ]
    bin_edges = compute_bin_edges(sets, learners[0].bins)
    layouts = {
        set_id: _build_block_layout(training_set, bin_edges[set_id])
        for set_id, training_set in sets.items()
    }

    with disposable_stages():
        blocks = _build_binned_blocks(sets, bin_edges, layouts)
        if all(learner.row_share == 1 for learner in learners):
            # Keys are only needed for row subsampling. Drop them to avoid reading them on every pass.
            blocks = blocks.map(
                lambda block: {
                    name: value for name, value in block.items() if name != "key"
                }
            )
        blocks = _checkpoint_rdd(blocks)
    try:
        if _all_single_partition(sets):
            trees_by_model = parallel_map(
                spark, lambda i: _grow_in_place(blocks, models[i]), range(len(models))
            )
            trees = {
                (set_id, i): trees_by_model[i][set_id]
                for set_id in sets
                for i in trees_by_model
            }
        else:
            trees = _DistributedTrainer(blocks, sets, layouts, models).grow()
    finally:
        blocks.unpersist()

    fitted, configs = {}, list(largest_by_config)
    for (set_id, model_id), binned_trees in trees.items():
        decoded_trees = [
            decode_bin_thresholds(tree, bin_edges[set_id]) for tree in binned_trees
        ]
        base_margin = layouts[set_id]["base_margin"]
        for learner in learners:
            if replace(learner, trees=1) == configs[model_id]:
                fitted[set_id, learner] = BoostedModel(
                    base_margin, learner.depth, decoded_trees[: learner.trees]
                )
    return fitted


def _build_block_layout(
    training_set: TrainingSet, bin_edges: Sequence[np.ndarray]
) -> dict:
    """Return the metadata shared by all blocks of a set: the prior log odds and per-feature bin offsets."""
    return {
        "base_margin": float(
            quantise(
                math.log(training_set.class_sizes[1] / training_set.class_sizes[0])
            )
        ),
        "bin_offsets": np.cumsum([0, *[len(edges) + 1 for edges in bin_edges]]),
    }


def _serialize_unbatched(rows: RDD) -> RDD:
    """Pickle elements individually, so RDDs zip without a Python round trip and tasks hold one element at a time."""
    return rows._reserialize(CPickleSerializer())


def _checkpoint_rdd(rows: RDD) -> RDD:
    rows = _serialize_unbatched(rows)
    rows.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    rows.count()
    return rows


def _all_single_partition(sets: Mapping[int, TrainingSet]) -> bool:
    return all(training_set.partitions == 1 for training_set in sets.values())


def _allocate_task_spans(
    sets: Mapping[int, TrainingSet],
) -> tuple[int, dict[int, tuple[float, float]]]:
    """Return the number of tasks and each set's task range as ``(start, length)``.

    Sets get consecutive ranges over at most one task per core, so a pass runs as a single wave of balanced tasks.
    """
    if _all_single_partition(sets):
        return len(sets), {set_id: (task_id, 1) for task_id, set_id in enumerate(sets)}
    n_cores = next(
        iter(sets.values())
    ).matrix_rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_cores, sum(training_set.partitions for training_set in sets.values())
    )
    sizes = np.array([training_set.values for training_set in sets.values()], float)
    lengths = sizes * n_tasks / sizes.sum()
    spans = zip((np.cumsum(lengths) - lengths).tolist(), lengths.tolist(), strict=True)
    return n_tasks, dict(zip(sets, spans, strict=True))


def _record_dtype(width: int) -> np.dtype:
    return np.dtype(
        [("key", "u8"), ("copies", "i8"), ("tag", "i1"), ("bins", "u1", (width,))]
    )


def _bin_rows(
    rows: DataFrame,
    bin_edges: Mapping[int, Sequence[np.ndarray]],
    spans: Mapping[int, tuple[float, float]],
) -> DataFrame:
    """Bin each feature into one byte and return a row of packed ``records`` per input batch, ``set`` and ``task``."""
    # Search the merged edges of all sets once per value, then map the result to each set's bin with a lookup table.
    merged_edges = [
        np.unique(np.concatenate(edges))
        for edges in zip(*bin_edges.values(), strict=True)
    ]
    offsets = np.cumsum(
        [0, *[len(edges) + 1 for edges in merged_edges]], dtype=np.int32
    )[:-1]
    lookups = {
        set_id: np.concatenate(list(map(_build_bin_lookup, edges, merged_edges)))
        for set_id, edges in bin_edges.items()
    }
    record_type = _record_dtype(len(merged_edges))

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonconstant_features = [
            (feature, edges) for feature, edges in enumerate(merged_edges) if len(edges)
        ]
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            merged_bins = np.tile(offsets, (len(batch), 1))
            for feature, edges in nonconstant_features:
                merged_bins[:, feature] += edges.searchsorted(values[:, feature])
            for set_id, lookup in lookups.items():
                row_indices = np.flatnonzero(
                    batch[f"in_{set_id}"].to_numpy(zero_copy_only=False)
                )
                records, (start, length) = (
                    np.empty(len(row_indices), record_type),
                    spans[set_id],
                )
                records["bins"] = lookup[merged_bins[row_indices]]
                for name in ("key", "copies", "tag"):
                    records[name] = batch[name].to_numpy(zero_copy_only=False)[
                        row_indices
                    ]
                task_ids = (
                    start + length * (records["key"] % 2**20) / 2**20
                ).astype(int)
                for task_id in np.unique(task_ids).tolist():
                    payload = records[task_ids == task_id].tobytes()
                    yield pa.record_batch(
                        {"set": [set_id], "task": [task_id], "records": [payload]}
                    )

    key = xxhash64("uid", "features")
    tag = col("tag").cast("tinyint")
    copies = col("copies").cast("bigint")
    keyed_df = rows.withColumns({"key": key, "tag": tag, "copies": copies}).drop("uid")
    return keyed_df.mapInArrow(bin_batches, "set bigint, task bigint, records binary")


def _build_bin_lookup(own_cuts: np.ndarray, all_cuts: np.ndarray) -> np.ndarray:
    return np.append(0, own_cuts.searchsorted(all_cuts, side="right")).astype(np.uint8)


def _build_binned_blocks(
    sets: Mapping[int, TrainingSet],
    bin_edges: Mapping[int, list],
    layouts: Mapping[int, dict],
) -> RDD:
    """Bin the rows of all sets and pack them into blocks. Sums over them are exact, so row order does not matter."""
    (n_tasks, spans), single_block = _allocate_task_spans(sets), _all_single_partition(
        sets
    )
    record_types = {
        set_id: _record_dtype(training_set.width)
        for set_id, training_set in sets.items()
    }
    block_bytes = {
        set_id: min(BLOCK_ROWS, VALUES_PER_BLOCK // training_set.width)
        * record_types[set_id].itemsize
        for set_id, training_set in sets.items()
    }

    def build_block(set_id: int, buffer: bytearray) -> dict:
        records = np.frombuffer(buffer, record_types[set_id])
        copies = records["copies"].astype(np.min_scalar_type(records["copies"].max()))
        block = {
            "key": records["key"].copy(),
            "tag": records["tag"].copy(),
            "copies": copies,
        }
        return (
            block
            | pack_bins(records["bins"].T, layouts[set_id]["bin_offsets"])
            | layouts[set_id]
            | {"set": set_id}
        )

    def iter_blocks(partition: Iterable[tuple[int, bytes]]) -> Iterator[dict]:
        for set_id, chunks in groupby(partition, itemgetter(0)):
            buffer = bytearray()
            for _, records in chunks:
                buffer += records
                if len(buffer) >= block_bytes[set_id] and not single_block:
                    yield build_block(set_id, buffer)
                    buffer = bytearray()
            if buffer:
                yield build_block(set_id, buffer)

    binned_df = union_all(
        _bin_rows(df, {set_id: bin_edges[set_id] for set_id in set_ids}, spans)
        for df, set_ids in iter_shared_scans(sets)
    )
    # Stages before a shuffle that feeds an RDD ignore the session's batch size limit, whereas a write respects it.
    binned_df = materialize(binned_df, group_rows=CHUNKS_PER_GROUP)
    # Sort deterministically so that a recomputed block stays aligned with its margins.
    partitioned_df = binned_df.repartitionById(
        n_tasks, col("task").cast("int")
    ).sortWithinPartitions("set", "records")
    return partitioned_df.select("set", "records").rdd.mapPartitions(iter_blocks)


def _grow_in_place(
    blocks: RDD, settings: SimpleNamespace
) -> dict[int, list[np.ndarray]]:
    return blocks.map(
        lambda block: (block["set"], grow_on_block(block, settings))
    ).collectAsMap()


class _DistributedTrainer:
    """Trains all models on multi-block sets. Each block is cached alongside the margins of every unfinished model."""

    def __init__(
        self,
        blocks: RDD,
        sets: Mapping[int, TrainingSet],
        layouts: Mapping[int, dict],
        models: list[SimpleNamespace],
    ):
        self.blocks = blocks
        self.layouts = layouts
        self.models = models
        self.passes = 0
        self.trees: dict[FitKey, list] = {
            (set_id, model_id): [] for set_id in sets for model_id in range(len(models))
        }
        self.applied = dict.fromkeys(self.trees, 0)
        _, spans = _allocate_task_spans(sets)
        self.parts_per_set = max(
            math.ceil(start + length) - int(start) for start, length in spans.values()
        )
        # Serialise the task function once to avoid the overhead on each of thousands of passes.
        self.task_code = cloudpickle.dumps(measure_block)
        self.blocks_per_task = partition_sizes(blocks)
        self.margins = blocks.context.emptyRDD()
        self.state = blocks.map(
            lambda block: (
                block,
                dict.fromkeys(
                    range(len(models)), np.full(len(block["tag"]), block["base_margin"])
                ),
            )
        )

    def grow(self) -> dict[FitKey, list[np.ndarray]]:
        """Grow and return the trees for every set and model."""
        solvers = {
            (set_id, model_id): grow_trees(
                trees, self.models[model_id], self.layouts[set_id]["bin_offsets"]
            )
            for (set_id, model_id), trees in self.trees.items()
        }
        try:
            run_solvers_in_lockstep(solvers, self._histograms)
        finally:
            self.margins.unpersist()
        return self.trees

    def _histograms(
        self, requests: dict[FitKey, SimpleNamespace]
    ) -> dict[FitKey, np.ndarray]:
        self.passes += 1
        if self.passes % PASSES_PER_CHECKPOINT == 0:
            self._checkpoint_margins(requests)
        pending_trees = self._recent_trees(requests)
        task_code = self.task_code

        def aggregate_partition(
            partition: Iterable[tuple[dict, dict]],
        ) -> Iterator[tuple[FitKey, np.ndarray]]:
            compute_histogram = pickle.loads(task_code)
            totals = {}
            for block, margins in partition:
                for key, request in requests.items():
                    if key[0] == block["set"]:
                        histogram = compute_histogram(
                            block, margins[key[1]], pending_trees[key], request
                        )
                        totals[key] = (
                            iadd(totals[key], histogram) if key in totals else histogram
                        )
            return iter(totals.items())

        n_bins = sum(
            len(request.leaves) * self.layouts[key[0]]["bin_offsets"][-1]
            for key, request in requests.items()
        )
        partial_sums = sum_partitions_low_latency(
            self.state, self.blocks_per_task, aggregate_partition
        )
        return add_up(
            partial_sums, len(requests), self.parts_per_set, 3 * 8 * int(n_bins)
        )

    def _recent_trees(
        self, fit_keys: Iterable[FitKey]
    ) -> dict[FitKey, list[np.ndarray]]:
        """Return each fit's trees that have not yet been applied to the stored margins."""
        return {key: self.trees[key][self.applied[key] :] for key in fit_keys}

    def _checkpoint_margins(self, active_fits: Iterable[FitKey]) -> None:
        pending_trees = self._recent_trees(active_fits)

        def apply_pending_trees(state: tuple[dict, dict]) -> dict[int, np.ndarray]:
            block, margins = state
            trees_by_model = {
                i: trees
                for (set_id, i), trees in pending_trees.items()
                if set_id == block["set"]
            }
            return {
                i: update_margins(block, margins[i], trees)
                for i, trees in trees_by_model.items()
            }

        stale_margins, self.margins = self.margins, _checkpoint_rdd(
            self.state.map(apply_pending_trees)
        )
        stale_margins.unpersist()
        self.state = self.blocks.zip(self.margins)
        self.applied = {key: len(trees) for key, trees in self.trees.items()}
