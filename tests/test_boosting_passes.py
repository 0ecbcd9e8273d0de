"""Tests for the cost of boosting passes and the correctness of their optimised aggregations."""

import pickle
import tracemalloc
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest

from riskweave.learning import binning, blocks, boosting, growth, passes, training_set
from riskweave.learning.histograms import NODE_DTYPE, sigmoid, quantise, traverse_trees
from riskweave.learning.models import fit_models
from riskweave.learning.trees import BoostedTrees
from tests.support import spark_settings
from tests.test_learners import as_matrix, make_classification_data


def test_tree_level_runs_in_one_stage_with_at_most_one_task_per_core(
    spark, monkeypatch
):
    matrix = as_matrix(spark, *make_classification_data(900))
    sc = spark.sparkContext
    folds = [matrix.where("fold <> 0"), matrix]
    learners = {"trees": BoostedTrees(trees=2, row_share=0.8)}
    expected_models = fit_models(folds, learners)
    compute_histograms = boosting._DistributedTrainer._histograms
    tracker = sc.statusTracker()
    level_stats = []

    def histograms_spy(self, requests):
        sc.setJobGroup(group := f"level-{id(self)}-{self.passes}", "one tree level")
        histograms = compute_histograms(self, requests)
        stages = map(
            tracker.getStageInfo,
            tracker.getJobInfo(max(tracker.getJobIdsForGroup(group))).stageIds,
        )
        level_stats.append(
            (
                self.state.getNumPartitions(),
                sum(bool(stage and stage.numCompletedTasks) for stage in stages),
            )
        )
        return histograms

    monkeypatch.setattr(boosting._DistributedTrainer, "_histograms", histograms_spy)
    monkeypatch.setattr(
        training_set, "MAX_PARTITION_VALUES", 18_000 // sc.defaultParallelism
    )
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 40)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 5)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        actual_models = fit_models(folds, learners)
    assert len(level_stats) == 6 and all(
        tasks <= sc.defaultParallelism and stages <= 1 for tasks, stages in level_stats
    )
    for actual, expected in zip(actual_models, expected_models, strict=True):
        assert [tree.tolist() for tree in actual["trees"].trees] == [
            tree.tolist() for tree in expected["trees"].trees
        ]


@pytest.mark.parametrize("n_bytes", [8, passes.MAX_COLLECT_BYTES])
def test_aggregates_partial_sums_with_and_without_shuffle(spark, monkeypatch, n_bytes):
    partials = spark.sparkContext.parallelize(
        [(i % 2, np.array([i])) for i in range(6)], 6
    )
    for fan_in in (2, 64):
        monkeypatch.setattr(passes, "PARTS_PER_SUM", fan_in)
        assert {
            key: sums.tolist()
            for key, sums in passes.add_up(partials, 2, 6, n_bytes).items()
        } == {0: [6], 1: [9]}


@pytest.mark.parametrize("n_rows", [1, 256, 30_000])
@pytest.mark.parametrize("filled", [[1] * 6, [0.1] * 6, [1, 0.2, 0, 1, 0.01, 0.5]])
@pytest.mark.parametrize(
    ("leaves", "row_share"), [([0], 1), ([0], 0.7), ([4, 1], 1), ([3], 0.7)]
)
def test_histograms_match_numpy_reference(n_rows, filled, leaves, row_share):
    rng = np.random.default_rng(0)
    n_bins = np.array([7, 5, 1, 256, 64, 3])
    bins = np.where(
        rng.random((n_rows, 6)) < filled,
        rng.integers(0, n_bins, (n_rows, 6)),
        n_bins // 2,
    ).astype("u1")
    offsets = np.cumsum([0, *n_bins])
    margins = rng.normal(size=n_rows)
    labels = rng.integers(0, 2, n_rows)
    keys = rng.integers(2**64, size=n_rows, dtype="u8")
    weights = rng.integers(1, 200, n_rows, "u1")
    block = blocks.pack_bins(bins.T, offsets) | {
        "bin_offsets": offsets,
        "key": keys,
        "tag": labels,
        "copies": weights,
    }
    splits = {} if leaves == [0] else {0: (0, 1, 2), 2: (1, 3, 1)}
    tree = np.array(
        [
            (*splits.get(node, (0, node, np.inf)), 0, 0)
            for node in range(2 * len(splits) + 1)
        ],
        NODE_DTYPE,
    )
    request = SimpleNamespace(
        tree=tree, leaves=np.array(leaves), row_share=row_share, row_draw=np.uint64(1)
    )

    leaf_ids = traverse_trees((tree, np.zeros(1, np.intp)), bins, 2)[0]
    predicted = sigmoid(margins)
    row_stats = (
        quantise(
            np.stack([labels - predicted, predicted * (1 - predicted), np.ones(n_rows)])
        )
        * weights
    )
    masks = [(leaf_ids == leaf) & (keys / 2.0**64 < row_share) for leaf in leaves]
    bin_ids = (bins + offsets[:-1]).ravel()
    expected = [
        [np.bincount(bin_ids, (stat * mask).repeat(6), offsets[-1]) for mask in masks]
        for stat in row_stats
    ]
    assert np.array_equal(blocks.leaf_histogram(block, margins, request), expected)


def test_sparse_features_are_stored_compactly():
    bins = (np.random.default_rng(0).random((200, 5000)) < 0.02).astype(np.uint8)
    assert (
        len(pickle.dumps(blocks.pack_bins(bins, np.arange(201) * 2))) < bins.nbytes / 8
    )


def random_block(n_rows, n_features=6):
    rng = np.random.default_rng(0)
    offsets = np.arange(n_features + 1) * 8
    rows = {
        "key": rng.integers(2**64, size=n_rows, dtype="u8"),
        "tag": rng.integers(0, 2, n_rows),
    }
    layout = {
        "bin_offsets": offsets,
        "base_margin": 0.0,
        "copies": np.ones(n_rows, "u1"),
    }
    return (
        blocks.pack_bins(rng.integers(0, 8, (n_features, n_rows), "u1"), offsets)
        | rows
        | layout
    )


@pytest.mark.parametrize(("n_rows", "additions"), [(23_160, 1), (23_180, 2)])
def test_row_count_accumulation_is_fused_only_when_exact(
    monkeypatch, n_rows, additions
):
    block = random_block(n_rows)
    margins = np.full(n_rows, 0.0005)
    request = SimpleNamespace(
        tree=np.array([(0, 0, np.inf, 0, 0)], NODE_DTYPE),
        leaves=np.array([0]),
        row_share=1,
    )
    monkeypatch.setattr(
        blocks, "_add_bundled", add_spy := mock.Mock(wraps=blocks._add_bundled)
    )
    _, (hessians,), (counts,) = blocks.leaf_histogram(block, margins, request)
    assert len(add_spy.call_args.args[1]) == additions
    assert np.array_equal(
        counts, np.concatenate([np.bincount(bins) for bins in block["dense"]])
    )
    assert np.array_equal(hessians, counts * (0.25 - 2.0**-26))


@pytest.mark.parametrize(
    "limit", [{"min_split": 1000}, {"min_leaf": 400}, {"min_child_weight": 100}]
)
def test_skips_histograms_for_leaves_too_small_to_split(monkeypatch, limit):
    monkeypatch.setattr(
        growth,
        "leaf_histogram",
        histogram_spy := mock.Mock(wraps=blocks.leaf_histogram),
    )
    (tree,) = growth.grow_on_block(
        random_block(1000), BoostedTrees(trees=1, depth=9, **limit)
    )
    assert len(tree) == 3 and histogram_spy.call_count == 1


@pytest.mark.parametrize("n_rows", [500, 20_000])
def test_builds_histograms_only_for_sampled_features(monkeypatch, n_rows):
    block = random_block(n_rows)
    learner = BoostedTrees(trees=6, depth=4, row_share=0.8, feature_share=0.5)
    monkeypatch.setattr(
        growth,
        "leaf_histogram",
        histogram_spy := mock.Mock(wraps=blocks.leaf_histogram),
    )
    trees = growth.grow_on_block(block, learner)
    assert {
        (call.args[0]["dense_place"] >= 0).sum()
        for call in histogram_spy.call_args_list
    } == {3}
    monkeypatch.setattr(growth, "with_features", lambda full_block, _: full_block)
    assert [tree.tolist() for tree in trees] == [
        tree.tolist() for tree in growth.grow_on_block(block, learner)
    ]


def test_margins_of_finished_models_are_dropped_from_task_state(spark, monkeypatch):
    matrix = as_matrix(spark, *make_classification_data(900))
    compute_histograms = boosting._DistributedTrainer._histograms
    margin_counts = []
    learners = {
        f"{rate}": BoostedTrees(n_trees, rate, depth=1)
        for n_trees, rate in [(1, 0.1), (4, 0.2), (2, 0.3)]
    }
    expected = fit_models([matrix], learners)[0]

    def histograms_spy(self, requests):
        histograms = compute_histograms(self, requests)
        margin_counts.append(self.state.map(lambda state: len(state[1])).max())
        return histograms

    monkeypatch.setattr(boosting._DistributedTrainer, "_histograms", histograms_spy)
    monkeypatch.setattr(training_set, "MAX_PARTITION_VALUES", 9000)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 2)
    for name, model in fit_models([matrix], learners)[0].items():
        assert [tree.tolist() for tree in model.trees] == [
            tree.tolist() for tree in expected[name].trees
        ]
    assert margin_counts == [3, 2, 2, 1]


@pytest.mark.parametrize("row_share", [1, 0.5])
def test_blocks_keep_row_keys_only_when_subsampling_rows(spark, monkeypatch, row_share):
    original_grow = boosting._grow_in_place
    has_keys = []

    def grow_spy(blocks_rdd, settings):
        has_keys.append("key" in blocks_rdd.first())
        return original_grow(blocks_rdd, settings)

    monkeypatch.setattr(boosting, "_grow_in_place", grow_spy)
    fit_models(
        [as_matrix(spark, *make_classification_data(100))],
        {"trees": BoostedTrees(trees=1, row_share=row_share)},
    )
    assert has_keys == [row_share < 1]


def test_task_yields_result_before_exhausting_input_iterator(spark):
    def raise_when_exhausted(partition):
        yield from partition
        raise EOFError

    rdd = spark.sparkContext.parallelize(range(6), 2)
    sums = passes.sum_partitions_low_latency(
        rdd.mapPartitions(raise_when_exhausted),
        [3, 3],
        lambda values: [("all", sum(values))],
    )
    assert passes.partition_sizes(rdd) == [3, 3]
    assert sums.mapPartitions(lambda results: [next(results)]).collect() == [
        ("all", 3),
        ("all", 12),
    ]


@pytest.mark.parametrize("sizes", [[3, 3], [0, 1], [9, 9]])
def test_sums_all_elements_regardless_of_expected_partition_sizes(spark, sizes):
    sums = passes.sum_partitions_low_latency(
        spark.sparkContext.parallelize(range(6), 2),
        sizes,
        lambda values: [("all", sum(values))],
    )
    assert passes.add_up(sums, 1, 2, 8) == {"all": 15}


def test_pack_bins_peak_memory_stays_close_to_input_size():
    bins = (np.random.default_rng(0).random((200, 5000)) < 0.2).astype(np.uint8)
    tracemalloc.start()
    try:
        blocks.pack_bins(bins, np.arange(201) * 2)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * bins.nbytes


def test_blocks_contain_all_rows_and_use_single_arrow_pass(spark, monkeypatch):
    matrix = as_matrix(spark, *make_classification_data(900))
    monkeypatch.setattr(training_set, "MAX_PARTITION_VALUES", 9000)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 40)
    datasets = {0: training_set.TrainingSet.of(matrix)}
    bin_edges = binning.compute_bin_edges(datasets, 64)
    df_class = type(matrix.rows)
    with (
        spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}),
        mock.patch.object(
            df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
        ) as map_in_arrow_spy,
    ):
        binned = boosting._build_binned_blocks(
            datasets,
            bin_edges,
            {0: boosting._build_block_layout(datasets[0], bin_edges[0])},
        )
        block_sizes = binned.map(lambda block: len(block["tag"])).collect()
    assert sum(block_sizes) == 900 and max(block_sizes) < 40 + 30
    assert map_in_arrow_spy.call_count == 1
