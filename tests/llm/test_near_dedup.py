"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from riskweave.llm import components as components_module
from riskweave.llm import minhash, near_dedup
from riskweave.llm.components import UnionFind, connected_components
from riskweave.llm.minhash import (
    MinHasher,
    MinHashSettings,
    Sketches,
    min_required_matches,
)
from riskweave.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    apply_random_edits,
    random_text,
    table,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_clusters(texts, threshold_pct):
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in map(words_of, texts)
    ]
    roots = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingles), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (i, len(shingles[i]), root, roots.count(root), i == root)
        for i, root in enumerate(roots)
    ]


@pytest.fixture(scope="module")
def texts():
    """Return a mix of cumulative edits, near-threshold variants, growing prefixes, duplicates and unrelated texts."""
    rng = random.Random(0)
    revisions = [random_text("family", 120)]
    for i in range(90):
        revisions.append(
            apply_random_edits(rng.choice(revisions), i, rng.randint(1, 3))
        )
    near_threshold = [
        apply_random_edits(random_text("crowd", 150), i, 1 + i % 3) for i in range(60)
    ]
    prefixes = [
        random_text("chain", size)
        for size in (*range(1, 30), 84, 89, 104, 200, 4004, 3404, 2724)
    ]
    duplicates = [
        "Short  TEXT",
        "short\ntext",
        "Été",
        "été",
        "",
        None,
        *[random_text("copy", 50)] * 40,
    ]
    all_texts = (
        revisions
        + near_threshold
        + prefixes
        + duplicates
        + [random_text(i, 40) for i in range(30)]
    )
    return rng.sample(all_texts, len(all_texts))


def test_clusters_match_brute_force(spark, texts):
    actual = find_near_duplicates(table(spark, enumerate(texts)), MinHashSettings(0.85))
    assert_same_rows(actual, brute_force_clusters(texts, 85))


def test_split_buckets_preserve_edges_when_first_pass_has_low_recall(
    spark, as_if_large, texts, monkeypatch
):
    first_pass = near_dedup._hub_survivors
    monkeypatch.setattr(
        near_dedup,
        "_hub_survivors",
        lambda *args: first_pass(*args).where("one % 3 = 0"),
    )
    monkeypatch.setattr(near_dedup, "MAX_BLOCK_SETS", 6)
    monkeypatch.setattr(near_dedup, "PAIRS_AT_ONCE", 500)
    assert_same_rows(
        find_near_duplicates(table(spark, enumerate(texts))),
        brute_force_clusters(texts, 80),
    )


def test_recovers_edges_skipped_due_to_false_positive_candidates(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(minhash, "PARITY_WORDS", 1)
    monkeypatch.setattr(
        near_dedup, "_confirmed", verify_spy := mock.Mock(wraps=near_dedup._confirmed)
    )
    actual = find_near_duplicates(table(spark, enumerate(texts)), MinHashSettings(0.85))
    assert verify_spy.call_count == 3
    assert_same_rows(actual, brute_force_clusters(texts, 85))


def test_large_cluster_requires_few_pair_verifications(spark, monkeypatch):
    near_duplicates = [
        apply_random_edits(random_text("crowd", 150), i, 1 + i % 2) for i in range(1200)
    ]
    verify, pair_counts = near_dedup._confirmed, []

    def count_and_verify(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return verify(pairs, **kwargs)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_verify)
    actual = find_near_duplicates(
        table(spark, enumerate(near_duplicates)), MinHashSettings(0.85)
    )
    assert (
        set(actual.select("component_id", "group_size").collect()) == {(0, 1200)}
        and sum(pair_counts) < 6 * 1200
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = random_text("shared", 200)
    rows_to_drop = [
        (None, text),
        (12, apply_random_edits(text, 0, 1)),
        (None, "A document WITHOUT an id"),
    ]
    same_id_rows = [
        (11, apply_random_edits(text, 1, 1)),
        (11, apply_random_edits(text, 2, 1)),
    ]
    actual = drop_near_duplicates(
        with_clashing_columns(
            table(spark, EDGE_CASE_ROWS + rows_to_drop + same_id_rows), "kept"
        )
    ).collect()
    assert_preserves_input_columns(actual)
    assert_same_rows(
        [row[:1] for row in actual],
        [row[:1] for row in {*EDGE_CASE_ROWS, same_id_rows[0]}],
    )


def test_posterior_bound_matches_numerical_integration():
    rates = (np.arange(200_000) + 0.5) / 200_000

    def tail_probability(matches):
        density = rates**matches * (1 - rates) ** (64 - matches)
        return density[rates >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(64, 0.8, risk=1e-4)
    assert tail_probability(min_matches - 1) < 1e-4 <= tail_probability(min_matches)


@pytest.mark.parametrize(
    ("n_shared", "lowest", "highest"), [(8_000, 0.85, 1), (6_000, 0, 0.05)]
)
def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs(
    n_shared, lowest, highest
):
    hasher = MinHasher(MinHashSettings(0.8, miss_probability=0.02))
    pair_ids = np.arange(40)
    bounds = [(0, 5_000 + n_shared // 2), (5_000 - n_shared // 2, 10_000)]
    texts = [
        " ".join(f"{pair}-{i}" for i in range(start, stop + 4))
        for pair in range(40)
        for start, stop in bounds
    ]
    sizes, _, sketches = hasher.sketch(pa.array(texts).cast(pa.binary())).flatten()
    candidates = Sketches(hasher, sketches, sizes.to_numpy()).survivors(
        2 * pair_ids, 2 * pair_ids + 1
    )
    assert lowest <= len(candidates) / 40 <= highest


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components_module, "LINKS_PER_TASK", 60)
    edges = (
        [(i, i + 1) for i in range(299)]
        + [(300, i) for i in range(301, 500)]
        + [(500, 501), (501, 500)]
    )
    result = connected_components(
        table(spark, edges, "one bigint, other bigint")
    ).toPandas()
    components = sorted(sorted(group.node) for _, group in result.groupby("component"))
    assert components == [list(range(300)), list(range(300, 500)), [500, 501]]


def test_spanning_forest_skips_only_edges_that_form_a_cycle():
    is_forest_edge = UnionFind().connect(
        np.array([1, 2, 1, 4, 4, 5]), np.array([2, 3, 3, 5, 1, 2])
    )
    assert is_forest_edge.tolist() == [1, 1, 0, 1, 1, 0]
