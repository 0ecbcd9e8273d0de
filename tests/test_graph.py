"""Tests for connected components (rings) and shortest paths in the shared-device graph."""

import random

import pytest

from riskweave.plans.profiling.accounts import device_rings, hops_to_risky_user
from riskweave.sources.schemas import LOG_TABLES
from tests import brute_force
from tests.support import assert_same_rows, read_rows, write_tables

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "chain_dir", "empty_dir"]


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a randomly ordered chain of 400 accounts, a 300-account hub, and a value reused in two device columns."""
    chain = random.Random(0).sample(range(1000, 2000), 400)
    edges = [
        (uid, "device_code1", f"link{index + offset}")
        for index, uid in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(uid, "device_code2", "hub") for uid in range(300)]
    edges += [
        (500, "device_code3", "hub"),
        (17520, "device_code3", "hub"),
        (17520, "device_code2", "hub"),
    ]
    events = [
        {"uid": uid, "time": "10:00:00", column: value} for uid, column, value in edges
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        operation_train=events[::2],
        transaction_train=events[1::2],
        tag_train=[{"uid": uid, "tag": 1} for uid in [*chain[8::16], 7, 5, 17520, 600]],
        scoring_users=[{"uid": uid} for uid in [*chain, 1, 7, 500, 600, 601, 17520]],
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_rings_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    neighbours = brute_force.device_neighbours(
        data_dir, ["operation_train", "transaction_train"]
    )
    risky_uids = {row["uid"] for row in read_rows(data_dir, "tag_train") if row["tag"]}
    rings = {
        uid: set(brute_force.shortest_path_lengths(neighbours, uid))
        for uid in neighbours
    }
    expected = [
        (uid, min(ring), len(ring), len(ring & risky_uids))
        for uid, ring in rings.items()
    ]
    assert_same_rows(device_rings(spark, data_dir), expected)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_hops_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    neighbours = brute_force.device_neighbours(data_dir, LOG_TABLES)
    risky_uids = {row["uid"] for row in read_rows(data_dir, "tag_train") if row["tag"]}
    expected = []
    for account in read_rows(data_dir, "scoring_users"):
        distances = brute_force.shortest_path_lengths(neighbours, account["uid"])
        reachable_risky = [
            (hops, uid) for uid, hops in distances.items() if uid in risky_uids
        ]
        expected.append((account["uid"], *min(reachable_risky, default=(None, None))))
    assert_same_rows(hops_to_risky_user(spark, data_dir), expected)


def test_graph_results_are_unchanged_without_broadcast_joins(
    spark, request, awkward_dir
):
    expected = {
        job: job(spark, awkward_dir).collect()
        for job in (device_rings, hops_to_risky_user)
    }
    request.getfixturevalue("as_if_large")
    for job, rows in expected.items():
        assert_same_rows(job(spark, awkward_dir), rows)
