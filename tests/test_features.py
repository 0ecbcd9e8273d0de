"""Tests for the feature families and the matrices built from them."""

import pytest
from pyspark.sql.functions import col

from riskweave.features.behaviour import BehaviourFeatures, ExtraFeature
from riskweave.features.matrix import FeatureMatrix
from riskweave.plans.features.behaviour import feature_matrix, selected_feature_vectors
from riskweave.plans.features.counts import count_feature_matrix
from riskweave.plans.modelling.matrices import PairMatrices
from riskweave.presets import EXTRA_FEATURES
from riskweave.sources.inputs import Inputs
from tests import brute_force
from tests.support import assert_same_rows, read_rows, write_tables

TINY_LOG = [
    (1, 1, "09:00:00", 102, 1.0, "a"),
    (1, 1, "09:00:00", 102, 1.0, "a"),
    (1, 1, "09:30:15", 105, 0.0, "a"),
    (1, 2, "10:00:00", 102, None, "b"),
    (2, 1, "09:00:00", 102, 1.0, "a"),
    (2, 1, "23:59:59", 107, 1.0, None),
    (3, 2, "00:00:01", 103, None, None),
    (9, 3, "12:00:00", 102, 1.0, "b"),
    (17520, 1, "08:00:00", 102, 1.0, "a"),
]


@pytest.fixture
def tiny_dir(tmp_path):
    events = [
        dict(zip(("uid", "day", "time", "os", "success", "device1"), row, strict=True))
        for row in TINY_LOG
    ]
    return write_tables(
        tmp_path,
        operation_test=events,
        scoring_users=[{"uid": uid} for uid in (1, 2, 3, 4, 17520)],
    )


def test_features_match_hand_computed_values(spark, tiny_dir):
    # Expected values for accounts 1, 2 and 3. Account 9 is not in scoring_users, but it shares device b.
    expected = {
        "device1_nunique_x": (2, 1, 0),
        "device1_nunique_uid_min_x": (2, 2, -1),
        "device1_count_uid_mean_x": (8 / 3, 3, -1),
        "not_a_feature": (-1, -1, -1),
        "day_frequency_mean_x": (1.5, 2, 1),
        "hour_frequency_max_x": (2, 1, 1),
        "success_mean": (0.5, 1, -1),
        "os_has_105": (1, 0, 0),
        "os_has_107": (0, 1, 0),
        "channel_has_118": (-1, -1, -1),
    }
    active = enumerate(zip(*expected.values(), strict=True), 1)
    inactive = [(uid, [-1] * len(expected)) for uid in (4, 17520)]
    assert_same_rows(
        selected_feature_vectors(spark, tiny_dir, names=list(expected)),
        [*active, *inactive],
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_feature_matrix_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matrix_df = feature_matrix(spark, data_dir)
    expected = {
        split: brute_force.behaviour_features(data_dir, split)
        for split in ("train", "test")
    }
    names = matrix_df.columns[2:]
    assert len(names) == 346
    assert set(names) == set(next(iter(expected["train"].values())))
    rows = [
        (split, uid, *map(row.get, names))
        for split, accounts in expected.items()
        for uid, row in accounts.items()
    ]
    assert_same_rows(matrix_df, rows)


def test_pair_matrices_match_brute_force(spark, as_if_large, awkward_dir):
    matrices = PairMatrices(Inputs(spark, awkward_dir))
    train_matrix = matrices.training()
    assert len(set(train_matrix.names)) == 3592
    for split, matrix in (
        ("train", train_matrix),
        ("test", matrices.scoring(train_matrix.names[::-97])),
    ):
        expected = brute_force.behaviour_features(awkward_dir, split, with_pairs=True)
        rows = [
            (uid, [row[name] for name in matrix.names]) for uid, row in expected.items()
        ]
        assert_same_rows(matrix.rows.select("uid", "features"), rows)


def test_saved_count_matrices_match_cells_and_share_feature_order(
    spark, awkward_dir, out_dir
):
    cells = count_feature_matrix(spark, awkward_dir, out_dir).collect()
    train, test = (
        FeatureMatrix.load(spark, out_dir, f"{split}_matrix")
        for split in ("train", "test")
    )
    assert train.names == test.names
    assert {
        "version_7.0.9_count",
        "wifi_a_count",
        "wifi_A_count",
        "uid_count_x",
    } <= set(train.names)

    labelled_uids = [row["uid"] for row in read_rows(awkward_dir, "tag_train")]
    for split, matrix, required_uids in (
        ("train", train, labelled_uids),
        ("test", test, []),
    ):
        expected = {uid: {} for uid in required_uids}
        for cell in cells:
            suffix = (
                ""
                if cell.feature in matrix.names
                else {"operation": "_x", "transaction": "_y"}[cell.log_name]
            )
            if cell.split == split:
                expected.setdefault(cell.uid, {})[cell.feature + suffix] = cell.value
        rows = [
            (uid, [row.get(name, -1) for name in matrix.names])
            for uid, row in expected.items()
        ]
        assert_same_rows(matrix.rows.select("uid", "features"), rows)


def test_matrix_operations_align_by_feature_name_and_uid(spark):
    wide_df = spark.createDataFrame(
        [(1, 5, None), (2, None, 0.5)], "uid bigint, `a.b` int, c double"
    )
    cells_df = spark.createDataFrame(
        [(2, 2, 7, 8), (3, 0, 1, 2)], "uid bigint, start int, x int, y int"
    )
    cell_matrix = FeatureMatrix.from_cells(
        cells_df, col("start"), ["x", "y"], list("pqrstu")
    )
    labels_df = spark.createDataFrame([(2, 1), (3, 0)], "uid bigint, tag int")

    matrix = (
        FeatureMatrix.from_columns(wide_df, ["a.b", "c"])
        .for_accounts(labels_df, how="full")
        .extended(cell_matrix)
    )
    actual_df = matrix.select(["s", "a.b", "unknown", "c", "p", "u"]).to_columns()
    assert actual_df.columns == ["uid", "tag", "s", "a.b", "unknown", "c", "p", "u"]
    assert_same_rows(
        actual_df,
        [
            (1, None, -1, 5, -1, -1, -1, -1),
            (2, 1, 8, -1, -1, 0.5, -1, -1),
            (3, 0, -1, -1, -1, -1, 1, -1),
        ],
    )


def test_attributes_are_pruned_to_requested_features():
    features = BehaviourFeatures(
        EXTRA_FEATURES, only=["ip1_nunique_x", "merchant_count_uid_max", "os_has_105"]
    )
    assert features.attributes == {"operation": ["ip1"], "transaction": ["merchant"]}


def test_extra_feature_rejects_unknown_attribute():
    with pytest.raises(ValueError, match="operation.merchant"):
        ExtraFeature("operation", "merchant", "m")
