"""Tests for ranking metrics, fold assignment and ordering operators."""

import random
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from riskweave.operators.folds import assign_folds
from riskweave.operators.metrics import ranking_metrics, tpr_at_fpr
from riskweave.operators.ordering import running_totals, top_n_per_group
from tests import brute_force
from tests.support import assert_same_rows

SCORED_SCHEMA = "model string, uid bigint, tag int, score double"


def scored_rows(model, positives, negatives):
    labelled_scores = [(1, score) for score in positives] + [
        (0, score) for score in negatives
    ]
    return [
        (model, uid, tag, float(score))
        for uid, (tag, score) in enumerate(labelled_scores)
    ]


def test_metrics_match_hand_computed_values(spark, as_if_large):
    rows = [
        *scored_rows(
            "spread",
            [1004, 1003, 1002, 1001, 998.5, 997.5, 992.5, 990.5, 500.5, 0.5],
            range(1, 1001),
        ),
        *scored_rows("perfect but small", [4, 3], [2, 1]),
        *scored_rows("tied", [1, 1], [1, 1]),
        *scored_rows("one class", [], [1, 2]),
    ]
    metrics_df = ranking_metrics(spark.createDataFrame(rows, SCORED_SCHEMA), ["model"])
    assert_same_rows(
        metrics_df.select("model", "roc_auc", "weighted_tpr"),
        [
            ("spread", 0.8477, 0.55),
            ("perfect but small", 1.0, 0.5),
            ("tied", 0.5, 0.5),
            ("one class", None, None),
        ],
    )


def test_fpr_targets_and_weights_are_configurable(spark):
    scored_df = spark.createDataFrame(
        scored_rows("m", [9, 7, 1, 0], [8, 6, 5, 4]), SCORED_SCHEMA
    )
    metrics_df = ranking_metrics(scored_df, ["model"], {0.25: 1.0, 0.5: 10.0})
    assert metrics_df.first().weighted_tpr == pytest.approx(0.25 + 10 * 0.5)


def test_metrics_match_brute_force_with_ties_and_duplicates(spark, as_if_large):
    rng = random.Random(1)
    targets = [0.0, 0.001, 0.125, 0.25, 0.3, 0.99, 1.0]
    groups = {}
    for size in [*range(1, 40), 300, 3000]:
        uids = [rng.randrange(size // 2 + 2) for _ in range(size)]
        groups[str(size)] = [
            (uid, int(uid % 3 == 0), rng.randrange(6) / 5) for uid in uids
        ]
    scored_df = spark.createDataFrame(
        [(model, *row) for model, rows in groups.items() for row in rows], SCORED_SCHEMA
    )

    points = [
        (model, t, *brute_force.nearest_roc_point(rows, t))
        for model, rows in groups.items()
        for t in targets
    ]
    assert_same_rows(tpr_at_fpr(scored_df, ["model"], targets), points)
    expected = [
        (
            model,
            brute_force.roc_auc([row[1] for row in rows], [row[2] for row in rows]),
            brute_force.weighted_tpr(rows),
        )
        for model, rows in groups.items()
    ]
    weighted_df = scored_df.groupBy(*scored_df.columns).agg(count("*").alias("copies"))
    for rows in (scored_df, weighted_df):
        assert_same_rows(
            ranking_metrics(rows, ["model"]).select("model", "roc_auc", "weighted_tpr"),
            expected,
        )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    tags=st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), st.integers(0, 1), max_size=40
    ),
    folds=st.integers(2, 7),
)
def test_folds_are_contiguous_and_evenly_sized(spark, as_if_large, tags, folds):
    labels_df = spark.createDataFrame(list(tags.items()), "uid bigint, tag int")
    unstratified = brute_force.contiguous_folds(tags, folds)
    stratified = [
        brute_force.contiguous_folds([uid for uid in tags if tags[uid] == tag], folds)
        for tag in (0, 1)
    ]
    expected = [
        (uid, tag, unstratified[uid], stratified[tag][uid]) for uid, tag in tags.items()
    ]
    assert_same_rows(assign_folds(labels_df, folds), expected)


def test_folds_support_custom_order_column(spark):
    labels_df = spark.createDataFrame(
        [(uid, 0, -uid) for uid in range(8)], "uid bigint, tag int, joined int"
    )
    folds = assign_folds(labels_df, order="joined").orderBy("joined").collect()
    assert [row.fold for row in folds] == [0, 0, 0, 1, 1, 1, 2, 2]


def test_running_totals_span_range_partitions_and_handle_null_keys(spark, as_if_large):
    groups = {"large": list(range(500)), None: [3, 4, 5], "single": [9]}
    rows = [
        (group, index, amount)
        for group, amounts in groups.items()
        for index, amount in enumerate(amounts)
    ]
    df = spark.createDataFrame(rows, "name string, place int, amount bigint")
    expected = [
        (group, index, amounts[index], running_total, sum(amounts))
        for group, amounts in groups.items()
        for index, running_total in enumerate(accumulate(amounts))
    ]
    assert_same_rows(running_totals(df, ["place"], ["amount"], by=["name"]), expected)


@pytest.mark.parametrize("limit", [3, 1200])
def test_returns_top_n_rows_per_group(spark, limit):
    df = spark.range(3000).withColumn("parity", col("id") % 2)
    expected = [(row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * limit)]
    assert_same_rows(top_n_per_group(df, ["id"], limit, ["parity"]), expected)
