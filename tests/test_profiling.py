"""Tests for the profiling jobs, using tiny logs with hand-computed results."""

import pytest

from riskweave.plans.profiling.accounts import activity_trend, outlier_users
from riskweave.plans.profiling.values import (
    merchant_label_rates,
    most_shared_values,
    pure_label_values,
)
from tests.support import assert_same_rows, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write accounts 1-4 with 1, 3, 3 and 9 operations. Accounts 1 and 2 are risky, 3 is normal and 4 is unlabelled."""
    operations = [
        {"uid": uid, "ip1": "home" if uid < 4 else "far"}
        for uid in [1] + [2, 3] * 3 + [4] * 9
    ]
    transactions = [
        (1, 1, "shop"),
        (1, 1, "shop"),
        (1, 2, "shop"),
        (2, 1, "shop"),
        (3, 1, "shop"),
        (4, 1, "shop"),
    ]
    transactions += [(3, 2, "safe"), (1, 3, "shady"), (2, 3, "shady"), (1, 4, None)]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        operation_train=operations,
        transaction_train=[
            {"uid": uid, "day": day, "merchant": merchant}
            for uid, day, merchant in transactions
        ],
        tag_train=[{"uid": 1, "tag": 1}, {"uid": 2, "tag": 1}, {"uid": 3, "tag": 0}],
    )


def test_outliers_report_ratio_to_median_and_break_ties_by_lowest_uid(spark, data_dir):
    actual_df = (
        outlier_users(spark, data_dir, limit=3)
        .where("table_name = 'operation_train'")
        .drop("table_name")
    )
    assert_same_rows(
        actual_df,
        [(1, 4, 9, 9 / 16, 3.0), (2, 2, 3, 3 / 16, 1.0), (3, 3, 3, 3 / 16, 1.0)],
    )


def test_activity_trend_matches_least_squares_fit(spark, data_dir):
    # The means are 2.5 and 4, so the slope is (4.5 + 0.5 - 0.5 + 7.5) / 5 and the intercept is 4 - 2.4 * 2.5.
    actual_df = (
        activity_trend(spark, data_dir)
        .where("table_name = 'operation_train'")
        .drop("table_name")
    )
    points = [(1, 1, 0.4, 0.6), (2, 3, 2.8, 0.2), (3, 3, 5.2, -2.2), (4, 9, 7.6, 1.4)]
    assert_same_rows(
        actual_df,
        [
            (uid, n_events, 2.4, -2.0, fitted, residual)
            for uid, n_events, fitted, residual in points
        ],
    )


def test_label_rates_count_distinct_labelled_transactions_and_report_wilson_intervals(
    spark, data_dir
):
    actual = {
        row.value: row[2:] for row in merchant_label_rates(spark, data_dir).collect()
    }
    assert actual == {
        "shop": pytest.approx((4, 3, 2, 0.75, 0.3006, 0.9544), abs=1e-4),
        "safe": pytest.approx((1, 1, 0, 0.0, 0.0, 3.8416 / 4.8416)),
        "shady": pytest.approx((2, 2, 2, 1.0, 2 / 5.8416, 1.0)),
    }


def test_pure_label_values_require_min_users_and_single_class(spark, data_dir):
    assert_same_rows(
        pure_label_values(spark, data_dir, min_users=2),
        [("transaction", "merchant", "shady", 1, 2, 2)],
    )


def test_shared_values_are_ranked_by_account_count(spark, data_dir):
    assert_same_rows(
        most_shared_values(spark, data_dir),
        [("ip1", 1, "home", 3, 3, 2), ("ip1", 2, "far", 1, 0, 0)],
    )
