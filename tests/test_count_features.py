"""Tests that count feature generation skips values that cannot become features."""

from unittest import mock

from riskweave.features import matrix
from riskweave.plans.modelling.matrices import CountMatrices
from riskweave.sources.inputs import Inputs
from tests.support import assert_same_rows, physical_plan, write_tables


def test_training_matrix_is_not_broadcast_in_account_join(spark, monkeypatch, tmp_path):
    events = [{"uid": uid, "time": "10:00:00"} for uid in range(4)]
    data_dir = write_tables(
        tmp_path,
        operation_train=events,
        tag_train=[{"uid": 0, "tag": 0}, {"uid": 9, "tag": 1}],
    )
    monkeypatch.setattr(
        matrix, "materialize", materialize_spy := mock.Mock(wraps=matrix.materialize)
    )
    assert_same_rows(
        CountMatrices(Inputs(spark, data_dir)).training().rows.select("uid"),
        [(0,), (9,)],
    )
    assert "BroadcastHashJoin [uid" not in physical_plan(
        materialize_spy.call_args.args[0]
    )
