"""The modelling jobs at their full settings, checked by held-out accuracy and by what they write."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskweave.features.matrix import FeatureMatrix
from riskweave.learning.models import Scorer, fit_model
from riskweave.plans.modelling.matrices import BehaviourMatrices, CountMatrices
from riskweave.plans.modelling.review import score_with_reasons
from riskweave.presets import BEHAVIOUR_LEARNERS, COUNT_LEARNERS
from riskweave.sources.inputs import Inputs
from tests import brute_force
from tests.support import assert_same_rows, read_rows, run_selected_jobs

MODELS = ["logistic", "boosted", "subsampled"]


@pytest.fixture(scope="module")
def tags(medium_dir):
    return {row["uid"]: row["tag"] for row in read_rows(medium_dir, "tag_train")}


@pytest.fixture(scope="module")
def finished_runs(request, spark, medium_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("runs")

    def run(job):
        out_dir = str(folder / job.__name__)
        return job(spark, medium_dir, out_dir).toPandas(), out_dir

    return run_selected_jobs(request, run)


@pytest.fixture
def run(finished_runs, job):
    """The result and the output folder of the test's job."""
    return finished_runs[job].result()


def read_uids(data_dir, *tables):
    return [row["uid"] for table in tables for row in read_rows(data_dir, table)]


def held_out_auc(
    scores: pd.DataFrame, tags: dict[int, int], column: str = "score"
) -> float:
    """Check the folds and the range of the scores, and measure the rows that have a fold."""
    held_out = scores.dropna(subset="fold")
    assert (
        held_out.fold.tolist()
        == held_out.uid.map(brute_force.contiguous_folds(tags)).tolist()
    )
    assert scores[column].between(0, 1).all()
    return brute_force.roc_auc(held_out.uid.map(tags), held_out[column])


@pytest.mark.slow
@pytest.mark.parametrize(
    ("matrices", "learners"),
    [(BehaviourMatrices, BEHAVIOUR_LEARNERS), (CountMatrices, COUNT_LEARNERS)],
)
def test_wide_logistic_models_reach_the_minimum(spark, medium_dir, matrices, learners):
    labelled = matrices(Inputs(spark, medium_dir)).training().where("fold > 0")
    model = fit_model(labelled, learners["logistic"])
    rows = labelled.rows.toPandas()
    expected = brute_force.fit_logistic_regression(
        np.stack(rows.features), rows.tag.to_numpy(), learners["logistic"].c
    )
    assert [*model.weights, model.intercept] == pytest.approx(expected, abs=1e-5)


@pytest.mark.slow
@pytest.mark.parametrize("job", [score_with_reasons])
def test_reasons_are_differences_of_scores_and_need_no_labels(
    spark, medium_dir, tmp_path, run
):
    reasons, out_dir = run
    scorers = {name: Scorer.load(spark, f"{out_dir}/models/{name}") for name in MODELS}
    names = scorers["boosted"].features
    medians = pd.DataFrame(
        brute_force.behaviour_features(medium_dir, "train").values()
    ).median()
    assert reasons.typical.tolist() == pytest.approx(
        reasons.feature.map(medians).tolist()
    )
    assert len(reasons) == len(names) * len(
        read_uids(medium_dir, "scoring_users")
    ) and not reasons.isna().any(axis=None)
    ordered = reasons.sort_values(["effect", "feature"], ascending=[False, True])
    assert (ordered.groupby("uid").cumcount() + 1 == ordered.place).all()
    assert (reasons.query("score > 0.5 and place == 1").effect > 0.01).mean() > 0.5

    own = reasons[reasons.uid == ordered.uid.iloc[0]].set_index("feature").loc[names]
    variants = [
        own.value.tolist(),
        *np.where(np.eye(len(names)), own.typical, own.value).tolist(),
    ]
    matrix = FeatureMatrix(
        spark.createDataFrame(
            enumerate(variants), "uid bigint, features array<double>"
        ),
        names,
    )
    for name, scorer in scorers.items():
        actual, *varied = scorer.score(matrix).toPandas().sort_values("uid").score
        assert own[f"{name}_effect"].tolist() == pytest.approx(
            actual - np.array(varied)
        )

    for table in ("operation_test", "transaction_test", "scoring_users"):
        (tmp_path / f"{table}.parquet").symlink_to(Path(medium_dir, f"{table}.parquet"))
    again = score_with_reasons(spark, str(tmp_path), models_dir=f"{out_dir}/models")
    assert_same_rows(again, reasons.itertuples(index=False))
