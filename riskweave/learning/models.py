"""Fit any combination of learners, and save models together with their feature lists."""

import math
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskweave.concurrency import parallel_map, run_concurrently
from riskweave.features.matrix import FeatureMatrix
from riskweave.learning.boosting import fit_boosted
from riskweave.learning.logistic import LinearModel, Logistic, fit_ridge
from riskweave.learning.mllib import Forest, MllibClassifier, MllibModel
from riskweave.learning.training_set import TrainingSet
from riskweave.learning.trees import BoostedModel, BoostedTrees
from riskweave.sources.files import finished_folders, read_document, write_document

Learner = BoostedTrees | Logistic | Forest | MllibClassifier
Model = BoostedModel | LinearModel | MllibModel

_MODEL_KINDS = {
    model_class.__name__: model_class
    for model_class in (BoostedModel, LinearModel, MllibModel)
}


def fit_models(
    matrices: Sequence[FeatureMatrix], learners: Mapping[str, Learner]
) -> list[dict[str, Model]]:
    """Concurrently fit each named learner to each materialised matrix with a ``tag`` column.

    Duplicate learners are fitted once. A matrix that lacks a class gets constant models, which
    predict the only class present, or a probability of 0.5 if the matrix is empty.
    """
    return fit_subsets([(matrix, "true") for matrix in matrices], learners)


def fit_subsets(
    subsets: Sequence[tuple[FeatureMatrix, str]], learners: Mapping[str, Learner]
) -> list[dict[str, Model]]:
    """Like ``fit_models``, but filter each matrix by a SQL predicate. Subsets of one matrix are binned together."""
    spark = subsets[0][0].rows.sparkSession
    sets = parallel_map(
        spark, lambda set_id: TrainingSet.of(*subsets[set_id]), range(len(subsets))
    )
    trainable = {
        set_id: training_set
        for set_id, training_set in sets.items()
        if len(training_set.class_sizes) == 2
    }
    distinct = list(dict.fromkeys(learners.values())) if trainable else []
    boosted = [learner for learner in distinct if isinstance(learner, BoostedTrees)]
    ridge = [
        learner
        for learner in distinct
        if isinstance(learner, Logistic) and learner.penalty == "l2"
    ]

    def fit_boosted_learners() -> dict[tuple[int, Learner], Model]:
        groups = [
            [learner for learner in boosted if learner.bins == bins]
            for bins in {x.bins for x in boosted}
        ]
        return {
            key: model
            for group in groups
            for key, model in fit_boosted(trainable, group).items()
        }

    def fit_ridge_learners() -> dict[tuple[int, Learner], Model]:
        return fit_ridge(trainable, ridge) if ridge else {}

    def fit_other_learners() -> dict[tuple[int, Learner], Model]:
        keys = [
            (set_id, learner)
            for learner in distinct
            if learner not in boosted + ridge
            for set_id in trainable
        ]
        return parallel_map(spark, lambda key: key[1].fit(trainable[key[0]]), keys)

    fitted = ChainMap(
        *run_concurrently(
            spark, fit_boosted_learners, fit_ridge_learners, fit_other_learners
        )
    )
    return [
        {
            name: (
                fitted[set_id, learner]
                if set_id in trainable
                else _fit_constant_model(training_set)
            )
            for name, learner in learners.items()
        }
        for set_id, training_set in sets.items()
    ]


def fit_model(labelled_matrix: FeatureMatrix, learner: Learner) -> Model:
    """Fit a single learner to a single matrix. See ``fit_models``."""
    return fit_models([labelled_matrix], {"only": learner})[0]["only"]


def _fit_constant_model(training_set: TrainingSet) -> Model:
    margin = sum(math.inf if tag else -math.inf for tag in training_set.class_sizes)
    return BoostedModel(float(margin), depth=0, trees=[])


def add_scores(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Replace ``features`` with one probability column per named model."""
    for name, model in models.items():
        df = model.score(df, name)
    return df.drop("features")


def get_learner_settings(learner: Learner) -> dict[str, object]:
    """Return a learner's hyperparameters by name."""
    if isinstance(learner, MllibClassifier):
        return {
            param.name: value
            for param, value in learner.estimator.extractParamMap().items()
        }
    return dict(vars(learner))


def with_settings(learner: Learner, overrides: Mapping[str, object]) -> Learner:
    """Return a copy of a learner with hyperparameters overridden. Raise ``ValueError`` for unknown names."""
    if unknown := set(overrides) - set(get_learner_settings(learner)):
        raise ValueError(
            f"{type(learner).__name__} has no setting {', '.join(sorted(unknown))}"
        )
    if isinstance(learner, MllibClassifier):
        estimator = learner.estimator
        return MllibClassifier(
            estimator.copy(
                {estimator.getParam(name): value for name, value in overrides.items()}
            )
        )
    return replace(learner, **overrides)


def describe_learner(learner: Learner) -> dict[str, str]:
    """Return a learner's type and hyperparameters as strings for the run log."""
    return {"learner": type(learner).__name__} | {
        name: str(value) for name, value in get_learner_settings(learner).items()
    }


@dataclass(frozen=True)
class Scorer:
    """A fitted model with the ordered features that it was trained on."""

    model: Model
    features: list[str]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scorer written by ``save``."""
        metadata = read_document(spark, path, "scorer")
        return cls(
            _MODEL_KINDS[metadata["kind"]].load(spark, path), metadata["features"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and then its feature list, which marks the directory as complete."""
        self.model.save(spark, path)
        write_document(
            spark,
            {"kind": type(self.model).__name__, "features": self.features},
            path,
            "scorer",
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether the directory contains a fully written scorer."""
        return "scorer.json" in finished_folders(spark, path)

    def score(self, matrix: FeatureMatrix) -> DataFrame:
        """Align the matrix's features with the model's and return its rows with a ``score`` column."""
        return add_scores(matrix.select(self.features).rows, {"score": self.model})
