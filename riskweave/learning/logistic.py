"""Logistic regression on unscaled features, using Newton's method for L2 regularisation and MLlib for L1."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, exp, lit, zip_with

from riskweave.functions.literals import array_literal
from riskweave.learning.newton import Objective, compute_newton_iterates
from riskweave.learning.training_set import TrainingSet
from riskweave.operators.folds import balanced_weight
from riskweave.sources.files import read_document, write_document


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with one weight per feature and an intercept."""

    weights: list[float]
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(**read_document(spark, path, "weights"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        write_document(spark, asdict(self), path, "weights")

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the positive-class probability predicted from ``features``."""
        terms = zip_with(
            "features",
            array_literal(self.weights, "double"),
            lambda value, weight: value * weight,
        )
        log_odds = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        return df.withColumn(output_col, 1 / (1 + exp(-log_odds)))

    def strengths(self, width: int) -> np.ndarray:
        """Return the absolute weights as feature importances."""
        return np.abs(self.weights[:width])


@dataclass(frozen=True)
class Logistic:
    """Minimises ``penalty + c * sum of weighted log losses``; the intercept is not penalised."""

    c: float = 1.0
    penalty: str = "l2"
    class_weight: str = "none"
    iterations: int = 100
    tolerance: float = 1e-10

    def __post_init__(self) -> None:
        if (
            self.penalty not in ("l1", "l2")
            or self.class_weight not in ("none", "balanced")
            or self.c <= 0
        ):
            raise ValueError(
                "penalty must be l1 or l2, class_weight none or balanced, and c positive"
            )

    def objective(self, training_set: TrainingSet) -> Objective:
        """Build the L2 objective for a training set that contains both classes."""
        sizes = training_set.class_sizes
        weights = [
            (
                sum(sizes.values()) / (2 * sizes[tag])
                if self.class_weight == "balanced"
                else 1
            )
            for tag in (0, 1)
        ]
        return Objective(
            (self.c * weights[0], self.c * weights[1]), self.iterations, self.tolerance
        )

    def fit(self, training_set: TrainingSet) -> LinearModel:
        """Fit a model to a training set that contains both classes."""
        return (
            fit_ridge({0: training_set}, [self])[0, self]
            if self.penalty == "l2"
            else self._fit_lasso(training_set)
        )

    def _fit_lasso(self, training_set: TrainingSet) -> LinearModel:
        estimator = LogisticRegression(
            labelCol="tag",
            weightCol="weight",
            family="binomial",
            # MLlib averages the loss, and balanced weights keep the total weight unchanged.
            regParam=1 / (self.c * sum(training_set.class_sizes.values())),
            elasticNetParam=1.0,
            standardization=False,
            maxIter=self.iterations,
            tol=self.tolerance,
        )
        weight = col("copies") * (
            balanced_weight(training_set.class_sizes)
            if self.class_weight == "balanced"
            else 1.0
        )
        vectors = array_to_vector(col("features")).alias("features")
        fitted = estimator.fit(
            training_set.rows.select("tag", vectors, weight.alias("weight"))
        )
        return LinearModel(fitted.coefficients.toArray().tolist(), fitted.intercept)


def fit_ridge(
    sets: Mapping[int, TrainingSet], learners: Sequence[Logistic]
) -> dict[tuple[int, Logistic], LinearModel]:
    """Fit L2 learners to training sets that contain both classes, sharing passes over the data.

    Learners that differ only in ``iterations`` reuse the iterates of the one with the highest iteration limit.
    """
    longest_by_config = {
        replace(learner, iterations=1): learner
        for learner in sorted(learners, key=lambda x: x.iterations)
    }
    model_ids = {config: model_id for model_id, config in enumerate(longest_by_config)}
    iterates_by_fit = compute_newton_iterates(
        sets,
        {
            (set_id, model_ids[config]): longest_by_config[config].objective(
                sets[set_id]
            )
            for set_id in sets
            for config in longest_by_config
        },
    )

    def build_model(set_id: int, learner: Logistic) -> LinearModel:
        iterates = iterates_by_fit[set_id, model_ids[replace(learner, iterations=1)]]
        *weights, intercept = iterates[: learner.iterations + 1][-1].tolist()
        return LinearModel(weights, intercept)

    return {
        (set_id, learner): build_model(set_id, learner)
        for set_id in sets
        for learner in learners
    }
