"""Wrappers for MLlib random forests and user-supplied MLlib classifiers."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskweave.learning.training_set import TrainingSet
from riskweave.operators.sampling import explode_copies

_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "labelCol": "tag",
    "weightCol": "copies",
    "probabilityCol": "_probability",
}


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib classifier."""

    fitted: Model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(PipelineModel.read().session(spark).load(f"{path}/mllib").stages[0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        PipelineModel([self.fitted]).write().session(spark).overwrite().save(
            f"{path}/mllib"
        )

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the positive-class probability predicted from ``features``."""
        predictions_df = self.fitted.transform(_with_feature_vector(df))
        return predictions_df.select(
            *df.columns, vector_to_array(col("_probability"))[1].alias(output_col)
        )

    def strengths(self, width: int) -> np.ndarray:
        """Return feature importances: impurity decrease for tree models, absolute coefficients for linear models."""
        for attribute in ("featureImportances", "coefficients"):
            if hasattr(self.fitted, attribute):
                return np.abs(getattr(self.fitted, attribute).toArray()[:width])
        raise ValueError(f"{type(self.fitted).__name__} does not rate its features")


@dataclass(frozen=True)
class MllibClassifier:
    """A learner that wraps any probabilistic ``pyspark.ml`` classifier, such as ``GBTClassifier``."""

    estimator: Estimator

    def fit(self, training_set: TrainingSet) -> MllibModel:
        """Fit to a set with both classes, repeating each row ``copies`` times if sample weights are unsupported."""
        params = {
            param: _COLUMN_PARAMS[param.name]
            for param in self.estimator.params
            if param.name in _COLUMN_PARAMS
        }
        df = training_set.rows
        if not hasattr(self.estimator, "setWeightCol"):
            df = explode_copies(df).withColumn("copies", lit(1))
        return MllibModel(self.estimator.fit(_with_feature_vector(df), params))


@dataclass(frozen=True)
class Forest:
    """A random forest learner."""

    trees: int = 30
    depth: int = 10
    bins: int = 64
    seed: int = 0

    def fit(self, training_set: TrainingSet) -> MllibModel:
        """Fit a model to a training set that contains both classes."""
        forest = RandomForestClassifier(
            numTrees=self.trees, maxDepth=self.depth, maxBins=self.bins, seed=self.seed
        )
        # Every pass evaluates all trees for each row, so scale the partition count with the number of trees.
        return MllibClassifier(forest).fit(
            training_set.spread(work_per_value=self.trees)
        )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_vector", array_to_vector(col("features")))
