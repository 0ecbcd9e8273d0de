"""Materialized matrices for the three feature sets. Training matrices include each account's tag and folds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import ClassVar

from pyspark.sql import DataFrame

from riskweave.concurrency import run_concurrently
from riskweave.features.behaviour import BehaviourFeatures, ExtraFeature
from riskweave.features.counts import CountFeatures
from riskweave.features.matrix import FeatureMatrix
from riskweave.features.pairs import pair_blocks
from riskweave.operators.cleaning import Accounts
from riskweave.operators.folds import FOLDS, assign_folds
from riskweave.plans.logs import read_filtered_logs
from riskweave.presets import EXCLUDED_ACCOUNTS, EXTRA_FEATURES
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import LOG_TABLES


@dataclass
class BehaviourMatrices:
    """Behaviour feature matrices for the labelled accounts and the test account list."""

    tables: ClassVar = (*LOG_TABLES, "tag_train", "scoring_users")

    inputs: Inputs
    excluded: Accounts = EXCLUDED_ACCOUNTS
    extras: Sequence[ExtraFeature] = EXTRA_FEATURES

    def training(self, folds: int = FOLDS) -> FeatureMatrix:
        """Build the full feature matrix for the labelled accounts."""
        logs = read_filtered_logs(self.inputs, "train", self.excluded)
        return self._build(
            logs, assign_folds(self.inputs.labels(), folds), only=None
        ).stored()

    def scoring(self, names: Sequence[str]) -> FeatureMatrix:
        """Build the matrix for the test accounts, computing only the requested features."""
        logs = read_filtered_logs(self.inputs, "test", self.excluded)
        return (
            self._build(logs, self.inputs.accounts("test"), only=names)
            .select(names)
            .stored()
        )

    def _build(
        self,
        logs: Mapping[str, DataFrame],
        accounts: DataFrame,
        only: Sequence[str] | None,
    ) -> FeatureMatrix:
        return BehaviourFeatures(self.extras, only).matrix(logs, accounts)


class PairMatrices(BehaviourMatrices):
    """Behaviour feature matrices with the features of every attribute pair appended."""

    def _build(
        self,
        logs: Mapping[str, DataFrame],
        accounts: DataFrame,
        only: Sequence[str] | None,
    ) -> FeatureMatrix:
        build_behaviour_matrix = super()._build
        matrix, blocks = run_concurrently(
            self.inputs.spark,
            lambda: build_behaviour_matrix(logs, accounts, only),
            lambda: pair_blocks(logs, only),
        )
        return reduce(FeatureMatrix.extended, blocks, matrix)


@dataclass
class CountMatrices:
    """Count feature matrices, fitted on the training logs, for labelled accounts and all accounts in the test logs.

    Counts are computed independently per account, so outliers do not affect other accounts and none are excluded.
    """

    tables: ClassVar = (*LOG_TABLES, "tag_train")

    inputs: Inputs

    @cached_property
    def features(self) -> CountFeatures:
        """The count features fitted on the training logs."""
        return CountFeatures.fit(self._training_usage)

    def training(self, folds: int = FOLDS) -> FeatureMatrix:
        """Build the full feature matrix for the labelled accounts."""
        labels = self.inputs.labels()
        matrix = self.features.matrix(self.features.cells(self._training_usage, labels))
        # Force a sort-merge join: Spark could otherwise broadcast the whole matrix based on its cells' compressed size.
        return matrix.for_accounts(assign_folds(labels, folds).hint("merge")).stored()

    def scoring(self, names: Sequence[str]) -> FeatureMatrix:
        """Build the requested features for every account in the test logs, skipping unused attributes."""
        usage = CountFeatures.usage(
            self.inputs.logs("test"), only=self.features.sources(names)
        )
        return self.features.matrix(self.features.cells(usage)).select(names).stored()

    @cached_property
    def _training_usage(self) -> DataFrame:
        return CountFeatures.usage(self.inputs.logs("train"))


Matrices = BehaviourMatrices | CountMatrices
