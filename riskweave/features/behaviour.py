"""Per-account behaviour features: distinct value counts, value sharing across accounts, and burstiness.

An account with no events in a log gets ``MISSING`` for all of that log's features. If an attribute is null
in all of an account's events, its distinct count is 0 and its sharing features are ``MISSING``.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col

from riskweave.concurrency import parallel_map
from riskweave.features.matrix import FeatureMatrix, disambiguate_feature_names
from riskweave.functions.clock import PART_POSITIONS
from riskweave.functions.literals import array_literal
from riskweave.operators import usage as aggregates
from riskweave.operators.sharing import VALUE_STATISTICS, sharing_features
from riskweave.operators.usage import (
    ANY_EVENT,
    BURST_ATTRIBUTES,
    SUMMARIES,
    distinct_event_usage,
)
from riskweave.sources.schemas import LOG_NAMES, attributes
from riskweave.workspace import materialize

SHARING_COLUMNS = [
    f"{statistic}_{summary}" for statistic in VALUE_STATISTICS for summary in SUMMARIES
]
_BURST_COLUMNS = [
    f"{unit}_frequency_{summary}" for unit in ("day", "hour") for summary in SUMMARIES
]


@dataclass(frozen=True)
class ExtraFeature:
    """A flag for whether an account ever had ``value``, or the mean of a numeric attribute if ``value`` is None."""

    log_name: str
    attribute: str
    value: int | float | str | None = None

    def __post_init__(self) -> None:
        if self.log_name not in LOG_NAMES or self.attribute not in attributes(
            self.log_name, *PART_POSITIONS
        ):
            raise ValueError(f"there is no attribute {self.log_name}.{self.attribute}")

    def __str__(self) -> str:
        return f"{self.log_name}.{self.attribute}" + (
            "" if self.value is None else f"={self.value}"
        )

    @property
    def name(self) -> str:
        """The feature's column name."""
        return (
            f"{self.attribute}_mean"
            if self.value is None
            else f"{self.attribute}_has_{self.value}"
        )

    def aggregate(self) -> Column:
        """Return the aggregate expression that computes this feature from an account's usage rows."""
        if self.value is None:
            return aggregates.mean_value(self.attribute)
        return aggregates.has_value(self.attribute, self.value)


class BehaviourFeatures:
    """Behaviour feature builder for both logs. If ``only`` lists features, attributes they don't need are skipped."""

    def __init__(
        self, extras: Collection[ExtraFeature] = (), only: Collection[str] | None = None
    ):
        self.extras = {
            log_name: [extra for extra in extras if extra.log_name == log_name]
            for log_name in LOG_NAMES
        }
        self.attributes = {
            log_name: attributes(log_name, "hour") for log_name in LOG_NAMES
        }
        base_names = {log_name: self._own_names(log_name) for log_name in LOG_NAMES}
        self._final_names = {
            log_name: dict(zip(base_names[log_name], final_names, strict=True))
            for log_name, final_names in disambiguate_feature_names(base_names).items()
        }
        if only is not None:
            self.attributes = {
                log_name: self._needed(log_name, set(only)) for log_name in LOG_NAMES
            }

    @property
    def names(self) -> list[str]:
        """Feature names in matrix order: operation features, transaction features, then extras."""
        standard = [
            (log, name)
            for log in LOG_NAMES
            for name in _standard_feature_names(self.attributes[log])
        ]
        extra = [(log, extra.name) for log in LOG_NAMES for extra in self.extras[log]]
        return [self.name_of(log, name) for log, name in standard + extra]

    def name_of(self, log_name: str, base_name: str) -> str:
        """Return the disambiguated name of a log's feature in the matrix."""
        return self._final_names[log_name][base_name]

    def usage(self, log_name: str, events: DataFrame) -> DataFrame:
        """Build a log's usage table for the required attributes. Exact duplicate events are counted once."""
        required = [
            *self.attributes[log_name],
            *[extra.attribute for extra in self.extras[log_name]],
        ]
        return distinct_event_usage(
            events, list(dict.fromkeys([*required, *BURST_ATTRIBUTES, ANY_EVENT]))
        )

    def matrix(
        self, logs: Mapping[str, DataFrame], accounts: DataFrame
    ) -> FeatureMatrix:
        """Build the feature matrix for ``accounts`` from the logs of one split.

        Sharing statistics cover every account in the log, including those not in ``accounts``.
        """

        def build_blocks(log_name: str) -> list[FeatureMatrix]:
            usage = materialize(self.usage(log_name, logs[log_name]))
            summaries = sharing_features(
                usage.where(col("attribute").isin(self.attributes[log_name]))
            )
            return [
                self.activity_block(log_name, usage),
                self.sharing_block(log_name, summaries),
            ]

        return self.assemble(
            list(
                chain(
                    *parallel_map(
                        accounts.sparkSession, build_blocks, LOG_NAMES
                    ).values()
                )
            ),
            accounts,
        )

    def assemble(
        self, blocks: Sequence[FeatureMatrix], accounts: DataFrame
    ) -> FeatureMatrix:
        """Join each log's two blocks into one matrix. Blocks are already grouped by account, avoiding a reshuffle."""
        return reduce(
            FeatureMatrix.extended, blocks[1:], blocks[0].for_accounts(accounts)
        ).select(self.names)

    def activity_block(self, log_name: str, usage: DataFrame) -> FeatureMatrix:
        """Build the features that depend only on an account's own events."""
        activity_df = usage.groupBy("uid").agg(
            *map(aggregates.distinct_count, self.attributes[log_name]),
            *aggregates.burst_frequencies(),
            *[extra.aggregate() for extra in self.extras[log_name]],
        )
        names = [self.name_of(log_name, name) for name in activity_df.columns[1:]]
        return FeatureMatrix.from_columns(activity_df.toDF("uid", *names), names)

    def sharing_block(self, log_name: str, summaries: DataFrame) -> FeatureMatrix:
        """Build the features that also depend on other accounts' events, from the log's ``sharing_features``."""
        attrs = self.attributes[log_name]
        position = (
            array_position(array_literal(attrs, "string"), col("attribute")) - 1
        ) * len(SHARING_COLUMNS)
        names = [
            self.name_of(log_name, f"{attribute}_{column}")
            for attribute in attrs
            for column in SHARING_COLUMNS
        ]
        return FeatureMatrix.from_cells(summaries, position, SHARING_COLUMNS, names)

    def _own_names(self, log_name: str) -> list[str]:
        return _standard_feature_names(self.attributes[log_name]) + [
            extra.name for extra in self.extras[log_name]
        ]

    def _needed(self, log_name: str, requested: set[str]) -> list[str]:
        final_names = self._final_names[log_name]
        return [
            attribute
            for attribute in self.attributes[log_name]
            if any(
                final_names[f"{attribute}_{column}"] in requested
                for column in ["nunique", *SHARING_COLUMNS]
            )
        ]


def _standard_feature_names(log_attributes: list[str]) -> list[str]:
    distinct_count_names = [f"{attribute}_nunique" for attribute in log_attributes]
    sharing_names = [
        f"{attribute}_{statistic}_{summary}"
        for statistic in VALUE_STATISTICS
        for attribute in log_attributes
        for summary in SUMMARIES
    ]
    return distinct_count_names + sharing_names + _BURST_COLUMNS
