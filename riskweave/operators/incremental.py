"""Incrementally maintained tables, updated from new batches without a full recompute.

Each store writes its main table last and computes batch ``n`` only against state from earlier batches.
This makes updates idempotent: a partially written batch is rewritten on retry, and a committed one is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from riskweave.operators.cleaning import UNLABELLED
from riskweave.operators.joins import lookup_join
from riskweave.operators.reshape import melt
from riskweave.operators.sharing import VALUE_KEY
from riskweave.operators.usage import value_usage
from riskweave.sources.versioned import AppendTable, KeyedTable
from riskweave.workspace import disposable_stages, materialize

_USAGE_KEY = ["uid", *VALUE_KEY]
_USAGE_SCHEMA = "uid bigint, attribute string, value string"


class ValueStatsStore:
    """Account and event counts per attribute value, with the first and last batch the value appeared in."""

    def __init__(self, spark: SparkSession, base_path: str, attributes: Sequence[str]):
        self.attributes = attributes
        self.uses = AppendTable(spark, f"{base_path}/value_uses", _USAGE_SCHEMA)
        self.stats = KeyedTable(
            spark,
            f"{base_path}/value_stats",
            "attribute string, value string, nunique_uid bigint, count_uid bigint, first_batch int, last_batch int",
            VALUE_KEY,
        )

    def merge(self, batch_id: int, events: DataFrame) -> None:
        """Merge a batch of cleaned events, skipping it if already committed."""
        if self.stats.has_batch(batch_id):
            return
        with disposable_stages():
            existing_usage = self.uses.read(before=batch_id).withColumn(
                "known", lit(True)
            )
            usage = materialize(
                value_usage(events, self.attributes).join(
                    existing_usage, _USAGE_KEY, "left"
                )
            )
            self.uses.write(batch_id, usage.where(col("known").isNull()))
            increments = usage.groupBy(*VALUE_KEY).agg(
                count_if(col("known").isNull()).alias("nunique_uid"),
                F.sum("n_events").alias("count_uid"),
                lit(batch_id).alias("first_batch"),
                lit(batch_id).alias("last_batch"),
            )
            self.stats.accumulate(
                batch_id,
                increments,
                {
                    "first_batch": F.min("first_batch"),
                    "last_batch": F.max("last_batch"),
                },
            )


class SharingStore:
    """Distinct value count and maximum number of accounts sharing a value, per account and attribute."""

    def __init__(self, spark: SparkSession, base_path: str, attributes: Sequence[str]):
        self.attributes = attributes
        self.uses = AppendTable(spark, f"{base_path}/sharing_uses", _USAGE_SCHEMA)
        self.values = KeyedTable(
            spark,
            f"{base_path}/sharing_values",
            "attribute string, value string, nunique_uid bigint",
            VALUE_KEY,
        )
        self.features = KeyedTable(
            spark,
            f"{base_path}/sharing_features",
            "uid bigint, attribute string, nunique bigint, nunique_uid_max bigint",
            ["uid", "attribute"],
        )

    def refresh(self, batch_id: int, events: DataFrame) -> None:
        """Upsert features for the accounts a batch affects, directly or through a shared value."""
        if self.features.has_batch(batch_id):
            return
        with disposable_stages():
            old_usage = self.uses.read(before=batch_id)
            batch_usage = melt(events, self.attributes, keep=["uid"]).distinct()
            new_usage = self.uses.write(
                batch_id, batch_usage.join(old_usage, _USAGE_KEY, "left_anti")
            )
            self.values.accumulate(
                batch_id,
                new_usage.groupBy(*VALUE_KEY).agg(count("*").alias("nunique_uid")),
            )

            all_usage = old_usage.withColumn("added", lit(0)).unionByName(
                new_usage.withColumn("added", lit(1))
            )
            affected = materialize(
                lookup_join(
                    all_usage, self.values.written_in(batch_id), VALUE_KEY, "inner"
                )
                .groupBy(*self.features.keys)
                .agg(
                    F.sum("added").alias("added"), F.max("nunique_uid").alias("widest")
                )
            )
            # Counts never decrease, so the stored maximum already covers values this batch did not update.
            joined = affected.join(
                self.features.read(before=batch_id, matching=affected),
                self.features.keys,
                "left",
            )
            changed = joined.where("added > 0 OR widest > nunique_uid_max").withColumns(
                {
                    "nunique": coalesce("nunique", lit(0)) + col("added"),
                    "nunique_uid_max": greatest("nunique_uid_max", "widest"),
                }
            )
            self.features.upsert(batch_id, changed)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a committed batch, with their old and new counts."""
        keys = self.features.keys
        new = self.features.written_in(batch_id).toDF(
            *keys, "new_nunique", "new_nunique_uid_max"
        )
        old = self.features.read(before=batch_id).toDF(
            *keys, "old_nunique", "old_nunique_uid_max"
        )
        action = (
            when(col("old_nunique").isNull(), "insert")
            .otherwise("update")
            .alias("action")
        )
        return (
            new.join(old, keys, "left")
            .where(
                "NOT (old_nunique <=> new_nunique AND old_nunique_uid_max <=> new_nunique_uid_max)"
            )
            .select(
                *keys,
                action,
                "old_nunique",
                "new_nunique",
                "old_nunique_uid_max",
                "new_nunique_uid_max",
            )
        )


class LabelStore:
    """Label table with corrections applied; each account takes its valid change with the highest ``change_id``."""

    def __init__(self, spark: SparkSession, base_path: str):
        change_schema = "change_id bigint, uid bigint, tag int"
        self.applied = AppendTable(spark, f"{base_path}/label_changes", change_schema)
        self.quarantine = AppendTable(
            spark, f"{base_path}/label_quarantine", change_schema
        )
        self.labels = KeyedTable(
            spark,
            f"{base_path}/labels",
            "uid bigint, tag int, previous_tag int, change_id bigint, n_changes bigint",
            ["uid"],
        )

    def initialise(self, labels: DataFrame) -> None:
        """Write the original labels as batch 0, unless the store is already initialised."""
        if not self.labels.has_batch(0):
            default_exprs = [
                "tag AS previous_tag",
                "CAST(NULL AS BIGINT) AS change_id",
                "0L AS n_changes",
            ]
            self.labels.upsert(0, labels.selectExpr("uid", "tag", *default_exprs))

    def apply(self, changes: DataFrame) -> None:
        """Merge new label changes, quarantining those whose tag is not 0, 1 or unlabelled."""
        batch_id = self.labels.next_batch()
        is_valid = coalesce(col("tag").isin(0, 1, UNLABELLED), lit(False))

        def filter_new_changes(df: DataFrame, table: AppendTable) -> DataFrame:
            return df.distinct().join(
                table.read(before=batch_id), "change_id", "left_anti"
            )

        self.quarantine.write(
            batch_id, filter_new_changes(changes.where(~is_valid), self.quarantine)
        )
        new_changes = self.applied.write(
            batch_id, filter_new_changes(changes.where(is_valid), self.applied)
        )
        # Original labels have a null change_id, which sorts first in a struct, so any change overrides them.
        latest_tag = F.max(struct("change_id", "tag"))["tag"]
        self.labels.accumulate(
            batch_id,
            new_changes.selectExpr(
                "*", "CAST(NULL AS INT) AS previous_tag", "1L AS n_changes"
            ),
            {
                "tag": latest_tag,
                "previous_tag": F.max("previous_tag"),
                "change_id": F.max("change_id"),
            },
        )
