"""Parquet tables versioned by batch ID, so writes are atomic and idempotent.

Batch ``n`` is stored in the folder ``batch=n`` and is committed once Spark writes its ``_SUCCESS`` marker.
Readers therefore never see a partially written batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import LongType, StructField, StructType

from riskweave.operators.joins import lookup_join
from riskweave.sources import files

# A keyed table writes a full snapshot whenever the batch ID is a multiple of this interval.
SNAPSHOT_INTERVAL = 16


class AppendTable:
    """An append-only table consisting of the union of its committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self._finished: list[int] | None = None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order.

        The folder listing is cached on the first call. Later calls only recheck the end of the list, so
        file system calls per micro-batch stay constant however long a stream runs.
        """
        if self._finished is None:
            folders = files.finished_folders(self.spark, self.path)
            self._finished = sorted(
                int(name.removeprefix("batch="))
                for name in folders
                if name.startswith("batch=")
            )
        committed_ids = list(self._finished)
        while committed_ids and not self._is_finished(committed_ids[-1]):
            committed_ids.pop()
        while self._is_finished(
            next_id := committed_ids[-1] + 1 if committed_ids else 0
        ):
            committed_ids.append(next_id)
        self._finished = committed_ids
        return committed_ids

    def _is_finished(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.path}/batch={batch_id}/_SUCCESS")

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return a DataFrame that reads it."""
        batch_df = files.write_table(
            rows.select(*self.schema.names),
            self.path,
            f"batch={batch_id}",
            self.partition_by,
        )
        self._finished = sorted({*self.batches(), batch_id})
        return batch_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those preceding batch ``before``."""
        return self.scan(self.batches_before(before)).select(*self.schema.names)

    def batches_before(self, before: int | None) -> list[int]:
        """Return the committed batch IDs less than ``before``, or all of them if it is ``None``."""
        return [
            batch_id
            for batch_id in self.batches()
            if before is None or batch_id < before
        ]

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        )


class KeyedTable:
    """A merge-on-read table with one row per key; batches between snapshots store only changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.history = AppendTable(spark, path, schema)
        self.keys = list(keys)
        self.columns = self.history.schema.names

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return self.history.next_batch()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed. Raise if it was skipped, since later batches were built without it."""
        committed_ids = self.history.batches()
        if batch_id not in committed_ids and batch_id < max(committed_ids, default=-1):
            raise ValueError(
                f"batch {batch_id} comes after batch {max(committed_ids)} of {self.history.path}"
            )
        return batch_id in committed_ids

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows written by one batch: the changed rows, or all rows for a snapshot."""
        return self.history.scan([batch_id]).select(*self.columns)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to batches preceding ``before`` and keys in ``matching``.

        If ``matching`` has only a subset of the key columns, it must be materialized and unique on those columns.
        """
        batch_ids = self.history.batches_before(before)
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % SNAPSHOT_INTERVAL == 0),
            default=0,
        )
        ids_to_scan = [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        rows = self.history.scan(ids_to_scan)
        if matching is not None:
            join_keys = [key for key in self.keys if key in matching.columns]
            if join_keys == self.keys:
                rows = rows.join(
                    matching.select(join_keys).distinct(), join_keys, "left_semi"
                )
            else:
                rows = lookup_join(
                    rows, matching.select(join_keys), join_keys, "left_semi"
                )
        if len(ids_to_scan) > 1:
            recency_window = Window.partitionBy(*self.keys).orderBy(desc("batch"))
            rows = rows.withColumn("_age", row_number().over(recency_window)).where(
                "_age = 1"
            )
        return rows.select(*self.columns)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with the same key. ``rows`` must have one row per key."""
        rows = rows.select(*self.columns)
        if batch_id % SNAPSHOT_INTERVAL == 0:
            rows = rows.unionByName(
                self.read(before=batch_id).join(rows, self.keys, "left_anti")
            )
        self.history.write(batch_id, rows)

    def accumulate(
        self,
        batch_id: int,
        increments: DataFrame,
        custom_aggs: Mapping[str, Column] | None = None,
    ) -> None:
        """Merge ``increments`` into the table by key, summing each non-key column not overridden in ``custom_aggs``."""
        aggs = {
            name: F.sum(name) for name in self.columns if name not in self.keys
        } | dict(custom_aggs or {})
        combined_df = self.read(before=batch_id, matching=increments).unionByName(
            increments.select(*self.columns)
        )
        self.upsert(
            batch_id,
            combined_df.groupBy(*self.keys).agg(
                *[expr.alias(name) for name, expr in aggs.items()]
            ),
        )
