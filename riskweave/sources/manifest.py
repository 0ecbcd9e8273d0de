"""File manifest for incremental ingestion, tracking which input files belong to each delivery."""

from pyspark.sql import DataFrame

from riskweave.sources.inputs import Inputs
from riskweave.sources.versioned import AppendTable


class Manifest:
    """Tracks a table's deliveries, numbered from 0. A file is redelivered if its size or modification time changes.

    Each delivery is recorded before it is processed, so an interrupted job resumes with the same files.
    """

    def __init__(self, inputs: Inputs, table: str, folder: str):
        self.inputs, self.table = inputs, table
        self.deliveries = AppendTable(
            inputs.spark, folder, "path string, size bigint, changed bigint"
        )

    def record_new_files(self) -> int:
        """Record any new or modified files as a delivery and return the latest delivery ID."""
        delivery_id = self.deliveries.next_batch()
        new_files = self.inputs.files(self.table).subtract(self.deliveries.read())
        if delivery_id and new_files.isEmpty():
            return delivery_id - 1
        self.deliveries.write(delivery_id, new_files)
        return delivery_id

    def rows(self, delivery_id: int) -> DataFrame:
        """Read only the files in the given delivery, skipping any that no longer exist."""
        existing_files = self.deliveries.scan([delivery_id]).join(
            self.inputs.files(self.table), "path", "left_semi"
        )
        paths = [row.path for row in existing_files.collect()]
        return (
            self.inputs.table(self.table, paths)
            if paths
            else self.inputs.table(self.table).limit(0)
        )
