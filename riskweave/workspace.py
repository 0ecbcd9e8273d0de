"""Staging tables stored in the cluster's shared directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from riskweave.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_stage_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_disposable_stages: ContextVar[list[DataFrame] | None] = ContextVar(
    "disposable_stages", default=None
)


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and enable checkpointing in it.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode, the fallback is a
    temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="riskweave-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output path: ``out_dir`` if given, otherwise a new path under the shared directory."""
    return out_dir.rstrip("/") if out_dir else new_folder(spark, "output")


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, group_rows: int | None = None
) -> DataFrame:
    """Write ``rows`` to a Parquet staging table and read it back, using the ``reader`` session if given.

    This truncates the lineage, enables downstream column pruning, and provides accurate size statistics.
    ``group_rows`` caps the rows per row group, which limits how many a writer or reader holds in memory.
    """
    spark = reader or rows.sparkSession
    path = new_folder(spark, "stage")
    options = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    rows.write.options(**options).parquet(path)
    stage_df = spark.read.schema(rows.schema).parquet(path)
    _stage_paths[stage_df] = path
    return _track_stage(stage_df)


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate staging tables."""
    with disposable_stages():
        result_df = materialize(compute())
        _disposable_stages.get().remove(result_df)
    return _track_stage(result_df)


def discard_stages(*stages: DataFrame) -> None:
    """Delete ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for stage_df in stages:
        if stage_path := _stage_paths.pop(stage_df, None):
            file_system, path = files.resolve_path(stage_df.sparkSession, stage_path)
            file_system.delete(path, True)


@contextmanager
def disposable_stages() -> Iterator[None]:
    """Track the staging tables that ``materialize`` writes within the block and delete them on exit."""
    tracked_stages: list[DataFrame] = []
    token = _disposable_stages.set(tracked_stages)
    try:
        yield
    finally:
        _disposable_stages.reset(token)
        discard_stages(*tracked_stages)


def _track_stage(stage_df: DataFrame) -> DataFrame:
    if (tracked_stages := _disposable_stages.get()) is not None:
        tracked_stages.append(stage_df)
    return stage_df
