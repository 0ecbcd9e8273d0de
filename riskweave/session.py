"""SparkSession setup and recommended configuration.

Results never depend on these settings, so the jobs can run on any session.
"""

import re
import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Boosting checkpoints its margins repeatedly and only needs the latest checkpoint.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site per expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A scoring job compiles far more classes than the default cache size of 100; most recur across logs and folds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming deduplication keeps state for every distinct event, which outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep Arrow batches small because each Python worker holds several copies in memory.
FEATURE_BATCH_BYTES = 2**22

TASK_INPUT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Compressed codes and counts expand to tens of times their size during aggregation or sorting.
TASK_INPUT_BYTES = 2**24

_settings_lock = threading.Lock()


def build_session(
    app_name: str = "riskweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the recommended defaults."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_size_setting(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``10MB``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def limit_feature_batches(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, regardless of row width. A lower limit is preserved."""
    _cap_size_setting(spark, BATCH_SETTING, FEATURE_BATCH_BYTES)


def limit_task_input(spark: SparkSession, min_partitions: int) -> None:
    """Cap the input size per task and use at least ``min_partitions`` initial shuffle partitions.

    AQE still coalesces small partitions. Settings that already produce smaller tasks are preserved.
    """
    with _settings_lock:
        for key in TASK_INPUT_SETTINGS:
            _cap_size_setting(spark, key, TASK_INPUT_BYTES)
        if min_partitions > get_shuffle_partitions(spark):
            spark.conf.set(INITIAL_PARTITIONS_SETTING, min_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _cap_size_setting(spark: SparkSession, key: str, max_bytes: int) -> None:
    if get_size_setting(spark, key) > max_bytes:
        spark.conf.set(key, max_bytes)
