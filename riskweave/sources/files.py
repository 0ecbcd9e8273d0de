"""Path utilities and unversioned table I/O for any Hadoop-compatible file system."""

import json
import re
from collections.abc import Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the size in bytes and the modification time of a file or folder."""
    file_system, hadoop_path = resolve_path(spark, path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    return size, file_system.getFileStatus(hadoop_path).getModificationTime()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that contain a ``_SUCCESS`` marker."""
    file_system, pattern = resolve_path(spark, f"{escape_glob(parent)}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    ]


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole table and writes ``_SUCCESS``, regardless of session defaults."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite the Parquet table ``name`` in ``folder`` and return a DataFrame that reads it.

    Rebalancing reduces the number of files per partition while still splitting skewed partitions across tasks.
    """
    path = f"{folder}/{name}"
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    overwrite_writer(output_df).partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_document(spark: SparkSession, content: Any, folder: str, name: str) -> None:
    """Create or overwrite a small JSON document, such as settings or a feature list."""
    json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(content)))
    overwrite_writer(json_df).text(f"{folder}/{name}.json")


def read_document(spark: SparkSession, folder: str, name: str) -> Any:
    """Read a JSON document written by ``write_document``."""
    return json.loads(spark.read.text(f"{folder}/{name}.json").first().value)
