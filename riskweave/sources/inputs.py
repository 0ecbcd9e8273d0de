"""Reading and validation of a job's input folder, which holds one Parquet or CSV source per declared table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from riskweave.concurrency import parallel_map
from riskweave.functions.csv_fields import normalize_nulls
from riskweave.sources import files
from riskweave.sources.schemas import ACCOUNT_LISTS, LOG_NAMES, SPLITS, TABLE_SCHEMAS
from riskweave.workspace import materialize

MAX_BYTES_PER_BATCH = 256 * 1024**3


class InputError(ValueError):
    """Raised when an input is missing or fails validation."""


@dataclass(frozen=True)
class Inputs:
    """Reads table ``name`` from ``<folder>/<name>.parquet``, falling back to ``<folder>/<name>.csv``.

    Either path may be a single file or a folder. ``file_names`` overrides the file name for individual tables.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str, file_paths: Sequence[str] = ()) -> DataFrame:
        """Read a table with its declared schema, optionally restricted to the files in ``file_paths``."""
        path, reader = self._path(name), self.spark.read
        if file_paths and files.is_folder(self.spark, path):
            reader = reader.option("basePath", path)
        paths = [files.escape_glob(file_path) for file_path in file_paths] or [path]
        if not path.endswith(".csv"):
            return (
                reader.schema(TABLE_SCHEMAS[name])
                .parquet(*paths)
                .select(*TABLE_SCHEMAS[name].names)
            )
        return _read_csv_as_strings(reader, name, paths).select(
            *[_strict_cast(column) for column in TABLE_SCHEMAS[name]]
        )

    def columnar_table(self, name: str) -> DataFrame:
        """Read a table for repeated scans, materializing CSV input so it is parsed only once."""
        df = self.table(name)
        return materialize(df) if self._path(name).endswith(".csv") else df

    def files(self, name: str) -> DataFrame:
        """Return ``path, size, changed`` for each file of a table without reading its contents."""
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._path(name))
        )
        return listing.selectExpr(
            "path", "length AS size", "unix_millis(modificationTime) AS changed"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a stream; new files are picked up in later micro-batches."""
        path = self._path(name)
        if path.endswith(".csv"):
            raise InputError(f"{name}: a streamed table must be Parquet")
        if not files.is_folder(self.spark, path):
            # The streaming file source rejects a single-file path but accepts a glob that matches it.
            parent, _, file_name = files.escape_glob(path).rpartition("/")
            path = f"{parent}/{{{file_name}}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
        )
        # Include late-arriving files; by default Spark ignores files over a week older than the newest.
        return (
            reader.option("maxFileAge", "36500d")
            .parquet(path)
            .select(*TABLE_SCHEMAS[name].names)
        )

    def logs(self, split: str) -> dict[str, DataFrame]:
        """Return the raw logs of one split, keyed by log name."""
        return {log_name: self.table(f"{log_name}_{split}") for log_name in LOG_NAMES}

    def all_logs(self) -> dict[str, DataFrame]:
        """Return the raw logs of both splits, keyed by table name."""
        return {
            f"{log_name}_{split}": log
            for split in SPLITS
            for log_name, log in self.logs(split).items()
        }

    def labels(self) -> DataFrame:
        """Return the training labels as ``uid, tag``."""
        return self.table("tag_train")

    def accounts(self, split: str) -> DataFrame:
        """Return the ``uid`` column of a split's account list."""
        return self.table(ACCOUNT_LISTS[split]).select("uid")

    def validate(self, names: Iterable[str]) -> None:
        """Raise ``InputError`` for a missing column, a type mismatch, or an invalid account list.

        Account lists must have unique, non-null uids and, where labelled, tags of 0 or 1.
        """

        def validate_table(name: str) -> None:
            self._check_columns(name)
            if name in ACCOUNT_LISTS.values():
                _check_account_list(name, self.table(name))

        parallel_map(self.spark, validate_table, names)

    def signature(self, names: Iterable[str]) -> list[tuple[str, int, int]]:
        """Return each table's path, size and modification time, used to detect input changes between runs."""
        return [
            (path, *files.get_size_and_mtime(self.spark, path))
            for path in map(self._path, names)
        ]

    def _path(self, name: str) -> str:
        candidates = (
            [self.file_names[name]]
            if name in self.file_names
            else [f"{name}.parquet", f"{name}.csv"]
        )
        for candidate in candidates:
            if files.exists(self.spark, f"{self.folder}/{candidate}"):
                return f"{self.folder}/{candidate}"
        raise InputError(f"{self.folder} holds no {' or '.join(candidates)}")

    def _check_columns(self, name: str) -> None:
        path = self._path(name)
        if path.endswith(".csv"):
            _check_casts(name, _read_csv_as_strings(self.spark.read, name, [path]))
            return
        df = self.spark.read.parquet(path)
        _require_columns(name, df.columns)
        actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
        for column in TABLE_SCHEMAS[name]:
            if actual_types[column.name] != (
                expected_type := column.dataType.simpleString()
            ):
                raise InputError(
                    f"{name}: column {column.name} is {actual_types[column.name]}, not {expected_type}"
                )


def _require_columns(name: str, actual_columns: Iterable[str]) -> None:
    lowercase_columns = {column.lower() for column in actual_columns}
    if missing := [
        column
        for column in TABLE_SCHEMAS[name].names
        if column not in lowercase_columns
    ]:
        raise InputError(f"{name}: missing column {', '.join(missing)}")


def _read_csv_as_strings(
    reader: DataFrameReader, name: str, paths: list[str]
) -> DataFrame:
    raw_df = reader.csv(
        paths, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    _require_columns(name, raw_df.columns)
    return raw_df


def _try_cast(column: StructField) -> tuple[Column, Column]:
    """Return a CSV column cast to its declared type, and a column holding the strings that failed to cast."""
    text = normalize_nulls(col(column.name))
    if isinstance(column.dataType, IntegralType):
        # Tools without nullable integers export 102 as 102.0.
        text = regexp_replace(text, r"\.0*\z", "")
    value = text.try_cast(column.dataType)
    return value, when(value.isNull(), text)


def _strict_cast(column: StructField) -> Column:
    """Cast a CSV column to its declared type, failing the job on an invalid value."""
    value, invalid_value = _try_cast(column)
    error_message = concat(
        lit(f"column {column.name} is not {column.dataType.simpleString()}: "),
        invalid_value,
    )
    return (
        when(invalid_value.isNotNull(), raise_error(error_message))
        .otherwise(value)
        .alias(column.name)
    )


def _check_casts(name: str, text: DataFrame) -> None:
    invalid_counts = text.agg(
        *[count(_try_cast(column)[1]) for column in TABLE_SCHEMAS[name]]
    ).first()
    errors = [
        f"column {column.name} is not {column.dataType.simpleString()} in {n_rows} rows"
        for column, n_rows in zip(TABLE_SCHEMAS[name], invalid_counts, strict=True)
        if n_rows
    ]
    if errors:
        raise InputError(f"{name}: {'; '.join(errors)}")


def _check_account_list(name: str, accounts: DataFrame) -> None:
    is_valid_tag = col("tag").isin(0, 1) if "tag" in accounts.columns else lit(True)
    uid_counts = accounts.groupBy("uid").agg(
        count("*").alias("n_rows"), count_if(is_valid_tag).alias("n_valid")
    )
    invalid_row = uid_counts.where(
        "uid IS NULL OR n_rows > 1 OR n_valid < n_rows"
    ).first()
    if invalid_row is None:
        return
    if invalid_row.uid is None:
        raise InputError(f"{name}: a row has no uid")
    if invalid_row.n_rows > 1:
        raise InputError(f"{name}: uid {invalid_row.uid} is repeated")
    raise InputError(f"{name}: uid {invalid_row.uid} has a tag other than 0 or 1")
