"""Helpers for writing input directories and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskweave.catalog import Job, get_reference_sql
from riskweave.operators import joins, partitioning
from riskweave.sources.schemas import TABLE_SCHEMAS
from riskweave.sources.versioned import AppendTable


def add_rows(data_dir: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a Parquet table as a new part file, filling missing columns with nulls."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table])
    )
    pq.write_table(arrow_table, path / f"part-{len(list(path.iterdir()))}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``data_dir``, leaving unspecified tables empty."""
    for name in TABLE_SCHEMAS:
        add_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables and return its column names and rows."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    result = connection.execute(query)
    return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    columns, rows = run_sql(data_dir, get_reference_sql(job))
    assert result.columns == columns, f"{result.columns} != {columns}"
    assert_same_rows(result, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, tolerating floating-point differences due to summation order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sort_key(row: Sequence) -> list:
    return [
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def large_input_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-input plans on small inputs: skew handling, no auto-broadcast joins and no partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        spark_settings(spark, settings),
        mock.patch.object(joins, "ROWS_PER_SHARD", 20),
        mock.patch.object(partitioning, "HEAVY_ACCOUNT_EVENTS", 50),
    ):
        yield


def run_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[Job], object]
) -> dict[Job, Future]:
    """Concurrently run the ``job`` of every selected test that uses the calling fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in dict.fromkeys(item.callspec.params["job"] for item in tests)
        }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table: str, batch: int, finished: bool = False) -> Iterator[None]:
    """Simulate a crash while writing ``batch`` to ``table``, or just after the commit if ``finished`` is true."""
    original_write = AppendTable.write

    def write_and_crash(self: AppendTable, batch_id: int, df: DataFrame) -> DataFrame:
        written_df = original_write(self, batch_id, df)
        if self.path.endswith(f"/{table}") and batch_id == batch:
            if not finished:
                Path(self.path, f"batch={batch}", "_SUCCESS").unlink()
            raise SimulatedCrash("stopped by the test")
        return written_df

    with mock.patch.object(AppendTable, "write", write_and_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def write_csv_inputs(
    data_dir: str, output_dir: Path, file_names: Mapping[str, str]
) -> str:
    """Export tables to CSV using pandas, with capitalised key headers and reversed column order."""
    for table, file_name in file_names.items():
        pdf = (
            pq.read_table(f"{data_dir}/{table}.parquet")
            .to_pandas()
            .rename(columns={"uid": "UID", "tag": "Tag"})
        )
        pdf[pdf.columns[::-1]].to_csv(output_dir / file_name, index=False, na_rep="NA")
    return str(output_dir)
