"""Test corpus and helpers. All texts are synthetic, mostly random words."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweave.catalog import Job, get_reference_sql
from tests.support import assert_same_rows, physical_plan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = [
    "row",
    "document",
    "result",
    "spans",
    "label",
    "ticket",
    "node",
    "count",
    "_shard",
    "odd.name",
]

_FOLD_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text((seed, position), 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "12 34 !?"),
    (905, "Éa B   ÉA 😀\x00 \x85z\r\n"),
    (906, random_text("long", 30_000)),
    (907, "x" * 20_000),
    (908, "the same row twice over again"),
    (908, "the same row twice over again"),
    (908, "one id with another text"),
    (None, "a document without an id"),
    (None, None),
    (-(2**63), "word"),
]


def words_of(text: str | None, fold_case: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_FOLD_CASE if fold_case else {})
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(_arrow_table(rows, schema)).coalesce(3)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    extra_columns = {name: lit("own") for name in [*CLASHING_NAMES, *output_columns]}
    return df.withColumns(extra_columns | {"tags": create_map(lit("kind"), lit("own"))})


def assert_preserves_input_columns(rows: Sequence) -> None:
    assert all(row[name] == "own" for row in rows for name in CLASHING_NAMES) and rows[
        0
    ].tags == {"kind": "own"}


def write_corpus(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def assert_matches_sql(spark: SparkSession, job: Job, data_dir: str) -> None:
    connection = duckdb.connect()
    result_df = job(spark, data_dir)
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.execute(get_reference_sql(job))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


@contextmanager
def staying_in_the_jvm():
    """Fail if the physical plan of any Parquet write in the block uses Python execution or a cross join."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(writer._df)
        )
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", check_plan_and_write):
        yield


def _arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
