"""Test that per-task memory usage stays bounded regardless of a matrix's row or feature count."""

from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from riskweave.features.matrix import FeatureMatrix
from riskweave.learning.passes import build_row_chunks
from riskweave.learning.training_set import TrainingSet
from tests.support import spark_settings

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def wide(spark):
    columns = [
        "id AS uid",
        "int(id % 2) AS tag",
        "array_repeat(double(id), 3000) AS features",
    ]
    df = spark.range(1500, numPartitions=1).selectExpr(*columns)
    return FeatureMatrix(df, [f"f{index}" for index in range(3000)]).stored()


def test_wide_matrix_is_stored_in_bounded_row_groups(wide):
    (metadata,) = [
        pq.read_metadata(urlparse(path).path) for path in wide.rows.inputFiles()
    ]
    row_counts = [
        metadata.row_group(index).num_rows for index in range(metadata.num_row_groups)
    ]
    assert sum(row_counts) == 1500 and max(row_counts) * 3000 <= 2**21


@pytest.mark.parametrize(("setting", "most"), [("64MB", 2**22), ("1m", 2**20)])
def test_row_chunks_cover_all_rows_within_size_limit(spark, wide, setting, most):
    with spark_settings(spark, {BATCH_BYTES_SETTING: setting}):
        chunk_sizes = (
            build_row_chunks({0: TrainingSet.of(wide)})
            .map(lambda chunk: chunk["values"].nbytes)
            .collect()
        )
    assert sum(chunk_sizes) == 1500 * 3000 * 8 and max(chunk_sizes) <= 1.05 * most


def test_row_chunks_preserve_all_rows_without_map_in_arrow(spark):
    columns = [
        "id AS uid",
        "int(id % 2) AS tag",
        "id % 3 + 1 AS copies",
        "array(double(id), id / 7) AS features",
    ]
    matrix = FeatureMatrix(
        spark.range(12_000).selectExpr(*columns), ["whole", "seventh"]
    ).stored()
    df_class = type(matrix.rows)
    with mock.patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as map_in_arrow_spy:
        chunks = build_row_chunks({0: TrainingSet.of(matrix)}).collect()
    rows = [
        row
        for chunk in chunks
        for row in zip(
            chunk["values"].tolist(), chunk["tag"], chunk["copies"], strict=True
        )
    ]
    assert sorted(rows) == [
        ([uid, uid / 7], uid % 2, uid % 3 + 1) for uid in range(12_000)
    ]
    assert [len(chunk["tag"]) for chunk in chunks] == [10_000, 2000]
    assert map_in_arrow_spy.call_count == 0
