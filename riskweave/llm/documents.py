"""Helpers for adding result columns to a documents DataFrame, regardless of its other columns."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from riskweave.llm.batches import bounded_slices, flatten_binary_array
from riskweave.operators.joins import broadcast_threshold, salted_join

# NumPy processes text in chunks of this size to bound task memory. A longer text gets its own chunk.
CHUNK_BYTES = 4 * 1024**2
BYTES_PER_ROW = 256

# Broadcast result tables up to this size to avoid shuffling the texts.
BROADCAST_BYTES = 64 * 1024**2


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def document_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids. Rows with the same id and text share a key.

    Keys sort by id, with null ids last.
    """
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into chunks without splitting individual texts."""
    _, offsets = flatten_binary_array(texts)
    return (
        texts[row_slice]
        for row_slice in bounded_slices(
            offsets + BYTES_PER_ROW * np.arange(len(offsets)), CHUNK_BYTES
        )
    )


def apply_to_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to chunks of ``text_bytes`` as an Arrow UDF. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        # Arrow would otherwise retain buffers from earlier batches for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(process_batch, return_type)(text_bytes())


def pack_rows(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the given columns."""
    return documents.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def unpack_rows(
    packed: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any columns with the same names."""
    remaining_results = dict(results or {})
    row_columns = [
        (
            remaining_results.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining_results
            else col("row")[name].alias(name)
        )
        for name in packed.schema["row"].dataType.names
    ]
    return packed.select(
        *row_columns,
        *[column.alias(name) for name, column in remaining_results.items()]
    )


def with_struct_fields(documents: DataFrame, result: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed = pack_rows(documents, result=result)
    return unpack_rows(
        packed,
        {name: col("result")[name] for name in packed.schema["result"].dataType.names},
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack the documents and join them to materialized results whose ``document`` column is a ``document_key``."""
    return broadcast_join_if_small(
        pack_rows(documents, document=document_key()), results, ["document"], how
    )


def broadcast_join_if_small(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``left``, which holds the texts, to ``right``, a materialized DataFrame of small rows.

    ``right`` is broadcast if its uncompressed size is at most ``BROADCAST_BYTES`` and the session
    allows broadcasts. Otherwise both sides are shuffled, with hot keys salted.
    """
    if broadcast_threshold(right.sparkSession) >= 0:
        size_bytes = right.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
        if (size_bytes or 0) <= BROADCAST_BYTES:
            return left.join(broadcast(right), list(join_keys), how)
    return salted_join(left, right, join_keys, how, spread_by=join_keys)
