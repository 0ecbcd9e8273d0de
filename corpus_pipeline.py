"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve
the input columns, and empty input produces empty output.

Texts are never truncated. Null and empty texts pass through every stage and produce no tokens. Null ids
are allowed and sort last during deduplication. Duplicate rows that contain words are
deduplicated by the near-duplicate stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from riskweave.llm.bpe import encode_and_decode
from riskweave.llm.decontamination import drop_contaminated
from riskweave.llm.documents import pack_rows, unpack_rows
from riskweave.llm.expressions import strip_whitespace
from riskweave.llm.jobs import limit_arrow_batch_size, read_table, load_default_codec
from riskweave.llm.line_dedup import remove_repeated_lines
from riskweave.llm.near_dedup import drop_near_duplicates
from riskweave.llm.toxicity import drop_toxic, fit_toxicity_model
from riskweave.workspace import discard_stages, materialize_with_cleanup


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop the docs it flags as toxic."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and update ``n_chars``. Drop documents that become blank as a result."""
    deduped = remove_repeated_lines(
        pack_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_modified = col("n_lines_removed") > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_modified, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        deduped.where(~is_modified | (strip_whitespace(col("text")) != "")),
        updated_columns,
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (five-word shingle similarity of at least 0.8)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into ``doc_id, token_ids, n_tokens`` and ``round_trip`` (whether decoding restores it)."""
    limit_arrow_batch_size(spark)
    encoded = encode_and_decode(docs, load_default_codec())
    round_trip = col("decoded") == coalesce("text", lit(""))
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        discard_stages(previous_docs)
    return docs
