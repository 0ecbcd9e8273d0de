"""Jobs that run each operator with its default settings on a directory of Parquet tables.

Jobs that train a model exclude a fixed subset of the documents from training and mark it ``held_out``,
so their results show how well the model generalises.
"""

import hashlib
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from riskweave.llm.batches import lengths_to_offsets
from riskweave.llm.bpe import BytePairCodec, decode_tokens, encode_texts, load_codec
from riskweave.llm.chat import format_chats
from riskweave.llm.class_model import fit_class_model, score_likelihood
from riskweave.llm.decontamination import flag_contamination
from riskweave.llm.documents import CHUNK_BYTES
from riskweave.llm.language import fit_language_model, identify_languages
from riskweave.llm.line_dedup import remove_repeated_lines
from riskweave.llm.minhash import MinHashSettings
from riskweave.llm.near_dedup import find_near_duplicates
from riskweave.llm.quality_ranking import (
    fit_quality_model,
    low_quality_fraction,
    preferences_from_labels,
    rank_quality,
    threshold_by_quantile,
)
from riskweave.llm.quality_rules import apply_quality_rules
from riskweave.llm.toxicity import fit_toxicity_model, score_toxicity
from riskweave.workspace import materialize_with_cleanup

TOKENIZER_FILE = "byte_bpe_50k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict every document's language."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(4, 2)
    model = fit_language_model(documents.where(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items and maximum containment."""
    flagged = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    max_containment = coalesce(array_max("matches.containment"), lit(0.0))
    return flagged.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        max_containment.alias("containment"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on three quarters of the labels and rank all documents.

    The rejection rate matches the fraction of low-quality training labels.
    """
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(4, 2)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)

    def fit_and_rank() -> DataFrame:
        model = fit_quality_model(documents, preferences_from_labels(train_labels))
        return rank_quality(documents, model).select("doc_id", "strength")

    scored = threshold_by_quantile(
        materialize_with_cleanup(fit_and_rank), low_quality_fraction(train_labels)
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occurred earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines_removed"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations, excluding snapshots and duplicates of other conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group all documents by the similarity of their five-word shingles."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashSettings(threshold)
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-based language model on six sevenths of the documents and score all documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(7, 2)
    model = fit_class_model(documents.where(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_likelihood(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels and score all documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(3, 1)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report checksums of its token ids and of the decoded text."""
    codec = load_default_codec(tokenizer_dir)
    decoded = decode_tokens(
        encode_texts(read_table(spark, data_dir, "documents"), codec), codec
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(_token_checksums, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default quality rules to all documents; ``base_failed`` flags those too short or too repetitive."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit(["n_words", "repeat_word_ratio"])
    ).alias("base_failed")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_columns, base_failed, "kept", failed_rules)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session for long texts and read a Parquet table from ``data_dir``."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes. This saves memory without affecting results."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", CHUNK_BYTES * 3 // 4)


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the default tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return load_codec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _is_held_out(n_folds: int, holdout_fold: int) -> Column:
    """Whether the checksum of a document's id falls into the fold; a document without an id is in none."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(holdout_fold)


def _token_checksums(token_ids: pa.Array) -> pa.Array:
    """Compute the SHA-256 of each list of token ids, encoded as little-endian unsigned 32-bit integers."""
    ids = token_ids.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
    return pa.array(
        [
            hashlib.sha256(ids[start:stop]).hexdigest()
            for start, stop in pairwise(offsets)
        ],
        pa.string(),
    )
