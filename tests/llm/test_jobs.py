"""Tests for the corpus jobs with default settings on sample, edge-case and empty tables."""

import hashlib
import os
import struct
import zlib
from pathlib import Path

import pandas as pd
import pytest
from tokenizers import Tokenizer

from riskweave.concurrency import parallel_map
from riskweave.llm import jobs
from tests import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, assert_matches_sql, words_of, write_corpus

DOCUMENT_JOBS = [
    jobs.document_languages,
    jobs.benchmark_contamination,
    jobs.document_quality,
    jobs.deduplicated_lines,
    jobs.near_duplicate_groups,
    jobs.document_likelihoods,
    jobs.document_toxicity,
    jobs.token_round_trip,
    jobs.quality_verdicts,
]


def run_and_join_inputs(spark, job, data_dir):
    documents, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result = job(spark, data_dir).toPandas()
    assert sorted(result.doc_id) == sorted(documents.doc_id)
    return result.merge(documents).merge(labels, how="left")


def held_out(rows, n_folds, fold):
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in rows.doc_id
    ]
    return rows[rows.held_out]


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_groups, jobs.benchmark_contamination]
)
def test_results_match_reference_sql(spark, medium_dir, job):
    assert_matches_sql(spark, job, medium_dir)


def test_language_accuracy_on_held_out_rows(spark, medium_dir):
    rows = held_out(
        run_and_join_inputs(spark, jobs.document_languages, medium_dir), 4, 2
    )
    assert (rows.lang_pred == rows.lang).mean() > 0.97


@pytest.mark.parametrize(
    ("job", "label", "split"),
    [
        (jobs.document_quality, "quality", (4, 2)),
        (jobs.document_toxicity, "toxic", (3, 1)),
    ],
)
def test_classifier_auc_and_recall_on_held_out_rows(
    spark, large_dir, job, label, split
):
    rows = held_out(run_and_join_inputs(spark, job, large_dir), *split).dropna(
        subset=label
    )
    assert brute_force.roc_auc(rows[label], rows.score) > 0.95
    assert (rows.predicted == rows[label]).groupby(rows[label]).mean().min() > 0.9


def test_class_based_model_improves_held_out_likelihood(spark, medium_dir):
    rows = run_and_join_inputs(spark, jobs.document_likelihoods, medium_dir)
    assert rows.n_tokens.tolist() == [len(words_of(text)) + 1 for text in rows.text]
    assert set(rows.train_tokens) == {rows.n_tokens[~rows.held_out].sum()}
    held_out_rows = held_out(rows, 7, 2)
    assert (held_out_rows.score > held_out_rows.base_score).mean() > 0.9


def test_checksums_match_tokenizers_library(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )
    for row in run_and_join_inputs(
        spark, jobs.token_round_trip, small_dir
    ).itertuples():
        token_ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{row.n_tokens}I", *token_ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_quality_rules_agree_with_labels(spark, medium_dir):
    rows = run_and_join_inputs(spark, jobs.quality_verdicts, medium_dir)
    assert (
        rows.base_failed
        == (rows.n_words < 20) | (100 * rows.n_repeat_words > 30 * rows.n_words)
    ).all()
    assert not (rows.kept & rows.base_failed).any()
    assert (rows.kept == rows.quality).groupby(rows.quality).mean().min() > 0.95


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_jobs_return_non_null_result_for_every_row(spark, tmp_path, rows):
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (*row, [None, "en"][i % 2], None, None) for i, row in enumerate(rows)
        ],
        labels=[
            (doc_id, [None, 0, 1][i % 3], i % 2) for i, (doc_id, _) in enumerate(rows)
        ],
        benchmark=rows[:5],
    )
    assert jobs.formatted_chats(spark, data_dir).isEmpty()
    for job, result in parallel_map(
        spark, lambda job: job(spark, data_dir).toPandas(), DOCUMENT_JOBS
    ).items():
        assert len(result) == len(rows), job
        assert (
            result.drop(columns=["doc_id", "component_id", "text"], errors="ignore")
            .notna()
            .all(axis=None)
        ), job
