"""Pipeline tests on a corpus with one test case per stage. The insult is synthetic."""

import pyarrow as pa

import corpus_pipeline
from riskweave.llm.jobs import load_default_codec
from riskweave.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    apply_random_edits,
    random_text,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows

FOOTER = "home page\nabout us\nall rights reserved"


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    texts = {i: random_text(i, 60) + " grumbleworm" * 2 * (i < 20) for i in range(80)}
    benchmark_text = random_text("item", 25)
    texts |= {
        80: f"{random_text(80, 60)} grumbleworm grumbleworms",
        81: f"{random_text(81, 60)}\n{FOOTER}",
        82: f"{random_text(82, 60)}\n{FOOTER}",
        83: FOOTER,
        84: apply_random_edits(texts[50], 0, 1),
        85: f"{random_text(85, 500)} {benchmark_text}",
        86: None,
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[(i, 1, int(i < 20)) for i in range(70)],
        benchmark=[(0, benchmark_text)],
    )
    result = corpus_pipeline.run(spark, data_dir).toArrow()
    decoded = (
        load_default_codec()
        .decode(pa.concat_arrays(result["token_ids"].chunks))
        .to_pylist()
    )
    expected = {i: texts[i] for i in [*range(20, 80), 81]} | {
        82: random_text(82, 60),
        86: "",
    }
    assert dict(zip(result["doc_id"].to_pylist(), decoded, strict=True)) == expected
    assert all(result["round_trip"].to_pylist())


def test_dedup_lines_preserves_schema_and_updates_n_chars(spark):
    rows = [
        (doc_id, text, -1)
        for doc_id, text in [
            (1, FOOTER),
            (2, f"é\n{FOOTER}"),
            (3, f"{FOOTER}\n"),
            *EDGE_CASE_ROWS,
        ]
    ]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id bigint, text string, n_chars bigint"),
        "n_lines_removed",
    )
    deduplicated_df = corpus_pipeline.dedup_lines(spark, docs, "")
    assert deduplicated_df.dtypes == docs.dtypes
    assert_preserves_input_columns(actual := deduplicated_df.collect())
    assert [row[:3] for row in actual] == [rows[0], (2, "é", 1), *rows[3:]]


def test_every_stage_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    docs = with_clashing_columns(
        table(spark, EDGE_CASE_ROWS), "score", "kept", "matches"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
    assert_preserves_input_columns(docs.collect())
    assert_same_rows(docs.select("doc_id", "text"), set(EDGE_CASE_ROWS))
    assert corpus_pipeline.tokenize(spark, docs, data_dir).where(
        "round_trip"
    ).count() == len(set(EDGE_CASE_ROWS))


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
