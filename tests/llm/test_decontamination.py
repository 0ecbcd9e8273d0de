"""Tests for benchmark decontamination using shingle containment search."""

import re

import pytest

from riskweave.llm import decontamination
from riskweave.llm.decontamination import (
    ContainmentSettings,
    drop_contaminated,
    flag_contamination,
)
from riskweave.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    assert_preserves_input_columns,
    apply_random_edits,
    random_text,
    staying_in_the_jvm,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("block_bytes", [10**8, 20_000])
def test_detects_contamination_across_item_and_document_sizes(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", block_bytes)
    items = [
        random_text(("item", i), n_words)
        for i, n_words in enumerate([9, 14, 19, 29, 54, 104, 304] * 2)
    ]
    rows = []
    for i in range(140):
        words = apply_random_edits(items[i % 14], i, i % 3).split()
        # Truncate some passages exactly at the containment threshold and others one word short of it.
        passage = words[
            : len(words) - [0, (len(words) - 4) // 5, (len(words) + 1) // 5][i % 5 % 3]
        ]
        rows.append(
            (
                i,
                " ".join(
                    [
                        random_text(i, 20_000 if i % 45 == 0 else 3 * i),
                        *passage,
                        random_text(-i, i % 7),
                    ]
                ),
            )
        )
    with staying_in_the_jvm():
        result_df = materialize(
            flag_contamination(
                table(spark, rows), table(spark, enumerate(items), BENCHMARK_SCHEMA)
            )
        )

    benchmark_shingles = list(map(shingles, items))
    expected = {}
    for doc_id, doc_shingles in [(doc_id, shingles(text)) for doc_id, text in rows]:
        containment_scores = [
            len(item_shingles & doc_shingles) / len(item_shingles)
            for item_shingles in benchmark_shingles
        ]
        expected[doc_id] = [
            (item_id, score)
            for item_id, score in enumerate(containment_scores)
            if score >= 0.8
        ]
    assert {
        row.doc_id: row.matches for row in result_df.drop("text").collect()
    } == expected
    assert (
        30
        < result_df.where("contaminated").count()
        == sum(map(bool, expected.values()))
        < 110
    )


def test_flags_reformatted_items_and_keeps_edge_case_rows(spark, as_if_large):
    item = random_text("question", 20)
    benchmark_df = table(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, "?!"), (4, "An ID")],
        BENCHMARK_SCHEMA,
    )
    contaminated_rows = [
        *[(None, "Quiz: " + item.upper().replace(" ", ",\n"))] * 2,
        (7, "an id."),
    ]
    documents_df = with_clashing_columns(
        table(spark, EDGE_CASE_ROWS + contaminated_rows), "matches"
    )
    flagged_rows = (
        flag_contamination(documents_df, benchmark_df).where("contaminated").collect()
    )
    assert sorted(
        ([match.item_id for match in row.matches] for row in flagged_rows), key=len
    ) == [[4], [None, 1], [None, 1]]
    clean_rows = drop_contaminated(documents_df, benchmark_df).collect()
    assert_preserves_input_columns(flagged_rows + clean_rows)
    assert_same_rows([row[:2] for row in clean_rows], EDGE_CASE_ROWS)


def test_empty_benchmark_drops_no_documents(spark):
    assert_same_rows(
        drop_contaminated(
            table(spark, EDGE_CASE_ROWS), table(spark, [], BENCHMARK_SCHEMA)
        ),
        EDGE_CASE_ROWS,
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        ContainmentSettings(threshold=0)
