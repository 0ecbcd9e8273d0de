"""Tests for sliding-window line deduplication."""

import random
from contextlib import nullcontext

import pytest

from riskweave.llm.line_dedup import remove_repeated_lines
from riskweave.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    staying_in_the_jvm,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, large_input_plans


def deduplicate_lines_sequentially(rows, window_size):
    seen = set()
    for doc_id, text in rows:
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(
            *[non_blank_indices[offset:] for offset in range(window_size)], strict=False
        ):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


@pytest.mark.parametrize(("width", "as_large"), [(3, False), (3, True), (1, False)])
def test_matches_sequential_reference_on_random_texts(spark, width, as_large):
    rng = random.Random(width)
    lines = ["a", "a\r", " b", "c", "d", "e", "f", "A", "", " "]
    rows = [
        (i, "\n".join(["x", "y", "z"] * (i % 3 == 0) + rng.choices(lines, k=i % 14)))
        for i in range(150)
    ]
    with large_input_plans(spark) if as_large else nullcontext(), staying_in_the_jvm():
        result = materialize(remove_repeated_lines(table(spark, rows[::-1]), width))
    assert_same_rows(
        result.drop("removed_spans"), deduplicate_lines_sequentially(rows, width)
    )


def test_overlapping_windows_merge_into_spans_and_null_ids_sort_last(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc\nd"),
        (2, "new\na\nb\n\nc\nd\nown\nb\nc\nd"),
        (3, "a\nb\nother"),
    ]
    actual = {
        row.doc_id: (row.text, row.removed_spans)
        for row in remove_repeated_lines(table(spark, rows)).collect()
    }
    assert actual == {
        None: ("", [(0, 2)]),
        1: (rows[1][1], []),
        2: ("new\nown", [(1, 5), (7, 9)]),
        3: (rows[3][1], []),
    }


def test_edge_case_and_duplicate_rows_are_unchanged(spark, as_if_large):
    unchanged = [*EDGE_CASE_ROWS, *[(5, "p\nq\nr")] * 2]
    documents = with_clashing_columns(
        table(spark, [*unchanged, (6, "on\n" * 20_000)]), "n_lines_removed"
    )
    rows = remove_repeated_lines(documents).collect()
    assert_preserves_input_columns(rows)
    assert_same_rows([row[:2] for row in rows], [*unchanged, (6, "on\n")])
