"""Tests for rule-based quality filtering. Low-quality texts are deliberately corrupted."""

import random
import re
from collections import Counter

import pytest

from riskweave.llm.quality_rules import QualityRule, apply_quality_rules
from riskweave.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    random_text,
    table,
    with_clashing_columns,
    words_of,
)
from tests.support import physical_plan


def reference_counts(text):
    words = words_of(text, fold_case=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "A ", "a\n", "#😀 ", "\r\n"]
    texts = [
        "".join(rng.choices(fragments, [9, 2, 3, 1, 1], k=size)) for size in range(120)
    ]
    documents = with_clashing_columns(
        table(spark, [*enumerate(texts), (0, "again " * 30_000), *EDGE_CASE_ROWS]),
        "kept",
    )
    rows = apply_quality_rules(documents).collect()
    assert len(rows) == 121 + len(EDGE_CASE_ROWS)
    assert_preserves_input_columns(rows)
    for row in rows:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert actual == reference_counts(row.text)


def test_each_corruption_fails_only_the_matching_rule(spark):
    lines = [f"the {random_text(seed, 6)}" for seed in range(8)]
    clean = "\n".join(lines)
    cases = {
        None: clean,
        "n_words": lines[0],
        "mean_word_length": f"{clean} {'x' * 900}",
        "symbol_ratio": clean.replace("\n", "###\n"),
        "letterless_word_ratio": f"{clean} {' '.join(map(str, range(100, 130)))}",
        "capital_ratio": clean.upper().replace("THE ", "The "),
        "stop_word_ratio": random_text(0, 60),
        "dup_line_ratio": "\n".join(f"{line}\nmenu\nhome" for line in lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": clean.replace("\n", "... \n"),
        "repeat_word_ratio": f"{clean} {' '.join(lines[:3])}",
    }
    rows = apply_quality_rules(table(spark, enumerate(cases.values()))).collect()
    assert [(row.failed_rules, row.kept) for row in rows] == [
        ([rule] if rule else [], not rule) for rule in cases
    ]


def test_bounds_are_inclusive_and_rules_are_validated(spark):
    documents = table(spark, enumerate(["a", "a b", "a b c", "a b c d"]))
    result = apply_quality_rules(
        documents, [QualityRule("n_words", 2, 3)], stop_words=[]
    )
    assert [row.kept for row in result.collect()] == [False, True, True, False]
    assert apply_quality_rules(documents, []).where("kept").count() == 4
    with pytest.raises(ValueError, match="n_pages"):
        apply_quality_rules(documents, [QualityRule("n_pages", 1)])


def test_rules_compile_to_single_projection(spark):
    plan = physical_plan(apply_quality_rules(materialize(table(spark, EDGE_CASE_ROWS))))
    assert not re.search("Exchange|Python|Generate|Aggregate", plan)
    assert sum("split(" in line for line in plan.splitlines()) == 1
