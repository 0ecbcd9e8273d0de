"""Rule-based quality filtering: a table of thresholds, compiled into a single Spark expression."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    right,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskweave.llm.documents import with_struct_fields
from riskweave.llm.expressions import (
    let,
    lines,
    ratio,
    strip_whitespace,
    window_hashes,
    words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on are as with be at by this from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les des en un du une que est pour qui dans par plus pas au sur avec
    de la que el en y a los se del las un por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds that a quality metric must satisfy for a document to pass."""

    measure: str
    lowest: float | None = None
    highest: float | None = None


STANDARD_RULES = (
    QualityRule("n_words", lowest=20),
    QualityRule("mean_word_length", lowest=2.5, highest=12),
    QualityRule("symbol_ratio", highest=0.1),
    QualityRule("letterless_word_ratio", highest=0.2),
    QualityRule("capital_ratio", highest=0.3),
    QualityRule("stop_word_ratio", lowest=0.02),
    QualityRule("dup_line_ratio", highest=0.5),
    QualityRule("bullet_line_ratio", highest=0.9),
    QualityRule("ellipsis_line_ratio", highest=0.3),
    QualityRule("repeat_word_ratio", highest=0.3),
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_letterless_words",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add all ``COUNTS`` and ``RATIOS`` metrics, ``failed_rules`` (metric names, in rule order) and ``kept``.

    Words are split on ASCII whitespace, and blank lines are not counted. A line is a duplicate if it equals
    an earlier one. A word is repeated if it is part of an 8-gram that occurs at least twice in the text.
    All metrics are 0 for a null or empty text.

    No shuffle or UDF is used, and the cost per text is roughly linear in its length. Duplicate rows are
    evaluated independently, and ids are ignored.
    Empty input returns an empty result. Other columns are preserved unless an output column overwrites them.
    """
    return with_struct_fields(documents, compile_rules(col("text"), rules, stop_words))


def compile_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Build a single struct expression containing a text's quality metrics and rule results."""
    if unknown_metrics := [
        rule.measure for rule in rules if rule.measure not in (*COUNTS, *RATIOS)
    ]:
        raise ValueError(f"unknown measure: {', '.join(unknown_metrics)}")

    def evaluate_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in COUNTS}
        metrics |= {
            name: ratio(counts[numerator], counts[denominator])
            for name, (numerator, denominator) in RATIOS.items()
        }
        violations = [
            when(_violates_rule(rule, metrics[rule.measure]), rule.measure)
            for rule in rules
        ]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        output_columns = {
            **metrics,
            "failed_rules": failed_rules,
            "kept": size(failed_rules) == 0,
        }
        return struct(*[column.alias(name) for name, column in output_columns.items()])

    text = coalesce(text, lit(""))
    non_blank_lines = F.filter(lines(text), lambda line: strip_whitespace(line) != "")
    tokenized = struct(words(text).alias("words"), non_blank_lines.alias("lines"))
    return let(
        let(
            tokenized,
            lambda tokens: _count(text, tokens["words"], tokens["lines"], stop_words),
        ),
        evaluate_rules,
    )


def _violates_rule(rule: QualityRule, value: Column) -> Column:
    return coalesce(
        (value < lit(rule.lowest)) | (value > lit(rule.highest)), lit(False)
    )


def _count(
    text: Column, text_words: Column, text_lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(text_words),
        "word_chars": length(array_join(text_words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": count_matching(
            text_words, lambda word: ~word.rlike(r"\p{L}")
        ),
        "n_stop_words": count_matching(
            text_words, lambda word: word.isin(stop_word_variants)
        ),
        "n_repeat_words": let(
            window_hashes(text_words, REPEAT_WINDOW_WORDS),
            _count_words_in_repeated_windows,
        ),
        "n_lines": size(text_lines),
        "n_dup_lines": size(text_lines) - size(array_distinct(text_lines)),
        "n_bullet_lines": count_matching(
            text_lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": count_matching(
            text_lines,
            lambda line: right(strip_whitespace(line), lit(3)).rlike(r"\.{3}|…$"),
        ),
    }
    return struct(*[counts[name].cast("long").alias(name) for name in COUNTS])


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting by hash makes duplicate windows adjacent. Each repeated window contributes its words up to the
    start of the next one, so overlaps are not double-counted.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, index - 1)["hash"],
                get(sorted_windows, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return aggregate(
            gaps,
            lit(0),
            lambda total, gap: total + least(gap, lit(REPEAT_WINDOW_WORDS)),
        )

    windows = transform(
        hashes,
        lambda window_hash, start: struct(
            window_hash.alias("hash"), start.alias("start")
        ),
    )
    has_repeats = size(array_distinct(hashes)) < size(hashes)
    return when(
        has_repeats,
        let(let(sort_array(windows), find_repeated_starts), count_covered_words),
    ).otherwise(0)
