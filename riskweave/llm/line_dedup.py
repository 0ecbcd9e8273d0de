"""Corpus-wide deduplication of repeated line sequences.

Each document is split into sliding windows of consecutive lines. The first occurrence of a window,
ordered by document id and line number, is retained, and all lines covered by later occurrences are
removed. Only window hashes are aggregated, so a passage shared by a third of the corpus costs one
row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskweave.llm.documents import document_key, unpack_rows, join_document_results
from riskweave.llm.expressions import indices, let, lines, strip_whitespace
from riskweave.operators.joins import salted_join
from riskweave.workspace import materialize, materialize_with_cleanup

# Use two hashes, because a single 64-bit hash would have collisions in a very large corpus.
WINDOW_KEY = ["hash_a", "hash_b"]


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text``, and add ``removed_spans`` and ``n_lines_removed``.

    Each span holds the zero-based ``first`` and ``last`` removed line. Lines are compared ignoring leading
    and trailing whitespace. Blank lines are excluded from windows and removed only inside a removed window.
    Null texts and texts with too few lines for a window are unchanged. Texts are never truncated.

    Documents with a null id sort last. Rows with the same id and text are treated as one document and get
    the same result. Different texts with the same id are ordered by hash.
    Empty input returns an empty result. Other columns are preserved unless an output column overwrites them.
    """
    if window_lines < 1:
        raise ValueError(f"window_lines must be at least 1, not {window_lines}")
    repeated_spans = materialize_with_cleanup(
        lambda: _find_repeated_spans(documents, window_lines)
    )
    text = col("row.text")
    spans = coalesce("spans", array().cast(repeated_spans.schema["spans"].dataType))
    output_columns = {
        "text": when(size(spans) > 0, _remove_line_spans(text, spans)).otherwise(text),
        "removed_spans": spans,
        "n_lines_removed": aggregate(
            spans, lit(0), lambda total, span: total + span["last"] - span["first"] + 1
        ),
    }
    return unpack_rows(join_document_results(documents, repeated_spans), output_columns)


def _find_repeated_spans(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return ``document, spans`` for each document that has lines to remove."""
    windows = materialize(
        documents.select(
            document_key().alias("document"), inline(_windows(window_lines))
        )
    )
    position = struct("document", "first")
    window_stats = windows.groupBy(WINDOW_KEY).agg(
        F.min(position).alias("origin"), count("*").alias("uses")
    )
    repeated = salted_join(
        windows,
        materialize(window_stats.where("uses > 1")),
        WINDOW_KEY,
        "inner",
        rows_per_key="uses",
    )
    intervals = sort_array(collect_set(struct("first", "last")))
    duplicates = (
        repeated.where(position != col("origin"))
        .groupBy("document")
        .agg(intervals.alias("covers"))
    )
    return duplicates.select("document", _merge_intervals(col("covers")).alias("spans"))


def _windows(window_lines: int) -> Column:
    def build_windows(non_blank_lines: Column) -> Column:
        def build_window(start: Column) -> Column:
            content = F.slice(non_blank_lines, start + 1, window_lines)["content"]
            hashes = [
                xxhash64(lit(seed), content).alias(name)
                for seed, name in enumerate(WINDOW_KEY)
            ]
            first = non_blank_lines[start]["number"]
            last = non_blank_lines[start + (window_lines - 1)]["number"]
            return struct(*hashes, first.alias("first"), last.alias("last"))

        return transform(
            indices(size(non_blank_lines) - (window_lines - 1)), build_window
        )

    numbered_lines = transform(
        lines(col("text")),
        lambda line, index: struct(
            strip_whitespace(line).alias("content"), index.alias("number")
        ),
    )
    return let(
        F.filter(numbered_lines, lambda line: line["content"] != ""), build_windows
    )


def _merge_intervals(intervals: Column) -> Column:
    """Merge sorted line intervals that overlap or are adjacent."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(right["first"] > left["last"] + 1, lit(True))

    span_starts = F.filter(
        intervals, lambda interval, index: has_gap(get(intervals, index - 1), interval)
    )
    span_ends = F.filter(
        intervals, lambda interval, index: has_gap(interval, get(intervals, index + 1))
    )
    return zip_with(
        span_starts,
        span_ends,
        lambda a, b: struct(a["first"].alias("first"), b["last"].alias("last")),
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    def get_retained_lines(all_lines: Column) -> Column:
        def slice_gap(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["last"] + 1, lit(0))
            return F.slice(
                all_lines,
                start + 1,
                coalesce(get(spans, index)["first"], size(all_lines)) - start,
            )

        return flatten(transform(indices(size(spans) + 1), slice_gap))

    return array_join(let(lines(text), get_retained_lines), "\n")
