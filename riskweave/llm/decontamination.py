"""Detect benchmark items in documents with size-partitioned MinHash containment search.

An item fully contained in a long document still has a Jaccard similarity near 0 with it, so no single
signature length suits all documents. Documents and items are therefore partitioned by shingle count.
For each pair of partitions, the containment threshold and the size bounds determine the minimum
overlap to detect, which sets the depth to which the document's bottom-k MinHash signature is
compared. Candidate pairs whose signatures intersect are verified against the actual shingles.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from riskweave.llm.documents import (
    BROADCAST_BYTES,
    document_key,
    unpack_rows,
    join_document_results,
)
from riskweave.llm.expressions import indices, let, words
from riskweave.operators.ordering import running_totals
from riskweave.operators.reshape import union_all
from riskweave.workspace import materialize, materialize_with_cleanup

# Maximum ratio between the largest and smallest set sizes in a size partition.
PARTITION_GROWTH = 1.25


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for the containment search.

    A document matches an item if it contains at least a ``threshold`` fraction of the item's shingles.
    ``miss_probability`` bounds the false negative rate at the threshold; the rate is lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-4

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(f"settings out of range: {self}")


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the ``item_id`` and ``containment`` of each matched item.

    ``benchmark`` has columns ``item_id, text``. Words are lowercased runs of letters and digits, so matching
    ignores punctuation and formatting. A text shorter than one shingle is treated as a single shingle and
    matches only the same words. Null texts and texts without words match nothing. Duplicate items count
    once, null ids are reported as null, and rows with the same id and text get the same result. The
    threshold is inclusive, and texts are never truncated.
    Empty input returns an empty result. Input columns are preserved unless a result column replaces them.
    """
    document_matches = _find_matches(documents, benchmark, settings)
    matches = coalesce(
        "matches", F.array().cast(document_matches.schema["matches"].dataType)
    )
    return unpack_rows(
        join_document_results(documents, document_matches),
        {"contaminated": F.size(matches) > 0, "matches": matches},
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` would flag and return the rest unchanged."""
    return unpack_rows(
        join_document_results(
            documents,
            _find_matches(documents, benchmark, settings).select("document"),
            "left_anti",
        )
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return materialized ``document, matches`` rows, searching the items in blocks sized to fit a broadcast."""

    def search_all_blocks() -> DataFrame:
        items = materialize(_index_benchmark_items(benchmark, settings))
        texts = documents.select("doc_id", "text")
        blocks = [row.block for row in items.select("block").distinct().collect()] or [
            0
        ]
        matched_pairs = union_all(
            _search_item_block(texts, items.where(col("block") == block), settings)
            for block in blocks
        )
        matches = sort_array(collect_set(struct("item_id", "containment")))
        return matched_pairs.groupBy("document").agg(matches.alias("matches"))

    return materialize_with_cleanup(search_all_blocks)


def _index_benchmark_items(
    benchmark: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Compute each item's shingles, signature, and the fraction of document hashes to probe for its size partition.

    A pair is detected if its smallest shared hash is in both signatures. The miss probability is split
    evenly between the two failure cases: the item's signature holds only unshared hashes, or none of the
    shared hashes is among the document's smallest.
    """
    miss_per_side = settings.miss_probability / 2
    signature_length = (
        1
        if settings.threshold == 1
        else math.ceil(math.log(miss_per_side) / math.log(1 - settings.threshold))
    )
    texts = benchmark.select("item_id", "text").distinct()
    shingled = texts.select(
        "item_id",
        xxhash64("text").alias("text_hash"),
        _distinct_shingles(col("text"), settings).alias("shingles"),
        F.slice(
            _sorted_shingle_hashes(col("text"), settings), 1, signature_length
        ).alias("signature"),
    )
    with_size = shingled.withColumn("size", octet_length(to_json(struct("*")))).where(
        "size(shingles) > 0"
    )
    with_running_size = running_totals(
        materialize(with_size), ["text_hash", "item_id"], ["size"]
    )
    min_overlap = greatest(
        settings.threshold
        * _size_partition_upper_bound(F.size("shingles"))
        / PARTITION_GROWTH,
        lit(1),
    )
    return with_running_size.select(
        col("running_size").alias("item"),
        floor(col("running_size") / BROADCAST_BYTES).alias("block"),
        "item_id",
        "shingles",
        "signature",
        (1 - F.pow(miss_per_side, 1 / min_overlap)).alias("depth"),
    )


def _search_item_block(
    documents: DataFrame, items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return verified ``document, item_id, containment`` matches for one block of items."""
    candidates = materialize(_find_candidates(documents, items, settings))
    candidate_documents = join_document_results(documents, candidates, "inner")
    shingled = candidate_documents.select(
        "document", "items", _distinct_shingles(col("row.text"), settings).alias("own")
    )
    pairs = shingled.select("document", "own", explode("items").alias("item"))
    joined = pairs.join(broadcast(items.select("item", "item_id", "shingles")), "item")
    n_shared = F.size(array_intersect("own", "shingles")).cast("long")
    n_item_shingles = F.size("shingles").cast("long")
    threshold = Fraction(settings.threshold).limit_denominator()
    matches = joined.where(
        n_shared * threshold.denominator >= n_item_shingles * threshold.numerator
    )
    return matches.select(
        "document", "item_id", (n_shared / n_item_shingles).alias("containment")
    )


def _find_candidates(
    documents: DataFrame, items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return ``document, items`` candidates whose signatures intersect within the depth for their size partitions."""
    max_depth = items.agg(F.max("depth")).first()[0] or 0.0

    def build_sketch(hashes: Column) -> Column:
        size_bound = _size_partition_upper_bound(F.size(hashes))
        signature = F.slice(hashes, 1, ceil(size_bound * max_depth).cast("int"))
        return struct(size_bound.alias("bound"), signature.alias("signature"))

    sketch = let(_sorted_shingle_hashes(col("text"), settings), build_sketch)
    signatures = documents.select(
        document_key().alias("document"), inline(F.array(sketch))
    )
    probes = signatures.select(
        "document", "bound", posexplode_outer("signature").alias("rank", "min_hash")
    )
    inverted_index = items.select(
        "item", "depth", explode("signature").alias("min_hash")
    )
    hits = probes.join(broadcast(inverted_index), "min_hash").where(
        "rank < bound * depth"
    )
    return hits.groupBy("document").agg(collect_set("item").alias("items"))


def _size_partition_upper_bound(size: Column) -> Column:
    """Return the upper bound of the size partition containing ``size``."""
    return F.pow(PARTITION_GROWTH, ceil(log(PARTITION_GROWTH, greatest(size, lit(1)))))


def _distinct_shingles(text: Column, settings: ContainmentSettings) -> Column:
    windows = _sliding_windows(_tokenize(text), settings.shingle_words)
    return array_distinct(transform(windows, lambda window: array_join(window, " ")))


def _sorted_shingle_hashes(text: Column, settings: ContainmentSettings) -> Column:
    windows = _sliding_windows(
        transform(_tokenize(text), lambda word: xxhash64(word)), settings.shingle_words
    )
    return sort_array(
        array_distinct(transform(windows, lambda window: xxhash64(window)))
    )


def _tokenize(text: Column) -> Column:
    return words(lower(text), r"[^\p{L}\p{M}\p{N}]+")


def _sliding_windows(tokens: Column, width: int) -> Column:
    """Return all windows of ``width`` consecutive tokens. A shorter, non-empty array yields a single window."""

    def build_windows(array: Column) -> Column:
        n_windows = greatest(F.size(array) - (width - 1), least(F.size(array), lit(1)))
        return transform(
            indices(n_windows), lambda start: F.slice(array, start + 1, width)
        )

    return let(tokens, build_windows)
