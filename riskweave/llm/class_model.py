"""Score texts with a Brown class-based bigram model.

A word's probability is the transition probability P(class | previous class) times the emission probability
P(word | class). Each text is tokenized into ASCII-lowercased words followed by one end token.

Every word in the corpus is counted and has its own emission probability; the counts stay in a DataFrame.
Clustering operates on units: each frequent word is its own unit, while rarer words, which have too few contexts
to be clustered individually, share a unit per suffix bucket. Suffix buckets also give unseen words a class.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from riskweave.llm.batches import (
    Words,
    to_binary_array,
    flatten_binary_array,
    offsets_to_segment_ids,
    segment_sums,
    splitmix64,
)
from riskweave.llm.documents import apply_to_texts, text_bytes, iter_text_chunks
from riskweave.llm.word_classes import (
    BOUNDARY,
    count_bigrams,
    run_exchange_clustering,
    aggregate_neighbour_counts,
)
from riskweave.operators.ordering import rank_rows
from riskweave.workspace import disposable_stages, materialize, materialize_with_cleanup

SUFFIX_BYTES = 3

# Longer words are excluded to bound the size of the lexicon sent to tasks.
MAX_LEXICON_WORD_BYTES = 48

# Per-text fields resolved by a later join: distinct out-of-lexicon words, their suffix unit ids, and their bigrams.
UNRESOLVED_FIELDS = (
    "rare: array<struct<word: binary, uses: bigint>>, endings: binary, pairs: binary"
)
PARTIAL_SCORE_SCHEMA = f"struct<n_tokens: bigint, n_known: bigint, log_counts: double, log_classes: double, {UNRESOLVED_FIELDS}>"


@dataclass(frozen=True)
class ClassModelSettings:
    """Training settings for the class-based model.

    Words seen at least ``min_count`` times are clustered individually; the rest share ``endings`` suffix buckets.
    Tasks hold at most ``lexicon_words`` words in memory and resolve the others with a join. This limit
    does not affect the classes or the scores.
    """

    classes: int = 32
    min_count: int = 10
    endings: int = 1_024
    exchange_steps: int = 10
    lexicon_words: int = 200_000
    seed: int = 0

    def __post_init__(self):
        if self.classes < 2 or self.endings < 1:
            raise ValueError(f"settings out of range: {self}")


@dataclass(frozen=True)
class TextBigrams:
    """Bigrams for a batch of texts, as pairs of unit ids. Text ``i`` spans ``pairs[offsets[i]:offsets[i + 1]]``.

    An out-of-lexicon word is encoded as ``~index``, using its index in the text's ``rare`` list, which marks
    its bigrams as unresolved. ``counts`` holds the lexicon count of each word in the texts, or 0 if absent.
    """

    pairs: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    rare: pa.Array
    endings: pa.Array

    @property
    def settled(self) -> np.ndarray:
        """Boolean mask of the bigrams whose unit ids are both resolved."""
        return (self.pairs[:, 0] >= 0) & (self.pairs[:, 1] >= 0)

    def open_fields(self, **extra_fields: np.ndarray) -> pa.Array:
        """Build one struct per text with the given fields followed by ``UNRESOLVED_FIELDS``."""
        unresolved = np.flatnonzero(~self.settled)
        pairs = to_binary_array(
            self.pairs[unresolved].ravel(),
            2 * np.searchsorted(unresolved, self.offsets),
        )
        fields = extra_fields | {
            "rare": self.rare,
            "endings": self.endings,
            "pairs": pairs,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Lexicon:
    """In-memory lookup of counts and unit ids for the most frequent words.

    Unit ids 1 to ``n_single`` are single-word units, whether or not the word is in the lexicon.
    A 0 in ``units`` means the word is clustered by suffix bucket.
    """

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray
    n_single: int
    n_endings: int

    @property
    def n_units(self) -> int:
        """Total number of units: the boundary, single-word units and suffix buckets."""
        return 1 + self.n_single + self.n_endings

    def ending_units(self, words: pa.Array) -> np.ndarray:
        """Hash each word's suffix to the unit id of its bucket."""
        data, offsets = flatten_binary_array(words)
        suffixes = np.zeros(len(words), np.uint64)
        for i in range(1, SUFFIX_BYTES + 1):
            suffixes = (
                suffixes * np.uint64(256)
                + data[np.maximum(offsets[1:] - i, offsets[:-1])]
            )
        return (
            1
            + self.n_single
            + (splitmix64(suffixes) % np.uint64(self.n_endings)).view(np.int64)
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit id and count, using the suffix unit and 0 as out-of-lexicon placeholders."""
        positions = (
            pc.index_in(words, self.words)
            .fill_null(len(self.words))
            .to_numpy()
            .astype(np.int64)
        )
        word_units = np.append(self.units, 0)[positions]
        return (
            np.where(word_units > 0, word_units, self.ending_units(words)).astype(
                np.int32
            ),
            np.append(self.counts, 0)[positions],
        )

    def read(self, texts: pa.Array) -> TextBigrams:
        """Extract all bigrams, with a boundary token before and after each text."""
        tokens = Words.of(texts)
        units, counts = self.look_up(tokens.vocabulary)
        sequence = units[tokens.codes]
        rare_positions = np.flatnonzero((counts == 0)[tokens.codes])
        text_ids = np.searchsorted(tokens.offsets, rare_positions, side="right") - 1
        keys, inverse, occurrences = np.unique(
            text_ids << 32 | tokens.codes[rare_positions],
            return_inverse=True,
            return_counts=True,
        )
        word_ids = keys & 0xFFFFFFFF
        offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        sequence[rare_positions] = ~(inverse - offsets[text_ids])
        sequence = np.insert(sequence, tokens.offsets, BOUNDARY)
        rare_words = pa.StructArray.from_arrays(
            [tokens.vocabulary.take(word_ids), occurrences], ["word", "uses"]
        )
        return TextBigrams(
            np.stack([sequence[:-1], sequence[1:]], 1),
            tokens.offsets + np.arange(len(texts) + 1),
            counts[tokens.codes],
            pa.ListArray.from_arrays(offsets, rare_words),
            to_binary_array(units[word_ids], offsets),
        )


@dataclass(frozen=True)
class ClassBigrams:
    """Unit-to-class assignments, class transition probabilities, and per-class totals of add-one smoothed counts."""

    lexicon: Lexicon
    classes: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray
    n_texts: int

    def partial_scores(self, texts: pa.Array) -> pa.Array:
        """Score each text as ``PARTIAL_SCORE_SCHEMA``, excluding the counts and bigrams of out-of-lexicon words."""
        bigrams = self.lexicon.read(texts)
        word_offsets = bigrams.offsets - np.arange(len(texts) + 1)
        return bigrams.open_fields(
            n_tokens=np.diff(bigrams.offsets),
            n_known=segment_sums(bigrams.counts > 0, word_offsets).astype(np.int64)
            + (self.n_texts > 0),
            log_counts=segment_sums(np.log10(bigrams.counts + 1), word_offsets)
            + math.log10(self.n_texts + 1),
            log_classes=segment_sums(
                self._log_steps(np.maximum(bigrams.pairs, 0)) * bigrams.settled,
                bigrams.offsets,
            ),
        )

    def open_scores(
        self, pairs: pa.Array, suffix_units: pa.Array, word_units: pa.Array
    ) -> pa.Array:
        """Return the contribution of each text's unresolved bigrams to its ``log_classes``."""
        units, offsets = _resolve_bigrams(pairs, suffix_units, word_units)
        return pa.array(segment_sums(self._log_steps(units), offsets))

    def _log_steps(self, pairs: np.ndarray) -> np.ndarray:
        return np.log10(self.transitions / self.class_totals)[
            self.classes[pairs[:, 0]], self.classes[pairs[:, 1]]
        ]


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: class bigrams, a materialized vocabulary, and total and distinct training token counts.

    ``vocabulary`` has columns ``word, count, unit``; ``unit`` is null for words too rare to cluster individually.
    """

    bigrams: ClassBigrams
    vocabulary: DataFrame
    n_tokens: int
    n_types: int


def fit_class_model(
    documents: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Count words and bigrams across all rows and cluster the words into classes.

    Emissions use add-one smoothing, with one unseen word per suffix bucket. Transitions are smoothed
    towards the overall class distribution. Null texts are treated as empty, and empty input is supported.
    """
    texts = documents.select(text_bytes())
    vocabulary = materialize_with_cleanup(
        lambda: _build_vocabulary(texts, settings.min_count)
    )
    lexicon = _build_lexicon(vocabulary, settings)
    words_per_unit = _count_words_per_unit(vocabulary, lexicon)
    with disposable_stages():
        neighbours = _count_neighbours(texts, vocabulary, lexicon)
        classes, counts = run_exchange_clustering(
            neighbours,
            words_per_unit > 0,
            settings.classes,
            settings.exchange_steps,
            settings.seed,
        )

    n_texts = int(counts[BOUNDARY].sum())
    pseudocounts = words_per_unit + np.repeat(
        [1, 0, 1], [1, lexicon.n_single, lexicon.n_endings]
    )
    totals = np.maximum(
        counts.sum(1) + np.bincount(classes, pseudocounts, settings.classes), 1
    )
    smoothed = counts + settings.classes * totals / totals.sum()
    bigrams = ClassBigrams(
        lexicon, classes, smoothed / smoothed.sum(1, keepdims=True), totals, n_texts
    )
    return ClassModel(
        bigrams,
        vocabulary,
        int(counts.sum()),
        int(words_per_unit.sum()) + (n_texts > 0),
    )


def score_likelihood(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each input row.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the add-one unigram baseline.
    ``n_known`` counts the tokens seen in training. A null or empty text consists of only the end token.
    Ids are passed through, so they may be null or duplicated. Texts are never truncated, other columns
    are ignored, and empty input returns an empty result.
    """

    def compute_scores() -> DataFrame:
        partial_score_col = apply_to_texts(
            model.bigrams.partial_scores, PARTIAL_SCORE_SCHEMA
        ).alias("known")
        partial_scores = documents.select("doc_id", partial_score_col).select(
            "doc_id", "known.*"
        )
        log_rare = F.sum(col("uses") * log10(col("count") + 1)).alias("log_rare")
        joined = _join_rare_words(
            partial_scores, model.vocabulary, F.sum("uses").alias("n_rare"), log_rare
        )
        unresolved_score_udf = arrow_udf(model.bigrams.open_scores, "double")
        log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
        log_probability = log_counts + col("log_classes") + col("log_open")
        return joined.withColumn(
            "log_open", unresolved_score_udf("pairs", "endings", "singles")
        ).select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
            (
                log_counts
                - col("n_tokens") * math.log10(model.n_tokens + model.n_types + 1)
            ).alias("base_score"),
            log_probability.alias("score"),
            F.pow(10.0, -log_probability / col("n_tokens")).alias("perplexity"),
        )

    return materialize_with_cleanup(compute_scores)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        tokens = Words.of(chunk)
        yield pa.record_batch(
            {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
        )


def _build_vocabulary(texts: DataFrame, min_count: int) -> DataFrame:
    """Count all words and assign unit ids, by descending count, to those seen at least ``min_count`` times."""
    grouped = texts.mapInArrow(_count_words, "word binary, count long").groupBy("word")
    word_counts = materialize(grouped.agg(F.sum("count").alias("count")))
    is_frequent = col("count") >= min_count
    ranked = rank_rows(word_counts.where(is_frequent), [desc("count"), "word"])
    frequent_words = ranked.select(
        "word", "count", col("place").cast("int").alias("unit")
    )
    return frequent_words.unionByName(
        word_counts.where(~is_frequent), allowMissingColumns=True
    )


def _build_lexicon(vocabulary: DataFrame, settings: ClassModelSettings) -> Lexicon:
    short_words = vocabulary.where(length("word") <= MAX_LEXICON_WORD_BYTES)
    # Bucket counts on a log scale (16 buckets per doubling), so at most about a thousand rows are collected.
    count_bucket = floor(16 * log2("count"))
    capacity = settings.lexicon_words
    min_bucket = math.inf
    for bucket, n_words in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (capacity := capacity - n_words) >= 0:
            min_bucket = bucket
    top_words = short_words.where(count_bucket >= min_bucket).toArrow()
    n_single = vocabulary.agg(count("unit")).first()[0]
    counts = top_words["count"].to_numpy()
    units = top_words["unit"].fill_null(0).to_numpy()
    return Lexicon(
        top_words["word"].combine_chunks(), counts, units, n_single, settings.endings
    )


def _count_words_per_unit(vocabulary: DataFrame, lexicon: Lexicon) -> np.ndarray:
    suffix_unit = apply_to_texts(
        lambda words: pa.array(lexicon.ending_units(words)), "long"
    ).alias("unit")
    infrequent_words = vocabulary.where(col("unit").isNull()).select(
        col("word").alias("text")
    )
    suffix_counts = (
        infrequent_words.select(suffix_unit).groupBy("unit").count().toArrow()
    )
    single_word_counts = np.repeat([0, 1, 0], [1, lexicon.n_single, lexicon.n_endings])
    return single_word_counts + np.bincount(
        suffix_counts["unit"].to_numpy(),
        suffix_counts["count"].to_numpy(),
        lexicon.n_units,
    )


def _count_neighbours(
    texts: DataFrame, vocabulary: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Count in-lexicon bigrams map-side, and the rest after a vocabulary join resolves their unit ids."""

    def iter_in_lexicon_bigrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for bigrams in map(lexicon.read, iter_text_chunks(batch["text"])):
            yield bigrams.pairs.compress(bigrams.settled, axis=0)

    def iter_out_of_lexicon_bigrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield _resolve_bigrams(*batch.columns)[0]

    unresolved = apply_to_texts(
        lambda chunk: lexicon.read(chunk).open_fields(), f"struct<{UNRESOLVED_FIELDS}>"
    ).alias("open")
    joined = _join_rare_words(
        texts.select(unresolved).select("open.*"),
        vocabulary.where(col("unit").isNotNull()),
    )
    joined_counts = count_bigrams(
        joined.select("pairs", "endings", "singles"), iter_out_of_lexicon_bigrams
    )
    return aggregate_neighbour_counts(
        count_bigrams(texts, iter_in_lexicon_bigrams).unionByName(joined_counts)
    )


def _join_rare_words(
    unresolved: DataFrame, vocabulary: DataFrame, *aggregations: Column
) -> DataFrame:
    """Join the words in ``rare`` to the vocabulary and add per-row aggregations over the matches.

    Also adds ``singles``: the index and unit id of each matched word that has its own unit.
    """
    indexed = materialize(unresolved.withColumn("row", monotonically_increasing_id()))
    # Out-of-lexicon words are seldom frequent; any hot keys are left to skew-join splitting.
    exploded = indexed.select("row", posexplode("rare").alias("place", "entry")).select(
        "row", "place", "entry.*"
    )
    word_units = collect_list(
        when(col("unit").isNotNull(), struct("place", "unit"))
    ).alias("singles")
    return indexed.join(
        exploded.join(vocabulary, "word").groupBy("row").agg(word_units, *aggregations),
        "row",
        "left",
    )


def _resolve_bigrams(
    pairs: pa.Array, suffix_units: pa.Array, word_units: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Replace placeholders in unresolved bigrams with unit ids, and return the pairs and their per-text offsets."""
    (pair_bytes, pair_offsets), (suffix_bytes, suffix_offsets) = flatten_binary_array(
        pairs
    ), flatten_binary_array(suffix_units)
    units = suffix_bytes.view(np.int32).copy()
    starts = suffix_offsets // 4
    overrides = word_units.flatten()
    text_ids = pc.list_parent_indices(word_units).to_numpy()
    units[starts[text_ids] + overrides.field("place").to_numpy()] = overrides.field(
        "unit"
    ).to_numpy()
    pair_units = pair_bytes.view(np.int32).copy()
    unresolved = np.flatnonzero(pair_units < 0)
    pair_units[unresolved] = units[
        starts[offsets_to_segment_ids(pair_offsets // 4)[unresolved]]
        + ~pair_units[unresolved]
    ]
    return pair_units.reshape(-1, 2), pair_offsets // 8
