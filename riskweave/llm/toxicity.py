"""A bag-of-subwords toxicity classifier: subword embeddings are averaged and fed to a linear softmax.

Each word is represented by its character n-grams, so a misspelling unseen in training still shares
most of its embeddings with the original word.
"""

from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskweave.llm.batches import (
    Words,
    bounded_slices,
    unique_per_segment,
    flatten_binary_array,
    lengths_to_offsets,
    segment_sums,
)
from riskweave.llm.documents import apply_to_texts
from riskweave.llm.training import Adam, Sample, softmax, train_on_executor

# N-grams are extracted from a word's UTF-8 bytes, wrapped in "<" and ">", and hashed into buckets.
NGRAM_BYTES = (3, 4, 5, 6)
BUCKET_BITS = 21

# Words are processed in chunks of this many bytes or subwords to keep temporary arrays small.
LOT_SIZE = 2**18

TOXICITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters. The sample is capped at ``max_texts`` texts and ``max_bytes`` in total.

    A subword needs ``min_uses`` occurrences to get an embedding. ``sparsity`` shrinks embeddings to zero unless
    they keep reducing the loss; without it, a text's many harmless words outweigh its few toxic ones.
    """

    dimensions: int = 8
    min_uses: int = 3
    sparsity: float = 0.4
    steps: int = 60
    embedding_rate: float = 1.0
    softmax_rate: float = 0.1
    max_texts: int = 6_000
    max_bytes: int = 12 * 1024**2
    seed: int = 0


@dataclass(frozen=True)
class SubwordBags:
    """Two-level subword index of a batch: each text's distinct words, and those words' subwords in chunks."""

    words: np.ndarray
    word_counts: np.ndarray
    text_offsets: np.ndarray
    lots: list[tuple[np.ndarray, np.ndarray]]
    n_subwords: int
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SubwordBags":
        """Build the bags for a batch of texts, using hash buckets as subword ids."""
        tokenized = Words.of(texts)
        words, counts, text_offsets = unique_per_segment(
            tokenized.codes, tokenized.offsets
        )
        slices = bounded_slices(flatten_binary_array(tokenized.vocabulary)[1], LOT_SIZE)
        chunks = [
            ngram_buckets(tokenized.vocabulary[word_slice]) for word_slice in slices
        ]
        subwords_per_word = np.concatenate(
            [[], *[np.diff(word_offsets) for _, word_offsets in chunks]]
        )
        sizes = np.maximum(
            segment_sums(counts * subwords_per_word[words], text_offsets), 1
        )
        return cls(words, counts, text_offsets, chunks, 1 << BUCKET_BITS, sizes)

    def restricted_to(self, buckets: np.ndarray) -> "SubwordBags":
        """Reindex subwords by their position in ``buckets``. All other subwords count as zero vectors."""
        bucket_to_index = np.full(self.n_subwords, -1, np.int32)
        bucket_to_index[buckets] = np.arange(len(buckets))
        reindexed = (
            (bucket_to_index[subwords], word_offsets)
            for subwords, word_offsets in self.lots
        )
        chunks = [
            (ids[ids >= 0], lengths_to_offsets(ids >= 0)[word_offsets])
            for ids, word_offsets in reindexed
        ]
        return replace(self, lots=chunks, n_subwords=len(buckets))

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average the per-subword ``values`` over each text."""
        word_sums = np.concatenate(
            [
                [],
                *[
                    segment_sums(values.take(ids), offsets)
                    for ids, offsets in self.lots
                ],
            ]
        )
        return (
            segment_sums(word_sums[self.words] * self.word_counts, self.text_offsets)
            / self.sizes
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Distribute each text's value across its subwords (the transpose of ``average``)."""
        return self.totals(
            np.repeat(values / self.sizes, np.diff(self.text_offsets))
            * self.word_counts
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by subword, given one value per (text, distinct word) pair."""
        totals = np.zeros(self.n_subwords)
        remaining = np.bincount(self.words, values)
        for subwords, word_offsets in self.lots:
            word_totals, remaining = np.split(remaining, [len(word_offsets) - 1])
            np.add.at(totals, subwords, np.repeat(word_totals, np.diff(word_offsets)))
        return totals


@dataclass(frozen=True)
class ToxicityModel:
    """One embedding per entry of ``buckets``, and a softmax over the non-toxic and toxic classes."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return each text's probability of being toxic."""
        # Both layers are linear, so the embeddings can be projected before they are averaged.
        margins = bags.average(self.embeddings @ self.direction)
        return softmax(np.stack([np.zeros_like(margins), margins], axis=1) + self.bias)[
            :, 1
        ]

    @property
    def direction(self) -> np.ndarray:
        """The direction in embedding space that increases the log-odds of the toxic class."""
        return self.weights[:, 1] - self.weights[:, 0]

    def projected(self) -> "ToxicityModel":
        """Project each embedding to a scalar along ``direction``, the only component that affects scores."""
        embeddings = (self.embeddings @ self.direction)[:, None]
        return ToxicityModel(
            self.buckets.astype(np.int32),
            embeddings,
            np.array([[0, 1]], np.float32),
            self.bias,
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return toxicity probabilities for a batch. Texts without words score 0."""
        bags = SubwordBags.of(texts).restricted_to(self.buckets)
        return pa.array(self.probabilities(bags) * (np.diff(bags.text_offsets) > 0))


def ngram_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of every word's n-grams, with per-word offsets."""
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise(b"<", words, b">", b"")
    )
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    masks = np.array([(1 << 8 * size) - 1 for size in NGRAM_BYTES], np.uint64)
    in_bounds = remaining[:, None] >= np.array(NGRAM_BYTES)
    hashes = (byte_windows[:, None] & masks)[in_bounds] * np.uint64(0x9E3779B97F4A7C15)
    n_ngrams = sum(np.maximum(np.diff(offsets) - size + 1, 0) for size in NGRAM_BYTES)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), lengths_to_offsets(
        n_ngrams
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on a bounded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Null and other labels are ignored, duplicates count once, and a text with both labels counts for both classes.
    Unless the sample has words from both classes, the model stays untrained and every text with words scores 0.5.
    The model is ``projected`` on the executor to reduce its size, because every scoring task gets a copy.
    """

    def train(sample: Sample) -> tuple[np.ndarray, ...]:
        return astuple(train_on_sample(sample, settings).projected())

    valid_labels = labels.where(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").alias("label")
    )
    return ToxicityModel(
        *train_on_executor(
            documents, valid_labels, settings.max_texts, settings.max_bytes, train
        )
    )


def train_on_sample(sample: Sample, settings: ToxicitySettings) -> ToxicityModel:
    """Jointly fit the embeddings and the softmax layer with a class-balanced cross-entropy loss."""
    bags = SubwordBags.of(sample.texts)
    buckets = np.flatnonzero(bags.totals(np.ones(len(bags.words))) >= settings.min_uses)
    weights = (
        np.random.default_rng(settings.seed)
        .normal(size=(settings.dimensions, 2))
        .astype(np.float32)
    )
    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), settings.dimensions), np.float32),
        weights,
        np.zeros(2),
    )
    if len(sample.classes) < 2 or not len(buckets):
        return model

    bags = bags.restricted_to(buckets)
    text_weights = 1 / (2 * np.bincount(sample.targets)[sample.targets])
    # Scale each embedding's penalty by the gradient magnitude expected from noise alone.
    frequencies = bags.totals(bags.word_counts) / bags.sizes.sum()
    penalties = settings.sparsity * np.sqrt(
        frequencies * (text_weights**2).sum() / np.median(bags.sizes)
    )
    embedding_optimizer = Adam([model.embeddings])
    softmax_optimizer = Adam([model.weights, model.bias])
    for step in range(settings.steps):
        errors = (model.probabilities(bags) - sample.targets) * text_weights
        subword_errors = bags.spread(errors).astype(np.float32)
        norms = np.sqrt(np.einsum("ij,ij->i", model.embeddings, model.embeddings))
        shrinkage = (
            penalties * np.linalg.norm(model.direction) / (norms + 1e-3)
        ).astype(np.float32)
        embedding_gradient = (
            np.outer(subword_errors, model.direction)
            + shrinkage[:, None] * model.embeddings
        )
        softmax_gradients = [
            np.outer(subword_errors @ model.embeddings, (-1, 1)),
            errors.sum() * np.array((-1, 1)),
        ]
        lr_scale = min(1, 2 * (1 - step / settings.steps))
        embedding_optimizer.step(
            [embedding_gradient], settings.embedding_rate * lr_scale
        )
        softmax_optimizer.step(softmax_gradients, settings.softmax_rate * lr_scale)
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, 1 at or above the threshold.

    Scoring reads only the text, never truncates it, and needs no shuffle. Null texts and texts without
    words score 0. Duplicate rows are each scored, and ids are ignored.
    Empty input gives an empty result. Other columns are preserved unless an output column overwrites them.
    """
    scored = documents.withColumn("score", apply_to_texts(model.score, "double"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, unchanged."""
    return documents.where(apply_to_texts(model.score, "double") < threshold)
