"""Document quality ranking with a Bradley-Terry model.

A document's strength is linear in its features, and the probability that one document is preferred to
another is the logistic function of the difference in strength. Preferences determine only the relative
order, so the cutoff between high and low quality is chosen afterwards, at a quantile of the strengths.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    lit,
    sequence,
    xxhash64,
)

from riskweave.llm.batches import (
    Words,
    unique_per_segment,
    flatten_binary_array,
    segment_sums,
)
from riskweave.llm.documents import apply_to_texts
from riskweave.operators.ordering import rank_rows, running_totals
from riskweave.workspace import disposable_stages, materialize, materialize_with_cleanup

# One ratio feature per character class: uppercase, digits, sentence punctuation, other symbols, spaces and newlines.
SENTENCE_MARKS = ".,;:?'\"()-"
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    SENTENCE_MARKS,
    "".join(char for char in string.punctuation if char not in SENTENCE_MARKS),
    " ",
    "\n",
)
SHORT_WORD_BYTES = 3
PHRASE_WORDS = 3

QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Linear quality model with one weight per column of ``extract_text_features``."""

    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> pa.Array:
        """Return the Bradley-Terry strength of each text, or null if it has no words."""
        features = extract_text_features(texts)
        return pa.array((features * self.weights).sum(1), mask=features[:, 0] == 0)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text.

    The columns are the log word count, the character class, short word and repetition ratios, and the
    square roots of those ratios.
    """
    data, offsets = flatten_binary_array(texts)
    raw_bytes = data.tobytes()
    n_bytes = np.maximum(np.diff(offsets), 1)
    lookup_tables = [
        bytes(chr(byte) in char_class for byte in range(256))
        for char_class in CHARACTER_KINDS
    ]
    char_ratios = [
        segment_sums(np.frombuffer(raw_bytes.translate(table), bool), offsets) / n_bytes
        for table in lookup_tables
    ]

    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    is_short = np.diff(flatten_binary_array(words.vocabulary)[1]) <= SHORT_WORD_BYTES
    is_consecutive_repeat = np.append(words.codes == np.roll(words.codes, 1), False)
    is_consecutive_repeat[words.offsets] = False
    _, word_freqs, word_offsets = unique_per_segment(words.codes, words.offsets)
    _, ngram_freqs, ngram_offsets = unique_per_segment(*words.shingles(PHRASE_WORDS))
    word_counts = [
        segment_sums(is_short[words.codes], words.offsets),
        segment_sums(is_consecutive_repeat[:-1], words.offsets),
        segment_sums(word_freqs - 1, word_offsets),
        segment_sums(word_freqs * (word_freqs - 1), word_offsets)
        / np.maximum(n_words, 1),
        segment_sums(ngram_freqs - 1, ngram_offsets),
    ]
    ratios = np.column_stack(
        char_ratios + [count / np.maximum(n_words, 1) for count in word_counts]
    )
    return np.column_stack([np.log1p(n_words), ratios, np.sqrt(ratios)])


def preferences_from_labels(labels: DataFrame, opponents: int = 8) -> DataFrame:
    """Convert ``doc_id, quality`` labels (1 good, 0 bad) into ``winner_id, loser_id`` preference pairs.

    Both classes are ordered by hash, and each positive is paired round-robin with ``opponents`` negatives,
    so the number of pairs is linear in the number of labels. Nulls and duplicate rows are ignored.
    """

    def build_pairs() -> DataFrame:
        ranked = materialize(
            rank_rows(
                _filter_valid_labels(labels),
                [xxhash64("doc_id"), "doc_id"],
                ["quality"],
            )
        )
        negatives = ranked.where("quality = 0").select(
            col("doc_id").alias("loser_id"), "place"
        )
        pair_index = explode(
            sequence(col("place") * opponents, (col("place") + 1) * opponents - 1)
        )
        positives = ranked.where("quality = 1").select(
            col("doc_id").alias("winner_id"), pair_index.alias("turn")
        )
        keyed_positives = positives.withColumn(
            "place", col("turn") % max(negatives.count(), 1) + 1
        )
        return keyed_positives.join(negatives, "place").select("winner_id", "loser_id")

    return materialize_with_cleanup(build_pairs)


def low_quality_fraction(labels: DataFrame) -> float:
    """Return the fraction of labelled documents whose ``quality`` is 0, or 0 if there are no labels."""
    return _filter_valid_labels(labels).agg(avg(1 - col("quality"))).first()[0] or 0.0


def fit_quality_model(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    l2_penalty: float = 1e-3,
) -> QualityModel:
    """Fit a model on at most ``max_pairs`` distinct ``winner_id, loser_id`` pairs, sampled by hash.

    A pair is ignored if either document is missing or has no words. Features are averaged across texts that
    share an id. If there are no usable pairs, all weights are zero and documents have equal strength.
    """
    id_columns = ["winner_id", "loser_id"]
    with disposable_stages():
        pairs = materialize(
            preferences.select(id_columns)
            .dropna()
            .distinct()
            .orderBy(xxhash64(*id_columns))
            .limit(max_pairs)
        )
        training_ids = broadcast(
            pairs.select(explode(array(*id_columns)).alias("doc_id"))
        )
        features = apply_to_texts(
            lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
        )
        doc_features = documents.join(training_ids, "doc_id", "left_semi").select(
            "doc_id", features.alias("features")
        )
        n_features = extract_text_features(pa.array([b""])).shape[1]
        mean_features = array(
            *[avg(col("features")[index]) for index in range(n_features)]
        )
        rows = (
            materialize(doc_features)
            .where("features[0] > 0")
            .groupBy("doc_id")
            .agg(mean_features)
            .collect()
        )
        features_by_id = {doc_id: np.array(values) for doc_id, values in rows}
        valid_pairs = sorted(
            pair for pair in pairs.collect() if set(pair) <= features_by_id.keys()
        )
    feature_diffs = np.array(
        [
            features_by_id[winner] - features_by_id[loser]
            for winner, loser in valid_pairs
        ]
    )
    return QualityModel(
        fit_bradley_terry(feature_diffs, l2_penalty)
        if valid_pairs
        else np.zeros(n_features)
    )


def fit_bradley_terry(feature_diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the mean logistic loss on winner-minus-loser feature differences using damped Newton steps.

    The L2 penalty applies to the weights of the RMS-scaled features.
    """
    scales = np.maximum(np.sqrt((feature_diffs**2).mean(0)), 1e-2)
    scaled = feature_diffs / scales
    weights = np.zeros(feature_diffs.shape[1])

    def loss(trial_weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled @ trial_weights).mean()
            + l2_penalty * trial_weights @ trial_weights / 2
        )

    while True:
        error_probs = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = l2_penalty * weights - error_probs @ scaled / len(scaled)
        hessian = scaled.T * (error_probs * (1 - error_probs)) @ scaled / len(
            scaled
        ) + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            return weights / scales
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def rank_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``strength``, computed from each row's full text without truncation or a shuffle.

    It is null if the text is null or has no words. Duplicate rows are scored independently, and ids are ignored.
    Empty input returns an empty result. Other columns are preserved unless an output column overwrites them.
    """
    return documents.withColumn("strength", apply_to_texts(model.strengths, "double"))


def threshold_by_quantile(
    ranked: DataFrame, rejected_share: float, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``: 0 for the bottom ``rejected_share`` of rows by strength, else 1.

    The cutoff is an exact quantile of all non-null strengths, and rows tied at the cutoff are accepted.
    The score is the win probability against a reference strength, calibrated so that a row at the cutoff
    scores ``threshold``. Rows with a null strength score 0. ``ranked`` is read twice, so materialize it first.
    """
    if not 0 <= rejected_share <= 1:
        raise ValueError(
            f"rejected_share must be between 0 and 1, not {rejected_share}"
        )
    with disposable_stages():
        counts = (
            ranked.where("strength IS NOT NULL")
            .groupBy("strength")
            .agg(F.count("*").alias("n"))
        )
        cumulative_counts = running_totals(counts, ["strength"], ["n"])
        cutoff = (
            cumulative_counts.where(col("running_n") > rejected_share * col("total_n"))
            .agg(F.min("strength"))
            .first()[0]
        )
    reject_weight = (1 - threshold) * exp(
        lit(math.inf if cutoff is None else cutoff) - col("strength")
    )
    scored = ranked.withColumn(
        "score", coalesce(threshold / (threshold + reject_weight), lit(0.0))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", "quality")
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .distinct()
    )
