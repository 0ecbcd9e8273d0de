"""Language identification with a bidirectional gated recurrent network over bytes.

Each text is processed in full, in consecutive windows. The network predicts language probabilities
for every byte, and these are mean-pooled to give the document's probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    lit,
    map_from_arrays,
    when,
)

from riskweave.llm.batches import (
    ascii_lower,
    flatten_binary_array,
    find_group_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from riskweave.llm.documents import apply_to_texts, pack_rows, unpack_rows
from riskweave.llm.recurrent import PADDING, ByteTagger
from riskweave.llm.training import Adam, Sample, draw_sample

UNDETERMINED = "und"

# Inference batch size, chosen so that the hidden states fit in the CPU cache.
WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class LanguageSettings:
    """Network and training hyperparameters. Training uses at most ``max_texts`` texts and ``max_bytes`` in total."""

    units: int = 16
    window_bytes: int = 64
    steps: int = 300
    windows_per_step: int = 96
    learning_rate: float = 0.03
    max_texts: int = 6_000
    max_bytes: int = 32 * 1024**2
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the languages corresponding to its labels."""

    languages: list[str]
    tagger: ByteTagger
    window_bytes: int

    def pooled(self, texts: pa.Array) -> pa.Array:
        """Return the mean-pooled language probabilities for each text."""
        data, offsets = flatten_binary_array(texts)
        starts, stops, window_offsets = self._windows(offsets)
        window_sums = [
            (probs * mask[:, None]).sum(0).T
            for probs, mask in self._tag(data, starts, stops)
        ]
        totals = segment_sums(
            np.concatenate([np.zeros((0, len(self.languages))), *window_sums]),
            window_offsets,
        )
        means = totals / np.maximum(totals.sum(1, keepdims=True), 1e-9)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self.languages), means.ravel()
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Split each text into contiguous byte spans with the same predicted language."""
        data, offsets = flatten_binary_array(texts)
        starts, stops, _ = self._windows(offsets)
        predictions = [
            probs.argmax(1).T[mask.T] for probs, mask in self._tag(data, starts, stops)
        ]
        labels = np.concatenate([np.zeros(0, np.int64), *predictions])
        text_ids = offsets_to_segment_ids(offsets)
        span_offsets = find_group_offsets(labels, text_ids)
        text_starts = offsets[text_ids[span_offsets[:-1]]]
        span_languages = pa.array(self.languages).take(labels[span_offsets[:-1]])
        spans = pa.StructArray.from_arrays(
            [
                span_offsets[:-1] - text_starts,
                span_offsets[1:] - text_starts,
                span_languages,
            ],
            ["start", "end", "lang"],
        )
        return pa.ListArray.from_arrays(np.searchsorted(span_offsets, offsets), spans)

    def _windows(
        self, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        window_offsets = lengths_to_offsets(-(-np.diff(offsets) // self.window_bytes))
        text_ids = offsets_to_segment_ids(window_offsets)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - window_offsets[text_ids]) * self.window_bytes
        )
        return starts, offsets[text_ids + 1], window_offsets

    def _tag(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows, mask = _extract_padded_windows(
                data, starts[batch], stops[batch], self.window_bytes
            )
            yield self.tagger.probabilities(windows), mask


def fit_language_model(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a language classifier on a bounded sample of the texts, using ``lang`` as the label column.

    Rows without a language or a text are ignored. If no rows remain, the model predicts ``und``.
    """
    return train_on_sample(
        draw_sample(documents, "lang", settings.max_texts, settings.max_bytes), settings
    )


def train_on_sample(sample: Sample, settings: LanguageSettings) -> LanguageModel:
    """Train on random windows from the sampled texts, drawing each language with equal probability."""
    rng = np.random.default_rng(settings.seed)
    languages = sample.classes or [UNDETERMINED]
    tagger = ByteTagger.random(settings.units, len(languages), rng)
    data, offsets = flatten_binary_array(sample.texts)
    sampling_probs = 1 / (np.bincount(sample.targets)[sample.targets] * len(languages))
    optimiser = Adam(tagger.parameters)
    for step in range(settings.steps if len(languages) > 1 else 0):
        text_ids = rng.choice(
            len(sampling_probs), settings.windows_per_step, p=sampling_probs
        )
        starts = rng.integers(offsets[text_ids], offsets[text_ids + 1])
        # Truncate a quarter of the windows to simulate short texts.
        stops = np.minimum(
            offsets[text_ids + 1],
            starts + rng.integers(1, 4 * settings.window_bytes, len(text_ids)),
        )
        windows, _ = _extract_padded_windows(data, starts, stops, settings.window_bytes)
        learning_rate = settings.learning_rate * min(1, 2 * (1 - step / settings.steps))
        optimiser.step(
            tagger.gradients(windows, sample.targets[text_ids]), learning_rate
        )
    return LanguageModel(languages, tagger, settings.window_bytes)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``lang_scores``, a map from language to probability.

    Prediction uses only the text, never truncates it, and needs no shuffle. A text that is null or has no
    letters gets ``und``, a score of 0 and a null map. Ties are broken alphabetically.
    Duplicate rows are each scored, and ids are ignored.
    Empty input returns an empty result. Input columns are preserved unless a result column replaces them.
    """
    packed = pack_rows(
        documents,
        pooled=apply_to_texts(model.pooled, "array<double>"),
        readable=_is_classifiable(model),
    )
    languages = lit(model.languages)
    max_prob = array_max("pooled")
    is_classifiable = col("readable")
    predicted_language = element_at(
        languages, array_position("pooled", max_prob).cast("int")
    )
    results = {
        "lang_pred": when(is_classifiable, predicted_language).otherwise(UNDETERMINED),
        "score": when(is_classifiable, max_prob).otherwise(0.0),
        "lang_scores": when(is_classifiable, map_from_arrays(languages, "pooled")),
    }
    return unpack_rows(packed, results)


def label_language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, the ``start, end, lang`` spans covering the text's UTF-8 bytes; empty if there is no text."""
    spans = apply_to_texts(
        model.spans, "array<struct<start: bigint, end: bigint, lang: string>>"
    )
    return documents.withColumn("lang_spans", spans)


def _is_classifiable(model: LanguageModel) -> Column:
    return col("text").rlike(r"\p{L}") & lit(model.languages != [UNDETERMINED])


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows of shape (position, window) and a mask of the non-padding positions."""
    positions = starts + np.arange(width)[:, None]
    mask = positions < stops
    return (
        np.where(
            mask, ascii_lower(data.take(positions, mode="clip")), np.uint8(PADDING)
        ),
        mask,
    )
