"""Shared text classifier utilities: bounded sampling of labelled texts, executor-side training and the optimiser."""

import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, octet_length, xxhash64

from riskweave.functions.literals import array_literal
from riskweave.llm.documents import text_bytes
from riskweave.operators.joins import salted_join
from riskweave.operators.ordering import top_n_per_group
from riskweave.workspace import disposable_stages, materialize


@dataclass(frozen=True)
class Sample:
    """Full texts with their labels; ``classes[targets[i]]`` is the label of text ``i``."""

    texts: pa.Array
    targets: np.ndarray
    classes: list

    @classmethod
    def of(
        cls, entries: Sequence[tuple], text_by_hash: Mapping[int, bytes]
    ) -> "Sample":
        """Build a sample from (text hash, label) pairs, preserving their order."""
        classes = sorted({label for _, label in entries})
        target_by_label = {label: target for target, label in enumerate(classes)}
        texts = pa.array(
            [text_by_hash[text_hash] for text_hash, _ in entries], pa.binary()
        )
        return cls(
            texts,
            np.array([target_by_label[label] for _, label in entries], np.int64),
            classes,
        )


def draw_sample(
    documents: DataFrame, labels: DataFrame | str, max_texts: int, max_bytes: int
) -> Sample:
    """Sample up to ``max_texts`` distinct non-empty training texts, totalling at most ``max_bytes``.

    ``labels`` is a column of ``documents`` or a ``doc_id, label`` table. Null labels are ignored, and a text
    with several labels counts once per label. Labels are sampled round-robin, so rare ones are included in
    full. Texts are selected by hash, so the result is independent of ids, duplicates and partitioning.
    """
    entries, texts = _sample_texts(documents, labels, max_texts, max_bytes)
    return Sample.of(entries, dict(texts.toLocalIterator()))


def train_on_executor(
    documents: DataFrame,
    labels: DataFrame | str,
    max_texts: int,
    max_bytes: int,
    train: Callable[[Sample], Sequence[np.ndarray]],
) -> Sequence[np.ndarray]:
    """Run ``train(draw_sample(...))`` in one task. The texts bypass the driver; only the weights are returned."""
    entries, texts = _sample_texts(documents, labels, max_texts, max_bytes)
    if not entries:
        return train(Sample.of([], {}))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = Sample.of(
            entries,
            {
                row["ticket"]: row["text"]
                for batch in batches
                for row in batch.to_pylist()
            },
        )
        yield pa.record_batch({"weights": [pickle.dumps(train(sample))]})

    return pickle.loads(
        texts.coalesce(1)
        .mapInArrow(train_partition, "weights binary")
        .collect()[0]
        .weights
    )


def _sample_texts(
    documents: DataFrame, labels: DataFrame | str, max_texts: int, max_bytes: int
) -> tuple[list, DataFrame]:
    """Return the sampled (text hash, label) pairs and a ``ticket, text`` table, where ``ticket`` is the hash."""
    texts = documents.where(octet_length("text") > 0)
    text_hash = xxhash64("text").alias("ticket")
    n_bytes = octet_length("text").alias("n_bytes")
    with disposable_stages():
        if isinstance(labels, str):
            entries = texts.select(text_hash, n_bytes, col(labels).alias("label"))
        else:
            sizes = materialize(texts.select("doc_id", text_hash, n_bytes))
            entries = salted_join(
                sizes, labels.select("doc_id", "label").distinct(), ["doc_id"], "inner"
            )
        entries = materialize(
            entries.select("ticket", "n_bytes", "label").dropna().distinct()
        )
        candidates = (
            top_n_per_group(entries, ["ticket"], max_texts, ["label"])
            .orderBy("place", "label")
            .limit(max_texts)
        )
        selected = _limit_to_byte_budget(candidates.collect(), max_bytes)

    hashes = array_literal(sorted({entry.ticket for entry in selected}), "bigint")
    sample_keys = documents.sparkSession.range(1, numPartitions=1).select(
        explode(hashes).alias("ticket")
    )
    sampled = (
        texts.select(text_hash, text_bytes())
        .join(broadcast(sample_keys), "ticket")
        .dropDuplicates(["ticket"])
    )
    return [(entry.ticket, entry.label) for entry in selected], sampled


def _limit_to_byte_budget(entries: Sequence, max_bytes: int) -> list:
    """Greedily select entries in order, splitting the byte budget equally between labels."""
    label_budget = max_bytes / max(len({entry.label for entry in entries}), 1)
    selected, used_bytes = [], Counter()
    for entry in entries:
        if used_bytes[entry.label] + entry.n_bytes <= label_budget:
            used_bytes[entry.label] += entry.n_bytes
            selected.append(entry)
    return selected


class Adam:
    """Adam optimiser that updates its parameter arrays in place."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        decays: tuple[float, float] = (0.9, 0.99),
    ):
        self.parameters = parameters
        self.decays = decays
        self.steps = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        """Apply one update to every parameter with learning rate ``lr``."""
        self.steps += 1
        beta1, beta2 = self.decays
        for parameter, gradient, mean, square in zip(
            self.parameters, gradients, self.means, self.squares, strict=True
        ):
            mean += (1 - beta1) * (gradient - mean)
            square += (1 - beta2) * (gradient**2 - square)
            parameter -= (
                lr
                / (1 - beta1**self.steps)
                * mean
                / (np.sqrt(square / (1 - beta2**self.steps)) + 1e-12)
            )


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities along ``axis``."""
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)
