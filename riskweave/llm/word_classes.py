"""Exchange clustering: reassign words to classes to increase the likelihood of a class bigram model.

The clustered items are units, numbered from 0. Unit 0 marks text boundaries and is the only member of class 0.
Bigram counts stay distributed; tasks select moves using the class transition counts and the class assignments.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import (
    to_binary_array,
    bounded_slices,
    flatten_binary_array,
    find_group_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from riskweave.workspace import materialize

BOUNDARY = 0

# Each row lists a unit's neighbours on either side in ascending order, as varint pairs of delta-encoded id and count.
NEIGHBOURS_SCHEMA = "unit long, after binary, before binary"
SIDES = ("after", "before")

# Number of bigrams a task buffers before flushing partial counts.
BIGRAMS_AT_ONCE = 4_000_000
ENTRIES_PER_BATCH = 250_000
UNITS_PER_BATCH = 32


@dataclass(frozen=True)
class ContextCounts:
    """Counts of how often each unit is followed and preceded by each class, and followed by itself."""

    classes: np.ndarray
    after: np.ndarray
    before: np.ndarray
    doubled: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        """The matrix of class-to-class transition counts."""
        counts = np.zeros((self.after.shape[1],) * 2)
        np.add.at(counts, self.classes, self.after)
        return counts

    @property
    def likelihood(self) -> float:
        """The corpus log-likelihood under the class bigram model, up to a constant."""
        return _log_likelihood(self.transitions)

    def gains(self, units: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gain of adding each unit to each class, after removing it from its own."""
        rows = np.arange(len(units))
        current = self.classes[units]
        self_loops = self.doubled[units]
        after = self.after[units]
        before = self.before[units]
        after[rows, current] -= self_loops
        before[rows, current] -= self_loops
        remaining = np.repeat(transitions[None], len(units), axis=0)
        remaining[rows, current, :] -= after
        remaining[rows, :, current] -= before
        remaining[rows, current, current] -= self_loops

        baseline = _n_log_n(remaining)
        diagonal = np.einsum("uii->ui", remaining)
        off_diagonal = 1 - np.eye(len(transitions))
        outgoing_gain = (
            (_n_log_n(remaining + after[:, None, :]) - baseline) * off_diagonal
        ).sum(2)
        incoming_gain = (
            (_n_log_n(remaining + before[:, :, None]) - baseline) * off_diagonal
        ).sum(1)
        diagonal_gain = _n_log_n(
            diagonal + after + before + self_loops[:, None]
        ) - _n_log_n(diagonal)
        n_tokens = self.after[units].sum(1, keepdims=True)
        sizes = transitions.sum(1) - n_tokens * (
            current[:, None] == np.arange(len(transitions))
        )
        return (
            outgoing_gain
            + incoming_gain
            + diagonal_gain
            - 2 * (_n_log_n(sizes + n_tokens) - _n_log_n(sizes))
        )


def count_bigrams(
    rows: DataFrame, pairs_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]]
) -> DataFrame:
    """Count bigrams per partition as ``NEIGHBOURS_SCHEMA`` rows. ``pairs_of`` maps a batch to (n, 2) unit arrays."""
    return rows.mapInArrow(
        partial(_count_partition_bigrams, pairs_of), NEIGHBOURS_SCHEMA
    )


def aggregate_neighbour_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts into a materialized table of exact bigram counts, with one row per unit.

    A row has at most two entries per neighbouring unit, regardless of word frequency.
    """
    return materialize(
        partial_counts.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(_merge_partial_counts, NEIGHBOURS_SCHEMA)
    )


def run_exchange_clustering(
    neighbours: DataFrame,
    is_observed: np.ndarray,
    n_classes: int,
    steps: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Initialise classes round-robin and return the best assignment found with its transition counts.

    Each step moves a random fraction of the observed units to their best class. The moves are simultaneous
    and can conflict, so a step that lowers the likelihood is rolled back and the fraction is halved.
    """
    rng = np.random.default_rng(seed)
    move_fraction = 0.6
    movable = 1 + np.flatnonzero(is_observed[1:])
    best = np.append(
        BOUNDARY, 1 + np.arange(len(is_observed) - 1) % (n_classes - 1)
    ).astype(np.min_scalar_type(n_classes))
    transitions = _count_class_transitions(neighbours, n_classes, best)
    for _ in range(steps):
        classes = best.copy()
        moving = np.zeros(len(best), bool)
        moving[movable] = rng.random(len(movable)) < move_fraction
        moves = neighbours.mapInArrow(
            partial(_find_best_moves, best, transitions, moving), "unit int, class int"
        ).toArrow()
        classes[moves["unit"].to_numpy()] = moves["class"].to_numpy()
        if np.array_equal(classes, best):
            continue
        new_transitions = _count_class_transitions(neighbours, n_classes, classes)
        if _log_likelihood(new_transitions) > _log_likelihood(transitions):
            best, transitions = classes, new_transitions
        else:
            move_fraction /= 2
    return best, transitions


def _count_class_transitions(
    neighbours: DataFrame, n_classes: int, classes: np.ndarray
) -> np.ndarray:
    def sum_by_class(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_classes**2)
        for batch in batches:
            rows, neighbour_ids, counts = _decode_neighbours(batch["after"])
            row_offsets = n_classes * classes[batch["unit"].to_numpy()].astype(np.int64)
            sums += np.bincount(
                row_offsets[rows] + classes[neighbour_ids], counts, len(sums)
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "count": sums[sums > 0]})

    cells = neighbours.select("unit", "after").mapInArrow(
        sum_by_class, "cell long, count double"
    )
    totals = cells.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    transitions = np.zeros(n_classes**2)
    transitions[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return transitions.reshape(n_classes, n_classes)


def _find_best_moves(
    classes: np.ndarray,
    transitions: np.ndarray,
    moving: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(
        len, (batch.filter(moving[batch["unit"].to_numpy()]) for batch in batches)
    ):
        contexts, units = _count_contexts(batch, len(transitions), classes), batch[
            "unit"
        ].to_numpy().astype(np.int32)
        chunks = np.split(
            np.arange(len(units)), range(UNITS_PER_BATCH, len(units), UNITS_PER_BATCH)
        )
        targets = np.concatenate(
            [1 + contexts.gains(rows, transitions)[:, 1:].argmax(1) for rows in chunks]
        )
        changed = targets != contexts.classes
        yield pa.record_batch(
            {"unit": units[changed], "class": targets[changed].astype(np.int32)}
        )


def _count_contexts(
    batch: pa.RecordBatch, n_classes: int, classes: np.ndarray
) -> ContextCounts:
    units, sums = batch["unit"].to_numpy(), []
    for side in SIDES:
        rows, neighbour_ids, counts = _decode_neighbours(batch[side])
        class_counts = np.bincount(
            rows * n_classes + classes[neighbour_ids], counts, len(units) * n_classes
        )
        sums.append(class_counts.reshape(-1, n_classes))
    # A unit that follows itself also precedes itself, so either side gives the self-loop count.
    return ContextCounts(
        classes[units],
        *sums,
        np.bincount(rows, counts * (neighbour_ids == units[rows]), len(units)),
    )


def _count_partition_bigrams(
    pairs_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for pairs in (pairs for batch in batches for pairs in pairs_of(batch)):
        buffer.append(pairs)
        if sum(map(len, buffer)) >= BIGRAMS_AT_ONCE:
            yield from _build_neighbour_batches(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield from _build_neighbour_batches(np.concatenate(buffer))


def _build_neighbour_batches(pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys_by_side = [
        np.sort(_encode_pair_keys(*pairs.T)),
        np.sort(_encode_pair_keys(*pairs.T[::-1])),
    ]
    units = np.union1d(
        *[keys[find_group_offsets(keys >> 32)[:-1]] >> 32 for keys in keys_by_side]
    )
    offsets = [_unit_offsets(units, keys) for keys in keys_by_side]
    for rows in bounded_slices(sum(offsets), ENTRIES_PER_BATCH):
        chunks = [
            keys[starts[rows.start] : starts[rows.stop]]
            for keys, starts in zip(keys_by_side, offsets, strict=True)
        ]
        neighbour_lists = [
            _encode_neighbours(units[rows], keys, np.ones_like(keys)) for keys in chunks
        ]
        yield pa.record_batch([units[rows], *neighbour_lists], ["unit", *SIDES])


def _merge_partial_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in filter(len, batches):
        partials = pa.concat_batches([*carryover, batch])
        row_units = partials["unit"].to_numpy()
        neighbour_lists = []
        units = np.unique(row_units)
        for side in SIDES:
            rows, neighbour_ids, counts = _decode_neighbours(partials[side])
            keys = _encode_pair_keys(row_units[rows], neighbour_ids)
            order = np.argsort(keys, kind="stable")
            neighbour_lists.append(
                _encode_neighbours(units, keys[order], counts[order])
            )
        merged = pa.record_batch([units, *neighbour_lists], schema=batch.schema)
        if len(merged) > 1:
            yield merged[:-1]
        carryover = [merged[-1:]]
    yield from carryover


def _encode_pair_keys(units: np.ndarray, neighbour_ids: np.ndarray) -> np.ndarray:
    return units.astype(np.int64) << 32 | neighbour_ids


def _unit_offsets(units: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.append(np.searchsorted(keys, units << 32), len(keys))


def _encode_neighbours(
    units: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Encode each unit's neighbour list from sorted keys, summing the counts of duplicate keys."""
    group_starts = find_group_offsets(keys)[:-1]
    keys = keys[group_starts]
    counts = np.add.reduceat(counts, group_starts)
    # The neighbour id is smaller than the key delta only at the start of a list.
    deltas = np.minimum(np.diff(keys, prepend=0), keys & 0xFFFFFFFF)
    data, byte_offsets = _encode_varints(np.stack([deltas, counts], 1).ravel())
    return to_binary_array(data, byte_offsets[2 * _unit_offsets(units, keys)])


def _decode_neighbours(
    neighbour_lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode neighbour lists into the row index, neighbour id and count of every entry."""
    data, byte_offsets = flatten_binary_array(neighbour_lists)
    numbers, ends = _decode_varints(data)
    offsets = np.searchsorted(ends, byte_offsets) // 2
    prefix_sums = lengths_to_offsets(numbers[::2])
    rows = offsets_to_segment_ids(offsets)
    return rows, prefix_sums[1:] - prefix_sums[offsets][rows], numbers[1::2]


def _encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return LEB128 varints and their offsets: 7 bits per byte, low bits first, top bit as continuation flag."""
    lengths = np.ones(len(numbers), np.uint8)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        lengths += numbers >= 1 << bits
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(numbers):
        data[positions] = numbers.astype(np.uint8) | 128
        pending = np.flatnonzero(numbers > 127)
        numbers = numbers[pending] >> 7
        positions = positions[pending] + 1
    data[offsets[1:] - 1] &= 127
    return data, offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded numbers and the position of each varint's last byte."""
    ends = np.flatnonzero(data < 128)
    numbers = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        numbers[pending] = numbers[pending] << 7 | data[positions] & 127
        incomplete = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[incomplete]
        positions = positions[incomplete] - 1
    return numbers, ends


def _log_likelihood(transitions: np.ndarray) -> float:
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(1)).sum()


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
