"""Batches of texts as flat NumPy arrays, for the work that operators do inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

ASCII_WHITE_SPACE = b" \t\n\x0b\x0c\r"


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, and the offsets at which its values start and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Cut a flat array of any type into binary values; the offsets count elements."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run along the first axis; 0 for an empty run."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=np.float64)
    return sums


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive runs so that each group has at most ``limit`` elements, or else a single run."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_group_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all key columns stay the same."""
    edges = np.ones(len(keys[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(edges)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys`` so that no group spans two of them."""
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        last_start = find_group_offsets(*[rows[key].to_numpy() for key in keys])[-2]
        if last_start:
            yield rows[:last_start]
        unfinished = [rows[last_start:]]
    yield from unfinished


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers in which every bit depends on all others (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words of a batch: those of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = ASCII_WHITE_SPACE) -> "Words":
        """Lower-case A-Z and split at the separators."""
        data, text_offsets = flatten_binary_array(texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        inside = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
        after_gap = np.concatenate([[True], ~inside])
        after_gap[text_offsets] = True
        opens = inside & after_gap[:-1]
        letters = ascii_lower(data[inside])
        encoded = to_binary_array(
            letters, np.append(np.flatnonzero(opens[inside]), len(letters))
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(opens), text_offsets),
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit hash of every ``width`` consecutive words, with offsets per text.

        A text with fewer words has one shingle of them all, and a text without words has none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )
        n_words = np.diff(self.offsets)
        padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[self.codes]
        hashes = padded[:-width]
        for shift in range(1, width):
            hashes = splitmix64(hashes) + padded[shift : shift - width]
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        return hashes[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ], lengths_to_offsets(n_shingles)


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values of each run, how often each occurs in it, and their offsets."""
    ordered = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        ordered[start:stop].sort()
    groups = find_group_offsets(ordered, offsets_to_segment_ids(offsets))
    return ordered[groups[:-1]], np.diff(groups), np.searchsorted(groups, offsets)
