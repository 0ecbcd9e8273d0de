"""MinHash sketches of shingle sets, and the sequential Bayesian test that compares them."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from riskweave.llm.batches import (
    Words,
    to_binary_array,
    unique_per_segment,
    flatten_binary_array,
    offsets_to_segment_ids,
    splitmix64,
)

SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, sketch: binary>"

# Use the longest LSH band length that requires at most this many bands.
TARGET_BANDS = 48

# A signature stores one byte per MinHash value, so shorter bands would collide by chance in a large corpus.
BAND_LENGTHS = range(5, 17)

# Number of 64-bit parity words stored after the signature in a sketch. Each shingle flips one bit.
PARITY_WORDS = 32


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. Documents match if their shingle sets have Jaccard similarity >= ``threshold``.

    ``miss_probability`` bounds both the probability that a matching pair shares no band, and the posterior
    match probability at which candidates are pruned. Signatures are compared ``batch`` values at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    batch: int = 32
    seed: int = 0

    def __post_init__(self):
        if (
            not (0.5 <= self.threshold < 1 and 0 < self.miss_probability < 1)
            or min(self.shingle_words, self.batch) < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, for exact comparisons in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def band_length(self) -> int:
        """The number of signature values per band."""
        return max(
            (n for n in BAND_LENGTHS if self._bands_needed(n) <= TARGET_BANDS),
            default=BAND_LENGTHS[0],
        )

    @property
    def bands(self) -> int:
        """The number of bands."""
        return self._bands_needed(self.band_length)

    def _bands_needed(self, band_length: int) -> int:
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(self.threshold**band_length))
        )


class MinHasher:
    """Computes MinHash sketches of texts, and the minimum match count required after each signature batch."""

    def __init__(self, settings: MinHashSettings):
        self.settings = settings
        self.length = settings.bands * settings.band_length
        self.multipliers = (
            np.random.default_rng(settings.seed).integers(
                2**32, size=self.length, dtype=np.uint32
            )
            | 1
        )
        self.batches = list(
            pairwise([*range(0, self.length, settings.batch), self.length])
        )
        # Only one byte is stored, so different MinHash values still collide with probability 1/256.
        match_rate = settings.threshold + (1 - settings.threshold) / 256
        risk = settings.miss_probability / len(self.batches)
        self.fewest_matches = [
            min_required_matches(stop, match_rate, risk) for _, stop in self.batches
        ]

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the distinct shingle hashes of each text."""
        shingles, offsets = self._sets(texts)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text. Identical shingle sets have the same 128-bit digest."""
        shingles, offsets = self._sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        parities = np.zeros((len(texts), PARITY_WORDS), np.uint64)
        parity_indices = (
            offsets_to_segment_ids(offsets) * PARITY_WORDS
            + (shingles >> np.uint64(40)).view(np.int64) % PARITY_WORDS
        )
        np.bitwise_xor.at(
            parities.ravel(),
            parity_indices,
            np.uint64(1) << (shingles >> np.uint64(58)),
        )
        sketches = np.hstack(
            [self._signatures(shingles, offsets), parities.view(np.uint8)]
        )
        packed = to_binary_array(
            sketches.ravel(), np.arange(len(texts) + 1) * sketches.shape[1]
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, packed], ["n_shingles", "digest", "sketch"]
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, offsets = unique_per_segment(
            *Words.of(texts).shingles(self.settings.shingle_words)
        )
        return shingles, offsets

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Shingle hashes are already random, so multiplying by an odd number is a sufficient permutation.
        hashes32 = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        permuted = np.empty_like(hashes32)
        starts = offsets[non_empty]
        min_hashes = np.zeros((self.length, len(offsets) - 1), np.uint64)
        for row, multiplier in zip(min_hashes, self.multipliers, strict=True):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), starts
            )
        return splitmix64(min_hashes).astype(np.uint8).T


class Sketches:
    """Sketches and shingle set sizes for a batch of rows, laid out for pairwise comparison."""

    def __init__(self, hasher: MinHasher, sketches: pa.Array, sizes: np.ndarray):
        self.hasher, self.sizes = hasher, sizes
        matrix = flatten_binary_array(sketches)[0].reshape(len(sketches), -1)
        self.signatures = matrix[:, : hasher.length]
        self.parities = matrix[:, hasher.length :].copy().view(np.uint64)
        self.batches = [
            self.signatures[:, start:stop].copy() for start, stop in hasher.batches
        ]

    @cached_property
    def band_hashes(self) -> np.ndarray:
        """A 64-bit hash of each band, with shape (band, row)."""
        values = self.signatures.reshape(
            len(self.sizes), self.hasher.settings.bands, -1
        )
        return (
            values @ splitmix64(np.arange(1, values.shape[2] + 1, dtype=np.uint64))
        ).T.copy()

    def first_met(
        self, left_rows: np.ndarray, right_rows: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Return the indices of pairs with no collision before their given band, so each is compared only once."""
        pending = np.arange(len(left_rows))
        first_collisions = []
        for band, hashes in enumerate(self.band_hashes[: bands.max(initial=0) + 1]):
            in_band = bands[pending] == band
            first_collisions.append(pending[in_band])
            pending = pending[
                ~in_band & (hashes[left_rows[pending]] != hashes[right_rows[pending]])
            ]
        return np.concatenate(first_collisions)

    def survivors(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that may still meet the similarity threshold, most similar first.

        After each batch of signature values, pairs with too few cumulative matches are pruned. For the rest,
        the Hamming distance of the parity bits is a guaranteed lower bound on the symmetric difference size.
        """
        candidates = np.arange(len(left_rows))
        matches = np.zeros(len(left_rows), np.int64)
        for values, min_matches in zip(
            self.batches, self.hasher.fewest_matches, strict=True
        ):
            matches += (
                values.take(left_rows[candidates], 0)
                == values.take(right_rows[candidates], 0)
            ).sum(1, dtype=np.uint16)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        left_rows = left_rows[candidates]
        right_rows = right_rows[candidates]
        threshold = self.hasher.settings.exact_threshold
        hamming_distance = np.bitwise_count(
            self.parities.take(left_rows, 0) ^ self.parities.take(right_rows, 0)
        ).sum(1, dtype=np.int64)
        total_size = self.sizes[left_rows] + self.sizes[right_rows]
        min_diff = np.maximum(
            hamming_distance, abs(self.sizes[left_rows] - self.sizes[right_rows])
        )
        can_match = (total_size - min_diff) * threshold.denominator >= (
            total_size + min_diff
        ) * threshold.numerator
        return candidates[can_match][
            np.argsort((min_diff / total_size)[can_match], kind="stable")
        ]


def min_required_matches(n_compared: int, match_rate: float, risk: float) -> int:
    """Return the minimum match count for which the posterior P(rate >= ``match_rate``) is at least ``risk``.

    Under a uniform prior, m matches in n comparisons give the rate a Beta(m + 1, n - m + 1) posterior, whose
    upper tail equals the binomial probability of at most m successes in n + 1 trials.
    """
    trials = n_compared + 1
    successes = np.arange(n_compared + 2)
    log_binom = np.array([math.log(math.comb(trials, count)) for count in successes])
    pmf = np.exp(
        log_binom
        + successes * math.log(match_rate)
        + (trials - successes) * math.log1p(-match_rate)
    )
    return int(np.searchsorted(np.cumsum(pmf), risk))
