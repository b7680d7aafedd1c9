"""Hashed word shingle sets, tensored MinHash LSH keys, and exact blockwise set comparison."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

Counts = TypeVar("Counts", Column, np.ndarray)

HASHES_PER_HALF = 4
_SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of at least ``threshold`` on ``shingle_words``-word shingles."""

    shingle_words: int
    threshold: Fraction

    def shingles(self, text: str) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes. A text shorter than the shingle size is one shingle."""
        # On bytes, lower() and split() only handle A-Z and ASCII whitespace.
        words = text.encode().lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return hashes.view(np.int64)
        num_windows = max(len(words) - self.shingle_words + 1, 1)
        sorted_shingles = np.sort(
            _combine(
                [
                    hashes[i : i + num_windows]
                    for i in range(len(words) - num_windows + 1)
                ]
            )
        )
        return sorted_shingles[
            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        ]

    def holds(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )


@dataclass(frozen=True)
class TensoredBands:
    """Tensored LSH with ``halves`` half-keys of a few MinHash values each. Each pair of half-keys keys one hash table.

    m half-keys give m(m - 1) / 2 tables, so the signature length grows only with the square root of the table count
    (Andoni and Indyk, 2006). Two sets collide in some table if and only if at least two of their half-keys match.
    """

    halves: int

    @classmethod
    def reaching(cls, threshold: float, max_miss_rate: float) -> Self:
        """Return the smallest configuration whose false negative rate at the threshold is at most ``max_miss_rate``."""
        return next(
            bands
            for bands in map(cls, count(2))
            if bands.miss_rate(threshold) <= max_miss_rate
        )

    def miss_rate(self, jaccard: float) -> float:
        match_prob = jaccard**HASHES_PER_HALF
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)

    def half_keys(self, shingles: np.ndarray) -> np.ndarray:
        hashes = shingles.astype(np.uint32)
        signature = np.full(len(self._permutations), np.iinfo(np.uint32).max, np.uint32)
        for i in range(0, len(hashes), _SHINGLES_PER_STEP):
            signature = np.minimum(
                signature,
                (self._permutations * hashes[i : i + _SHINGLES_PER_STEP]).min(axis=1),
            )
        return _combine(
            [
                np.arange(self.halves, dtype=np.uint64),
                *signature.reshape(HASHES_PER_HALF, self.halves),
            ]
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Random odd multipliers. Multiplying by an odd number permutes the 32-bit integers."""
        return (
            np.random.default_rng(0).integers(
                2**32, size=(self.halves * HASHES_PER_HALF, 1), dtype=np.uint32
            )
            | 1
        )


def pairwise_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    common_shingles = np.intersect1d(pc.list_flatten(left), pc.list_flatten(right))
    sides = [(len(sets), *_entries(sets, common_shingles)) for sets in (left, right)]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), _SHINGLES_PER_STEP):
        batch_size = min(_SHINGLES_PER_STEP, len(common_shingles) - start)
        indicators = [
            np.zeros((num_sets, batch_size), np.float32) for num_sets, _, _ in sides
        ]
        for indicator, (_, set_indices, shingle_indices) in zip(
            indicators, sides, strict=True
        ):
            batch = slice(
                *np.searchsorted(shingle_indices, [start, start + batch_size])
            )
            indicator[set_indices[batch], shingle_indices[batch] - start] = 1
        intersection_sizes += (indicators[0] @ indicators[1].T).astype(np.int64)
    return intersection_sizes


def _entries(
    sets: pa.ChunkedArray, common_shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and shingle index of every occurrence of a common shingle, sorted by shingle."""
    shingles = pc.list_flatten(sets).to_numpy()
    set_indices = pc.list_parent_indices(sets).to_numpy()
    match_indices = np.flatnonzero(np.isin(shingles, common_shingles))
    match_indices = match_indices[np.argsort(shingles[match_indices])]
    return set_indices[match_indices], np.searchsorted(
        common_shingles, shingles[match_indices]
    )


def _combine(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays element-wise into order-sensitive 64-bit hashes."""
    state = np.zeros(len(arrays[0]), np.uint64)
    for array in arrays:
        state += array
        state *= np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(32)
    return state.view(np.int64)
