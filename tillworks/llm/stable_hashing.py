"""2-stable locality-sensitive hashing (LSH) of normalized vectors, with query-directed multi-probe search.

Each hash quantizes a Gaussian projection into equal-width slots (Datar et al., 2004), and a bucket combines one slot
from each of a table's hashes. A near neighbour outside the query's bucket most likely lies just across the slot
boundaries closest to the query. Probing buckets in that order (Lv et al., 2007) lets a few tables match the recall
of hundreds.
"""

import heapq
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

SLOT_WIDTH = 3.0
# Probability that two orthogonal unit vectors hash to the same slot at this width.
_RANDOM_COLLISION_PROBABILITY = 0.63


@dataclass(frozen=True)
class HashTables:
    """LSH parameters from which every task derives identical tables. With zero hashes there is a single bucket."""

    dimension: int
    tables: int = 1
    hashes: int = 0
    probes: int = 1

    def buckets(self, table_id: int, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector."""
        projections, multipliers = self._project(table_id, vectors)
        return np.floor(projections).astype(np.int64) @ multipliers

    def probed_buckets(self, table_id: int, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's own bucket, then its perturbed buckets, most likely to contain neighbours first."""
        projections, multipliers = self._project(table_id, vectors)
        slots = np.floor(projections)
        boundary_order = np.argsort(
            np.hstack([projections - slots, slots + 1 - projections]), axis=1
        )
        # A bucket id is linear in its slots, so crossing a boundary adds or subtracts one multiplier.
        bucket_deltas = np.concatenate([-multipliers, multipliers])[boundary_order]
        return (slots.astype(np.int64) @ multipliers)[
            :, None
        ] + bucket_deltas @ self._perturbations.T

    def _project(
        self, table_id: int, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(table_id)
        directions = rng.normal(size=(self.dimension, self.hashes))
        offsets = rng.random(self.hashes)
        # Scale by the largest component first so the norm of extreme vectors does not overflow or underflow.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        projections = (
            scaled
            @ directions
            / (SLOT_WIDTH * np.linalg.norm(scaled, axis=1, keepdims=True))
            + offsets
        )
        return projections, rng.integers(2**62, size=self.hashes)

    @cached_property
    def _perturbations(self) -> np.ndarray:
        sets = perturbation_sets(self.hashes, self.probes)
        return np.array(
            [np.bincount(boundaries, minlength=2 * self.hashes) for boundaries in sets],
            np.int64,
        )


def estimate_num_hashes(num_rows: int, rows_per_bucket: int) -> int:
    """Estimate the hashes per table needed for a query's bucket to hold about ``rows_per_bucket`` unrelated rows."""
    return max(
        0,
        round(
            math.log(rows_per_bucket / max(num_rows, 1), _RANDOM_COLLISION_PROBABILITY)
        ),
    )


def expected_border_distances(num_hashes: int) -> list[float]:
    """Return the expected squared distances from a query to its slot boundaries, in slot widths, nearest first."""
    near = [
        rank * (rank + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
        for rank in range(1, num_hashes + 1)
    ]
    far = [
        1 - rank / (num_hashes + 1) + squared_distance
        for rank, squared_distance in enumerate(near, 1)
    ]
    return near + far[::-1]


def perturbation_sets(num_hashes: int, max_sets: int) -> list[np.ndarray]:
    """Return up to ``max_sets`` sets of boundaries to cross, by ascending expected distance, with the empty set first.

    Boundaries are indexed by distance from the query, so the two boundaries of a slot have mirrored indices.
    """
    distances = expected_border_distances(num_hashes)
    sets = [()]
    heap = [(distances[0], (0,))] if num_hashes else []
    while heap and len(sets) < max_sets:
        score, boundaries = heapq.heappop(heap)
        if not any(
            len(distances) - 1 - boundary in boundaries for boundary in boundaries
        ):
            sets.append(boundaries)
        *prefix, last = boundaries
        if last + 1 < len(distances):
            heapq.heappush(
                heap,
                (score + distances[last + 1] - distances[last], (*prefix, last + 1)),
            )
            heapq.heappush(heap, (score + distances[last + 1], (*boundaries, last + 1)))
    return [np.array(perturbation, np.int64) for perturbation in sets]
