"""Plan sequence packing using only the histogram of chunk lengths.

Lengths are binned into a small number of classes, and every pattern of a few classes that fills a sequence is
enumerated. Non-negative least squares finds the repeat count of each pattern that best fits the histogram (Krell et
al., 2021). The counts are rounded, the patterns are filled with actual lengths that need no padding, and the fit is
repeated on the remainder. Leftover chunks are packed with best-fit decreasing. Identical sequences are processed as
a group, so runtime and plan size depend on the capacity rather than the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Container, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

NUM_LENGTH_CLASSES = 64

# The length classes of the chunks in one sequence, in descending order.
Pattern = tuple[int, ...]


class Layout(NamedTuple):
    """``repeats`` identical sequences, each with runs of (length, chunk count) followed by ``room`` unused tokens."""

    room: int
    repeats: int
    runs: tuple[tuple[int, int], ...]


class _ChunkPool:
    """Counts of unassigned chunks by length."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self._lengths = sorted(self.counts)

    def longest_within(self, limit: int) -> int | None:
        index = bisect_right(self._lengths, limit)
        return self._lengths[index - 1] if index else None

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if count and not self.counts[length]:
            del self._lengths[bisect_left(self._lengths, length)]


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, depth: int = 4
) -> list[Layout]:
    """Return layouts containing exactly the chunks in ``histogram``, fitting patterns of at most ``depth`` chunks."""
    pool = _ChunkPool(histogram)
    layouts = []
    unfillable = set()
    while selected_patterns := _select_patterns(pool, capacity, depth, unfillable):
        for pattern, (slots, repeats) in selected_patterns.items():
            new_layouts = list(_fill_pattern(slots, repeats, pool, capacity))
            layouts += new_layouts
            if sum(layout.repeats for layout in new_layouts) < repeats:
                unfillable.add(pattern)
    return _pack_remaining_chunks(layouts, pool, capacity)


def enumerate_patterns(
    capacity: float, depth: int, sizes: Sequence[float]
) -> Iterator[Pattern]:
    """Yield all patterns of at most ``depth`` classes that fill ``capacity``, given descending mean class ``sizes``."""
    for i, size in enumerate(sizes):
        if round(size) == round(capacity):
            yield (round(size),)
        elif depth > 1 and size < capacity <= depth * size + 1:
            yield from (
                (round(size), *suffix)
                for suffix in enumerate_patterns(capacity - size, depth - 1, sizes[i:])
            )


def fit_patterns(
    demand: Mapping[float, int], capacity: int, depth: int, excluded: Container = ()
) -> dict[Pattern, float]:
    """Return the repeat counts of full patterns that best fit ``demand``, the chunk count per mean class size."""
    patterns = [
        p
        for p in enumerate_patterns(capacity, depth, sorted(demand, reverse=True))
        if p not in excluded
    ]
    if not patterns:
        return {}
    usage = np.array(
        [np.bincount(pattern, minlength=capacity + 1) for pattern in patterns]
    ).T[list(map(round, demand))]
    # Measure the residual in tokens: leftover short chunks are easy to pack later, but long ones are not.
    sizes = np.array(list(demand))
    repeats = non_negative_least_squares(
        usage * sizes[:, None], sizes * list(demand.values())
    )
    return {patterns[i]: float(repeats[i]) for i in np.flatnonzero(repeats)}


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 minimizing the norm of ``matrix @ x - target``, using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    residual = np.linalg.norm(target)
    while True:
        trial, active = solution.copy(), solution > 0
        active[
            np.argmax(
                np.where(active, -np.inf, matrix.T @ (target - matrix @ solution))
            )
        ] = True
        while True:
            unconstrained = np.zeros_like(trial)
            unconstrained[active] = np.linalg.lstsq(matrix[:, active], target)[0]
            if not len(negative_indices := np.flatnonzero(unconstrained < 0)):
                break
            step_sizes = trial[negative_indices] / (
                trial[negative_indices] - unconstrained[negative_indices]
            )
            trial = np.maximum(trial + step_sizes.min() * (unconstrained - trial), 0)
            active[negative_indices[step_sizes.argmin()]] = False
        if (
            new_residual := np.linalg.norm(target - matrix @ unconstrained)
        ) >= residual - 1e-12 * np.linalg.norm(target):
            return solution
        solution, residual = unconstrained, new_residual


def _select_patterns(
    pool: _ChunkPool, capacity: int, depth: int, excluded: Container
) -> dict[Pattern, tuple[list, int]]:
    """Return the patterns that best fit the pool, each with candidate lengths per slot and a rounded repeat count."""
    num_classes = min(NUM_LENGTH_CLASSES, capacity)
    lengths_by_class = [[] for _ in range(num_classes + 1)]
    for length in sorted(
        +pool.counts, key=lambda length: (-pool.counts[length], -length)
    ):
        lengths_by_class[round(length * num_classes / capacity)].append(length)
    demand = {}
    for lengths in filter(None, lengths_by_class[1:]):
        counts = [pool.counts[length] for length in lengths]
        demand[float(np.average(lengths, weights=counts)) * num_classes / capacity] = (
            sum(counts)
        )
    return {
        pattern: ([lengths_by_class[size] for size in pattern], round(repeats))
        for pattern, repeats in fit_patterns(
            demand, num_classes, depth, excluded
        ).items()
        if round(repeats)
    }


def _fill_pattern(
    slots: list[list[int]], repeats: int, pool: _ChunkPool, capacity: int
) -> Iterator[Layout]:
    """Take up to ``repeats`` full sequences from the pool, reusing each combination of lengths as often as possible."""
    # The last slot's length is determined by the others, so assign it to the class least dominated by one length.
    sorted_slots = sorted(
        slots,
        key=lambda slot: -pool.counts[slot[0]] / (sum(map(pool.counts.get, slot)) + 1),
    )
    fills = _iter_exact_fills(sorted_slots[:-1], pool, capacity, exhausted=set())
    while repeats and (runs := Counter(next(fills, ()))):
        if num_sequences := min(
            repeats,
            *(pool.counts[length] // num_chunks for length, num_chunks in runs.items()),
        ):
            for length, num_chunks in runs.items():
                pool.take(length, num_chunks * num_sequences)
            repeats -= num_sequences
            yield Layout(0, num_sequences, tuple(runs.items()))


def _iter_exact_fills(
    slots: list[list[int]], pool: _ChunkPool, capacity: int, exhausted: set
) -> Iterator[tuple[int, ...]]:
    """Yield combinations of available lengths that sum to ``capacity``: one per slot, plus one for the remainder.

    The last length absorbs the rounding error of the others. The pool only shrinks, so exhausted states are memoized.
    """
    if not slots:
        yield from [(capacity,)] if pool.counts[capacity] else []
    elif (len(slots), capacity) not in exhausted:
        for length in slots[0]:
            suffixes = _iter_exact_fills(slots[1:], pool, capacity - length, exhausted)
            while pool.counts[length] and (suffix := next(suffixes, None)):
                yield length, *suffix
        exhausted.add((len(slots), capacity))


def _pack_remaining_chunks(
    layouts: list[Layout], pool: _ChunkPool, capacity: int
) -> list[Layout]:
    """Pack the remaining chunks with best-fit decreasing, processing identical sequences as a group."""
    sorted_layouts = sorted(layouts)
    while length := pool.longest_within(capacity):
        num_remaining = pool.counts[length]
        index = bisect_left(sorted_layouts, (length,))
        best_fit = (
            sorted_layouts.pop(index)
            if index < len(sorted_layouts)
            else Layout(capacity, num_remaining, ())
        )
        num_chunks = min(best_fit.room // length, num_remaining)
        num_sequences = min(best_fit.repeats, num_remaining // num_chunks)
        pool.take(length, num_chunks * num_sequences)
        insort(
            sorted_layouts,
            Layout(
                best_fit.room - num_chunks * length,
                num_sequences,
                (*best_fit.runs, (length, num_chunks)),
            ),
        )
        if best_fit.runs and num_sequences < best_fit.repeats:
            insort(
                sorted_layouts,
                best_fit._replace(repeats=best_fit.repeats - num_sequences),
            )
    return sorted_layouts
