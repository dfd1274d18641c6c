"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The cost depends on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many buckets for the fit. The layouts then use the exact lengths.
LENGTH_CLASSES = 256
# Maximum copies of a pattern's first length. With its two other lengths, a pattern holds up to eight pieces.
MAX_COPIES = 6
# Cost of a full sequence of padding in the fit, relative to one unplaced piece.
PADDING_WEIGHT = 0.02


class Layout(NamedTuple):
    """A layout shared by ``sequences`` sequences. ``pieces`` maps each length to its count, in packing order."""

    sequences: int
    pieces: dict[int, int]


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts with exactly one slot for each piece in the histogram.

    Enumerates patterns of a few lengths that fit in a sequence, fits their repeat counts to the histogram
    and rounds down. Residual pieces fill the remaining space and then new sequences, best-fitting piece
    first.

    Exact lengths may leave a few tokens of padding in a pattern. Deferring such a sequence to the residual
    pass helps when short pieces are plentiful, but not when they are scarce. Several padding limits are
    therefore tried, and the plan with the fewest sequences is returned. Ties go to the most lenient limit.
    """
    bucket_width = -(-capacity // LENGTH_CLASSES)
    num_buckets = capacity // bucket_width
    counts = np.zeros(num_buckets + 1)
    for length, count in histogram.items():
        counts[min(-(-length // bucket_width), num_buckets)] += count
    patterns = enumerate_patterns(np.flatnonzero(counts), num_buckets)
    fitted_patterns = [
        (
            sorted(
                (size * bucket_width for size in [first] * copies + others if size),
                reverse=True,
            ),
            int(repeats + 1e-6),
        )
        for idx, repeats in fit_repeats(patterns, counts).items()
        for copies, first, *others in [patterns[idx].tolist()]
    ]
    fitted_patterns.sort(reverse=True)

    def build_plan(max_padding: int) -> list[Layout]:
        unplaced = _UnplacedPieces(histogram, capacity)
        layouts = [
            layout
            for slots, repeats in fitted_patterns
            for layout in unplaced.fill(slots, repeats, max_padding)
        ]
        return layouts + list(unplaced.fill([], sum(histogram.values()), capacity))

    return min(
        map(build_plan, (capacity, bucket_width // 4, 0)),
        key=lambda plan: sum(layout.sequences for layout in plan),
    )


def enumerate_patterns(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return all ``(copies, first, second, third)`` rows whose sizes sum to the capacity. Size 0 is an empty slot.

    Not every piece can be part of a full sequence, so each size also gets a padded pattern of as many copies as fit.
    """
    optional_sizes = np.concatenate([[0], sizes])
    copies, first, second = (
        grid.ravel()
        for grid in np.meshgrid(np.arange(1, MAX_COPIES + 1), sizes, optional_sizes)
    )
    third = capacity - copies * first - second
    is_exact_fit = (
        np.isin(third, optional_sizes)
        & (second >= third)
        & ((copies > 1) | (first >= second))
    )
    is_padded = (second == 0) & (0 < third) & (third < first)
    patterns = np.stack([copies, first, second, third], axis=1)
    return np.concatenate([patterns[is_exact_fit], patterns[is_padded] * [1, 1, 0, 0]])


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> dict[int, float]:
    """Fit the patterns to the per-size counts and return the positive repeat counts, keyed by pattern index.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are sizes, so little is
    lost in rounding. Only the active patterns are materialized as a matrix. The entry for size 0 represents
    padding, whose target count is zero.
    """
    copies, first, second, third = patterns.T.copy()
    padding = PADDING_WEIGHT * (
        1 - (copies * first + second + third) / (len(counts) - 1)
    )

    def build_usage_matrix(selected: np.ndarray) -> np.ndarray:
        usage = np.zeros((len(selected), len(counts)))
        rows = np.arange(len(selected))
        for sizes, multiplicity in ((first, copies[selected]), (second, 1), (third, 1)):
            usage[rows, sizes[selected]] += multiplicity
        usage[:, 0] = padding[selected]
        return usage

    active, repeats, residual = np.arange(0), np.zeros(0), counts.astype(float)
    while len(patterns):
        unplaced = np.append(0.0, residual[1:])
        gains = (
            copies * unplaced[first]
            + unplaced[second]
            + unplaced[third]
            + padding * residual[0]
        )
        if gains.max() <= 1e-7 * counts.max():
            break
        active, repeats = np.append(active, gains.argmax()), np.append(repeats, 0.0)
        while True:
            usage = build_usage_matrix(active)
            solution = np.linalg.solve(usage @ usage.T, usage @ counts)
            if not len(infeasible := np.flatnonzero(solution < 0)):
                break
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - solution[infeasible]
            )
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
            active, repeats = (
                np.delete(values, infeasible[step_sizes.argmin()])
                for values in (active, repeats)
            )
        previous_error, repeats, residual = (
            residual @ residual,
            solution,
            counts - solution @ usage,
        )
        if residual @ residual >= previous_error:
            break
    return {
        idx: count
        for idx, count in zip(active.tolist(), repeats.tolist())
        if count > 1e-6
    }


class _UnplacedPieces:
    """Counts of the pieces not yet assigned to a sequence, by exact length."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._left = +Counter(histogram)
        self._lengths = sorted(self._left)
        self._capacity = capacity

    def fill(
        self, slots: Sequence[int], repeats: int, max_padding: int
    ) -> Iterator[Layout]:
        """Consume pieces for up to ``repeats`` sequences, batching as many identical ones as the counts allow.

        Stops at the first sequence that would need more than ``max_padding`` tokens of padding.
        """
        while repeats and self._lengths:
            pieces = self._choose(slots)
            if (
                sum(length * count for length, count in pieces.items())
                < self._capacity - max_padding
            ):
                return
            num_sequences = min(
                repeats,
                *(self._left[length] // count for length, count in pieces.items()),
            )
            for length, count in pieces.items():
                self._left[length] -= num_sequences * count
                if not self._left[length]:
                    self._lengths.remove(length)
            repeats -= num_sequences
            yield Layout(num_sequences, pieces)

    def _choose(self, slots: Sequence[int]) -> dict[int, int]:
        """Select the longest piece that fits each slot, carrying unused space forward, then fill the rest greedily."""
        pieces: Counter[int] = Counter()
        free_tokens = self._capacity
        reserved_tokens = sum(slots)
        for slot in slots:
            reserved_tokens -= slot
            if length := self._longest(free_tokens - reserved_tokens, pieces):
                pieces[length] += 1
                free_tokens -= length
        while length := self._longest(free_tokens, pieces):
            count = min(free_tokens // length, self._left[length] - pieces[length])
            pieces[length] += count
            free_tokens -= count * length
        return dict(pieces)

    def _longest(self, max_length: int, selected: Counter[int]) -> int:
        candidates = (
            self._lengths[idx]
            for idx in reversed(range(bisect_right(self._lengths, max_length)))
        )
        return next(
            (length for length in candidates if self._left[length] > selected[length]),
            0,
        )
