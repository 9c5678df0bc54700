"""Plan which piece lengths to pack into each sequence, using only the length histogram.

This follows Krell et al., "Efficient sequence packing without cross-contamination" (2021). Time
and memory depend on the capacity, not on the number of pieces.
"""

import bisect
import math
from collections import defaultdict

import numpy as np

PackingPlan = list[tuple[tuple[int, ...], int]]

FIT_STEPS = 100
# The pattern count is quadratic in the number of distinct lengths. Above this many lengths,
# patterns are subsampled. The fit then has fewer options, but every piece is still packed.
FULLY_PAIRED_LENGTHS = 2048


def build_packing_plan(histogram: np.ndarray) -> PackingPlan:
    """Return ``(pattern, repeats)`` pairs with exactly ``histogram[n]`` slots of length ``n``.

    The histogram's last index is the capacity. Full patterns use their rounded fitted repeat
    counts, capped by the pieces available. The remaining pieces are packed by best fit.
    """
    remaining = histogram.tolist()
    patterns = enumerate_full_patterns(histogram)
    plan = []
    for pattern, target_repeats in _round_to_plan(
        patterns, fit_pattern_repeats(patterns, histogram)
    ):
        repeats = min(
            target_repeats,
            *(remaining[length] // pattern.count(length) for length in pattern)
        )
        if repeats:
            plan.append((pattern, repeats))
            for length in pattern:
                remaining[length] -= repeats
    return plan + pack_best_fit(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate combinations of up to three observed lengths that exactly fill a sequence.

    The result has three rows and one column per pattern, with 0 for an unused slot.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)[::-1]
    stride = max(math.ceil(((len(lengths) - 1) / FULLY_PAIRED_LENGTHS) ** 2), 1)
    patterns = []
    for first in lengths:
        remaining = capacity - first
        second = lengths[
            (lengths <= min(first, remaining)) & (2 * lengths >= remaining)
        ]
        second = second[is_present[remaining - second]][::stride]
        patterns.append(
            np.stack([np.full_like(second, first), second, remaining - second])
        )
    return np.hstack(patterns)


def fit_pattern_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Each length's squared error is divided by its count. Multiplicative updates (Daube-Witherspoon
    and Muehllehner, 1986) never increase the error and need no explicit matrix.
    """

    def sum_ratios_per_pattern(slot_counts: np.ndarray) -> np.ndarray:
        return np.append(0, slot_counts[1:] / np.maximum(histogram[1:], 1))[
            patterns
        ].sum(axis=0)

    target, repeats = sum_ratios_per_pattern(histogram), np.ones(patterns.shape[1])
    for _ in range(steps):
        slot_counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        repeats *= target / sum_ratios_per_pattern(slot_counts)
    return repeats


def pack_best_fit(histogram: list[int]) -> PackingPlan:
    """Pack pieces by best-fit decreasing, processing sequences with the same pattern together."""
    capacity = len(histogram) - 1
    free_sizes = []
    patterns_by_free_size = defaultdict(list)

    def add_pattern(pattern: tuple[int, ...], repeats: int) -> None:
        if repeats:
            free_size = capacity - sum(pattern)
            if not patterns_by_free_size[free_size]:
                bisect.insort(free_sizes, free_size)
            patterns_by_free_size[free_size].append((pattern, repeats))

    add_pattern((), sum(histogram))
    for length in range(capacity, 0, -1):
        count = histogram[length]
        while count:
            free_size = free_sizes[bisect.bisect_left(free_sizes, length)]
            pattern, repeats = patterns_by_free_size[free_size].pop()
            if not patterns_by_free_size[free_size]:
                free_sizes.remove(free_size)
            pieces_per_sequence = min(free_size // length, count)
            num_sequences = min(repeats, count // pieces_per_sequence)
            add_pattern(pattern, repeats - num_sequences)
            add_pattern(pattern + (length,) * pieces_per_sequence, num_sequences)
            count -= num_sequences * pieces_per_sequence
    return [
        entry
        for entries in patterns_by_free_size.values()
        for entry in entries
        if entry[0]
    ]


def _round_to_plan(patterns: np.ndarray, repeats: np.ndarray) -> PackingPlan:
    """Round repeat counts using their cumulative sum, so that small fractions are not lost."""
    rounded = np.diff(np.round(np.cumsum(repeats)), prepend=0).astype(np.int64)
    selected = zip(
        patterns.T[rounded > 0].tolist(), rounded[rounded > 0].tolist(), strict=True
    )
    return [(tuple(filter(None, pattern)), count) for pattern, count in selected]
