"""Choose packing patterns and their repeat counts from a histogram of chunk lengths.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). The cost
depends only on the capacity, not on the number of chunks in the histogram.
"""

from collections import Counter

import numpy as np

# The chunk lengths packed into one sequence, in descending order.
Pattern = tuple[int, ...]

# There are about capacity ** 2 / 12 patterns.
MAX_CAPACITY = 8192
PRICING_ROUNDS = 40
GRADIENT_STEPS = 60
ROUNDING_OFFSETS = (0.9, 0.5, 0.2, 0.0, -0.5)


def plan(histogram: np.ndarray) -> Counter[Pattern]:
    """Return pattern repeat counts that cover exactly ``histogram[n]`` chunks of each length ``n``.

    The capacity is the histogram's last index. Fitted counts are rounded, and the remaining chunks
    are packed by best fit. Rounding up works well for large counts, but for small ones it consumes
    short chunks that best fit needs, so the rounding that yields the fewest sequences is chosen.
    """
    patterns = enumerate_exact_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    active = np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
    rounded_repeats = (
        np.floor(repeats[active] + offset).clip(0) for offset in ROUNDING_OFFSETS
    )
    plans = (
        _complete_packing(patterns[active], counts, histogram)
        for counts in rounded_repeats
    )
    return min(plans, key=Counter.total)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all zero-padded patterns of up to three observed lengths that sum to the capacity."""
    capacity = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    patterns = [np.empty((0, 3), np.int16)]
    for longest in np.flatnonzero(histogram):
        remaining = capacity - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[is_available[middle] & is_available[remaining - middle]]
        patterns.append(
            np.array(
                [np.full_like(middle, longest), middle, remaining - middle], np.int16
            ).T
        )
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Only a working set of patterns is optimized. Each round groups patterns by their longest length
    and adds each group's steepest-descent pattern, which keeps the solution sparse enough to round.
    """
    repeats = np.zeros(len(patterns))
    groups = np.split(
        np.arange(len(patterns)), np.flatnonzero(np.diff(patterns[:, 0])) + 1
    )
    for _ in range(PRICING_ROUNDS if len(patterns) else 0):
        active = np.flatnonzero(repeats)
        residual = _shortfall(patterns[active], repeats[active], histogram)
        descent = sum(residual[lengths] for lengths in patterns.T)
        steepest = np.array([group[descent[group].argmax()] for group in groups])
        candidates = steepest[descent[steepest] > 1e-3]
        if not len(candidates):
            break
        working_set = np.union1d(active, candidates)
        repeats[working_set] = _projected_gradient_descent(
            patterns[working_set].astype(np.intp), repeats[working_set], histogram
        )
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Run best-fit-decreasing bin packing, processing identical sequences as a group."""
    capacity = len(histogram) - 1
    bins_by_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    bins_by_space[capacity].append(((), int(histogram.sum())))
    for length in map(int, np.flatnonzero(histogram)[::-1]):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if bins_by_space[free_space]
            )
            pattern, count = bins_by_space[free_space].pop()
            chunks_per_bin = min(free_space // length, remaining)
            n_extended = min(count, remaining // chunks_per_bin)
            bins_by_space[free_space - chunks_per_bin * length].append(
                (pattern + (length,) * chunks_per_bin, n_extended)
            )
            if n_extended < count:
                bins_by_space[free_space].append((pattern, count - n_extended))
            remaining -= chunks_per_bin * n_extended
    pattern_counts = Counter()
    for pattern, count in (
        entry for entries in bins_by_space[:capacity] for entry in entries
    ):
        pattern_counts[pattern] += count
    return pattern_counts


def _complete_packing(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    """Apply integer repeat counts, capped by available chunks, then pack the rest by best fit."""
    remaining = histogram.copy()
    pattern_counts = Counter()
    for lengths, requested in zip(patterns.tolist(), repeats):
        pattern = tuple(filter(None, lengths))
        available = min(
            remaining[length] // pattern.count(length) for length in pattern
        )
        pattern_counts[pattern] = int(min(requested, available))
        np.subtract.at(remaining, list(pattern), pattern_counts[pattern])
    return pattern_counts + best_fit_decreasing(remaining)


def _projected_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run projected gradient descent with momentum, using the largest safe step per pattern."""
    degree = np.bincount(patterns.ravel())
    degree[0] = 0
    step_size = 1 / degree[patterns].sum(axis=1)
    lookahead = repeats
    for iteration in range(GRADIENT_STEPS):
        descent = _shortfall(patterns, lookahead, histogram)[patterns].sum(axis=1)
        updated = np.maximum(lookahead + step_size * descent, 0)
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def _shortfall(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual
