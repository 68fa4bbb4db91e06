"""Plan the bin packing of chunks into sequences, using only a histogram of chunk sizes.

This is histogram packing by non-negative least squares (Krell et al., 2021). Its cost and output
size depend on the bin capacity, not on the number of chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_depth: int
) -> dict[Pattern, int]:
    """Return a repeat count for each pattern of sizes, so that every chunk has exactly one slot.

    Repeat counts are fitted to the histogram over all patterns of up to `max_depth` sizes that fill
    a bin. They are rounded and capped by the available chunks; the remainder is packed by best fit.
    """
    remaining = Counter(histogram)
    patterns = [
        p
        for p in exact_patterns(capacity, max_depth, capacity)
        if set(p) <= remaining.keys()
    ]
    packing_matrix = np.zeros((capacity + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(packing_matrix[:, column], list(pattern), 1)
    # Weight by size: a large leftover chunk wastes more space than a small one, which fills a gap.
    weights = np.sqrt(np.arange(capacity + 1))
    target_counts = np.array([remaining[size] for size in range(capacity + 1)], float)
    repeats = solve_non_negative(
        packing_matrix * weights[:, None], target_counts * weights
    )

    plan: Counter[Pattern] = Counter()
    for column in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        size_counts = Counter(patterns[column])
        count = min(
            round(repeats[column]),
            *(remaining[size] // n for size, n in size_counts.items()),
        )
        plan[patterns[column]] = count
        remaining.subtract({size: n * count for size, n in size_counts.items()})
    return dict(plan + best_fit_decreasing(+remaining, capacity))


def exact_patterns(capacity: int, max_depth: int, max_size: int) -> Iterator[Pattern]:
    """Yield descending tuples of at most `max_depth` sizes <= `max_size` that sum to `capacity`."""
    if capacity == 0:
        yield ()
    for size in range(min(capacity, max_size), 0, -1):
        if size * max_depth < capacity:
            break
        for rest in exact_patterns(capacity - size, max_depth - 1, size):
            yield size, *rest


def solve_non_negative(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes the norm of `matrix @ x - target` (Lawson and Hanson, 1974).

    This active-set method selects at most one column per row, which keeps rounding error small.
    """
    solution = np.zeros(matrix.shape[1])
    support = np.empty(0, int)
    residual = target
    tolerance = 1e-9 * np.abs(target @ matrix).max(initial=0)
    while (neg_gradient := residual @ matrix).max(initial=0) > tolerance:
        support = np.union1d(support, [neg_gradient.argmax()])
        while True:
            basis = matrix[:, support]
            unconstrained = np.linalg.solve(basis.T @ basis, target @ basis)
            current = solution[support]
            if (unconstrained >= 0).all():
                break
            # Move towards the unconstrained optimum until a coefficient reaches zero, and drop it.
            steps = np.divide(
                current,
                current - unconstrained,
                np.full(len(support), np.inf),
                where=unconstrained < 0,
            )
            solution[support] = np.maximum(
                current + steps.min() * (unconstrained - current), 0
            )
            solution[support[steps.argmin()]] = 0
            support = np.delete(support, steps.argmin())
        solution[support] = unconstrained
        prev_residual = residual
        residual = target - basis @ unconstrained
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return solution


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Pack chunks, largest first, into the fullest bin that fits, batching identical bins."""
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = next(
                (space for space in range(size, capacity) if bins_by_free_space[space]),
                capacity,
            )
            pattern, num_bins = (
                bins_by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            chunks_per_bin = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // chunks_per_bin)
            if pattern and num_filled < num_bins:
                bins_by_free_space[free_space].append((pattern, num_bins - num_filled))
            bins_by_free_space[free_space - chunks_per_bin * size].append(
                (pattern + (size,) * chunks_per_bin, num_filled)
            )
            remaining -= chunks_per_bin * num_filled
    plan: Counter[Pattern] = Counter()
    for entries in bins_by_free_space.values():
        for pattern, num_bins in entries:
            plan[pattern] += num_bins
    return plan
