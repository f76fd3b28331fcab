"""Plan sequence packing from a length histogram using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each size go into one sequence. A linear program (LP) chooses how often
to use each pattern. A knapsack subproblem finds the highest-value pattern at the LP's dual prices, and a
simplex pivot adds it to the basis. Runtime depends on the number of distinct sizes, not the number of pieces.
"""

from collections import Counter

import numpy as np

# Stop once the LP solution is provably within this relative gap of the optimum, or within half a sequence.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 12
_EPSILON = 1e-9

# The piece sizes in one sequence, in descending order.
Pattern = tuple[int, ...]


def plan_patterns(demand: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of sequences to pack with each pattern, so that every piece has exactly one slot."""
    if not demand:
        return {}
    sizes = np.array(sorted(demand))
    if sizes[0] < 1 or sizes[-1] > capacity:
        raise ValueError("every piece must hold a token and fit in a sequence")
    remaining = np.array([demand[size] for size in sizes.tolist()])
    patterns, usage = solve_relaxation(sizes, remaining, capacity)
    plan: Counter[Pattern] = Counter()

    def apply_pattern(pattern: np.ndarray, max_count: int) -> None:
        if (
            count := min(
                max_count, (remaining[pattern > 0] // pattern[pattern > 0]).min()
            )
        ) > 0:
            remaining[:] -= count * pattern
            plan[tuple(np.repeat(sizes, pattern)[::-1].tolist())] += int(count)

    # Round the LP solution down, then greedily pack the remainder (less than one sequence per size).
    for pattern, count in zip(patterns, np.floor(usage + 1e-6).astype(np.int64)):
        apply_pattern(pattern, count)
    while remaining.any():
        apply_pattern(
            _find_fullest_pattern(sizes, remaining, capacity), remaining.max()
        )
    return dict(plan)


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (rows of counts) and fractional usage that meet the demand with the fewest sequences.

    Every iteration is feasible, so hitting the pivot limit can add padding but never drops a piece.
    """
    patterns, usage = _build_greedy_basis(sizes, demand, capacity)
    basis_inverse = np.linalg.inv(patterns.T)
    lower_bound = sizes @ demand / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        pattern = find_best_pattern(sizes, dual_prices, capacity)
        objective = usage.sum()
        pattern_value = pattern @ dual_prices
        lower_bound = max(lower_bound, objective / max(pattern_value, 1.0))
        if objective - lower_bound <= max(_OPTIMALITY_GAP * objective, 0.5):
            break
        direction = basis_inverse[:, pattern > 0] @ pattern[pattern > 0]
        ratios = np.where(
            direction > 1e-7, (usage + _EPSILON) / direction.clip(1e-7), np.inf
        )
        leaving = ratios.argmin()
        step = usage[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-13)
        basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        usage = (usage - step * direction).clip(0)
        patterns[leaving], usage[leaving], basis_inverse[leaving] = (
            pattern,
            step,
            pivot_row,
        )
    return patterns, usage


def find_best_pattern(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the count of each size. ``sizes`` must be ascending."""
    price_by_size = np.full(capacity + 1, -np.inf)
    price_by_size[sizes] = dual_prices
    # For each exact total length, track the best value and the last size added to reach it.
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, np.int64)
    for length in range(1, capacity + 1):
        candidates = best_value[:length] + price_by_size[length:0:-1]
        prev_length = candidates.argmax()
        best_value[length], last_size[length] = (
            candidates[prev_length],
            length - prev_length,
        )
    counts = np.zeros(capacity + 1, np.int64)
    length = best_value.argmax()
    while length:
        counts[last_size[length]] += 1
        length -= last_size[length]
    return counts[sizes]


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run fractional first-fit decreasing. Each pattern exhausts one size, so the patterns are linearly independent."""
    remaining = demand.astype(np.float64)
    is_active = np.ones(len(sizes), bool)
    patterns = np.zeros((len(sizes), len(sizes)), np.int64)
    usage = np.zeros(len(sizes))
    for i, pattern in enumerate(patterns):
        free_capacity = capacity
        while len(candidates := np.flatnonzero(is_active & (sizes <= free_capacity))):
            pattern[candidates[-1]], free_capacity = divmod(
                free_capacity, sizes[candidates[-1]]
            )
        usage_limits = np.where(pattern > 0, remaining / pattern.clip(1), np.inf)
        usage[i], is_active[usage_limits.argmin()] = usage_limits.min(), False
        remaining = (remaining - usage[i] * pattern).clip(0)
    return patterns, usage


def _find_fullest_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the fullest pattern that includes the largest remaining piece, using a bitset subset-sum search."""
    pattern = np.zeros(len(sizes), np.int64)
    largest_idx = np.flatnonzero(remaining)[-1]
    pattern[largest_idx], free_capacity = 1, int(capacity - sizes[largest_idx])
    candidates = np.repeat(
        np.arange(len(sizes)), np.minimum(remaining - pattern, free_capacity // sizes)
    )[::-1]
    reachable_sums = [1]
    for size in sizes[candidates].tolist():
        reachable_sums.append(
            (reachable_sums[-1] | reachable_sums[-1] << size)
            & ((2 << free_capacity) - 1)
        )
        if reachable_sums[-1] >> free_capacity:
            break
    target_sum = reachable_sums[-1].bit_length() - 1
    for i in reversed(range(len(reachable_sums) - 1)):
        if not reachable_sums[i] >> target_sum & 1:
            pattern[candidates[i]] += 1
            target_sum -= int(sizes[candidates[i]])
    return pattern
