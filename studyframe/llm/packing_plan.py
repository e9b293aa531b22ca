"""Plan how to bin-pack pieces into sequences, using only the histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
minimizes the number of configurations needed to cover the histogram (Gilmore and Gomory, 1961). It is solved
by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each length has a price, a knapsack solver finds
the highest-priced configuration, and the prices of the lengths it covers decay by a factor. The fractional
solution is then rounded to an integer one. Time and memory depend on the capacity, not on the corpus size.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product

import numpy as np

Pattern = tuple[int, ...]

# Above this many distinct lengths, lengths are rounded up to a grid before solving (Karmarkar and Karp, 1982).
_MAX_CLASSES = 128
_PRICING_ROUNDS_PER_CLASS = 16
_MIN_PRICING_ROUNDS = 400
_PRICE_DECAY = 0.1
_REOPENED_SHARES = (0, 0.002, 0.01, 0.03, 0.1, 0.2, 0.4)


def solve_bounded_knapsack(
    sizes: np.ndarray, limits: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count of each size, up to its limit, that maximizes the total price within ``capacity``."""
    best = np.zeros(capacity + 1)
    choices = []
    for item, (size, remaining, price) in enumerate(
        zip(sizes.tolist(), limits.tolist(), prices.tolist(), strict=True)
    ):
        # Binary splitting: bundles of 1, 2, 4, ... items can represent every count up to the limit.
        quantity = 1
        while remaining:
            quantity = min(quantity, remaining)
            candidate = best[: capacity + 1 - quantity * size] + quantity * price
            choices.append(
                (item, quantity, quantity * size, candidate > best[quantity * size :])
            )
            np.maximum(best[quantity * size :], candidate, out=best[quantity * size :])
            remaining = remaining - quantity
            quantity = 2 * quantity
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    for item, quantity, size, selected in reversed(choices):
        if size <= free_space and selected[free_space - size]:
            counts[item] += quantity
            free_space -= size
    return counts


def solve_configurations(
    demand: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Return the fractional usage of each configuration in a packing that approximately covers ``demand``."""
    sizes, counts = (
        np.array(column)
        for column in zip(*sorted(demand.items(), reverse=True), strict=True)
    )
    limits = np.minimum(counts, capacity // sizes)
    num_rounds = max(_MIN_PRICING_ROUNDS, _PRICING_ROUNDS_PER_CLASS * len(sizes))
    coverage = np.zeros(len(sizes))
    usage: Counter[Pattern] = Counter()
    for round_idx in range(num_rounds):
        configuration = solve_bounded_knapsack(
            sizes,
            limits,
            sizes * np.exp(-_PRICE_DECAY * (coverage - coverage.min())),
            capacity,
        )
        # Use just enough copies to cover the demand for the bottleneck length once.
        copies = 1 / (configuration / counts).max()
        coverage += copies * configuration / counts
        # The first half of the rounds is a warm-up that lets the prices stabilize.
        if 2 * round_idx >= num_rounds:
            usage[tuple(np.repeat(sizes, configuration).tolist())] += copies
    coverage_factor = sum(
        sum(pattern) * copies for pattern, copies in usage.items()
    ) / (sizes @ counts)
    return {pattern: copies / coverage_factor for pattern, copies in usage.items()}


class _PackingState:
    """Tracks the unassigned pieces and the sequences packed so far."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.left = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self.left)
        self.capacity = capacity
        self.sequences: Counter[Pattern] = Counter()

    def _best_fit(self, free_space: int, selected: Counter[int]) -> int:
        """Add the longest available piece that fits to ``selected`` and return its length, or 0 if none fits."""
        for position in reversed(range(bisect_right(self.lengths, free_space))):
            length = self.lengths[position]
            if self.left[length] > selected[length]:
                selected[length] += 1
                return length
        return 0

    def fill(self, slots: Pattern, copies: float, max_padding: int) -> None:
        """Pack up to ``copies`` sequences, applying best fit to each slot and then to the remaining space.

        Unused space in a slot carries over to the next one. Packing stops if a sequence would have more
        than ``max_padding`` unused positions.
        """
        while copies > 0 and self.lengths:
            selected: Counter[int] = Counter()
            used = budget = 0
            for slot in slots[:-1]:
                budget += slot
                used += self._best_fit(budget - used, selected)
            while length := self._best_fit(self.capacity - used, selected):
                used += length
            if self.capacity - used > max_padding:
                return
            num_packed = min(
                copies,
                *(self.left[length] // count for length, count in selected.items()),
            )
            self.sequences[
                tuple(sorted(selected.elements(), reverse=True))
            ] += num_packed
            copies -= num_packed
            for length, count in selected.items():
                self.left[length] -= num_packed * count
                if not self.left[length]:
                    self.lengths.remove(length)

    def reopened(self, fraction: float) -> _PackingState:
        """Return a copy with ``fraction`` of the sequences unpacked, starting with those with the shortest pieces."""
        unassigned = Counter(self.left)
        sequences = self.sequences.copy()
        num_to_unpack = math.ceil(fraction * sequences.total())
        for pattern in sorted(sequences, key=lambda lengths: lengths[::-1]):
            num_unpacked = min(num_to_unpack, sequences[pattern])
            num_to_unpack -= num_unpacked
            sequences[pattern] -= num_unpacked
            for length in pattern:
                unassigned[length] += num_unpacked
        state = _PackingState(unassigned, self.capacity)
        state.sequences = +sequences
        return state


def _generate_roundings(
    solution: Mapping[Pattern, float], histogram: Mapping[int, int], capacity: int
) -> Iterator[Counter]:
    """Yield integer roundings of a fractional solution, closest first.

    Leftover pieces are packed by best fit. This works better when some short pieces are available,
    so later roundings unpack a growing fraction of the sequences to free them.
    """
    states = []
    for max_padding in (capacity, 0):
        states.append(_PackingState(histogram, capacity))
        # Pack long pieces first, and carry each rounding remainder over to the next, similar configuration.
        remainder = 0.5
        for slots, copies in sorted(solution.items(), reverse=True):
            rounded_copies, remainder = divmod(remainder + copies, 1)
            states[-1].fill(slots, int(rounded_copies), max_padding)
    for fraction, state in product(_REOPENED_SHARES, states):
        candidate = state.reopened(fraction)
        candidate.fill((), math.inf, capacity)
        yield candidate.sequences


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the number of sequences per length pattern, covering the histogram's pieces exactly.

    Tries several roundings of the fractional solution and picks the one with the fewest sequences.
    """
    histogram = {length: count for length, count in histogram.items() if count}
    if not histogram:
        return {}
    if not 0 < min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    grid_size = capacity if len(histogram) <= _MAX_CLASSES else _MAX_CLASSES
    demand: Counter[int] = Counter()
    for length, count in histogram.items():
        demand[math.ceil(length * grid_size / capacity)] += count
    solution = {
        tuple(size * capacity // grid_size for size in configuration): copies
        for configuration, copies in solve_configurations(demand, grid_size).items()
    }
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = []
    for plan in _generate_roundings(solution, histogram, capacity):
        plans.append(plan)
        if plan.total() == lower_bound:
            break
    return dict(min(plans, key=Counter.total))
