"""Plan how to pack pieces into sequences, using only the histogram of their lengths.

A configuration is a multiset of lengths that fits in one sequence. The Gilmore-Gomory configuration
linear program finds how often to use each one so that the fewest sequences cover all pieces.
It is solved approximately by multiplicative weights: each length has a price, a knapsack dynamic
program finds the highest-priced configuration, its usage is increased, and the prices of its lengths
are reduced. The fractional solution is then rounded. Running time depends on the capacity and only
logarithmically on the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise

import numpy as np

Configuration = tuple[int, ...]

# Maximum fraction of any length's remaining demand that one step covers.
STEP_SIZE = 0.25
# Each step multiplies a length's price by its remaining demand fraction raised to this power.
PRICE_ELASTICITY = 0.01
# Maximum relative gap between the knapsack solution and the optimum.
PRICING_TOLERANCE = 4e-4
ROUNDING_TRIALS = 8


class Knapsack:
    """Unbounded knapsack solver whose ``prices``, indexed by length from 0 to the capacity, never increase.

    The dynamic programming table stores the maximum total price for each capacity. After prices
    decrease, its entries remain upper bounds, so only those on the solution path are recomputed.
    A length with a price of zero represents unused space.
    """

    def __init__(self, prices: np.ndarray):
        self.prices = prices
        self._best = np.zeros(len(prices))
        for capacity in range(1, len(prices)):
            self._update(capacity)

    def _update(self, capacity: int) -> int:
        """Recompute one table entry and return the capacity remaining after its best first length."""
        candidates = self._best[:capacity] + self.prices[capacity:0:-1]
        remaining = int(candidates.argmax())
        self._best[capacity] = candidates[remaining]
        return remaining

    def dearest(self) -> Configuration:
        """Return the configuration with the highest total price, in descending order of length."""
        while True:
            path = [len(self.prices) - 1]
            while path[-1]:
                path.append(self._update(path[-1]))
            lengths = [
                before - after
                for before, after in pairwise(path)
                if self.prices[before - after]
            ]
            if (
                sum(map(self.prices.item, lengths))
                >= (1 - PRICING_TOLERANCE) * self._best[-1]
            ):
                return tuple(sorted(lengths, reverse=True))
            for capacity in reversed(path[1:-1]):
                self._update(capacity)


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover ``demand``, in discovery order."""
    knapsack = Knapsack(np.arange(len(demand), dtype=float) * (demand > 0))
    remaining = demand.tolist()
    solution = defaultdict(float)
    while configuration := knapsack.dearest():
        counts = Counter(configuration)
        max_amount = min(remaining[length] / count for length, count in counts.items())
        amount = max(STEP_SIZE * max_amount, min(max_amount, 1))
        solution[configuration] += amount
        for length, count in counts.items():
            remaining_fraction = 1 - amount / (remaining[length] / count)
            remaining[length] *= remaining_fraction
            knapsack.prices[length] *= remaining_fraction**PRICE_ELASTICITY
    return solution


class _SequencePool:
    """Sequences grouped by configuration and indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.by_room: dict[int, Counter[Configuration]] = {}

    def add(self, configuration: Configuration, count: int) -> None:
        if not count or not configuration:
            return
        remaining_capacity = self.capacity - sum(configuration)
        if remaining_capacity not in self.by_room:
            insort(self.rooms, remaining_capacity)
            self.by_room[remaining_capacity] = Counter()
        self.by_room[remaining_capacity][configuration] += count

    def _take_tightest(self, length: int) -> tuple[Configuration, float]:
        """Pop the fullest group that can fit ``length``, or return unlimited empty sequences if none can."""
        index = bisect_left(self.rooms, length)
        if index == len(self.rooms):
            return (), math.inf
        groups = self.by_room[self.rooms[index]]
        if len(groups) == 1:
            del self.by_room[self.rooms.pop(index)]
        return groups.popitem()

    def best_fit(self, length: int, num_pieces: int) -> None:
        while num_pieces:
            configuration, available = self._take_tightest(length)
            per_sequence = min(
                (self.capacity - sum(configuration)) // length, num_pieces
            )
            used = min(available, num_pieces // per_sequence)
            self.add(configuration, available - used)
            self.add(configuration + (length,) * per_sequence, used)
            num_pieces -= used * per_sequence


def round_uses(
    solution: Iterable[tuple[Configuration, float]], demand: np.ndarray
) -> Counter[Configuration]:
    """Round the fractional solution down, then pack the remaining pieces using best-fit decreasing."""
    pool = _SequencePool(len(demand) - 1)
    remaining = demand.tolist()
    for configuration, amount in solution:
        counts = Counter(configuration)
        num_sequences = min(
            int(amount),
            *(remaining[length] // count for length, count in counts.items()),
        )
        pool.add(configuration, num_sequences)
        for length, count in counts.items():
            remaining[length] -= num_sequences * count
    for length in range(len(remaining) - 1, 0, -1):
        pool.best_fit(length, remaining[length])
    return Counter(
        {
            lengths: n
            for groups in pool.by_room.values()
            for lengths, n in groups.items()
        }
    )


def plan_packing(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences of each configuration needed to cover ``demand`` exactly.

    ``demand`` holds piece counts indexed by length, from 0 to the capacity. Configurations found
    late, when few lengths remain, have the lowest utilization. Several roundings are therefore tried,
    each discarding more of these, and the one with the fewest sequences is returned.
    """
    solution = list(solve_relaxation(demand).items())
    prefix_sizes = (
        len(solution) * trial // ROUNDING_TRIALS
        for trial in range(ROUNDING_TRIALS, -1, -1)
    )
    return min(
        (round_uses(solution[:size], demand) for size in prefix_sizes),
        key=Counter.total,
    )
