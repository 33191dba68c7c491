"""Plans how text pieces of known lengths fill as few sequences as possible.

Only the number of pieces of each length matters, so the plan's size and cost depend on the capacity, never on
the number of documents. The configuration linear program asks how often to use each configuration (a multiset
of lengths that fit one sequence) so that every piece has a place. Multiplicative weights solve it: each length
has a price, and a knapsack dynamic program finds, for every length still wanted, the dearest configuration that
holds it. It is used until one of its lengths is served; then lengths still waiting become dearer. Whole copies of the
configurations are kept, and the few pieces that the fractions leave over go where they fit best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: How much dearer a length becomes in each pricing when none of its pieces has a place yet.
PRICE_STEP = 0.01
#: First prices are sizes to this power: a little more for a long piece, so that short ones stay for the gaps.
FIRST_PRICES = 1.05


@dataclass
class Layout:
    """``copies`` equal sequences, each holding ``counts[i]`` pieces of ``lengths[i]``."""

    copies: int
    lengths: list[int]
    counts: list[int]


def dearest_fillings(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The last length of the dearest filling of every size up to ``capacity`` (0: leave one unit free)."""
    values = prices[lengths]
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, dtype=np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for size in range(1, capacity + 1):
        best[size] = best[size - 1]
        if fitting[size]:
            options = values[: fitting[size]] + best[size - lengths[: fitting[size]]]
            i = int(options.argmax())
            if options[i] > best[size]:
                best[size], last[size] = options[i], lengths[i]
    return last


def _configuration(length: int, last: np.ndarray, capacity: int) -> dict[int, int]:
    """The dearest configuration that holds ``length``."""
    found, free = {length: 1}, capacity - length
    while free:
        piece = int(last[free])
        if piece:
            found[piece] = found.get(piece, 0) + 1
        free -= piece or 1
    return found


def fractional_plan(demand: np.ndarray, capacity: int) -> list[tuple[float, dict[int, int]]]:
    """How often to use each configuration so that they hold ``demand[n]`` pieces of every length ``n``."""
    wanted = demand.astype(float)
    prices = (np.arange(capacity + 1) / capacity) ** FIRST_PRICES
    plan = []
    while wanted.any():
        lengths = np.flatnonzero(wanted)
        last = dearest_fillings(prices, lengths, capacity)
        for length in lengths[::-1].tolist():  # long ones have the fewest partners
            if wanted[length]:
                configuration = _configuration(length, last, capacity)
                used = min(wanted[n] / k for n, k in configuration.items())
                if used:
                    plan.append((used, configuration))
                    for n, k in configuration.items():
                        left = wanted[n] - used * k
                        wanted[n] = left if left > 1e-6 else 0.0
        prices = prices * (1 + PRICE_STEP * wanted / np.maximum(demand, 1))
    return plan


class _OpenSequences:
    """Groups of equal sequences by free space; the best fit for a piece is the least space that holds it."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_space: list[list[tuple[int, dict[int, int]]]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s: some group has s free

    def add(self, copies: int, content: dict[int, int]) -> None:
        space = self.capacity - sum(n * k for n, k in content.items())
        self.by_space[space].append((copies, content))
        self.spaces |= 1 << space

    def place(self, length: int) -> None:
        fitting = self.spaces >> length
        if not fitting:
            self.add(1, {length: 1})
            return
        space = length + (fitting & -fitting).bit_length() - 1
        copies, content = self.by_space[space].pop()
        if copies > 1:
            self.by_space[space].append((copies - 1, content))
        elif not self.by_space[space]:
            self.spaces ^= 1 << space
        self.add(1, content | {length: content.get(length, 0) + 1})


def packing_plan(demand: np.ndarray, capacity: int) -> list[Layout]:
    """Layouts with a place for exactly ``demand[n]`` pieces of every length ``n`` from 1 to ``capacity``."""
    left = demand.astype(np.int64)
    sequences = _OpenSequences(capacity)
    for used, configuration in fractional_plan(demand, capacity):
        copies = int(used + 1e-6)
        if copies:
            sequences.add(copies, configuration)
            for n, k in configuration.items():
                left[n] -= copies * k
    for length in np.flatnonzero(left)[::-1].tolist():
        for _ in range(left[length]):
            sequences.place(length)
    return [Layout(copies, list(content), list(content.values()))
            for groups in sequences.by_space for copies, content in groups]
