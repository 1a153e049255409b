"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin index, numbered contiguously from 0. Genes are whole bins rather than items.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1

# Maximum number of bins inherited from the donor in a crossover, and emptied in a mutation.
CROSSOVER_BINS = 12
MUTATION_BINS = 4

# Maximum scale of the relative noise applied to item sizes to vary the insertion order in the initial population.
INITIAL_POPULATION_NOISE = 0.3


@dataclass(frozen=True)
class Island:
    """A bin packing instance with its own random number generator. Item ``lengths`` must not exceed ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing with increasing noise on the item sizes."""
        unassigned = np.full(len(self.lengths), UNASSIGNED)
        return [
            self.best_fit(unassigned, noise)
            for noise in np.linspace(0, INITIAL_POPULATION_NOISE, size)
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the fittest ``size`` packings, best first.

        Stops early once a packing is provably optimal.
        """
        by_cost = {self.cost(packing): packing for packing in population}
        lower_bound = max(
            -(-self.lengths.sum() // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        for _ in range(generations):
            ranking = sorted(by_cost)[:size]
            if ranking[0][0] <= lower_bound:
                break
            by_cost = {cost: by_cost[cost] for cost in ranking}
            rank_a, rank_b, donor_rank = self.random.integers(len(ranking), size=3)
            child = self.crossover(
                by_cost[ranking[min(rank_a, rank_b)]], by_cost[ranking[donor_rank]]
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimize: the bin count, then the negated sum of squared fills.

        A higher sum of squared fills means the packing is closer to freeing a bin.
        """
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths, minlength=1)[1:].astype(np.int64)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting donor bins that are fuller than the receiver's bin for one of their items.

        Receiver bins that contain an injected item are removed to avoid duplicates. As a mutation, a few underfilled
        bins are also removed. Displaced items are reinserted using best fit.
        """
        receiver_fills = self.fills(receiver)
        donor_fills = self.fills(donor)
        fuller_bins = np.unique(donor[donor_fills[donor] > receiver_fills[receiver]])
        sampled = self.random.permutation(fuller_bins)[
            : 2 * self.random.integers(1, CROSSOVER_BINS + 1)
        ]
        injected = np.isin(
            donor,
            sampled[
                np.argsort(donor_fills[sampled], kind="stable")[len(sampled) // 2 :]
            ],
        )

        underfilled = np.argsort(
            (receiver_fills - self.capacity) * self.random.random(len(receiver_fills)),
            kind="stable",
        )
        removed = np.concatenate(
            [
                receiver[injected],
                underfilled[: self.random.integers(1, MUTATION_BINS + 1)],
            ]
        )
        child = np.where(
            injected,
            donor + len(receiver_fills),
            np.where(np.isin(receiver, removed), UNASSIGNED, receiver),
        )
        assigned = child != UNASSIGNED
        child[assigned] = (
            np.cumsum(np.bincount(child[assigned]) > 0)[child[assigned]] - 1
        )
        return self.best_fit(child, self.random.uniform(0, INITIAL_POPULATION_NOISE))

    def best_fit(self, partial_packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Place each unassigned item, largest first, in the fullest bin that fits it, opening a new bin if needed."""
        items = np.flatnonzero(partial_packing == UNASSIGNED)
        noisy_sizes = self.lengths[items] * (
            1 + noise * self.random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_sizes, kind="stable")]

        # Encode each bin as ``free_space * stride + bin_index`` so that the list sorts by remaining capacity.
        free_space = self.capacity - self.fills(partial_packing)
        stride = len(partial_packing)
        open_bins = np.sort(
            (free_space * stride + np.arange(len(free_space)))[free_space > 0]
        ).tolist()
        assignments, num_bins = [], len(free_space)
        for scaled_length in (self.lengths[items] * stride).tolist():
            index = bisect_left(open_bins, scaled_length)
            if index < len(open_bins):
                entry = open_bins.pop(index)
            else:
                entry = self.capacity * stride + num_bins
                num_bins = num_bins + 1
            assignments.append(entry % stride)
            if entry - scaled_length >= stride:
                insort(open_bins, entry - scaled_length)
        packing = partial_packing.copy()
        packing[items] = assignments
        return packing
