"""Mergeable Misra-Gries summaries (Agarwal et al., 2012) for finding a stream's heavy hitters in bounded memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sum_weights_by_item(
    items: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct items and the total weight of each."""
    order = np.argsort(items)
    items, is_first = items[order], np.ones(len(items), bool)
    is_first[1:] = items[1:] != items[:-1]
    return items[is_first], np.add.reduceat(
        weights[order], np.flatnonzero(is_first), dtype=np.int64
    )


@dataclass(frozen=True)
class MisraGriesSummary:
    """Approximate counts for up to ``capacity`` items, each underestimated by at most ``error``.

    Each unit of error decrements more than ``capacity`` counters. Regardless of merge order, the error is therefore
    bounded by total weight / (capacity + 1), and any item more frequent than that is retained.
    """

    capacity: int
    items: np.ndarray
    counts: np.ndarray
    error: int

    @classmethod
    def of(
        cls, capacity: int, items: np.ndarray, weights: np.ndarray, error: int = 0
    ) -> MisraGriesSummary:
        items, counts = sum_weights_by_item(items, weights)
        decrement = (
            int(np.partition(counts, -capacity - 1)[-capacity - 1])
            if len(items) > capacity
            else 0
        )
        keep_mask = counts > decrement
        return cls(
            capacity, items[keep_mask], counts[keep_mask] - decrement, error + decrement
        )

    def merge(self, other: MisraGriesSummary) -> MisraGriesSummary:
        items = np.append(self.items, other.items)
        counts = np.append(self.counts, other.counts)
        return MisraGriesSummary.of(
            min(self.capacity, other.capacity), items, counts, self.error + other.error
        )

    def may_reach(self, threshold: int) -> np.ndarray:
        """Return the items whose true count could be at least ``threshold``."""
        if self.error >= threshold:
            raise ValueError(
                f"A capacity of {self.capacity} was too small to keep all items of count {threshold}"
            )
        return self.items[self.counts + self.error >= threshold]
