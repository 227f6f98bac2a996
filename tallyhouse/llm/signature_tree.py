"""Set similarity join using signature trees and dual-tree traversal.

Each leaf holds one set's token bitmap. Each internal node holds the bitwise OR of its children's bitmaps and their
minimum and maximum set sizes. The intersection of two nodes' bitmaps is an upper bound on the overlap of any two sets
beneath them, so a pair of subtrees is pruned when that bound is too low even for their smallest sets.

Each token that can be shared has a dedicated bit, so the bound equals the exact overlap at the leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.texts import as_numpy

FAN_OUT = 4
# Node pairs are compared in batches of about this many 64-bit words.
STRIP_WORDS = 2**18


@dataclass(frozen=True)
class Level:
    """The nodes at one tree level. ``most_bits`` is the maximum popcount of any single set under each node."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> Level:
        child_offsets = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
            np.maximum.reduceat(self.most_bits, child_offsets),
        )


class SignatureTree:
    """Stores ``levels`` from root to leaves. Leaves are sorted by set size; ``order`` maps them to input indexes."""

    def __init__(self, sets: pa.ListArray, tokens: pa.Array, height: int):
        token_ids = pc.index_in(sets.flatten(), tokens)
        set_ids = as_numpy(sets.value_parent_indices().filter(token_ids.is_valid()))
        word_idx, bit_idx = np.divmod(as_numpy(token_ids.drop_null()), 64)
        bitmaps = np.zeros((len(sets), len(tokens) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps, (set_ids, word_idx), np.uint64(1) << bit_idx.astype(np.uint64)
        )

        sizes = as_numpy(sets.value_lengths()).astype(np.int64)
        n_bits = np.bincount(set_ids, minlength=len(sets))
        self.order = np.lexsort([n_bits, sizes])
        self.levels = [
            Level(*(values[self.order] for values in (bitmaps, sizes, sizes, n_bits)))
        ]
        for _ in range(height):
            self.levels.insert(0, self.levels[0].parents())


def find_similar_pairs(
    sides: Sequence[pa.ListArray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of set pairs with Jaccard similarity >= ``threshold``, in a self-join or across two sides.

    Each side must be non-empty, and each set must be non-empty and free of duplicate tokens.
    """
    is_self_join = len(sides) == 1
    token_arrays = (
        [sides[0].flatten()]
        if is_self_join
        else [side.flatten().unique() for side in sides]
    )
    tokens, counts = pa.concat_arrays(token_arrays).value_counts().flatten()
    shared_tokens = tokens.filter(pc.greater(counts, 1))
    height = len(np.base_repr(max(map(len, sides)) - 1, FAN_OUT))
    trees = [SignatureTree(side, shared_tokens, height) for side in sides]

    left = right = np.zeros(1, np.int32)
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2, dtype=np.int32), FAN_OUT)
    for left_level, right_level in zip(trees[0].levels, trees[-1].levels):
        left = (left[:, None] * FAN_OUT + left_child).ravel()
        right = (right[:, None] * FAN_OUT + right_child).ravel()
        is_valid = (
            (left < len(left_level))
            & (right < len(right_level))
            & ((left <= right) | (not is_self_join))
        )
        left, right = _promising(
            left_level, left[is_valid], right_level, right[is_valid], threshold
        )
    is_distinct_pair = (left != right) | (not is_self_join)
    return (
        trees[0].order[left[is_distinct_pair]],
        trees[-1].order[right[is_distinct_pair]],
    )


def _promising(
    one: Level, left: np.ndarray, other: Level, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs that may contain similar sets. Bitmaps are compared only if the size filter passes."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = -(
        -numerator
        * (one.smallest[left] + other.smallest[right])
        // (numerator + denominator)
    )
    is_candidate = (
        (denominator * one.largest[left] >= numerator * other.smallest[right])
        & (denominator * other.largest[right] >= numerator * one.smallest[left])
        & (np.minimum(one.most_bits[left], other.most_bits[right]) >= min_overlap)
    )
    candidates = np.flatnonzero(is_candidate)
    for batch in np.array_split(
        candidates, len(candidates) * one.bitmaps.shape[1] // STRIP_WORDS + 1
    ):
        overlaps = np.bitwise_count(
            one.bitmaps[left[batch]] & other.bitmaps[right[batch]]
        ).sum(axis=1, dtype=np.int64)
        is_candidate[batch] = overlaps >= min_overlap[batch]
    return left[is_candidate], right[is_candidate]
