"""DartMinHash (Christiani, 2020): MinHash signatures of sparse weighted sets.

Each element's hash seeds random points (darts) in a weight-by-rank plane, at a density of one per unit area. A dart
hits a set if it lies below the element's weight. Every dart maps to one coordinate of the signature, and each
coordinate keeps the minimum rank of its hits. Two sets then agree in a coordinate with a probability equal to their
weighted Jaccard similarity, and a signature of length k takes about k log k darts instead of k hashes per element.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from tallyhouse.llm.texts import GOLDEN_GAMMA, mix64, repeat_with_ordinals

# The Poisson(1) CDF scaled to the 64-bit hash range, used to sample the number of darts in a unit-area cell.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n_darts) for n_darts in range(15)]) * 2**64
).astype(np.uint64)
# Darts are generated for this many elements at a time, regardless of set size.
ELEMENTS_PER_BATCH = 2**14


def compute_dart_minhash(
    elements: np.ndarray,
    weights: np.ndarray,
    set_ids: np.ndarray,
    n_sets: int,
    signature_length: int,
) -> np.ndarray:
    """Return the minimum rank per set and signature coordinate. An empty set has infinity in every coordinate.

    ``elements`` are 64-bit hashes with positive ``weights``, and ``set_ids`` maps each element to its set.
    """
    total_weights = np.bincount(set_ids, weights, n_sets)
    min_ranks = np.full((n_sets, signature_length), np.inf)
    target_darts = signature_length * (math.log(signature_length) + 2)
    while len(set_ids):
        for batch in (
            slice(start, start + ELEMENTS_PER_BATCH)
            for start in range(0, len(set_ids), ELEMENTS_PER_BATCH)
        ):
            for element_indexes, darts, ranks in _generate_darts(
                elements[batch],
                weights[batch],
                target_darts / total_weights[set_ids[batch]],
            ):
                coordinates = (mix64(darts) % np.uint64(signature_length)).view(
                    np.int64
                )
                np.minimum.at(
                    min_ranks.reshape(-1),
                    set_ids[batch][element_indexes] * signature_length + coordinates,
                    ranks,
                )
        is_incomplete = np.isinf(min_ranks).any(axis=1)[set_ids]
        elements, weights, set_ids = (
            elements[is_incomplete],
            weights[is_incomplete],
            set_ids[is_incomplete],
        )
        target_darts *= 2
    return min_ranks


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per region, the element index, hash and rank of every dart below its element's weight and rank limit.

    Regions double in size along both axes. Each is tiled with unit-area cells, shaped so that few of them extend past
    a weight or a rank limit.
    """
    for weight_level, weight_indexes in _iter_levels(weights):
        for rank_level, rank_indexes in _iter_levels(max_ranks[weight_indexes]):
            selected = weight_indexes[rank_indexes]
            cell_width = 2.0 ** (weight_level - rank_level)
            min_rank = 2**rank_level - 1
            x_limits = np.minimum(
                (weights[selected] - (2**weight_level - 1)) / cell_width, 2**rank_level
            )
            y_limits = np.minimum(
                (max_ranks[selected] - min_rank) * cell_width, 2**weight_level
            )

            n_columns = np.ceil(x_limits).astype(np.int64)
            element_indexes, ordinals = repeat_with_ordinals(
                n_columns * np.ceil(y_limits).astype(np.int64)
            )
            row, column = np.divmod(ordinals, n_columns[element_indexes])
            cell_ids = (
                (((row << rank_level) + column) << 12)
                + (weight_level << 6)
                + rank_level
            )
            cell_hashes = mix64(
                elements[selected][element_indexes]
                + cell_ids.view(np.uint64) * GOLDEN_GAMMA
            )

            cell_indexes, ordinals = repeat_with_ordinals(
                POISSON_CDF_THRESHOLDS.searchsorted(cell_hashes)
            )
            darts = mix64(cell_hashes[cell_indexes] + ordinals.view(np.uint64))
            offsets = darts.view(np.uint32) * 2.0**-32
            element_indexes = element_indexes[cell_indexes]
            y = row[cell_indexes] + offsets[1::2]
            hits = np.flatnonzero(
                (column[cell_indexes] + offsets[::2] < x_limits[element_indexes])
                & (y < y_limits[element_indexes])
            )
            yield selected[element_indexes[hits]], darts[hits], min_rank + y[
                hits
            ] / cell_width


def _iter_levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level with the indexes of the values above its lower bound, 2 ** level - 1, until none remain."""
    for level in count():
        indexes = np.flatnonzero(values > 2**level - 1)
        if not len(indexes):
            return
        yield level, indexes
