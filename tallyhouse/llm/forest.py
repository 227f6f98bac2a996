"""Reduce the edges found within a task to a spanning forest with the same connected components."""

import numpy as np
import pyarrow as pa

EDGES_SCHEMA = "source bigint, target bigint"


class UnionFind:
    """Disjoint sets of labelled rows. Rows with the same label start in the same set."""

    def __init__(self, labels: np.ndarray):
        self._labels, self._places = np.unique(labels, return_inverse=True)
        self._roots = np.arange(len(self._labels), dtype=np.int32)

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        root_pairs = self._roots[self._places][np.stack([left_rows, right_rows])]
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self._roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while (self._roots != self._roots[self._roots]).any():
                self._roots = self._roots[self._roots]
            root_pairs = self._roots[root_pairs]

    def edges(self) -> pa.Table:
        """Return an edge from each non-root label to the minimum label in its set."""
        targets = self._labels[self._roots]
        return pa.table({"source": self._labels, "target": targets}).filter(
            self._labels != targets
        )
