"""Reduce the edges found in a task to a spanning forest with the same connected components."""

import numpy as np


class SpanningForest:
    """Vectorized union-find over node ids in ``range(size)``."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of ``left[i]`` and ``right[i]`` for every ``i``."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, which is the smallest node id in its component."""
        while True:
            parents = self._parents[nodes]
            grandparents = self._parents[parents]
            if np.array_equal(parents, grandparents):
                return parents
            self._parents[nodes] = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots as parallel arrays."""
        nodes = np.arange(len(self._parents))
        roots = self.roots(nodes)
        return nodes[roots != nodes], roots[roots != nodes]
