"""A histogram-based decision tree over binned features, grown level by level."""

from dataclasses import dataclass, field

import numpy as np


class GiniImpurity:
    """Classification criterion. Node statistics are the row counts of class 0 and class 1."""

    @staticmethod
    def rows(stats: np.ndarray) -> np.ndarray:
        return stats[0] + stats[1]

    @staticmethod
    def impurity(stats: np.ndarray) -> np.ndarray:
        p_negative, p_positive = stats / (stats[0] + stats[1])
        return 1 - p_negative * p_negative - p_positive * p_positive

    @staticmethod
    def prediction(stats: list[float]) -> float:
        return float(stats[1] > stats[0])

    @staticmethod
    def tolerance(stats: list[float]) -> float:
        return 0.0


class VarianceImpurity:
    """Regression criterion. Node statistics are the count, sum and sum of squares of targets."""

    @staticmethod
    def rows(stats: np.ndarray) -> np.ndarray:
        return stats[0]

    @staticmethod
    def impurity(stats: np.ndarray) -> np.ndarray:
        return (stats[2] - stats[1] * stats[1] / stats[0]) / stats[0]

    @staticmethod
    def prediction(stats: list[float]) -> float:
        return stats[1] / stats[0]

    @staticmethod
    def tolerance(stats: list[float]) -> float:
        """Return the tolerance for tied gains, so summation order cannot decide the split."""
        return 1e-13 * stats[2] / stats[0]


@dataclass(frozen=True)
class Tree:
    """A heap-indexed binary tree: node 1 is the root, and node k has children 2k and 2k + 1.

    ``splits`` maps each internal node to its feature, threshold bin (the last bin that goes left)
    and gain, with parents before children. ``open_nodes`` are the impure leaves of the last level.
    """

    criterion: type[GiniImpurity | VarianceImpurity]
    weight: float = 1.0
    splits: dict[int, tuple[int, int, float]] = field(default_factory=dict)
    sums: dict[int, list[float]] = field(default_factory=dict)
    open_nodes: tuple[int, ...] = (1,)

    def open_places(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index in ``open_nodes``, or ``len(open_nodes)`` for other leaves."""
        indices = np.full(max(self.sums, default=1) + 1, len(self.open_nodes))
        indices[list(self.open_nodes)] = range(len(self.open_nodes))
        return indices.take(self._leaves(bins))

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's prediction times the tree weight. ``bins`` has axes (feature, row)."""
        values = np.zeros(max(self.sums) + 1)
        values[list(self.sums)] = [
            self.criterion.prediction(stats) for stats in self.sums.values()
        ]
        return (values * self.weight).take(self._leaves(bins))

    def deepened(
        self, histograms: np.ndarray, feature_subsets: list[list[int]] | None = None
    ) -> "Tree":
        """Grow one level by applying each open node's best split, if any. Ties go to the first.

        ``histograms`` has axes (statistic, open node, feature, bin). ``feature_subsets`` lists the
        candidate features of each open node and defaults to all features.
        """
        row_count = self.criterion.rows
        impurity = self.criterion.impurity
        left = histograms.cumsum(axis=-1)
        right = left[..., -1:] - left
        parent = left[..., :1, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = impurity(parent)
            for side in (left, right):
                gains = gains - row_count(side) / row_count(parent) * impurity(side)
        gains[(row_count(left) == 0) | (row_count(right) == 0)] = 0
        splits = dict(self.splits)
        stats = dict(self.sums)
        next_open_nodes = []
        for i, node in enumerate(self.open_nodes):
            stats.setdefault(node, parent[:, i, 0, 0].tolist())
            tolerance = self.criterion.tolerance(stats[node])
            is_best = gains[i] >= gains[i].max() - tolerance
            feature, threshold = divmod(int(is_best.argmax()), gains.shape[-1])
            if (gain := float(gains[i, feature, threshold])) > tolerance:
                splits[node] = (
                    feature_subsets[i][feature] if feature_subsets else feature,
                    threshold,
                    gain,
                )
                for child, side in enumerate((left, right), 2 * node):
                    stats[child] = side[:, i, feature, threshold].tolist()
                    if (
                        abs(impurity(side[:, i, feature, threshold]))
                        >= np.finfo(float).eps
                    ):
                        next_open_nodes.append(child)
        return Tree(self.criterion, self.weight, splits, stats, tuple(next_open_nodes))

    def pruned(self) -> "Tree":
        """Prune the tree bottom-up by merging sibling leaves with the same prediction."""
        splits = dict(self.splits)
        stats = dict(self.sums)
        prediction = self.criterion.prediction
        for node in reversed(self.splits):
            left, right = 2 * node, 2 * node + 1
            both_leaves = left not in splits and right not in splits
            if both_leaves and prediction(stats[left]) == prediction(stats[right]):
                del splits[node], stats[left], stats[right]
        return Tree(self.criterion, self.weight, splits, stats, ())

    def _leaves(self, bins: np.ndarray) -> np.ndarray:
        # For shallow trees, vectorized byte arithmetic is faster than per-row lookups.
        nodes = np.ones(bins.shape[1], np.min_scalar_type(max(self.sums, default=1)))
        for node, (feature, threshold, _) in self.splits.items():
            child_offset = (bins[feature] > threshold).view(
                np.uint8
            ) + nodes.dtype.type(node)
            nodes += (nodes == node).view(np.uint8) * child_offset
        return nodes
