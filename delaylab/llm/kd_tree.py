"""A balanced kd-tree over low-dimensional points, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Node ``n`` splits on ``axes[n]`` at ``cuts[n]`` into ``2n`` and ``2n + 1``. The root is 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Build ``depth`` levels, splitting nodes at the median of their highest-variance axis."""
        axes = np.zeros(1 << depth, np.int64)
        cuts = np.zeros(1 << depth)
        pending = {1: points}
        for node in range(1, 1 << depth):
            node_points = pending.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_above = node_points[:, axes[node]] > cuts[node]
            pending[2 * node], pending[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
        return cls(axes, cuts)

    @property
    def n_leaves(self) -> int:
        """The number of leaves. Leaf indices start at 0."""
        return len(self.axes)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.ones(len(points), np.int64)
        row_idx = np.arange(len(points))
        for _ in range(self.n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[row_idx, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.n_leaves

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance to each leaf's bounding box, with one row per point."""
        sq_distances = np.zeros((len(points), self.n_leaves))
        for axis in np.unique(self.axes[1:]):
            low, high = self._sides(axis)
            coords = points[:, axis, None]
            sq_distances += (
                np.maximum(low - coords, 0) + np.maximum(coords - high, 0)
            ) ** 2
        return sq_distances

    def _sides(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds of each leaf along ``axis``."""
        low = np.array([-np.inf])
        high = np.array([np.inf])
        while len(low) < self.n_leaves:
            level = slice(len(low), 2 * len(low))
            is_split_axis = self.axes[level] == axis
            cuts = self.cuts[level]
            low = np.column_stack(
                (low, np.where(is_split_axis, np.maximum(low, cuts), low))
            ).ravel()
            high = np.column_stack(
                (np.where(is_split_axis, np.minimum(high, cuts), high), high)
            ).ravel()
        return low, high
