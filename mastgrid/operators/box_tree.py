"""A k-d tree that a task searches with a whole batch of points at once.

Coordinates are arrays of shape ``(dimensions, count)``.
"""

from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 4
_PAIRS_PER_BATCH = 1 << 13

# Shrinking the radii pays only while more nodes than this are in reach of the average point.
_NODES_PER_POINT = 2


class BoxTree:
    """A balanced tree over at least one axis-aligned box. Points are boxes whose corners coincide."""

    def __init__(self, low: np.ndarray, high: np.ndarray, min_leaf_size: int = 1):
        self.size = low.shape[1]
        self.depth = max(
            (self.size // max(min_leaf_size, _LEAF_SIZE)).bit_length() - 1, 0
        )
        self.order = np.arange(self.size)
        self._dividers = []
        centres = (low + high) / 2
        for depth in range(self.depth):
            axis, order = _sort_along_widest_axis(centres, self._starts(depth))
            self.order = self.order[order]
            centres = centres.take(order, axis=1)
            middle = self._starts(depth + 1)[1::2]
            self._dividers.append(
                (axis, (centres[axis, middle - 1] + centres[axis, middle]) / 2)
            )
        self._items = (
            (centres, centres)
            if low is high
            else (low[:, self.order], high[:, self.order])
        )
        self._nodes = [
            _compute_node_bounds(*self._items, self._starts(depth))
            for depth in range(self.depth + 1)
        ]

    @property
    def leaves(self) -> int:
        """The number of leaves. Leaves with close numbers tend to be close in space."""
        return 1 << self.depth

    def nearby_leaf(self, points: np.ndarray) -> np.ndarray:
        """For each point, the leaf on its side of every dividing plane."""
        everyone = np.arange(points.shape[1])
        node = np.zeros_like(everyone)
        for axis, position in self._dividers:
            node = 2 * node + (points[axis[node], everyone] > position[node])
        return node

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of point, box and distance for the boxes within each point's radius.

        Points come in rising order, and all pairs of one point come together.
        """
        return self._search(points, radius.copy(), None, 0.0)

    def nearest(
        self, points: np.ndarray, count: int, limit: float | np.ndarray, slack: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Like :meth:`within`, for a tree of points, but with a radius that shrinks during the search.

        The pairs include each point's ``count`` nearest within ``limit`` and all that are at most ``slack``
        farther. The tree must have been built with ``min_leaf_size`` of at least ``count``.
        """
        radius = np.full(points.shape[1], limit, float)
        if self.size < count:
            return self.within(points, radius)
        first = self._starts(self.depth)[self.nearby_leaf(points)]
        gaps = [
            _squared_distance_to_box(points, self._items, first + step)
            for step in range(self.size >> self.depth)
        ]
        radius = np.minimum(radius, np.sqrt(np.sort(gaps, axis=0)[count - 1]) + slack)
        return self._search(points, radius, count, slack)

    def _search(
        self, points: np.ndarray, radius: np.ndarray, count: int | None, slack: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        everyone = np.arange(points.shape[1])
        pending = [(0, everyone, np.zeros_like(everyone))]
        while pending:
            depth, point, node = pending.pop()
            if len(point) > _PAIRS_PER_BATCH and point[0] != point[-1]:
                half = np.searchsorted(point, (point[0] + point[-1]) // 2, side="right")
                pending += [
                    (depth, point[half:], node[half:]),
                    (depth, point[:half], node[:half]),
                ]
            elif depth == self.depth:
                yield self._leaf_pairs(points, radius, point, node)
            else:
                point = point.repeat(2)
                node = (2 * node[:, None] + (0, 1)).ravel()
                gap = _squared_distance_to_box(
                    points.take(point, axis=1), self._nodes[depth + 1], node
                )
                reached = np.flatnonzero(gap <= radius.take(point) ** 2)
                point = point.take(reached)
                node = node.take(reached)
                if count is not None and len(point) > _NODES_PER_POINT * (
                    np.count_nonzero(np.diff(point)) + 1
                ):
                    # Any `count` members of a node bound the distance to the `count`-th nearest.
                    first, at = (node * self.size) >> (depth + 1), points.take(
                        point, axis=1
                    )
                    gaps = [
                        _squared_distance_to_box(at, self._items, first + step)
                        for step in range(count)
                    ]
                    np.minimum.at(radius, point, np.sqrt(np.max(gaps, axis=0)) + slack)
                pending.append((depth + 1, point, node))

    def _leaf_pairs(
        self,
        points: np.ndarray,
        radius: np.ndarray,
        point: np.ndarray,
        leaf: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        first = (leaf * self.size) >> self.depth
        end = ((leaf + 1) * self.size) >> self.depth
        sizes = end - first
        point = point.repeat(sizes)
        item = np.arange(len(point)) + (end - sizes.cumsum()).repeat(sizes)
        distance = np.sqrt(
            _squared_distance_to_box(points.take(point, axis=1), self._items, item)
        )
        close = distance <= radius[point]
        return point[close], self.order[item[close]], distance[close]

    def _starts(self, depth: int) -> np.ndarray:
        """Where each node of a level begins in tree order, and where the last one ends."""
        return (np.arange((1 << depth) + 1) * self.size) >> depth


def _compute_node_bounds(
    low: np.ndarray, high: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum.reduceat(low, starts[:-1], axis=1), np.maximum.reduceat(
        high, starts[:-1], axis=1
    )


def _sort_along_widest_axis(
    centres: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each node's widest axis, and the order that sorts every node's members along it."""
    low, high = _compute_node_bounds(centres, centres, starts)
    axis = (high - low).argmax(axis=0)
    nodes = np.arange(len(starts) - 1)
    sizes = np.diff(starts)
    width = np.maximum((high - low)[axis, nodes], np.finfo(float).tiny)
    offset = centres[axis.repeat(sizes), np.arange(centres.shape[1])] - low[
        axis, nodes
    ].repeat(sizes)
    return axis, np.argsort(2 * nodes.repeat(sizes) + offset / width.repeat(sizes))


def _squared_distance_to_box(
    points: np.ndarray, boxes: tuple[np.ndarray, np.ndarray], which: np.ndarray
) -> np.ndarray:
    """The squared distance from each point to its box."""
    low, high = boxes
    gap = low.take(which, axis=1)
    if high is not low:
        np.minimum(np.maximum(gap, points, out=gap), high.take(which, axis=1), out=gap)
    gap -= points
    return np.einsum("ij,ij->j", gap, gap)
