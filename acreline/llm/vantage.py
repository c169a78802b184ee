"""Vantage-point trees for Hamming distance search over distinct 64-bit fingerprints."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

N_VANTAGE_CANDIDATES = 8
QUERIES_PER_BATCH = 4096


class Leaf(NamedTuple):
    number: int
    start: int
    end: int


class Branch(NamedTuple):
    """Internal node: points within ``radius`` of the ``vantage`` point are ``inside``, and the rest ``outside``."""

    vantage: np.uint64
    radius: int
    inside: "Branch | Leaf"
    outside: "Branch | Leaf"


class VantageTree:
    """Vantage-point tree whose leaves are contiguous ranges of ``points``, each with at most ``leaf_size`` points."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points, self.n_leaves = np.unique(points), 0
        self.root = self._grow(0, len(self.points), leaf_size, np.random.default_rng(0))

    def _grow(
        self, start: int, end: int, leaf_size: int, rng: np.random.Generator
    ) -> Branch | Leaf:
        points = self.points[start:end]
        if len(points) <= leaf_size:
            self.n_leaves += 1
            return Leaf(self.n_leaves - 1, start, end)
        # Choose the candidate with the highest distance variance, so fewer points lie near the split boundary.
        sample = rng.choice(points, 256)
        vantage = sample[
            np.bitwise_count(sample[:N_VANTAGE_CANDIDATES, None] ^ sample)
            .var(axis=1)
            .argmax()
        ]
        distances = np.bitwise_count(points ^ vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
        points[:] = points[np.argsort(distances, kind="stable")]
        split_index = start + int(cumulative_counts[radius])
        inside = self._grow(start, split_index, leaf_size, rng)
        return Branch(
            vantage, radius, inside, self._grow(split_index, end, leaf_size, rng)
        )

    def pairs(
        self, max_distance: int, query_points: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield arrays of (query point, tree point) rows, with each pair within ``max_distance`` appearing once.

        If ``query_points`` is omitted, self-join the tree's points.
        """
        queries = self.points if query_points is None else query_points
        for leaf, indices, is_member in route_to_leaves(
            self.root, queries, max_distance, query_points is None
        ):
            leaf_points = self.points[leaf.start : leaf.end]
            for start in range(0, len(indices), QUERIES_PER_BATCH):
                query_batch = queries[indices[start : start + QUERIES_PER_BATCH]]
                query_indices, point_indices = np.nonzero(
                    np.bitwise_count(query_batch[:, None] ^ leaf_points) <= max_distance
                )
                is_new_pair = ~is_member[start + query_indices] | (
                    query_batch[query_indices] < leaf_points[point_indices]
                )
                if is_new_pair.any():
                    yield np.column_stack(
                        (
                            query_batch[query_indices[is_new_pair]],
                            leaf_points[point_indices[is_new_pair]],
                        )
                    )


def route_to_leaves(
    root: Branch | Leaf,
    points: np.ndarray,
    max_distance: int,
    is_self_join: bool = True,
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield each candidate leaf, the indices of the points to compare with it, and a mask of those that belong to it.

    By the triangle inequality, a point has no neighbour across a boundary more than ``max_distance`` away. In a
    self-join, each pair only needs to be found from one side, so a point branches off the path to its own leaf only
    into ``outside`` subtrees.
    """
    stack = [(root, np.arange(len(points)), np.full(len(points), is_self_join))]
    while stack:
        node, indices, is_member = stack.pop()
        if len(indices) == 0:
            continue
        if isinstance(node, Leaf):
            yield node, indices, is_member
            continue
        margin = (
            np.bitwise_count(points[indices] ^ node.vantage).astype(np.int8)
            - node.radius
        )
        search_inside = margin <= np.where(is_member, 0, max_distance)
        search_outside = margin > -max_distance
        stack.append((node.inside, indices[search_inside], is_member[search_inside]))
        stack.append(
            (
                node.outside,
                indices[search_outside],
                (is_member & (margin > 0))[search_outside],
            )
        )
