"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from docketry.llm.batches import positions_within, run_starts, runs

# Factor by which the covering radius shrinks at each level.
EXPANSION_BASE = 1.3
LEAF_SIZE = 128
# Target number of queries and vectors per matrix multiplication.
QUERY_BATCH_SIZE = 256
VECTOR_BATCH_SIZE = 2048
# Relative tolerance added to bounds so that rounding errors never prune a true result.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree: points in tree order, plus each node's point range, child range, center and radius.

    A node's center is one of its points and the center of its first child (nesting). Child radii are at most
    1 / `EXPANSION_BASE` of the parent's (covering), and child centers are farther apart than that (separation).
    """

    order: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int = LEAF_SIZE) -> CoverTree:
        float_points = points.astype(np.float64)
        norms = np.linalg.norm(float_points, axis=1)
        order = np.arange(len(points))
        nodes, node_stats = [(0, len(points), 0)], []
        for start, size, center in nodes:
            members = order[start : start + size]
            offsets = float_points[members] - float_points[center]
            radius = np.sqrt(np.einsum("ij,ij->i", offsets, offsets).max())
            first_child = len(nodes)
            if size > leaf_points and radius > 0:
                new_centers, assignments = _select_centers(
                    offsets, radius / EXPANSION_BASE
                )
                sizes = np.bincount(assignments)
                nodes += zip(
                    start + np.cumsum(sizes) - sizes,
                    sizes,
                    [center, *members[new_centers]],
                )
                members[:] = members[np.argsort(assignments, kind="stable")]
            node_stats.append(
                (radius, norms[members].max(), first_child, len(nodes) - first_child)
            )
        start, size, center = np.array(nodes).T
        return cls(
            order,
            points[order],
            start,
            size,
            float_points[center],
            *map(np.array, zip(*node_stats)),
        )

    def points_of(self, nodes: np.ndarray) -> np.ndarray:
        return np.repeat(self.start[nodes], self.size[nodes]) + positions_within(
            self.size[nodes]
        )

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        return np.repeat(
            self.first_child[nodes], self.children[nodes]
        ) + positions_within(self.children[nodes])

    def batches(self, leaves: np.ndarray, batch_size: int) -> list[np.ndarray]:
        """Group leaves into batches of about `batch_size` points, preserving their order."""
        return [
            leaves[span]
            for span in runs((np.cumsum(self.size[leaves]) - 1) // batch_size)
        ]


class DualTreeSearch:
    """Traverses both trees together, pruning node pairs whose score upper bound is below the lowest kth score
    among their queries. IDs and `lower_bounds`, the known lower bound on each kth score, are in tree order.
    """

    def __init__(
        self,
        queries: CoverTree,
        query_ids: np.ndarray,
        lower_bounds: np.ndarray,
        data: CoverTree,
        ids: np.ndarray,
        k: int,
    ) -> None:
        self.queries = queries
        self.query_ids = query_ids
        self.kth = lower_bounds.astype(np.float64)
        self.data, self.ids, self.k = data, ids, k
        # float64 is much faster than int64, and is exact for integers as long as every sum stays below 2^53.
        use_float64 = (
            data.points.dtype.kind == "f"
            or queries.longest[0] * data.longest[0] < 2**52
        )
        self.arithmetic = np.float64 if use_float64 else np.int64
        self.compared = 0
        self._found = [(ids[:0], ids[:0], data.points.ravel()[:0])]

    def run(self) -> list[np.ndarray]:
        """Return the query IDs, vector IDs and scores of each query's top k matches.

        Self-matches (equal IDs) and scores below the query's lower bound are excluded.
        """
        self._visit(np.array([0]), np.array([0]))
        return [np.concatenate(column) for column in zip(*self._found)]

    def _visit(self, query_nodes: np.ndarray, nodes: np.ndarray) -> None:
        """Search data `nodes` for `query_nodes` (one internal node or sibling leaves), expanding larger radii first."""
        queries, data = self.queries, self.data
        query_radius = (
            queries.radius[query_nodes[0]] if queries.children[query_nodes[0]] else 0
        )
        candidates = []
        while len(nodes):
            nodes = nodes[(self._headroom(query_nodes, nodes) >= 0).any(axis=0)]
            should_expand = (data.children[nodes] > 0) & (
                data.radius[nodes] >= query_radius
            )
            candidates.append(nodes[~should_expand])
            nodes = data.children_of(nodes[should_expand])
        nodes = np.concatenate(candidates)
        if len(nodes) and query_radius:
            children = queries.children_of(query_nodes)
            is_leaf = queries.children[children] == 0
            for child_group in [
                *children[~is_leaf, None],
                *queries.batches(children[is_leaf], QUERY_BATCH_SIZE),
            ]:
                self._visit(child_group, nodes)
        elif len(nodes):
            self._compare_leaves(query_nodes, nodes)

    def _headroom(self, query_nodes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each node pair's score upper bound minus the query node's lowest kth score."""
        queries, data = self.queries, self.data
        query_radius = queries.radius[query_nodes, None]
        query_max_norm = queries.longest[query_nodes, None]
        query_norm = np.linalg.norm(queries.centre[query_nodes], axis=1)[:, None]
        radius = data.radius[nodes]
        max_norm = data.longest[nodes]
        norm = np.linalg.norm(data.centre[nodes], axis=1)
        products = queries.centre[query_nodes] @ data.centre[nodes].T
        radius_bound = (
            products + query_radius * norm + radius * query_norm + query_radius * radius
        )
        min_distance = (
            np.sqrt(np.maximum(query_norm**2 + norm**2 - 2 * products, 0))
            - query_radius
            - radius
        )
        squared_norm_sum = query_max_norm**2 + max_norm**2
        distance_bound = (squared_norm_sum - np.maximum(min_distance, 0) ** 2) / 2
        sizes = queries.size[query_nodes]
        min_kth_score = np.minimum.reduceat(
            self.kth[queries.points_of(query_nodes)], np.cumsum(sizes) - sizes
        )
        return (
            np.minimum(radius_bound, distance_bound)
            + TOLERANCE * squared_norm_sum
            - min_kth_score[:, None]
        )

    def _compare_leaves(self, query_nodes: np.ndarray, leaves: np.ndarray) -> None:
        """Score the most promising leaves first, so that the kth scores rise early and prune later leaves."""
        queries, data = self.queries, self.data
        top_k = (self.ids[:0], self.ids[:0], np.zeros(0, self.arithmetic))
        priority = (queries.centre[query_nodes] @ data.centre[leaves].T).max(axis=0)
        for batch in data.batches(leaves[np.argsort(-priority)], VECTOR_BATCH_SIZE):
            active = self._headroom(query_nodes, batch) >= 0
            rows = queries.points_of(query_nodes[active.any(axis=1)])
            cols = data.points_of(batch[active.any(axis=0)])
            for row in range(0, len(rows), 2 * QUERY_BATCH_SIZE):
                for col in range(0, len(cols), 2 * VECTOR_BATCH_SIZE):
                    top_k = self._improve(
                        top_k,
                        rows[row:][: 2 * QUERY_BATCH_SIZE],
                        cols[col:][: 2 * VECTOR_BATCH_SIZE],
                    )
        self._found.append(
            (self.query_ids[top_k[0]], top_k[1], top_k[2].astype(data.points.dtype))
        )

    def _improve(
        self, top_k: tuple[np.ndarray, ...], rows: np.ndarray, cols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score a block of queries and vectors and merge it into `top_k` (query index, vector ID, score)."""
        k, dtype = self.k, self.arithmetic
        scores = (
            self.queries.points[rows].astype(dtype)
            @ self.data.points[cols].astype(dtype).T
        )
        self.compared += scores.size
        thresholds = self.kth[rows]
        unbounded = np.isinf(thresholds)
        if len(cols) > k + 1 and unbounded.any():
            thresholds[unbounded] = np.partition(scores[unbounded], -k - 1, axis=1)[
                :, -k - 1
            ]
        row, col = np.divmod(np.flatnonzero(scores >= thresholds[:, None]), len(cols))
        ids_differ = self.query_ids[rows[row]] != self.ids[cols[col]]
        candidates = (rows[row], self.ids[cols[col]], scores[row, col])
        query_idx, vector_id, score = (
            np.concatenate([old, new[ids_differ]])
            for old, new in zip(top_k, candidates)
        )

        order = np.lexsort((vector_id, -score, query_idx))
        rank = positions_within(
            np.diff(np.flatnonzero(run_starts(query_idx[order])), append=len(order))
        )
        kth_idx = order[rank == k - 1]
        top_k_idx = order[rank < k]
        self.kth[query_idx[kth_idx]] = score[kth_idx]
        return query_idx[top_k_idx], vector_id[top_k_idx], score[top_k_idx]


def _select_centers(offsets: np.ndarray, radius: float) -> tuple[list[int], np.ndarray]:
    """Select centers by farthest-first traversal until every point is within `radius` of one.

    Return the point indices of the new centers and each point's nearest center. The origin is center 0.
    """
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    sq_distances = sq_norms.copy()
    assignments = np.zeros(len(offsets), np.int64)
    new_centers = []
    while sq_distances[farthest := int(sq_distances.argmax())] > radius**2:
        new_centers.append(farthest)
        new_sq_distances = (
            sq_norms + sq_norms[farthest] - 2 * (offsets @ offsets[farthest])
        )
        is_closer = new_sq_distances < sq_distances
        sq_distances[is_closer], assignments[is_closer] = new_sq_distances[
            is_closer
        ], len(new_centers)
    return new_centers, assignments
