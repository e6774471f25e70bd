"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from platewise.llm.arrays import lengths_to_offsets, ranges

# The covering radius shrinks by this factor at each level of the tree.
_BASE = 1.3
_LEAF_SIZE = 32

_MIN_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
_SIBLING_BATCH_SIZE = 128
_SCORE_BATCH_SIZE = 1 << 20

# Relative tolerance used to widen bounds, far larger than any floating-point rounding error.
_EPSILON = 1e-9


class CoverTree(NamedTuple):
    """A cover tree stored as flat arrays, with points in tree order and nodes in breadth-first order from the root.

    Node ``n`` contains the ``sizes[n]`` points starting at ``starts[n]``. The first is its centre, and all lie within
    ``radii[n]`` of it. Its children are the nodes ``child_offsets[n]:child_offsets[n + 1]``.
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    child_offsets: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        """Build a tree over one or more points with integer coordinates."""
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        radii = []
        child_offsets = [1]
        while len(radii) < len(spans):
            start, stop = spans[len(radii)]
            members = order[start:stop]
            centred_points = points[members].astype(float) - points[members[0]]
            radii.append(np.linalg.norm(centred_points, axis=1).max())
            if len(members) > _LEAF_SIZE and radii[-1] > 0:
                child_order, sizes = _select_cover_centres(
                    centred_points,
                    _BASE ** (math.ceil(math.log(radii[-1], _BASE) - _EPSILON) - 1),
                )
                order[start:stop] = members[child_order]
                spans.extend(pairwise(start + lengths_to_offsets(sizes)))
            child_offsets.append(len(spans))
        starts, stops = np.array(spans).T
        min_dtype = np.result_type(
            np.min_scalar_type(points.min(initial=-1)),
            np.min_scalar_type(~points.max(initial=0)),
        )
        points = points[order].astype(min_dtype)
        return cls(
            ids[order],
            points,
            starts,
            stops - starts,
            np.array(radii),
            np.array(child_offsets),
        )

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that have no children."""
        return self.child_offsets[nodes] == self.child_offsets[nodes + 1]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all the given nodes."""
        return ranges(
            self.child_offsets[nodes],
            self.child_offsets[nodes + 1] - self.child_offsets[nodes],
        )

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under the given nodes."""
        return ranges(self.starts[nodes], self.sizes[nodes])

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the centre of each node."""
        return self.points[self.starts[nodes]].astype(float)


class DualTreeSearch:
    """Tracks the top ``k`` points for each query across the data trees visited so far. Ties go to the smaller id."""

    def __init__(self, queries: CoverTree, k: int, skip_own_id: bool):
        self._queries = queries
        self._k = k
        self._skip_own_id = skip_own_id
        self._scores = np.full((len(queries.ids), k), _MIN_SCORE)
        self._ids = np.zeros_like(self._scores)
        self.pairs_scored = 0

    def visit(self, data: CoverTree) -> None:
        """Traverse both trees together, pruning node pairs that cannot improve the top ``k`` of any query."""
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            query_nodes, data_nodes = stack.pop()
            query_nodes, candidate_mask = self._promising_pairs(
                query_nodes, data, data_nodes
            )
            is_leaf = data.is_leaf(data_nodes)
            is_candidate = candidate_mask.any(axis=0)
            if (is_leaf & is_candidate).any():
                query_indices = self._queries.members(
                    query_nodes[candidate_mask[:, is_leaf].any(axis=1)]
                )
                for batch in _split_into_batches(
                    data.members(data_nodes[is_leaf & is_candidate]),
                    _SCORE_BATCH_SIZE // len(query_indices) + 1,
                ):
                    self._score(query_indices, data.ids[batch], data.points[batch])
            for index in np.flatnonzero(~is_leaf & is_candidate):
                for siblings in _split_into_batches(
                    data.children(data_nodes[[index]]), _SIBLING_BATCH_SIZE
                ):
                    stack.append((query_nodes[candidate_mask[:, index]], siblings))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, point id and score of each match."""
        is_match = self._scores > _MIN_SCORE
        return (
            np.repeat(self._queries.ids, is_match.sum(axis=1)),
            self._ids[is_match],
            self._scores[is_match],
        )

    def _promising_pairs(
        self, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the query nodes to the scale of the data nodes, and return them with a mask of the unpruned pairs."""
        queries = self._queries
        min_radius = data.radii[data_nodes].min()
        while True:
            kth_scores = self._scores[queries.members(query_nodes), -1]
            thresholds = np.minimum.reduceat(
                kth_scores, lengths_to_offsets(queries.sizes[query_nodes])[:-1]
            )
            candidate_mask = (
                _score_upper_bounds(queries, query_nodes, data, data_nodes)
                >= thresholds[:, None]
            )
            is_active = candidate_mask.any(axis=1)
            should_expand = (
                is_active
                & (queries.radii[query_nodes] > min_radius)
                & ~queries.is_leaf(query_nodes)
            )
            if not should_expand.any():
                return query_nodes[is_active], candidate_mask[is_active]
            query_nodes = np.concatenate(
                [
                    query_nodes[is_active & ~should_expand],
                    queries.children(query_nodes[should_expand]),
                ]
            )

    def _score(
        self, query_indices: np.ndarray, ids: np.ndarray, points: np.ndarray
    ) -> None:
        scores = _inner_products(self._queries.points[query_indices], points)
        self.pairs_scored += scores.size
        if self._skip_own_id:
            scores[self._queries.ids[query_indices, None] == ids] = _MIN_SCORE
        thresholds = self._scores[query_indices, -1]
        if len(ids) > self._k and thresholds.min() == _MIN_SCORE:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self._k, axis=1)[:, -self._k]
            )
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        updated_queries = np.unique(query_indices[rows])
        all_queries = np.concatenate(
            [np.repeat(updated_queries, self._k), query_indices[rows]]
        )
        all_scores = np.concatenate(
            [self._scores[updated_queries].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self._ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_k = order[
            np.searchsorted(all_queries[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        self._scores[updated_queries], self._ids[updated_queries] = (
            all_scores[top_k],
            all_ids[top_k],
        )


def _select_cover_centres(
    points: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select centres more than ``scale`` apart, farthest first, until every point is within ``scale`` of one.

    The first point must be the origin. Returns a permutation that groups points by nearest centre, with the centre
    first in each group, and the size of each group.
    """
    squared_norms = np.einsum("ij,ij->i", points, points)
    min_sq_distances = squared_norms.copy()
    assignments = np.zeros(len(points), np.int64)
    min_sq_distances[0], n_centres = -np.inf, 1
    while min_sq_distances[centre := min_sq_distances.argmax()] > scale**2:
        sq_distances = (
            squared_norms + squared_norms[centre] - 2 * (points @ points[centre])
        )
        sq_distances[centre] = -np.inf
        assignments[sq_distances < min_sq_distances] = n_centres
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
        n_centres += 1
    return np.lexsort((min_sq_distances, assignments)), np.bincount(assignments)


def _score_upper_bounds(
    queries: CoverTree, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
) -> np.ndarray:
    """Bound each node pair's inner products by q.d + a|d| + b|q| + ab, for centres q and d with radii a and b."""
    left = queries.centres(query_nodes)
    right = data.centres(data_nodes)
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    max_norm_products = np.outer(
        left_norms + queries.radii[query_nodes], right_norms + data.radii[data_nodes]
    )
    return np.maximum(
        left @ right.T
        + max_norm_products * (1 + _EPSILON)
        - np.outer(left_norms, right_norms),
        float(_MIN_SCORE),
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Floating point is much faster, and is exact if no partial sum can exceed 2**53."""
    left_floats = left.astype(float)
    right_floats = right.astype(float)
    float_products = left_floats @ right_floats.T
    if (
        np.linalg.norm(left_floats, axis=1).max()
        * np.linalg.norm(right_floats, axis=1).max()
        < 2**52
    ):
        return float_products.astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -_MAX_SCORE, _MAX_SCORE
    ).astype(np.int64)


def _split_into_batches(values: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    ]
