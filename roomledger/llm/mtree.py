"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one block of vectors, built and searched within a task.

The inner product is not a metric, so each vector is augmented with a coordinate that places it on a sphere of
radius R, and queries are padded with zero. Then ``distance(q, x)^2 = |q|^2 + R^2 - 2 q.x``, so the nearest
vectors have the highest scores. Distances are only used for pruning; scores are exact integers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NO_SCORE = -(2**63) + 1
# Pruning tolerance, relative to the largest distance, so that rounding errors never drop a tie.
ROUNDING_SLACK = 1e-6


class TreeEntries(NamedTuple):
    """Tree entries sorted by ``page``; page 0 is the root.

    A routing entry covers the subtree at page ``child`` within ``radius``. A leaf entry has child -1.
    ``parent_distance`` is the distance to the page's parent routing entry.
    """

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - centre))


def _split_members(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Bisect members along the axis between two distant pivots. The split is balanced even for identical points."""
    member_points = points[members]
    pivot_a = member_points[_distances(member_points, member_points[0]).argmax()]
    pivot_b = member_points[_distances(member_points, pivot_a).argmax()]
    return np.array_split(
        members[np.argsort(member_points @ (pivot_a - pivot_b), kind="stable")], 2
    )


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> TreeEntries:
    """Bulk-load integer ``vectors`` into pages of at most ``page_size`` entries."""
    squared_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    subtrees, pages = [(np.arange(len(ids)), 0)], []
    for page, (members, parent_index) in enumerate(subtrees):
        if len(members) <= page_size:
            indices, children, radii = (
                members,
                np.full(len(members), -1),
                np.zeros(len(members)),
            )
        else:
            parts = [members]
            while 2 * len(parts) <= page_size and len(parts[0]) > page_size:
                parts = [
                    half for part in parts for half in _split_members(points, part)
                ]
            indices = np.array(
                [
                    part[_distances(points[part], points[part].mean(axis=0)).argmin()]
                    for part in parts
                ]
            )
            radii = np.array(
                [
                    _distances(points[part], points[centre]).max()
                    for part, centre in zip(parts, indices)
                ]
            )
            children = len(subtrees) + np.arange(len(parts))
            subtrees.extend(zip(parts, indices))
        parent_distances = (
            _distances(points[indices], points[parent_index])
            if page
            else np.zeros(len(indices))
        )
        pages.append(
            (
                np.full(len(indices), page),
                children,
                radii,
                parent_distances,
                ids[indices],
                vectors[indices],
            )
        )
    return TreeEntries(*map(np.concatenate, zip(*pages)))


class BestFirstSearch:
    """Best-first search of one tree for a block of queries, excluding self-matches by id.

    Each query prioritizes pages by a lower bound on their distance and visits the nearest ones, doubling the
    number each iteration. Queries that visit the same page in an iteration share one matrix multiplication.
    """

    def __init__(
        self, tree: TreeEntries, query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self.tree, self.query_ids = tree, query_ids
        self.page_starts = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
        self.squares = _squared_norms(queries).astype(float) + float(
            _squared_norms(tree.vector).max()
        )
        # Doubles multiply much faster and represent integers below 2^53 exactly.
        dtype = float if self.squares.max() < 2**53 else np.int64
        self.queries = queries.astype(dtype)
        self.vectors = tree.vector.astype(dtype)

        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.reach = np.full(len(queries), np.inf)
        self.queue = np.full((len(queries), len(self.page_starts) - 1), np.inf)
        self.to_router = np.zeros_like(self.queue)
        self.computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top ``k``, breaking ties by smaller id."""
        self.queue[:, 0], pages_per_query = 0, 1
        while np.isfinite(self.queue).any():
            nearest = np.argsort(self.queue, axis=1)[:, :pages_per_query]
            query_idx, ranks = np.nonzero(
                np.isfinite(np.take_along_axis(self.queue, nearest, axis=1))
            )
            pages = nearest[query_idx, ranks]
            self.queue[query_idx, pages] = np.inf
            order = np.argsort(pages)
            unique_pages, starts = np.unique(pages[order], return_index=True)
            for page, page_query_idx in zip(
                unique_pages, np.split(query_idx[order], starts[1:])
            ):
                self._open(page, page_query_idx)
            self.queue[self.queue > self.reach[:, None]] = np.inf
            pages_per_query *= 2
        has_score = self.scores != NO_SCORE
        return (
            self.query_ids[np.nonzero(has_score)[0]],
            self.ids[has_score],
            self.scores[has_score],
        )

    def _distance(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[query_idx, None] - 2.0 * scores, 0))

    def _open(self, page: int, query_idx: np.ndarray) -> None:
        tree = self.tree
        entries = np.arange(self.page_starts[page], self.page_starts[page + 1])
        # Apply the triangle inequality to the stored distances to prune entries before scoring.
        lower_bounds = np.abs(
            self.to_router[query_idx, page, None] - tree.parent_distance[entries]
        )
        is_candidate = (
            lower_bounds - tree.radius[entries] <= self.reach[query_idx, None]
        )
        query_idx = query_idx[is_candidate.any(axis=1)]
        entries = entries[is_candidate.any(axis=0)]
        if not len(entries):
            return
        scores = (self.queries[query_idx] @ self.vectors[entries].T).astype(np.int64)
        self.computed += scores.size
        if tree.child[entries[0]] < 0:
            self._keep_best(query_idx, tree.vec_id[entries], scores)
        else:
            queue_idx = np.ix_(query_idx, tree.child[entries])
            self.to_router[queue_idx] = self._distance(query_idx, scores)
            self.queue[queue_idx] = self.to_router[queue_idx] - tree.radius[entries]

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores[self.query_ids[query_idx, None] == ids] = NO_SCORE
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = np.hstack([self.scores[query_idx], scores[can_improve]])
        ids = np.hstack([self.ids[query_idx], np.tile(ids, (len(query_idx), 1))])
        top_k = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        filled_idx = query_idx[self.scores[query_idx, -1] != NO_SCORE]
        tolerance = ROUNDING_SLACK * np.sqrt(self.squares[filled_idx])
        self.reach[filled_idx] = (
            self._distance(filled_idx, self.scores[filled_idx, -1:])[:, 0] + tolerance
        )
