"""Branch-and-bound top-k search over a cluster tree for one movie block (Ram and Gray 2012)."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MOVIES_PER_CLUSTER = 32
SHELL_GROWTH_FACTOR = 16
# Minimum fraction of a cluster on each side of a split, which bounds the tree depth.
MIN_SPLIT_FRACTION = 1 / 16
BOUND_TOLERANCE = 1e-9


class Cluster(NamedTuple):
    """A tree node for movies ``start:end``, with bounding box ``centre`` +/- ``radius``."""

    start: int
    end: int
    centre: np.ndarray
    radius: np.ndarray
    children: tuple


class MovieTree:
    """A maximum inner product index. Movies are ``[bias, *vector]``; users are ``[1, *vector]``."""

    def __init__(self, movies: pa.Table, typical_user_norm: float):
        """Build one tree per shell, where shells are consecutive, growing slices of ``movies``.

        ``movies`` must be sorted with the likeliest candidates first, as shells are searched in
        order. ``typical_user_norm`` weights the factor axes relative to the bias axis.
        """
        vectors = movies["movie_vector"].combine_chunks().flatten().to_numpy()
        self._ids = movies["movie_id"].to_numpy().copy()
        self._points = np.column_stack(
            [movies["b_movie"], vectors.reshape(len(movies), -1)]
        )
        self._weights = np.where(
            np.arange(self._points.shape[1]), typical_user_norm, 1.0
        )
        boundaries = [0]
        while boundaries[-1] < len(movies):
            boundaries.append(
                min(
                    SHELL_GROWTH_FACTOR * boundaries[-1] + MOVIES_PER_CLUSTER,
                    len(movies),
                )
            )
        self._shells = [
            self._cluster(start, end) for start, end in pairwise(boundaries)
        ]

    def _cluster(self, start: int, end: int) -> Cluster:
        """Build a subtree by splitting at the widest axis's midpoint, which isolates outliers."""
        ids = self._ids[start:end]
        points = self._points[start:end]
        low, high = points.min(axis=0), points.max(axis=0)
        centre = (low + high) / 2
        radius = (high - low) / 2
        children = ()
        if len(ids) > MOVIES_PER_CLUSTER:
            axis = np.argmax(radius * self._weights)
            order = np.argsort(-points[:, axis])
            ids[:], points[:] = ids[order], points[order]
            min_size = int(len(ids) * MIN_SPLIT_FRACTION)
            split = start + np.clip(
                np.sum(points[:, axis] > centre[axis]), min_size, len(ids) - min_size
            )
            children = self._cluster(start, split), self._cluster(split, end)
        return Cluster(start, end, centre, radius, children)

    def improve(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Update each user's top-k ``movie_ids`` and ``scores`` with this block's unseen movies."""
        for users in batches:
            search = _TopKSearch(users, self._ids, self._points)
            for shell in self._shells:
                search.visit(shell, np.arange(len(users)))
            offsets = np.arange(len(users) + 1, dtype=np.int32) * search.scores.shape[1]
            yield (
                users.select(["user_id", "b_user", "user_vector"])
                .append_column(
                    "movie_ids", pa.ListArray.from_arrays(offsets, search.ids.ravel())
                )
                .append_column(
                    "scores", pa.ListArray.from_arrays(offsets, search.scores.ravel())
                )
                .append_column("n_scored", pa.array(search.n_scored))
            )


class _TopKSearch:
    """Running top-k results for a batch of users. Each k-th score is a pruning threshold."""

    def __init__(
        self, users: pa.RecordBatch, movie_ids: np.ndarray, points: np.ndarray
    ):
        def to_matrix(column: str) -> np.ndarray:
            return users[column].flatten().to_numpy().reshape(len(users), -1).copy()

        self._movie_ids, self._points = movie_ids, points
        self._tastes = np.column_stack([np.ones(len(users)), to_matrix("user_vector")])
        self.ids = to_matrix("movie_ids")
        self.scores = to_matrix("scores")
        self.n_scored = users["n_scored"].to_numpy().copy()

        id_order = np.argsort(movie_ids)
        seen = users["seen"]
        movie_indices = id_order[
            np.searchsorted(movie_ids, seen.flatten().to_numpy(), sorter=id_order)
        ]
        user_indices = np.repeat(
            np.arange(len(users)), seen.value_lengths().fill_null(0).to_numpy()
        )
        order = np.argsort(movie_indices)
        self._seen_places = movie_indices[order]
        self._viewers = user_indices[order]

    def visit(self, cluster: Cluster, users: np.ndarray) -> None:
        """Search a cluster, pruning users whose k-th score exceeds its upper bound.

        ``users`` must be sorted row indices into the batch.
        """
        user_vectors = self._tastes.take(users, axis=0)
        upper_bounds = (
            user_vectors @ cluster.centre + np.abs(user_vectors) @ cluster.radius
        )
        users = users[upper_bounds >= self.scores[users, -1] - BOUND_TOLERANCE]
        if not len(users):
            return
        for child in cluster.children:
            self.visit(child, users)
        if not cluster.children:
            self._score(cluster.start, cluster.end, users)

    def _score(self, start: int, end: int, users: np.ndarray) -> None:
        scores = self._tastes.take(users, axis=0) @ self._points[start:end].T
        self.n_scored[users] += end - start
        seen_slice = slice(*np.searchsorted(self._seen_places, [start, end]))
        rows = np.searchsorted(users, self._viewers[seen_slice])
        is_present = users.take(rows, mode="clip") == self._viewers[seen_slice]
        scores[rows[is_present], self._seen_places[seen_slice][is_present] - start] = (
            -np.inf
        )

        can_improve = scores.max(axis=1) >= self.scores[users, -1]
        users = users[can_improve]
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[users], scores[can_improve]])
        ids = np.hstack(
            [self.ids[users], np.tile(self._movie_ids[start:end], (len(users), 1))]
        )
        top_k_indices = np.lexsort((ids, -scores))[:, :k]
        self.scores[users] = np.take_along_axis(scores, top_k_indices, axis=1)
        self.ids[users] = np.take_along_axis(ids, top_k_indices, axis=1)
